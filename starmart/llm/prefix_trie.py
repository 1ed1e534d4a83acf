"""A trie of conversations that share their first turns, with what sharing them would save.

Every conversation becomes a row per turn that names the turns up to it by a hash of 128 bits. Identical
conversations collapse into one weighted sequence with the list of those that end there, so a very frequent
conversation costs no more than a rare one from then on. Sequences that another one continues are
found by an anti-join; the rest are the leaves. Sums over weighted prefixes then give the nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

#: Conversation ids that are joined into one text before a list of them is hashed.
_LIST_PART = 4096
_NOTHING = hashlib.sha256().hexdigest()


def order_turns(conversations: DataFrame) -> DataFrame:
    """Number every conversation's turns from 1: conv_id, place, role, text.

    Turns are ordered by ``turn``, null first; turns that tie by role and text. A null role or text
    becomes ''. Rows without a conv_id belong to no conversation and are left out.
    """
    rows = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return rows.select("conv_id", F.row_number().over(order).alias("place"), "role", "text")


def share_openings(turns: DataFrame, family: Column, borrowed: Column) -> DataFrame:
    """Give every conversation the first turns of its family's head in place of its own.

    ``family`` is the conv_id of the head and ``borrowed`` the number of turns, both in terms of conv_id.
    Where the head is shorter or absent, only the turns it has are put in place. Returns conv_id, place and
    turn_hash (two numbers) and n_bytes of the turn; place 0 marks the conversation itself, with no turn.
    """
    hashed = turns.select(
        "conv_id", "place", family.alias("family"), borrowed.alias("borrowed"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.array(F.xxhash64(F.lit(1), "role", "text"), F.xxhash64("text", "role", F.lit(2))).alias("turn_hash"),
    )
    me = F.struct("conv_id", "borrowed")
    members = hashed.withColumn("members", F.collect_set(me).over(Window.partitionBy("family")))

    def uses(member: Column) -> Column:
        own = member["conv_id"] == F.col("conv_id")
        head = F.col("conv_id") == F.col("family")
        return (own & (head | (F.col("place") > F.col("borrowed")))) | (~own & head & (F.col("place") <= member["borrowed"]))

    users = F.transform(F.filter("members", uses), lambda m: F.struct(m["conv_id"].alias("conv_id"), F.col("place").alias("place")))
    itself = F.when(F.col("place") == 1, F.array(F.struct("conv_id", F.lit(0).alias("place")))).otherwise(F.array())
    placed = members.select("family", F.explode(F.concat(users, itself)).alias("to"), "turn_hash", "n_bytes")
    nothing = F.col("to.place") == 0
    return placed.select(
        "family", "to.conv_id", "to.place",
        F.when(~nothing, F.col("turn_hash")).alias("turn_hash"), F.when(nothing, 0).otherwise(F.col("n_bytes")).alias("n_bytes"),
    )


def name_prefixes(turns: DataFrame) -> DataFrame:
    """Name each conversation's first d turns, for every d from 0.

    Takes the rows of ``share_openings``. Returns conv_id, depth, node and parent (hashes of the first d and
    d - 1 turns), n_bytes of the last turn, rest (bytes from that turn to the end) and sequence (the node at the end).
    """
    whole = Window.partitionBy("family", "conv_id").orderBy("place")
    upto = whole.rowsBetween(Window.unboundedPreceding, 0)
    numbered = turns.withColumn("depth", F.row_number().over(whole) - 1)

    def chained(i: int) -> Column:
        # A turn's hash takes in its depth, so the combined hash depends on the order of the turns.
        return F.bit_xor(F.xxhash64("depth", F.col("turn_hash")[i], F.lit(i))).over(upto)

    named = numbered.withColumn("node", F.struct(chained(0).alias("a"), chained(1).alias("b")))
    onwards = whole.rowsBetween(0, Window.unboundedFollowing)
    return named.select(
        "conv_id", "depth", "node", F.lag("node").over(whole).alias("parent"), "n_bytes",
        F.sum("n_bytes").over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
        F.sum("n_bytes").over(upto).alias("read"),
        F.last("node").over(onwards).alias("sequence"),
    ).withColumn("rest", F.col("total") - F.col("read") + F.col("n_bytes")).drop("total", "read")


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each sequence's list of ids, whose parts arrive in order."""
    current, digest, n, first = None, hashlib.sha256(), 0, None

    def done() -> pa.RecordBatch:
        columns = [[current[0]], [current[1]], [n], [first], [digest.hexdigest()]]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["a", "b", "weight", "first", "ends_sha256"])

    finished = []
    for batch in batches:
        for a, b, ids, size, lowest in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids", "n", "lowest"))):
            if (a, b) != current:
                if current:
                    finished.append(done())
                current, digest, n, first = (a, b), hashlib.sha256(), 0, lowest
            else:
                digest.update(b",")
            digest.update(ids.encode())
            n += size
        if finished:
            yield from pa.Table.from_batches(finished).combine_chunks().to_batches()
            finished = []
    if current:
        yield done()


def collapse_sequences(prefixes: DataFrame) -> DataFrame:
    """Group identical conversations: sequence, weight (how many), first (the smallest conv_id), ends_sha256.

    The digest is that of the ascending conv_ids, joined by commas. A list is sorted in many small parts, which
    one task then only reads through, so a frequent conversation needs no memory for its list.
    """
    ends = prefixes.filter(F.col("node") == F.col("sequence")).select("conv_id", "sequence.*")
    parts = ends.groupBy("a", "b", F.floor(F.col("conv_id") / _LIST_PART).alias("part")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids")
    )
    texts = parts.select(
        "a", "b", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"),
        F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("lowest"),
    )
    hashed = texts.repartition("a", "b").sortWithinPartitions("a", "b", "lowest").mapInArrow(
        _hash_lists, "a long, b long, weight long, first long, ends_sha256 string"
    )
    return hashed.select(F.struct("a", "b").alias("sequence"), "weight", "first", "ends_sha256")


def build_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of a conversation, from the rows of ``share_openings``.

    Columns: conv_id (the smallest that begins so), depth, parent_conv_id (the parent's conv_id, null for the root),
    n_convs, n_children, n_leaves, saved_tokens (over the node and all below: bytes of its last text, times
    conversations but one) and ends_sha256 (digest of the conversations that end there). No turns give no rows.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    prefixes = name_prefixes(turns).checkpoint()
    sequences = collapse_sequences(prefixes).checkpoint()
    # One conversation stands for all that equal it.
    weighted = prefixes.join(sequences.select(F.col("first").alias("conv_id"), "weight"), "conv_id")
    continued = weighted.filter(F.col("node") != F.col("sequence")).select(F.col("node").alias("sequence")).distinct()
    leaves = sequences.join(continued, "sequence", "left_anti").select(F.col("first").alias("conv_id"), F.lit(True).alias("leaf"))
    weighted = weighted.join(leaves, "conv_id", "left").checkpoint()

    # Each node's bytes are counted once by giving them to the smallest leaf below it. That leaf then has all
    # nodes on its way from some depth on, and the greatest rest among them is what it was given.
    leaf = F.when(F.col("leaf"), F.struct("conv_id", "rest"))
    nodes = weighted.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.any_value("depth").alias("depth"), F.any_value("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("rest")).alias("passed"), F.min(leaf).alias("keeper"),
    ).checkpoint()
    given = nodes.groupBy(F.col("keeper.conv_id").alias("conv_id")).agg(F.max("keeper.rest").alias("given"))
    distinct = weighted.filter("leaf").join(given, "conv_id").groupBy("node").agg(
        F.sum(F.least("rest", "given")).alias("distinct_bytes")
    )
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = sequences.select(F.col("sequence").alias("node"), "ends_sha256")
    return (
        nodes.join(distinct, "node").join(children, "node", "left").join(ends, "node", "left").join(parents, "parent", "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
            (F.col("passed") - F.col("distinct_bytes")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256"),
        )
    )
