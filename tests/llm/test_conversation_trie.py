"""The conversation trie against a plain version; all conversations are made up for the test."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.llm import prefix_trie, queries

COLUMNS = "conv_id long, turn int, role string, text string, node int, depth string"


def conversations():
    """Few distinct turns, so that many conversations share their beginnings; ties, nulls and copies included."""
    r, rows = random.Random(4), []
    for conv_id in [*range(60), 103, 1_000_000]:
        turns = [(turn, r.choice(["user", "bot"]), r.choice(["hi", "é", "go on", ""])) for turn in range(r.randint(1, 5))]
        if conv_id % 7 == 0:
            turns += [(None, None, None), (2, "user", None), turns[0]]
        rows += [(conv_id, *turn, 7, "x") for turn in turns]
    same = [(conv_id, turn, "user", "the same", 7, "x") for conv_id in range(5000, 5100, 5) for turn in range(3)]
    return [*rows, *same, (5, 9, "bot", "long " * 50_000, 7, "x")]


def plain_trie(rows):
    own = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        own[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    own = {k: [turn[1:] for turn in sorted(v)] for k, v in own.items()}
    full = {}
    for k, turns in own.items():
        shared = zlib.crc32(str(k).encode()) % 9
        full[k] = tuple(own.get(k - k % 5, [])[:shared] + turns[shared:])
    members, children = defaultdict(list), defaultdict(list)
    for k, turns in sorted(full.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(k)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        n = len(members[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((n - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(k) for k in members[node] if len(full[k]) == len(node))
        parent = members[node[:-1]][0] if node else None
        found.add((members[node][0], len(node), parent, n, len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("rows", [conversations(), [], [(3, 0, "user", "alone", 7, "x")]], ids=["many", "none", "one"])
def test_trie_equals_a_plain_one(spark, scratch, rows):
    spark.createDataFrame([*rows, (None, 0, "user", "nobody's", 7, "x")], COLUMNS).write.parquet(f"{scratch}/conversations.parquet")
    got = [tuple(r) for r in queries.build_conversation_trie(spark, scratch).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(rows)


def test_long_lists_of_ends_are_hashed_in_order(spark):
    """Lists that span many parts, with ids far apart."""
    ids = [*range(9_990, 30_000), 10**12]
    turns = spark.createDataFrame([(i,) for i in ids], "conv_id long").select("conv_id", F.lit(0).alias("turn"), F.lit("user").alias("role"), F.lit("hi").alias("text"))
    prefixes = prefix_trie.name_prefixes(prefix_trie.share_openings(prefix_trie.order_turns(turns), F.col("conv_id"), F.lit(0)))
    row = prefix_trie.collapse_sequences(prefixes).first()
    assert (row.weight, row.first) == (len(ids), ids[0])
    assert row.ends_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
