"""Exact Jaccard join of word shingles, by adaptive prefixes that must match several times.

All shingles have one global order, rare ones first. If two sets are similar enough, the first
``n - overlap + k`` shingles of each share at least k. Each document picks its own k by cost: a longer
prefix has more shingles to look up, but more of them must agree before a pair is compared. A pair
needs the smaller k of its two documents, and only counts shingles within the prefixes that its own
two sizes ask for.

Copies with equal shingle sets are one node. To avoid all pairs of a large group, nodes are first
compared only with a few nodes at each shingle; what that links is one group. Then nodes outside the
main group at a shingle try a bounded number of its members, since one link is enough to join it. Only pairs
across groups remain, and all of those are compared, so no link between groups is lost. Before two sets are fetched,
small bit maps of them are compared: every bit that differs stands for a shingle that only one of them has.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.hashing import mix, slices, word_hashes
from starmart.session import ensure_checkpoint_dir, shared_dir

SHINGLE_WORDS = 5
PERCENT = 80
#: Counters for shingle frequencies, which only steer the order and the prefix lengths.
COUNTERS = 1 << 15
#: What comparing a candidate costs, when looking up a shingle costs 1.
CANDIDATE_COST = 8
#: Nodes that a node tries at each shingle before it is compared with all of other groups.
TRIALS = 4
#: Members of a shingle's main group that other nodes try, about. Copies with changes of their own may be similar to few of the others.
MEMBERS = 32
#: Shingles of the corpus for each shard in which postings are searched for shared shingles: more text, more shards.
SHARD_SHINGLES = 1 << 22
#: A shingle that the counters show in so many more documents than usual is taken for shared without a search.
HOT = 1_000
#: Shingle sets that every task may hold when pairs are compared.
BROADCAST_BYTES = 24 << 20
#: Bits of the set that tells which nodes' shingles are needed; a full one only costs time.
NODE_BITS = 1 << 22


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted. A text with fewer words has one shingle, a blank one none."""
    for part in slices(texts):
        yield from _shingle_sets(part, words)


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    hashes, bounds = word_hashes(texts)
    factors = mix(np.arange(1, words + 1, dtype=np.uint64))
    count = max(len(hashes) - words + 1, 0)
    shingles = np.zeros(count, np.uint64)
    for k in range(words):
        shingles += hashes[k : k + count] * factors[k]
    shingles = mix(shingles)
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= words:
            yield np.unique(shingles[first : last - words + 1])
        else:
            part = hashes[first:last]
            yield mix((part * factors[: len(part)]).sum(keepdims=True) + np.uint64(len(part)))[: len(part)]


def _node(shingles: np.ndarray) -> int | None:
    """One number for a whole shingle set."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0]) if len(shingles) else None


def _bit_map(shingles: np.ndarray) -> np.ndarray:
    """The set as two to four bits per shingle, at least 64 and a power of two; a hash's last bits name its bit."""
    bits = np.zeros(max(64, 2 << max(len(shingles) - 1, 0).bit_length()), bool)
    bits[(shingles % np.uint64(len(bits))).astype(np.int64)] = True
    return np.packbits(bits).view(np.int64)


def _profile(words: int):
    """Per document its set size, node and bit map; per task one more row with its shingle counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sizes, nodes, maps = [], [], []
            for shingles in shingle_sets(batch["text"], words):
                sizes.append(len(shingles))
                maps.append(_bit_map(shingles))
                nodes.append(_node(shingles))
                counts += np.bincount((shingles >> np.uint64(49)).astype(np.int64), minlength=COUNTERS)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "node": pa.array(nodes, pa.int64()),
                "bits": pa.array(maps, pa.list_(pa.int64())), "counts": pa.nulls(len(sizes), pa.list_(pa.int64())),
            })
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.nulls(1, pa.int64()), "n_shingles": pa.nulls(1, pa.int64()), "node": pa.nulls(1, pa.int64()),
            "bits": pa.nulls(1, pa.list_(pa.int64())), "counts": pa.array([counts], pa.list_(pa.int64())),
        })

    return run


def _prefix(shingles: np.ndarray, excess: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A set's prefix in the global order, which of it is hot, and how many of its shingles a partner must share."""
    n = len(shingles)
    overlap = -(-percent * n // 100)
    longest = n - overlap + max(overlap // 8, 1)
    others = excess[shingles >> np.uint64(49)]
    rarity = np.log2(others + 1).astype(np.uint64)
    keys = (rarity << np.uint64(57)) | (shingles >> np.uint64(7))
    order = np.argsort(keys) if longest >= n else np.argpartition(keys, longest - 1)[:longest]
    order = order[np.argsort(keys[order])]
    # Each shingle brings one partner besides those that the counts show; a partner must come up often enough.
    partners = np.cumsum(others[order] + 1)[n - overlap :]
    matches = np.arange(1, len(partners) + 1)
    best = int(np.argmin(partners * (1 + CANDIDATE_COST / matches)))
    prefix = order[: n - overlap + best + 1]
    return keys[prefix], others[prefix] > HOT, best + 1


_POSTINGS = "shard int, keys binary, places binary, far binary, times binary, nodes binary, sizes binary, matches binary"


def _postings(words: int, percent: int, excess: np.ndarray, shards: int):
    """The prefix shingles of every node, once per task, packed by shard.

    A shard has all postings of its shingles, so it can tell which are shared. Those of hot shingles
    would fill it; they go to further shards by their node.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            prefixes, hot, nodes, held = [], [], [], 0
            for shingles in shingle_sets(batch["text"], words):
                node = _node(shingles)
                if node is None or node in known:
                    continue
                known.add(node)
                prefix, frequent, least = _prefix(shingles, excess, percent)
                prefixes.append(prefix)
                hot.append(frequent)
                nodes.append((node, len(shingles), least))
                held += len(prefix)
                if held > 1 << 18:
                    yield _packed(prefixes, hot, nodes, shards)
                    prefixes, hot, nodes, held = [], [], [], 0
            if nodes:
                yield _packed(prefixes, hot, nodes, shards)

    return run


def _packed(prefixes: list[np.ndarray], hot: list[np.ndarray], nodes: list[tuple[int, int, int]], shards: int) -> pa.RecordBatch:
    """A row per shard: its shingles and their places in their sets' order, from 1, then its nodes and their number of shingles there."""
    keys, frequent = np.concatenate(prefixes), np.concatenate(hot)
    node, size, least = (np.array(column, np.int64) for column in zip(*nodes))
    owner = np.repeat(np.arange(len(nodes)), [len(p) for p in prefixes])
    place = np.concatenate([np.arange(1, len(p) + 1) for p in prefixes])
    home = keys % np.uint64(shards)
    # Two shingles of a shard with the same 32 bits count as one, which can only add pairs to compare.
    keys = home << np.uint64(32) | keys >> np.uint64(25) & np.uint64(0xFFFFFFFF)
    shard = np.where(frequent, shards + node[owner] % shards, home.astype(np.int64))
    order = np.argsort(shard, kind="stable")
    keys, owner, place, shard = keys[order], owner[order], place[order], shard[order]
    runs = np.flatnonzero(np.append(True, (shard[1:] != shard[:-1]) | (owner[1:] != owner[:-1])))
    times, owner = np.diff(np.append(runs, len(keys))), owner[runs]
    found, first = np.unique(shard, return_index=True)
    cuts = np.append(first, len(keys))
    run_cuts = np.searchsorted(runs, cuts)
    per_key = {"places": (place & 0xFFFF).astype("<u2"), "far": (place >> 16).astype("<u2")}
    per_node = {"times": times.astype("<u4"), "nodes": node[owner], "sizes": size[owner].astype("<u4"), "matches": least[owner].astype("<u4")}
    columns = {"shard": pa.array(found, pa.int32()), "keys": pa.array(
        [keys[a:b].astype("<u8" if k >= shards else "<u4").tobytes() for k, a, b in zip(found, cuts[:-1], cuts[1:])], pa.binary()
    )}
    for ends, of in ((cuts, per_key), (run_cuts, per_node)):
        for name, values in of.items():
            columns[name] = pa.array([values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def _shared(shards: int):
    """(shingle, node, n, matches, place) of a shard's shingles that several nodes have, once per node."""

    def run(rows: pa.Table) -> pa.Table:
        def column(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(rows[name].to_pylist()), kind)

        shard = rows["shard"][0].as_py()
        is_hot = shard >= shards
        keys = column("keys", "<u8").view(np.int64) if is_hot else shard << 32 | column("keys", "<u4").astype(np.int64)
        times = column("times", "<u4")
        node = np.repeat(column("nodes", "<i8"), times)
        order = np.lexsort((node, keys))
        keys, node = keys[order], node[order]
        new_key = np.append(True, keys[1:] != keys[:-1])
        # Copies from other tasks repeat a node; only another node makes a shingle shared.
        once = np.flatnonzero(new_key | np.append(True, node[1:] != node[:-1]))
        alone = new_key[once] & np.append(new_key[once][1:], True)
        kept = once if is_hot else once[~alone]
        at = order[kept]
        return pa.table({
            "shingle": keys[kept], "node": node[kept],
            "n": np.repeat(column("sizes", "<u4"), times)[at].astype(np.int64),
            "matches": np.repeat(column("matches", "<u4"), times)[at].astype(np.int64),
            "place": column("places", "<u2")[at].astype(np.int64) | column("far", "<u2")[at].astype(np.int64) << 16,
        })

    return run


def _sets(words: int, needed: np.ndarray):
    """(node, shingles) of the documents whose bit is set, eight bits in a byte, once per node and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            found = {}
            bits = batch["doc_id"].fill_null(0).to_numpy() % NODE_BITS
            chosen = (needed[bits >> 3] >> (7 - (bits & 7))) & 1 > 0
            for shingles in shingle_sets(batch["text"].filter(pa.array(chosen)), words):
                node = _node(shingles)
                if node is not None and node not in known:
                    known.add(node)
                    found[node] = shingles.view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "node": pa.array(list(found), pa.int64()), "shingles": pa.array(list(found.values()), pa.list_(pa.int64())),
            })

    return run


def _written(rows: DataFrame) -> DataFrame:
    """The rows as a table in the shared folder, which takes far less room than a checkpoint of them."""
    path = f"{shared_dir(rows.sparkSession)}/near-duplicates-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough. Only the sets of nodes in possible pairs are built and moved."""
    pairs = _possible(pairs, nodes, percent).checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().checkpoint()
    firsts = nodes.select("node", "first").join(wanted, "node").select("node", F.pmod("first", F.lit(NODE_BITS)).alias("bit"))
    needed = np.zeros(NODE_BITS, bool)
    needed[firsts.select("bit").distinct().toArrow()["bit"].to_numpy().astype(int)] = True
    sets = texts.mapInArrow(_sets(words, np.packbits(needed)), "node long, shingles array<long>").join(wanted, "node", "left_semi")
    sets = _written(sets.dropDuplicates(["node"]))
    # Many pairs of few small sets would carry a set each through a shuffle; sets of known size can stay put.
    total = sets.agg(F.coalesce(F.sum(F.size("shingles") + 4), F.lit(0))).first()[0]
    if total * 8 <= BROADCAST_BYTES:
        sets = F.broadcast(sets)
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    compared = pairs.join(left, "a").join(right, "b").withColumn("both", F.size(F.array_intersect("of_a", "of_b")))
    return compared.filter(100 * F.col("both") >= percent * (F.size("of_a") + F.size("of_b") - F.col("both"))).select("a", "b")


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose bit maps allow the similarity; a pair that has it always stays.

    Similar sets of sizes n and m differ in at most ``(100 - percent) * (n + m) / (100 + percent)``
    shingles, and their maps in no more bits than that.
    """
    left = nodes.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("bits").alias("of_a"))
    right = nodes.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("bits").alias("of_b"))

    def folded(bits: str, other: str) -> Column:
        """The map in the size of the other, if that is half of its own; null if it is even smaller."""
        half = F.size(other)
        halves = F.slice(bits, 1, half), F.slice(bits, half + 1, half)
        fold = F.when(F.size(bits) == 2 * half, F.zip_with(*halves, lambda x, y: x.bitwiseOR(y)))
        return F.when(F.size(bits) <= half, F.col(bits)).otherwise(fold)

    differing = F.coalesce(F.aggregate(
        F.zip_with(folded("of_a", "of_b"), folded("of_b", "of_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
        F.lit(0), lambda total, n: total + n,
    ), F.lit(0))
    spare = (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return pairs.join(left, "a").join(right, "b").filter((100 + percent) * differing <= spare).select("a", "b")


def _candidates(meetings: DataFrame, percent: int, enough: bool = True) -> DataFrame:
    """Pairs that met at enough shingles, or at any if not ``enough``, and whose sizes allow the similarity.

    ``meetings`` has a row per shared shingle: structs ``x`` and ``y`` of node, n, matches and place.
    Similar sets of sizes n and m share at least ``percent * (n + m) / (100 + percent)`` shingles, so a
    pair's prefixes are shorter than those kept for any partner. A copy with many changes of its own has
    only those in such a prefix, and doesn't meet the other copies at the text that they all share.
    """
    sizes = 100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")
    least = F.least("x.matches", "y.matches")

    def early(side: str) -> Column:
        spare = F.col(f"{side}.n") + least - F.col(f"{side}.place")
        return (100 + percent) * spare >= percent * (F.col("x.n") + F.col("y.n"))

    # Either node may be x, at each shingle anew.
    pair = F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")
    met = meetings.filter(sizes & early("x") & early("y")).groupBy(*pair)
    counted = met.agg(F.count("*").alias("shared"), F.min(least).alias("matches"))
    return (counted.filter("shared >= matches") if enough else counted).select("a", "b")


def _few(shared: DataFrame, trials: int) -> DataFrame:
    """(shingle, y): up to ``trials`` nodes of each shingle, picked so that most shingles of a group pick the same."""
    entry = F.struct("node", "n", "matches", "place")
    picked = F.array(*[F.min_by(entry, F.struct(F.xxhash64("node", F.lit(i)), "node")) for i in range(trials)])
    return shared.groupBy("shingle").agg(F.array_distinct(picked).alias("y")).withColumn("y", F.explode("y"))


def _with_few(shared: DataFrame, trials: int) -> DataFrame:
    """Meetings of every node with a few nodes at each of its shingles."""
    seekers = shared.select("shingle", F.struct("node", "n", "matches", "place").alias("x"))
    return seekers.join(_few(shared, trials), "shingle").filter("x.node != y.node").select("x", "y")


def _mixed(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of shingles at which several groups meet, with their group and the main one: that with most nodes there."""
    if groups.count() * 16 <= BROADCAST_BYTES:
        groups = F.broadcast(groups)
    grouped = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = grouped.groupBy("shingle", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("shingle").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"), F.max("size").alias("main_size"), F.count("*").alias("groups")
    )
    return _written(grouped.join(main.filter("groups > 1").drop("groups"), "shingle"))


def _across_groups(mixed: DataFrame, trials: int | None = None) -> DataFrame:
    """Meetings of nodes from different groups.

    The nodes of a shingle's main group never look for partners; all others do, so a large group costs
    only its strangers times its size. With ``trials``, they meet only about so many members of the main
    group. Those are drawn by a hash of the node, so that most shingles of a group have the same ones.
    """
    entry = F.struct("node", "n", "matches", "place")
    seekers = mixed.filter("component != main").select("shingle", entry.alias("x"), F.col("component").alias("of_x"))
    if trials:
        drawn = F.pmod(F.xxhash64("node", F.lit("member")), F.lit(1 << 20)) * F.col("main_size") < trials << 20
        return seekers.join(mixed.filter("component = main").filter(drawn).select("shingle", entry.alias("y")), "shingle").select("x", "y")
    others = mixed.select("shingle", entry.alias("y"), F.col("component").alias("of_y"), "main")
    once = (F.col("of_y") == F.col("main")) | (F.col("x.node") < F.col("y.node"))
    return seekers.join(others, "shingle").filter((F.col("of_x") != F.col("of_y")) & once).select("x", "y")


def group_near_duplicates(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """Return per document: doc_id (an integer), n_shingles and component_id.

    Documents are linked when their sets of distinct shingles have a Jaccard similarity of at least
    ``percent``. component_id is the smallest doc_id reachable by links. Null and blank texts have no
    shingles and are linked with nothing. Repeated rows stay and share a component. So do rows without a
    doc_id; their component_id is null if no linked row has a doc_id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, node long, bits array<long>, counts array<long>"
    profile = _written(texts.mapInArrow(_profile(words), schema))
    counted = profile.filter("counts is not null").select(F.posexplode("counts")).groupBy("pos").agg(F.sum("col").alias("n"))
    excess = np.zeros(COUNTERS, np.int64)
    for pos, n in counted.collect():
        excess[pos] = n
    usual, shards = excess.mean(), int(excess.sum()) // SHARD_SHINGLES + 1
    excess = np.maximum(excess - usual - 4 * np.sqrt(usual), 0).astype(np.int64)

    postings = texts.mapInArrow(_postings(words, percent, excess, shards), _POSTINGS)
    shared = _written(postings.groupBy("shard").applyInArrow(
        _shared(shards), "shingle long, node long, n long, matches long, place long"
    ))
    nodes = _written(profile.filter("node is not null").groupBy("node").agg(
        F.any_value("n_shingles").alias("n"), F.any_value("bits").alias("bits"), F.coalesce(F.min("doc_id"), F.lit(0)).alias("first")
    ))

    def linked(meetings: DataFrame, enough: bool) -> DataFrame:
        return _verified(_candidates(meetings, percent, enough), nodes, texts, percent, words).checkpoint()

    links = linked(_with_few(shared, TRIALS), enough=False)
    mixed = _mixed(shared, _written(connected_components(links)))
    links = links.unionByName(linked(_across_groups(mixed, MEMBERS), enough=True))
    mixed = _mixed(mixed.drop("component", "main", "main_size"), _written(connected_components(links)))
    groups = connected_components(links.unionByName(linked(_across_groups(mixed), enough=True)))

    placed = profile.filter("counts is null").join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component")
    )
    firsts = placed.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(firsts, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
