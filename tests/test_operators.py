"""Generic operators: latest snapshot, dense keys, lookups, edit-distance matching and sketches."""

import os
import random

from pyspark.sql import functions as F

from starmart.operators.keys import add_dense_key
from starmart.operators.lookup import fits_broadcast, known_rows
from starmart.operators.similarity import within_distance
from starmart.operators.snapshots import latest_per_key
from starmart.operators.sketches import approx_distinct_per_column, approx_quantiles_by_group


def test_latest_snapshot_ignores_order_and_counts_distinct_rows(spark):
    rows = [
        ("A", "x", 1), ("A", "y", 3), ("A", "y", 3), ("A", "z", 3), ("A", None, 3),
        ("B", None, 1), ("B", "q", 0), ("C", "c", 5),
    ]
    df = spark.createDataFrame(rows, "k string, v string, t int")
    expected = {("A", "z", 3, 4), ("B", None, 1, 2), ("C", "c", 5, 1)}
    for parts in (1, 3, 7):
        shuffled = df.repartition(parts).orderBy(F.rand(parts))
        got = {tuple(r) for r in latest_per_key(shuffled, "k", "t", "n").select("k", "v", "t", "n").collect()}
        assert got == expected


def test_dense_keys_follow_natural_order_whatever_the_partitioning(spark):
    keys = [f"K{random.Random(1).randint(0, 10**6) + i:09d}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    want = {k: i + 1 for i, k in enumerate(sorted(keys))}
    for parts in (1, 5, 16):
        keyed = add_dense_key(df.repartition(parts), "k", "sk", partitions=parts)
        assert dict(keyed.select("k", "sk").collect()) == want
        assert known_rows(keyed) == len(keys)


def test_dense_keys_start_and_composite_order(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("z", 1)], "k string, day int")
    keyed = add_dense_key(df, ["day", "k"], "sk", dtype="bigint", start=11)
    assert sorted(keyed.select("k", "sk").collect()) == [("a", 12), ("b", 13), ("z", 11)]


def test_broadcast_only_under_the_bound(spark):
    df = spark.range(10)
    assert fits_broadcast(df, max_rows=10)
    assert not fits_broadcast(df, max_rows=9)
    assert fits_broadcast(df, bound_rows=3, max_rows=5)


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_edit_distance_candidates_match_brute_force(spark):
    rng = random.Random(7)
    base = ["LOJA PET ABC", "LOJA PET ABD", "LOJA PET XYZ NORTE", "LOJA  PET ABC", "AB", "A", ""]
    left = base + ["".join(rng.choice("AB C") for _ in range(rng.randint(0, 6))) for _ in range(40)]
    right = base + ["".join(rng.choice("AB C") for _ in range(rng.randint(0, 6))) for _ in range(40)]
    ldf = spark.createDataFrame([(s,) for s in set(left)], "a string")
    rdf = spark.createDataFrame([(s,) for s in set(right)], "b string")
    got = {(r.a, r.b, r.distancia) for r in within_distance(ldf, "a", rdf, "b", 2).collect()}
    want = {(a, b, levenshtein(a, b)) for a in set(left) for b in set(right) if levenshtein(a, b) <= 2}
    assert got == want


def test_approx_distinct_and_quantiles_within_bounds(spark, data_dir):
    orders = spark.read.parquet(os.path.join(data_dir, "sf0.01", "order_extract.parquet"))
    keys = {"category": F.upper(F.coalesce("category", F.lit(""))), "store_name": F.coalesce("store_name", F.lit(""))}
    est = dict(approx_distinct_per_column(orders, keys, "c", "n").collect())
    for name, expr in keys.items():
        exact = orders.select(expr.alias("v")).distinct().count()
        assert abs(est[name] - exact) <= 0.05 * exact
    values = spark.createDataFrame([("g", i % 97) for i in range(5000)], "g string, v int")
    row = approx_quantiles_by_group(values, "g", "v", {"med": 0.5}, "n").first()
    ordered = sorted(i % 97 for i in range(5000))
    ranks = [r + 1 for r, v in enumerate(ordered) if v == row.med]
    assert row.n == 5000 and any(abs(r - 2500) <= 51 for r in ranks)
