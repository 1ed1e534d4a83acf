"""Edit-distance matching without comparing all pairs.

Candidates come from deletion neighbourhoods: if two strings are within edit
distance ``k``, deleting at most ``k`` characters from each yields a common
string.  Both sides are expanded to their deletion variants (only strings
whose length is within ``k`` of some string on the other side), joined on the
variant, and each candidate pair is then scored exactly with the built-in
``levenshtein``.  The join is an equi-join, so it partitions like any other;
no cartesian product is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deletion_variants(df: DataFrame, col: str, k: int, out: str = "_variant") -> DataFrame:
    """Rows of ``df`` repeated once per distinct string reachable by deleting up to ``k`` characters."""
    current = df.withColumn(out, F.col(col))
    levels = [current]
    for _ in range(k):
        step = current.select(
            "*", F.explode(F.sequence(F.lit(1), F.greatest(F.length(out), F.lit(1)))).alias("_pos")
        ).where(F.length(out) > 0)
        current = step.withColumn(
            out, F.concat(F.substring(out, 1, F.col("_pos") - 1), F.substring(out, F.col("_pos") + 1, 1 << 30))
        ).drop("_pos")
        levels.append(current)
    union = levels[0]
    for lvl in levels[1:]:
        union = union.unionByName(lvl)
    return union.distinct()


def within_distance(left: DataFrame, left_col: str, right: DataFrame, right_col: str, k: int) -> DataFrame:
    """All (left row, right row) pairs with ``levenshtein(left_col, right_col) <= k``, with ``distancia``."""
    lengths = right.select(F.length(right_col).alias("_len")).distinct()
    shifts = F.explode(F.sequence(F.length(left_col) - k, F.length(left_col) + k)).alias("_len")
    eligible = left.select("*", shifts).join(lengths, "_len", "left_semi").drop("_len").distinct()
    lv = deletion_variants(eligible, left_col, k)
    rv = deletion_variants(right, right_col, k)
    pairs = lv.join(rv, "_variant").drop("_variant").distinct()
    scored = pairs.withColumn("distancia", F.levenshtein(F.col(left_col), F.col(right_col)))
    return scored.where(F.col("distancia") <= k)
