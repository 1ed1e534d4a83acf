"""Reduce re-sent snapshots to the current row per business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_of(columns: Sequence[str], key: str, version_col: str) -> F.Column:
    """A row's columns but the key, in the order that tells the later of two versions of a key."""
    return F.struct(version_col, *[c for c in columns if c not in (key, version_col)])


def latest_per_key(
    df: DataFrame,
    key: str,
    version_col: str,
    count_col: str | None = "snapshots",
    tie_columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version_col``.

    Ties on the version are broken by the remaining columns compared left to
    right in table order (NULL lowest), so the result never depends on input
    order or partitioning.  ``count_col`` (optional) counts the distinct rows
    each key has, exact repeats counted once.

    Plan: the rows are shuffled by ``key`` and then aggregated with ``max(struct(version, ...))``.
    This aggregation sorts its rows. A key has few versions, so combining them before the shuffle would save
    little and sort every input split, which takes memory by the split's size; after the shuffle a task sorts
    one partition.
    """
    cols = df.columns
    ties = list(tie_columns) if tie_columns is not None else [c for c in cols if c not in (key, version_col)]
    rest = [c for c in cols if c not in ties and c not in (key, version_col)]
    ordered = F.struct(*[F.col(c) for c in [version_col, *ties, *rest]])
    aggs = [F.max(ordered).alias("_latest")]
    if count_col:
        aggs.append(F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias(count_col))
    grouped = df.repartition(key).groupBy(key).agg(*aggs)
    out = [F.col(key)] + [F.col(f"_latest.{c}").alias(c) for c in cols if c != key]
    if count_col:
        out.append(F.col(count_col).cast("bigint"))
    return grouped.select(*out)
