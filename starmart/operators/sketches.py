"""Approximate aggregates for very large inputs: HyperLogLog distinct counts and quantile sketches.

Both are mergeable sketches: each task builds a partial sketch, only sketches
are shuffled, so the cost does not depend on how skewed the groups are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.quality import stack_row


def approx_distinct_per_column(
    df: DataFrame, keys: Mapping[str, Column], name_col: str, value_col: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ distinct estimate of each key expression; ``rsd`` is the relative standard deviation."""
    one = df.agg(*[F.approx_count_distinct(k, rsd).alias(f"_d{i}") for i, k in enumerate(keys.values())])
    return stack_row(one, [(n, f"_d{i}") for i, n in enumerate(keys)], name_col, value_col, dtype="double")


def approx_quantiles_by_group(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: Mapping[str, float],
    count_col: str,
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact count and approximate quantiles (rank error about ``1/accuracy``) per group."""
    probs = list(quantiles.values())
    g = df.groupBy(group).agg(
        F.count(value).cast("bigint").alias(count_col),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    return g.where(F.col(count_col) > 0).select(
        group, count_col, *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(quantiles)]
    )
