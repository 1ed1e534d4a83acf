"""Shares, per-capita ratios and stage means over grouped facts.

Totals are uncorrelated scalar subqueries (``DataFrame.scalar()``), which Spark
runs once and inlines as a value; no cross join and no single-partition window
over the fact is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import round_ratio


def scalar_total(df: DataFrame, measure: str) -> Column:
    """The sum of ``measure`` over ``df`` as a scalar subquery column."""
    return df.agg(F.sum(measure)).scalar()


def share(measure: Column | str, total: Column, scale: int = 2, precision: int = 10) -> Column:
    """``100 * measure / total`` rounded half up from the exact ratio; NULL for a zero total."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return round_ratio(m * F.lit(100), total, scale, precision)


def sums_and_counts(columns: Sequence[str], prefix_sum: str = "_s_", prefix_n: str = "_n_") -> list[Column]:
    """Exact sum and non-NULL count of each column (partial-aggregation friendly)."""
    out: list[Column] = []
    for c in columns:
        out.append(F.sum(F.col(c).cast("decimal(38,0)")).alias(prefix_sum + c))
        out.append(F.count(c).alias(prefix_n + c))
    return out


def resum(columns: Sequence[str], prefix_sum: str = "_s_", prefix_n: str = "_n_") -> list[Column]:
    """Second-level aggregation of ``sums_and_counts`` outputs."""
    out: list[Column] = []
    for c in columns:
        out.append(F.sum(prefix_sum + c).alias(prefix_sum + c))
        out.append(F.sum(prefix_n + c).alias(prefix_n + c))
    return out
