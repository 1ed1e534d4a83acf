"""Generic data-quality checks: counts, blanks, distinct spellings, keys and reconciliation.

Checks on one table share one scan: each is a single aggregate whose result is
a handful of rows; only those reach the driver when a caller collects them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_row(one_row: DataFrame, labels: Sequence[tuple[str, str]], name_col: str, value_col: str, dtype: str = "bigint") -> DataFrame:
    """Turn one wide row into ``(name, value)`` rows; ``labels`` pairs output names with columns."""
    arr = F.array(
        *[F.struct(F.lit(label).alias(name_col), F.col(c).cast(dtype).alias(value_col)) for label, c in labels]
    )
    return one_row.select(F.explode(arr).alias("_r")).select(f"_r.{name_col}", f"_r.{value_col}")


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "tabela", value_col: str = "linhas") -> DataFrame:
    """``(name, rows)`` for each table, repeated rows each counted."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias(value_col)).select(F.lit(name).alias(name_col), value_col)
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_per_column(df: DataFrame, keys: Mapping[str, Column], name_col: str, value_col: str) -> DataFrame:
    """Exact distinct count of an expression per column.

    The values are stacked to ``(column, value)`` pairs and de-duplicated with a
    map-side combine, so repeated values are collapsed before the shuffle and a
    column with a hot value never lands whole in one task.
    """
    arr = F.array(*[F.struct(F.lit(n).alias("c"), k.alias("v")) for n, k in keys.items()])
    pairs = df.select(F.explode(arr).alias("_p")).select("_p.c", "_p.v")
    counted = pairs.distinct().groupBy("c").agg(F.count(F.lit(1)).cast("bigint").alias(value_col))
    names = df.sparkSession.createDataFrame([(n,) for n in keys], "c string")
    return (
        names.join(counted, "c", "left")
        .select(F.col("c").alias(name_col), F.coalesce(F.col(value_col), F.lit(0)).cast("bigint").alias(value_col))
    )


def count_matching(df: DataFrame, checks: Sequence[tuple[str, Column]], name_col: str, value_col: str) -> DataFrame:
    """``(name, rows where the condition holds)`` for each check, in one pass."""
    one = df.agg(*[F.count_if(cond).alias(f"_c{i}") for i, (_, cond) in enumerate(checks)])
    return stack_row(one, [(n, f"_c{i}") for i, (n, _) in enumerate(checks)], name_col, value_col)


def orphan_count(fact: DataFrame, key: str, dim_keys: DataFrame) -> Column:
    """Scalar: fact rows whose non-NULL ``key`` has no row in ``dim_keys`` (one column, same name)."""
    per_key = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.join(dim_keys, key, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint")).scalar()


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur more than once, with their counts."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
