"""Writing and reading warehouse tables.

A table is a Parquet folder replaced as a whole on every write, so a step can
be rerun and never appends a second copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def refresh_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> str:
    """Replace the table at ``path`` with ``df`` (drop, create and insert in one write)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
