"""Contiguous shards of nearly equal byte size.

Rows are range-partitioned by their order columns. One total per partition gives every
partition its global offset; running sums inside the partitions then give every row its global
start byte, and equal cuts of the byte axis give its shard. No task sees more than one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def assign_shards(rows: DataFrame, size: Column, order: list[str], shards: int) -> DataFrame:
    """Give every row the columns ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    Shards are contiguous in ``order`` and differ from an equal share by less than one row's size.
    Rows that tie on ``order`` keep some fixed order by size. A null size counts as 0. Columns of
    ``rows`` that are already called size, shard or slot are replaced. An empty input gives no rows.
    The rows pass through a checkpoint, so keep large columns out and join them by key later.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    kept = [c for c in rows.columns if c.lower() not in {"size", "shard", "slot"}]
    packed = rows.select(
        F.struct(*kept).alias("kept"),
        F.struct(*order).alias("place"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
    )
    ranged = packed.repartitionByRange("place", "size").withColumn("part", F.spark_partition_id()).checkpoint()

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("first_byte"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_row"),
        F.greatest(F.ceil(F.sum("bytes").over(Window.partitionBy()) / F.lit(shards)), F.lit(1)).alias("share"),
    )
    inside = Window.partitionBy("part").orderBy("place", "size")
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        ranged.join(F.broadcast(offsets), "part")
        .withColumn("start", F.col("first_byte") + F.sum("size").over(upto) - F.col("size"))
        .withColumn("row", F.col("first_row") + F.row_number().over(inside))
        .withColumn("shard", F.least(F.floor(F.col("start") / F.col("share")), F.lit(shards - 1)).cast("int"))
    )
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "kept.*", "size", "shard", (F.col("row") - F.col("first")).alias("slot")
    )


def write_shards(rows: DataFrame, path: str) -> None:
    """Write sharded rows as Parquet, one folder per shard, each in slot order."""
    ranged = rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ranged.write.partitionBy("shard").parquet(path)
