"""Surrogate keys and unknown members.

Dense keys ``1..n`` in natural-key order are assigned without a global window
(which would move every row into one task).  Rows are range-partitioned and
sorted on the natural key, each row's position inside its partition is taken,
and the result is checkpointed so that the partition layout is fixed once and
survives executor loss.  The per-partition row counts (one number per
partition, bounded by the partition count and not by the data) give each
partition its offset, applied as a literal array indexed by partition id.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starmart.operators.lookup import known_rows, remember_rows
from starmart.session import ensure_checkpoint_dir

_PART = "_sk_part"
_POS = "_sk_pos"


def add_dense_key(
    df: DataFrame,
    order_by: Sequence[str] | str,
    name: str,
    dtype: str = "int",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering rows ``start..`` densely by ``order_by`` (unique per row).

    With a unique natural key the surrogate is repeatable whatever the input
    partitioning.  ``partitions`` defaults to the session's shuffle partition
    count.  The row count becomes known as a by-product and is remembered as
    a size bound for later lookups.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = [F.col(k).asc_nulls_first() for k in keys]
    ranged = (
        df.repartitionByRange(n, *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.col(_PART).cast("long") * F.lit(1 << 33))
        .checkpoint(eager=True)
    )
    sizes = dict(ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect())
    counts = [sizes.get(p, 0) for p in range(n)]
    offsets = [0, *itertools.accumulate(counts)][:n]
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PART) + 1)
    keyed = ranged.select((offset + F.col(_POS) + F.lit(start)).cast(dtype).alias(name), *df.columns)
    return remember_rows(keyed, sum(counts))


def add_unknown_member(dim: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Append the unknown-member row; columns not named in ``values`` are NULL."""
    spark = dim.sparkSession
    schema = StructType([StructField(f.name, f.dataType, True) for f in dim.schema.fields])
    row = spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)
    return remember_rows(dim.unionByName(row), None if (n := known_rows(dim)) is None else n + 1)

