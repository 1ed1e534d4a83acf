"""Incremental maintenance: the order fact merged batch by batch, and Type 1 store changes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import add_dense_key
from starmart.operators.ranged import RangedTable
from starmart.plans import dimensions, schemas
from starmart.plans.stored_fact import StoredFact, row_hash
from starmart.plans.warehouse import RawTables

ORDER_COLUMNS = [f.name for f in schemas.ORDER_EXTRACT.fields]
DEFAULT_ORDER_CUTOFF = "2024-03-01"
DEFAULT_REGISTRY_CUTOFF = "2023-09-01"


def _max_key(df: DataFrame, key: str) -> int:
    row = df.agg(F.max(key)).first()
    return 0 if row is None or row[0] is None else int(row[0])


def upsert_order_fact_by_day(
    spark: SparkSession, raw: RawTables, root: str, cutoff: str = DEFAULT_ORDER_CUTOFF, days_per_merge: int | None = None
) -> DataFrame:
    """Initial load before ``cutoff``, then one batch per extraction day, merged in day order; returns the stored fact.

    A day counts as applied as long as its rows are those that were merged, so rows delivered late for it
    still get in, and a rerun over the same rows only reads them. ``days_per_merge`` groups consecutive pending
    days into one merge (the result is the same as applying them one by one); ``None`` merges all at once.
    """
    stored = StoredFact(
        spark, os.path.join(root, "fato"), raw.store_alias,
        dimensions.build_store_dim(raw.store_registry), dimensions.build_category_dim(raw.order_extract),
    )
    stored.refresh_keys()
    initial = F.col("extracted_at") < F.lit(cutoff).cast("timestamp_ntz")
    day = F.when(initial, F.lit("initial load")).otherwise(F.col("extracted_at").cast("date").cast("string"))
    rows = raw.order_extract.withColumn("_batch", F.when(initial, F.lit("")).otherwise(day))
    content = F.sum(row_hash(*ORDER_COLUMNS).cast("decimal(38,0)"))
    found = rows.groupBy("_batch").agg(F.concat_ws(" ", F.first(day), F.count("*"), content).alias("name")).collect()
    applied = stored.table.batches()
    pending = sorted((r["_batch"], r["name"]) for r in found if r["name"] not in applied)
    if pending and pending[0][0] == "":
        groups = [pending[:1]]
        pending = pending[1:]
    else:
        groups = []
    step = days_per_merge or max(len(pending), 1)
    groups += [pending[i : i + step] for i in range(0, len(pending), step)]
    for group in groups:
        stored.merge(rows.where(F.col("_batch").isin([b for b, _ in group])), [name for _, name in group], "_batch")
    return stored.read()


def merge_store_dim(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """Type 1 merge: changed stores take their latest attributes and keep their key; new stores are appended."""
    known = dim.where(F.col("sk_loja") != -1)
    unknown = dim.where(F.col("sk_loja") == -1)
    latest = dimensions.store_rows(changes)
    start = _max_key(known, "sk_loja") + 1
    kept = known.join(latest.select("cod_loja"), "cod_loja", "left_anti")
    updated = latest.join(known.select("cod_loja", "sk_loja"), "cod_loja")
    fresh = add_dense_key(latest.join(known.select("cod_loja"), "cod_loja", "left_anti"), "cod_loja", "sk_loja", start=start)
    cols = [f.name for f in schemas.DIM_LOJA.fields]
    return (
        kept.select(*cols)
        .unionByName(updated.select(*cols))
        .unionByName(fresh.select(*cols))
        .unionByName(unknown.select(*cols))
    )


def merge_store_dim_changes(
    spark: SparkSession, raw: RawTables, root: str, cutoff: str = DEFAULT_REGISTRY_CUTOFF
) -> DataFrame:
    """Initial store dimension from versions before ``cutoff``, then the registry's current state merged.

    Every run merges again, so versions that were delivered since the last run are never missed; a run that
    changes no store writes nothing.
    """
    table = RangedTable(spark, os.path.join(root, "dim_loja"), "cod_loja")
    everything = table.range_of(1 << 20)  # the dimension is small enough to be one range
    if table.last_commit() is None:
        before = raw.store_registry.where(F.col("updated_at") < F.lit(cutoff).cast("timestamp_ntz"))
        table.commit(dimensions.build_store_dim(before), everything, ["initial"], {}, {"rows": F.count("*")})
    current = table.read()
    merged = merge_store_dim(current, raw.store_registry)
    if merged.exceptAll(current).isEmpty():
        return current
    table.commit(merged, everything, ["registry"], {}, {"rows": F.count("*")})
    return table.read()
