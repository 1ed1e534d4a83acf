"""Reading the raw extracts and building, writing and loading the warehouse.

Build order follows the real dependencies: the region dimension before the
bridge, the store and category dimensions before the fact.  Every table is
replaced as a whole, so a rebuild gives identical tables and never appends.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import dimensions, fact, schemas
from starmart.sources.staging import read_declared
from starmart.sources.tables import refresh_table

TABLES = ("dim_tempo", "dim_loja", "dim_categoria", "dim_praca", "bridge_loja_praca", "fato_pedido")


@dataclass
class RawTables:
    order_extract: DataFrame
    store_registry: DataFrame
    store_region_map: DataFrame
    store_alias: DataFrame


def read_raw(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> RawTables:
    """The four extracts of ``source_dir`` (``<name>.parquet`` each) with declared schemas."""
    return RawTables(
        **{
            name: read_declared(spark, os.path.join(source_dir, f"{name}.{fmt}"), schema, fmt)
            for name, schema in schemas.RAW_SCHEMAS.items()
        }
    )


class Warehouse:
    """The six tables by name.

    A table may be given as a DataFrame or as a function building it; a built
    table is kept, so each dimension is keyed at most once, and a report that
    needs only some tables never builds the others.
    """

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        unknown = set(tables) - set(TABLES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self._sources = dict(tables)
        self._built: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._built:
            src = self._sources[name]
            self._built[name] = src if isinstance(src, DataFrame) else src()
        return self._built[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}


def build_warehouse_frames(
    spark: SparkSession, raw: RawTables, with_order_key: bool = False
) -> Warehouse:
    """All six tables, each built on first use in dependency order.

    Dimensions are keyed (and so materialised) when first needed; the fact
    stays a lazy plan over the raw extract and the keyed dimensions.
    """
    wh: Warehouse

    def fato() -> DataFrame:
        return fact.build_order_fact(
            raw.order_extract, raw.store_alias, wh.dim_loja, wh.dim_categoria, with_order_key=with_order_key
        )

    wh = Warehouse(
        dim_tempo=lambda: dimensions.build_calendar_dim(spark),
        dim_loja=lambda: dimensions.build_store_dim(raw.store_registry),
        dim_categoria=lambda: dimensions.build_category_dim(raw.order_extract),
        dim_praca=lambda: dimensions.build_region_dim(raw.store_region_map),
        bridge_loja_praca=lambda: dimensions.build_bridge(raw.store_region_map, wh.dim_praca),
        fato_pedido=fato,
    )
    return wh


def write_warehouse(wh: Warehouse, root: str) -> dict[str, str]:
    """Write every table under ``root`` (one folder per table), replacing what was there."""
    return {name: refresh_table(df, os.path.join(root, name)) for name, df in wh.tables().items()}


def load_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(**{name: spark.read.parquet(os.path.join(root, name)) for name in TABLES})


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``(tabela, linhas)`` per table, each count its own small aggregate."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(name).alias("tabela"), "linhas")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_warehouse(spark: SparkSession, raw: RawTables, root: str) -> DataFrame:
    """Build and write the six tables; returns ``(tabela, linhas)`` read back from storage."""
    write_warehouse(build_warehouse_frames(spark, raw, with_order_key=True), root)
    return table_counts(spark, load_warehouse(spark, root).tables())
