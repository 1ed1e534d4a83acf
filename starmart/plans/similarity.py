"""Alias suggestions for store-name spellings that resolve to no store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import match_key
from starmart.operators.similarity import within_distance
from starmart.plans import cleansing, dimensions, fact
from starmart.plans.warehouse import RawTables

MAX_DISTANCE = 2


def unresolved_spellings(raw: RawTables, dim_loja: DataFrame) -> DataFrame:
    """Match keys of current orders' resolved names that found no store, with order counts."""
    current = fact.current_order_snapshots(raw.order_extract).drop("snapshots")
    resolved = cleansing.resolve_store_key(current, raw.store_alias, dim_loja)
    unresolved = resolved.where(
        (F.col("sk_loja") == -1) & F.col("nome_resolvido").isNotNull() & (F.trim("nome_resolvido") != "")
    )
    return unresolved.groupBy(match_key("nome_resolvido").alias("chave_nao_resolvida")).agg(
        F.count(F.lit(1)).cast("bigint").alias("pedidos")
    )


def suggest_store_aliases(raw: RawTables, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Nearest registry store (edit distance ``<= max_distance``, ties by code) per unresolved key."""
    dim_loja = dimensions.build_store_dim(raw.store_registry)
    spellings = unresolved_spellings(raw, dim_loja)
    stores = dim_loja.where(F.col("sk_loja") != -1).select("chave_loja", "cod_loja", "nome_loja")
    close = within_distance(spellings.select("chave_nao_resolvida"), "chave_nao_resolvida", stores, "chave_loja", max_distance)
    best = close.groupBy("chave_nao_resolvida").agg(
        F.min(F.struct("distancia", "cod_loja", "nome_loja")).alias("_best")
    )
    return best.join(spellings, "chave_nao_resolvida").select(
        "chave_nao_resolvida",
        "pedidos",
        F.col("_best.cod_loja").alias("cod_loja"),
        F.col("_best.nome_loja").alias("nome_loja"),
        F.col("_best.distancia").cast("int").alias("distancia"),
    )
