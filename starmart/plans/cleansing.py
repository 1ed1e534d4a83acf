"""Cleansing of order rows: every rule the fact load applies, one column at a time.

Each function adds derived columns to a frame of order-extract rows and keeps
the row count.  All of them are single projections of built-in expressions,
so Spark fuses them into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    clean_name,
    date_key,
    first_match,
    is_blank,
    match_key,
    null_sentinel,
    parse_iso_date,
    parse_money,
    parse_month_first_timestamp,
    parse_whole_number,
    whole_token,
)
from starmart.functions.rules import lookup_label
from starmart.operators.lookup import known_rows, lookup
from starmart.plans import rules

MILESTONES = (
    ("picked_on", "picked_date"),
    ("invoiced_on", "invoiced_date"),
    ("dispatched_on", "dispatched_date"),
    ("delivered_on", "delivered_date"),
)

TEXT_COLUMNS = (
    "ordered_at", "integrated_at", "store_code", "store_name", "category", "discount",
    "channel", "items", "net_value", "picked_on", "invoiced_on", "dispatched_on", "delivered_on",
)


def null_sentinels(orders: DataFrame) -> DataFrame:
    """Blank and dash placeholders in every text column but ``order_no`` become NULL."""
    return orders.select(
        *[null_sentinel(c).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in orders.columns]
    )


def with_timestamps(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "ordered_at_ts": parse_month_first_timestamp("ordered_at"),
            "integrated_at_ts": parse_month_first_timestamp("integrated_at"),
        }
    )


def with_milestone_dates(orders: DataFrame) -> DataFrame:
    return orders.withColumns({out: parse_iso_date(src) for src, out in MILESTONES})


def lag_columns() -> dict[str, F.Column]:
    """The four stage lags and the total, from the ERP integration date, in calendar days."""
    start = F.to_date("integrated_at_ts")
    return {
        "dias_integracao_separacao": F.datediff("picked_date", start),
        "dias_separacao_nota": F.datediff("invoiced_date", "picked_date"),
        "dias_nota_despacho": F.datediff("dispatched_date", "invoiced_date"),
        "dias_despacho_entrega": F.datediff("delivered_date", "dispatched_date"),
        "dias_total_ate_entrega": F.datediff("delivered_date", start),
    }


def with_lags(orders: DataFrame) -> DataFrame:
    """Adds parsed timestamps, milestone dates and the five lags."""
    return with_milestone_dates(with_timestamps(orders)).withColumns(lag_columns())


def with_date_keys(orders: DataFrame) -> DataFrame:
    parsed = with_milestone_dates(with_timestamps(orders))
    return parsed.withColumns(
        {
            "sk_tempo_pedido": date_key(F.to_date("ordered_at_ts")),
            "sk_tempo_entrega": date_key("delivered_date"),
        }
    )


def category_key(c: str = "category") -> F.Column:
    """Match key of the raw category, NULL read as ``''``, not trimmed."""
    return match_key(F.coalesce(F.col(c), F.lit("")))


def classify_category(orders: DataFrame) -> DataFrame:
    name = first_match(category_key(), rules.CATEGORY_RULES, rules.UNKNOWN)
    return orders.withColumn("nome_categoria", name).withColumn(
        "grupo_categoria", lookup_label("nome_categoria", rules.CATEGORY_GROUPS, rules.UNKNOWN)
    )


def channel_label(c: str = "channel") -> F.Column:
    return first_match(match_key(F.coalesce(F.col(c), F.lit(""))), rules.CHANNEL_RULES, rules.UNKNOWN)


def discount_label(c: str = "discount") -> F.Column:
    return whole_token(
        match_key(F.trim(F.col(c))), rules.DISCOUNT_YES, rules.DISCOUNT_NO, rules.DISCOUNT_LABELS
    )


def item_count(c: str = "items") -> F.Column:
    return parse_whole_number(c)


def net_value(c: str = "net_value") -> F.Column:
    return parse_money(c)


def alias_table(store_alias: DataFrame) -> DataFrame:
    """Alias match key to canonical name.

    Repeated rows count once; an alias whose canonical names have two or more
    different match keys is ambiguous and dropped.
    """
    keyed = store_alias.select(
        match_key("alias_name").alias("alias_key"),
        F.col("canonical_name"),
        match_key("canonical_name").alias("canonical_key"),
    )
    return (
        keyed.groupBy("alias_key")
        .agg(
            F.count_distinct("canonical_key").alias("_targets"),
            F.min("canonical_name").alias("alias_canonical"),
        )
        .where(F.col("_targets") == 1)
        .select("alias_key", "alias_canonical")
    )


def resolve_store_names(orders: DataFrame, store_alias: DataFrame) -> DataFrame:
    """Adds ``nome_limpo`` (literal cleaning) and ``nome_resolvido`` (after known aliases)."""
    cleaned = orders.withColumn("nome_limpo", clean_name("store_name", rules.STORE_NAME_SUFFIX))
    joined = lookup(
        cleaned.withColumn("alias_key", match_key("nome_limpo")),
        alias_table(store_alias),
        "alias_key",
    )
    return joined.withColumn(
        "nome_resolvido",
        F.when(F.col("alias_canonical").isNotNull(), F.col("alias_canonical")).otherwise(F.col("nome_limpo")),
    ).drop("alias_key", "alias_canonical")


def store_lookup_table(dim_loja: DataFrame) -> DataFrame:
    """Store match key to surrogate key; the smallest code wins when stores share a name."""
    return (
        dim_loja.where(F.col("sk_loja") != -1)
        .groupBy(F.col("chave_loja").alias("_store_key"))
        .agg(F.min_by("sk_loja", "cod_loja").alias("_sk_loja"))
    )


def resolve_store_key(orders: DataFrame, store_alias: DataFrame, dim_loja: DataFrame) -> DataFrame:
    """Adds ``sk_loja``: the store of the cleaned, alias-resolved name; -1 when blank or unmatched."""
    named = resolve_store_names(orders, store_alias)
    keyed = named.withColumn(
        "_store_key", F.when(~is_blank("nome_resolvido", ("",)), match_key("nome_resolvido"))
    )
    joined = lookup(keyed, store_lookup_table(dim_loja), "_store_key", bound_rows=known_rows(dim_loja))
    return joined.withColumn("sk_loja", F.coalesce(F.col("_sk_loja"), F.lit(-1)).cast("int")).drop(
        "_store_key", "_sk_loja"
    )


def category_lookup_table(dim_categoria: DataFrame) -> DataFrame:
    return dim_categoria.where(F.col("sk_categoria") != -1).select(
        match_key("categoria_origem").alias("_category_key"),
        F.col("sk_categoria").alias("_sk_categoria"),
    )


def resolve_category_key(orders: DataFrame, dim_categoria: DataFrame) -> DataFrame:
    """Adds ``sk_categoria``: the dimension row of the raw spelling's key, -1 when none."""
    keyed = orders.withColumn("_category_key", category_key())
    joined = lookup(
        keyed, category_lookup_table(dim_categoria), "_category_key", bound_rows=known_rows(dim_categoria)
    )
    return joined.withColumn(
        "sk_categoria", F.coalesce(F.col("_sk_categoria"), F.lit(-1)).cast("int")
    ).drop("_category_key", "_sk_categoria")
