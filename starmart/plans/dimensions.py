"""Dimension loads: calendar, store, category, service region and the weighted bridge.

Every dimension carries a surrogate key numbered densely in natural-key order
and one unknown member with key -1, so no fact key is ever NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import (
    band,
    capitalize_label,
    first_match,
    match_key,
    parse_decimal_text,
    parse_grouped_int,
    parse_whole_number,
)
from starmart.functions.rules import lookup_label
from starmart.operators.keys import add_dense_key, add_unknown_member
from starmart.operators.lookup import known_rows, lookup, remember_rows
from starmart.operators.snapshots import latest_per_key
from starmart.plans import rules, schemas


def build_calendar_dim(
    spark: SparkSession, start: str = rules.CALENDAR_START, end: str = rules.CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, keyed ``YYYYMMDD``, plus row -1."""
    first = dt.date.fromisoformat(start)
    days = (dt.date.fromisoformat(end) - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    weekday = F.element_at(F.array(*[F.lit(w) for w in rules.WEEKDAYS]), F.weekday("data") + 1)
    month = F.element_at(F.array(*[F.lit(m) for m in rules.MONTHS]), F.month("data"))
    calendar = (
        spark.range(0, max(days, 0))
        .select(d.alias("data"))
        .select(
            (F.year("data") * 10000 + F.month("data") * 100 + F.dayofmonth("data")).cast("int").alias("sk_tempo"),
            "data",
            F.year("data").alias("ano"),
            F.month("data").alias("mes"),
            F.dayofmonth("data").alias("dia"),
            F.date_format("data", "yyyy-MM").alias("ano_mes"),
            month.alias("nome_mes"),
            F.quarter("data").alias("trimestre"),
            weekday.alias("dia_semana"),
            F.when(weekday.isin(*rules.WEEKEND), F.lit("Sim")).otherwise(F.lit("Nao")).alias("fim_de_semana"),
        )
    )
    calendar = remember_rows(
        calendar.select(*[F.col(f.name).cast(f.dataType) for f in schemas.DIM_TEMPO.fields]), max(days, 0)
    )
    return add_unknown_member(
        calendar,
        {
            "sk_tempo": -1,
            "ano_mes": rules.UNKNOWN_CODE,
            "nome_mes": rules.UNKNOWN,
            "dia_semana": rules.UNKNOWN,
            "fim_de_semana": rules.UNKNOWN_CODE,
        },
    )


def store_rows(registry: DataFrame) -> DataFrame:
    """Current-state store attributes (latest registry version per code), without keys."""
    return store_attributes(latest_per_key(registry, "store_code", "updated_at", count_col=None))


def store_attributes(versions: DataFrame, *keep: str) -> DataFrame:
    """Store attributes of registry versions, with the versions' own columns named by ``keep``."""
    name = F.trim("store_name")
    area = parse_whole_number("sales_area_m2")
    return versions.select(
        F.col("store_code").alias("cod_loja"),
        match_key(name).alias("chave_loja"),
        name.alias("nome_loja"),
        F.col("city").alias("cidade"),
        F.col("state").alias("uf"),
        F.col("mesoregion").alias("mesorregiao"),
        parse_grouped_int("city_population").alias("populacao_cidade"),
        area.alias("area_venda_m2"),
        band(area, rules.SIZE_BANDS, rules.UNKNOWN).alias("porte"),
        capitalize_label("franchise_tier").alias("faixa_franquia"),
        capitalize_label("store_format").alias("formato_loja"),
        *keep,
    )


STORE_UNKNOWN = {
    "sk_loja": -1,
    "cod_loja": rules.UNKNOWN_CODE,
    "chave_loja": rules.UNKNOWN_KEY,
    "nome_loja": rules.UNKNOWN,
    "cidade": rules.UNKNOWN,
    "uf": rules.UNKNOWN_CODE,
    "mesorregiao": rules.UNKNOWN,
    "porte": rules.UNKNOWN,
    "faixa_franquia": rules.UNKNOWN,
    "formato_loja": rules.UNKNOWN,
}


def build_store_dim(registry: DataFrame) -> DataFrame:
    """Store dimension: one row per store code (its latest version) plus the unknown store."""
    keyed = add_dense_key(store_rows(registry), "cod_loja", "sk_loja")
    return add_unknown_member(keyed, STORE_UNKNOWN)


def category_rows(orders: DataFrame) -> DataFrame:
    """One row per distinct category match key, with its smallest raw spelling and labels."""
    raw = F.coalesce(F.col("category"), F.lit(""))
    spellings = orders.select(raw.alias("raw")).groupBy(match_key("raw").alias("_key")).agg(
        F.min("raw").alias("categoria_origem")
    )
    name = first_match("_key", rules.CATEGORY_RULES, rules.UNKNOWN)
    return spellings.select(
        "_key",
        "categoria_origem",
        name.alias("nome_categoria"),
        lookup_label(name, rules.CATEGORY_GROUPS, rules.UNKNOWN).alias("grupo_categoria"),
    )


def build_category_dim(orders: DataFrame) -> DataFrame:
    """Category dimension keyed densely in match-key order, plus the unknown row."""
    numbered = add_dense_key(category_rows(orders), "_key", "sk_categoria")
    keyed = remember_rows(numbered.drop("_key"), known_rows(numbered))
    return add_unknown_member(
        keyed,
        {
            "sk_categoria": -1,
            "categoria_origem": rules.UNKNOWN,
            "nome_categoria": rules.UNKNOWN,
            "grupo_categoria": rules.UNKNOWN,
        },
    )


def region_rows(store_regions: DataFrame) -> DataFrame:
    """One row per region code; each attribute is the greatest raw text among its rows."""
    grouped = store_regions.groupBy("region_code").agg(
        F.max("region_name").alias("nome_praca"),
        F.max("regional").alias("regional"),
        F.max("households").alias("_households"),
    )
    return grouped.select(
        F.col("region_code").alias("cod_praca"),
        "nome_praca",
        "regional",
        parse_grouped_int("_households").alias("domicilios_com_pet"),
    )


def build_region_dim(store_regions: DataFrame) -> DataFrame:
    keyed = add_dense_key(region_rows(store_regions), "cod_praca", "sk_praca")
    return add_unknown_member(
        keyed,
        {
            "sk_praca": -1,
            "cod_praca": rules.UNKNOWN_CODE,
            "nome_praca": rules.UNKNOWN,
            "regional": rules.UNKNOWN,
        },
    )


def build_bridge(store_regions: DataFrame, dim_praca: DataFrame) -> DataFrame:
    """Store code, region key and audience weight; one row per distinct pair, weights as given."""
    pairs = store_regions.groupBy("store_code", "region_code").agg(F.max("weight").alias("weight"))
    regions = dim_praca.where(F.col("sk_praca") != -1).select(
        F.col("cod_praca").alias("region_code"), "sk_praca"
    )
    joined = lookup(pairs, regions, "region_code", how="inner", bound_rows=known_rows(dim_praca))
    return joined.select(
        F.col("store_code").alias("cod_loja"),
        F.col("sk_praca").cast("int"),
        parse_decimal_text("weight", "decimal(6,4)").alias("fator_publico"),
    )
