"""Data-quality audits of each stage of the warehouse build.

Audits return rows, never raise: offending rows (unmapped categories, bridge
weights off one) or verdict rows with the observed value, the expectation and
whether it passed.  A failed audit never stops a load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import (
    is_blank,
    match_key,
    parse_day_first_timestamp,
    parse_month_first_timestamp,
    round_ratio,
)
from starmart.operators.quality import (
    count_matching,
    distinct_per_column,
    orphan_count,
    repeated_keys,
    row_counts,
    stack_row,
)
from starmart.plans import rules
from starmart.plans.cleansing import TEXT_COLUMNS
from starmart.plans.reports import proration_totals
from starmart.plans.schemas import FATO_PEDIDO, FATO_TEXT_LIMITS, LAG_COLUMNS
from starmart.plans.warehouse import RawTables, Warehouse

FACT_KEYS = ("sk_tempo_pedido", "sk_tempo_entrega", "sk_loja", "sk_categoria")
DIMENSION_KEYS = (("dim_tempo", "sk_tempo"), ("dim_loja", "sk_loja"), ("dim_categoria", "sk_categoria"), ("dim_praca", "sk_praca"))


def _one_row(spark: SparkSession, **cols: F.Column) -> DataFrame:
    """A single row made of scalar columns (scalar subqueries or literals)."""
    return spark.range(1).select(*[c.alias(k) for k, c in cols.items()])


def audit_row_counts(raw: RawTables, wh: Warehouse) -> DataFrame:
    """Row count of the four raw extracts and the six warehouse tables, unknown rows included."""
    tables = {
        "order_extract": raw.order_extract,
        "store_registry": raw.store_registry,
        "store_region_map": raw.store_region_map,
        "store_alias": raw.store_alias,
        **wh.tables(),
    }
    return row_counts(tables)


def profile_spellings(orders: DataFrame) -> DataFrame:
    """Distinct case- and accent-blind spellings of four dirty columns (NULL and '' together)."""
    keys = {c: match_key(F.coalesce(F.col(c), F.lit(""))) for c in ("store_name", "category", "discount", "channel")}
    return distinct_per_column(orders, keys, "coluna", "grafias")


def profile_blanks(orders: DataFrame) -> DataFrame:
    """Blank (NULL or exactly '') count and percentage per raw text column."""
    one = orders.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull() | (F.col(c) == "")).alias(c) for c in TEXT_COLUMNS],
    )
    stacked = one.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("n")) for c in TEXT_COLUMNS])).alias("r"),
    )
    return stacked.select(
        "r.coluna",
        F.col("r.n").cast("bigint").alias("em_branco"),
        round_ratio(F.col("r.n") * F.lit(100), "_rows", 2, 10).alias("percentual"),
    )


def probe_date_masks(orders: DataFrame) -> DataFrame:
    """Order timestamps parsable month-first and day-first, against all rows."""
    one = orders.agg(
        F.count(parse_month_first_timestamp("ordered_at")).alias("m"),
        F.count(parse_day_first_timestamp("ordered_at")).alias("d"),
        F.count(F.lit(1)).alias("n"),
    )
    arr = F.array(
        F.struct(F.lit("mes_dia_ano").alias("mascara"), F.col("m").alias("analisaveis")),
        F.struct(F.lit("dia_mes_ano").alias("mascara"), F.col("d").alias("analisaveis")),
    )
    return one.select("n", F.explode(arr).alias("r")).select(
        "r.mascara", F.col("r.analisaveis").cast("bigint").alias("analisaveis"), F.col("n").cast("bigint").alias("linhas")
    )


def audit_category_domain(dim_categoria: DataFrame, esperado: int = 8) -> DataFrame:
    """Number of canonical category labels (unknown included) against the expected count."""
    n = dim_categoria.agg(F.count_distinct("nome_categoria").cast("bigint").alias("categorias"))
    return n.select(
        "categorias", F.lit(esperado).cast("bigint").alias("esperado"), (F.col("categorias") == esperado).alias("aprovado")
    )


def find_unmapped_categories(dim_categoria: DataFrame) -> DataFrame:
    """Real category spellings that no rule classified, so the rules can be extended."""
    return dim_categoria.where(
        (F.col("nome_categoria") == rules.UNKNOWN) & (F.col("sk_categoria") != -1)
    ).select("sk_categoria", "categoria_origem")


def audit_rule_precedence(
    dim_categoria: DataFrame, sonda: str = "MEDICAMENTOSA", esperado: str = "Medicamento"
) -> DataFrame:
    """Spellings containing the probe must carry the expected category (guards rule order)."""
    return dim_categoria.where(match_key("categoria_origem").contains(sonda)).select(
        "categoria_origem", "nome_categoria", (F.col("nome_categoria") == esperado).alias("aprovado")
    )


def audit_bridge_weights(bridge: DataFrame) -> DataFrame:
    """Stores whose non-NULL bridge weights, rounded to 4 places, do not sum to one."""
    sums = bridge.groupBy("cod_loja").agg(F.round(F.sum("fator_publico"), 4).cast("decimal(10,4)").alias("soma_dos_fatores"))
    return sums.where(F.col("soma_dos_fatores") != 1)


def audit_bridge_coverage(bridge: DataFrame, dim_loja: DataFrame) -> DataFrame:
    """Stores and regions present in the bridge, and known stores missing from it."""
    spark = bridge.sparkSession
    stores = bridge.select("cod_loja").distinct()
    missing = dim_loja.where(F.col("sk_loja") != -1).select("cod_loja").join(stores, "cod_loja", "left_anti")
    return _one_row(
        spark,
        lojas_na_ponte=stores.agg(F.count(F.lit(1)).cast("bigint")).scalar(),
        pracas_na_ponte=bridge.select("sk_praca").distinct().agg(F.count(F.lit(1)).cast("bigint")).scalar(),
        lojas_sem_ponte=missing.agg(F.count(F.lit(1)).cast("bigint")).scalar(),
    )


def audit_unknown_members(wh: Warehouse) -> DataFrame:
    """Each dimension must hold exactly one unknown-member row with key -1."""
    parts = [
        getattr(wh, name).agg(F.count_if(F.col(key) == -1).cast("bigint").alias("linhas_menos_1")).select(
            F.lit(name).alias("dimensao"), "linhas_menos_1", (F.col("linhas_menos_1") == 1).alias("aprovado")
        )
        for name, key in DIMENSION_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_fact_grain(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """The fact holds one row per distinct order number: nothing dropped, nothing duplicated."""
    spark = fact.sparkSession
    row = _one_row(
        spark,
        pedidos_distintos=orders.select("order_no").distinct().agg(F.count(F.lit(1)).cast("bigint")).scalar(),
        linhas_fato=fact.agg(F.count(F.lit(1)).cast("bigint")).scalar(),
        numeros_repetidos=repeated_keys(fact, "numero_pedido").agg(F.count(F.lit(1)).cast("bigint")).scalar(),
    )
    return row.withColumn(
        "aprovado", (F.col("linhas_fato") == F.col("pedidos_distintos")) & (F.col("numeros_repetidos") == 0)
    )


def audit_null_keys(fact: DataFrame) -> DataFrame:
    """Fact rows with any NULL foreign key."""
    any_null = F.lit(False)
    for k in FACT_KEYS:
        any_null = any_null | F.col(k).isNull()
    return fact.agg(F.count_if(any_null).cast("bigint").alias("linhas_com_chave_nula"))


def audit_orphan_keys(wh: Warehouse) -> DataFrame:
    """Fact rows whose foreign key has no row in its dimension, for all four keys."""
    spark = wh.fato_pedido.sparkSession
    refs = (
        ("sk_tempo_pedido", wh.dim_tempo, "sk_tempo"),
        ("sk_tempo_entrega", wh.dim_tempo, "sk_tempo"),
        ("sk_loja", wh.dim_loja, "sk_loja"),
        ("sk_categoria", wh.dim_categoria, "sk_categoria"),
    )
    one = _one_row(
        spark,
        **{
            key: orphan_count(wh.fato_pedido, key, dim.select(F.col(dim_key).alias(key)).distinct())
            for key, dim, dim_key in refs
        },
    )
    return stack_row(one, [(k, k) for k, _, _ in refs], "chave", "orfas")


def profile_unknown_usage(fact: DataFrame) -> DataFrame:
    """Fact rows pointing at the unknown member, per foreign key."""
    return count_matching(fact, [(k, F.col(k) == -1) for k in FACT_KEYS], "chave", "linhas_menos_1")


def audit_channel_label_present(fact: DataFrame, rotulo: str = "WhatsApp") -> DataFrame:
    """The channel label must survive classification (not swallowed by an earlier rule)."""
    n = fact.agg(F.count_if(F.col("canal_pedido") == rotulo).cast("bigint").alias("pedidos"))
    return n.select(F.lit(rotulo).alias("rotulo"), "pedidos", (F.col("pedidos") > 0).alias("aprovado"))


def audit_order_date_range(
    fact: DataFrame, inicio_esperado: str = rules.ORDER_WINDOW[0], fim_esperado: str = rules.ORDER_WINDOW[1]
) -> DataFrame:
    """First and last order dates against the expected window."""
    lo, hi = dt.date.fromisoformat(inicio_esperado), dt.date.fromisoformat(fim_esperado)
    d = F.to_date("dt_pedido")
    one = fact.agg(F.min(d).alias("primeira_data"), F.max(d).alias("ultima_data"))
    inside = (F.col("primeira_data") >= F.lit(lo)) & (F.col("ultima_data") <= F.lit(hi))
    return one.select(
        "primeira_data", "ultima_data", F.lit(lo).alias("inicio_esperado"), F.lit(hi).alias("fim_esperado"),
        F.coalesce(inside, F.lit(False)).alias("aprovado"),
    )


def audit_negative_lags(fact: DataFrame) -> DataFrame:
    """Fact rows whose milestones go backwards (any negative lag)."""
    any_negative = F.lit(False)
    for c in LAG_COLUMNS:
        any_negative = any_negative | F.coalesce(F.col(c) < 0, F.lit(False))
    return fact.agg(F.count_if(any_negative).cast("bigint").alias("linhas_com_lag_negativo"))


def reconcile_category_join_total(fact: DataFrame, dim_categoria: DataFrame) -> DataFrame:
    """Total revenue before and after the category join, at 0 places."""
    spark = fact.sparkSession
    pre = fact.groupBy("sk_categoria").agg(F.sum("vl_liquido").alias("_v"))
    joined = pre.join(dim_categoria.select("sk_categoria"), "sk_categoria")
    zero = F.lit(0).cast("decimal(25,2)")
    row = _one_row(
        spark,
        total_fato=F.round(F.coalesce(pre.agg(F.sum("_v")).scalar(), zero), 0).cast("decimal(25,0)"),
        total_apos_juncao=F.round(F.coalesce(joined.agg(F.sum("_v")).scalar(), zero), 0).cast("decimal(25,0)"),
    )
    return row.withColumn("aprovado", F.col("total_fato") == F.col("total_apos_juncao"))


def reconcile_allocation(wh: Warehouse) -> DataFrame:
    """Total minus prorated minus unknown-store revenue, rounded once at the end; zero passes."""
    t = proration_totals(wh)
    total = F.coalesce(F.col("total"), F.lit(0).cast("decimal(25,2)"))
    prorated = F.coalesce(F.col("prorated"), F.lit(0).cast("decimal(32,6)"))
    unknown = F.coalesce(F.col("unknown"), F.lit(0).cast("decimal(25,2)"))
    residue = F.round(total - prorated - unknown, 2).cast("decimal(32,2)")
    return t.select(
        total.cast("decimal(25,2)").alias("total_fato"),
        prorated.cast("decimal(32,6)").alias("rateado"),
        unknown.cast("decimal(25,2)").alias("sem_loja"),
        residue.alias("residuo"),
        (residue == 0).alias("aprovado"),
    )


def conform_fact_schema(fact: DataFrame) -> DataFrame:
    """Violations of the fact's declared schema: key uniqueness, not-null keys, text lengths.

    Columns are cast to their declared types first, so a key that its type can't hold counts as null.
    """
    fact = fact.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in FATO_PEDIDO.fields])
    dup = repeated_keys(fact, "sk_pedido").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint")).scalar()
    checks = fact.agg(
        F.count_if(F.length("numero_pedido") > FATO_TEXT_LIMITS["numero_pedido"]).alias("numero_pedido_tamanho"),
        *[F.count_if(F.col(k).isNull()).alias(f"nao_nulo_{k}") for k in FACT_KEYS],
        F.count_if(F.length("houve_desconto") > FATO_TEXT_LIMITS["houve_desconto"]).alias("houve_desconto_tamanho"),
        F.count_if(F.length("canal_pedido") > FATO_TEXT_LIMITS["canal_pedido"]).alias("canal_pedido_tamanho"),
    )
    names = ["numero_pedido_tamanho", *[f"nao_nulo_{k}" for k in FACT_KEYS], "houve_desconto_tamanho", "canal_pedido_tamanho"]
    with_pk = checks.select(dup.alias("pk_unica"), *names)
    return stack_row(with_pk, [(n, n) for n in ["pk_unica", *names]], "regra", "violacoes")


def verdicts(raw: RawTables, wh: Warehouse) -> DataFrame:
    """One pass/fail row per check of the suite (a failed check never stops the build)."""
    spark = wh.fato_pedido.sparkSession

    def all_true(df: DataFrame, col: str = "aprovado") -> F.Column:
        return df.agg(F.coalesce(F.bool_and(col), F.lit(True))).scalar()

    def single(df: DataFrame, col: str) -> F.Column:
        return df.agg(F.first(col)).scalar()

    def empty(df: DataFrame) -> F.Column:
        return df.agg(F.count(F.lit(1)) == 0).scalar()

    checks = {
        "grao_fato": single(audit_fact_grain(raw.order_extract, wh.fato_pedido), "aprovado"),
        "chaves_nulas": single(audit_null_keys(wh.fato_pedido), "linhas_com_chave_nula") == 0,
        "chaves_orfas": audit_orphan_keys(wh).agg(F.coalesce(F.max("orfas"), F.lit(0)) == 0).scalar(),
        "membros_desconhecidos": all_true(audit_unknown_members(wh)),
        "pesos_da_ponte": empty(audit_bridge_weights(wh.bridge_loja_praca)),
        "categorias_sem_regra": empty(find_unmapped_categories(wh.dim_categoria)),
        "regra_medicamento": all_true(audit_rule_precedence(wh.dim_categoria)),
        "whatsapp_presente": single(audit_channel_label_present(wh.fato_pedido), "aprovado"),
        "lags_negativos": single(audit_negative_lags(wh.fato_pedido), "linhas_com_lag_negativo") == 0,
        "residuo_rateio": single(reconcile_allocation(wh), "aprovado"),
    }
    one = _one_row(spark, **{k: F.coalesce(v, F.lit(False)) for k, v in checks.items()})
    return stack_row(one, [(k, k) for k in checks], "verificacao", "aprovado", dtype="boolean")


def flag_unparseable_values(current: DataFrame) -> DataFrame:
    """Present-but-unparseable values of current orders: ``(order_no, coluna, valor)``."""
    from starmart.plans import cleansing
    from starmart.functions import parse_iso_date, parse_money, parse_whole_number

    checks = [
        ("ordered_at", parse_month_first_timestamp("ordered_at"), ("", "-")),
        ("integrated_at", parse_month_first_timestamp("integrated_at"), ("", "-")),
        ("items", parse_whole_number("items"), ("", "-")),
        ("net_value", parse_money("net_value"), ("", "-", "R$ -")),
        *[(src, parse_iso_date(src), ("", "-")) for src, _ in cleansing.MILESTONES],
    ]
    arr = F.array(
        *[
            F.struct(
                F.lit(name).alias("coluna"),
                F.col(name).alias("valor"),
                (~is_blank(name, tokens) & parsed.isNull()).alias("_bad"),
            )
            for name, parsed, tokens in checks
        ]
    )
    return (
        current.select("order_no", F.explode(arr).alias("r"))
        .where(F.col("r._bad"))
        .select("order_no", "r.coluna", "r.valor")
    )
