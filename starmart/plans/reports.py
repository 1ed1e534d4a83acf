"""Business reports over the warehouse.

Every report that joins the fact to a dimension first aggregates the fact on
the dimension's key (partial aggregation runs map-side, so a hot store or
category is collapsed before any shuffle), then joins the small aggregate.
Sums of decimals are exact, so aggregating before the join changes nothing.
Means and shares are rounded half up from exact ratios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import exact_mean, ratio_sort_key, round_ratio
from starmart.operators.lookup import known_rows, sized
from starmart.operators.metrics import resum, scalar_total, share, sums_and_counts
from starmart.plans.schemas import LAG_COLUMNS
from starmart.plans.warehouse import Warehouse

STAGES = LAG_COLUMNS[:4]


def _stage_name(lag: str) -> str:
    return lag.removeprefix("dias_")


def _dim(df: DataFrame, *cols: str) -> DataFrame:
    return sized(df.select(*cols), known_rows(df))


def _store_groups(wh: Warehouse, cols: list[str], by: str = "porte") -> DataFrame:
    """Per-store pre-aggregation of ``cols`` (sums and counts), regrouped by a store attribute."""
    pre = wh.fato_pedido.groupBy("sk_loja").agg(F.count(F.lit(1)).alias("pedidos"), *sums_and_counts(cols))
    joined = pre.join(_dim(wh.dim_loja, "sk_loja", by), "sk_loja")
    return joined.groupBy(by).agg(F.sum("pedidos").alias("pedidos"), *resum(cols))


def lead_time_by_store_size(wh: Warehouse) -> DataFrame:
    """Order count and mean stage lead times per store size, unknown store included."""
    g = _store_groups(wh, list(LAG_COLUMNS))
    return g.select(
        "porte",
        F.col("pedidos").cast("bigint"),
        *[
            exact_mean(f"_s_{c}", f"_n_{c}", 1, 10).alias("media_" + _stage_name(c))
            for c in LAG_COLUMNS
        ],
    )


def bottleneck_stage_by_size(wh: Warehouse) -> DataFrame:
    """Slowest of the four stages per size by exact mean; ties go to the earlier stage."""
    g = _store_groups(wh, list(STAGES))
    best_s, best_n, best = F.col(f"_s_{STAGES[0]}"), F.col(f"_n_{STAGES[0]}"), F.lit(_stage_name(STAGES[0]))
    for c in STAGES[1:]:
        s, n = F.col(f"_s_{c}"), F.col(f"_n_{c}")
        better = (n > 0) & ((best_n == 0) | (s * best_n > best_s * n))
        best = F.when(better, F.lit(_stage_name(c))).otherwise(best)
        best_s = F.when(better, s).otherwise(best_s)
        best_n = F.when(better, n).otherwise(best_n)
    return g.where(best_n > 0).select(
        "porte",
        best.alias("etapa"),
        exact_mean(best_s, best_n, 1, 10).alias("media_dias"),
    )


def revenue_by_category(wh: Warehouse) -> DataFrame:
    """Revenue and share of the whole fact's revenue per canonical category."""
    pre = wh.fato_pedido.groupBy("sk_categoria").agg(F.sum("vl_liquido").alias("faturamento"))
    total = scalar_total(pre, "faturamento")
    joined = pre.join(_dim(wh.dim_categoria, "sk_categoria", "nome_categoria"), "sk_categoria")
    g = joined.groupBy("nome_categoria").agg(F.sum("faturamento").cast("decimal(25,2)").alias("faturamento"))
    return g.select("nome_categoria", "faturamento", share("faturamento", total).alias("percentual_do_total"))


def revenue_by_size_and_category(wh: Warehouse) -> DataFrame:
    """Revenue per store size and canonical category (inner joins on both keys)."""
    pre = wh.fato_pedido.groupBy("sk_loja", "sk_categoria").agg(F.sum("vl_liquido").alias("faturamento"))
    joined = pre.join(_dim(wh.dim_loja, "sk_loja", "porte"), "sk_loja").join(
        _dim(wh.dim_categoria, "sk_categoria", "nome_categoria"), "sk_categoria"
    )
    return joined.groupBy("porte", "nome_categoria").agg(
        F.sum("faturamento").cast("decimal(25,2)").alias("faturamento")
    )


def top_category_by_size(wh: Warehouse) -> DataFrame:
    """Highest-revenue category (all ties) per store size."""
    rows = revenue_by_size_and_category(wh)
    best = F.max("faturamento").over(Window.partitionBy("porte"))
    return rows.withColumn("_best", best).where(F.col("faturamento") == F.col("_best")).drop("_best")


def ticket_by_channel_and_discount(wh: Warehouse) -> DataFrame:
    """Order count and mean order value per channel and discount flag."""
    g = wh.fato_pedido.groupBy("canal_pedido", "houve_desconto").agg(
        F.count(F.lit(1)).alias("pedidos"), F.sum("vl_liquido").alias("_s"), F.count("vl_liquido").alias("_n")
    )
    return g.select(
        "canal_pedido", "houve_desconto", F.col("pedidos").cast("bigint"),
        exact_mean("_s", "_n", 2, 17).alias("ticket_medio"),
    )


def revenue_by_channel(wh: Warehouse) -> DataFrame:
    """Revenue and share of the whole fact's revenue per sales channel."""
    g = wh.fato_pedido.groupBy("canal_pedido").agg(F.sum("vl_liquido").cast("decimal(25,2)").alias("faturamento"))
    total = scalar_total(g, "faturamento")
    return g.select("canal_pedido", "faturamento", share("faturamento", total).alias("percentual_do_total"))


def discount_uplift_by_channel(wh: Warehouse) -> DataFrame:
    """Mean order value without and with discount per channel, their ratio and the channel share."""
    vl = F.col("vl_liquido")
    flag = F.col("houve_desconto")
    g = wh.fato_pedido.groupBy("canal_pedido").agg(
        F.sum(F.when(flag == "Nao", vl)).alias("_s_nao"),
        F.count(F.when(flag == "Nao", vl)).alias("_n_nao"),
        F.sum(F.when(flag == "Sim", vl)).alias("_s_sim"),
        F.count(F.when(flag == "Sim", vl)).alias("_n_sim"),
        F.sum(vl).alias("faturamento"),
    )
    total = scalar_total(g, "faturamento")
    ratio = F.when(
        (F.col("_n_nao") > 0) & (F.col("_n_sim") > 0),
        round_ratio(F.col("_s_sim") * F.col("_n_nao"), F.col("_s_nao") * F.col("_n_sim"), 2, 10),
    )
    return g.select(
        "canal_pedido",
        exact_mean("_s_nao", "_n_nao", 2, 17).alias("ticket_sem_desconto"),
        exact_mean("_s_sim", "_n_sim", 2, 17).alias("ticket_com_desconto"),
        ratio.alias("razao_com_sem"),
        share("faturamento", total).alias("percentual_do_total"),
    )


def _store_revenue(wh: Warehouse) -> DataFrame:
    """Revenue per store key with the store's natural code (inner join to the store row)."""
    pre = wh.fato_pedido.groupBy("sk_loja").agg(F.sum("vl_liquido").alias("_v"))
    return pre.join(_dim(wh.dim_loja, "sk_loja", "cod_loja"), "sk_loja")


def _bridged(wh: Warehouse) -> DataFrame:
    """Per store and bridge row: the exact prorated revenue ``revenue * weight``."""
    bridge = sized(wh.bridge_loja_praca, known_rows(wh.bridge_loja_praca))
    joined = _store_revenue(wh).join(bridge, "cod_loja")
    return joined.withColumn("_prorated", F.col("_v") * F.col("fator_publico"))


def _region_sums(wh: Warehouse) -> DataFrame:
    joined = _bridged(wh).join(
        _dim(wh.dim_praca, "sk_praca", "nome_praca", "domicilios_com_pet"), "sk_praca"
    )
    return joined.groupBy("nome_praca", "domicilios_com_pet").agg(F.sum("_prorated").alias("_exact"))


def prorated_revenue_by_region(wh: Warehouse) -> DataFrame:
    """Revenue prorated over service regions by audience weight, per region name and households."""
    return _region_sums(wh).select(
        "nome_praca", "domicilios_com_pet",
        F.round("_exact", 2).cast("decimal(25,2)").alias("faturamento_rateado"),
    )


def revenue_per_household(wh: Warehouse) -> DataFrame:
    """Prorated revenue per pet-owning household, from the unrounded prorated sum."""
    return _region_sums(wh).select(
        "nome_praca", "domicilios_com_pet",
        F.round("_exact", 2).cast("decimal(25,2)").alias("faturamento_rateado"),
        round_ratio("_exact", "domicilios_com_pet", 2, 20).alias("receita_por_domicilio"),
    )


def delivery_sla_by_region(wh: Warehouse, prazo_dias: int = 8) -> DataFrame:
    """Share of deliveries made within ``prazo_dias`` per service region, weighted by audience; position 1 is the worst.

    Deliveries are counted per store before they meet the bridge. Orders of the unknown store and of
    stores without a weight reach no region.
    """
    days = F.col("dias_total_ate_entrega")
    delivered = wh.fato_pedido.where(days.isNotNull() & (F.col("sk_loja") != -1)).groupBy("sk_loja").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(days <= prazo_dias).alias("_on_time")
    )
    bridge = sized(wh.bridge_loja_praca.where(F.col("fator_publico").isNotNull()), known_rows(wh.bridge_loja_praca))
    stores = delivered.join(_dim(wh.dim_loja, "sk_loja", "cod_loja"), "sk_loja").join(bridge, "cod_loja")

    def weighted(count: str) -> F.Column:
        return F.sum(F.col("fator_publico") * F.col(count).cast("decimal(12,0)")).cast("decimal(16,4)")

    sums = stores.groupBy("sk_praca").agg(
        weighted("_n").alias("entregas_ponderadas"), weighted("_on_time").alias("no_prazo_ponderadas")
    )
    rated = sums.join(_dim(wh.dim_praca, "sk_praca", "cod_praca", "nome_praca"), "sk_praca").withColumn(
        "percentual_no_prazo", round_ratio(F.col("no_prazo_ponderadas") * F.lit(100), "entregas_ponderadas", 2, 10)
    )
    # Ranking the distinct percentages keeps the global window small however many regions there are.
    levels = rated.where(F.col("percentual_no_prazo").isNotNull()).groupBy("percentual_no_prazo").agg(F.count(F.lit(1)).alias("_regions"))
    lower = Window.orderBy("percentual_no_prazo").rowsBetween(Window.unboundedPreceding, -1)
    places = levels.select(
        "percentual_no_prazo", (F.coalesce(F.sum("_regions").over(lower), F.lit(0)) + 1).cast("int").alias("posicao")
    )
    return rated.join(places, "percentual_no_prazo", "left").select(
        "posicao", "cod_praca", "nome_praca", "entregas_ponderadas", "no_prazo_ponderadas", "percentual_no_prazo"
    )


def _weight_per_store(wh: Warehouse) -> DataFrame:
    return wh.bridge_loja_praca.groupBy("cod_loja").agg(F.sum("fator_publico").alias("_w"))


def proration_totals(wh: Warehouse) -> DataFrame:
    """One row of exact sums: total, prorated (over bridged stores) and unknown-store revenue.

    A store's prorated revenue is its revenue times the sum of its non-NULL
    weights, which equals summing every order-region product exactly.
    """
    pre = wh.fato_pedido.groupBy("sk_loja").agg(F.sum("vl_liquido").alias("_v"))
    stores = pre.join(_dim(wh.dim_loja, "sk_loja", "cod_loja"), "sk_loja", "left")
    weights = _weight_per_store(wh)
    with_w = stores.join(sized(weights, known_rows(wh.bridge_loja_praca)), "cod_loja", "left")
    return with_w.agg(
        F.sum("_v").cast("decimal(25,2)").alias("total"),
        F.sum(F.col("_v") * F.col("_w")).cast("decimal(32,6)").alias("prorated"),
        F.sum(F.when(F.col("sk_loja") == -1, F.col("_v"))).cast("decimal(25,2)").alias("unknown"),
    )


def proration_proof(wh: Warehouse) -> DataFrame:
    """Prorated revenue, unknown-store revenue and total revenue, side by side."""
    t = proration_totals(wh)
    return t.select(
        F.round("prorated", 2).cast("decimal(25,2)").alias("soma_rateada"),
        F.round("unknown", 2).cast("decimal(25,2)").alias("sem_loja_identificada"),
        F.col("total").alias("total_da_rede"),
    )


def allocate_revenue_to_regions(wh: Warehouse) -> DataFrame:
    """Each order fanned out to its store's regions with the weighted value (never rounded)."""
    stores = _dim(wh.dim_loja, "sk_loja", "cod_loja")
    bridge = sized(wh.bridge_loja_praca, known_rows(wh.bridge_loja_praca))
    joined = (
        wh.fato_pedido.select("numero_pedido", "sk_loja", "vl_liquido")
        .join(stores, "sk_loja")
        .join(bridge, "cod_loja")
    )
    return joined.select(
        "numero_pedido", "cod_loja", "sk_praca", "fator_publico", "vl_liquido",
        (F.col("vl_liquido") * F.col("fator_publico")).cast("decimal(22,6)").alias("vl_rateado"),
    )


def _store_demand(wh: Warehouse) -> DataFrame:
    total = "dias_total_ate_entrega"
    pre = wh.fato_pedido.where(F.col("sk_loja") != -1).groupBy("sk_loja").agg(
        F.sum("qt_itens").alias("itens_vendidos"),
        F.sum(F.col(total).cast("decimal(38,0)")).alias("_s"),
        F.count(total).alias("_n"),
    )
    stores = _dim(wh.dim_loja, "sk_loja", "cod_loja", "cidade", "nome_loja", "populacao_cidade")
    return pre.join(stores, "sk_loja")


def store_demand_per_capita(wh: Warehouse) -> DataFrame:
    """Items sold per thousand inhabitants and mean total lead time per identified store."""
    return _store_demand(wh).select(
        "nome_loja",
        "populacao_cidade",
        F.col("itens_vendidos").cast("bigint"),
        round_ratio(F.col("itens_vendidos") * F.lit(1000), "populacao_cidade", 2, 20).alias("itens_por_mil_habitantes"),
        exact_mean("_s", "_n", 1, 10).alias("tempo_medio_entrega_dias"),
    )


def top_stores_by_demand(wh: Warehouse, k: int = 5) -> DataFrame:
    """The ``k`` stores with the highest exact items per thousand inhabitants (ties by code)."""
    rows = _store_demand(wh).where(
        F.col("itens_vendidos").isNotNull() & F.col("populacao_cidade").isNotNull() & (F.col("populacao_cidade") != 0)
    )
    key = ratio_sort_key(F.col("itens_vendidos") * F.lit(1000), "populacao_cidade")
    top = rows.withColumn("_key", key).orderBy(F.col("_key").desc(), F.col("cod_loja").asc()).limit(k)
    pos = F.row_number().over(Window.orderBy(F.col("_key").desc(), F.col("cod_loja").asc()))
    return top.select(
        pos.cast("int").alias("posicao"),
        "cod_loja",
        "cidade",
        "nome_loja",
        round_ratio(F.col("itens_vendidos") * F.lit(1000), "populacao_cidade", 2, 20).alias("itens_por_mil_habitantes"),
        exact_mean("_s", "_n", 1, 10).alias("tempo_medio_entrega_dias"),
    )


def revenue_by_franchise_tier(wh: Warehouse) -> DataFrame:
    """Revenue and share per store's current franchise tier, unknown store included."""
    pre = wh.fato_pedido.groupBy("sk_loja").agg(F.sum("vl_liquido").alias("_v"))
    total = scalar_total(pre, "_v")
    joined = pre.join(_dim(wh.dim_loja, "sk_loja", "faixa_franquia"), "sk_loja")
    g = joined.groupBy("faixa_franquia").agg(F.round(F.sum("_v"), 2).cast("decimal(25,2)").alias("faturamento"))
    return g.select("faixa_franquia", "faturamento", share("faturamento", total).alias("percentual_do_total"))


def gap_checks() -> list[tuple[str, F.Column]]:
    """Labels and conditions of the four data gaps, in report order."""
    return [
        ("pedidos sem loja identificada", F.col("sk_loja") == -1),
        ("entregas ainda nao concluidas", F.col("sk_tempo_entrega") == -1),
        ("pedidos com itens em branco", F.col("qt_itens").isNull()),
        ("pedidos com valor em branco", F.col("vl_liquido").isNull()),
    ]


def data_gap_counts(fact: DataFrame) -> DataFrame:
    """The four gap counts as one row (one pass over the fact)."""
    return fact.agg(*[F.count_if(cond).alias(f"g{i}") for i, (_, cond) in enumerate(gap_checks())])


def data_gap_report(wh: Warehouse) -> DataFrame:
    """Orders with no store, not delivered, no quantity and no value: exactly four rows."""
    one = data_gap_counts(wh.fato_pedido)
    stacked = one.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(label).alias("o_que_ficou_de_fora"), F.col(f"g{i}").cast("bigint").alias("quantidade"))
                    for i, (label, _) in enumerate(gap_checks())
                ]
            )
        ).alias("r")
    )
    return stacked.select("r.o_que_ficou_de_fora", "r.quantidade")


def monthly_revenue_by_category(wh: Warehouse) -> DataFrame:
    """Orders and revenue per order month (calendar's order-date role) and canonical category."""
    pre = wh.fato_pedido.groupBy("sk_tempo_pedido", "sk_categoria").agg(
        F.count(F.lit(1)).alias("pedidos"), F.sum("vl_liquido").alias("faturamento")
    )
    cal = sized(
        wh.dim_tempo.select(F.col("sk_tempo").alias("sk_tempo_pedido"), "ano_mes"), known_rows(wh.dim_tempo)
    )
    joined = pre.join(cal, "sk_tempo_pedido", "left").join(
        _dim(wh.dim_categoria, "sk_categoria", "nome_categoria"), "sk_categoria", "left"
    )
    return joined.groupBy("ano_mes", "nome_categoria").agg(
        F.sum("pedidos").cast("bigint").alias("pedidos"),
        F.sum("faturamento").cast("decimal(25,2)").alias("faturamento"),
    )


def star_join_orders(wh: Warehouse) -> DataFrame:
    """Fact rows with their store and category attributes (inner joins on surrogate keys)."""
    return (
        wh.fato_pedido.select("numero_pedido", "vl_liquido", "qt_itens", "sk_loja", "sk_categoria")
        .join(_dim(wh.dim_loja, "sk_loja", "cod_loja", "nome_loja", "porte", "faixa_franquia"), "sk_loja")
        .join(_dim(wh.dim_categoria, "sk_categoria", "nome_categoria", "grupo_categoria"), "sk_categoria")
        .select(
            "numero_pedido", "vl_liquido", "qt_itens", "cod_loja", "nome_loja", "porte",
            "faixa_franquia", "nome_categoria", "grupo_categoria",
        )
    )


def join_date_roles(wh: Warehouse) -> DataFrame:
    """Calendar attributes for the order-date and delivery-date roles (left joins)."""
    bound = known_rows(wh.dim_tempo)

    def role(prefix: str, key: str) -> DataFrame:
        return sized(
            wh.dim_tempo.select(
                F.col("sk_tempo").alias(key),
                F.col("data").alias(f"{prefix}_data"),
                F.col("ano_mes").alias(f"{prefix}_ano_mes"),
                F.col("dia_semana").alias(f"{prefix}_dia_semana"),
            ),
            bound,
        )

    joined = (
        wh.fato_pedido.select("numero_pedido", "sk_tempo_pedido", "sk_tempo_entrega")
        .join(role("pedido", "sk_tempo_pedido"), "sk_tempo_pedido", "left")
        .join(role("entrega", "sk_tempo_entrega"), "sk_tempo_entrega", "left")
    )
    return joined.select(
        "numero_pedido", "pedido_data", "pedido_ano_mes", "pedido_dia_semana",
        "entrega_data", "entrega_ano_mes", "entrega_dia_semana",
    )


def _calendar_months(wh: Warehouse, key: str) -> DataFrame:
    return sized(wh.dim_tempo.select(F.col("sk_tempo").alias(key), "ano_mes"), known_rows(wh.dim_tempo))


def revenue_by_region_and_month(wh: Warehouse) -> DataFrame:
    """Prorated revenue per service region and order month, to see whether a region's lead holds.

    The fact is summed per (store, order day) first, then prorated by the
    store's bridge rows; rounding happens once, after summing.
    """
    pre = wh.fato_pedido.groupBy("sk_loja", "sk_tempo_pedido").agg(F.sum("vl_liquido").alias("_v"))
    stores = pre.join(_dim(wh.dim_loja, "sk_loja", "cod_loja"), "sk_loja")
    bridge = sized(wh.bridge_loja_praca, known_rows(wh.bridge_loja_praca))
    joined = (
        stores.join(bridge, "cod_loja")
        .join(_dim(wh.dim_praca, "sk_praca", "nome_praca"), "sk_praca")
        .join(_calendar_months(wh, "sk_tempo_pedido"), "sk_tempo_pedido", "left")
    )
    return joined.groupBy("nome_praca", "ano_mes").agg(
        F.round(F.sum(F.col("_v") * F.col("fator_publico")), 2).cast("decimal(25,2)").alias("faturamento_rateado")
    )


def lead_time_trend_by_size(wh: Warehouse) -> DataFrame:
    """Order count and mean stage lead times per store size and order month (is the bottleneck easing?)."""
    pre = wh.fato_pedido.groupBy("sk_loja", "sk_tempo_pedido").agg(
        F.count(F.lit(1)).alias("pedidos"), *sums_and_counts(list(LAG_COLUMNS))
    )
    joined = pre.join(_dim(wh.dim_loja, "sk_loja", "porte"), "sk_loja").join(
        _calendar_months(wh, "sk_tempo_pedido"), "sk_tempo_pedido", "left"
    )
    g = joined.groupBy("porte", "ano_mes").agg(F.sum("pedidos").alias("pedidos"), *resum(list(LAG_COLUMNS)))
    return g.select(
        "porte",
        "ano_mes",
        F.col("pedidos").cast("bigint"),
        *[exact_mean(f"_s_{c}", f"_n_{c}", 1, 10).alias("media_" + _stage_name(c)) for c in LAG_COLUMNS],
    )


REPORTS = {
    "lead_time_by_store_size": lead_time_by_store_size,
    "revenue_by_category": revenue_by_category,
    "revenue_by_size_and_category": revenue_by_size_and_category,
    "ticket_by_channel_and_discount": ticket_by_channel_and_discount,
    "revenue_by_channel": revenue_by_channel,
    "prorated_revenue_by_region": prorated_revenue_by_region,
    "proration_proof": proration_proof,
    "store_demand_per_capita": store_demand_per_capita,
    "revenue_by_franchise_tier": revenue_by_franchise_tier,
    "data_gap_report": data_gap_report,
}
