"""Reports about the past, open orders and markets: small cases worked out by hand, and laws over the sample extracts."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions import parse_money, parse_month_first_timestamp
from starmart.plans import comparisons, deliveries, dimensions, fact, history, reports, schemas
from starmart.plans.warehouse import RawTables, Warehouse, build_warehouse_frames, read_raw


@pytest.fixture(scope="module")
def raw(spark, data_dir) -> RawTables:
    return read_raw(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def wh(spark, raw) -> Warehouse:
    return build_warehouse_frames(spark, raw)


def made(spark, schema, rows):
    """Rows of raw tables made up for the test; columns that are not given are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def day(n, month=1):
    return dt.datetime(2024, month, n)


def test_equal_versions_make_one_period(spark):
    versions = [("A", 1, "OURO"), ("A", 3, "ouro "), ("A", 5, "Prata"), ("A", 5, "Prata"), ("A", 9, "Ouro"), ("B", 2, None), ("B", 4, None)]
    registry = made(spark, schemas.STORE_REGISTRY, [{"store_code": c, "store_name": c, "updated_at": day(n), "franchise_tier": t} for c, n, t in versions])
    got = history.build_store_history(registry).orderBy("sk_loja_versao").select("sk_loja_versao", "cod_loja", "faixa_franquia", "valido_de", "valido_ate", "atual")
    assert [tuple(r) for r in got.collect()] == [
        (-1, "N/I", "Nao Informado", None, None, True),
        (1, "A", "Ouro", day(1), day(5), False), (2, "A", "Prata", day(5), day(9), False), (3, "A", "Ouro", day(9), None, True),
        (4, "B", None, day(2), None, True),
    ]


def test_current_periods_are_the_store_dimension(raw):
    now = history.build_store_history(raw.store_registry).where("atual").select("cod_loja", *history.STORE_ATTRIBUTES)
    stores = dimensions.build_store_dim(raw.store_registry).select(now.columns)
    assert now.exceptAll(stores).isEmpty() and stores.exceptAll(now).isEmpty()


def test_orders_count_for_the_tier_of_their_day(spark):
    periods = spark.createDataFrame(
        [(1, "A", "Ouro", day(5), day(9)), (2, "A", "Prata", day(9), None), (-1, "N/I", "Nao Informado", None, None)],
        "sk_loja_versao int, cod_loja string, faixa_franquia string, valido_de timestamp_ntz, valido_ate timestamp_ntz",
    )
    stores = spark.createDataFrame([(1, "A", "Prata"), (-1, "N/I", "Nao Informado")], "sk_loja int, cod_loja string, faixa_franquia string")
    orders = [(1, day(1), "1"), (1, day(8), "2"), (1, day(9), "4"), (1, None, "8"), (-1, day(9), "16"), (1, day(20), None)]
    facts = spark.createDataFrame(orders, "sk_loja int, dt_pedido timestamp_ntz, v string").selectExpr("*", "cast(v as decimal(15,2)) vl_liquido")
    got = history.revenue_by_tier_at_order(Warehouse(fato_pedido=facts, dim_loja=stores), periods).collect()
    assert {tuple(r) for r in got} == {
        ("Ouro", 2, Decimal(3), Decimal("9.68"), Decimal(0)), ("Prata", 2, Decimal(4), Decimal("12.90"), Decimal(15)),
        ("Nao Informado", 2, Decimal(24), Decimal("77.42"), Decimal(16)),
    }


def test_tier_revenue_adds_up(raw, wh):
    got = history.revenue_by_tier_at_order(wh, history.build_store_history(raw.store_registry)).collect()
    today = {r.faixa_franquia: r.faturamento for r in reports.revenue_by_franchise_tier(wh).collect()}
    assert {r.faixa_franquia: r.faturamento_faixa_atual for r in got if r.faturamento_faixa_atual} == today
    assert sum(r.faturamento_na_epoca for r in got) == sum(today.values())


def test_closed_books_equal_a_fact_built_at_the_closing(raw):
    def book(orders):
        current = fact.current_order_snapshots(orders).select(
            F.date_format(parse_month_first_timestamp("ordered_at"), "yyyy-MM").alias("m"), parse_money("net_value").alias("v")
        )
        return {r.m: (r.n, r.v or Decimal(0)) for r in current.groupBy("m").agg(F.count("*").alias("n"), F.sum("v").alias("v")).collect()}

    got = {r.ano_mes: r for r in history.monthly_revenue_restatement(raw.order_extract).collect()}
    now = book(raw.order_extract)
    assert {m: (r.pedidos_atual, r.faturamento_atual) for m, r in got.items()} == {m: v for m, v in now.items() if m}
    for month in ("2023-09", "2023-12", "2024-05"):
        year, number = map(int, month.split("-"))
        closing = dt.datetime(year + number // 12, number % 12 + 1, 1)
        then = book(raw.order_extract.where(F.col("extracted_at") < F.lit(closing)))
        assert (got[month].pedidos_fechamento, got[month].faturamento_fechamento) == then[month]


def test_late_orders_and_corrections_restate_a_month(spark):
    snapshots = [
        ("1", "1/31/2024 9:00 AM", "10", day(31)), ("1", "1/31/2024 9:00 AM", "12", day(1, 2)),  # corrected as the month had closed
        ("2", "1/5/2024 9:00 AM", "5", day(3, 2)),  # late
        ("3", "1/6/2024 9:00 AM", "7", day(7)), ("3", "2/6/2024 9:00 AM", "7", day(8, 2)),  # moved to the next month
        ("4", "", "99", day(7)),
    ]
    orders = made(spark, schemas.ORDER_EXTRACT, [dict(zip(("order_no", "ordered_at", "net_value", "extracted_at"), s)) for s in [*snapshots, snapshots[0]]])
    got = {tuple(r) for r in history.monthly_revenue_restatement(orders).collect()}
    assert got == {("2024-01", 2, 17, 2, 17, 1, 0), ("2024-02", 1, 7, 1, 7, 0, 0)}


def test_backlog_counts_every_open_order(raw, wh):
    got = deliveries.open_order_backlog(raw, wh).collect()
    gaps = {r.o_que_ficou_de_fora: r.quantidade for r in reports.data_gap_report(wh).collect()}
    assert sum(r.pedidos for r in got) == gaps["entregas ainda nao concluidas"]
    assert {r.etapa_pendente for r in got} == {"separacao", "nota", "despacho", "entrega"}


def test_waiting_starts_at_the_furthest_milestone(spark, raw, wh):
    rows = [
        {"order_no": "1", "integrated_at": "1/1/2024 9:00 AM", "net_value": "10", "invoiced_on": "2024-01-05"},
        {"order_no": "2", "integrated_at": "1/1/2024 9:00 AM", "invoiced_on": "2024-01-08"},
        {"order_no": "3", "integrated_at": "1/3/2024 9:00 AM", "net_value": "4"},
        {"order_no": "4", "delivered_on": "2024-01-08"},
    ]
    orders = made(spark, schemas.ORDER_EXTRACT, [r | {"extracted_at": day(11)} for r in rows])
    got = deliveries.open_order_backlog(RawTables(orders, raw.store_registry, raw.store_region_map, raw.store_alias), wh)
    assert {tuple(r) for r in got.collect()} == {
        ("Nao Informado", "despacho", 2, Decimal(10), Decimal("4.5"), 6), ("Nao Informado", "separacao", 1, Decimal(4), Decimal(8), 8),
    }


def test_forecasts_beat_the_naive_one_and_ignore_what_comes_later(raw, wh):
    since = dt.date(2024, 7, 1)
    got = deliveries.predict_delivery_dates(raw, wh, since)
    orders = deliveries.order_milestones(raw, wh)
    days = F.datediff("delivered_date", "integrated_date")
    usual = int(orders.where(F.col("delivered_date") < since).agg(F.percentile(days, 0.5)).first()[0])
    errors = got.join(orders, "numero_pedido").where("entrega_real IS NOT NULL AND integrated_date IS NOT NULL").agg(
        F.avg(F.abs(F.datediff("entrega_prevista", "entrega_real"))), F.avg(F.abs(days - usual))
    ).first()
    assert errors[0] <= 0.9 * errors[1]
    assert got.where("entrega_prevista IS NULL").isEmpty()
    moved = F.when(F.col("delivered_on") >= str(since), F.lit("2024-09-30")).otherwise(F.col("delivered_on"))
    later = RawTables(raw.order_extract.withColumn("delivered_on", moved), raw.store_registry, raw.store_region_map, raw.store_alias)
    columns = ["numero_pedido", "data_nota", "entrega_prevista"]
    assert got.select(columns).exceptAll(deliveries.predict_delivery_dates(later, wh, since).select(columns)).isEmpty()


@pytest.fixture(scope="module")
def markets(spark):
    """Two stores of one city share a region; a third, elsewhere, also serves it."""
    stores = spark.createDataFrame(
        [(1, "A", "Foz", "SC", 1000, "Media"), (2, "B", "Foz", "SC", 2000, "Media"), (3, "C", "Ipu", "SC", None, "Media"), (4, "D", None, "SC", 9, "Media")],
        "sk_loja int, cod_loja string, cidade string, uf string, populacao_cidade int, porte string",
    )
    facts = spark.createDataFrame(
        [(1, 3, "30", "Sim", 8, 2), (1, 3, "10", "Nao", 9, None), (2, 3, "20", "Nao", None, None), (3, 1, "40", "Sim", 4, 1), (4, 3, "7", "?", 5, 1)],
        "sk_loja int, qt_itens int, v string, houve_desconto string, dias_total_ate_entrega int, dias_nota_despacho int",
    ).selectExpr("*", "cast(v as decimal(15,2)) vl_liquido", "1 sk_categoria", "'App' canal_pedido")
    bridge = spark.createDataFrame([("A", 1, "1"), ("B", 1, "0.5"), ("B", 2, "0.5"), ("C", 1, "1"), ("D", 2, "1")], "cod_loja string, sk_praca int, w string")
    regions = spark.createDataFrame([(1, 9), (2, 100)], "sk_praca int, domicilios_com_pet int")
    categories = spark.createDataFrame([(1, "Racao")], "sk_categoria int, nome_categoria string")
    return Warehouse(
        fato_pedido=facts, dim_loja=stores, dim_praca=regions, dim_categoria=categories,
        bridge_loja_praca=bridge.selectExpr("cod_loja", "sk_praca", "cast(w as decimal(6,4)) fator_publico"),
    )


def test_a_shared_region_counts_once(markets):
    # Region 1: 40 + 20 / 2 + 40 over 9 households. Foz: 9 items among 2,000 inhabitants.
    got = {tuple(r) for r in comparisons.expansion_market_ranking(markets).collect()}
    assert got == {
        (1, "Foz", "SC", 2, 2000, Decimal("4.50"), Decimal("8.5"), Decimal("2.0"), Decimal("10.00")),
        (None, "Ipu", "SC", 1, None, None, Decimal("4.0"), Decimal("1.0"), Decimal("10.00")),
    }


def test_discounts_are_compared_among_like_orders(markets):
    assert [tuple(r) for r in comparisons.discount_effect_like_for_like(markets).collect()] == [("App", 1, 30.0, 15.0, 2.0)]
