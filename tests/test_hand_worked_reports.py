"""Proration and reconciliation on a few orders whose results were worked out by hand."""

from decimal import Decimal

import pytest

from starmart.plans import audits, reports
from starmart.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def small(spark):
    """Store A serves two regions, B one whose weight is missing, C none; one order names no store."""
    fact = spark.createDataFrame(
        [("1", 1, 1, "100.01"), ("2", 1, 2, "50.00"), ("3", 2, 1, "30.00"), ("4", 3, 1, "7.00"), ("5", -1, 2, "2.50"), ("6", 1, 1, None)],
        "numero_pedido string, sk_loja int, sk_categoria int, v string",
    ).selectExpr("numero_pedido", "sk_loja", "sk_categoria", "cast(v as decimal(15,2)) vl_liquido")
    stores = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (-1, None)], "sk_loja int, cod_loja string")
    bridge = spark.createDataFrame(
        [("A", 10, "0.7500"), ("A", 11, "0.2500"), ("B", 10, None)], "cod_loja string, sk_praca int, w string"
    ).selectExpr("cod_loja", "sk_praca", "cast(w as decimal(6,4)) fator_publico")
    regions = spark.createDataFrame(
        [(10, "Norte", 1000), (11, "Sul", 0)], "sk_praca int, nome_praca string, domicilios_com_pet int"
    )
    categories = spark.createDataFrame([(1, "Racao"), (2, "Higiene")], "sk_categoria int, nome_categoria string")
    return Warehouse(fato_pedido=fact, dim_loja=stores, bridge_loja_praca=bridge, dim_praca=regions, dim_categoria=categories)


def test_revenue_is_prorated_by_weight_and_rounded_once(small):
    # 150.01 * 0.75 = 112.5075 and 150.01 * 0.25 = 37.5025
    got = {r.nome_praca: r.faturamento_rateado for r in reports.prorated_revenue_by_region(small).collect()}
    assert got == {"Norte": Decimal("112.51"), "Sul": Decimal("37.50")}


def test_proration_proof_puts_the_three_sums_side_by_side(small):
    assert tuple(reports.proration_proof(small).first()) == (Decimal("150.01"), Decimal("2.50"), Decimal("189.51"))


def test_reconciliation_reports_what_missing_weights_lose(small):
    # 30.00 of store B and 7.00 of store C reach no region.
    row = audits.reconcile_allocation(small).first()
    assert (row.total_fato, row.sem_loja, row.residuo, row.aprovado) == (Decimal("189.51"), Decimal("2.50"), Decimal("37.00"), False)


def test_category_join_keeps_the_total(small):
    row = audits.reconcile_category_join_total(small.fato_pedido, small.dim_categoria).first()
    assert (row.total_fato, row.total_apos_juncao, row.aprovado) == (Decimal(190), Decimal(190), True)


def test_delivery_share_is_weighted_and_ties_share_a_position(spark, small):
    # Store A: three deliveries, two in time; store B: no weight; one order is open and one names no store.
    fact = spark.createDataFrame(
        [(1, 8), (1, -1), (1, 9), (1, None), (2, 3), (-1, 3)], "sk_loja int, dias_total_ate_entrega int"
    )
    regions = small.dim_praca.selectExpr("*", "cast(sk_praca as string) cod_praca")
    wh = Warehouse(fato_pedido=fact, dim_loja=small.dim_loja, bridge_loja_praca=small.bridge_loja_praca, dim_praca=regions)
    assert {tuple(r) for r in reports.delivery_sla_by_region(wh).collect()} == {
        (1, "10", "Norte", Decimal("2.2500"), Decimal("1.5000"), Decimal("66.67")),
        (1, "11", "Sul", Decimal("0.7500"), Decimal("0.5000"), Decimal("66.67")),
    }
