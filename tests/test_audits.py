"""Audits pass on a correct build and fail on a corrupted one."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.plans import audits, dimensions, rules
from starmart.plans.warehouse import Warehouse, build_warehouse_frames, read_raw


@pytest.fixture(scope="module")
def built(spark, data_dir):
    raw = read_raw(spark, os.path.join(data_dir, "sf0.001"))
    return raw, build_warehouse_frames(spark, raw, with_order_key=True)


def replace(wh: Warehouse, **tables) -> Warehouse:
    return Warehouse(**{**wh.tables(), **tables})


def test_grain_catches_a_duplicated_fact_row(built):
    raw, wh = built
    assert audits.audit_fact_grain(raw.order_extract, wh.fato_pedido).first().aprovado
    doubled = wh.fato_pedido.unionByName(wh.fato_pedido.limit(1))
    assert not audits.audit_fact_grain(raw.order_extract, doubled).first().aprovado
    rules_ = dict(audits.conform_fact_schema(doubled).collect())
    assert rules_["pk_unica"] == 2


def test_category_join_reconciliation_catches_a_duplicated_dimension_row(built):
    _, wh = built
    assert audits.reconcile_category_join_total(wh.fato_pedido, wh.dim_categoria).first().aprovado
    dup = wh.dim_categoria.unionByName(wh.dim_categoria.where(F.col("sk_categoria") > 0).limit(1))
    assert not audits.reconcile_category_join_total(wh.fato_pedido, dup).first().aprovado


def test_allocation_catches_a_missing_bridge_and_a_changed_weight(built):
    _, wh = built
    ok = audits.reconcile_allocation(wh).first()
    stores = [r.cod_loja for r in wh.bridge_loja_praca.select("cod_loja").distinct().collect()]
    missing = replace(wh, bridge_loja_praca=wh.bridge_loja_praca.where(F.col("cod_loja") != stores[0]))
    assert not audits.reconcile_allocation(missing).first().aprovado
    assert audits.audit_bridge_coverage(missing.bridge_loja_praca, wh.dim_loja).first().lojas_sem_ponte >= 1
    heavier = wh.bridge_loja_praca.withColumn(
        "fator_publico",
        F.when(F.col("cod_loja") == stores[0], F.col("fator_publico") + F.lit(Decimal("0.05"))).otherwise(F.col("fator_publico")),
    ).withColumn("fator_publico", F.col("fator_publico").cast("decimal(6,4)"))
    assert audits.audit_bridge_weights(heavier).where(F.col("cod_loja") == stores[0]).count() == 1
    assert ok.residuo is not None


def test_unknown_members_and_orphans(built):
    _, wh = built
    assert all(r.aprovado for r in audits.audit_unknown_members(wh).collect())
    no_unknown = replace(wh, dim_loja=wh.dim_loja.where(F.col("sk_loja") != -1))
    verdict = {r.dimensao: r.aprovado for r in audits.audit_unknown_members(no_unknown).collect()}
    assert verdict["dim_loja"] is False
    orphans = dict(audits.audit_orphan_keys(no_unknown).collect())
    used = wh.fato_pedido.where(F.col("sk_loja") == -1).count()
    assert orphans["sk_loja"] == used


def test_null_key_and_negative_lag(built):
    _, wh = built
    nulled = wh.fato_pedido.withColumn("sk_categoria", F.when(F.col("sk_pedido") == 1, F.lit(None)).otherwise(F.col("sk_categoria")))
    assert audits.audit_null_keys(nulled).first()[0] == 1
    backwards = wh.fato_pedido.withColumn("dias_despacho_entrega", F.lit(-1))
    assert audits.audit_negative_lags(backwards).first()[0] == backwards.count()


def test_rule_precedence_and_label_present(spark, built):
    raw, wh = built
    wrong = [("RA", "Racao"), ("MED", "Medicamento")] + list(rules.CATEGORY_RULES[1:])
    from starmart.functions import first_match

    dim = wh.dim_categoria.withColumn(
        "nome_categoria",
        F.when(F.col("sk_categoria") == -1, F.col("nome_categoria")).otherwise(
            first_match(F.translate(F.upper("categoria_origem"), "ÁÀÂÃÄÇÉÊÍÓÔÕÚÜ", "AAAAACEEIOOOUU"), wrong, rules.UNKNOWN)
        ),
    )
    rows = audits.audit_rule_precedence(dim).collect()
    assert rows and not all(r.aprovado for r in rows)
    fact = wh.fato_pedido.withColumn("canal_pedido", F.when(F.col("canal_pedido") == "WhatsApp", "App").otherwise(F.col("canal_pedido")))
    assert not audits.audit_channel_label_present(fact).first().aprovado


def test_date_window_and_unmapped(built):
    _, wh = built
    row = audits.audit_order_date_range(wh.fato_pedido, "2023-09-01", "2024-08-31").first()
    assert row.primeira_data is not None
    wide = audits.audit_order_date_range(wh.fato_pedido, "2000-01-01", "2100-01-01").first()
    assert wide.aprovado
    unmapped = {r.categoria_origem for r in audits.find_unmapped_categories(wh.dim_categoria).collect()}
    assert "" in unmapped or "Outros" in unmapped


def test_suite_reports_every_check(spark, built):
    raw, wh = built
    rows = dict(audits.verdicts(raw, wh).collect())
    assert set(rows) == {
        "grao_fato", "chaves_nulas", "chaves_orfas", "membros_desconhecidos", "pesos_da_ponte",
        "categorias_sem_regra", "regra_medicamento", "whatsapp_presente", "lags_negativos", "residuo_rateio",
    }
    assert rows["grao_fato"] and rows["chaves_nulas"] and rows["membros_desconhecidos"] and rows["regra_medicamento"]


def test_calendar_covers_its_range(spark):
    cal = dimensions.build_calendar_dim(spark, "2023-09-01", "2024-04-22")
    assert cal.count() == 236
    row = cal.where(F.col("sk_tempo") == 20240229).first()
    assert row.dia_semana == "Quinta" and row.nome_mes == "Fevereiro" and row.fim_de_semana == "Nao"
    assert cal.where(F.col("sk_tempo") == 20230902).first().fim_de_semana == "Sim"
