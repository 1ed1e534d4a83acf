"""Column expressions on small hand-built rows, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions import (
    band,
    capitalize_label,
    clean_name,
    date_key,
    first_match,
    match_key,
    null_sentinel,
    parse_day_first_timestamp,
    parse_decimal_text,
    parse_grouped_int,
    parse_iso_date,
    parse_money,
    parse_month_first_timestamp,
    parse_whole_number,
    round_ratio,
    whole_token,
)
from starmart.plans import rules


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_month_first_timestamps(spark):
    got = one_col(
        spark,
        ["11/16/2023 02:30 PM", "1/5/2024 12:15 AM", "02/30/2024 01:00 PM", "16/11/2023 14:30", "", None,
         "12/31/2023 12:00 PM", "1/5/2024 13:15 PM", "1/5/2024 2:30 pm", "1/5/2024 2:30 PM\n"],
        parse_month_first_timestamp,
    )
    assert got == [
        dt.datetime(2023, 11, 16, 14, 30), dt.datetime(2024, 1, 5, 0, 15), None, None, None, None,
        dt.datetime(2023, 12, 31, 12, 0), None, None, None,
    ]


def test_day_first_mask_parses_ambiguous_dates_only(spark):
    got = one_col(spark, ["10/05/2023 03:15 PM", "11/16/2023 02:30 PM"], parse_day_first_timestamp)
    assert got == [dt.datetime(2023, 5, 10, 15, 15), None]


def test_iso_dates(spark):
    got = one_col(
        spark,
        ["2023-11-16", "2024-01-05 13:22:00", "2024-01-05T10:00", "05/01/2024", "2024-02-30", "", None, "2024-1-05"],
        parse_iso_date,
    )
    assert got == [dt.date(2023, 11, 16), dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None]


def test_date_keys(spark):
    df = spark.createDataFrame([(dt.date(2023, 11, 16),), (None,)], "d date")
    assert [r[0] for r in df.select(date_key("d")).collect()] == [20231116, -1]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("R$ 1.850,00", Decimal("1850.00")), ("1850.00", Decimal("1850.00")), ("12,5", Decimal("12.50")),
        ("1.200", Decimal("1.20")), ("", None), ("-", None), ("R$ -", None), ("0", Decimal("0.00")),
        ("-45,90", Decimal("-45.90")), ("R$ 12,3O", None), ("R$1850,00", Decimal("1850.00")),
        ("1.005", Decimal("1.01")), (None, None), ("1,2,3", None),
    ],
)
def test_money(spark, raw, expected):
    assert one_col(spark, [raw], parse_money) == [expected]


def test_whole_numbers_and_grouped(spark):
    assert one_col(spark, ["3", " 2", "-", "", "0", "dois", "2.5", "3 un", None, "99999999999"], parse_whole_number) == [
        3, 2, None, None, 0, None, None, None, None, None,
    ]
    assert one_col(spark, ["148.000", "148000", "", "-", None, "96.000", "1.2.3"], parse_grouped_int) == [
        148000, 148000, None, None, None, 96000, 123,
    ]


def test_weights(spark):
    got = one_col(spark, ["1", "0.85", "0.1500", "0,85", "", None, " 0.25 ", "0.12345", "abc"],
                  lambda c: parse_decimal_text(c, "decimal(6,4)"))
    assert got == [Decimal("1.0000"), Decimal("0.8500"), Decimal("0.1500"), None, None, None, Decimal("0.2500"),
                   Decimal("0.1235"), None]


def test_match_key_and_cleaning(spark):
    assert one_col(spark, ["Loja Pet São X", "LOJA PET SAO X", "X ", None, "ação"], match_key) == [
        "LOJA PET SAO X", "LOJA PET SAO X", "X ", None, "ACAO",
    ]
    assert one_col(
        spark, ["  Loja  Pet X/SC", "Loja Pet X /SC", "a   b", "Loja Pet X/sc", None], lambda c: clean_name(c, "/SC")
    ) == ["Loja Pet X", "Loja Pet X ", "a  b", "Loja Pet X/sc", None]
    assert one_col(spark, ["OURO ", "Padrão", "diamante"], capitalize_label) == ["Ouro", "Padrao", "Diamante"]


def test_sentinels_never_zero(spark):
    assert one_col(spark, ["", " - ", "-", " sim ", "0", "R$ -", None], null_sentinel) == [
        None, None, None, " sim ", "0", "R$ -", None,
    ]


def test_rule_order_matters(spark):
    def classify(c):
        return first_match(match_key(F.coalesce(c, F.lit(""))), rules.CATEGORY_RULES, rules.UNKNOWN)

    got = one_col(spark, ["Ração Medicamentosa", "ração", "Outros", "Brinquedo para gato", "", None], classify)
    assert got == ["Medicamento", "Racao", "Nao Informado", "Racao", "Nao Informado", "Nao Informado"]

    def chan(c):
        return first_match(match_key(F.coalesce(c, F.lit(""))), rules.CHANNEL_RULES, rules.UNKNOWN)

    got = one_col(spark, ["WhatsApp", "app", "Loja Física", "", "TELEVENDAS", "Marketplace"], chan)
    assert got == ["WhatsApp", "App", "Loja Fisica", "Nao Informado", "Telefone", "Nao Informado"]


def test_discount_flag(spark):
    def flag(c):
        return whole_token(match_key(F.trim(c)), rules.DISCOUNT_YES, rules.DISCOUNT_NO, rules.DISCOUNT_LABELS)

    got = one_col(spark, [" sim ", "v", "Não", "nao ", "false", "yes", "n/a", "", None], flag)
    assert got == ["Sim", "Sim", "Nao", "Nao", "Nao", "Nao Informado", "Nao Informado", "Nao Informado", "Nao Informado"]


def test_size_bands(spark):
    got = one_col(spark, [149, 150, 400, 401, None], lambda c: band(c, rules.SIZE_BANDS, rules.UNKNOWN), "int")
    assert got == ["Pequena", "Media", "Media", "Grande", "Nao Informado"]


def test_exact_rounding_matches_fractions(spark):
    from fractions import Fraction

    pairs = [(1, 3), (2, 3), (-1, 6), (201, 200), (5, 0), (-5, 2), (15, 10), (1, 8), (-1, 8), (123456789, 7)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()]
    for (n, d), g in zip(pairs, got):
        if d == 0:
            assert g is None
            continue
        q = Fraction(n, d) * 100
        want = (abs(q) + Fraction(1, 2)).__floor__() * (1 if q >= 0 else -1)
        assert g == Decimal(want) / 100


def test_iso_dates_need_a_possible_time_of_day(spark):
    texts = ["2024-01-05 23:59", "2024-01-05T7:05:09", "2024-01-05 25:99", "2024-01-05 12:60"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_date("t").isNotNull())
    assert [r[0] for r in df.collect()] == [True, True, False, False]
