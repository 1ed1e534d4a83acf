"""Column expressions: every one is a Spark built-in composition, so it stays in codegen."""

from starmart.functions.numeric import exact_mean, ratio_sort_key, round_ratio, sign_aware_round
from starmart.functions.parse import (
    date_key,
    parse_decimal_text,
    parse_grouped_int,
    parse_iso_date,
    parse_money,
    parse_whole_number,
    parse_month_first_timestamp,
    parse_day_first_timestamp,
)
from starmart.functions.rules import band, first_match, whole_token
from starmart.functions.text import (
    capitalize_label,
    clean_name,
    is_blank,
    is_placeholder,
    match_key,
    null_sentinel,
    strip_accents,
)

__all__ = [
    "band",
    "capitalize_label",
    "clean_name",
    "date_key",
    "exact_mean",
    "first_match",
    "is_blank",
    "is_placeholder",
    "match_key",
    "null_sentinel",
    "parse_day_first_timestamp",
    "parse_decimal_text",
    "parse_grouped_int",
    "parse_iso_date",
    "parse_money",
    "parse_month_first_timestamp",
    "parse_whole_number",
    "ratio_sort_key",
    "round_ratio",
    "sign_aware_round",
    "strip_accents",
    "whole_token",
]
