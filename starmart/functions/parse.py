"""Parsers from raw text to typed values.

Every parser is total: malformed text gives NULL and never fails the job, even
with ANSI mode on.  A regular expression states the accepted shape first, then
a ``try_`` built-in does the conversion, which also rejects impossible dates
and out-of-range numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import _col, is_blank

# An optionally signed whole number.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# An optionally signed decimal number with a dot as the decimal point.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Month/day/year hour:minute AM|PM, as written by the order system.
MONTH_FIRST_12H = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}) (AM|PM)\z"
# ISO date, alone or followed by a space or 'T' and a time of day.
ISO_DATE_PREFIX = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T]([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?\z"


def parse_whole_number(c: Column | str, dtype: str = "int") -> Column:
    """Trimmed text that is an optionally signed whole number in range, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(dtype))


def parse_grouped_int(c: Column | str, dtype: str = "int") -> Column:
    """Whole number written with dots as thousand separators: ``'148.000'`` is 148000."""
    t = F.trim(F.replace(_col(c), F.lit("."), F.lit("")))
    return F.when(~is_blank(c) & t.rlike(WHOLE_NUMBER), t.try_cast(dtype))


def parse_decimal_text(c: Column | str, dtype: str = "decimal(6,4)") -> Column:
    """Trimmed text as a plain dot-decimal, rounded half up to the type's scale."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(dtype))


def parse_money(c: Column | str, symbol: str = "R$", dtype: str = "decimal(15,2)") -> Column:
    """Mixed-format money text to an exact decimal.

    The currency symbol is dropped.  With a comma present, dots group thousands
    and the comma is the decimal point (``'R$ 1.850,00'``); without one, the dot
    is the decimal point, so ``'1.200'`` reads as 1.20.  Blank, dash and junk
    give NULL; ``'0'`` gives 0.00.
    """
    raw = _col(c)
    rest = F.replace(raw, F.lit(symbol), F.lit(""))
    no_spaces = F.replace(rest, F.lit(" "), F.lit(""))
    number = F.when(
        raw.contains(","),
        F.replace(F.replace(no_spaces, F.lit("."), F.lit("")), F.lit(","), F.lit(".")),
    ).otherwise(no_spaces)
    return F.when(~is_blank(rest) & number.rlike(PLAIN_DECIMAL), number.try_cast(dtype))


def _timestamp(raw: Column, month: Column, day: Column) -> Column:
    """Text of the shape ``MONTH_FIRST_12H``, with its first two numbers named by the caller.

    The shape is matched once; the parts are then cut out by their separators, which is much faster than by groups.
    """
    time = F.substring_index(raw, " ", -2)
    hour12 = F.substring_index(time, ":", 1).try_cast("int")
    hour24 = F.pmod(hour12, F.lit(12)) + F.when(raw.endswith("PM"), F.lit(12)).otherwise(F.lit(0))
    return F.when(
        raw.rlike(MONTH_FIRST_12H) & hour12.between(1, 12),
        F.try_make_timestamp_ntz(
            years=F.substring(F.substring_index(raw, "/", -1), 1, 4).try_cast("int"),
            months=month.try_cast("int"), days=day.try_cast("int"),
            hours=hour24, mins=F.substring(raw, -5, 2).try_cast("int"), secs=F.lit(0),
        ),
    )


def _first_two(raw: Column) -> tuple[Column, Column]:
    return F.substring_index(raw, "/", 1), F.substring_index(F.substring_index(raw, "/", 2), "/", -1)


def parse_month_first_timestamp(c: Column | str) -> Column:
    """``'11/16/2023 02:30 PM'`` to wall-clock 2023-11-16 14:30 (no zone, no DST shift)."""
    month, day = _first_two(_col(c))
    return _timestamp(_col(c), month, day)


def parse_day_first_timestamp(c: Column | str) -> Column:
    """The same 12-hour shape read day first (``'16/11/2023 02:30 PM'``)."""
    day, month = _first_two(_col(c))
    return _timestamp(_col(c), month, day)


def parse_iso_date(c: Column | str) -> Column:
    """Text starting with a valid ISO date (optionally followed by a time) to a date."""
    raw = _col(c)
    return F.when(raw.rlike(ISO_DATE_PREFIX), F.substring(raw, 1, 10).try_cast("date"))


def date_key(d: Column | str, missing: int = -1) -> Column:
    """Smart calendar key ``YYYYMMDD`` as an integer, ``missing`` for a NULL date."""
    d = _col(d)
    return F.coalesce(
        F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d), F.lit(missing)
    ).cast("int")
