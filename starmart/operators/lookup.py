"""Dimension lookups with a checked broadcast.

A lookup side is broadcast only when its row count is known to be under a
bound: either remembered from the job that built it (dense keying counts rows
as a by-product) or measured here.  Above the bound the join is left to a
shuffle join, where adaptive execution splits a hot key on the probe side.
"""

from __future__ import annotations

import weakref
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS_CONF = "starmart.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 250_000

_ROWS: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


def remember_rows(df: DataFrame, rows: int | None) -> DataFrame:
    """Record a known row count (an upper bound) for ``df``."""
    if rows is not None:
        _ROWS[df] = rows
    return df


def known_rows(df: DataFrame) -> int | None:
    return _ROWS.get(df)


def broadcast_bound(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def fits_broadcast(small: DataFrame, bound_rows: int | None = None, max_rows: int | None = None) -> bool:
    """True when ``small`` has at most ``max_rows`` rows.

    ``bound_rows`` is an upper bound already known (for instance the size of
    the dimension the lookup table was derived from); without one the rows are
    counted, stopping one past the limit.
    """
    limit = broadcast_bound(small) if max_rows is None else max_rows
    bound = bound_rows if bound_rows is not None else known_rows(small)
    if bound is None:
        bound = small.limit(limit + 1).count()
    return bound <= limit


def sized(small: DataFrame, bound_rows: int | None = None, max_rows: int | None = None) -> DataFrame:
    """``broadcast(small)`` when it is proven small, else ``small`` unchanged."""
    return F.broadcast(small) if fits_broadcast(small, bound_rows, max_rows) else small


def lookup(
    left: DataFrame,
    table: DataFrame,
    on: Sequence[str] | str,
    how: str = "left",
    bound_rows: int | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Join ``left`` to a lookup ``table`` on ``on``, broadcasting the table only when proven small."""
    return left.join(sized(table, bound_rows, max_rows), on, how)
