"""Ordered rule classifiers and bands, as chained CASE expressions.

Rules are data: a sequence of ``(token, label)`` pairs evaluated in order, the
first match winning.  Order matters (``MED`` before ``RA`` so that medicated
food is medication; ``WHATS`` before ``APP``), so callers pass tuples, never sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import _col


def first_match(key: Column | str, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """Label of the first rule whose token the key contains; ``default`` when none does."""
    key = _col(key)
    expr = None
    for token, label in rules:
        cond = key.contains(token)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def lookup_label(value: Column | str, mapping: Sequence[tuple[str, str]], default: str) -> Column:
    """Exact-value mapping (``value == k`` gives ``v``), ``default`` otherwise."""
    value = _col(value)
    expr = None
    for k, v in mapping:
        cond = value == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def whole_token(
    key: Column | str,
    yes: Sequence[str],
    no: Sequence[str],
    labels: tuple[str, str, str],
) -> Column:
    """Three-valued flag from a whole-token comparison: yes, no or unknown."""
    key = _col(key)
    yes_label, no_label, unknown = labels
    return (
        F.when(key.isin(*yes), F.lit(yes_label))
        .when(key.isin(*no), F.lit(no_label))
        .otherwise(F.lit(unknown))
    )


def band(value: Column | str, bands: Sequence[tuple[float | None, str]], missing: str) -> Column:
    """Band a number by ascending upper limits, each inclusive; ``None`` closes the last band.

    ``[(149, 'Pequena'), (400, 'Media'), (None, 'Grande')]`` makes 149 small,
    150 and 400 medium and 401 large.  NULL gives ``missing``.
    """
    value = _col(value)
    expr = F.when(value.isNull(), F.lit(missing))
    for limit, label in bands:
        expr = expr.otherwise(F.lit(label)) if limit is None else expr.when(value <= limit, F.lit(label))
    return expr
