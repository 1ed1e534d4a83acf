"""Text normalisation: match keys, placeholders and literal name cleaning.

Names are compared blind to case and to Latin accents, but never blind to
spaces: ``'X '`` and ``'X'`` are different keys.  The key is spelled out
explicitly instead of relying on a collation, so that it can be stored,
grouped on and used in hash and broadcast joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin capitals and their plain letters, position by position.
ACCENTED_UPPER = "ÁÀÂÃÄÇÉÈÊËÍÌÎÏÑÓÒÔÕÖÚÙÛÜ"
PLAIN_UPPER = "AAAAACEEEEIIIINOOOOOUUUU"
# The same letters in lower case.
ACCENTED_LOWER = "áàâãäçéèêëíìîïñóòôõöúùûü"
PLAIN_LOWER = "aaaaaceeeeiiiinooooouuuu"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """Upper case with accents removed; spaces kept, NULL stays NULL."""
    return F.translate(F.upper(_col(c)), ACCENTED_UPPER, PLAIN_UPPER)


def strip_accents(c: Column | str) -> Column:
    """Remove accents from Latin letters, keeping their case."""
    return F.translate(_col(c), ACCENTED_UPPER + ACCENTED_LOWER, PLAIN_UPPER + PLAIN_LOWER)


def capitalize_label(c: Column | str) -> Column:
    """Trim spaces, drop accents, first letter upper and the rest lower (``'OURO '`` -> ``Ouro``)."""
    t = strip_accents(F.trim(_col(c)))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def is_placeholder(c: Column | str, tokens: tuple[str, ...] = ("", "-")) -> Column:
    """True when the value, trimmed of spaces, is one of the placeholder tokens (NULL gives NULL)."""
    return F.trim(_col(c)).isin(*tokens)


def is_blank(c: Column | str, tokens: tuple[str, ...] = ("", "-")) -> Column:
    """True for NULL or a placeholder; never NULL itself."""
    c = _col(c)
    return c.isNull() | F.coalesce(is_placeholder(c, tokens), F.lit(False))


def null_sentinel(c: Column | str, tokens: tuple[str, ...] = ("", "-")) -> Column:
    """Placeholders become NULL; every other value is returned untouched (not trimmed)."""
    c = _col(c)
    return F.when(~is_placeholder(c, tokens), c)


def clean_name(c: Column | str, suffix: str = "/SC") -> Column:
    """Literal cleaning, in this order: trim, delete ``suffix``, halve runs of two spaces.

    Each step is case-sensitive, and because trimming comes first, ``'X /SC'``
    keeps a trailing space.  Three spaces become two.
    """
    return F.replace(F.replace(F.trim(_col(c)), F.lit(suffix), F.lit("")), F.lit("  "), F.lit(" "))
