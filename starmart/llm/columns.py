"""Column expressions over words, shared by the operators that stay inside Spark's functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words: space and the control characters tab to carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The words of a text; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def paired(left: Column, right: Column, shift: int) -> Column:
    """Hashes of ``left[i]`` with ``right[i + shift]``, for every i where both exist."""
    size = F.greatest(F.least(F.size(left), F.size(right) - shift), F.lit(0))
    return F.zip_with(F.slice(left, 1, size), F.slice(right, shift + 1, size), lambda a, b: F.xxhash64(a, b))


def covered_words(starts: Column, width: int) -> Column:
    """How many positions the windows ``[start, start + width)`` cover; ``starts`` is sorted and distinct."""
    following = F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1)))
    reach = F.zip_with(starts, following, lambda a, b: F.least(F.coalesce(b - a, F.lit(width)), F.lit(width)))
    return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the key, written as text, falls into the given fold."""
    return F.crc32(key.cast("string")) % folds == fold
