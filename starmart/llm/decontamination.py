"""Benchmark passages inside training documents.

A benchmark item's windows of consecutive words are hashed into a bit set of fixed size, which every
task holds. Each document's own window hashes are looked up there; the few windows that pass are
then compared word for word with the benchmark's windows, so hash collisions change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import paired, split_words
from starmart.operators.lookup import lookup

#: Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _with_window_hashes(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Add, per window length k, the column ``w<k>`` with the hash of every k consecutive ``words``.

    Words are hashed in lower case. Hashes of 2, 4 and 8 words come from pairs of shorter ones; other
    lengths join two windows that overlap.
    """
    df = df.withColumn("w1", F.transform("words", lambda w: F.xxhash64(F.lower(w))))
    done = 1
    for k in sorted({1, *lengths}):
        while done * 2 <= k:
            df = df.withColumn(f"w{done * 2}", paired(F.col(f"w{done}"), F.col(f"w{done}"), done))
            done *= 2
        if k != done:
            df = df.withColumn(f"w{k}", paired(F.col(f"w{done}"), F.col(f"w{done}"), k - done))
    return df


def _window_text(words: Column, start: Column, k: Column) -> Column:
    return _ascii_lower(F.array_join(F.slice(words, start + 1, k), " "))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct windows (item_id, k, passage, h) of all items; an item shorter than a window is one.

    Items without words, null texts among them, have no window.
    """
    items = benchmark.select("item_id", split_words(F.col("text"), SEPARATORS).alias("words")).filter(F.size("words") > 0)
    items = items.withColumn("k", F.least(F.size("words"), F.lit(window)))
    starts = F.sequence(F.lit(0), F.size("words") - F.col("k"))
    placed = items.withColumn("start", F.explode(starts))
    cut = placed.select("item_id", "k", F.slice("words", F.col("start") + 1, F.col("k")).alias("words"))
    return cut.select("item_id", "k", _ascii_lower(F.array_join("words", " ")).alias("passage"), "words").distinct()


def _hash_filter(windows: DataFrame, lengths: list[int], bits: int) -> Column:
    """A bit set, as an array literal of 64-bit words, with two bits set for each window's hash."""
    hashed = _with_window_hashes(windows, lengths)
    h = F.coalesce(*[F.when(F.col("k") == k, F.get(f"w{k}", F.lit(0))) for k in lengths])
    bit = F.explode(F.array(*_bits_of(h, bits)))
    words = (
        hashed.select(bit.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("value"))
        .collect()
    )
    table = [0] * (bits // 64)
    for word, value in words:
        table[word] = value
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>")


def _bits_of(h: Column, bits: int) -> list[Column]:
    return [h.bitwiseAND(bits - 1), F.shiftrightunsigned(h, 32).bitwiseAND(bits - 1)]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, filter_bits: int = 1 << 20) -> DataFrame:
    """Return per document its words inside benchmark windows and the items they come from.

    Columns: doc_id, n_words, n_hit (words covered by any occurring window), item_ids (sorted as
    strings), hits (the covered stretches as sorted (start, end) word places, one per window).
    Documents without words have no hits. ``filter_bits``, a power of two, only trades memory for
    fewer exact comparisons. A repeated doc_id with the same text gives one row.
    """
    windows = benchmark_windows(benchmark, window).checkpoint()
    lengths = sorted(r.k for r in windows.select("k").distinct().collect()) or [window]
    seen = _hash_filter(windows, lengths, filter_bits)

    def passes(h: Column) -> Column:
        first, second = (F.getbit(F.get(seen, F.shiftright(b, 6).cast("int")), b.bitwiseAND(63).cast("int")) == 1
                         for b in _bits_of(h, filter_bits))
        return first & second

    texts = docs.select("doc_id", split_words(F.col("text"), SEPARATORS).alias("words"))
    hashed = _with_window_hashes(texts, lengths)

    def places(k: int) -> Column:
        """The windows of one length that pass; while scanning, only their places are kept."""
        starts = F.array_compact(F.transform(f"w{k}", lambda h, i: F.when(passes(h), i)))
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(k).alias("k")))

    suspects = (
        hashed.select("doc_id", "words", F.concat(*[places(k) for k in lengths]).alias("places"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.explode_outer(
                F.transform("places", lambda p: F.struct(
                    p["start"].alias("start"),
                    (p["start"] + p["k"]).alias("end"),
                    _window_text(F.col("words"), p["start"], p["k"]).alias("passage"),
                ))
            ).alias("place"),
        )
        # A document without suspects keeps one row, under a key of its own that equals no passage.
        .select("doc_id", "n_words", "place.start", "place.end",
                F.coalesce("place.passage", F.concat(F.lit("#"), F.col("doc_id").cast("string"))).alias("passage"))
    )
    found = lookup(suspects, windows.groupBy("passage").agg(F.collect_set("item_id").alias("items")), "passage")
    hit = F.when(F.col("items").isNotNull(), F.struct("start", "end"))
    merged = found.groupBy("doc_id", "n_words").agg(
        F.sort_array(F.collect_set(hit)).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto")),
        lambda a, h: F.struct(
            (a["n"] + F.greatest(h["end"] - F.greatest(h["start"], a["upto"]), F.lit(0))).alias("n"),
            F.greatest(a["upto"], h["end"]).alias("upto"),
        ),
    )
    item_ids = F.sort_array(F.transform("items", lambda i: i.cast("string")))
    return merged.select("doc_id", "n_words", covered["n"].alias("n_hit"), item_ids.alias("item_ids"), "hits")
