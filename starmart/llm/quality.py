"""Line-first cleaning, then document rules.

Each line is judged alone: lines that look like navigation, boilerplate, symbol noise or shouting, or
that repeat one word, are removed. A document that loses too much of its text that way is rejected,
as are documents with few words or with much repeated text.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import covered_words, paired, split_words

#: Words per window when looking for text that a document repeats.
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = r"[#*$%&|<>]"

#: A line of a site menu or link bar: three or more separated entries.
LINK_BAR = r"^(?:[^|]*\|){3}|^(?:[^»›]*[»›]){3}"
#: A short line that is only a menu entry.
MENU_ENTRY = (
    r"^(?i:home|menu|search|log\x20?in|sign\x20?up|next|previous|read more|skip to content|share this)\W*$"
)
#: Phrases of legal notices and site furniture, in lower case.
BOILERPLATE = (
    "all rights reserved", "licensed under", "released under the", "privacy policy", "terms of use",
    "terms of service", "enable javascript", "uses cookies", "subscribe to our",
)
#: Symbols glued to word after word, or one shouted word after another. Matches begin where a run or a word
#: does and never give back what they took, so the time grows with the line, however long its words are.
NOISE = (
    r"(?<![#*$%&<>])(?:[#*$%&<>]{2,}+(?:\s++|$)(?:[^\s#*$%&<>]++)?+){3}"
    r"|(?<!\S)(?:\S++(?<=\S!!)\s++){3}"
)
#: One word nine times in a row, which makes two equal windows of eight words.
STUTTER = r"(?:^|\s)(\S++)(?:\s++\1){8}(?:\s|$)"


def _contains_any(text: Column, parts: Iterable[str]) -> Column:
    return reduce(or_, [text.contains(part) for part in parts])


def plain_flaw(line: Column) -> Column:
    """Whether a line is only a menu entry, or long without any punctuation."""
    menu = (F.length(line) <= 40) & line.rlike(MENU_ENTRY)
    return menu | ((F.length(line) >= 200) & ~line.rlike(r"[.!?;:,…。，！？]"))


def any_flaw(line: Column) -> Column:
    """Whether a line fails any rule: those of ``plain_flaw``, link bars, boilerplate, noise or stutter."""
    patterns = line.rlike(LINK_BAR) | line.rlike(NOISE) | line.rlike(STUTTER)
    return plain_flaw(line) | patterns | _contains_any(F.lower(line), BOILERPLATE)


def judge_documents(docs: DataFrame, max_lost: float = 0.5) -> DataFrame:
    """Return per document its cleaned text, its counts and whether it is kept.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    clean_text, lost (share of the characters that went with bad lines), kept. A null or blank
    text has no words and is rejected. Repeated rows are judged alike, each on its own.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = (
        texts.withColumn("words", split_words(F.col("text")))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("h1", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("h2", paired(F.col("h1"), F.col("h1"), 1))
        .withColumn("h4", paired(F.col("h2"), F.col("h2"), 2))
        .withColumn("h8", paired(F.col("h4"), F.col("h4"), 4))
        .withColumn("placed", _placed_if_repeated(F.col("h8")))
        .withColumn("twins", _twin_places(F.col("placed")))
        .withColumn("n_repeat_words", covered_words(F.col("twins"), REPEAT_WINDOW))
        .withColumn("lower", F.lower("text"))
        .withColumn("n_symbols", F.regexp_count("text", F.lit(SYMBOLS)).cast("long"))
        # Most documents hold nothing that the costlier line patterns could match.
        .withColumn("suspect", (F.col("n_symbols") > 0) | (F.col("n_repeat_words") > 0)
                    | _contains_any(F.col("lower"), [*"»›", "!!", *BOILERPLATE]))
        .select(
            "doc_id",
            "text",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            "n_repeat_words",
            F.array_join(
                F.when(F.col("suspect"), F.filter(F.split("text", "\n"), lambda line: ~any_flaw(line)))
                .otherwise(F.filter(F.split("text", "\n"), lambda line: ~plain_flaw(line))),
                "\n",
            ).alias("clean_text"),
        )
    )
    few = F.col("n_words") < MIN_WORDS
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (
        counted.withColumn("base_failed", few | repeated)
        .withColumn("lost", 1 - F.length("clean_text") / F.greatest(F.length("text"), F.lit(1)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost))
        .drop("text")
    )


def _placed_if_repeated(windows: Column) -> Column:
    """The window hashes with their places, sorted, if any hash occurs twice; else nothing to look at."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), placed).otherwise(
        F.array().cast("array<struct<h:bigint,i:int>>")
    )


def _twin_places(placed: Column) -> Column:
    """The sorted places of windows whose neighbour in hash order is equal."""
    twins = F.zip_with(
        placed,
        F.slice(placed, 2, F.greatest(F.size(placed), F.lit(1))),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
    )
    return F.sort_array(F.array_distinct(F.flatten(F.array_compact(twins))))
