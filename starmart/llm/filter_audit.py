"""How text filters interact: what each removes in every order in which they could be applied.

One pass over the documents notes which filters each fails. Documents that agree in that are counted
together, in one cell per part and combination of failed filters. A recursive query then extends each order
of filters by every letter not yet used, carries the filters applied so far as bits, and works
out the new step's metrics from the cells. So a step shared by many orders is computed once, and the
cost of trying all orders doesn't depend on the number of documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import split_words
from starmart.session import ensure_checkpoint_dir

#: The filter that fails documents equal to an earlier one; it needs the whole table.
COPY = "E"


def text_rules(text: Column, words: Column) -> dict[str, Column]:
    """The failure condition of each filter that looks at one text alone."""
    n_words = F.size(words)
    return {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def count_cells(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Count documents per part and set of failed filters: part, mask, docs, good, toxic.

    Bit i of ``mask`` stands for the i-th letter. A null text counts as empty, a null part as ''. ``docs``
    needs doc_id and text, ``labels`` doc_id, quality and toxic; a document without a label is neither
    good nor toxic, and repeated labels count once. Of equal texts, the rows with the smallest
    doc_id pass the last filter.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    rules = text_rules(F.col("text"), F.col("words"))
    mask = sum((rule.cast("int") * (1 << i) for i, rule in enumerate(rules.values())), F.lit(0))
    judged = read.withColumn("words", split_words(F.col("text"))).select(
        "doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marked = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # All documents less the first of each text are its copies, so no document has to look for its twin.
    # Equal rows with one doc_id are counted together and are first together.
    rows = marked.groupBy("doc_id", "digest", "part", "mask", "good", "toxic").agg(F.count("*").alias("n"))
    firsts = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "mask", "good", "toxic", "n")).alias("first"))
    copy = 1 << len(rules)
    counts = rows.select("part", (F.col("mask") + copy).alias("mask"), "good", "toxic", "n")
    moves = F.array(
        F.struct(F.col("first.mask").alias("mask"), F.col("first.n").alias("n")),
        F.struct((F.col("first.mask") + copy).alias("mask"), (-F.col("first.n")).alias("n")),
    )
    kept = firsts.select("first.part", "first.good", "first.toxic", F.inline(moves))
    return counts.unionByName(kept).groupBy("part", "mask").agg(
        F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def _metrics(letters: str) -> Mapping[str, str]:
    """SQL of a step's metrics over ``cells``, given the bits applied before it and its own."""

    def total(counted: str, condition: str) -> str:
        return f"aggregate(cells, 0L, (total, cell) -> total + if({condition}, {counted}, 0L))"

    fails, earlier = "(cell.mask & bit) != 0", "(cell.mask & applied) != 0"
    here = f"{fails} AND NOT {earlier}"
    # A document goes to whichever of its failed filters comes first, each in an equal share of all orders.
    orders = factorial(len(letters))
    return {
        "kept": total("cell.docs", "(cell.mask & (applied | bit)) = 0"),
        "removed": total("cell.docs", here),
        "redundant": total("cell.docs", f"{fails} AND {earlier}"),
        "unique_fails": total("cell.docs", "cell.mask = bit"),
        "good_lost": total("cell.good", here),
        "toxic_lost": total("cell.toxic", here),
        "shapley": total(f"cell.docs * ({orders} DIV bit_count(cell.mask))", fails),
    }


def try_all_orders(cells: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """Metrics of every step of every order of the filters: part, filter_order, step and the step's metrics.

    ``kept``: documents left after the step. ``removed``: taken out by it. ``redundant``: failing its
    filter but removed earlier. ``unique_fails``: failing no other filter. ``good_lost`` and ``toxic_lost``:
    removed here and labelled so. ``shapley``: what its filter removes, summed over all orders.
    No cells give no rows.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    boards = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells"))
    boards = boards.checkpoint()  # each level of the recursion reads them again
    metrics = _metrics(letters)
    fields = ", ".join(f"'{name}', {sql}" for name, sql in metrics.items())
    filters = ", ".join(f"named_struct('letter', '{letter}', 'bit', {1 << i})" for i, letter in enumerate(letters))
    schema = ", ".join(f"{name}: bigint" for name in metrics)
    orders = cells.sparkSession.sql(
        f"""
        WITH RECURSIVE prefixes(part, filter_order, applied, steps) AS (
            SELECT part, '', 0, CAST(array() AS array<struct<{schema}>>) FROM {{boards}}
            UNION ALL
            SELECT part, concat(filter_order, letter), applied | bit, array_append(steps, named_struct({fields}))
            FROM (
                SELECT part, filter_order, applied, steps, cells,
                       inline(filter(array({filters}), unused -> (applied & unused.bit) = 0)) AS (letter, bit)
                FROM prefixes JOIN {{boards}} USING (part)
            )
        )
        SELECT part, filter_order, steps FROM prefixes WHERE length(filter_order) = {len(letters)} LIMIT ALL
        """,
        boards=boards,
    )
    steps = orders.select("part", "filter_order", F.posexplode("steps").alias("position", "found"))
    return steps.select("part", "filter_order", (F.col("position") + 1).cast("int").alias("step"), "found.*")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """The metrics of ``try_all_orders`` for the five filters over whole documents."""
    return try_all_orders(count_cells(docs, labels, part))
