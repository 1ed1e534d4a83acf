"""Credentials in text, found alone or by linking their parts.

Strong parts are reported wherever they stand: assignments of passwords and tokens, access key ids and
long hexadecimal strings. Endpoints and bare tokens are weak: alone they mean little, so they are
reported only when a complementary strong part stands within the same scope of characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: A host, by URL or IPv4 address, perhaps with a port.
ENDPOINT = r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?|(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9.])(?::[0-9]+)?"
#: A long run of letters and digits of both cases, as generated keys are.
TOKEN = r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}"

#: Kinds in reporting order: three strong ones, then two weak ones.
KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "endpoint": ENDPOINT, "token": TOKEN}
STRONG = ("assign", "access", "hex")
#: What completes a weak part: an endpoint needs any secret or key id, a bare token needs a key id.
COMPLETES = {"endpoint": STRONG, "token": ("access",)}
MIN_ASSIGNED = 6
SCOPE = 200


def _pieces(rank: int, kind: str) -> Column:
    """Each match of a kind with the length of the text since the match before."""
    found = F.regexp_extract_all("text", F.lit(KINDS[kind]), F.lit(0))
    before = F.split("text", KINDS[kind], -1)
    return F.transform(
        F.arrays_zip(found.alias("found"), before.alias("before")),
        lambda m, i: F.struct(
            F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), i.alias("i"),
            F.length(m["before"]).alias("gap"), m["found"].alias("found"),
        ),
    )


def find_parts(docs: DataFrame) -> DataFrame:
    """All candidate parts (doc_id, kind, rank, start, end) of documents that hold a strong pattern.

    Places count code points; ``end`` is exclusive. Matches of a kind are leftmost and do not
    overlap. Splitting at the pattern gives the stretches between matches, whose lengths and those
    of the matches add up to each match's place.
    """
    strong = F.col("text").rlike("|".join(KINDS[k] for k in STRONG))
    pieces = F.flatten(F.array(*[_pieces(rank, kind) for rank, kind in enumerate(KINDS)]))
    matches = (
        docs.filter(strong)
        .select("doc_id", F.explode(pieces).alias("m"))
        .select("doc_id", "m.*")
        .filter(F.col("found").isNotNull())
        .dropDuplicates(["doc_id", "rank", "i"])
    )
    upto = Window.partitionBy("doc_id", "rank").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("found")
    end = F.sum(F.col("gap") + size).over(upto)
    value = F.regexp_extract("found", ASSIGN, 2)
    return (
        matches.select("doc_id", "kind", "rank", (end - size).alias("start"), end.alias("end"), value.alias("value"))
        .filter((F.col("kind") != "assign") | (F.length("value") >= MIN_ASSIGNED))
        .drop("value")
    )


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Keep strong parts, and weak parts with at most ``scope`` characters between them and a complementary part.

    Of the complementary parts that start before a part, the one that ends last is nearest; of those after
    it, the one that starts first. Running extremes over each document's parts give both, so no pairs are built.
    """
    document = Window.partitionBy("doc_id")
    before = document.orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = document.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def beside(kinds: tuple[str, ...]) -> Column:
        completes = F.col("kind").isin(*kinds)
        since = F.col("start") - F.max(F.when(completes, F.col("end"))).over(before)
        until = F.min(F.when(completes, F.col("start"))).over(after) - F.col("end")
        return F.coalesce(F.least(since, until) <= scope, F.lit(False))

    completed = F.col("kind").isin(*STRONG)
    for weak, kinds in COMPLETES.items():
        completed |= (F.col("kind") == weak) & F.col(f"beside_{weak}")
    besides = {f"beside_{weak}": beside(kinds) for weak, kinds in COMPLETES.items()}
    return parts.withColumns(besides).filter(completed).drop(*besides)


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Return every document with its secrets: doc_id and ``found``, an array sorted by place.

    Each element has start, rank (the kind's place in ``KINDS``), end and kind. Null and empty texts
    have none. Repeated rows each get the same answer.
    """
    linked = link_parts(find_parts(docs), scope)
    found = linked.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind"))).alias("found"))
    none = F.array().cast(found.schema["found"].dataType)
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", F.coalesce("found", none).alias("found"))


def redact(docs: DataFrame, scope: int = SCOPE, mark: str = "[REDACTED]") -> DataFrame:
    """Replace every found secret in ``text`` by a mark; all rows and columns stay.

    Overlapping secrets become one mark. Only documents with a strong pattern are joined with their
    secrets; the others pass through unread and unmoved.
    """
    strong = F.coalesce(F.col("text").rlike("|".join(KINDS[k] for k in STRONG)), F.lit(False))
    suspects = docs.filter(strong)
    linked = link_parts(find_parts(suspects), scope)
    spans = linked.groupBy(F.col("doc_id").alias("_of")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans")
    )
    joined = suspects.join(spans, suspects["doc_id"] == spans["_of"], "left")
    kept = F.aggregate(
        F.coalesce("_spans", F.array().cast(spans.schema["_spans"].dataType)),
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("upto")),
        lambda done, span: F.struct(
            F.when(span["start"] < done["upto"], done["text"]).otherwise(
                F.concat(done["text"], _cut(done["upto"], span["start"]), F.lit(mark))
            ).alias("text"),
            F.greatest(done["upto"], span["end"]).alias("upto"),
        ),
        lambda done: F.concat(done["text"], _cut(done["upto"], F.length("text"))),
    )
    return joined.withColumn("text", kept).select(docs.columns).unionByName(docs.filter(~strong))


def _cut(start: Column, end: Column) -> Column:
    return F.substring("text", (start + 1).cast("int"), (end - start).cast("int"))
