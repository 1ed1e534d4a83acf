"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, source_dir)`` and returns a DataFrame; all but
the last return the columns of ``docs``. ``run`` writes each step's result as Parquet in the shared checkpoint
folder and gives it to the next step, so a lost executor costs no more than the step that was running.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import credentials, decontamination, language_id, near_duplicates, packing
from starmart.llm.queries import TOKENIZER
from starmart.session import shared_dir


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Set ``lang`` where it is missing; drop documents in which no language can be seen.

    If no document has a ``lang`` to learn from, all documents with a letter stay as they are.
    """
    model = language_id.fit(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(F.col("text"), model)["lang"]
    known = docs.withColumn("lang_found", found).filter(F.col("lang_found") != language_id.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "lang_found")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    groups = near_duplicates.group_near_duplicates(docs)
    return docs.join(groups.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return docs.join(found.filter("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    clean = credentials.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place all documents in sequences of at most 2,048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all steps to the documents of a folder."""
    docs, folder = spark.read.parquet(f"{source_dir}/documents.parquet"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, step in STAGES:
        step(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
