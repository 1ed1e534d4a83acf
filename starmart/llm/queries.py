"""One job per operator over a folder of Parquet tables: ``job(spark, source_dir)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    credentials, decontamination, filter_audit, language_id, language_model, near_duplicates, ordered_packing, packing,
    prefix_trie, quality, sharding, toxicity, warc,
)
from starmart.llm.columns import held_out
from starmart.session import shared_dir

SHARDS = 24
TOXIC_FROM = 0.7
#: The vocabulary file that packing counts tokens by, in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, by a model that learns from three quarters of the labelled documents."""
    docs = _table(spark, source_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    model = language_id.fit(docs.filter(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that learns from two thirds of the labelled documents."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", held_out(F.col("doc_id"), 3, 1).alias("held_out"))
    model = toxicity.fit(docs.filter(~F.col("held_out")), _table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", "held_out", toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, named by its smallest doc_id."""
    return near_duplicates.group_near_duplicates(_table(spark, source_dir, "documents"))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and slot, in shards of nearly equal byte size, contiguous by doc_id."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("n_bytes"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(rows, F.col("n_bytes"), ["doc_id"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def scan_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's secrets: counts of the strong kinds, their digest, and all spans as text."""
    found = credentials.find_secrets(_table(spark, source_dir, "documents"))
    strong = F.filter("found", lambda s: s["kind"].isin(*credentials.STRONG))

    def spans(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in credentials.STRONG],
        F.sha2(spans(strong), 256).alias("base_sha256"), spans(F.col("found")).alias("spans"),
    )


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack_documents(_table(spark, source_dir, "documents"), tokenizer)


def score_language_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's log10 probability, by a model trained on six sevenths of the documents."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    unseen = held_out(F.col("doc_id"), 7, 2)
    scored = language_model.score_texts(docs, docs.filter(~unseen))
    return scored.select("doc_id", unseen.alias("held_out"), *scored.columns[1:])


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and return every capture in index order."""
    path = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, source_dir, "pages"), path)
    return warc.index_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured"
    )


def find_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words that stand in benchmark passages, and a digest of the items they are from."""
    found = decontamination.find_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality counts and whether line-first cleaning keeps it."""
    return quality.judge_documents(_table(spark, source_dir, "documents")).drop("clean_text")


def build_conversation_trie(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trie of all conversations, once groups of five share the opening of their first member.

    How many of its own turns a conversation gives up for that is a hash of its id, from 0 to 8.
    """
    conv_id = F.col("conv_id")
    turns = prefix_trie.share_openings(
        prefix_trie.order_turns(_table(spark, source_dir, "conversations")),
        family=conv_id - conv_id % 5, borrowed=F.crc32(conv_id.cast("string")) % 9,
    )
    return prefix_trie.build_trie(turns)


def audit_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of applying them."""
    return filter_audit.audit_filters(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def pack_documents_in_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces, cut from one stream into sequences of at most 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return ordered_packing.pack_in_order(_table(spark, source_dir, "documents"), tokenizer)
