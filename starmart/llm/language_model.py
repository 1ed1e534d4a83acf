"""Hashed maximum-entropy language model with class-factored words.

The chance of a word is the chance of its class, given the words before it, times the word's chance within
its class, given the word before it. Frequent words are classes of their own; all others share classes by
their hash. The class comes from a softmax over hashed features: the previous word, the one before it, both
together, and a skip over two words. Their number grows with the square root of the corpus. The weights are
trained by gradient steps in log space: the executors sum the observed and the expected class counts of every
feature, each step on another part of the corpus.

Within a class, a word's chance is ``(pairs + PRIOR * share) / (context + PRIOR)``: how often it followed the
word before it, its plain share of the class, and how often any word of the class followed. In logs that is
the share's log, plus a term that only the pair's and the word's counts decide, less one that only the context's
count decides. So both terms are looked up apart, in a table of all pairs and contexts of the training
corpus that no task holds as a whole. Word counts cover the whole training corpus too: the most frequent
words are held by every task, the long tail is joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.hashing import mix, word_hashes
from starmart.session import ensure_checkpoint_dir

#: Words whose counts every task holds: 16 bytes each.
HEAD = 1 << 17
#: Classes: one for the end of a text, one for each of the most frequent words, the rest for all others.
CLASSES, SINGLE = 64, 48
#: Buckets of each kind of feature for a small corpus, as a power of two.
LEAST_BITS = 10
#: So many tokens of a context's class the plain shares of its words count for.
PRIOR = 100.0
#: Training tokens for each shard of the table of pairs: a larger corpus has more shards, not larger ones.
SHARD_TOKENS = 1 << 20
#: Parts of the corpus, one gradient step each.
STEPS = 4
#: Four features are active at once, so each takes a part of the correction.
STEP_SIZE = 0.4
END = 1
_BLOCK = 1 << 15
_PAST = (1, 2, 3)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end token after each, and each text's first index (plus the end)."""
    words, bounds = word_hashes(texts)
    ends = bounds[1:] + np.arange(len(texts))
    all_tokens = np.full(len(words) + len(texts), END, np.uint64)
    is_word = np.ones(len(all_tokens), bool)
    is_word[ends] = False
    all_tokens[is_word] = words
    return all_tokens.view(np.int64), np.append(0, ends + 1)


def feature_bits(total: int) -> int:
    """Buckets of each kind of feature for a corpus of ``total`` tokens, as a power of two."""
    return max(LEAST_BITS, int(np.ceil(np.log2(total + 1) / 2)) - 2)


def features(stream: np.ndarray, bounds: np.ndarray, bits: int) -> np.ndarray:
    """Four feature buckets per token, from the three tokens before it in its text."""
    place = np.arange(len(stream)) - np.repeat(bounds[:-1], np.diff(bounds))
    before = []
    for k in _PAST:
        word = np.zeros(len(stream), np.uint64)
        word[k:] = stream[:-k].view(np.uint64) if k < len(stream) else 0
        before.append(np.where(place >= k, word, np.uint64(0)))
    one, two, three = before
    mixed = [one, two + np.uint64(11), one * np.uint64(3) + two * np.uint64(5), three + np.uint64(17)]
    return np.column_stack([mix(m) >> np.uint64(64 - bits) for m in mixed]).astype(np.int64) + (np.arange(4) << bits)


@dataclass
class Vocabulary:
    """Frequent words, sorted by hash, with their counts, and the words that are classes of their own."""

    words: np.ndarray
    counts: np.ndarray
    single: np.ndarray

    def classes(self, stream: np.ndarray) -> np.ndarray:
        shared = CLASSES - SINGLE - 1
        classes = SINGLE + 1 + (stream.view(np.uint64) % np.uint64(shared)).astype(np.int64)
        at = np.minimum(np.searchsorted(self.single, stream), len(self.single) - 1)
        classes = np.where(self.single[at] == stream, at + 1, classes)
        return np.where(stream == END, 0, classes)

    def find(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which tokens are frequent words, and the counts of those."""
        place = np.minimum(np.searchsorted(self.words, stream), len(self.words) - 1)
        return self.words[place] == stream, self.counts[place]


def log_chances(weights: np.ndarray, active: np.ndarray) -> np.ndarray:
    """The log chance of every class for each row of active features."""
    sums = weights[-1] + sum(np.take(weights, active[:, k], axis=0) for k in range(active.shape[1]))
    sums -= sums.max(1, keepdims=True)
    return sums - np.log(np.exp(sums).sum(1, keepdims=True))


def _sorting(numbers: np.ndarray, limit: int) -> np.ndarray:
    """A stable sorting order of whole numbers up to ``limit``; numpy sorts short types much faster."""
    return np.argsort(numbers.astype(np.min_scalar_type(limit)), kind="stable")


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def _gradients(vocabulary: Vocabulary, weights: np.ndarray, bits: int):
    """Per task and feature, how often each class was expected and observed; their difference is the gradient."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected, observed = np.zeros((4 << bits, CLASSES)), np.zeros((4 << bits) * CLASSES)
        for batch in batches:
            stream, bounds = tokens(batch["text"])
            active, classes = features(stream, bounds, bits), vocabulary.classes(stream)
            for column in active.T:
                observed += np.bincount(column * CLASSES + classes, minlength=observed.size)
            for at in range(0, len(stream), _BLOCK):
                part = active[at : at + _BLOCK]
                # A row per class: sums over runs of neighbours are many times faster than over runs of rows.
                chances = np.ascontiguousarray(np.exp(log_chances(weights, part)).T)
                for column in part.T:
                    order = _sorting(column, len(expected))
                    first = _run_starts(column[order])
                    expected[column[order[first]]] += np.add.reduceat(np.take(chances, order, axis=1), first, axis=1).T
        observed = observed.reshape(expected.shape)
        rows = np.flatnonzero(observed.any(1))
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(rows % 16, pa.int32()), "feature": pa.array(rows, pa.int32()),
            "counts": pa.array([r.tobytes() for r in np.hstack([expected, observed])[rows].astype("<f4")], pa.binary()),
        })

    return run


def _packed(rows: pa.Table, name: str, kind: str) -> np.ndarray:
    """The numbers of all rows of a binary column, end to end."""
    return np.frombuffer(b"".join(rows[name].to_pylist()), kind)


def _summed(rows: pa.Table) -> pa.Table:
    """One row per feature with the sums of its counts."""
    order = np.argsort(rows["feature"].to_numpy(), kind="stable")
    found, first = np.unique(rows["feature"].to_numpy()[order], return_index=True)
    counts = _packed(rows, "counts", "<f4").reshape(len(order), -1)[order]
    sums = np.add.reduceat(counts, first, axis=0, dtype=float).astype("<f4")
    return pa.table({"feature": pa.array(found, pa.int32()), "counts": pa.array([r.tobytes() for r in sums], pa.binary())})


def _context_keys(vocabulary: Vocabulary, class_sizes: np.ndarray, shards: int, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """What to count or look up for each word that shares its class: its pair with the word before, then its context.

    Returns per key: the key with its shard in the upper half, the place of its text, a number for the
    word if its count isn't known here, and the factor that makes a count a term of the chance.
    """
    stream, bounds = tokens(texts)
    before = np.zeros(len(stream), np.uint64)
    before[1:] = stream[:-1].view(np.uint64)
    before[bounds[:-1]] = 0
    classes = vocabulary.classes(stream)
    shared = np.flatnonzero(classes > SINGLE)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[shared]
    word, before, classes = stream[shared], before[shared], classes[shared]
    frequent, counts = vocabulary.find(word)
    word = word.view(np.uint64)
    pair = mix(word * np.uint64(3) + before * np.uint64(5))
    context = mix(before * np.uint64(7) + classes.astype(np.uint64))
    half = np.uint64(32)
    # All pairs of a rare word share a shard, where their sum is the word's count.
    home = np.concatenate([np.where(frequent, pair, mix(word)), context]) >> half
    keys = (home % np.uint64(shards)) << half | np.concatenate([pair, context]) & np.uint64(0xFFFFFFFF)
    rare = np.where(frequent, 0, (word >> half) | np.uint64(1)).astype("<u4")
    factor = class_sizes[classes] / PRIOR / np.where(frequent, counts + 1, 1)
    nothing = np.zeros(len(word), "<u4")
    return keys, np.tile(text, 2), np.append(rare, nothing), np.append(factor, np.full(len(word), -1 / PRIOR)).astype("<f4")


def _blocks(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """A row per shard with its part of every column; ``shards`` is sorted. Columns not given are null."""
    found, first = np.unique(shards, return_index=True)
    ends = np.append(first, len(shards))
    made = {"shard": pa.array(found.astype(np.int32))}
    for name in ("keys", "docs", "counts", "words", "factors"):
        cut = [columns[name][a:b].tobytes() if name in columns else None for a, b in zip(ends[:-1], ends[1:])]
        made[name] = pa.array(cut, pa.binary())
    return pa.RecordBatch.from_pydict(made)


_BLOCK_SCHEMA = "shard int, keys binary, docs binary, counts binary, words binary, factors binary"


def _taught(vocabulary: Vocabulary, class_sizes: np.ndarray, shards: int):
    """Counts of all pairs and contexts, packed by shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, _, words, factors = _context_keys(vocabulary, class_sizes, shards, batch["text"])
            order = np.argsort(keys, kind="stable")
            starts = _run_starts(keys[order])
            first, counts = order[starts], np.diff(np.append(starts, len(keys)))
            keys = keys[first]
            yield _blocks(
                keys >> np.uint64(32), keys=keys.astype("<u4"), counts=counts.astype("<u4"), words=words[first], factors=factors[first]
            )

    return run


def _asked(vocabulary: Vocabulary, class_sizes: np.ndarray, shards: int):
    """All pairs and contexts of the texts to score with their doc_id, packed by shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, text, _, _ = _context_keys(vocabulary, class_sizes, shards, batch["text"])
            shard = keys >> np.uint64(32)
            # Each pair is followed by its context, so that a text's keys stay together in every shard.
            order = np.arange(len(keys)).reshape(2, -1).T.ravel()
            order = order[_sorting(shard[order], shards)]
            docs = batch["doc_id"].to_numpy()[text[order]].astype("<i8")
            yield _blocks(shard[order], keys=keys[order].astype("<u4"), docs=docs)

    return run


def _context_logs(rows: pa.Table) -> pa.Table:
    """Per run of a document's keys, the sum of the terms of its pairs and contexts. What was never counted adds nothing."""
    asked, taught = rows.filter(pc.is_valid(rows["docs"])), rows.filter(pc.is_null(rows["docs"]))
    docs = _packed(asked, "docs", "<i8")
    terms, runs = np.zeros(len(docs)), _run_starts(docs)
    if len(taught):
        keys = _packed(taught, "keys", "<u4")
        order = np.argsort(keys, kind="stable")
        starts = _run_starts(keys[order])
        first = order[starts]
        keys, counts = keys[first], np.add.reduceat(_packed(taught, "counts", "<u4")[order], starts, dtype=float)
        words, factors = _packed(taught, "words", "<u4")[first], _packed(taught, "factors", "<f4")[first].astype(float)
        _, word = np.unique(words, return_inverse=True)
        factors = np.where(words > 0, factors / (np.bincount(word, counts)[word] + 1), factors)
        logs = np.sign(factors) * np.log10(1 + counts * np.abs(factors))
        wanted = _packed(asked, "keys", "<u4")
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        terms = np.where(keys[at] == wanted, logs[at], 0)
    sums = np.add.reduceat(terms, runs) if len(runs) else terms
    return pa.table({"doc_id": docs[runs], "context_log": sums})


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = np.unique(tokens(batch["text"])[0], return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": words, "n": counts.astype(np.int64)})


def _scores(vocabulary: Vocabulary, weights: np.ndarray, class_logs: np.ndarray, bits: int):
    """Per text one row with all that needs no rare word's count, and a row per distinct rare word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stream, bounds = tokens(batch["text"])
            classes, active = vocabulary.classes(stream), features(stream, bounds, bits)
            chance = np.empty(len(stream))
            for at in range(0, len(stream), _BLOCK):
                logs = log_chances(weights, active[at : at + _BLOCK])
                chance[at : at + _BLOCK] = logs[np.arange(len(logs)), classes[at : at + _BLOCK]] / np.log(10)
            frequent, counts = vocabulary.find(stream)
            known = np.where(frequent, np.log10(counts + 1), 0)
            ids = batch["doc_id"].to_numpy()
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids, "word": pa.nulls(len(ids), pa.int64()), "n": np.diff(bounds).astype(np.int64),
                "n_known": np.add.reduceat(frequent.astype(np.int64), bounds[:-1]),
                "counts_log": np.add.reduceat(known, bounds[:-1]),
                "context_log": np.add.reduceat(chance - class_logs[classes], bounds[:-1]),
            }) if len(ids) else _no_scores()
            rare = np.flatnonzero(~frequent)
            if len(rare):
                text = np.repeat(np.arange(len(ids)), np.diff(bounds))[rare]
                order = np.lexsort((stream[rare], text))
                text, word = text[order], stream[rare][order]
                first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (word[1:] != word[:-1])))
                zeros = np.zeros(len(first))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids[text[first]], "word": word[first], "n": np.diff(np.append(first, len(text))).astype(np.int64),
                    "n_known": zeros.astype(np.int64), "counts_log": zeros, "context_log": zeros,
                })

    return run


def _no_scores() -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "word": pa.int64(), "n": pa.int64(), "n_known": pa.int64(), "counts_log": pa.float64(), "context_log": pa.float64()}
    return pa.RecordBatch.from_pydict({name: pa.nulls(0, kind) for name, kind in kinds.items()})


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Train on ``training`` (column ``text``) and score ``docs`` (``doc_id``, an integer, and ``text``).

    Returns per document: doc_id, n_tokens (its words and one end), n_known (those seen in training),
    train_tokens, base_score (log10 of add-one unigram chances) and score (the model's log10 chance). Null
    and empty texts are only an end. A repeated doc_id gets one row with the sums of its rows. With
    no training text every token is unknown.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    training = training.select("text")
    counts = training.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("c")).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    head = counts.orderBy(F.desc("c"), "word").limit(HEAD).toArrow().to_pandas()
    if head.empty:
        head.loc[0] = (END, 0)
    single = np.sort(head["word"][head["word"] != END].to_numpy(np.int64)[:SINGLE])
    head = head.sort_values("word")
    vocabulary = Vocabulary(head["word"].to_numpy(np.int64), head["c"].to_numpy(np.int64), single if len(single) else np.array([END]))

    of_class = F.pandas_udf(lambda words: pd.Series(vocabulary.classes(words.to_numpy(np.int64))), "long")
    sizes = counts.withColumn("k", of_class("word")).groupBy("k").agg((F.sum("c") + F.count("*")).alias("size")).collect()
    class_sizes = np.ones(CLASSES)
    for k, size in sizes:
        class_sizes[k] += size

    bits = feature_bits(total)
    weights = np.zeros(((4 << bits) + 1, CLASSES), np.float32)
    weights[-1] = np.log(class_sizes / class_sizes.sum())
    # Every task sends a table of all features, so a task per core moves far less than one per input split.
    learners = training.coalesce(training.sparkSession.sparkContext.defaultParallelism)
    for step in range(STEPS):
        part = learners.filter(F.pmod(F.xxhash64("text"), F.lit(STEPS)) == step)
        met = part.mapInArrow(_gradients(vocabulary, weights, bits), "part int, feature int, counts binary")
        met = met.groupBy("part").applyInArrow(_summed, "feature int, counts binary").toArrow()
        table = np.zeros((4 << bits, 2 * CLASSES))
        table[met["feature"].to_numpy()] = _packed(met, "counts", "<f4").reshape(-1, 2 * CLASSES)
        expected, observed = table[:, :CLASSES], table[:, CLASSES:]
        weights[:-1] += np.log((observed + 5) / (expected + 5)).astype(np.float32) * STEP_SIZE

    docs, shards = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), total // SHARD_TOKENS + 1
    blocks = training.mapInArrow(_taught(vocabulary, class_sizes, shards), _BLOCK_SCHEMA).unionByName(
        docs.mapInArrow(_asked(vocabulary, class_sizes, shards), _BLOCK_SCHEMA)
    )
    contexts = blocks.groupBy("shard").applyInArrow(_context_logs, "doc_id long, context_log double")
    rows = docs.mapInArrow(
        _scores(vocabulary, weights, np.log10(class_sizes), bits),
        "doc_id long, word long, n long, n_known long, counts_log double, context_log double",
    )
    # Rows of a document as a whole have no word; a key of their own spreads them.
    keyed = rows.withColumn("whole", F.col("word").isNull()).withColumn("word", F.coalesce("word", F.xxhash64("doc_id")))
    found = keyed.join(counts, "word", "left").withColumn("c", F.when(~F.col("whole"), F.coalesce("c", F.lit(0))))
    sums = found.unionByName(contexts, allowMissingColumns=True).groupBy("doc_id").agg(
        F.sum(F.when(F.col("whole"), F.col("n"))).alias("n_tokens"),
        F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(F.col("n_known"))).alias("n_known"),
        F.sum(F.when(F.col("c") > 0, F.col("n") * F.log10(F.col("c") + 1)).otherwise(F.col("counts_log"))).alias("counts_log"),
        F.sum("context_log").alias("context_log"),
    )
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counts_log") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("counts_log") + F.col("context_log")).alias("score"),
    )
