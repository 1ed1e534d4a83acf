"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Documents become pieces of token ids no longer than a sequence. Pieces are range-sorted by length, the
longest first, which gives each a global rank. Matching then runs in bulk steps: all pieces of one
length go to the sequences with the smallest sufficient gap, ranks decide who gets which, the gaps
shrink, and the rest look for the next larger gap or open new sequences. Since pieces of equal length and
sequences of equal gap are interchangeable, a step needs only their counts. These have at most one entry
per possible length, whatever the corpus holds, and every piece finds its place from its rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tokens import word_tokenizer
from starmart.operators.keys import add_dense_key
from starmart.session import ensure_checkpoint_dir

SEQUENCE = 2048


def _pieces(tokenizer_json: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_json, end_id)
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for first, tokens in tokenizer.encode(batch["text"]):
                bounds, rows = tokens.bounds.tolist(), []
                for doc_id, start, end in zip(doc_ids[first:], bounds, bounds[1:]):
                    for piece, at in enumerate(range(start, end, length)):
                        part = tokens.ids[at : min(at + length, end)]
                        rows.append((doc_id, piece, at - start, len(part), zlib.crc32(part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return run


def plan_packing(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Place ``counts[length]`` pieces of every length, the longest first, each into the smallest gap that fits.

    Returns runs of pieces in rank order: the rank of the run's first piece, the first piece's
    sequence (each later piece of the run takes the next sequence), and the offset there.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs (first sequence, how many)
    open_gaps = 0  # one bit per gap that some sequence has
    plan, rank, sequences = [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            fitting = open_gaps >> length
            if fitting:
                gap = length + (fitting & -fitting).bit_length() - 1
                first, size = gaps[gap].pop()
                taken = min(size, left)
                if taken < size:
                    gaps[gap].append((first + taken, size - taken))
                if not gaps[gap]:
                    open_gaps ^= 1 << gap
            else:
                # As many new sequences as hold the rest when each takes several.
                gap, first, taken = capacity, sequences, -(-left // (capacity // length))
                sequences += taken
            plan.append((rank, first, capacity - gap))
            rank, left = rank + taken, left - taken
            if gap > length:
                gaps.setdefault(gap - length, []).append((first, taken))
                open_gaps |= 1 << (gap - length)
    return pd.DataFrame(plan, columns=["rank", "sequence", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end_id: int = 0) -> DataFrame:
    """Tokenize whole documents and place them in sequences of at most ``sequence`` tokens.

    ``tokenizer`` is the path of a tokenizers JSON file on the driver. Returns per piece: doc_id (an integer),
    piece, start, length, ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id and
    offset. Every document ends with ``end_id``, so a null or empty text is one piece of one token.
    Only longer documents are cut. Repeated rows are packed each. No documents give no pieces.
    """
    with open(tokenizer, encoding="utf-8") as file:
        cut = _pieces(file.read(), sequence, end_id)
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = pieces.checkpoint()  # range partitioning reads its input twice
    ranked = add_dense_key(
        pieces.withColumn("shorter", -F.col("length")), ["shorter", "doc_id", "piece"], "rank", "long", start=0
    ).drop("shorter")
    plan = plan_packing({r.length: r["count"] for r in ranked.groupBy("length").count().collect()}, sequence)
    ranks, first, offsets = (plan[c].to_numpy(np.int64) for c in ("rank", "sequence", "offset"))

    def place(rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(ranks, rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": first[run] + rank.to_numpy() - ranks[run], "offset": offsets[run]})

    placed = ranked.withColumn("place", F.pandas_udf(place, "sequence_id long, offset long")("rank"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
