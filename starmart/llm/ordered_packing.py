"""Packing of documents into training sequences that keeps the documents' order.

All documents form one stream of tokens, which is cut into sequences. Cuts lie at the ends of documents
or sentences wherever possible. Dynamic programming picks the cuts with the least sum of padding and
penalties: the cheapest way to end a sequence at a place extends the cheapest way to end the one before.
Padding grows linearly with what a sequence lacks, so the best earlier cut within reach is the head of a
monotone queue; sequences whose length is a power of two need no padding and are looked at besides.

Each task packs the documents of its partition as they come. Nothing is shuffled, and a task holds
only the tokens whose cuts are still open.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tokens import word_tokenizer

SEQUENCE = 4096
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


@dataclass(frozen=True)
class Penalties:
    """What cuts cost, in tokens of padding."""

    #: For every sequence, so that short ones of a length without padding don't pile up.
    sequence: int = 8
    #: For parting a document at the end of a sentence.
    sentence: int = 32
    #: For parting a sentence.
    word: int = 256


class CutPlanner:
    """The best cuts of a stream of tokens whose possible cuts become known piece by piece."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.free = [1 << k for k in range(capacity.bit_length()) if 1 << k <= capacity]
        #: Possible cuts still open, the total cost of ending a sequence there, and the cut before.
        self.places, self.costs, self.before = [0], [0], [0]
        self.at = {0: 0}
        self.queue = deque([0])

    def add(self, places: list[int], penalties: list[int]) -> None:
        """Add possible cuts in ascending order, no more than ``capacity`` apart."""
        capacity, queue, at, costs, known = self.capacity, self.queue, self.at, self.costs, self.places
        for place, penalty in zip(places, penalties):
            while known[queue[0]] < place - capacity:
                queue.popleft()
            best = queue[0]
            cost = costs[best] + capacity - place + known[best]
            for length in self.free:
                i = at.get(place - length)
                if i is not None and costs[i] < cost:
                    best, cost = i, costs[i]
            cost += penalty
            at[place] = len(known)
            while queue and costs[queue[-1]] + known[queue[-1]] >= cost + place:
                queue.pop()
            queue.append(len(known))
            known.append(place)
            costs.append(cost)
            self.before.append(best)

    def settled(self, last: bool = False) -> list[int]:
        """The cuts that no later one can change, from the last settled cut on; all of them at the end."""
        n = len(self.places)
        reach = n - 1
        while not last and reach > 0 and self.places[reach - 1] >= self.places[-1] - self.capacity:
            reach -= 1
        # Go back from all cuts that a later sequence could start at, until their ways meet.
        open_cuts = set(range(reach, n))
        while len(open_cuts) > 1:
            newest = max(open_cuts)
            open_cuts.remove(newest)
            open_cuts.add(self.before[newest])
        meeting = i = open_cuts.pop()
        path = [self.places[i]]
        while i:
            i = self.before[i]
            path.append(self.places[i])
        self._forget(meeting)
        return path[::-1]

    def _forget(self, first: int) -> None:
        """Drop the cuts before the given one, which becomes the start of what is open."""
        self.places, self.costs = self.places[first:], self.costs[first:]
        self.before = [max(i - first, 0) for i in self.before[first:]]
        self.at = {place: i for i, place in enumerate(self.places)}
        self.queue = deque(i - first for i in self.queue if i >= first)


class _Stream:
    """The documents of one partition whose cuts are open."""

    def __init__(self, capacity: int, penalties: Penalties, sequence_id: int):
        self.planner, self.penalties, self.sequence_id = CutPlanner(capacity), penalties, sequence_id
        self.first = 0  # place of ids[0] in the partition's stream
        self.ids = np.zeros(0, np.uint32)
        self.doc_ids: deque = deque()
        self.doc_starts = np.zeros(1, np.int64)  # of the open documents, and the end of the last
        self.cuts, self.kinds = np.zeros(0, np.int64), np.zeros(0, np.int64)  # not yet given to the planner

    def append(self, doc_ids: list, ids: np.ndarray, bounds: np.ndarray, sentences: np.ndarray) -> None:
        end = self.doc_starts[-1]
        ends = bounds[1:]
        # The end id closes the last sentence of a document, so a cut before it would gain nothing.
        sentences = np.setdiff1d(sentences, np.append(ends, ends - 1))
        cost = self.penalties
        cuts = np.append(ends, sentences)
        kinds = np.append(np.full(len(ends), cost.sequence), np.full(len(sentences), cost.sequence + cost.sentence))
        step = max(self.planner.capacity // 64, 1)
        cuts, kinds = self._with_word_cuts(np.append(0, np.sort(cuts)), kinds[np.argsort(cuts)], step)
        self.cuts, self.kinds = np.append(self.cuts, cuts + end), np.append(self.kinds, kinds)
        self.ids = np.append(self.ids, ids)
        self.doc_ids.extend(doc_ids)
        self.doc_starts = np.append(self.doc_starts, ends + end)

    def _with_word_cuts(self, edges: np.ndarray, kinds: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Add a cut after every ``step`` tokens that have none; ``edges`` begins where the stretch does."""
        inner = np.maximum(np.diff(edges) - 1, 0) // step
        nth = np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner) + 1
        extra = np.repeat(edges[:-1], inner) + nth * step
        cuts = np.append(edges[1:], extra)
        kinds = np.append(kinds, np.full(len(extra), self.penalties.sequence + self.penalties.word))
        order = np.argsort(cuts)
        return cuts[order], kinds[order]

    def plan(self, last: bool = False) -> Iterator[tuple]:
        """Pieces of the sequences that are settled; all that is left if no documents follow."""
        end, capacity = self.doc_starts[-1], self.planner.capacity
        ready = np.searchsorted(self.cuts, end - capacity, side="right")
        self._give(self.cuts[:ready], self.kinds[:ready])
        self.cuts, self.kinds = self.cuts[ready:], self.kinds[ready:]
        if last:
            # The stream's end need not lie a whole sequence after a good cut, so it may be cut anywhere.
            known = self.planner.places[-1]
            edges = np.append(known, self.cuts)
            self._give(*self._with_word_cuts(edges, self.kinds, step=1))
        cuts = np.array(self.planner.settled(last), np.int64)
        if len(cuts) > 1:
            yield from self._pieces(cuts)

    def _give(self, cuts: np.ndarray, kinds: np.ndarray) -> None:
        self.planner.add(cuts.tolist(), kinds.tolist())

    def _pieces(self, cuts: np.ndarray) -> Iterator[tuple]:
        starts = self.doc_starts
        edges = np.union1d(cuts, starts[(starts > cuts[0]) & (starts < cuts[-1])])
        docs = np.searchsorted(starts, edges[:-1], side="right") - 1
        sequences = np.searchsorted(cuts, edges[:-1], side="right") - 1
        for a, b, doc, sequence in zip(edges[:-1].tolist(), edges[1:].tolist(), docs.tolist(), sequences.tolist()):
            yield (
                self.doc_ids[doc], a - int(starts[doc]), b - a, zlib.crc32(self.ids[a - self.first : b - self.first]),
                int(starts[doc + 1] - starts[doc]), self.sequence_id + sequence, a - int(cuts[sequence]),
            )
        self.sequence_id += len(cuts) - 1
        done = np.searchsorted(starts, cuts[-1], side="right") - 1
        for _ in range(min(done, len(self.doc_ids))):
            self.doc_ids.popleft()
        self.doc_starts = starts[done:]
        self.ids, self.first = self.ids[cuts[-1] - self.first :].copy(), int(cuts[-1])


def _packer(tokenizer_json: str, capacity: int, end_id: int, penalties: Penalties):
    names = [column.split()[0] for column in PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_json, end_id)
        stream = _Stream(capacity, penalties, TaskContext.get().partitionId() << 40)
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for row, part in tokenizer.encode(batch["text"]):
                stream.append(doc_ids[row : row + len(part.bounds) - 1], part.ids, part.bounds, part.sentences)
                yield from _batch(stream.plan(), names)
        yield from _batch(stream.plan(last=True), names)

    return run


def _batch(rows: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    columns = list(zip(*rows))
    if columns:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def pack_in_order(
    docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end_id: int = 2, penalties: Penalties = Penalties()
) -> DataFrame:
    """Tokenize whole documents and cut their stream into sequences of at most ``sequence`` tokens.

    ``tokenizer`` is the path, on the driver, of a tokenizers JSON file that drops white space. Documents
    keep the order in which the partitions of ``docs`` deliver them; sequences don't reach across partitions.
    Returns per piece of a document: doc_id (an integer), start and length in the document's ids,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens, sequence_id and offset there.
    Every document ends with ``end_id``, so a null or empty text is one token. Repeated rows and rows
    without a doc_id are packed like any other. No documents give no pieces; other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        pack = _packer(file.read(), sequence, end_id, penalties)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)
