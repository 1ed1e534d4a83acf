"""Token ids of whole Arrow columns of text, looked up word by word.

Made for tokenizers that drop white space and never join what it separates. Each distinct word is
tokenized once; the ids of a text are then gathered from those of its words with numpy. Words are
remembered by 64-bit hashes in sorted arrays, which take a fraction of the memory of a dict of strings.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from tokenizers import Tokenizer

#: Texts are tokenized in slices of about this many bytes, however long they are.
SLICE = 1 << 21
#: Distinct words whose ids are remembered before the table starts anew.
REMEMBERED = 2_000_000
#: So many words are given to the tokenizer at once; its own results are far larger than the ids.
ENCODED = 10_000
#: A word that ends a sentence, closing quotes and brackets included.
SENTENCE_END = re.compile(r"""[.!?…。！？]["')\]»”’]*$""")


@dataclass
class Tokens:
    """The ids of some texts end to end, each text followed by the end id."""

    ids: np.ndarray
    #: Where each text begins in ``ids``, and the end of the last one.
    bounds: np.ndarray
    #: Sorted places in ``ids`` right after a word that ends a sentence.
    sentences: np.ndarray


class WordTokenizer:
    def __init__(self, tokenizer_json: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        """Start the table of words anew; its first entry is the end id."""
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids = np.array([self.end_id], np.uint32)
        self.starts, self.lengths, self.closes = np.zeros(1, np.int32), np.ones(1, np.int32), np.zeros(1, bool)

    def _places(self, words: list[str]) -> np.ndarray:
        """The table entries of distinct words."""
        if len(self.hashes) + len(words) > REMEMBERED:
            self._forget()
        hashes = hash_array(np.array(words, object), categorize=False)
        order = np.argsort(hashes)
        hashes = hashes[order]
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[at] != hashes
        new |= at == len(self.hashes)
        if new.any():
            first = len(self.lengths)
            self._learn([words[i] for i in order[new]])
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.places = np.insert(self.places, at[new], np.arange(first, len(self.lengths), dtype=np.int32))
            at = np.searchsorted(self.hashes, hashes)
        places = np.empty(len(words), np.int32)
        places[order] = self.places[at]
        return places

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words at the end of the table."""
        ids, lengths = [self.ids], [self.lengths]
        for at in range(0, len(words), ENCODED):
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words[at : at + ENCODED], add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, encoded), np.int32, len(encoded)))
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32, lengths[-1].sum()))
        new = np.concatenate(lengths[1:])
        self.starts = np.append(self.starts, (len(self.ids) + np.cumsum(new) - new).astype(np.int32))
        self.closes = np.append(self.closes, [SENTENCE_END.search(w) is not None for w in words])
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)

    def _encode(self, texts: pa.Array, ended: bool = True) -> Tokens:
        words = pc.ascii_split_whitespace(texts)
        bounds = np.asarray(words.offsets).astype(np.int64)
        coded = words.flatten().dictionary_encode()
        places = self._places(coded.dictionary.to_pylist())[np.asarray(coded.indices)]
        if ended:
            last = bounds[1:] - bounds[0] + np.arange(len(texts))
            inner = np.ones(len(places) + len(texts), bool)
            inner[last] = False
            all_places = np.zeros(len(inner), np.int32)
            all_places[inner] = places
            places, bounds = all_places, np.append(0, last + 1)
        lengths = self.lengths[places]
        stops = np.append(0, np.cumsum(lengths))
        # How far each word's ids lie from their place in the text; a slice is short enough for 32 bits.
        shifts = self.starts[places] - stops[:-1].astype(np.int32)
        ids = self.ids[np.repeat(shifts, lengths) + np.arange(stops[-1], dtype=np.int32)]
        return Tokens(ids, stops[bounds], stops[1:][self.closes[places]])

    def _encode_long(self, text: str) -> Tokens:
        """One very long text, in parts cut at white space."""
        parts, start = [], 0
        while start < len(text):
            gap = re.compile(r"[ \t-\r]").search(text, start + SLICE)
            stop = gap.end() if gap else len(text)
            parts.append(self._encode(pa.array([text[start:stop]], pa.large_string()), ended=False))
            start = stop
        before = np.cumsum([0, *(len(p.ids) for p in parts)])
        ids = np.concatenate([*(p.ids for p in parts), np.array([self.end_id], np.uint32)])
        sentences = np.concatenate([p.sentences + n for p, n in zip(parts, before)])
        return Tokens(ids, np.array([0, len(ids)]), sentences)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, Tokens]]:
        """The first row and the tokens of slice after slice of a column. Null texts are empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ends = np.cumsum(np.asarray(pc.binary_length(texts)))
        row = 0
        while row < len(texts):
            done = ends[row - 1] if row else 0
            if ends[row] - done > SLICE:
                yield row, self._encode_long(texts[row].as_py())
                row += 1
                continue
            stop = int(np.searchsorted(ends, done + SLICE, side="right"))
            yield row, self._encode(texts[row:stop])
            row = stop


@cache
def word_tokenizer(tokenizer_json: str, end_id: int) -> WordTokenizer:
    """The process's tokenizer, so that tasks that share a Python worker share its table of words."""
    return WordTokenizer(tokenizer_json, end_id)
