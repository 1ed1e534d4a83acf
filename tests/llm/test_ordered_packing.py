"""Cuts against trying all of them, tokens against the tokenizer, and sequences without gaps."""

import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm import tokens
from starmart.llm.ordered_packing import CutPlanner, Penalties, pack_in_order
from starmart.llm.queries import TOKENIZER


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def padding(length, capacity):
    return 0 if length & (length - 1) == 0 else capacity - length


def least_cost(places, penalties, capacity):
    places, costs = [0, *places], [0]
    for j in range(1, len(places)):
        ways = (costs[i] + padding(places[j] - places[i], capacity) for i in range(j) if places[j] - places[i] <= capacity)
        costs.append(min(ways) + penalties[j - 1])
    return costs[-1]


@pytest.mark.parametrize("capacity", [8, 12, 64])
def test_cuts_found_piece_by_piece_cost_the_least(capacity):
    r = random.Random(capacity)
    for _ in range(150):
        places = np.cumsum([r.randint(1, capacity // 3) for _ in range(r.randint(1, 60))]).tolist()
        penalties = [r.choice([0, 3, 9]) for _ in places]
        planner, cuts, known = CutPlanner(capacity), [0], 0
        while known < len(places):
            more = r.randint(1, 20)
            planner.add(places[known : known + more], penalties[known : known + more])
            known += more
            settled = planner.settled(last=known >= len(places))
            assert settled[0] == cuts[-1]
            cuts += settled[1:]
        lengths = np.diff(cuts).tolist()
        assert cuts[-1] == places[-1] and max(lengths) <= capacity
        cost = sum(padding(n, capacity) for n in lengths) + sum(penalties[places.index(c)] for c in cuts[1:])
        assert cost == least_cost(places, penalties, capacity)


TEXTS = [
    None, "", " \n ", "one", "É é İ ﬁ́", "it's <|endoftext|> here", "x" * 3000, "語" * 5000 + "。",
    " ".join(f"Word{i} ends{'.' if i % 9 == 0 else ''}" for i in range(6000)), *(f"Short text {i}. It's over!" for i in range(300)),
]


@pytest.mark.parametrize("size", [50, 1 << 21])
def test_ids_equal_the_tokenizers(tokenizer, monkeypatch, size):
    monkeypatch.setattr(tokens, "SLICE", size)
    monkeypatch.setattr(tokens, "REMEMBERED", size)
    made, fast = Tokenizer.from_file(tokenizer), tokens.WordTokenizer(open(tokenizer, encoding="utf-8").read(), 2)
    got = []
    for row, part in fast.encode(pa.array(TEXTS)[0:]):
        assert row == len(got)
        got += [part.ids[a:b].tolist() for a, b in zip(part.bounds, part.bounds[1:])]
    assert got == [[*made.encode(t or "", add_special_tokens=False).ids, 2] for t in TEXTS]


def test_remembered_words_take_little_memory(tokenizer):
    fast = tokens.WordTokenizer(open(tokenizer, encoding="utf-8").read(), 2)
    texts = pa.array([" ".join(f"word{i}" for i in range(at, at + 10_000)) for at in range(0, 100_000, 10_000)])
    tracemalloc.start()
    for _ in fast.encode(texts):
        pass
    del _
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 100 * 100_000


def test_every_token_lies_in_one_sequence_and_little_is_padded(spark, tokenizer):
    made = Tokenizer.from_file(tokenizer)
    ids = {i: [*made.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, start int, ids string")
    # Short sequences, so penalties are as much smaller than usual.
    got = pack_in_order(docs.coalesce(2), tokenizer, sequence=256, penalties=Penalties(1, 2, 16)).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert len(part) == r.length and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        assert r.doc_tokens == len(ids[r.doc_id])
        documents[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in [*documents.values(), *sequences.values()]:
        pieces.sort()
        assert [a for a, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]]
    assert {k: sum(n for _, n in v) for k, v in documents.items()} == {k: len(v) for k, v in ids.items()}
    lengths = [sum(n for _, n in v) for v in sequences.values()]
    assert max(lengths) <= 256 and sum(padding(n, 256) for n in lengths) < 0.05 * sum(lengths)
    assert pack_in_order(docs.limit(0), tokenizer).count() == 0
