"""Toxicity by weak supervision.

Many weak voters look at a document: lexicons of insults, word stems that labelled toxic documents share,
and patterns of aggressive writing. A generative model estimates from their agreement how often
each fires on toxic and on clean documents, discounts voters that repeat each other, and gives every
training document a posterior label. A linear classifier over word stems learns those posteriors and
scores all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.hashing import text_bytes

#: Insults by what they attack; a voter each.
LEXICONS = {
    "mind": ("idiot", "stupid", "moron", "imbecile", "dumb", "fool"),
    "worth": ("worthless", "trash", "scum", "garbage", "vermin", "filth"),
    "standing": ("loser", "pathetic", "clown", "disgusting", "freak", "coward"),
}
#: Ways of writing that go with abuse; a voter each.
PATTERNS = {
    "shouting": r"(?:\b\p{Lu}{3,}!+\s+){3}",
    "masked": r"\b\p{L}\*{2,}\p{L}*\b",
    "address": r"(?i)\byou(?:'re| are) (?:a|an|such a|so)\b",
    "threat": r"(?i)\b(?:i will|i'll|gonna) (?:hurt|kill|find) you\b",
}
STEMS = (4, 6)
_WORD = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def word_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers for every lower-cased word, and each text's first index (plus the end).

    The first has the word's first four bytes, which inflected words share; the second has six, which tell
    a short word from a longer one that begins alike.
    """
    data, bounds = text_bytes(pc.utf8_lower(texts))
    inside = _WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    starts = np.flatnonzero(begins)
    padded = np.concatenate([np.where(inside, data, 0), np.zeros(max(STEMS), np.uint8)])
    stems, open_word = np.zeros((len(starts), len(STEMS)), np.int64), np.ones(len(starts), bool)
    read = np.zeros(len(starts), np.int64)
    for k in range(max(STEMS)):
        at = starts + k
        open_word &= (padded[at] > 0) & ((k == 0) | ~edge[np.minimum(at, len(data))])
        read = read << 8 | np.where(open_word, padded[at], 0)
        if k + 1 in STEMS:
            stems[:, STEMS.index(k + 1)] = read
    return stems.ravel(), np.searchsorted(starts, bounds) * len(STEMS)


def _stem(word: str) -> int:
    return int(word_stems(pa.array([word]))[0][-1])


@dataclass
class ToxicityModel:
    """Weights of sorted stems; the score is the logistic function of their sum over distinct stems."""

    stems: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pd.Series) -> pd.Series:
        stems, bounds = word_stems(pa.array(texts, pa.large_string(), from_pandas=True))
        at = np.minimum(np.searchsorted(self.stems, stems), len(self.stems) - 1)
        places = np.flatnonzero(self.stems[at] == stems)
        text = np.searchsorted(bounds, places, side="right") - 1
        pairs = np.unique(text * len(self.stems) + at[places])
        sums = np.bincount(pairs // len(self.stems), self.weights[pairs % len(self.stems)], minlength=len(texts))
        return pd.Series(_logistic(sums + self.bias))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def covering_stems(has: np.ndarray, toxic: np.ndarray, most: int = 40) -> list[int]:
    """Columns that between them cover the toxic rows and hardly any clean one, the widest cover first."""
    hits, misses = has[toxic].sum(0), has[~toxic].sum(0)
    precise = np.flatnonzero((hits >= 3) & (misses * 50 <= hits))
    left, chosen = has[np.ix_(toxic, precise)], []
    while len(chosen) < most and len(left) and left.shape[1] and (gain := left.sum(0)).max() >= 3:
        best = int(gain.argmax())
        chosen.append(int(precise[best]))
        left = left[~left[:, best]]
    return chosen


def label_posteriors(votes: np.ndarray, insulting: np.ndarray, missed: float, rounds: int = 50) -> np.ndarray:
    """The chance that each row is toxic, given which voters fired.

    Expectation maximisation of how often each voter fires on either class. A silent voter abstains: it
    may only not know the language. Rows that no insult voter sees anchor the clean class, toxic with
    the chance ``missed``. Voters that correlate within a class count for less, so that near copies
    of a voter don't outvote the others.
    """
    posterior = np.where(insulting, 0.9, missed)
    for _ in range(rounds):
        logs = np.full(len(votes), np.log((posterior.mean() + 1e-3) / (1 - posterior.mean() + 1e-3)))
        for share, sign in ((posterior, 1), (1 - posterior, -1)):
            rate = (share @ votes + 0.1) / (share.sum() + 0.2)
            centred = (votes - rate) * np.sqrt(share)[:, None]
            spread = np.sqrt((centred**2).sum(0)) + 1e-9
            correlation = np.clip(centred.T @ centred / np.outer(spread, spread), 0, 1)
            np.fill_diagonal(correlation, 1)
            logs += sign * (votes / correlation.sum(0)) @ np.log(rate)
        posterior = np.where(insulting, _logistic(logs), missed)
    return posterior


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000, features: int = 200) -> ToxicityModel:
    """Learn from documents (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic`` 0 or 1); nulls are left out.

    At most about ``max_rows`` distinct texts, drawn by their hash, reach the driver, each as its
    distinct word stems and pattern flags; copies count once. Without a toxic row only the built-in lexicons count.
    """
    # The key is made before the join, so that counting moves no text and drawing only the texts drawn.
    keyed = docs.filter("text is not null").select("doc_id", "text", F.xxhash64("text").alias("key"))
    rows = keyed.join(labels.filter("toxic is not null").select("doc_id", "toxic"), "doc_id")
    share = min(1.0, max_rows / max(rows.select("toxic", "key").distinct().count(), 1))
    drawn = rows.filter(F.pmod("key", F.lit(1_000_003)) < share * 1_000_003).dropDuplicates(["toxic", "key"])
    stems_of = F.pandas_udf(_distinct_stems, "array<long>")
    flags = F.array(*[F.col("text").rlike(p) for p in PATTERNS.values()])
    sample = drawn.select("toxic", "key", flags.alias("flags"), stems_of("text").alias("stems")).toArrow().to_pandas()
    sample = sample.sort_values(["key", "toxic"], ignore_index=True)

    lexicons = [[_stem(w) for w in words] for words in LEXICONS.values()]
    toxic = sample["toxic"].to_numpy() == 1
    if not toxic.any() or toxic.all():
        known = np.unique(np.concatenate(lexicons))
        return ToxicityModel(known, np.full(len(known), 5.0), -3.0)
    lengths = sample["stems"].map(len).to_numpy()
    flat, row = np.concatenate(sample["stems"].tolist()), np.repeat(np.arange(len(sample)), lengths)
    # Stems that are much more frequent in toxic text, with all lexicon words.
    every, index = np.unique(flat, return_inverse=True)
    on_toxic = np.bincount(index, toxic[row], minlength=len(every)) / toxic.sum()
    on_clean = np.bincount(index, ~toxic[row], minlength=len(every)) / (~toxic).sum()
    telling = np.argsort(4 * on_clean - on_toxic, kind="stable")[:features]
    used = np.unique(np.concatenate([every[telling], *lexicons]))
    at = np.minimum(np.searchsorted(used, flat), len(used) - 1)
    has = np.zeros((len(sample), len(used)), bool)
    has[row[used[at] == flat], at[used[at] == flat]] = True

    # In another language the stem of an insult may begin plain words; the labels show that.
    plain = has[~toxic].sum(0) > has[toxic].sum(0)
    voters = [(has & ~plain)[:, np.searchsorted(used, words)].any(1) for words in lexicons]
    voters += [has[:, c] for c in covering_stems(has, toxic)]
    insulting = np.column_stack(voters).any(1)
    missed = (toxic & ~insulting).sum() / max((~insulting).sum(), 1)
    votes = np.column_stack([*voters, np.stack(sample["flags"].tolist())]).astype(float)
    posterior = label_posteriors(votes, insulting, missed)
    weights, bias = _logistic_regression(has.astype(np.float32), posterior)
    margins = has @ weights + bias
    # The classes often stand far apart; the labels say where between them the score should turn.
    bias += max(np.arange(0, 4, 0.25), key=lambda up: ((_logistic(margins + up) >= 0.7) == toxic).mean())
    return ToxicityModel(used, weights, bias)


def _distinct_stems(texts: pd.Series) -> pd.Series:
    stems, bounds = word_stems(pa.array(texts, pa.large_string(), from_pandas=True))
    return pd.Series([np.unique(stems[a:b]) for a, b in zip(bounds[:-1], bounds[1:])])


def _logistic_regression(x: np.ndarray, y: np.ndarray, penalty: float = 1e-5, rounds: int = 1000) -> tuple[np.ndarray, float]:
    """Weights and bias by accelerated gradient steps."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    w, last = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    steepest = np.ones(x.shape[1], np.float32)
    for _ in range(30):
        steepest = x.T @ (x @ (steepest / np.sqrt((steepest**2).sum())))
    step = 3 * len(x) / np.sqrt((steepest**2).sum())
    for k in range(rounds):
        ahead = w + k / (k + 3) * (w - last)
        slope = x.T @ (_logistic(x @ ahead) - y).astype(np.float32) / len(x) + penalty * ahead
        last, w = w, ahead - step * slope
    return w[:-1].astype(float), float(w[-1])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The chance from 0 to 1 that a text is toxic; null and empty texts score as texts without any word."""
    return F.pandas_udf(lambda texts: model.score(texts), "double")(text)
