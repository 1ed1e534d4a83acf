"""Language identification by error-correcting output codes.

Every language has a codeword. One binary classifier per code bit, over hashed byte trigrams, predicts the
bits of a text; the language whose codeword loses least, each bit weighted by how reliable its
classifier is, wins. If the runner-up is close, the text is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 12
UNKNOWN = "und"
_LETTERS = np.arange(256)
#: All ASCII but letters counts as a space.
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32
_PIECE = 1 << 20


def trigram_shares(text: str) -> np.ndarray:
    """The share of each trigram bucket in the lower-cased text, padded with a space at both ends."""
    data = _LETTERS[np.frombuffer(f" {text.lower()} ".encode(errors="replace"), np.uint8)]
    counts = np.zeros(BUCKETS)
    for at in range(0, len(data) - 2, _PIECE):
        part = data[at : at + _PIECE + 2]
        hashed = (part[:-2] * 40503 + part[1:-1] * 2971 + part[2:] * 127) % (BUCKETS - 1)
        counts += np.bincount(hashed, minlength=BUCKETS)
    return counts / max(counts.sum(), 1)


def codewords(classes: int) -> np.ndarray:
    """A row of -1 and 1 per class: every split of up to six classes, or random splits of more."""
    if classes <= 6:
        splits = np.arange(1, 1 << max(classes - 1, 0))
        return np.array([[1 if s >> c & 1 else -1 for s in splits] for c in range(classes)], float).reshape(classes, -1)
    bits = np.random.default_rng(classes).integers(0, 2, (classes, 12 * int(np.ceil(np.log2(classes))))) * 2.0 - 1
    return bits[:, np.abs(bits.sum(0)) < classes]


@dataclass
class LanguageModel:
    """Fitted bit classifiers; ``sharpness`` turns losses into probabilities."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray
    sharpness: float

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        code = codewords(len(self.languages))
        losses = np.log1p(np.exp(-2 * margins[:, None, :] * code)) @ self.trust
        scores = np.exp(-self.sharpness * (losses - losses.min(1, keepdims=True)))
        return scores / scores.sum(1, keepdims=True)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        shares = np.stack([trigram_shares(t) @ self.weights for t in texts.fillna("")])
        chances = self.probabilities(shares + self.bias)
        best = chances.argmax(1)
        second = np.sort(chances, 1)[:, -2] if len(self.languages) > 1 else np.zeros(len(texts))
        score = chances.max(1)
        return pd.DataFrame({
            "lang": np.array(self.languages, object)[best], "score": score, "ambiguous": score - second < 0.2,
        })


def _ridge(kernel: np.ndarray, y: np.ndarray, penalty: float = 0.01, rounds: int = 200) -> np.ndarray:
    """Dual weights of a ridge regression for every column of y, by conjugate gradients."""
    kernel = kernel + penalty * np.trace(kernel) / len(kernel) * np.eye(len(kernel))
    dual, left = np.zeros_like(y), y.copy()
    way, size = left.copy(), (left**2).sum(0)
    for _ in range(rounds):
        if (size < 1e-10 * len(y)).all():
            break
        ahead = kernel @ way
        step = size / np.maximum((way * ahead).sum(0), 1e-300)
        dual += step * way
        left -= step * ahead
        last, size = size, (left**2).sum(0)
        way = left + size / np.maximum(last, 1e-300) * way
    return dual


def fit(labelled: DataFrame, max_rows: int = 2000) -> LanguageModel | None:
    """Learn from rows with ``text`` and ``lang``; rows where either is null are left out.

    About ``max_rows`` distinct texts, equally many of each language where there are enough, are drawn by
    their hash; copies count once. Their whole texts are turned into trigram shares by the executors; the driver
    gets only those. Without labelled rows there is no model.
    """
    labelled = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang", F.xxhash64("text").alias("key"))
    counts = {r.lang: r["count"] for r in labelled.select("lang", "key").distinct().groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share = F.create_map(*[F.lit(v) for k in languages for v in (k, max_rows / len(languages) / counts[k])])
    drawn = F.pmod("key", F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003
    shares = F.pandas_udf(lambda s: s.map(lambda t: trigram_shares(t).astype("<f4").tobytes()), "binary")
    texts = labelled.filter(drawn).dropDuplicates(["lang", "key"])
    rows = texts.select("lang", "key", shares("text").alias("shares")).toArrow().sort_by([("key", "ascending"), ("lang", "ascending")])
    if not len(rows):
        return None
    # Read in place: an object per text would leave holes in the driver's memory.
    x = np.empty((len(rows), BUCKETS))
    for row, value in zip(x, rows["shares"]):
        row[:] = np.frombuffer(value.as_buffer(), "<f4")
    target = np.array([languages.index(lang) for lang in rows["lang"].to_pylist()])
    del rows
    code = codewords(len(languages))
    y = code[target]
    # Rare trigrams say more about a language than frequent ones.
    scale = 1 / np.sqrt(x.mean(0) + 3e-4)
    x *= scale
    kernel = x @ x.T + 1
    # Four fifths of the rows predict the rest, which tells how far each bit can be trusted.
    tested = np.arange(len(x)) % 5 == 4 if len(x) >= 5 else np.ones(len(x), bool)
    taught = ~tested if len(x) >= 5 else tested
    unseen = kernel[np.ix_(tested, taught)] @ _ridge(kernel[np.ix_(taught, taught)], y[taught])
    dual = _ridge(kernel, y)
    trust = np.maximum((unseen * y[tested] > 0).mean(0) - 0.5, 0.01)
    model = LanguageModel(languages, (x.T @ dual) * scale[:, None], dual.sum(0), trust / trust.sum() if len(trust) else trust, 1.0)

    def surprise(sharpness: float) -> float:
        model.sharpness = sharpness
        return -np.log(model.probabilities(unseen)[np.arange(len(unseen)), target[tested]] + 1e-9).mean()

    model.sharpness = min((1.0, 2.0, 4.0, 8.0, 16.0, 32.0), key=surprise)
    return model


def identify(text: Column, model: LanguageModel | None) -> Column:
    """A struct of lang, score (0 to 1) and ambiguous. Texts without a letter, and nulls, are ``und`` with score 0."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if model is None:
        return unknown
    # Declared nondeterministic, or a filter on the result would have Spark predict every text twice, in two Python workers.
    predict = F.pandas_udf(lambda texts: model.predict(texts), "lang string, score double, ambiguous boolean").asNondeterministic()
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)
