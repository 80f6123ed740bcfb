"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. For each bit of the codewords a
binary classifier over letter n-grams tells the languages that have +1 there
from the others: its weight of an n-gram is the logarithm of how much more
often the languages on one side use it. The classifiers need nothing but counts
of n-grams per language, which Spark adds up over all documents to learn from.

A text gets one margin per bit, the mean weight of its n-grams. Decoding
chooses the language whose codeword loses least against all margins. A bit's
loss counts more the better its classifier separates the languages, so that a
few misread bits do no harm. Texts for which a second language loses hardly more
are flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Lengths of the n-grams. Words are counted with a space on either side.
ORDERS = (1, 2, 3)
#: N-grams of each length share this many counters, a power of two.
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
#: Texts counted at a time.
TOGETHER = 64
#: Added to every count, so that an unseen n-gram rules no language out.
SMOOTHING = 0.5
#: Up to this many languages, the codewords hold every way to split them in two.
ALL_SPLITS = 7
#: A text is ambiguous if the chosen language has less than this probability.
CLEAR = 0.9
#: How strongly differences in loss tell in a probability.
SHARPNESS = 4.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_buckets(text: str | None) -> np.ndarray:
    """Counter of every n-gram of a text's words in lower case; none if it has no letter."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(_letters()[points], points, 32).astype(np.uint64)
    space = points == 32
    points = points[np.append(True, ~(space[1:] & space[:-1]))]
    if len(points) < 3:
        return np.zeros(0, np.int64)
    found, rolled = [], np.zeros(len(points), np.uint64)
    for k in range(max(ORDERS)):
        rolled = rolled[: len(points) - k] * np.uint64(0x100000001B3) + points[k:]
        if k + 1 in ORDERS:
            mixed = rolled[points != 32] if k == 0 else rolled
            mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
            found.append(mixed.astype(np.int64) + ORDERS.index(k + 1) * BUCKETS)
    return np.concatenate(found)


def count_ngrams(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """lang, bucket, n over all rows with a language; each task sends one row per language and bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                for start in range(0, len(texts), TOGETHER):
                    found = np.concatenate([ngram_buckets(t) for t in texts.iloc[start : start + TOGETHER]])
                    totals[language] = totals.get(language, 0) + np.bincount(found, minlength=len(ORDERS) * BUCKETS)
        for language, n in totals.items():
            used = np.flatnonzero(n)
            yield pd.DataFrame({"lang": language, "bucket": used, "n": n[used]})

    rows = docs.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))
    counted = rows.mapInPandas(count, "lang string, bucket long, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """A codeword of +1 and -1 per language, no two bits alike.

    For up to ``ALL_SPLITS`` languages these are all ways to split them in two;
    any two codewords then differ in about half their bits. For more, the best of several
    random codes is taken, judged by the two codewords nearest to each other.
    """
    if n <= ALL_SPLITS:
        splits = np.arange(1, 1 << max(n - 1, 0))
        bits = [np.zeros(len(splits), np.int64), *(splits >> k & 1 for k in range(n - 1))]
        return 1 - 2 * np.stack(bits[:n]) if n else np.zeros((0, 0), np.int64)
    r, best, best_distance = np.random.default_rng(seed), None, -1
    for _ in range(100):
        code = r.choice([-1, 1], size=(n, int(np.ceil(15 * np.log2(n)))))
        code = code[:, np.abs(code.sum(axis=0)) < n]
        distance = (code.shape[1] - (code @ code.T - 2 * code.shape[1] * np.eye(n, dtype=np.int64)).max()) // 2
        if distance > best_distance:
            best, best_distance = code, distance
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords, and per bit the n-gram weights and the share of the loss."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    shares: np.ndarray

    def probabilities(self, buckets: np.ndarray) -> np.ndarray:
        """Probability of each language for a text with these n-grams."""
        margins = np.ones(len(buckets), np.float32) @ self.weights.take(buckets, axis=0) / len(buckets)
        losses = np.logaddexp(0, -self.code * margins) @ self.shares
        odds = np.exp(-SHARPNESS * (losses - losses.min()))
        return odds / odds.sum()


def fit_counts(counts: dict[str, np.ndarray]) -> LanguageModel:
    """Model from n-gram counts per language, each language weighted alike."""
    languages = sorted(counts)
    code = codewords(len(languages))
    shares = np.zeros((len(languages), len(ORDERS), BUCKETS))
    for k, language in enumerate(languages):
        n = counts[language].reshape(len(ORDERS), BUCKETS) + SMOOTHING
        shares[k] = n / n.sum(axis=1, keepdims=True)
    shares = shares.reshape(len(languages), len(ORDERS) * BUCKETS)
    one, other = ((code == side).astype(float) for side in (1, -1))
    weights = np.log(one.T @ shares / one.sum(axis=0)[:, None]) - np.log(other.T @ shares / other.sum(axis=0)[:, None])
    # What a typical text of each language makes of each bit; the least clear language decides how far a bit is trusted.
    typical = code * (shares @ weights.T) / len(ORDERS)
    clear = np.maximum(typical.min(axis=0), 1e-6) if code.size else np.zeros(0)
    return LanguageModel(languages, code, np.ascontiguousarray(weights.T / clear * 2, np.float32), clear / max(clear.sum(), 1e-12))


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from all rows of ``docs`` with a language. The driver gets at most one count per language and bucket."""
    counts: dict[str, np.ndarray] = {}
    for language, rows in count_ngrams(docs, text, lang).toPandas().groupby("lang"):
        counts[language] = np.zeros(len(ORDERS) * BUCKETS)
        counts[language][rows["bucket"]] = rows["n"]
    return fit_counts(counts)


def identify(model: LanguageModel, text: Column) -> Column:
    """Struct (lang, score, ambiguous) of a text column.

    ``score`` is the probability of the chosen language, from 0 to 1. Texts that
    are null or have no letter, and all texts if there was nothing to learn from,
    get the language ``und`` with score 0 and are ambiguous.
    """

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for content in texts:
                buckets = ngram_buckets(content)
                if len(buckets) and model.languages:
                    p = model.probabilities(buckets)
                    best = int(p.argmax())
                    out.append((model.languages[best], float(p[best]), bool(p[best] < CLEAR)))
                else:
                    out.append((UNKNOWN, 0.0, True))
            yield pd.DataFrame(out, columns=["lang", "score", "ambiguous"])

    return predict(text.cast("string"))
