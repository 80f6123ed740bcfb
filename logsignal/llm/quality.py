"""Document quality by regularised quadratic discriminant analysis.

Each document is described by a dozen statistics of its whole text, transformed
so that they spread evenly (logarithms of sizes, square roots of shares). For
each class the mean and a covariance matrix are estimated from the labelled
documents; the covariance is shrunk towards the classes' pooled matrix and
towards its own average variance, which keeps it invertible when a class is
rare or some statistics hardly vary. The Cholesky factors are computed once; a
score is the difference of the two log densities, turned into a probability.

Statistics are computed once per text and stored, and the moments (counts, sums
and sums of products) are aggregated by Spark, so fitting never moves texts and
its cost on the driver depends on the number of statistics alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log1p, sqrt
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsignal.runtime import save_table

STATISTICS = (
    "words", "word_length", "word_length_spread", "letters", "upper", "digits", "symbols", "shouted",
    "repeated_next", "distinct", "bars", "symbol_ends",
)

#: Shares of the pooled covariance and of the average variance in each class's matrix.
POOLED, SPHERICAL = 0.1, 0.01
#: Smallest prior probability of a class, for samples that hold only one.
LEAST_PRIOR = 1e-3

_LOWER_ASCII = bytes(range(97, 123))
_UPPER_ASCII = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SPACE = b" \t\n\r\x0b\x0c"
_ORDINARY = b".,;:'\"()-?"
_SYMBOLS = bytes(set(range(33, 127)) - set(_LOWER_ASCII + _UPPER_ASCII + _DIGITS + _ORDINARY))


def statistics(text: str | None) -> list[float]:
    """The STATISTICS of one whole text; null and empty texts give zeros."""
    if not text or not (words := text.split()):
        return [0.0] * len(STATISTICS)
    data, n = text.encode("utf-8", "replace"), len(words)
    count = lambda chars: len(data) - len(data.translate(None, chars))
    visible = max(1, len(data) - count(_SPACE))
    upper, digits, symbols = count(_UPPER_ASCII), count(_DIGITS), count(_SYMBOLS)
    lengths = np.fromiter(map(len, words), np.int64, n)
    share = lambda part, whole: sqrt(part / whole)
    return [
        log1p(n),
        log(lengths.mean()),
        log1p(lengths.std()),
        share(visible - digits - symbols, visible),
        share(upper, visible),
        share(digits, visible),
        share(symbols, visible),
        share(data.count(b"!"), n),
        share(sum(map(eq, words, words[1:])), n),
        share(len(set(words)), n),
        share(data.count(b"|"), n),
        share(sum(map(data.count, (b"# ", b"$ ", b"% ", b"& ", b"* "))), n),
    ]


def document_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, x (array of STATISTICS) for every row of ``docs``."""

    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([statistics(t) for t in batch], dtype=object)

    return docs.select(F.col(doc_id).alias("doc_id"), measure(F.col(text)).alias("x"))


@dataclass
class QualityModel:
    """Means, inverse Cholesky factors, log determinants and log priors of classes 0 and 1."""

    means: np.ndarray
    whiten: np.ndarray
    log_dets: np.ndarray
    log_priors: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        logs = [
            self.log_priors[k] - 0.5 * self.log_dets[k] - 0.5 * (((x - self.means[k]) @ self.whiten[k].T) ** 2).sum(axis=1)
            for k in (0, 1)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))


def fit_moments(n: np.ndarray, sums: np.ndarray, products: np.ndarray) -> QualityModel:
    """Model from each class's count, sums and sums of products. A class without rows takes the pooled moments."""
    d = sums.shape[1]
    total = max(n.sum(), 1)
    centre = sums.sum(axis=0) / total
    means = np.array([sums[k] / n[k] if n[k] else centre for k in (0, 1)])
    scatter = np.array([products[k] - n[k] * np.outer(means[k], means[k]) for k in (0, 1)])
    pooled = scatter.sum(axis=0) / total
    whiten, log_dets = [], []
    for k in (0, 1):
        own = scatter[k] / n[k] if n[k] > d else pooled
        mixed = (1 - POOLED) * own + POOLED * pooled
        mixed = (1 - SPHERICAL) * mixed + (SPHERICAL * np.trace(mixed) / d + 1e-9) * np.eye(d)
        factor = np.linalg.cholesky(mixed)
        whiten.append(np.linalg.inv(factor))
        log_dets.append(2 * np.log(np.diag(factor)).sum())
    priors = np.clip(n / total, LEAST_PRIOR, 1)
    return QualityModel(means, np.array(whiten), np.array(log_dets), np.log(priors))


def fit(stats: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Fit on the labelled rows: ``stats`` holds doc_id and x, ``labels`` doc_id and ``label`` (0 or 1; others are ignored)."""
    d = len(STATISTICS)
    y = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("y"))
    x = [F.col("x")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = (
        stats.join(y, "doc_id")
        .groupBy("y")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(c) for c in x]).alias("sums"),
            F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products"),
        )
        .collect()
    )
    n, sums, products = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for r in rows:
        n[r["y"]], sums[r["y"]] = r["n"], r["sums"]
        for (i, j), value in zip(pairs, r["products"]):
            products[r["y"], i, j] = products[r["y"], j, i] = value
    return fit_moments(n, sums, products)


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, score for every row of ``docs``: the probability of ``label`` = 1.

    ``labels`` holds the doc_id and label of the documents to learn from; those
    with a null or other label, or without a document, are ignored. Without any
    label of one class all scores are that of the classes' priors. Null and
    empty texts are scored by their statistics, which are zero.
    """
    stats = save_table(document_statistics(docs, doc_id, text), "document-statistics")
    model = fit(stats, labels, label)

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(x.to_numpy())) if len(x) else [], dtype="float64")

    return stats.select("doc_id", score("x").alias("score"))
