"""A quality classifier for documents: regularised quadratic discriminant analysis.

Each text becomes a few logarithmic statistics. Both classes get a mean and a covariance,
shrunk towards its diagonal, whose Cholesky factor is kept in the model. A document's score
is the probability that the two log densities (Mahalanobis distance, determinant and prior)
give to class 1.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrange.llm.common import text_key
from nightrange.llm.decontamination import run_hashes
from nightrange.sources.tables import stage

STATISTICS = ("variety", "stutter", "capitals", "symbols", "digits", "word_length")
# Word pairs in a stretch, and the bytes to which the counts of longer texts are scaled down.
_STRETCH, _BYTES = 500, 3000
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_PLAIN = (string.ascii_letters + string.digits + string.whitespace + ".,").encode() + bytes(range(128, 256))


def _distinct_pairs(words: list[bytes]) -> float:
    """Distinct word pairs, counted in stretches: over a whole text their share falls with its length.

    Passages that return in a later stretch are found as runs of eight words, which prose
    hardly repeats at any length, and lower the count by their share.
    """
    pairs = list(zip(words, words[1:]))
    starts = range(0, len(pairs), _STRETCH)
    distinct = sum(len(set(pairs[i:i + _STRETCH])) for i in starts)
    if len(starts) < 2:
        return distinct
    runs = run_hashes(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), 8)
    return distinct * len(np.unique(runs)) / sum(len(np.unique(runs[i:i + _STRETCH])) for i in starts)


def text_statistics(text: str | None) -> list[float]:
    """The values named in STATISTICS. Counts start above zero, so short and empty texts look ordinary.

    Counts of a long text are scaled down to a fixed size first, so its length alone changes nothing.
    A line that repeats within the text counts once, since page furniture says little about the prose.
    """
    data = "\n".join(dict.fromkeys((text or "").split("\n"))).encode("utf-8", "replace")
    words = data.lower().split()
    size, n = len(data), len(words)
    scale = min(1.0, _BYTES / max(size, 1))

    def count(chars: bytes) -> int:
        return size - len(data.translate(None, chars))

    def log_share(part: float, whole: int, more_part: int, more_whole: int) -> float:
        return float(np.log((scale * part + more_part) / (scale * whole + more_whole)))

    return [
        log_share(_distinct_pairs(words), max(n - 1, 0), 40, 40),
        log_share(sum(a == b for a, b in zip(words, words[1:])), n, 1, 40),
        log_share(count(_CAPITALS), size, 10, 300),
        log_share(size - count(_PLAIN), size, 3, 300),
        log_share(count(_DIGITS), size, 3, 300),
        log_share(size, n, 200, 35),
    ]


def statistics_column(text: str = "text") -> Column:
    """``text_statistics`` of a column, as an array."""
    @F.pandas_udf("array<double>")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts])

    return compute(F.col(text))


@dataclass
class QuadraticDiscriminant:
    """Means, Cholesky factors and log priors of classes 0 and 1; without both classes every score is 1."""

    classes: list[tuple[np.ndarray, np.ndarray, float]] | None

    def score(self, values: np.ndarray) -> np.ndarray:
        if self.classes is None:
            return np.ones(len(values))
        logs = []
        for mean, factor, prior in self.classes:
            scaled = np.linalg.solve(factor, (values - mean).T)
            logs.append(prior - 0.5 * (scaled**2).sum(axis=0) - np.log(np.diag(factor)).sum())
        return 1.0 / (1.0 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))

    def column(self, statistics: str | Column) -> Column:
        """The score of a column of statistics."""
        model = self

        @F.pandas_udf("double")
        def score(values: pd.Series) -> pd.Series:
            return pd.Series(model.score(np.array(values.tolist(), dtype=float).reshape(len(values), -1)) if len(values) else [], dtype=float)

        return score(statistics)


def fit_quality(examples: DataFrame, shrinkage: float = 0.1) -> QuadraticDiscriminant:
    """Fit on every row of ``examples`` (statistics, quality 0 or 1; other labels are left out).

    Spark sums up the moments; one row per class comes to the driver.
    """
    n = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(n)]
    moments = {
        row["quality"]: row
        for row in examples.filter(F.col("quality").isin(0, 1)).groupBy("quality").agg(
            F.count("*").alias("n"), F.array(*[F.avg(v) for v in x]).alias("mean"),
            F.array(*[F.covar_pop(x[i], x[j]) for i in range(n) for j in range(n)]).alias("covariance")).collect()
    }
    if len(moments) < 2:
        return QuadraticDiscriminant(None)
    total, classes = sum(m["n"] for m in moments.values()), []
    for label in (0, 1):
        row = moments[label]
        covariance = np.array(row["covariance"]).reshape(n, n)
        shrunk = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance)) + 1e-4 * np.eye(n)
        classes.append((np.array(row["mean"]), np.linalg.cholesky(shrunk), float(np.log(row["n"] / total))))
    return QuadraticDiscriminant(classes)


def _examples(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    measured = stage(docs.select("doc_id", text_key(), statistics_column().alias("statistics")), "text-statistics")
    return measured, measured.join(labels.select("doc_id", "quality"), "doc_id")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``, learnt from ``labels`` (doc_id, quality).

    Null texts score as empty ones. Repeated rows score alike; labels without a document,
    or without a value, teach nothing. An empty table gives an empty result.
    """
    measured, examples = _examples(docs, labels)
    return measured.select("doc_id", fit_quality(examples).column("statistics").alias("score"))


def keep_quality(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with their columns unchanged."""
    _, examples = _examples(docs, labels)
    return docs.filter(fit_quality(examples).column(statistics_column()) >= least)
