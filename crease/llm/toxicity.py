"""Toxicity scores from a linear classifier on character n-grams.

The features of a text are the character n-grams that occur in it.  Each is
scaled by its naive Bayes log-count ratio, learnt from labelled texts, before
a logistic regression is fitted: n-grams that tell the classes apart by their
counts alone start with a large say, and rare accidents with a small one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.samples import labelled_sample

ORDERS = (4, 5, 6)
BITS = 20
#: N-grams in fewer sampled texts than this are ignored.
MIN_TEXTS = 4
STEPS = 500


@dataclass
class ToxicityModel:
    """One weight per hashed n-gram, 0 for those that say nothing, and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; long texts are read whole."""
        found = [cells[self.weights[cells] != 0] for cells in _cells(text)]
        total = self.bias + float(self.weights[np.unique(np.concatenate(found))].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -40, 40))))


def _cells(text: str | None) -> Iterator[np.ndarray]:
    """Hashed n-grams of the lower-cased text, with a space at both ends, in pieces."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    yield np.zeros(0, np.int64)
    for start in range(0, len(codes), 1 << 20):
        piece = codes[start:start + (1 << 20) + max(ORDERS) - 1].astype(np.uint64)
        for order in ORDERS:
            n = len(piece) - order + 1
            if n > 0:
                h = np.full(n, order, np.uint64)
                for i in range(order):
                    h = (h + piece[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
                yield (h >> np.uint64(64 - BITS)).astype(np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text", sample: int = 4_000, seed: int = 0, significance: float = 6.0) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents, drawn by a hash of their id.

    An n-gram takes part if its number of toxic texts is at least
    ``significance`` standard deviations from what chance would give it.
    Others would only add noise, most of all to long texts.

    Only texts and labels are looked at.  Without examples of both classes
    every text gets the share of toxic examples as its score.
    """
    texts, toxic = labelled_sample(docs, labels, label_col, id_col, text_col, sample, seed)
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    weights = np.zeros(1 << BITS, np.float32)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(weights, float(np.log(rate / (1 - rate))))
    counts = np.zeros((2, 1 << BITS), np.int32)
    for text, label in zip(texts, toxic):
        counts[int(label), np.unique(np.concatenate(list(_cells(text))))] += 1
    share = (counts + 0.5) / (np.array([[len(toxic) - toxic.sum()], [toxic.sum()]]) + 1)
    ratio = np.log(share[1] / share[0])
    seen, part = counts.sum(axis=0), toxic.mean()
    deviation = np.abs(counts[1] - seen * part) / np.sqrt(np.maximum(seen, 1) * part * (1 - part))
    chosen = np.flatnonzero((deviation >= significance) & (seen >= MIN_TEXTS))
    place = np.full(1 << BITS, -1, np.int64)
    place[chosen] = np.arange(len(chosen))
    rows, columns = [], []
    for row, text in enumerate(texts):
        own = place[np.unique(np.concatenate(list(_cells(text))))]
        columns.append(own[own >= 0])
        rows.append(np.full(len(columns[-1]), row, np.int64))
    fitted, bias = _logistic(np.concatenate(rows), np.concatenate(columns), ratio[chosen], toxic)
    weights[chosen] = fitted
    return ToxicityModel(weights, bias)


def _logistic(rows: np.ndarray, columns: np.ndarray, ratio: np.ndarray, labels: np.ndarray,
              decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on the present features times ``ratio``, by Adam."""
    n = len(labels)
    params = np.zeros(len(ratio) + 1)
    params[-1] = np.log(labels.mean() / (1 - labels.mean()))
    mean, square = np.zeros_like(params), np.zeros_like(params)
    scaled = ratio[columns]
    for step in range(1, STEPS + 1):
        total = np.bincount(rows, params[columns] * scaled, n) + params[-1]
        error = 1 / (1 + np.exp(-np.clip(total, -40, 40))) - labels
        slope = np.append(np.bincount(columns, error[rows] * scaled, len(ratio)), error.sum()) / n
        slope[:-1] += decay * params[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        params -= 0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return params[:-1] * ratio, float(params[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row; null and empty texts get the score of an empty text.

    Rows that repeat an id or have none are scored like any other, and other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text")).mapInArrow(score, "doc_id long, score double")
