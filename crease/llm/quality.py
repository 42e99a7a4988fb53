"""Document quality from a conditional random field over lines.

Every line is labelled good or bad.  A line's evidence is the make-up of the
line and of its two neighbours, and a linear chain carries evidence further
along the text.  The quality of a document is the probability of "good"
averaged over its lines, weighted by their length.

Labels exist for documents only, so in training every line takes the label of
its document; short ordinary lines inside junk cost little, because the chain
and the weighting let the long lines decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.samples import labelled_sample
from crease.llm.shingles import word_hashes

#: Upper bounds of the classes into which shares of a line are sorted.
SHARES = np.array([0.0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75])
LENGTHS = np.array([0, 10, 20, 40, 80, 160, 320, 640])
FEATURES = 6
CLASSES = len(SHARES) + 1
STEPS = 150
#: Documents whose lines are labelled together.
GROUP_DOCS = 250

_KIND = np.full(256, 3, np.uint8)  # symbols
_KIND[list(b" \t\n\x0b\x0c\r")] = 0
_KIND[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = 1
_KIND[ord("A"):ord("Z") + 1] = 2
_KIND[ord("0"):ord("9") + 1] = 4


@dataclass
class QualityModel:
    """Weights of the line features and of the steps between labels (0 bad, 1 good).

    ``scale`` and ``shift`` turn the log-odds of the weighted average into
    those of a good document.
    """

    weights: np.ndarray
    bias: float
    steps: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * _log_odds(self.good_share(texts)) + self.shift, -40, 40)))

    def good_share(self, texts: list[str | None]) -> np.ndarray:
        """Length-weighted mean probability of a good line in each text."""
        own = [line_features(t) for t in texts]
        lines, sizes = np.array([len(s) for _, s in own]), np.concatenate([s for _, s in own]).astype(float)
        evidence = np.concatenate([self._evidence(classes) for classes, _ in own])
        good = _marginals(evidence, lines, self.steps)[0]
        starts = np.cumsum(lines) - lines
        return np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts)

    def _evidence(self, classes: np.ndarray) -> np.ndarray:
        """Summed weights of each line's classes and of those of the lines before and after it."""
        here, before, after = self.weights.reshape(3, FEATURES * CLASSES)
        total = np.full(len(classes), self.bias)
        for feature, column in enumerate(classes.T):
            cell = column + feature * CLASSES
            total += here[cell]
            total[1:] += before[cell[:-1]]
            total[:-1] += after[cell[1:]]
        return total


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature class of every line (lines x FEATURES) and the lines' sizes in bytes."""
    data = (text or "").encode("utf-8", "surrogatepass")
    codes = np.frombuffer(data + b"\n", np.uint8)
    ends = np.flatnonzero(codes == 10) + 1
    kinds = _KIND[codes]
    counts = [np.diff(np.cumsum(kinds == k)[ends - 1], prepend=0) for k in range(1, 5)]
    letters, upper, symbols, digits = counts
    full = np.maximum(sum(counts), 1)
    words = word_hashes(data)
    begins = np.flatnonzero((kinds != 0) & np.concatenate(([True], kinds[:-1] == 0)))
    line = np.searchsorted(ends, begins, side="right")
    again = np.zeros(len(words), bool)
    for back in (1, 2):
        again[back:] |= words[back:] == words[:-back]
    in_line = np.bincount(line, minlength=len(ends))
    repeated = np.bincount(line, again, len(ends)) / np.maximum(in_line, 1)
    shares = [symbols / full, upper / np.maximum(letters + upper, 1), digits / full, repeated,
              in_line / full]
    sizes = np.diff(ends, prepend=0)
    return np.stack([*(np.searchsorted(SHARES, s) for s in shares), np.searchsorted(LENGTHS, sizes - 1)], 1), sizes


def _described(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indicator features of all lines and their neighbours, line sizes, lines per text."""
    own = [line_features(t) for t in texts]
    lines = np.array([len(s) for _, s in own])
    base = np.arange(FEATURES) * CLASSES
    width = FEATURES * CLASSES
    out = np.zeros((lines.sum(), 3 * width), np.float32)
    at = 0
    for classes, sizes in own:
        n, cells = len(sizes), classes + base
        rows = np.arange(at, at + n)[:, None]
        out[rows, cells] = 1
        out[rows[1:], cells[:-1] + width] = 1
        out[rows[:-1], cells[1:] + 2 * width] = 1
        at += n
    return out, np.concatenate([s for _, s in own]).astype(float), lines


def _marginals(evidence: np.ndarray, lines: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "good" per line, and expected counts of steps between labels.

    Forward-backward over all texts at once: step ``t`` handles line ``t`` of
    every text that is long enough.
    """
    order = np.argsort(-lines, kind="stable")
    starts, longest = (np.cumsum(lines) - lines)[order], lines[order]
    active = np.searchsorted(-longest, -np.arange(longest[0]), side="left") if len(lines) else []
    node = np.exp(np.stack([np.zeros(len(evidence)), np.clip(evidence, -30, 30)], 1))
    step = np.exp(steps)
    forward, backward = node / node.sum(1, keepdims=True), np.ones_like(node)
    for t in range(1, len(active)):
        at = starts[:active[t]] + t
        ahead = (forward[at - 1] @ step) * node[at]
        forward[at] = ahead / ahead.sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        behind = node[at] * backward[at]
        pair = forward[at - 1][:, :, None] * step * behind[:, None, :]
        expected += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        behind = behind @ step.T
        backward[at - 1] = behind / behind.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1), expected


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                text_col: str = "text", sample: int = 3_000, seed: int = 0) -> QualityModel:
    """Fit on at most ``sample`` labelled documents, drawn by a hash of their id.

    Only texts and labels are looked at.  Without any labelled text every
    document gets the score 0.5.
    """
    texts, good = labelled_sample(docs, labels, label_col, id_col, text_col, sample, seed)
    return fit_lines(texts, good)


def fit_lines(texts: list[str | None], good: np.ndarray, decay: float = 1e-3) -> QualityModel:
    """Maximise the conditional likelihood of the line labels by Adam."""
    width = 3 * FEATURES * CLASSES
    params = np.zeros(width + 5)
    if texts:
        features, _, lines = _described(texts)
        wanted = np.repeat(good, lines)
        seen = np.diag([((lines - 1) * (1 - good)).sum(), ((lines - 1) * good).sum()])
        mean, square = np.zeros_like(params), np.zeros_like(params)
        for step in range(1, STEPS + 1):
            guess, expected = _marginals(features @ params[:width] + params[width], lines,
                                         params[width + 1:].reshape(2, 2))
            error = guess - wanted
            slope = np.concatenate((error.astype(np.float32) @ features, [error.sum()],
                                    (expected - seen).ravel())) / len(wanted) + decay * params
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope ** 2
            params -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    model = QualityModel(params[:width], float(params[width]), params[width + 1:].reshape(2, 2))
    if texts and 0 < good.sum() < len(good):
        model.scale, model.shift = _calibrated(_log_odds(model.good_share(texts)), good)
    return model


def _log_odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-9, 1 - 1e-9)
    return np.log(share / (1 - share))


def _calibrated(odds: np.ndarray, good: np.ndarray, decay: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of a logistic regression of ``good`` on ``odds``, by Newton steps."""
    x, params = np.stack([odds, np.ones_like(odds)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(x @ params, -40, 40)))
        slope = x.T @ (guess - good) / len(good) + decay * (params - [1, 0])
        bend = (x * (guess * (1 - guess))[:, None]).T @ x / len(good) + decay * np.eye(2)
        params = params - np.clip(np.linalg.solve(bend, slope), -1, 1)
    return float(params[0]), float(params[1])


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row, 1 for good; a null or empty text is one empty line.

    Rows that repeat an id or have none are scored like any other, and other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, GROUP_DOCS):
                part = batch.slice(start, GROUP_DOCS)
                scores = shared.value.score(part.column(1).to_pylist())
                yield pa.record_batch([part.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text")).mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [shared.value.score(texts.iloc[i:i + GROUP_DOCS].tolist()) for i in range(0, len(texts), GROUP_DOCS)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return docs.where(score(F.col(text_col).cast("string")) >= threshold)
