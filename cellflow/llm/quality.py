"""Text quality from trusted good texts and unlabelled text only.

Positive-unlabelled learning: a document's measures are cut into steps, and an
additive model over the steps minimises the non-negative unbiased risk of
squared loss. That risk depends on the data only through means and second
moments of the steps, which Spark adds up over all documents, so fitting needs
no sample and no passes over the texts. With squared loss the model's value is
an estimate of the probability of good text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .hashing import shingles, slices, text_bytes, word_bounds, word_hashes

# Measures of a text, and the steps at which each is cut.
_SHARES = (0.002, 0.01, 0.02, 0.04, 0.08, 0.15, 0.3, 0.6, 0.9)
STEPS = {
    "upper": _SHARES,                                   # capitals among all bytes
    "digit": _SHARES,
    "symbol": _SHARES,                                  # ASCII marks other than . , ' - and quotes
    "stop": _SHARES,                                    # . , ' - and quotes
    "line": (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1),  # line feeds
    "words": (1, 2, 5, 10, 20, 50, 100, 200, 500, 2000, 10000),
    "word_length": (2.5, 3.5, 4.5, 5.5, 6.5, 7.5, 9, 12, 20),
    "distinct": (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.97),  # distinct among all words
    "fresh": (0.1, 0.2, 0.3, 0.5, 0.7, 0.8, 0.9, 0.97, 0.999),         # distinct among all five-word runs
}
WIDTH = 1 + sum(map(len, STEPS.values()))
RIDGE = 1e-4

_KIND = np.full(256, 5, dtype=np.uint8)
_KIND[65:91] = 0
_KIND[48:58] = 1
_KIND[[c for c in range(33, 127) if not chr(c).isalnum()]] = 2
_KIND[[ord(c) for c in ".,'\"-"]] = 3
_KIND[10] = 4


def measure(texts: pa.Array) -> np.ndarray:
    """One row per text with the measures named in ``STEPS``; all are 0 for an empty text."""
    raw, ends = text_bytes(texts)
    size = np.maximum(np.diff(ends), 1)
    out = np.zeros((len(ends) - 1, len(STEPS)))
    kinds = _KIND[raw]
    for i in range(5):
        out[:, i] = np.diff(np.searchsorted(np.flatnonzero(kinds == i), ends)) / size
    starts, stops = word_bounds(raw, ends)
    words = word_hashes(raw, starts, stops)
    bounds = np.searchsorted(starts, ends)
    n = np.diff(bounds)
    out[:, 5] = n
    runs, run_bounds = shingles(words, bounds)
    for i in np.flatnonzero(n):
        a, b = bounds[i], bounds[i + 1]
        out[i, 6] = (stops[a:b] - starts[a:b]).mean()
        out[i, 7] = len(np.unique(words[a:b])) / n[i]
        c, d = run_bounds[i], run_bounds[i + 1]
        out[i, 8] = len(np.unique(runs[c:d])) / (d - c)
    return out


def steps(measures: np.ndarray) -> np.ndarray:
    """A leading 1, then for every measure and step whether the measure is above the step."""
    return np.hstack([np.ones((len(measures), 1))] +
                     [measures[:, [i]] > np.array(cuts) for i, cuts in enumerate(STEPS.values())]).astype(float)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Estimated probability that each text is good."""
        return np.clip((1 + steps(measures) @ self.weights) / 2, 0, 1)


def minimise_risk(good: np.ndarray, all_texts: np.ndarray, prior: float) -> np.ndarray:
    """Weights with the least non-negative risk.

    Both arguments are mean outer products of the step vectors, whose first row
    holds the means. The risk is that of good texts taken for bad, plus that of
    bad texts taken for good; the second is the risk of all texts less the share
    of the good ones, and must not fall below zero. Where the plain minimum
    would make it negative, its weight is lowered until it is zero.
    """
    def solve(trust: float) -> np.ndarray:
        curve = prior * (1 - trust) * good + trust * all_texts + RIDGE * np.eye(len(good))
        return np.linalg.solve(curve, prior * (1 + trust) * good[0] - trust * all_texts[0])

    def bad_risk(w: np.ndarray) -> float:
        return sum(sign * (m[0, 0] + 2 * w @ m[0] + w @ m @ w) for sign, m in ((1, all_texts), (-prior, good)))

    weights = solve(1.0)
    if bad_risk(weights) >= 0:
        return weights
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if bad_risk(solve(middle)) >= 0 else (low, middle)
    return solve(low)


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, measures`` for every row; the only pass over the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch[text_col]):
                part = batch.slice(i, j - i)
                values = pa.array(measure(part[text_col]).ravel())
                yield pa.RecordBatch.from_arrays(
                    [part[id_col], pa.FixedSizeListArray.from_arrays(values, len(STEPS)).cast(pa.list_(pa.float64()))],
                    [id_col, "measures"])

    return docs.select(id_col, text_col).mapInArrow(run, f"{id_col} {dict(docs.dtypes)[id_col]}, measures array<double>")


def fit_quality(measures: DataFrame, trusted: Column, prior: float) -> QualityModel:
    """Fit on all rows as unlabelled text and those where ``trusted`` holds as good text.

    ``prior`` is the share of good texts among all. Without any trusted row
    every text gets the prior as its score.
    """
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, WIDTH, WIDTH))
        for batch in batches:
            if len(batch):
                x = steps(np.array(batch["measures"].flatten()).reshape(len(batch), -1))
                good = x[np.array(batch["trusted"].to_pylist(), dtype=bool)]
                sums += x.T @ x, good.T @ good
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["cell", "value"])

    rows = measures.select("measures", F.coalesce(trusted, F.lit(False)).alias("trusted"))
    found = (rows.mapInArrow(moments, "cell long, value double").groupBy("cell")
             .agg(F.sum("value").alias("value")).toArrow())
    sums = np.zeros(2 * WIDTH * WIDTH)
    sums[found["cell"].to_numpy()] = found["value"].to_numpy()
    all_texts, good = sums.reshape(2, WIDTH, WIDTH)
    if not good[0, 0]:
        return QualityModel(np.eye(WIDTH)[0] * (2 * prior - 1))
    return QualityModel(minimise_risk(good / good[0, 0], all_texts / all_texts[0, 0], prior))


def _learn(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str,
           label_col: str) -> tuple[DataFrame, QualityModel]:
    values = materialize(measured(docs, id_col, text_col))
    known = labels.groupBy(id_col).agg(F.max(label_col).alias("_label"))
    prior = known.agg(F.avg(F.col("_label").cast("double"))).first()[0]
    return values, fit_quality(values.join(known, id_col, "left"), F.col("_label") == 1, 0.5 if prior is None else prior)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """``id, score`` for every document, learnt from the rows of ``labels``.

    Texts labelled 1 are trusted as good. Other labels only serve to estimate
    the share of good texts; no text counts as bad. An unknown share (no
    labels) is taken as one half. Null texts are empty and are scored too; rows
    without an id are scored but never matched to a label. The order of rows,
    repeated rows and other columns do not matter.
    """
    values, model = _learn(docs, labels, id_col, text_col, label_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch["measures"].flatten()).reshape(len(batch), len(STEPS))
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(model.score(x))], [id_col, "score"])

    return values.mapInArrow(score, f"{id_col} {dict(docs.dtypes)[id_col]}, score double")


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, with all their columns; learnt as in ``score_quality``."""
    _, model = _learn(docs, labels, id_col, text_col, label_col)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch[text_col]):
                part = batch.slice(i, j - i)
                yield part.filter(pa.array(model.score(measure(part[text_col])) >= least))

    return docs.mapInArrow(choose, docs.schema)
