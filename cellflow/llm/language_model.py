"""Score documents by how well a small network predicts each word from both its sides.

The score is a pseudo-likelihood: the sum over all words of the log probability
of the word given the two words before and the two after it. Unlikely word
order and unusual words both lower it.

Words are known by hash. A first pass over the corpus counts them and sorts
them into classes: the commonest words have their own, the others share classes
of like frequency. The network predicts the class from the context, and the
counts give the word within its class. Every task trains on its documents from
the same start, and the tasks' weights are averaged by their numbers of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import slices, text_bytes, word_bounds, word_hashes

BINS = 1 << 17          # hash values that words are counted under
CLASSES = 128           # half of them single words
INPUTS = 2048           # words with their own input vector; others use that of their class
WIDTH = 16
OFFSETS = (-2, -1, 1, 2)
BATCH = 2048
RATE = 0.1
ROUNDS = 1
SEED = 5
_ONES = np.ones(CLASSES, np.float32)


def text_bins(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every word, and the n + 1 offsets of the texts in them."""
    raw, ends = text_bytes(texts)
    starts, stops = word_bounds(raw, ends)
    return (word_hashes(raw, starts, stops) >> np.uint64(47)).astype(np.int64), np.searchsorted(starts, ends)


@dataclass(frozen=True)
class Vocabulary:
    """What the counts say about each bin: its class, its input row and its log share of the class."""

    classes: np.ndarray
    inputs: np.ndarray
    log_share: np.ndarray
    log_class: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Vocabulary:
        order = np.argsort(-counts, kind="stable")
        single = CLASSES // 2
        mass = np.cumsum(counts[order][single:]) / max(1.0, counts[order][single:].sum())
        classes = np.empty(BINS, np.int64)
        classes[order[:single]] = np.arange(single)
        classes[order[single:]] = single + np.minimum((mass * single).astype(np.int64), single - 1)
        inputs = (INPUTS + classes).astype(np.int16)
        inputs[order[:INPUTS]] = np.arange(INPUTS)
        totals = np.bincount(classes, counts, CLASSES)
        log_share = np.log(np.maximum(counts, 1) / np.maximum(totals, 1)[classes])
        return cls(classes, inputs, log_share.astype(np.float32), np.log((totals + 1) / (totals + 1).sum()).astype(np.float32))


class Network:
    """Input vectors, scaled by their place in the window and summed; one hidden layer; classes."""

    edge = INPUTS + CLASSES  # input row for places outside the text

    def __init__(self, log_class: np.ndarray):
        rng = np.random.Generator(np.random.PCG64(SEED))
        self.vectors = rng.normal(0, 0.3, (self.edge + 1, WIDTH)).astype(np.float32)
        self.places = rng.normal(1, 0.3, (len(OFFSETS), WIDTH)).astype(np.float32)
        # The last row is the bias of each class: it meets a constant 1 in the hidden layer.
        self.out = np.vstack([np.zeros((WIDTH, CLASSES)), log_class]).astype(np.float32)

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.vectors, self.places, self.out

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    def load(self, flat: np.ndarray) -> Network:
        at = 0
        for part in self.parts():
            part[...] = flat[at: at + part.size].reshape(part.shape)
            at += part.size
        return self

    def hidden(self, context: np.ndarray) -> np.ndarray:
        out = np.ones((context.shape[1], WIDTH + 1), np.float32)
        total = self.vectors.take(context[0], axis=0) * self.places[0]
        for rows, place in zip(context[1:], self.places[1:]):
            total += self.vectors.take(rows, axis=0) * place
        np.tanh(total, out=out[:, :WIDTH])
        return out

    def log_probabilities(self, context: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Log probability of each word's class. ``context`` has one row per window place."""
        logits = self.hidden(context) @ self.out
        picked = logits[np.arange(len(classes)), classes]
        return picked - np.log(np.exp(logits, out=logits) @ _ONES)

    def train(self, context: np.ndarray, classes: np.ndarray, memory: list[np.ndarray]) -> None:
        """One step of gradient descent with a rate per weight that falls with its past gradients."""
        hidden = self.hidden(context)
        error = hidden @ self.out
        np.exp(error, out=error)
        error *= (1 / (len(classes) * (error @ _ONES)))[:, None]
        error[np.arange(len(classes)), classes] -= np.float32(1 / len(classes))
        inner = hidden[:, :WIDTH]
        back = (error @ self.out[:WIDTH].T) * (1 - inner * inner)
        # Add up the gradients of each input row: sort the rows, then sum each run.
        rows = context.ravel()
        order = np.argsort(rows, kind="stable")
        starts = np.flatnonzero(np.diff(rows.take(order), prepend=np.int16(-1)))
        pushed = (back[None] * self.places[:, None]).reshape(-1, WIDTH)
        gradients = (np.add.reduceat(pushed.take(order, axis=0), starts),
                     np.stack([np.einsum("ij,ij->j", self.vectors.take(c, axis=0), back) for c in context]),
                     hidden.T @ error)
        touched = rows.take(order.take(starts))
        for part, gradient, past, at in zip(self.parts(), gradients, memory, (touched, ..., ...)):
            past[at] += gradient * gradient
            part[at] -= RATE * gradient / np.sqrt(past[at] + 1e-8)


def windows(bins: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Input rows around every word, one row per window place; places outside the text hold the edge row."""
    reach = max(OFFSETS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.arange(len(bins)) + reach * (text + 1)
    padded = np.full(len(bins) + reach * (len(offsets) + 1), Network.edge, np.int16)
    padded[at] = vocabulary.inputs[bins]
    return np.stack([padded[at + o] for o in OFFSETS])


def count_words(docs: DataFrame, text_col: str) -> np.ndarray:
    """How often each bin occurs in the whole corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            for i, j in slices(batch[text_col]):
                total += np.bincount(text_bins(batch[text_col].slice(i, j - i))[0], minlength=BINS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["bin", "n"])

    found = docs.select(text_col).mapInArrow(count, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BINS)
    counts[found["bin"].to_numpy()] = found["n"].to_numpy()
    return counts


def fit_network(docs: DataFrame, vocabulary, text_col: str, rounds: int = ROUNDS) -> Network:
    """Train on all documents; each round starts every task from the last round's average."""
    sc = docs.sparkSession.sparkContext
    network = Network(vocabulary.value.log_class)
    for _ in range(rounds):
        begin = sc.broadcast(network.flat())

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = vocabulary.value
            own = Network(known.log_class).load(begin.value)
            memory = [np.zeros_like(p) for p in own.parts()]
            seen = 0
            for batch in batches:
                for i, j in slices(batch[text_col]):
                    bins, offsets = text_bins(batch[text_col].slice(i, j - i))
                    context, classes = windows(bins, offsets, known), known.classes[bins]
                    for k in range(0, len(bins), BATCH):
                        own.train(context[:, k: k + BATCH], classes[k: k + BATCH], memory)
                    seen += len(bins)
            yield from _weighted(own.flat() * float(seen), seen)

        trained = docs.select(text_col).mapInArrow(train, _SUMS)
        # Tasks add up many tasks' weights before a few sums reach the driver.
        sums = list(trained.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
                    .mapInArrow(_add_up, _SUMS).toLocalIterator())
        words = sum(r["words"] for r in sums)
        if words:
            network.load(sum(np.frombuffer(r["weights"], np.float64) for r in sums) / words)
    return network


_SUMS = "weights binary, words long"


def _weighted(weights: np.ndarray, words: int) -> Iterator[pa.RecordBatch]:
    if words:
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float64).tobytes()], pa.binary()), pa.array([words])],
                                         ["weights", "words"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, words = 0.0, 0
    for batch in batches:
        for weights, n in zip(batch["weights"], batch["words"]):
            total = total + np.frombuffer(weights.as_py(), np.float64)
            words += n.as_py()
    yield from _weighted(np.asarray(total), words)


def score_fluency(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """``id, n_words, log_likelihood, per_word`` for every document, by a network trained on all of them.

    ``log_likelihood`` sums the words' conditional log probabilities and
    ``per_word`` is their mean. A text without words (null, empty, white space)
    has a sum of 0 and a null mean. Ids may be null or repeated and pass
    through. Other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    vocabulary = sc.broadcast(Vocabulary.of(count_words(docs, text_col)))
    weights = sc.broadcast(fit_network(docs, vocabulary, text_col, rounds).flat())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        network = Network(known.log_class).load(weights.value)
        for batch in batches:
            for i, j in slices(batch[text_col]):
                part = batch.slice(i, j - i)
                bins, offsets = text_bins(part[text_col])
                context, classes, values = windows(bins, offsets, known), known.classes[bins], known.log_share[bins].astype(float)
                for k in range(0, len(bins), BATCH):
                    values[k: k + BATCH] += network.log_probabilities(context[:, k: k + BATCH], classes[k: k + BATCH])
                n = np.diff(offsets)
                sums = np.zeros(len(n))
                sums[n > 0] = np.add.reduceat(values, offsets[:-1][n > 0]) if len(values) else 0
                yield pa.RecordBatch.from_arrays(
                    [part[id_col], pa.array(n), pa.array(sums), pa.array(sums / np.maximum(n, 1), mask=n == 0)],
                    [id_col, "n_words", "log_likelihood", "per_word"])

    return docs.select(id_col, text_col).mapInArrow(
        score, f"{id_col} {dict(docs.dtypes)[id_col]}, n_words bigint, log_likelihood double, per_word double")
