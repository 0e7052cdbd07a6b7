"""Hard negatives for contrastive training: rows of other labels that score almost as high as a true match.

Every anchor is searched against all rows by exact inner product, with the rows
in buckets of similar length. A bucket holds one sorted list of row numbers per
coordinate. For a score that a row has to reach, the largest coordinates of the
anchor each allow only a range of values in that coordinate. The rows in the
ranges of all these coordinates are the candidates, and only their scores are
worked out. A bucket too short for the score is skipped whole, and the score to
reach rises with what the search finds.

Rows are dealt to tasks by length and wait there, while the anchors, themselves
only a stated part of the rows, stream past in order. So a task holds one bounded
share of the rows and one batch of anchors at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize

# Coordinates of an anchor, largest first, whose value ranges are intersected.
FOCUS = 4
BUCKET_ROWS = 4096
# Rows that wait in one task, if there are enough tasks for all cores.
TASK_ROWS = 16 * BUCKET_ROWS
_EXACT = float(1 << 53)


class LengthBucket:
    """Rows of similar length with a sorted list per coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max()
        self.directions = np.ascontiguousarray((vectors / np.maximum(lengths, 1e-300)[:, None]).T)
        self.order = np.argsort(self.directions, axis=1)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=1)

    def candidates(self, anchor: np.ndarray, bound: float) -> np.ndarray | slice:
        """Rows whose score with ``anchor`` could reach ``bound``.

        Unit vectors with an inner product of at least ``cos(g)`` are at most ``g``
        apart, so their angles to any axis differ by no more than ``g``.
        """
        length = np.linalg.norm(anchor)
        reach = self.longest * length
        if bound <= 0:
            return slice(None)
        if bound > reach * (1 + 1e-9):
            return slice(0)
        apart = np.arccos(min(1.0, bound / reach)) + 1e-6
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        angle = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low, high = np.cos(np.minimum(np.pi, angle + apart)) - 1e-9, np.cos(np.maximum(0, angle - apart)) + 1e-9
        ends = [(np.searchsorted(self.sorted[f], a), np.searchsorted(self.sorted[f], b, side="right"))
                for f, a, b in zip(focus, low, high)]
        first = min(range(len(focus)), key=lambda i: ends[i][1] - ends[i][0])
        if ends[first][1] - ends[first][0] == len(self.ids):
            return slice(None)
        found = self.order[focus[first], slice(*ends[first])]
        for i, f in enumerate(focus):
            if i != first:
                value = self.directions[f, found]
                found = found[(value >= low[i]) & (value <= high[i])]
        return found

    def scores(self, anchor: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        """Exact inner products as whole numbers."""
        if self.longest * np.linalg.norm(anchor) < _EXACT:
            return (self.vectors[rows] @ anchor).astype(np.int64)
        whole = [int(x) for x in anchor]
        return np.array([sum(int(a) * b for a, b in zip(row, whole)) for row in self.vectors[rows]], np.int64)


def first_rows(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, the smaller id first at a tie."""
    at = np.arange(len(scores))
    if len(scores) > 4 * n:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
    return at[np.lexsort((ids[at], -scores[at]))[:n]]


def best_matches(buckets: list[LengthBucket], anchor_id: int, label: int, anchor: np.ndarray, _: list[int],
                 n: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the first ``n`` other rows with the anchor's label."""
    ids, scores, bound = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for bucket in buckets:
        rows = bucket.candidates(anchor, bound if len(ids) == n else 0)
        same = (bucket.labels[rows] == label) & (bucket.ids[rows] != anchor_id)
        ids, scores = (np.concatenate((ids, bucket.ids[rows][same])),
                       np.concatenate((scores, bucket.scores(anchor, rows)[same])))
        top = first_rows(scores, ids, n)
        ids, scores = ids[top], scores[top]
        bound = int(scores[-1]) if len(ids) else 0
    return ids, scores


def best_below(buckets: list[LengthBucket], anchor_id: int, label: int, anchor: np.ndarray, ceilings: list[int],
               n: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the rows with other labels that are among the first ``n`` from ``percent`` of a ceiling up to it."""
    ceilings = sorted({c for c in ceilings if c >= 0})
    kept = {c: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for c in ceilings}
    floors = {c: -(-percent * c // 100) for c in ceilings}
    for bucket in buckets if ceilings else []:
        rows = bucket.candidates(anchor, min(floors.values()))
        other = bucket.labels[rows] != label
        ids, scores = bucket.ids[rows][other], bucket.scores(anchor, rows)[other]
        for c in ceilings:
            fits = (scores <= c) & (scores >= floors[c])
            own_ids, own_scores = np.concatenate((kept[c][0], ids[fits])), np.concatenate((kept[c][1], scores[fits]))
            top = first_rows(own_scores, own_ids, n)
            kept[c] = own_ids[top], own_scores[top]
            if len(top) == n:
                floors[c] = int(own_scores[top[-1]])
    found = {int(i): int(s) for own in kept.values() for i, s in zip(*own)}
    return np.array(list(found), np.int64), np.array(list(found.values()), np.int64)


def _whole_vectors(vectors: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str,
                   scale: int) -> DataFrame:
    """Usable rows as ``id, label, anchor, length, vector`` with whole components packed as doubles."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    rows = usable.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                         F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "anchor", "vector")).alias("row")).select("id", "row.*")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [np.floor(scale * np.asarray(v, np.float64)) for v in batch["vector"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["anchor"], pa.array([float(np.linalg.norm(v)) for v in whole], pa.float64()),
                 pa.array([v.astype("<f8").tobytes() for v in whole], pa.binary())], ["id", "label", "anchor", "length", "vector"])

    return rows.mapInArrow(pack, "id long, label long, anchor boolean, length double, vector binary")


def _matrix(packed: list[bytes], width: int) -> np.ndarray:
    """Vectors as rows of one matrix; a short one is filled up with zeros."""
    out = np.zeros((len(packed), width))
    for row, data in zip(out, packed):
        row[: len(data) // 8] = np.frombuffer(data, "<f8")
    return out


def _search(rows: DataFrame, anchors: DataFrame, tasks: int, width: int, find: Callable) -> DataFrame:
    """``find`` for every anchor against the rows of every task: ``anchor_id, id, score``.

    ``rows`` has the number of its task in ``task``; ``anchors`` has the same
    columns and ``ceilings``, and goes to all tasks.
    """
    def past(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, waiting, buckets = None, [], []
        for batch in batches:
            out = []
            for now, is_query, key, label, data, ceilings in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                if now != task:
                    task, waiting, buckets = now, [], []
                if not is_query:
                    waiting.append((key, label, data))
                    continue
                if waiting:
                    ids, labels, packed = zip(*waiting)
                    ids, labels, waiting = np.array(ids, np.int64), np.array(labels, np.int64), []
                    buckets = [LengthBucket(ids[i: i + BUCKET_ROWS], labels[i: i + BUCKET_ROWS],
                                            _matrix(packed[i: i + BUCKET_ROWS], width)) for i in range(0, len(ids), BUCKET_ROWS)]
                found, scores = find(buckets, key, label, _matrix([data], width)[0], ceilings or [])
                out.append((np.full(len(found), key), found, scores))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["anchor_id", "id", "score"])

    queries = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"), F.lit(True).alias("query"),
                             "id", "label", "length", "vector", "ceilings")
    stored = rows.select("task", F.lit(False).alias("query"), "id", "label", "length", "vector",
                         F.lit(None).cast("array<long>").alias("ceilings"))
    dealt = stored.unionByName(queries).repartitionById(tasks, F.col("task")).sortWithinPartitions(
        "task", "query", F.desc("length"), "id")
    return dealt.drop("length").mapInArrow(past, "anchor_id long, id long, score long")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", scale: int = 256, positives: int = 5, negatives: int = 5,
                        percent: int = 80) -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of the vectors after each component ``x`` became
    ``floor(scale * x)``; the higher score comes first, the smaller id at a tie.
    The positives of an anchor are the first ``positives`` other rows of its
    label. For each, the result has the first ``negatives`` rows of other labels
    that score from ``percent`` percent of the positive's score up to that score,
    numbered by ``rank`` from 1. A positive without any such row, as every one
    with a negative score, has no row in the result.

    ``is_anchor`` says which rows are anchors; they are also rows to find. Rows
    with a null id, label or vector or with a null or non-finite component take
    no part. Rows of one id count as one, the one with the smallest label and
    vector. Vectors may differ in size; what one lacks counts as 0. Labels are
    whole numbers, and scores must fit 64 bits. Other columns are ignored.
    """
    usable = materialize(_whole_vectors(vectors, is_anchor, id_col, vector_col, label_col, scale))
    total, longest = usable.agg(F.count(F.lit(1)), F.max(F.octet_length("vector"))).first()
    width = max(1, (longest or 0) // 8)
    spare = min(vectors.sparkSession.sparkContext.defaultParallelism, -(-total // BUCKET_ROWS))
    tasks = max(1, spare, -(-total // TASK_ROWS))
    # Ids spread rows of one length over tasks.
    rows = materialize(usable.repartitionByRange(tasks, F.desc("length"), "id").withColumn("task", F.spark_partition_id() % tasks))
    anchors = rows.where("anchor").withColumn("ceilings", F.lit(None).cast("array<long>"))

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    matches = _search(rows, anchors, tasks, width, lambda *a: best_matches(*a, positives))
    matches = materialize(matches.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives))
    ceilings = matches.groupBy("anchor_id").agg(F.collect_set("score").alias("ceilings"))
    known = rows.where("anchor").join(ceilings, F.col("id") == F.col("anchor_id"))
    near = _search(rows, known, tasks, width, lambda *a: best_below(*a, negatives, percent))

    pairs = matches.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).join(
        near.select("anchor_id", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")), "anchor_id")
    hard = pairs.where((F.col("negative_score") <= F.col("positive_score"))
                       & (100 * F.col("negative_score").cast("decimal(20,0)") >= percent * F.col("positive_score").cast("decimal(20,0)")))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return hard.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
