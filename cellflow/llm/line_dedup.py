"""Drop lines that an earlier document already holds, batch by batch.

Every line seen so far is known by its hash in a store of sorted runs. A new
batch is merged against the runs: lines they hold are repeats, the others
become a run of their own. Runs are levelled: once a level has ``FAN_IN`` runs,
they are merged into one run of the next level, so that a store of n batches
has about log(n) runs and each hash is rewritten about log(n) times.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, scratch_path

MIN_CHARS = 10
FAN_IN = 4
BATCHES = 3
_LOWEST = -(1 << 63)
_SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes | None:
    """16-byte hash of a UTF-8 line without outer white space and in ASCII lower case; None if too short."""
    line = line.strip(_SPACE).lower()
    if len(line) < MIN_CHARS or (len(line) < 4 * MIN_CHARS and len(line.decode()) < MIN_CHARS):
        return None
    return xxhash.xxh3_128_digest(line)


@dataclass(frozen=True)
class Run:
    """Hashes with the document that first held them, sorted by hash."""

    path: str
    level: int


@dataclass(frozen=True)
class LineStore:
    """The lines of all batches so far. Adding a batch gives a new store; folders are never changed."""

    spark: SparkSession
    runs: tuple[Run, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineStore:
        return cls(spark, tuple(Run(r["path"], r["level"]) for r in spark.read.parquet(path).orderBy("place").collect()))

    def save(self, path: str) -> None:
        """Write the list of runs, from which ``load`` continues in a later session."""
        rows = [(i, r.path, r.level) for i, r in enumerate(self.runs)]
        self.spark.createDataFrame(rows, "place int, path string, level int").write.parquet(path)

    def known(self) -> DataFrame:
        if not self.runs:
            return self.spark.createDataFrame([], "line binary, owner long")
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(r.path) for r in self.runs])

    def add(self, lines: DataFrame) -> tuple[DataFrame, LineStore]:
        """Merge a batch of ``_id, line`` rows into the store.

        Returns the batch's rows that repeat a line of an earlier batch or of a
        smaller id in this one, and the new store.
        """
        firsts = lines.groupBy("line").agg(F.min("_id").alias("first"), F.max("_id").alias("last"))
        merged = materialize(firsts.join(self.known(), "line", "left"))
        fresh = merged.where(F.col("owner").isNull()).select("line", F.col("first").alias("owner"))
        store = LineStore(self.spark, (*self.runs, self._write(fresh, 0)))._compact()
        shared = merged.where(F.col("owner").isNotNull() | (F.col("first") != F.col("last")))
        repeats = (lines.join(shared, "line").where(F.col("owner").isNotNull() | (F.col("_id") > F.col("first")))
                   .select("_id", "line"))
        return repeats, store

    def _write(self, rows: DataFrame, level: int) -> Run:
        path = scratch_path(self.spark, f"lines-level{level}")
        rows.repartitionByRange("line").sortWithinPartitions("line").write.parquet(path)
        return Run(path, level)

    def _compact(self) -> LineStore:
        store = self
        while True:
            level = next((n for n in sorted({r.level for r in store.runs})
                          if sum(r.level == n for r in store.runs) >= FAN_IN), None)
            if level is None:
                return store
            full = LineStore(self.spark, tuple(r for r in store.runs if r.level == level))
            rest = tuple(r for r in store.runs if r.level != level)
            store = LineStore(self.spark, (*rest, self._write(full.known(), level + 1)))


def document_lines(docs: DataFrame) -> DataFrame:
    """The distinct line hashes of each document: ``_id, line``."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lines = [], []
            for key, text in zip(batch["_id"].to_pylist(), batch["_text"]):
                found = {k for k in map(line_key, (text.as_py() or "").encode().split(b"\n")) if k}
                ids.extend([key] * len(found))
                lines.extend(found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lines, pa.binary())], ["_id", "line"])

    return docs.select("_id", "_text").mapInArrow(split, "_id long, line binary")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        batches: int = BATCHES) -> DataFrame:
    """Every document without the lines that a document with a smaller id holds.

    Lines are compared without outer white space and with A-Z in lower case;
    lines of fewer than ``MIN_CHARS`` characters then are never dropped. The
    documents pass through a ``LineStore`` in ``batches`` of ascending ids; the
    number of batches does not change the result. Returns ``id, text, n_lines,
    n_dropped``, with the remaining lines joined by line feeds.

    A null or empty text is one empty line. Rows without an id count as one
    document with the lowest id, rows that repeat an id as one document: its
    lines stay in all of them or go in all of them. Other columns are ignored.
    """
    source = docs.select(F.col(id_col), F.coalesce(F.col(id_col).cast("long"), F.lit(_LOWEST)).alias("_id"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    lines = materialize(document_lines(source))
    shares = [i / batches for i in range(1, batches)]
    cuts = sorted(set(lines.approxQuantile("_id", shares, 0.01))) if shares else []
    store, dropped = LineStore(docs.sparkSession), None
    for low, high in zip([None, *cuts], [*cuts, None]):
        batch = lines if low is None else lines.where(F.col("_id") > int(low))
        repeats, store = store.add(batch if high is None else batch.where(F.col("_id") <= int(high)))
        dropped = repeats if dropped is None else dropped.unionByName(repeats)

    def rebuild(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, before, gone = [], [], []
            for text, drop in zip(part["_text"].to_pylist(), part["drop"].to_pylist()):
                all_lines = text.encode().split(b"\n")
                drop = set(drop or ())
                kept = [x for x in all_lines if line_key(x) not in drop] if drop else all_lines
                texts.append(b"\n".join(kept).decode())
                before.append(len(all_lines))
                gone.append(len(all_lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [part[id_col], pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())],
                [id_col, text_col, "n_lines", "n_dropped"])

    per_document = dropped.groupBy("_id").agg(F.collect_set("line").alias("drop"))
    return (source.join(per_document, "_id", "left").select(id_col, "_text", "drop")
            .mapInArrow(rebuild, f"{id_col} {dict(docs.dtypes)[id_col]}, {text_col} string, n_lines long, n_dropped long"))
