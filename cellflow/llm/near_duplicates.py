"""Near-duplicate documents by consistent weighted sampling.

A document is its bag of five-word shingles, weighted by damped term frequency
times inverse document frequency. Improved consistent weighted sampling draws
``bands * rows`` samples per document such that two documents agree in one draw
with the probability of their weighted Jaccard similarity. Documents that agree
in a whole band are candidates, and a candidate pair is a link only if the
similarity worked out from both whole texts reaches the threshold.

How it stays distributed:

* Document frequencies are kept in a count sketch of fixed size. Its error is
  a share of the corpus that does not depend on the corpus size, and weights
  only change for shingles in over one percent of all documents.
* Copies of one text are compared once, through their smallest id.
* A band shared by many documents is never turned into all its pairs. Its
  members are tested against one leader, the member most like all the others.
  Members of bands that still hold several classes then meet in finer buckets,
  of documents that agree in two bands and later in three, each with a leader
  of its own. So these tests grow with the number of documents, not of pairs.
* Documents of bands that hold several classes even then are compared with each
  other wherever they could be linked: with shingles ordered from rare to common,
  the first one that two documents share bounds their similarity from above. In
  a group around one template this rules out all but the real pairs untested.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.network import connected_components
from ..session import materialize, scratch_path
from .bitmaps import bitmap, passes
from .hashing import BLOCK_BYTES, mix, powers, slices, text_shingles

THRESHOLD = 0.8
BANDS = 14
ROWS = 3
# Bands that two documents must share to meet in the finest buckets.
DEPTH = 3
SKETCH_WIDTH = 1 << 18
# Weights fall for shingles found in more than this share of the documents.
COMMON = 0.01
# Documents that share their smallest shingle hash with at least this share of
# the corpus count as one document in the frequencies.
CROWD = 0.001

_rng = np.random.Generator(np.random.PCG64(7))
_LEVELS = 1 << 16
_LOG_GAMMA = np.log(_rng.standard_gamma(2.0, _LEVELS)).astype(np.float32)
_GAMMA = _rng.standard_gamma(2.0, _LEVELS).astype(np.float32)
_DRAW = _rng.integers(1, 2**63, 512, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ShingleWeights:
    """Weights of shingles: log-damped frequency in the text times rarity in the corpus."""

    def __init__(self, sketch: np.ndarray, documents: float):
        self.sketch = sketch
        self.documents = documents + 10 / COMMON
        self.noise = sketch.sum(axis=1, keepdims=True) / SKETCH_WIDTH if len(sketch) else 0

    def rarity(self, hashes: np.ndarray) -> np.ndarray:
        found = np.minimum(*(self.sketch[i][cells(hashes, i)] - self.noise[i] for i in (0, 1)))
        share = np.clip(found / self.documents, COMMON, 0.9)
        return np.log(share) / np.log(COMMON)

    def bag(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingles of one text in ascending order, with their weights."""
        values, counts = np.unique(hashes, return_counts=True)
        return values, (1 + np.log(counts)) * self.rarity(values)


def cells(hashes: np.ndarray, row: int) -> np.ndarray:
    """Cell of each shingle in one of the two rows of the frequency sketch."""
    return ((hashes >> np.uint64(2 + 24 * row)) % np.uint64(SKETCH_WIDTH)).astype(np.int64)


def distinct_per_text(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, how often each occurs in it, and new offsets."""
    hashes = hashes.copy()
    for a, b in zip(offsets[:-1], offsets[1:]):
        hashes[a:b].sort()
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = hashes[1:] != hashes[:-1]
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    at = np.flatnonzero(first)
    return hashes[at], np.diff(np.append(at, len(hashes))), np.searchsorted(at, offsets)


def smallest(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Smallest value of each non-empty text."""
    return np.minimum.reduceat(hashes, offsets[:-1][np.diff(offsets) > 0]) if len(hashes) else hashes


def sample(hashes: np.ndarray, offsets: np.ndarray, weights: np.ndarray, draws: int) -> np.ndarray:
    """Consistent weighted samples, one row per non-empty text and one column per draw.

    Each draw gives every shingle the log of its sampling value
    ``c / exp(r * (t - b + 1))`` and keeps the shingle with the smallest, along
    with the quantised weight ``t``.
    """
    starts = offsets[:-1][np.diff(offsets) > 0]
    log_weight = np.log(weights).astype(np.float32)
    out = np.empty((len(starts), draws), dtype=np.uint64)
    low = np.uint64(0xFFFFFFFF)
    for k in range(draws):
        x = hashes * _DRAW[k]
        r = _GAMMA[(x >> np.uint64(32)) & np.uint64(0xFFFF)]
        b = ((x >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.float32) * np.float32(1 / _LEVELS)
        t = np.floor(log_weight / r + b)
        value = _LOG_GAMMA[x >> np.uint64(48)] - r * (t - b + np.float32(1))
        order = value.view(np.int32)
        order = (order ^ ((order >> 31) & np.int32(0x7FFFFFFF))).astype(np.int64) + (1 << 31)
        name = (hashes ^ (t.astype(np.int64).view(np.uint64) * _DRAW[-1])) & low
        out[:, k] = np.minimum.reduceat((order.view(np.uint64) << np.uint64(32)) | name, starts) & low
    return out


def band_keys(samples: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per text and band."""
    folded = (samples.reshape(len(samples), bands, rows) * _DRAW[:rows]).sum(axis=2, dtype=np.uint64)
    return mix(folded + _DRAW[rows: rows + bands]).view(np.int64)


def _crowds(docs: DataFrame, n_docs: int) -> dict[int, float]:
    """Smallest shingle hashes shared by many documents, with the number of documents.

    At most ``1 / CROWD`` hashes can reach the limit, so the answer is small.
    """
    def minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch["_text"]):
                low = smallest(*text_shingles(batch["_text"].slice(i, j - i)))
                yield pa.RecordBatch.from_arrays([pa.array(low.view(np.int64))], ["low"])

    counts = docs.select("_text").mapInArrow(minima, "low long").groupBy("low").count()
    return {r["low"]: r["count"] for r in counts.where(F.col("count") >= max(2.0, CROWD * n_docs)).collect()}


def shingle_weights(docs: DataFrame) -> ShingleWeights:
    """Count in how many documents each shingle occurs, over all documents.

    The counts live in two rows of ``SKETCH_WIDTH`` cells. Each task adds up its
    documents and returns the cells that it touched, and Spark adds up the tasks.
    """
    n_docs = docs.count()
    return ShingleWeights(_sketch(docs, _crowds(docs, n_docs)), n_docs)


def _sketch(docs: DataFrame, crowds: dict[int, float]) -> np.ndarray:
    """Documents per cell of the frequency sketch; those of a crowd count as one together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * SKETCH_WIDTH)
        for batch in batches:
            for i, j in slices(batch["_text"]):
                hashes, offsets = text_shingles(batch["_text"].slice(i, j - i))
                hashes, _, offsets = distinct_per_text(hashes, offsets)
                share = np.array([1.0 / crowds.get(m, 1) for m in smallest(hashes, offsets).view(np.int64).tolist()])
                each = np.repeat(share, np.diff(offsets)[np.diff(offsets) > 0])
                for row in (0, 1):
                    total += np.bincount(cells(hashes, row) + row * SKETCH_WIDTH, each, 2 * SKETCH_WIDTH)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at].astype(np.float32))],
                                         ["cell", "n"])

    sums = docs.select("_text").mapInArrow(count, "cell int, n float").groupBy("cell").agg(F.sum("n").alias("n"))
    found = sums.toArrow()
    sketch = np.zeros(2 * SKETCH_WIDTH, dtype=np.float32)
    sketch[found["cell"].to_numpy()] = found["n"].to_numpy()
    return sketch.reshape(2, SKETCH_WIDTH)


def _signatures(docs: DataFrame, shared, bands: int, rows: int) -> DataFrame:
    """Band keys per document (empty for a text without words)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            for i, j in slices(batch["_text"], BLOCK_BYTES // 2):
                part = batch.slice(i, j - i)
                hashes, counts, offsets = distinct_per_text(*text_shingles(part["_text"]))
                keys = np.zeros((0, bands), np.int64)
                if len(hashes):
                    weight = (1 + np.log(counts)) * weights.rarity(hashes)
                    keys = band_keys(sample(hashes, offsets, weight, bands * rows), bands, rows)
                ends = np.concatenate(([0], np.cumsum((np.diff(offsets) > 0) * bands))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["_id"], part["_copy"], pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                    ["_id", "_copy", "bands"])

    return docs.select("_id", "_copy", "_text").mapInArrow(sign, "_id long, _copy binary, bands array<long>")


def _texts_of(members: DataFrame, source: DataFrame) -> DataFrame:
    """The texts of all ``members``, and perhaps of a few other documents: ``_id, _text``.

    Tasks pick them where they read the documents, so that the other texts are never sent.
    """
    wanted = source.sparkSession.sparkContext.broadcast(bitmap(members, "_id"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["_id"].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            yield batch.filter(pa.array(passes(wanted.value, ids)))

    return source.select("_id", "_text").mapInArrow(pick, "_id long, _text string")


def _write_by_id(texts: DataFrame, name: str) -> None:
    """Store the texts in buckets of ids, so that only the pairs move when the two are joined, not all texts."""
    n = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (texts.repartition(n, "_id").write.bucketBy(n, "_id").sortBy("_id")
     .option("path", scratch_path(texts.sparkSession, "texts")).saveAsTable(name, format="parquet"))


def _links(pairs: DataFrame, texts: DataFrame, shared, threshold: float) -> DataFrame:
    """The pairs whose weighted Jaccard similarity reaches the threshold, from the whole texts."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        last, bag = None, None
        for batch in batches:
            left, right = batch["a"].to_pylist(), batch["b"].to_pylist()
            keep = np.zeros(len(left), dtype=bool)
            for i, a in enumerate(left):
                if a != last:
                    last, bag = a, weights.bag(text_shingles(batch["text_a"].slice(i, 1))[0])
                keep[i] = similarity(bag, weights.bag(text_shingles(batch["text_b"].slice(i, 1))[0])) >= threshold - 1e-9
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    both = (pairs.join(texts.select(F.col("_id").alias("b"), F.col("_text").alias("text_b")), "b")
            .join(texts.select(F.col("_id").alias("a"), F.col("_text").alias("text_a")), "a"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def similarity(x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags: the shared weight over the joint weight."""
    _, i, j = np.intersect1d(x[0], y[0], assume_unique=True, return_indices=True)
    shared = np.minimum(x[1][i], y[1][j]).sum()
    joint = x[1].sum() + y[1].sum() - shared
    return float(shared / joint) if joint else 1.0


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Class of near-duplicates of every document: ``id, class_id, n_links``.

    ``class_id`` is the smallest id among all documents linked to each other
    directly or through others, ``n_links`` the number of tested links of the
    document's text to different texts. Equal texts are always in one class;
    all texts without words (null, empty, white space) form one class. A
    document given twice under one id comes out once; rows without an id have
    no class and are left out. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("_id"), text.alias("_text"))
    blank = F.length(F.btrim("_text", F.lit(" \t\n\x0b\x0c\r"))) == 0
    source = source.withColumn("_copy", F.unhex(F.md5(F.when(blank, "").otherwise(F.col("_text")))))
    shared = spark.sparkContext.broadcast(shingle_weights(source))

    signed = materialize(_signatures(source, shared, bands, rows))
    copies = signed.groupBy("_copy").agg(F.min("_id").alias("_first"))
    firsts = signed.join(copies, (signed["_id"] == copies["_first"]) & (signed["_copy"] == copies["_copy"]), "left_semi")
    buckets = firsts.select("_id", F.explode("bands").alias("band"))
    crowded = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = materialize(buckets.join(crowded, "band"))
    # A document that shares well-filled bands most often is the likeliest original of its copies.
    members = materialize(members.join(members.groupBy("_id").agg(F.sum("n").alias("score")), "_id"))
    name = f"texts_{uuid.uuid4().hex}"
    _write_by_id(_texts_of(members, source), name)
    try:
        label, links = _classes(members, spark.table(name), shared, threshold)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    degree = (links.select(F.explode(F.array("a", "b")).alias("_first")).groupBy("_first")
              .agg(F.count(F.lit(1)).alias("n_links")))
    classes = (copies.join(label.withColumnsRenamed({"_id": "_first", "class": "_class"}), "_first", "left")
               .join(degree, "_first", "left"))
    return (
        signed.select("_id", "_copy").join(classes, "_copy")
        .groupBy(F.col("_id").alias(id_col))
        .agg(F.min(F.coalesce("_class", "_first")).alias("class_id"),
             F.max(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"))
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of every class, once, with all its columns.

    Rows without an id have no class and all stay.
    """
    classes = near_duplicates(docs, id_col, text_col)
    firsts = classes.where(F.col(id_col) == F.col("class_id")).select(F.col(id_col).alias("_id"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    copy = F.row_number().over(Window.partitionBy("_id").orderBy("_text"))
    kept = rows.join(firsts, "_id", "left_semi").withColumn("_copy", copy).where("_copy = 1")
    return kept.select("row.*").unionByName(docs.where(F.col(id_col).isNull()))


def _classes(members: DataFrame, texts: DataFrame, shared, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The class (smallest id) of every member of a shared band, and the links found."""
    label = members.select("_id").distinct().withColumn("class", F.col("_id"))
    open_bands = members.select("_id", "score", "band")
    buckets = open_bands.withColumn("last", F.col("band"))
    links = None
    for depth in range(1, DEPTH + 1):
        current = buckets.join(label, "_id")
        # The member with the highest score leads, the smaller id at a tie.
        leaders = (current.groupBy("band").agg(F.max(F.struct("score", (-F.col("_id")).alias("id"), "class")).alias("top"))
                   .select("band", (-F.col("top.id")).alias("leader"), F.col("top.class").alias("leader_class")))
        pairs = (current.join(leaders, "band").where(F.col("class") != F.col("leader_class"))
                 .select(F.least("_id", "leader").alias("b"), F.greatest("_id", "leader").alias("a")).distinct())
        found = materialize(_links(pairs, texts, shared, threshold))
        links = found if links is None else links.unionByName(found).distinct()
        label = _merge(label, found)
        if depth == DEPTH:
            break
        mixed = (buckets.join(label, "_id").groupBy("band")
                 .agg(F.min("class").alias("x"), F.max("class").alias("y"), F.count(F.lit(1)).alias("n"))
                 .where("x != y and n > 2").select("band"))
        split = buckets.join(mixed, "band", "left_semi")
        finer = (split.join(open_bands.select("_id", F.col("band").alias("next")), "_id").where("last < next")
                 .select("_id", "score", F.xxhash64("band", "next").alias("band"), F.col("next").alias("last")))
        buckets = materialize(finer)
        if buckets.isEmpty():
            break
    # Two members of a band were both tested against its leader, but not yet against each other.
    mixed = (open_bands.join(label, "_id").groupBy("band")
             .agg(F.min("class").alias("x"), F.max("class").alias("y"), F.count(F.lit(1)).alias("n"))
             .where("x != y and n > 2").select("band"))
    rest = materialize(texts.join(open_bands.join(mixed, "band", "left_semi").select("_id").distinct(), "_id", "left_semi"))
    if not rest.isEmpty():
        found = materialize(_links(_possible_pairs(rest, label, shared, threshold), texts, shared, threshold))
        links = links.unionByName(found).distinct()
        label = _merge(label, found)
    return label, links


def _possible_pairs(texts: DataFrame, label: DataFrame, shared, threshold: float) -> DataFrame:
    """All pairs of documents of different classes whose similarity could reach the threshold.

    Every document's shingles are put in one common order, rare ones first. What
    two documents share weighs no more than what either has left from their first
    common shingle on. So a linked pair has a common shingle with at least
    ``threshold`` of each document's weight left, and more of the lighter one's.
    """
    frequency = texts.sparkSession.sparkContext.broadcast(_sketch(texts, {}))
    joint = threshold / (1 + threshold) * (1 - 1e-6)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, sketch = shared.value, frequency.value
        for batch in batches:
            for i, j in slices(batch["_text"]):
                hashes, counts, offsets = distinct_per_text(*text_shingles(batch["_text"].slice(i, j - i)))
                if not len(hashes):
                    continue
                # Never below the true number of documents, so what is under 2 has no partner.
                found = np.minimum(*(sketch[row][cells(hashes, row)] for row in (0, 1)))
                weight = (1 + np.log(counts)) * weights.rarity(hashes)
                text = np.repeat(np.arange(j - i), np.diff(offsets))
                order = np.lexsort((hashes, found, text))
                before = np.concatenate(([0], np.cumsum(weight[order], dtype=np.float64)))
                total = (before[offsets[1:]] - before[offsets[:-1]])[text]
                left = before[offsets[1:]][text] - before[:-1]
                at = np.flatnonzero((left >= threshold * (1 - 1e-6) * total) & (found[order] > 1.5))
                ids = batch["_id"].slice(i, j - i).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[text[at]]), pa.array(hashes[order][at].view(np.int64)), pa.array(left[at]), pa.array(total[at])],
                    ["_id", "shingle", "left", "total"])

    begun = materialize(texts.select("_id", "_text").mapInArrow(begin, "_id long, shingle long, left double, total double")
                        .join(label, "_id").withColumn("early", F.col("left") >= 2 * joint * F.col("total")))
    mixed = (begun.groupBy("shingle").agg(F.min("class").alias("x"), F.max("class").alias("y"), F.max("early").alias("early"))
             .where("x != y and early").select("shingle"))
    begun = materialize(begun.join(mixed, "shingle", "left_semi"))
    light, heavy = begun.where("early").alias("l"), begun.alias("h")
    return (light.join(heavy, F.col("l.shingle") == F.col("h.shingle"))
            .where((F.col("l.class") != F.col("h.class"))
                   & (F.struct("l.total", "l._id") < F.struct("h.total", "h._id"))
                   & (F.least("l.left", "h.left") >= joint * (F.col("l.total") + F.col("h.total"))))
            .select(F.least("l._id", "h._id").alias("b"), F.greatest("l._id", "h._id").alias("a")).distinct())


def _merge(label: DataFrame, links: DataFrame) -> DataFrame:
    """Join the classes that the links connect."""
    ends = (links.join(label.withColumnsRenamed({"_id": "a", "class": "x"}), "a")
            .join(label.withColumnsRenamed({"_id": "b", "class": "y"}), "b").where("x != y").select("x", "y").distinct())
    joined = connected_components(ends, "x", "y").select(F.col("node").alias("class"), "label")
    return materialize(label.join(joined, "class", "left").select("_id", F.coalesce("label", "class").alias("class")))
