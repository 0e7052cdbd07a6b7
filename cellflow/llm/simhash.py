"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A document votes with the 64-bit hashes of its four-word shingles: a bit of its
fingerprint is set if over half of them have it set. Two documents are linked if
their fingerprints differ in at most four bits, and linked documents, directly or
through others, are one component.

Pairs are found on a ring of five segments. If two fingerprints differ in at most
four bits, then some segment starts a chain around the ring in which the first
segment is equal, the first two differ in at most one bit, the first three in two
and the first four in three: in one of the five places where a chain can start,
the differences never run ahead of their proportional share. Fingerprints meet in
buckets of equal first segments whose second ones differ in at most one bit. Only
pairs whose chain keeps to its budget to the end are checked in full.

Groups of many copies with slight changes never become all their pairs. Members of
crowded buckets are connected through the points close to them instead: two
fingerprints at most four bits apart have a point within two bits of both, and all
fingerprints within two bits of one point are linked to each other. A fingerprint
has 2,081 such points however many neighbours it has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.network import connected_components
from ..session import materialize

SHINGLE_WORDS = 4
HASH_SEED = 42
BITS = 64
MAX_DIFFERENCE = 4
# One segment more than the bits that may differ, so that one of them is equal.
SEGMENTS = MAX_DIFFERENCE + 1
# Fingerprints in one bucket above which its members meet at points, not in pairs.
CROWDED = 64
# Bytes of text split into words at a time.
BLOCK_BYTES = 1 << 20

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACE = re.compile(rb"[ \t-\r]")


def fingerprint(text: bytes) -> int:
    """Fingerprint of one UTF-8 text as an unsigned number; 0 for a text without words."""
    votes, total, words, at = np.zeros(BITS, np.int64), 0, [], 0
    while at < len(text):
        gap = _SPACE.search(text, at + BLOCK_BYTES)
        end = gap.start() if gap else len(text)
        words += text[at:end].translate(_LOWER).split()
        at = end
        if len(words) < SHINGLE_WORDS and (at < len(text) or total or not words):
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:-1].tolist()]
        stops = (ends[min(SHINGLE_WORDS, len(words)) - 1:] - 1).tolist()
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
        words = words[1 - SHINGLE_WORDS:]
    return sum(1 << i for i in np.flatnonzero(2 * votes > total).tolist())


def with_fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (64 bits as a signed number) of every row; a null text is empty."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"")
                              for text in batch["_text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["_id"], pa.array(marks.view(np.int64))], ["_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("binary").alias("_text"))
    return rows.mapInArrow(sign, "_id long, fingerprint long").withColumnRenamed("_id", id_col)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _segments() -> list[list[int]]:
    """The bits of each segment."""
    return [part.tolist() for part in np.array_split(np.arange(BITS), SEGMENTS)]


def _mask(bits: list[int]) -> int:
    return _signed(sum(1 << b for b in bits))


def _bucketed(points: DataFrame, raised: bool) -> DataFrame:
    """Fingerprints with the buckets of their chains: ``mark, start, part``.

    ``part`` holds the first two segments of the chain that begins at ``start``.
    With ``raised``, one bit of the second segment that is 0 is set, in every
    possible way: of two fingerprints that differ in that bit, the one without it
    so meets the other one, which stays as it is.
    """
    ring = _segments()
    ways = [(i, _mask(ring[i] + ring[(i + 1) % SEGMENTS]), 1 << b if b < BITS - 1 else _signed(1 << b))
            for i in range(SEGMENTS) for b in (ring[(i + 1) % SEGMENTS] if raised else [0])]
    table = F.array(*[F.struct(F.lit(i).alias("start"), F.lit(mask).alias("mask"), F.lit(bit).alias("bit"))
                      for i, mask, bit in ways])
    rows = points.select("mark", F.explode(table).alias("way"))
    if raised:
        rows = rows.where(F.col("mark").bitwiseAND(F.col("way.bit")) == 0)
    value = F.col("mark").bitwiseOR(F.col("way.bit")) if raised else F.col("mark")
    return rows.select("mark", F.col("way.start").alias("start"), value.bitwiseAND(F.col("way.mask")).alias("part"))


def _within_budget(differs: Column, start: Column) -> Column:
    """Whether the chain from ``start`` keeps to its share of the differences at every length."""
    ring = _segments()

    def chain(i: int) -> Column:
        spent = [F.bit_count(differs.bitwiseAND(F.lit(_mask(sum((ring[(i + j) % SEGMENTS] for j in range(n)), [])))))
                 <= n * MAX_DIFFERENCE // SEGMENTS for n in range(3, SEGMENTS)]
        ok = F.bit_count(differs) <= MAX_DIFFERENCE
        for condition in spent:
            ok = condition & ok
        return ok

    found = chain(0)
    for i in range(1, SEGMENTS):
        found = F.when(start == i, chain(i)).otherwise(found)
    return found


def _meet(points: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` between the classes of fingerprints that have a point within ``radius`` bits in common."""
    near = points.select("class", F.col("mark").alias("point"), F.lit(-1).alias("bit"))
    for _ in range(radius):
        # Each further bit lies above the last one; BITS stands for none.
        further = F.explode(F.sequence(F.least(F.col("bit") + 1, F.lit(BITS)), F.lit(BITS)))
        near = near.select("class", "point", further.alias("bit")).withColumn(
            "point", F.when(F.col("bit") < BITS, F.col("point").bitwiseXOR(F.expr("shiftleft(1L, bit)"))).otherwise(F.col("point")))
    near = near.select("point", "class")
    mixed = near.groupBy("point").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a != b")
    return near.join(mixed.select("point", "a"), "point").where("class != a").select("a", F.col("class").alias("b")).distinct()


def _merge(label: DataFrame, links: DataFrame) -> DataFrame:
    """``mark, class`` after joining the classes that ``links`` (``a, b``) connect.

    Both tables grow with the corpus, so neither is ever broadcast.
    """
    joined = connected_components(links, "a", "b").select(F.col("node").alias("class"), "label").hint("merge")
    merged = label.join(joined, "class", "left").select("mark", F.coalesce("label", "class").alias("class"))
    return materialize(merged).hint("merge")


def linked_classes(marks: DataFrame) -> DataFrame:
    """The component of every distinct fingerprint ``mark``: ``mark, class`` (its smallest fingerprint)."""
    own, raised = _bucketed(marks, False), _bucketed(marks, True)
    crowded = materialize(own.groupBy("start", "part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWDED))
    bucket = ["start", "part"]
    few = own.join(crowded, bucket, "left_anti")
    differs = F.col("a").bitwiseXOR(F.col("b"))
    # Of two fingerprints in one bucket as they are, only one order is needed.
    pairs = few.withColumnRenamed("mark", "a").join(
        own.withColumn("same", F.lit(True)).unionByName(raised.withColumn("same", F.lit(False))).withColumnRenamed("mark", "b"), bucket)
    links = pairs.where((~F.col("same") | (F.col("a") < F.col("b"))) & _within_budget(differs, F.col("start")))
    label = _merge(marks.select("mark", F.col("mark").alias("class")), links.select("a", "b").distinct())
    if crowded.isEmpty():
        return label
    members = materialize(own.unionByName(raised).join(crowded.select(*bucket), bucket))
    for radius in range(1, MAX_DIFFERENCE // 2 + 1):
        # What a crowded bucket holds is either one component by now or meets at further points.
        now = members.join(label, "mark")
        mixed = now.groupBy(*bucket).agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x != y")
        apart = materialize(now.join(mixed.select(*bucket), bucket, "left_semi").select("mark", "class").distinct())
        if apart.isEmpty():
            break
        label = _merge(label, _meet(apart, radius))
    return label


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and component of every row: ``id, fingerprint, component_id``.

    ``component_id`` is the smallest id among all documents linked to each other
    directly or through others, the document itself included. Equal texts have
    equal fingerprints and are linked. Texts without words (null, empty, white
    space) have fingerprint 0 and are linked like any other. Every row of
    ``docs`` gives one row, repeated rows too. A row without an id takes part
    with its text, and its component is null if nothing in it has an id. Other
    columns are ignored; an empty table gives an empty result.
    """
    signed = materialize(with_fingerprint(docs, id_col, text_col))
    firsts = materialize(signed.groupBy(F.col("fingerprint").alias("mark")).agg(F.min(id_col).alias("_first")))
    label = linked_classes(firsts.select("mark"))
    smallest = label.join(firsts, "mark").groupBy("class").agg(F.min("_first").alias("component_id"))
    components = label.join(smallest, "class").select(F.col("mark").alias("fingerprint"), "component_id")
    return signed.join(components.hint("merge"), "fingerprint").select(id_col, "fingerprint", "component_id")
