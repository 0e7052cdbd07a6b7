"""Document fingerprints that estimate how much of one text is found in another.

A text's sketch holds the hashes of its eight-character shingles that lie below
a fixed fraction of the hash range. Any two sketches can be compared or merged,
however unequal the texts, because both kept the same part of the range. Texts
with few different shingles, short or repetitive ones, keep a larger part, noted
in the sketch; a comparison uses the smaller of the two parts.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .hashing import mix, powers
from .ordering import in_order

SHINGLE_CHARS = 8
# (halvings of the hash range, most hashes kept there): with more, the next part
# applies. Every text keeps at least the hashes in the lowest 1/16 of the range.
PARTS = ((0, 64), (2, 256), (4, None))
BLOCK_CHARS = 1 << 20

_PLACES = mix(powers(np.uint64(0x9E3779B97F4A7C15), SHINGLE_CHARS)) | np.uint64(1)


class Sketch:
    """Sorted distinct 32-bit hashes below ``2**32 >> halvings``."""

    def __init__(self, values: np.ndarray, halvings: int):
        self.values, self.halvings = values, halvings

    @classmethod
    def of(cls, text: str) -> Sketch:
        n = max(len(text) - SHINGLE_CHARS + 1, 1 if text else 0)
        sketch, part = cls(np.zeros(0, np.uint32), PARTS[0][0]), 0
        for i in range(0, n, BLOCK_CHARS):
            block = text[i: i + BLOCK_CHARS + SHINGLE_CHARS - 1]
            points = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
            if len(points) < SHINGLE_CHARS:
                points = np.append(points, np.zeros(SHINGLE_CHARS - len(points), np.uint64))
            m = len(points) - SHINGLE_CHARS + 1
            run = points[:m] * _PLACES[0]
            for j in range(1, SHINGLE_CHARS):
                run += points[j: j + m] * _PLACES[j]
            values = mix(run) >> np.uint64(32)
            found = values[values < (1 << 32) >> sketch.halvings].astype(np.uint32)
            sketch.values = np.union1d(sketch.values, found)
            # A smaller part must still hold a hash, so only a text without characters has an empty sketch.
            while PARTS[part][1] and len(sketch.values) > PARTS[part][1] and len(sketch.down_to(PARTS[part + 1][0])):
                part += 1
                sketch = cls(sketch.down_to(PARTS[part][0]), PARTS[part][0])
        return sketch

    @classmethod
    def parse(cls, fingerprint: str) -> Sketch:
        halvings, _, data = fingerprint.partition(":")
        return cls(np.frombuffer(base64.b64decode(data), "<u4"), int(halvings))

    def __str__(self) -> str:
        return f"{self.halvings}:{base64.b64encode(self.values.astype('<u4').tobytes()).decode()}"

    def down_to(self, halvings: int) -> np.ndarray:
        return self.values[: np.searchsorted(self.values, (1 << 32) >> halvings)]

    def merge(self, other: Sketch) -> Sketch:
        """The sketch of both texts' shingles together."""
        halvings = max(self.halvings, other.halvings)
        return Sketch(np.union1d(self.down_to(halvings), other.down_to(halvings)), halvings)

    def compare(self, other: Sketch) -> tuple[float, float]:
        """Estimated likeness (shared over all shingles) and the share of this text found in the other.

        Equal sketches are wholly alike, also those of two empty texts. Where the common
        part of the range holds no hash of a text, nothing shared is known: 0.
        """
        if self.halvings == other.halvings and np.array_equal(self.values, other.values):
            return 1.0, 1.0
        halvings = max(self.halvings, other.halvings)
        a, b = self.down_to(halvings), other.down_to(halvings)
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return shared / max(1, len(a) + len(b) - shared), shared / max(1, len(a))


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare them.

    The edited version replaces the last half of the characters (rounded down)
    by as many from the start of the next document by id, or by all of it if it
    is shorter; the last document is followed by the first. Per document:
    ``id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, found_in_edited, found_in_next``.

    A null text is empty. Rows without an id count as the lowest ids and keep
    their null id; rows that repeat an id follow each other, ordered by text.
    Other columns are ignored.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        out = []
        for batch in batches:
            for key, text, tail in zip(batch[id_col].to_pylist(), batch[text_col].to_pylist(), batch["_tail"].to_pylist()):
                text = text or ""
                following = (key, text, Sketch.of(text), tail)
                if held is not None and not held[3]:
                    out.append(_row(*held[:3], *following[1:3]))
                held = following
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []

    schema = pa.schema([
        (id_col, pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
        ("found_in_edited", pa.float64()), ("found_in_next", pa.float64())])

    def _row(key, text, sketch, next_text, next_sketch) -> dict:
        half = len(text) // 2
        edited = text[: len(text) - half] + next_text[:half]
        edited_sketch = Sketch.of(edited)
        near_edited, in_edited = sketch.compare(edited_sketch)
        near_next, in_next = sketch.compare(next_sketch)
        return {id_col: key, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                "fingerprint": str(sketch), "edited_fingerprint": str(edited_sketch), "near_edited": near_edited,
                "near_next": near_next, "found_in_edited": in_edited, "found_in_next": in_next}

    return in_order(docs, id_col, [id_col, text_col], with_next=True).mapInArrow(
        measure, f"{id_col} long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double, found_in_edited double, found_in_next double")
