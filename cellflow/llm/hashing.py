"""Vectorised hashing of words and word shingles for Arrow batches of texts.

Words are the longest runs of bytes other than ASCII white space. Their 64-bit
hashes do not depend on where a text sits in a batch, on the Python process or
on the machine, so tasks on different executors agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
# Bytes of text hashed together: the work arrays take about 24 times as much.
BLOCK_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240304))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(step: np.uint64, n: int) -> np.ndarray:
    """``step`` to the powers 0 to ``n - 1``, modulo 2**64."""
    out = np.full(n, step, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (nulls are empty) and the n + 1 offsets of the texts in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]: ends[-1]], ends - ends[0]


def word_bounds(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; no word crosses from one text into the next."""
    inside = ~_IS_SPACE[raw]
    breaks = np.zeros(len(raw) + 1, dtype=bool)
    breaks[ends] = True
    before = np.concatenate(([False], inside[:-1])) if len(raw) else inside
    after = np.concatenate((inside[1:], [False])) if len(raw) else inside
    starts = np.flatnonzero(inside & (~before | breaks[:-1]))
    stops = np.flatnonzero(inside & (~after | breaks[1:])) + 1
    return starts, stops


def word_hashes(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """One hash per word, worked out in blocks of whole words of about ``BLOCK_BYTES``."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    up = down = np.zeros(0, np.uint64)
    while i < len(starts):
        lo = starts[i]
        j = max(i + 1, int(np.searchsorted(stops, lo + BLOCK_BYTES, side="right")))
        hi = stops[j - 1]
        if len(up) < hi - lo:
            up, down = powers(_STEP, hi - lo), powers(_STEP_INVERSE, hi - lo)
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(_BYTE[raw[lo:hi]] * up[: hi - lo], out=sums[1:])
        a, b = starts[i:j] - lo, stops[i:j] - lo
        out[i:j] = mix((sums[b] - sums[a]) * down[a])
        i = j
    return out


def shingles(words: np.ndarray, bounds: np.ndarray, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words in each text, and the n + 1 offsets of the texts in them.

    Text i holds ``words[bounds[i]:bounds[i + 1]]``. A text of fewer than ``k``
    words has one shingle made of all its words; a text without words has none.
    """
    counts = np.diff(bounds)
    padded = np.concatenate((words, np.zeros(k - 1, np.uint64)))
    run = words * _PLACE[0]
    for j in range(1, k):
        run += padded[j: j + len(words)] * _PLACE[j]
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        own = words[bounds[i]: bounds[i + 1]]
        run[bounds[i]] = (own * _PLACE[: len(own)]).sum(dtype=np.uint64)
    kept = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(kept)))
    at = np.arange(offsets[-1]) + np.repeat(bounds[:-1] - offsets[:-1], kept)
    return mix(run[at]), offsets


def slices(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text each; a longer text stands alone."""
    _, ends = text_bytes(texts)
    i = 0
    while i < len(ends) - 1:
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + size, side="right")) - 1)
        yield i, j
        i = j


def text_shingles(texts: pa.Array, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a column of texts, with repeats, and their offsets by text."""
    raw, ends = text_bytes(texts)
    starts, stops = word_bounds(raw, ends)
    return shingles(word_hashes(raw, starts, stops), np.searchsorted(starts, ends), k)
