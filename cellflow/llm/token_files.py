"""Token ids of a corpus in compressed binary chunks, in the order of the document ids.

Ids are cut into blocks of fixed size. Each block is transposed, so that the
first bytes of all its ids stand together, then the second bytes and so on, and
every such plane is compressed by itself: the upper planes are nearly constant
and all but vanish. Chunks of whole documents are rows of a Parquet dataset,
written and committed by Spark on any storage it can reach. The other columns
of a row are the chunk's index: its place, documents and their lengths.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ordering import in_order

PLANES = 4
BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
# A Python process remembers the ids of about twice as many words, of up to 300 bytes each.
KNOWN_WORDS = 700_000
# New words given to the tokenizer together; it takes longer per word for long texts.
WORDS_AT_ONCE = 32

_SCHEMA = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                     ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                     ("planes", pa.list_(pa.binary()))])
_COLUMNS = ("shard int, chunk int, first bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
            "planes array<binary>")


def pack(ids: np.ndarray) -> list[bytes]:
    """Compress 32-bit ids: ``PLANES`` byte planes for each block of ``BLOCK_IDS``."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    out = []
    for i in range(0, len(ids), BLOCK_IDS):
        block = np.ascontiguousarray(ids[i: i + BLOCK_IDS], "<u4").view(np.uint8).reshape(-1, PLANES)
        out.extend(squeeze(plane.tobytes()) for plane in block.T)
    return out


def unpack(planes: list[bytes]) -> np.ndarray:
    """The ids that ``pack`` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(expand(p), np.uint8) for p in planes[i: i + PLANES]], axis=1).tobytes()
              for i in range(0, len(planes), PLANES)]
    return np.frombuffer(b"".join(blocks), "<u4")


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, and remembers the ids of words.

    Such a tokenizer never joins characters across ASCII white space, so the ids
    of a text are those of its words in turn. New words are encoded together.
    Once ``known_words`` are known they become the older words, and those older
    still are forgotten unless they came meanwhile. So frequent words stay,
    however many rare ones there are.
    """

    # White space that str.split() takes for a separator, beyond the six ASCII characters.
    _odd_space = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

    def __init__(self, tokenizer: str, known_words: int = KNOWN_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known_words = known_words
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.known) > self.known_words:
            self.known, self.older = {}, self.known
        words = [re.split("[ \t\n\x0b\x0c\r]+", t) if self._odd_space.search(t) else t.split() for t in texts]
        new = set(itertools.chain.from_iterable(words)).difference(self.known)
        again = {word: self.older[word] for word in new if word in self.older}
        self.known.update(again)
        self._learn(new.difference(again))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def _learn(self, words: Iterable[str]) -> None:
        words = list(words)
        for i in range(0, len(words), WORDS_AT_ONCE):
            part = words[i: i + WORDS_AT_ONCE]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            starts = np.cumsum([0] + [len(w) + 1 for w in part])
            ids = np.array(found.ids, "<u4").tobytes()
            cuts = (4 * np.searchsorted([o[0] for o in found.offsets], starts)).tolist()
            for word, a, b in zip(part, cuts, cuts[1:]):
                self.known[word] = ids[a:b]


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer: str, known_words: int) -> WordEncoder:
    """One encoder per Python process, so that later tasks find its words."""
    return WordEncoder(tokenizer, known_words)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", known_words: int = KNOWN_WORDS) -> None:
    """Encode every text, append ``end_id`` and write the chunks to ``path``.

    ``tokenizer`` is the JSON text of a tokenizer that drops white space. Null
    texts are empty and hold only the end id. Rows without an id come first;
    rows of one id follow each other, ordered by their ids. An empty table gives
    an empty dataset. Other columns are ignored. Texts are encoded where they are
    read, so that only ids, in two bytes each where they fit, are sent on.

    Python processes keep up to about twice ``known_words`` words for later tasks.
    Fewer take less memory and more time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value, known_words)
        for batch in batches:
            for i in range(0, len(batch), 256):
                some = batch.slice(i, 256)
                coded = [np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
                         for ids in encoder.encode([t or "" for t in some[text_col].to_pylist()])]
                wide = [bool(ids.max() >= 1 << 16) for ids in coded]
                packed = [ids.astype("<u4" if w else "<u2").tobytes() for ids, w in zip(coded, wide)]
                yield pa.RecordBatch.from_arrays([some[id_col], some["_key"], some["_range"], pa.array(wide), pa.array(packed, pa.binary())],
                                                 [id_col, "_key", "_range", "wide", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task's chunks are one shard, named by its first range; later shards hold higher ids.
        shard, chunk, first = None, 0, 0
        keys: list[int | None] = []
        parts: list[bytes] = []

        def flush() -> pa.RecordBatch:
            nonlocal chunk, first
            ids = np.frombuffer(b"".join(parts), "<u4")
            row = {"shard": shard, "chunk": chunk, "first": first, "n_ids": len(ids), "doc_ids": list(keys),
                   "lengths": [len(p) // 4 for p in parts], "planes": pack(ids)}
            chunk, first = chunk + 1, first + len(ids)
            keys.clear()
            parts.clear()
            return pa.RecordBatch.from_pylist([row], _SCHEMA)

        size = 0
        for batch in batches:
            shard = batch["_range"][0].as_py() if shard is None and len(batch) else shard
            for key, wide, packed in zip(*(batch[c].to_pylist() for c in (id_col, "wide", "ids"))):
                keys.append(key)
                parts.append(packed if wide else np.frombuffer(packed, "<u2").astype("<u4").tobytes())
                size += len(parts[-1]) // 4
                if size >= CHUNK_IDS:
                    yield flush()
                    size = 0
        if keys:
            yield flush()

    key = dict(docs.dtypes)[id_col]
    coded = in_order(docs, id_col, [id_col, text_col], before_shuffle=lambda rows: rows.mapInArrow(
        encode, f"{id_col} {key}, _key long, _range int, wide boolean, ids binary"))
    coded.mapInArrow(write, _COLUMNS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``id, start, ids`` per document: the number of ids before it and its own, as little-endian 32-bit integers."""
    chunks = spark.read.schema(_COLUMNS).parquet(path)
    sizes = sorted(tuple(r) for r in chunks.groupBy("shard").agg(F.sum("n_ids")).collect())
    before = dict(zip([s for s, _ in sizes], itertools.accumulate([n for _, n in sizes], initial=0)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["planes"])
                ends = np.cumsum([0, *row["lengths"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + before[row["shard"]] + row["first"]),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                    [id_col, "start", "ids"])

    return chunks.mapInArrow(decode, f"{id_col} bigint, start bigint, ids binary")
