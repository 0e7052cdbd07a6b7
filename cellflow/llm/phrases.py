"""Phrases whose words occur together more often than their parts would by chance.

A phrase is a run of two to five words within a piece of text between punctuation
marks or line ends. Every place in the texts where a word begins is a pointer to
the words that follow it. Sorting these pointers word by word with a three-way
quicksort puts equal beginnings side by side: the part equal to the pivot holds
all occurrences of one phrase, so its size is the phrase's count, and it is sorted
on by its next word. A part with too few occurrences is given up at once, whatever
it holds.

How it stays distributed:

* Pointers go to tasks by their leading words, so a task has all occurrences of
  its phrases. Leading words shared by too many pointers are counted by Spark and
  their pointers dealt by one more word.
* Only pointers at frequent words that begin frequent pairs are sorted. Frequent
  words and pairs are counted exactly by Spark; tasks see them as bitmaps of a
  fixed size, which may let a few others pass but never hide a frequent one.
* Equal pointers of one task travel as one row with a count.

Words travel as 64-bit hashes of their language and text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize
from .bitmaps import bitmap, passes
from .hashing import mix, word_hashes

MAX_WORDS = 5
MIN_COUNT = 100
BLOCK_BYTES = 2 << 20
# Different rows that a task adds up before it passes them on.
TALLY_ROWS = 1 << 20
# Pointers with the same leading words above which these are dealt by one more word.
MOST_TOGETHER = 500_000
# Smaller groups always stay together.
LEAST_TOGETHER = 1000
NO_LANGUAGE = "und"

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_GAP = np.zeros(256, np.uint8)
_GAP[[9, 32]] = 1
_GAP[[*b".,;:!?", *range(10, 14)]] = 2
_PIECE_END = re.compile(rb"[.,;:!?\n-\r]")
_PLACE = np.random.Generator(np.random.PCG64(31)).integers(1, 2**63, MAX_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORDS = [f"w{i}" for i in range(1, MAX_WORDS + 1)]


class Words:
    """The words of a block of texts in order: their hashes, places and pieces."""

    def __init__(self, texts: list[bytes], salts: list[int]):
        self.raw = _LOWER[np.frombuffer(b"\n".join(texts), np.uint8)]
        gap = _GAP[self.raw]
        edges = np.flatnonzero(np.diff(np.concatenate(([1], gap, [1])) == 0))
        self.starts, self.stops = edges[::2], edges[1::2]
        self.piece = np.cumsum(gap == 2, dtype=np.int32)[self.starts]
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.text = np.searchsorted(ends, self.starts, side="right")
        self.hashes = mix(word_hashes(self.raw, self.starts, self.stops) ^ np.array(salts, np.uint64)[self.text])

    def follows(self) -> np.ndarray:
        """Whether each word is followed by another one in its piece."""
        return np.append(self.piece[1:] == self.piece[:-1], False) if len(self.piece) else np.zeros(0, bool)

    def word(self, i: int) -> str:
        return self.raw[self.starts[i]: self.stops[i]].tobytes().decode()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    """The words of ``BLOCK_BYTES`` of text at a time, with the language of each text.

    A long text is cut where a piece ends, which no phrase crosses.
    """
    texts, langs, size = [], [], 0
    for batch in batches:
        for text, lang in zip(batch["_text"], batch["_lang"].to_pylist()):
            data, at = text.as_py(), 0
            while at < len(data):
                cut = _PIECE_END.search(data, at + BLOCK_BYTES - size)
                end = cut.end() if cut and len(data) - at + size > BLOCK_BYTES else len(data)
                texts.append(data[at:end])
                langs.append(lang)
                size += end - at
                at = end
                if size >= BLOCK_BYTES:
                    yield _words(texts, langs), langs
                    texts, langs, size = [], [], 0
    if texts:
        yield _words(texts, langs), langs


def _words(texts: list[bytes], langs: list[str]) -> Words:
    salt = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    return Words(texts, [salt[lang] for lang in langs])


def _added_up(blocks: Iterator[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """Adds up the last column (counts) of rows that are equal in the first (a key), over many blocks of a task."""
    held, size = [], 0
    for block in blocks:
        held.append(block)
        size += len(block[0])
        if size >= TALLY_ROWS:
            held = [_equal_rows_added(held)]
            size = len(held[0][0])
            if size >= TALLY_ROWS // 2:
                yield held[0]
                held, size = [], 0
    if held:
        yield _equal_rows_added(held)


def _equal_rows_added(blocks: list[list[np.ndarray]]) -> list[np.ndarray]:
    *columns, n = (np.concatenate(c) for c in zip(*blocks))
    _, first, group = np.unique(columns[0], return_index=True, return_inverse=True)
    return [c[first] for c in columns] + [np.bincount(group, n, len(first)).astype(np.int64)]


def _pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """One hash for each word and the next one (for the last word: a meaningless one)."""
    return mix(hashes * _PLACE[0] + np.roll(hashes, -1) * _PLACE[1])


def _frequent_words(docs: DataFrame, min_count: int) -> DataFrame:
    """Words that occur at least ``min_count`` times: ``word_id, lang, word, n``. The empty word counts all of a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, langs in _blocks(batches):
            ids, first, n = np.unique(block.hashes, return_index=True, return_counts=True)
            own = [langs[t] for t in block.text[first]]
            total = {}
            for lang, size in zip(langs, np.bincount(block.text, minlength=len(langs)).tolist()):
                total[lang] = total.get(lang, 0) + size
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(ids.view(np.int64), np.zeros(len(total), np.int64))), pa.array(own + list(total)),
                 pa.array([block.word(i) for i in first] + [""] * len(total)), pa.array(np.append(n, list(total.values())).astype(np.int64))],
                ["word_id", "lang", "word", "n"])

    counts = docs.mapInArrow(count, "word_id long, lang string, word string, n long")
    return counts.groupBy("word_id", "lang", "word").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("word") == ""))


def _frequent_pairs(docs: DataFrame, words, min_count: int) -> DataFrame:
    """Hashes of pairs of frequent words in one piece that occur at least ``min_count`` times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, n in _added_up(begun(block) for block, _ in _blocks(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])

    def begun(block: Words) -> list[np.ndarray]:
        frequent = passes(words.value, block.hashes)
        both = block.follows() & frequent & np.roll(frequent, -1)
        return list(np.unique(_pair_hashes(block.hashes)[both], return_counts=True))

    counts = docs.mapInArrow(count, "pair long, n long")
    return counts.groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _pointers(docs: DataFrame, pairs) -> DataFrame:
    """The words from every place where a frequent pair begins: ``w1`` to ``w5`` and how often, ``n``.

    A pointer ends, with zeros, where its piece does or where two words are no frequent pair.
    """
    def point(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, *ahead, n in _added_up(begun(block) for block, _ in _blocks(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(w.view(np.int64)) for w in ahead] + [pa.array(n)], [*_WORDS, "n"])

    def begun(block: Words) -> list[np.ndarray]:
        begins = block.follows() & passes(pairs.value, _pair_hashes(block.hashes))
        at = np.flatnonzero(begins)
        padded = np.concatenate((block.hashes, np.zeros(MAX_WORDS, np.uint64)))
        begins = np.concatenate((begins, np.zeros(MAX_WORDS, bool)))
        ahead, going = [padded[at]], np.ones(len(at), bool)
        for i in range(1, MAX_WORDS):
            going = going & begins[at + i - 1]
            ahead.append(np.where(going, padded[at + i], np.uint64(0)))
        keys, first, n = np.unique(sum(w * p for w, p in zip(ahead, _PLACE)), return_index=True, return_counts=True)
        return [keys, *(w[first] for w in ahead), n]

    return docs.mapInArrow(point, ", ".join(f"{w} long" for w in _WORDS) + ", n long")


def count_beginnings(words: np.ndarray, n: np.ndarray, min_count: int) -> list[tuple[int, int, int]]:
    """Multikey quicksort of pointers: the beginnings of two or more words that occur often enough.

    ``words`` has one row per pointer and a column per word (0 after the end),
    ``n`` says how often each pointer occurs. Returns, for every such beginning,
    the row of one of its pointers, its number of words and its count.
    """
    found, parts = [], [(np.arange(len(n)), 0)]
    while parts:
        pointers, depth = parts.pop()
        if n[pointers].sum() < min_count:
            continue
        word = words[pointers, depth]
        pivot = np.sort(word[:: len(word) // 64 + 1])[len(word[:: len(word) // 64 + 1]) // 2]
        equal = pointers[word == pivot]
        if len(equal) < len(pointers):
            parts += [(pointers[word < pivot], depth), (pointers[word > pivot], depth)]
        total = int(n[equal].sum())
        if pivot and total >= min_count:
            if depth:
                found.append((int(equal[0]), depth + 1, total))
            if depth + 1 < words.shape[1]:
                parts.append((equal, depth + 1))
    return found


def _sorted_counts(pointers: DataFrame, tasks: int, min_count: int) -> DataFrame:
    """Phrases and counts from pointers dealt by their first ``depth`` words; shorter phrases are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [np.stack([batch[c].to_numpy() for c in [*_WORDS, "n", "depth"]], axis=1) for batch in batches if len(batch)]
        if not columns:
            return
        rows = np.concatenate(columns)
        found = [(rows[i, :size].tolist(), total) for i, size, total in count_beginnings(rows[:, :MAX_WORDS], rows[:, MAX_WORDS], min_count)
                 if size >= rows[i, -1]]
        yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.list_(pa.int64())), pa.array([f[1] for f in found], pa.int64())],
                                         ["words", "f"])

    key = F.xxhash64("depth", *[F.when(F.col("depth") > i, F.col(w)) for i, w in enumerate(_WORDS)])
    dealt = pointers.select(*_WORDS, "n", F.col("depth").cast("long").alias("depth")).repartition(tasks, key)
    return dealt.mapInArrow(count, "words array<long>, f long")


def _phrase_counts(pointers: DataFrame, min_count: int) -> DataFrame:
    """All phrases of two or more words that occur at least ``min_count`` times: ``words, f``."""
    spark = pointers.sparkSession
    rows = pointers.count()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // (2 * MOST_TOGETHER)))
    most = min(MOST_TOGETHER, max(LEAST_TOGETHER, rows // (4 * tasks)))
    pointers, counted = pointers.withColumn("depth", F.lit(2)), []
    for size in range(2, MAX_WORDS):
        lead = _WORDS[:size]
        groups = pointers.where(F.col("depth") == size).groupBy(*lead).agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("f"))
        crowded = materialize(groups.where(F.col("rows") > most))
        if crowded.isEmpty():
            break
        counted.append(crowded.where(F.col("f") >= min_count).select(F.array(*lead).alias("words"), "f"))
        more = crowded.select(*lead, F.lit(1).alias("more"))
        deeper = F.col("depth") + F.coalesce("more", F.lit(0))
        pointers = pointers.join(more, lead, "left").withColumn("depth", deeper).where(
            F.col("more").isNull() | (F.col(_WORDS[size]) != 0)).drop("more")
    else:
        # What shares even its last word but one with too many travels as one row for each last word.
        deep = pointers.where(F.col("depth") == MAX_WORDS).groupBy(*_WORDS, "depth").agg(F.sum("n").alias("n"))
        pointers = pointers.where(F.col("depth") < MAX_WORDS).unionByName(deep)
    out = _sorted_counts(pointers, tasks, min_count)
    for more in counted:
        out = out.unionByName(more)
    return out


def _whole(col: str) -> Column:
    return F.col(col).cast("decimal(19,0)")


def _first_per_language(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of every language, ranked in many parts before one."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    some = phrases.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 top: int = 2000, covered_percent: int = 100) -> DataFrame:
    """The strongest phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A to Z) and split into pieces at ``. , ; : ! ?`` and
    line ends, and pieces into words at spaces and tabs. Of a language's ``n``
    words, ``a`` begin the phrase. Every way to cut the phrase in two gives the
    counts ``l`` and ``r`` of its parts and the score ``floor(1000 * a * n / (l * r))``;
    the lowest counts, the earliest cut at a tie. Phrases with fewer than
    ``min_count`` occurrences are left out, and so are those found inside a longer
    phrase in at least ``covered_percent`` percent of their occurrences.

    Ranks go by score, then ``a``, both from high to low, then by phrase.
    A null text is empty and a null language is ``und``. A repeated row counts
    again. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("_text"),
                        F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("_lang"))
    known = materialize(_frequent_words(texts, min_count))
    words, totals = known.where("word != ''"), known.where("word = ''").select("lang", F.col("n").alias("n"))
    word_filter = spark.sparkContext.broadcast(bitmap(words, "word_id"))
    pair_filter = spark.sparkContext.broadcast(bitmap(_frequent_pairs(texts, word_filter, min_count), "pair"))
    phrases = materialize(_phrase_counts(materialize(_pointers(texts, pair_filter)), min_count))

    size = F.size("words")
    counts = phrases.unionByName(words.select(F.array("word_id").alias("words"), F.col("n").alias("f")))
    inner = phrases.where(size > 2).select(F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1)))
                                           .alias("words"), F.col("f").alias("longer"))
    covered = inner.groupBy("words").agg(F.max("longer").alias("longer"))
    own = phrases.join(covered, "words", "left").where(
        F.col("longer").isNull() | (100 * _whole("longer") < covered_percent * _whole("f"))).select("words", F.col("f").alias("a"))

    cuts = own.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    parts = cuts.select("*", F.slice("words", F.lit(1), F.col("cut")).alias("left"),
                        F.slice("words", F.col("cut") + 1, size - F.col("cut")).alias("right"))
    parts = (parts.join(counts.select(F.col("words").alias("left"), F.col("f").alias("l")), "left")
             .join(counts.select(F.col("words").alias("right"), F.col("f").alias("r")), "right"))
    language = words.select(F.col("word_id").alias("head"), "lang").join(totals, "lang")
    scored = parts.withColumn("head", F.col("words")[0]).join(language, "head").withColumn(
        "score", F.expr("(1000 * cast(a AS decimal(19,0)) * cast(n AS decimal(19,0))) div (cast(l AS decimal(19,0)) * cast(r AS decimal(19,0)))"))
    lowest = scored.groupBy("words", "lang", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))

    spelled = (lowest.select("*", F.posexplode("words").alias("at", "word_id")).join(words.select("word_id", "word"), "word_id")
               .groupBy("words", "lang", "a", "n", "low").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("text")))
    ready = spelled.select("lang", F.array_join("text.word", " ").alias("phrase"), "a", "low.l", "low.r", "n", "low.score")
    return _first_per_language(ready, top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
