"""Find benchmark items inside documents, with up to a tenth of their characters changed.

An item with an error budget of k edits is cut into k + 1 pieces. Whatever the
k edits are, they leave one piece untouched, so every occurrence contains an
exact piece. One pass of a text through an automaton of all pieces finds the
places worth a look, and Myers' bit-parallel edit distance decides there. It
first looks at two neighbouring pieces, then at four and so on: the same
argument gives each group of n pieces a budget of n - 1 edits, and most chance
hits end at the first group.

Texts are compared in lower case with every run of white space as one space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_RATE = 0.1
# Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def piece_bounds(size: int, budget: int) -> list[int]:
    """Where a pattern is cut into ``budget + 1`` pieces of nearly equal length."""
    return [size * i // (budget + 1) for i in range(budget + 2)]


def groups(piece: int, n: int) -> list[tuple[int, int]]:
    """The ranges of pieces to check for a hit of one piece of ``n``: halves of halves, from small to all."""
    low, high, out = 0, n, [(0, n)]
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if piece < middle else (middle, high)
        out.append((low, high))
    return out[-2::-1] or out


def char_masks(pattern: str) -> dict[str, int]:
    """For each character, the bits of the places where the pattern has it."""
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        masks[char] |= 1 << i
    return dict(masks)


def best_distance(masks: dict[str, int], size: int, text: str) -> int:
    """Fewest edits between a pattern of ``size`` characters and any part of the text.

    Myers' algorithm: the differences down one column of the distance table are
    the bits of two integers, updated by a few operations per character.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, distance = full, 0, size
    best = size
    for char in text:
        match = masks.get(char, 0)
        diagonal = (((match & plus) + plus) ^ plus) | match | minus
        rise = minus | (full & ~(diagonal | plus))
        fall = plus & diagonal
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
            if distance < best:
                best = distance
        rise, fall = (rise << 1) & full, (fall << 1) & full
        plus = fall | (full & ~(diagonal | rise))
        minus = rise & diagonal
    return best


class Matcher:
    """Searches texts for a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE):
        self.items = [(key, text, piece_bounds(len(text), int(len(text) * error_rate))) for key, text in items]
        self.masks: dict[tuple[int, int, int], dict[str, int]] = {}
        found = defaultdict(list)
        for i, (_, text, cuts) in enumerate(self.items):
            for j, (a, b) in enumerate(zip(cuts, cuts[1:])):
                found[text[a:b]].append((i, j))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def search(self, text: str) -> dict[int, int]:
        """Fewest edits per item found in the normalised text within its budget."""
        out: dict[int, int] = {}
        for end, places in self.automaton.iter(text):
            for item, piece in places:
                key, _, cuts = self.items[item]
                if out.get(key) != 0:
                    edits = self._verify(text, item, piece, end + 1 - cuts[piece + 1])
                    if edits is not None:
                        out[key] = min(edits, out.get(key, edits))
        return out

    def _verify(self, text: str, item: int, piece: int, begin: int) -> int | None:
        """Edits of the item's occurrence around an exact piece, or None if over the budget.

        ``begin`` is where the item would start if nothing before the piece had changed.
        """
        _, pattern, cuts = self.items[item]
        edits = None
        for low, high in groups(piece, len(cuts) - 1):
            budget, a, b = high - low - 1, cuts[low], cuts[high]
            masks = self.masks.get((item, low, high))
            if masks is None:
                masks = self.masks[item, low, high] = char_masks(pattern[a:b])
            edits = best_distance(masks, b - a, text[max(0, begin + a - budget): max(0, begin + b + budget)])
            if edits > budget:
                return None
        return edits


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The items with any text, in blocks of bounded size."""
    block, size = [], 0
    for key, text in benchmark.select(id_col, text_col).toLocalIterator():
        text = normalise(text)
        if text and key is not None:
            block.append((key, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _over_texts(docs: DataFrame, items: list, error_rate: float, schema: str,
                emit: Callable[[pa.RecordBatch, list[dict[int, int]]], pa.RecordBatch], text_col: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(shared.value, error_rate)
        for batch in batches:
            yield emit(batch, [matcher.search(normalise(t.as_py())) for t in batch[text_col]])

    return docs.mapInArrow(run, schema)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text",
                         error_rate: float = ERROR_RATE) -> DataFrame:
    """``id, item_id, edits``: every document and benchmark item in it, with the fewest edits.

    Documents that hold no item have no row. Null texts are empty and hold
    nothing; items without text or id are ignored. Repeated document rows give
    repeated results; several items under one id count as one item.
    """
    key_type, item_type = dict(docs.dtypes)[id_col], "bigint"

    def rows(batch: pa.RecordBatch, found: list[dict[int, int]]) -> pa.RecordBatch:
        hits = [(i, item, edits) for i, one in enumerate(found) for item, edits in sorted(one.items())]
        return pa.RecordBatch.from_arrays(
            [batch[id_col].take(pa.array([h[0] for h in hits], pa.int64())), pa.array([h[1] for h in hits], pa.int64()),
             pa.array([h[2] for h in hits], pa.int64())], [id_col, item_col, "edits"])

    schema = f"{id_col} {key_type}, {item_col} {item_type}, edits bigint"
    parts = [_over_texts(docs.select(id_col, text_col), items, error_rate, schema, rows, text_col)
             for items in _blocks(benchmark, item_col, item_text_col)]
    if not parts:
        return docs.sparkSession.createDataFrame([], schema)
    found = reduce(DataFrame.unionByName, parts)
    return found if len(parts) == 1 else found.groupBy(id_col, item_col).agg(F.min("edits").alias("edits"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    def clean(batch: pa.RecordBatch, found: list[dict[int, int]]) -> pa.RecordBatch:
        return batch.filter(pa.array([not one for one in found], pa.bool_()))

    for items in _blocks(benchmark, item_col, item_text_col):
        docs = _over_texts(docs, items, error_rate, docs.schema, clean, text_col)
    return docs
