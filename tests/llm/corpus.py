"""Small documents made up for the tests, with the oddities that real tables have."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# ``_id``, ``line``, ``size`` and ``band`` are further columns whose names operators might use themselves.
SCHEMA = "doc_id long, text string, source string, _id string, line int, size int, band string"
SYLLABLES = "ta ri mo len sku var epi ondo fra tis gel".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text) or (doc_id, text, source)."""
    full = [(*r, *(["a"] if len(r) == 2 else []), "x", 1, 2, "y") for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_rows() -> list[tuple]:
    """Null and empty texts, white space, one word, a null id and source, a repeated row and a long text."""
    rng = random.Random(4)
    text = sentence(rng, 40)
    return [(1, text), (2, None), (3, ""), (4, " \n\t"), (5, "word"), (None, sentence(rng, 12)), (7, text, None),
            (7, text, None), (8, "é" * 5 + "\n" + text + "\n" + text), (9, sentence(rng, 30_000), "b"), (-3, text + " end", "b")]
