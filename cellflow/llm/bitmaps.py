"""Sets of 64-bit values as bitmaps of a fixed size, small enough to send to every task.

A bitmap may let a few other values pass but never hides one that is in the set.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 26


def bitmap(rows: DataFrame, col: str) -> np.ndarray:
    """A bitmap with a bit set for every value of ``col``."""
    cell = F.pmod(F.col(col), F.lit(FILTER_BITS))
    parts = rows.groupBy((cell / 32768).cast("int").alias("part")).agg(F.bitmap_construct_agg(cell % 32768).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts:
        bits[row["part"] * 4096: (row["part"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``values`` may be in the set; all that are in it pass."""
    cell = values % np.uint64(FILTER_BITS)
    return (bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
