import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellflow.llm import hard_negatives
from cellflow.llm.hard_negatives import LengthBucket, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, id string, task int, score string"


def plain(rows, scale=256, positives=5, negatives=5, percent=80):
    """Every anchor against every row, one product after the other."""
    usable = {}
    for key, label, vector in rows:
        if None not in (key, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable[key] = (label, [math.floor(scale * x) for x in vector])
    out = []
    for a in (k for k in usable if k % 10 == 0):
        label, anchor = usable[a]
        ranked = sorted((-sum(x * y for x, y in zip(anchor, vector)), k) for k, (_, vector) in usable.items())
        same = [(k, -s) for s, k in ranked if usable[k][0] == label and k != a][:positives]
        for positive, score in same:
            fits = [(k, -s) for s, k in ranked if usable[k][0] != label and percent * score <= -100 * s <= 100 * score]
            out += [(a, positive, i + 1, k, score, s) for i, (k, s) in enumerate(fits[:negatives])]
    return sorted(out)


def mined(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)
    return sorted(tuple(r) for r in mine_hard_negatives(docs, F.col("vec_id") % 10 == 0, **options).collect())


@pytest.mark.parametrize("bucket_rows", [7, 4096])
def test_equals_plain_search(spark, monkeypatch, bucket_rows):
    """Vectors of all lengths in clusters, many ties, copies of one vector, and unusable rows."""
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(300):
        size = rng.choice([0.1, 1, 1, 20])
        rows.append((i, rng.randrange(3), [size * (x + rng.gauss(0, 0.3)) for x in rng.choice(centres)]))
    rows += [(i, i % 2, [0.5] * 6) for i in range(300, 360)] + [(i, i % 2, [0.0] * 6) for i in range(360, 375)]
    rows += [(400, None, [1.0] * 6), (410, 1, None), (420, 1, [1.0, None]), (430, 1, [math.nan] * 6), (440, 1, [math.inf] * 6),
             (None, 1, [1.0] * 6), (450, 1, []), (460, 2, [3.0, 1.0]), (470, 9, [1.0] * 6)]
    assert mined(spark, rows) == plain(rows)
    assert mined(spark, rows + rows[:20], positives=2, negatives=9, percent=50) == plain(rows, 256, 2, 9, 50)


def test_large_numbers_stay_exact(spark):
    rng = random.Random(2)
    rows = [(i, i % 2, [rng.uniform(-4e6, 4e6) for _ in range(3)]) for i in range(60)]
    assert mined(spark, rows) == plain(rows)


def test_candidates_hold_all_that_reach_the_bound_and_few_others():
    rng = np.random.default_rng(3)
    rows = np.floor(256 * rng.normal(size=(2000, 8)))
    rows[:50] = rows[0] + np.floor(20 * rng.normal(size=(50, 8)))
    bucket = LengthBucket(np.arange(2000), np.zeros(2000, np.int64), rows)
    scores = rows @ rows[0]
    bound = np.sort(scores)[-20]
    found = set(np.arange(2000)[bucket.candidates(rows[0], bound)].tolist())
    assert set(np.flatnonzero(scores >= bound).tolist()) <= found
    assert len(found) < 1000
    assert len(np.arange(2000)[bucket.candidates(rows[0], 1e12)]) == 0


def test_empty_table(spark):
    assert mined(spark, []) == []
