"""Stays within a radius against a plain scan of each subscriber's records."""

import datetime as dt
import math
import random

import pytest

from cellflow.operators import sequence as seq
from cellflow.operators.radius import distance_m, radius_stays
from tests.fixtures import T0


def plain_scan(rows, radius_m, min_duration_s):
    groups = {}
    for i, who, ts, cell, lon, lat in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        own = groups.setdefault(who, [])
        if not own or distance_m(own[-1][0][2], (lon, lat)) > radius_m:
            own.append([])
        own[-1].append((ts, cell, (lon, lat)))
    out = []
    for who, own in groups.items():
        stays = [g for g in own if (g[-1][0] - g[0][0]).total_seconds() >= min_duration_s]
        for k, g in enumerate(stays, 1):
            out.append((who, k, g[0][0], g[-1][0], len(g), len({c for _, c, _ in g}),
                        sum(p[0] for *_, p in g) / len(g), sum(p[1] for *_, p in g) / len(g)))
    return sorted(out)


@pytest.mark.parametrize("split_rows", [2, 500_000])
def test_equals_plain_scan(spark, split_rows):
    """People drifting between nearby cells, so that where a group begins depends on all before it."""
    rng = random.Random(1)
    places = [(116 + 0.002 * rng.random() * k, 40 + 0.002 * rng.random() * k) for k in range(12)]
    rows, i = [], 0
    for who in range(5):
        ts, at = T0, 0
        for _ in range(250):
            at = min(11, max(0, at + rng.choice([-2, -1, 0, 0, 1, 2]))) if rng.random() < 0.7 else rng.randrange(12)
            ts += dt.timedelta(seconds=rng.choice([0, 60, 300, 900, 4000]))
            rows.append((i := i + 1, who, ts, at, *places[at]))
    clean = spark.createDataFrame(rows, "record_id long, subscriber_id long, ts timestamp_ntz, cell_id long, lon double, lat double")
    got = sorted(map(tuple, radius_stays(seq.assign_buckets(clean, split_rows=split_rows), 200.0).collect()))
    want = plain_scan(rows, 200.0, 900)
    assert len(got) > 30 and [r[:6] for r in got] == [r[:6] for r in want]
    assert all(math.isclose(a, b, rel_tol=1e-12) for x, y in zip(got, want) for a, b in zip(x[6:], y[6:]))
