"""Peaks of presence, shared visitors and the protected trip matrix, each against a plain count."""

import datetime as dt
import random
import tempfile
from collections import defaultdict

from cellflow.operators.presence import peak_occupancy
from cellflow.operators.privacy import bounded_od_matrix
from cellflow.plans import jobs
from tests.fixtures import T0


def test_peaks_equal_a_count_at_every_moment(spark):
    """Visits that touch, last one moment, cross midnight, or follow each other at once by the same person."""
    rng = random.Random(1)
    rows = []
    for who in range(30):
        at = rng.randrange(0, 2 * 1440, 10)
        for _ in range(20):
            length = rng.choice([0, 0, 10, 30, 120, 1600])
            rows.append((who, rng.randrange(3), T0 + dt.timedelta(minutes=at), T0 + dt.timedelta(minutes=at + length)))
            at += length + rng.choice([0, 0, 10, 200])
    visits = spark.createDataFrame(rows, "subscriber_id long, cell_id long, start_ts timestamp_ntz, end_ts timestamp_ntz")
    there = defaultdict(set)
    for who, cell, start, end in rows:
        while start <= end:
            there[cell, start].add(who)
            start += dt.timedelta(minutes=10)
    best = {}
    for (cell, ts), people in there.items():
        key = (ts.date(), cell)
        best[key] = max(best.get(key, (0, ts)), (len(people), ts), key=lambda x: (x[0], -x[1].timestamp()))
    assert sorted(map(tuple, peak_occupancy(visits).collect())) == sorted((*k, *v) for k, v in best.items())


def test_shared_visitors_are_close(spark):
    rng = random.Random(2)
    groups = {1: range(0, 6000), 2: range(3000, 20000), 3: range(30000, 30010), 4: range(5, 8)}
    rows = [(who, zone, T0 + dt.timedelta(hours=rng.randrange(336))) for zone, people in groups.items() for who in people for _ in range(2)]
    clean = spark.createDataFrame(rows + [(1, None, T0)], "subscriber_id long, zone_id long, ts timestamp_ntz")
    seen = defaultdict(set)
    for who, zone, ts in rows:
        seen[(ts - dt.timedelta(days=ts.weekday())).date(), zone].add(who)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.shared_visitors_by_week(spark, clean, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()}
    assert set(got) == {(week, a, b) for week, a in seen for w, b in seen if w == week and a < b}
    for (week, a, b), (either, both) in got.items():
        true = len(seen[week, a] | seen[week, b])
        assert abs(either - true) <= 0.05 * true and abs(both - len(seen[week, a] & seen[week, b])) <= 0.05 * true


def test_nobody_moves_the_matrix_by_more_than_the_bound(spark):
    rng = random.Random(3)
    zones = spark.createDataFrame([(z,) for z in range(40)], "zone_id long")
    rows = [(1, rng.randrange(40), rng.randrange(40)) for _ in range(3000)] + [(w, 1, 2) for w in range(2, 9)] + [(9, None, 1), (9, 99, 1)]

    def bounded(some):
        trips = spark.createDataFrame(some, "subscriber_id long, origin_zone long, dest_zone long")
        return {(r[0], r[1]): r[2] for r in bounded_od_matrix(trips, zones).collect()}

    whole, without = bounded(rows), bounded([r for r in rows if r[0] != 1])
    assert len(whole) == 1600 and without[1, 2] == 7.0 and sum(without.values()) == 7.0
    assert abs(sum(abs(whole[k] - without[k]) for k in whole) - 20) < 1e-6
    trips = spark.createDataFrame(rows, "subscriber_id long, origin_zone long, dest_zone long")
    noisy = [jobs.private_od_matrix(spark, trips, zones, f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/out").collect() for _ in range(2)]
    for published in noisy:
        errors = [r["noisy_trips"] - whole[r["origin_zone"], r["dest_zone"]] for r in published]
        assert abs(sum(map(abs, errors)) / 1600 - 20) < 6 * 20 / 40 and abs(sum(errors) / 1600) < 6 * 20 * 2 ** 0.5 / 40
    assert len({r["noisy_trips"] for published in noisy for r in published}) == 3200
