"""Lasting shifts of a cell's share and kinds of area, on small made-up networks."""

import datetime as dt
import itertools
import math
import random

import numpy as np

from cellflow.operators.rhythm import best_division, cell_hours, cell_land_use, cell_level_shifts

MONDAY = dt.datetime(2024, 3, 4)
HOURS = "cell_id long, bucket_ts timestamp_ntz, n_subscribers long"


def test_division_equals_trying_all():
    rng = random.Random(1)

    def score(own, everyone, cuts):
        edges = [0, *cuts, len(own)]
        sums = [(sum(own[i:j]), sum(everyone[i:j])) for i, j in zip(edges, edges[1:])]
        return sum(a * math.log(a / b) for a, b in sums if a) - 2 * len(cuts)

    for _ in range(60):
        n = rng.randint(1, 13)
        own = [rng.choice([0, 0, 1, 5, 20]) for _ in range(n)]
        everyone = [x + rng.randint(1, 30) for x in own]
        possible = [cuts for size in range(5) for cuts in itertools.combinations(range(1, n), size)
                    if not cuts or min(np.diff([0, *cuts, n])) >= 3]
        got = best_division(np.array(own), np.array(everyone), 3, 2.0)
        assert tuple(got) in possible
        assert math.isclose(score(own, everyone, got), max(score(own, everyone, c) for c in possible), abs_tol=1e-9)


def test_planted_shift_is_found_at_its_hour(spark):
    """Cell 1 goes silent after 400 hours and cell 2 takes its people; everyone doubles after 600 hours."""
    rows = []
    for h in range(900):
        more = 2 if h >= 600 else 1
        counts = {1: 0 if h >= 400 else 10, 2: 30 if h >= 400 else 20, 3: 50}
        rows += [(c, MONDAY + dt.timedelta(hours=h), n * more) for c, n in counts.items() if n]
    got = {r["cell_id"]: r for r in cell_level_shifts(spark.createDataFrame(rows, HOURS)).collect()}
    assert set(got) == {1, 2} and {r["shift_ts"] for r in got.values()} == {MONDAY + dt.timedelta(hours=400)}
    assert (got[1]["share_before"], got[1]["share_after"]) == (0.125, 0.0)
    assert (got[2]["share_before"], got[2]["share_after"]) == (0.25, 0.375)
    assert cell_level_shifts(spark.createDataFrame([], HOURS)).count() == 0


def test_kinds_of_area_are_told_apart(spark):
    """Homes are busy at night, offices on working days and parks at weekends."""
    rng = random.Random(2)
    busy = [lambda t: t.hour >= 20 or t.hour < 8, lambda t: t.weekday() < 5 and 9 <= t.hour < 17,
            lambda t: t.weekday() >= 5 and 10 <= t.hour < 20]
    rows = [(cell, t, (60 if busy[cell % 3](t) else 3) + rng.randint(0, 4))
            for cell in range(30) for t in (MONDAY + dt.timedelta(hours=h) for h in range(168))]
    got = {r["cell_id"]: r for r in cell_land_use(spark.createDataFrame(rows, HOURS), k=3, starts=3).collect()}
    kinds = [{got[c]["class_id"] for c in range(kind, 30, 3)} for kind in range(3)]
    assert kinds[0] == {1} and sorted(map(len, kinds)) == [1, 1, 1] and set.union(*kinds) == {1, 2, 3}
    assert got[0]["activity"] == sum(n for c, _, n in rows if c == 0)
    assert cell_land_use(spark.createDataFrame([], HOURS)).count() == 0
    alike = spark.createDataFrame([(c, MONDAY, 5) for c in range(4)], HOURS)
    assert {r["class_id"] for r in cell_land_use(alike, starts=1).collect()} == {1}


def test_hours_count_people_once(spark):
    rows = [(1, 7, MONDAY), (1, 7, MONDAY + dt.timedelta(minutes=59)), (2, 7, MONDAY), (1, 7, MONDAY + dt.timedelta(hours=1))]
    got = cell_hours(spark.createDataFrame(rows, "subscriber_id long, cell_id long, ts timestamp_ntz")).collect()
    assert sorted(map(tuple, got)) == [(7, MONDAY, 2), (7, MONDAY + dt.timedelta(hours=1), 1)]
