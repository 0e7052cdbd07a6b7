"""Hand-written trajectories pinning each cleaning and trajectory threshold."""

import math

import pytest

from cellflow.operators import cleaning, trajectory, zones
from cellflow.operators.sequence import with_neighbours
from tests.fixtures import grid_cells, grid_zones, trajectory as make

def _haversine(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(a)))


CASES = [
    # (name, records, cells after cleaning, visits, stays, trips)
    ("drift spike", [(0, 0), (100, 5), (0, 10)], [0, 0], 1, 0, 0),
    ("one bounce", [(0, 0), (1, 2), (0, 4)], [0, 0, 0], 1, 0, 0),
    ("long oscillation", [(0, 0), (1, 2), (0, 4), (1, 6), (0, 8)], [0, 0, 0, 0, 0], 1, 0, 0),
    ("slow return", [(0, 0), (1, 10), (0, 20)], [0, 1, 0], 3, 0, 0),
    ("stay at the threshold", [(0, 0), (0, 15)], [0, 0], 1, 1, 0),
    ("stay too short", [(0, 0), (0, 14)], [0, 0], 1, 0, 0),
    ("gap splits a visit", [(0, 0), (0, 61)], [0, 0], 2, 0, 0),
    ("trip", [(0, 0), (0, 20), (55, 50), (55, 70)], [0, 0, 55, 55], 2, 2, 1),
    ("trip too long", [(0, 0), (0, 20), (55, 261), (55, 281)], [0, 0, 55, 55], 2, 2, 0),
    ("single record", [(0, 0)], [0], 1, 0, 0),
    ("duplicate and unknown cell", [(0, 0), (0, 0), (999, 1)], [0], 1, 0, 0),
    ("cell without position", [(0, 0), (101, 1), (0, 20)], [0, 0], 1, 1, 0),
    ("equal times at two cells", [(0, 0), (1, 0), (1, 30)], [0, 1, 1], 2, 1, 0),
]


@pytest.fixture(scope="module")
def cell_dim(spark):
    return zones.cell_dimension(grid_cells(spark), grid_zones(spark)).cache()


@pytest.mark.parametrize("name,points,cells,n_visits,n_stays,n_trips", CASES, ids=[c[0] for c in CASES])
def test_case(spark, cell_dim, name, points, cells, n_visits, n_stays, n_trips):
    signals = make(spark, points)
    clean = cleaning.clean_signals(signals, cell_dim, keep_bucket=True)
    got = [r["cell_id"] for r in clean.orderBy("ts", "record_id").collect()]
    assert got == cells
    visits = trajectory.cell_visits(clean)
    stays = trajectory.detect_stays(visits)
    trips = trajectory.extract_trips(stays).collect()
    assert visits.count() == n_visits
    assert stays.count() == n_stays
    assert len(trips) == n_trips
    if name == "trip":
        t = trips[0]
        assert (t["origin_zone"], t["dest_zone"]) == (0, 12)
        assert t["distance_m"] == pytest.approx(_haversine(116.0, 40.0, 116.05, 40.05), rel=1e-9)


def test_zone_assignment(spark):
    z = {r["cell_id"]: r["zone_id"] for r in zones.assign_zones(grid_cells(spark), grid_zones(spark)).collect()}
    assert z[0] == 0 and z[11] == 0 and z[55] == 12 and z[99] == 24 and z[100] == 25
    assert z[101] is None
    assert z[6] == 3 and z[17] == 3  # zone 3's ring is not closed


def test_first_record_of_each_bounce_run_is_kept(spark, cell_dim):
    signals = make(spark, [(0, 0), (1, 2), (0, 4), (1, 6), (0, 8)])
    pp = cleaning.suppress_ping_pong(cleaning.prepare(signals, cell_dim))
    rows = pp.orderBy("ts").collect()
    assert [r["is_bounce"] for r in rows] == [False, True, True, True, False]
    assert [r["orig_cell_id"] for r in rows] == [0, 1, 0, 1, 0]
    assert pp.count() == 5


def test_the_chain_shuffles_records_once(spark, cell_dim):
    """Cleaning and the ordered step after it read the raw records and exchange them a single time."""
    steps = trajectory.step_metrics(cleaning.clean_signals(make(spark, [(0, 0), (1, 2), (0, 4)]), cell_dim, keep_bucket=True))
    plan = steps._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(subscriber_id") == 1


def test_unique_records_are_in_place_for_ordered_steps(spark):
    """Deduplicating and looking at neighbours exchange the records a single time, with the rows of the plain rule."""
    signals = make(spark, [(0, 0), (0, 0), (1, 2), (0, 2), (1, 2)]).drop("received_ts")
    unique = cleaning.deduplicate_in_buckets(signals)
    plan = with_neighbours(unique, ["cell_id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    want = sorted(map(tuple, cleaning.deduplicate(signals).collect()))
    assert sorted(map(tuple, unique.select(*signals.columns).collect())) == want
    cut = cleaning.deduplicate_in_buckets(signals, split_rows=1)
    assert sorted(map(tuple, cut.select(*signals.columns).collect())) == want
