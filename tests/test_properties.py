"""Random trajectories: the Spark chain against a plain per-record replay."""

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellflow.operators import cleaning, trajectory, zones
from tests.fixtures import T0, grid_cells, grid_zones, trajectory as make

POS = {c: (116 + (c % 10) * 0.01, 40 + (c // 10) * 0.01) for c in range(100)}
POS[100] = (117.0, 41.0)


def hav(a, b):
    (lon1, lat1), (lon2, lat2) = a, b
    p1, p2 = math.radians(lat1), math.radians(lat2)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(x)))


def fast(a, b):
    """Moving from record a to record b needs more than 200 km/h."""
    return hav(POS[a[1]], POS[b[1]]) > 200.0 * (b[0] - a[0]).total_seconds() * 1e6 / 3.6e6


def replay(points):
    """(ts, cell) records of one subscriber -> (cells after cleaning, visit sizes)."""
    first_id = {}
    for i, (c, s) in enumerate(points):
        first_id.setdefault((T0 + dt.timedelta(seconds=s), c), i)
    recs = sorted(((ts, c, i) for (ts, c), i in first_id.items()), key=lambda r: (r[0], r[2]))
    kept = [r for j, r in enumerate(recs)
            if not (0 < j < len(recs) - 1 and fast(recs[j - 1], r) and fast(r, recs[j + 1])
                    and not fast(recs[j - 1], recs[j + 1]))]
    bounce = [0 < j < len(kept) - 1 and kept[j - 1][1] == kept[j + 1][1] != r[1]
              and (kept[j + 1][0] - kept[j - 1][0]).total_seconds() <= 600 for j, r in enumerate(kept)]
    cells, last = [], None
    for r, b in zip(kept, bounce):
        if not b:
            last = r[1]
        cells.append(last)
    sizes, prev = [], None
    for r, c in zip(kept, cells):
        if prev is None or c != prev[1] or (r[0] - prev[0]).total_seconds() > 3600:
            sizes.append(0)
        sizes[-1] += 1
        prev = (r[0], c)
    return cells, sizes


@pytest.fixture(scope="module")
def cell_dim(spark):
    return zones.cell_dimension(grid_cells(spark), grid_zones(spark)).cache()


records = st.lists(st.tuples(st.sampled_from([0, 1, 2, 11, 55, 100]), st.integers(0, 4 * 3600)),
                   min_size=1, max_size=25)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=records)
def test_chain_matches_replay(spark, cell_dim, points):
    rows = [(c, s / 60.0) for c, s in points]
    signals = make(spark, rows)
    clean = cleaning.clean_signals(signals, cell_dim, keep_bucket=True, split_rows=2)
    got = [r["cell_id"] for r in clean.orderBy("ts", "record_id").collect()]
    cells, sizes = replay(points)
    assert got == cells
    visits = trajectory.cell_visits(clean)
    assert [r["n_records"] for r in visits.orderBy("visit_seq").collect()] == sizes
    assert sum(sizes) == len(got)
