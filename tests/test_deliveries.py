"""Stays kept current from deliveries equal those built from all records at once."""

import datetime as dt
import random
import tempfile

import pytest

from cellflow import schemas
from cellflow.operators import cleaning, trajectory
from cellflow.operators.zones import cell_dimension
from cellflow.plans import deliveries
from cellflow.plans.deliveries import STAY_COLUMNS, apply_delivery
from cellflow.session import materialize
from tests.fixtures import T0, grid_cells, grid_zones


@pytest.fixture(scope="module")
def dim(spark):
    return materialize(cell_dimension(grid_cells(spark), grid_zones(spark)))


def rebuilt(records, dim):
    stays = trajectory.detect_stays(trajectory.cell_visits(cleaning.clean_signals(records, dim, keep_bucket=True)))
    return sorted(map(tuple, stays.select(*STAY_COLUMNS).collect()))


def made_up_records(rng, people, days):
    """Long and short visits, bounces, jumps to the remote cell, silences, doubles and unusable rows."""
    rows = []
    for who in range(people):
        minute, cell = rng.uniform(0, 300), rng.randrange(100)
        while minute < days * 1440:
            kind = rng.random()
            if kind < 0.25:
                cell = rng.randrange(100)
            at = 100 if kind > 0.97 else (cell + 1) % 100 if kind > 0.85 else cell
            rows.append([who, T0 + dt.timedelta(seconds=int(minute * 60)), at])
            if kind > 0.95:
                rows.append(list(rows[-1]))
            minute += rng.choice([0, 1, 3, 8, 25, 25, 55, 70, rng.choice([90, 3000])])
    rows += [[None, T0, 1], [1, None, 1], [1, T0, None], [1, T0, 101], [1, T0, 999]]
    ids = rng.sample(range(10 * len(rows)), len(rows))
    return [(i, *r, "data", T0) for i, r in zip(ids, rows)]


def test_equal_to_a_rebuild_after_every_delivery(spark, dim, monkeypatch):
    monkeypatch.setattr(deliveries, "MARGIN_DAYS", (0, None))
    rng = random.Random(2)
    rows = made_up_records(rng, 6, 12)
    # Mostly in order of time, some days late and some far too early.
    rows.sort(key=lambda r: (r[2] or T0) + dt.timedelta(days=rng.choice([0] * 12 + [1, 3, 9, -4])))
    base, cuts = tempfile.mkdtemp(prefix="run-", dir="/tmp"), [0, *sorted(rng.sample(range(len(rows)), 2)), len(rows)]
    for start, end in zip(cuts, cuts[1:]):
        delivery = spark.createDataFrame(rows[start:end], schemas.SIGNALS)
        stays = apply_delivery(spark, delivery, dim, f"{base}/records", f"{base}/stays")
        want = rebuilt(spark.createDataFrame(rows[:end], schemas.SIGNALS), dim)
        assert sorted(map(tuple, stays.collect())) == want
    again = apply_delivery(spark, spark.createDataFrame(rows[cuts[1]:cuts[2]], schemas.SIGNALS), dim, f"{base}/records", f"{base}/stays")
    assert sorted(map(tuple, again.collect())) == want
    assert spark.read.parquet(f"{base}/records").groupBy("record_id").count().where("count > 1").isEmpty()


def test_only_the_stretch_around_a_late_record_is_built_again(spark, dim, monkeypatch):
    """One late record on the fifth of ten days splits a stay; nothing else is cleaned again."""
    rows = [(1000 * who + 10 * i, who, T0 + dt.timedelta(minutes=30 * i), (i // 6) % 9, "data", T0) for who in (1, 2) for i in range(480)]
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    apply_delivery(spark, spark.createDataFrame(rows, schemas.SIGNALS), dim, f"{base}/records", f"{base}/stays")
    late = [(5, 1, T0 + dt.timedelta(days=5, minutes=45), 50, "data", T0)]
    cleaned, clean = [], cleaning.clean_signals
    monkeypatch.setattr(cleaning, "clean_signals", lambda df, *a, **k: cleaned.append(df.count()) or clean(df, *a, **k))
    stays = apply_delivery(spark, spark.createDataFrame(late, schemas.SIGNALS), dim, f"{base}/records", f"{base}/stays")
    assert cleaned[0] < 40
    monkeypatch.undo()
    assert sorted(map(tuple, stays.collect())) == rebuilt(spark.createDataFrame(rows + late, schemas.SIGNALS), dim)


def test_nothing_usable_delivered(spark, dim):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    delivery = spark.createDataFrame([(1, None, T0, 1, "data", T0)], schemas.SIGNALS)
    assert apply_delivery(spark, delivery, dim, f"{base}/records", f"{base}/stays").count() == 0


def test_stretches_are_numbered_in_one_shuffle(spark, dim):
    rows = [(i, 1, T0 + dt.timedelta(minutes=30 * i), i % 9, i == 5) for i in range(9)]
    records = spark.createDataFrame(rows, "record_id long, subscriber_id long, ts timestamp_ntz, cell_id long, fresh boolean")
    located = cleaning.locate(cleaning.deduplicate_in_buckets(records), dim)
    plan = deliveries.number_stretches(located)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
