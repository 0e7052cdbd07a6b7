"""Every query with a SQL statement of the same result must agree with DuckDB."""

import os

import pytest

from cellflow.operators import trajectory
from cellflow.plans import catalog
from cellflow.plans import duckdb_sql as sql
from cellflow.plans.inputs import Inputs
from tests.compare import assert_same, duck_connection

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(sql) if n.endswith("_SQL"))
ODD_NAMES = ["clean_signals", "cell_visits", "od_matrix", "home_work", "cell_load", "rejects_summary",
             "duplicate_report", "locate_records", "unknown_cell_records", "segment_activity_daily"]


@pytest.fixture(scope="module")
def duck_small(small_folder):
    return duck_connection(small_folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, small_folder, duck_small, name):
    df = getattr(catalog, name)(spark, small_folder)
    assert_same(df, duck_small, getattr(sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ODD_NAMES)
def test_odd_rows_match_sql(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder")
    assert_same(getattr(catalog, name)(spark, folder), duck_connection(folder), getattr(sql, name.upper() + "_SQL"))


def test_hot_subscriber_split_gives_same_visits(spark, small_folder, duck_small):
    """Cutting every subscriber-day into many slices must not change any result."""
    i = Inputs(spark, small_folder, split_rows=3)
    assert i.prepared.select("_bucket").distinct().count() > 100
    visits = trajectory.cell_visits(i.clean)
    assert_same(visits, duck_small, sql.CELL_VISITS_SQL)
    assert_same(i.trips, duck_small, sql.EXTRACT_TRIPS_SQL)
