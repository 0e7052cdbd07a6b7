"""Physical plans: no cartesian products or Python evaluation, pruned scans, pushed filters."""

import contextlib
import io

from cellflow.plans import catalog


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_trip_matrix_plan_stays_on_the_jvm(spark, small_folder):
    plan = plan_of(catalog.od_matrix(spark, small_folder))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_scan_is_pruned_and_filtered(spark, small_folder):
    plan = plan_of(catalog.keep_active(spark, small_folder))
    scan = plan[plan.index("Scan parquet"):]
    assert "PushedFilters: [IsNotNull(subscriber_id), IsNotNull(ts), IsNotNull(cell_id)]" in scan
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "received_ts" not in read_schema and "event_type" not in read_schema


def test_cells_are_broadcast(spark, small_folder):
    plan = plan_of(catalog.locate_records(spark, small_folder))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
