"""One crowded hour in four even weeks stands out, and so do the same hours of the other weeks."""

import datetime as dt
import math

from cellflow.operators.population import zone_activity_anomalies


def test_planted_outlier_and_empty_hour(spark):
    start = dt.datetime(2024, 3, 4)
    hours = [start + dt.timedelta(hours=h) for h in range(4 * 168)]
    rows = [(1, h, 100 if i == 200 else 10) for i, h in enumerate(hours)]
    rows += [(2, h, 10) for i, h in enumerate(hours) if i != 300]  # nobody in zone 2 in hour 300
    rows += [(3, h, 5) for h in hours]  # never changes
    table = spark.createDataFrame(rows, "zone_id long, slot_ts timestamp_ntz, n_present long")
    got = {(r["zone_id"], hours.index(r["slot_ts"])): r for r in zone_activity_anomalies(table).collect()}
    assert set(got) == {(1, 32), (1, 200), (1, 368), (1, 536), (2, 132), (2, 300), (2, 468), (2, 636)}
    spread = math.sqrt((67.5**2 + 3 * 22.5**2) / 672)
    assert got[1, 200]["baseline_mean"] == 32.5 and math.isclose(got[1, 200]["z"], 67.5 / spread)
    assert got[2, 300]["n_present"] == 0 and got[2, 300]["z"] < -20
