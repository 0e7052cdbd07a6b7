"""Streaming jobs: a restart in the middle of the input gives the batch result."""

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from cellflow import schemas
from cellflow.operators.zones import cell_dimension
from cellflow.sources.tables import load_table
from cellflow.streaming import jobs
from tests.fixtures import T0, grid_cells, grid_zones


def test_restart_gives_same_windows(spark, small_folder):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    signals = load_table(spark, small_folder, "signals")
    # Two arrival-ordered parts of the real table stand for two deliveries.
    ordered = signals.withColumn("_i", F.monotonically_increasing_id())
    n = ordered.count()
    cut = ordered.orderBy("_i").limit(n // 2).agg(F.max("_i")).first()[0]
    incoming = f"{base}/incoming"
    ordered.where(F.col("_i") <= cut).drop("_i").coalesce(1).write.parquet(f"{incoming}/part1")
    dim = cell_dimension(load_table(spark, small_folder, "cells"), load_table(spark, small_folder, "zones")).cache()

    clean_path, clean_ck = f"{base}/clean", f"{base}/ck/clean"
    out, out_ck = f"{base}/zone", f"{base}/ck/zone"
    stream = jobs.read_signal_stream(spark, f"{incoming}/*")
    jobs.run_to_table(jobs.clean_stream(stream, dim), clean_path, clean_ck)
    jobs.windowed_counts(spark, clean_path, out, out_ck).count()

    ordered.where(F.col("_i") > cut).drop("_i").coalesce(1).write.parquet(f"{incoming}/part2")
    stream = jobs.read_signal_stream(spark, f"{incoming}/*")
    jobs.run_to_table(jobs.clean_stream(stream, dim), clean_path, clean_ck)
    result = jobs.windowed_counts(spark, clean_path, out, out_ck)

    clean = spark.read.parquet(clean_path)
    assert clean.count() == clean.select("subscriber_id", "ts", "cell_id").distinct().count()
    batch = jobs._window_agg(jobs.with_event_time(clean).where(F.col("zone_id").isNotNull()),
                             "zone_id", "1 hour", None, True)
    assert result.count() == batch.count()
    assert result.exceptAll(batch).count() == 0
    assert os.path.isdir(clean_ck)


def deliver(spark, path, number, rows):
    """Write made-up records ``(record_id, subscriber, minutes after T0, cell)`` as one delivery."""
    full = [(i, who, T0 + dt.timedelta(minutes=m), cell, "data", T0 + dt.timedelta(minutes=m, seconds=5))
            for i, who, m, cell in rows]
    spark.createDataFrame(full, schemas.SIGNALS).coalesce(1).write.parquet(f"{path}/part{number}")


def test_last_seen_is_not_set_back_by_late_records(spark, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dim = cell_dimension(grid_cells(spark), grid_zones(spark)).cache()
    deliveries = [[(1, 1, 0, 0), (2, 2, 0, 5)], [(3, 1, 30, 1)], [(4, 1, 20, 2), (5, 3, 25, 7)], [(6, 2, 40, 9)]]
    for number, rows in enumerate(deliveries):
        deliver(spark, f"{base}/in", number, rows)
        jobs.run_clean(spark, f"{base}/in/*", dim, f"{base}/clean", f"{base}/ck/clean")
        table = jobs.last_seen(spark, f"{base}/clean", f"{base}/seen", f"{base}/ck/seen")
    assert {r["subscriber_id"]: (r["record_id"], r["cell_id"]) for r in table.collect()} == {1: (3, 1), 2: (6, 9), 3: (5, 7)}


def test_zone_moves_over_several_runs_equal_one_run(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dim = cell_dimension(grid_cells(spark), grid_zones(spark)).cache()
    # Cells 0, 2 and 4 lie in zones 0, 1 and 2. The late record at minute 55 takes the only move out of the second hour.
    deliveries = [[(1, 1, 50, 0), (2, 1, 65, 2), (3, 2, 10, 0)], [(4, 1, 55, 2), (5, 2, 70, 4)], [(6, 2, 131, 0), (7, 1, 125, 2)]]
    hour = lambda h: T0 + dt.timedelta(hours=h)
    expected = [[(hour(1), 0, 1, 1, 1)], [(hour(0), 0, 1, 1, 1), (hour(1), 0, 2, 1, 1)]]
    for number, rows in enumerate(deliveries):
        deliver(spark, f"{base}/in", number, rows)
        moves = jobs.live_zone_moves(spark, f"{base}/in/*", dim, f"{base}/out", f"{base}/ck")
        assert sorted(map(tuple, moves.collect())) == expected[min(number, 1)]
    once = jobs.live_zone_moves(spark, f"{base}/in/*", dim, f"{base}/out2", f"{base}/ck2")
    assert sorted(map(tuple, once.collect())) == expected[1]


def test_zone_moves_of_an_hour_are_written_to_one_file(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dim = cell_dimension(grid_cells(spark), grid_zones(spark)).cache()
    # Forty subscribers move between different pairs of zones in the same hour.
    rows = [(2 * who + step, who, 10 + step, cell) for who in range(40) for step, cell in enumerate((2 * (who % 3), 2 * ((who + 1 + who % 2) % 3)))]
    deliver(spark, f"{base}/in", 0, rows)
    moves = jobs.live_zone_moves(spark, f"{base}/in/*", dim, f"{base}/out", f"{base}/ck")
    assert moves.count() == 6
    for folder in glob.glob(f"{base}/out/moves/hour=*"):
        assert len(glob.glob(f"{folder}/*.parquet")) == 1


def test_sketches_of_a_window_come_from_few_tasks(spark):
    rows = spark.range(0, 20_000, numPartitions=16).select(
        F.timestamp_seconds(F.lit(1_709_510_400) + F.col("id") % 3600).alias(jobs.EVENT_TIME),
        (F.col("id") % 2).alias("zone_id"), (F.col("id") % 500).alias("subscriber_id"))
    counts = jobs._window_agg(rows, "zone_id", "1 hour", "15 minutes", False)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    # Records move before their first sketch is made (the plan lists the last step first).
    assert plan.rindex("REPARTITION_BY_COL") > plan.rindex("partial_approx_count_distinct")
    whole = counts.where(F.col("window_start") == F.lit("2024-03-04 00:00:00").cast("timestamp_ntz")).collect()
    assert sorted(r["n_records"] for r in whole) == [10_000, 10_000]
    assert all(abs(r["n_subscribers_approx"] - 250) <= 12 for r in whole)


def test_sessions_of_a_busy_device_are_merged_before_the_shuffle(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dim = cell_dimension(grid_cells(spark), grid_zones(spark)).cache()
    # Made-up records: device 1 reports every minute for five hours and once more after just under an
    # hour; device 2 pauses for exactly an hour; device 3 is last seen three hours later.
    busy = [(m, 1, m, 0) for m in range(300)] + [(300, 1, 358, 0)]
    deliver(spark, f"{base}/in", 0, [*busy, (400, 2, 5, 2), (401, 2, 65, 2), (402, 3, 540, 4)])
    jobs.run_clean(spark, f"{base}/in/*", dim, f"{base}/clean", f"{base}/ck/clean")
    stored = spark.read.parquet(f"{base}/clean")
    stored.repartition(2).write.parquet(f"{base}/spread")
    result = jobs.cell_sessions(spark, f"{base}/spread", f"{base}/out", f"{base}/ck/sessions")
    at = lambda m: T0 + dt.timedelta(minutes=m)
    expected = [(1, 0, at(0), at(418), 301), (2, 2, at(5), at(65), 1), (2, 2, at(65), at(125), 1), (3, 4, at(540), at(600), 1)]
    assert sorted(map(tuple, result.collect())) == expected
    # Sessions that are open at the end are counted from the table, in two steps.
    spark.read.parquet(f"{base}/spread").where("subscriber_id = 1").write.parquet(f"{base}/one")
    alone = jobs.cell_sessions(spark, f"{base}/one", f"{base}/out1", f"{base}/ck/one")
    assert list(map(tuple, alone.collect())) == expected[:1]
    assert alone._jdf.queryExecution().analyzed().toString().count("Aggregate [") == 2
