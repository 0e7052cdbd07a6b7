"""Jobs that read raw tables and write published tables.

Each job takes its input DataFrames and output paths, writes, and returns the
written table read back. Paths come from the caller; nothing here deletes data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators import cleaning, inventory, population, presence, privacy, subscriber, trajectory, zones
from cellflow.sources import feed
from cellflow.sources.sinks import write_by_date, write_table
from cellflow.schemas import VISIT_COLUMNS


def ingest_signals_daily(spark: SparkSession, signals: DataFrame, out_path: str, rejects_path: str) -> DataFrame:
    """Validate and deduplicate raw records and store them by event date.

    Invalid rows go to ``rejects_path`` with their reject_reason (by date of
    arrival). Kept rows are written to ``out_path`` partitioned by ``date`` of
    ``ts``; a rerun replaces only the dates in its input.
    """
    checked = cleaning.validate(signals)
    write_by_date(checked.where(F.col("reject_reason").isNotNull()), rejects_path, ts_col="received_ts")
    kept = cleaning.deduplicate(cleaning.valid_rows(signals).select(*cleaning.SIGNAL_COLUMNS))
    write_by_date(kept, out_path, ts_col="ts")
    return spark.read.parquet(out_path).select(*cleaning.SIGNAL_COLUMNS, "date")


def ingest_feed_lines(spark: SparkSession, feed_lines: DataFrame, cells: DataFrame, out_path: str,
                      rejects_path: str) -> DataFrame:
    """Parse the legacy probe export, quarantine bad lines, store kept records by date.

    Rejected lines keep their raw text and are stored by source file, so a run
    replaces the rejects of the files that it reads and leaves those of others.
    """
    parsed = feed.parse_feed_lines(feed_lines, cells)
    write_by_date(parsed.where(F.col("reject_reason").isNotNull()), rejects_path, date_col="src_file")
    write_by_date(feed.feed_records(parsed), out_path, ts_col="ts")
    return spark.read.parquet(out_path).select("record_id", "subscriber_id", "ts", "cell_id", "event_type", "src_file")


def unified_records(signal_records: DataFrame, feed_recs: DataFrame) -> DataFrame:
    """One record per (subscriber, time, cell) from both sources; a signals
    record wins over a feed record, then the smallest record_id."""
    a = signal_records.select(F.lit(0).alias("_rank"), F.lit("signals").alias("source"), "record_id",
                              "subscriber_id", "ts", "cell_id", "event_type")
    b = feed_recs.select(F.lit(1).alias("_rank"), F.lit("feed").alias("source"), "record_id",
                         "subscriber_id", "ts", "cell_id", "event_type")
    best = a.unionByName(b).groupBy("subscriber_id", "ts", "cell_id").agg(
        F.min(F.struct("_rank", "record_id", "source", "event_type")).alias("_b")
    )
    return best.select(F.col("_b.source").alias("source"), F.col("_b.record_id").alias("record_id"),
                       "subscriber_id", "ts", "cell_id", F.col("_b.event_type").alias("event_type"))


def unified_signals(spark: SparkSession, signals: DataFrame, feed_lines: DataFrame, cells: DataFrame,
                    out_path: str) -> DataFrame:
    """Merge typed records and the parsed feed; write by date of ts."""
    kept = cleaning.deduplicate(cleaning.valid_rows(signals).select(*cleaning.SIGNAL_COLUMNS))
    recs = feed.feed_records(feed.parse_feed_lines(feed_lines, cells))
    write_by_date(unified_records(kept, recs), out_path, ts_col="ts")
    return spark.read.parquet(out_path).select("source", "record_id", "subscriber_id", "ts", "cell_id", "event_type")


def stays_table(spark: SparkSession, signals: DataFrame, cells: DataFrame, zones_df: DataFrame,
                out_path: str) -> DataFrame:
    """Build stays once from raw records and write them by date of start_ts.

    A stay crossing midnight stays one row, stored under its start date.
    """
    dim = zones.cell_dimension(cells, zones_df)
    clean = cleaning.clean_signals(signals, dim, keep_bucket=True)
    stays = trajectory.detect_stays(trajectory.cell_visits(clean))
    write_by_date(stays.select(*VISIT_COLUMNS), out_path, ts_col="start_ts")
    return spark.read.parquet(out_path).select(*VISIT_COLUMNS)


def anchors_table(spark: SparkSession, stays: DataFrame, out_path: str) -> DataFrame:
    """Write every subscriber's home and workplace and return the written table."""
    write_table(subscriber.home_work(stays), out_path)
    return spark.read.parquet(out_path)


def od_matrix_job(spark: SparkSession, signals: DataFrame, cells: DataFrame, zones_df: DataFrame,
                  out_path: str, k: int = 15) -> DataFrame:
    """Raw records to the published zone-to-zone trip matrix, small counts suppressed."""
    dim = zones.cell_dimension(cells, zones_df)
    clean = cleaning.clean_signals(signals, dim, keep_bucket=True)
    trips = trajectory.extract_trips(trajectory.detect_stays(trajectory.cell_visits(clean, keep_bucket=True),
                                                             keep_bucket=True))
    write_table(population.suppress_small_counts(population.od_matrix(trips), k=k), out_path)
    return spark.read.parquet(out_path)


def population_by_hour_job(spark: SparkSession, signals: DataFrame, cells: DataFrame, zones_df: DataFrame,
                           out_path: str) -> DataFrame:
    """Hourly present population per zone, census-scaled, written by date of slot_ts."""
    dim = zones.cell_dimension(cells, zones_df)
    clean = cleaning.clean_signals(signals, dim, keep_bucket=True)
    stays = trajectory.detect_stays(trajectory.cell_visits(clean, keep_bucket=True), keep_bucket=True)
    anchors = subscriber.home_work(stays)
    pop = population.zone_population(trajectory.positions_at(clean), anchors, zones_df)
    write_by_date(pop, out_path, ts_col="slot_ts")
    return spark.read.parquet(out_path).select("slot_ts", "zone_id", "n_present", "est_population")


def cell_inventory_merge(spark: SparkSession, cells: DataFrame, updates: DataFrame, out_path: str) -> DataFrame:
    """Apply the change log as upserts keyed by cell_id and write the current table.

    The table is rebuilt from the start inventory and the whole log, so a rerun
    on the same log writes the same table.
    """
    write_table(inventory.cell_inventory_merge(cells, updates), out_path)
    return spark.read.parquet(out_path)


def private_od_matrix(spark: SparkSession, trips: DataFrame, zones_df: DataFrame, out_path: str,
                      max_trips: float = 20.0, epsilon: float = 1.0) -> DataFrame:
    """A trip matrix with a formal privacy guarantee, written once and read back.

    Adding or removing everything about one subscriber changes the bounded
    matrix by at most ``max_trips`` in total, and Laplace noise of scale
    ``max_trips / epsilon`` on every pair of zones hides that: the published table
    is ``epsilon``-differentially private. Each further run on the same data
    spends as much again.
    """
    bounded = privacy.bounded_od_matrix(trips, zones_df, max_trips)
    write_table(privacy.add_laplace_noise(bounded, "bounded", max_trips / epsilon, "noisy_trips"), out_path)
    return spark.read.parquet(out_path)


def shared_visitors_by_week(spark: SparkSession, clean: DataFrame, summaries_path: str) -> DataFrame:
    """Store the visitors of every zone and hour as small summaries, and compare zones by week from these alone."""
    write_by_date(presence.visitor_summaries(clean), summaries_path, ts_col="hour_ts")
    week = F.to_date(F.date_trunc("week", "hour_ts"))
    return presence.shared_visitors(spark.read.parquet(summaries_path), week, "week_start")
