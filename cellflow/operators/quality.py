"""Data-quality reports over the raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions.timefn import US_PER_S, micros_between
from cellflow.operators.cleaning import reject_reason
from cellflow.operators.joins import broadcast_if_small


def rejects_summary(signals: DataFrame, kept: DataFrame) -> DataFrame:
    """Per date of arrival: rows, rejects by reason, duplicates removed, rows kept.

    ``kept`` is the deduplicated valid records (they keep ``received_ts``).
    """
    r = signals.withColumn("_r", reject_reason())
    received = r.groupBy(F.to_date("received_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_r") == "null_subscriber", 1)).alias("n_null_subscriber"),
        F.count(F.when(F.col("_r") == "null_ts", 1)).alias("n_null_ts"),
        F.count(F.when(F.col("_r") == "null_cell", 1)).alias("n_null_cell"),
        F.count(F.when(F.col("_r").isNull(), 1)).alias("_valid"),
    )
    k = kept.groupBy(F.to_date("received_ts").alias("date")).agg(F.count(F.lit(1)).alias("n_kept"))
    out = received.join(k, "date", "left").withColumn("n_kept", F.coalesce(F.col("n_kept"), F.lit(0)).cast("bigint"))
    return out.select(
        "date", "n_rows", "n_null_subscriber", "n_null_ts", "n_null_cell",
        (F.col("_valid") - F.col("n_kept")).alias("n_duplicates"), "n_kept",
    )


def lag_band(lag_us) -> F.Column:
    """Lateness band of an arrival delay in microseconds."""
    minute = 60 * US_PER_S
    return (
        F.when(lag_us < 0, F.lit("negative"))
        .when(lag_us <= 10 * minute, F.lit("on_time"))
        .when(lag_us <= 360 * minute, F.lit("late"))
        .when(lag_us <= 1440 * minute, F.lit("very_late"))
        .otherwise(F.lit("next_days"))
    )


def late_arrival_report(signals: DataFrame) -> DataFrame:
    """Rows and largest delay (whole seconds) per event date and lateness band."""
    s = signals.where(F.col("ts").isNotNull()).withColumn("_lag", micros_between("ts", "received_ts"))
    return s.groupBy(F.to_date("ts").alias("date"), lag_band(F.col("_lag")).alias("band")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.floor(F.max("_lag") / F.lit(US_PER_S)).cast("bigint").alias("max_lag_s"),
    )


def duplicate_report(signals: DataFrame) -> DataFrame:
    """Extra rows per event date: redelivered copies of a record and extra
    records logged for one (subscriber, time, cell)."""
    v = signals.where(
        F.col("subscriber_id").isNotNull() & F.col("ts").isNotNull() & F.col("cell_id").isNotNull()
    )
    per_record = v.groupBy("record_id", "subscriber_id", "ts", "cell_id").agg(F.count(F.lit(1)).alias("_copies"))
    redelivered = per_record.groupBy(F.to_date("ts").alias("date")).agg(
        F.sum(F.col("_copies") - 1).alias("n_extra")
    ).withColumn("kind", F.lit("redelivered"))
    per_key = per_record.groupBy("subscriber_id", "ts", "cell_id").agg(F.count(F.lit(1)).alias("_ids"))
    double = per_key.groupBy(F.to_date("ts").alias("date")).agg(
        F.sum(F.col("_ids") - 1).alias("n_extra")
    ).withColumn("kind", F.lit("double_logged"))
    return redelivered.unionByName(double).where(F.col("n_extra") > 0).select(
        "date", "kind", F.col("n_extra").cast("bigint").alias("n_extra")
    )


def unknown_cells_report(unknown: DataFrame, cell_updates: DataFrame) -> DataFrame:
    """Cells seen in traffic but missing from the inventory, with their traffic
    and whether the change log adds them."""
    per_sub = unknown.groupBy("cell_id", "subscriber_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_f"), F.max("ts").alias("_l")
    )
    cells = per_sub.groupBy("cell_id").agg(
        F.sum("_n").alias("n_records"), F.count(F.lit(1)).alias("n_subscribers"),
        F.min("_f").alias("first_ts"), F.max("_l").alias("last_ts"),
    )
    added = broadcast_if_small(
        cell_updates.where(F.col("action") == "add").select("cell_id").distinct().withColumn("_added", F.lit(True))
    )
    return cells.join(added, "cell_id", "left").select(
        "cell_id", "n_records", "n_subscribers", "first_ts", "last_ts",
        F.coalesce(F.col("_added"), F.lit(False)).alias("in_change_log"),
    )
