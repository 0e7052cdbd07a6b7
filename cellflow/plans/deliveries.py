"""Keeping a stored stays table current as records are delivered, late ones included.

A delivery can change stays of past days: a late record may lengthen, split,
merge, add or remove them. Only the stretch of a subscriber's records around each
new record is cleaned and cut into stays again, and only the dates whose stays
changed are written.

A stretch ends between two records when everything on one side comes out the same
whatever lies on the other. That holds if both records and their other neighbours
were there before, no step between these four is too fast to be real, neither of
the two is a bounce, and they cannot belong to one visit. Then neither drift
removal nor the suppression of bounces nor a visit reaches across.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellflow.functions.geo import haversine_m
from cellflow.functions.timefn import US_PER_S, micros_between
from cellflow.operators import cleaning, trajectory
from cellflow.operators import sequence as seq
from cellflow.schemas import VISIT_COLUMNS
from cellflow.session import materialize
from cellflow.sources.sinks import write_by_date

RECORD_COLUMNS = ["record_id", "subscriber_id", "ts", "cell_id", "event_type"]
# What stays depend on.
PLACE_COLUMNS = ["record_id", "subscriber_id", "ts", "cell_id"]
STAY_COLUMNS = [c for c in VISIT_COLUMNS if c != "visit_seq"]
STAY_SCHEMA = ("subscriber_id long, cell_id long, lon double, lat double, zone_id long, start_ts timestamp_ntz, "
               "end_ts timestamp_ntz, duration_us long, n_records long")
# Days read around a subscriber's new records; more only where a stretch does not end within them.
MARGIN_DAYS = (1, 7, None)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before anything was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_stays(spark: SparkSession, path: str) -> DataFrame:
    """The stored stays; none before the first usable record was delivered."""
    stored = _stored(spark, path)
    if stored is None:
        return spark.createDataFrame([], STAY_SCHEMA)
    return stored.where(F.col("subscriber_id").isNotNull()).select(*STAY_COLUMNS)


def _replace_stays(spark: SparkSession, touched: DataFrame, added: DataFrame, path: str) -> None:
    """Put ``added`` in the place of all stored stays that begin at a touched record.

    Only dates with a difference are written. A row without a subscriber is
    kept for each, so that a date whose last stay is gone is written too.
    """
    stored = _stored(spark, path)
    kept, removed = None, added.limit(0)
    if stored is not None:
        low, high = touched.agg(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).first()
        near = stored.where(F.col("date").between(F.lit(low), F.lit(high)))
        begun = touched.select("subscriber_id", F.col("ts").alias("start_ts")).distinct()
        removed = materialize(near.join(begun, ["subscriber_id", "start_ts"], "left_semi").select(*STAY_COLUMNS))
        kept = near.where(F.col("subscriber_id").isNotNull()).join(begun, ["subscriber_id", "start_ts"], "left_anti").select(*STAY_COLUMNS)
    changes = added.exceptAll(removed).unionByName(removed.exceptAll(added))
    dates = materialize(changes.select(F.to_date("start_ts").alias("date")).distinct())
    stays = added if kept is None else added.unionByName(kept)
    rows = stays.withColumn("date", F.to_date("start_ts")).join(dates, "date", "left_semi").unionByName(dates, allowMissingColumns=True)
    write_by_date(materialize(rows), path)


def number_stretches(records: DataFrame, max_kmh: float = 200.0, max_span_s: int = 600, max_gap_s: int = 3600) -> DataFrame:
    """Located records with the number of their ``stretch`` (0, 1, ... per subscriber).

    ``fresh`` marks new records and ``final`` each subscriber's last one.
    Stretches have no influence on each other, and none ends next to a new
    record. ``records`` must carry ``_bucket``.
    """
    n = seq.with_neighbours(records, ["cell_id", "lon", "lat", "fresh"])
    fast_in = cleaning.too_fast(haversine_m("prev_lon", "prev_lat", "lon", "lat"), micros_between("prev_ts", "ts"), max_kmh)
    fast_out = cleaning.too_fast(haversine_m("lon", "lat", "next_lon", "next_lat"), micros_between("ts", "next_ts"), max_kmh)
    bounce = ((F.col("prev_cell_id") == F.col("next_cell_id")) & (F.col("prev_cell_id") != F.col("cell_id"))
              & (micros_between("prev_ts", "next_ts") <= F.lit(int(max_span_s) * US_PER_S)))
    old = ~F.col("fresh") & ~F.col("prev_fresh") & ~F.col("next_fresh")
    steady = n.withColumn("_steady", F.coalesce(old & ~fast_in & ~fast_out & ~bounce, F.lit(False))).select(
        *records.columns, "_steady", F.col("next_ts").isNull().alias("final"))
    m = seq.with_neighbours(steady, ["cell_id", "_steady"], nxt=False)
    apart = (F.col("prev_cell_id") != F.col("cell_id")) | (micros_between("prev_ts", "ts") > F.lit(int(max_gap_s) * US_PER_S))
    begins = F.col("_steady") & F.col("prev__steady") & (F.col("prev_ts") < F.col("ts")) & apart
    flagged = m.withColumn("_begins", F.coalesce(begins, F.lit(False)).cast("bigint"))
    return seq.with_running_sum(flagged, "_begins", "stretch").select(*records.columns, "stretch", "final")


def _touched_stretches(stored: DataFrame | None, fresh: DataFrame, cell_dim: DataFrame) -> DataFrame:
    """All records of the stretches that hold new ones, with the number of the stretch."""
    who = fresh.groupBy("subscriber_id").agg(F.min(F.to_date("ts")).alias("_from"), F.max(F.to_date("ts")).alias("_to"))
    first, last = (None, None) if stored is None else stored.agg(F.min("date"), F.max("date")).first()
    done = []
    for margin in MARGIN_DAYS:
        reach = who
        new = fresh if stored is None else fresh.join(who.select("subscriber_id"), "subscriber_id", "left_semi")
        rows = new.select(*PLACE_COLUMNS, F.lit(True).alias("fresh"))
        cut_before = cut_after = F.lit(False)
        if stored is not None:
            near = stored
            if margin is not None:
                reach = who.withColumns({"_from": F.date_sub("_from", margin), "_to": F.date_add("_to", margin)})
                cut_before, cut_after = F.col("_from") > F.lit(first), F.col("_to") < F.lit(last)
                low, high = reach.agg(F.min("_from"), F.max("_to")).first()
                near = stored.where(F.col("date").between(F.lit(low), F.lit(high)))
                near = near.join(reach, "subscriber_id").where(F.col("date").between(F.col("_from"), F.col("_to")))
            else:
                near = near.join(reach, "subscriber_id", "left_semi")
            rows = rows.unionByName(near.select(*PLACE_COLUMNS, F.lit(False).alias("fresh")))
        numbered = number_stretches(cleaning.locate(cleaning.deduplicate_in_buckets(rows), cell_dim))
        # Only stretches with new records are written.
        stretch = Window.partitionBy("subscriber_id", "stretch")
        hit = materialize(numbered.withColumns({"_hit": F.max("fresh").over(stretch), "_end": F.max("final").over(stretch)}).where(
            "_hit").select(*PLACE_COLUMNS, "stretch", "_end"))
        if stored is None or margin is None:
            done.append(hit)
            break
        unsure = materialize(hit.join(reach, "subscriber_id").where(
            (cut_before & (F.col("stretch") == 0)) | (cut_after & F.col("_end"))).select("subscriber_id").distinct())
        if unsure.isEmpty():
            done.append(hit)
            break
        done.append(hit.join(unsure, "subscriber_id", "left_anti"))
        who = who.join(unsure, "subscriber_id", "left_semi")
    return reduce(DataFrame.unionByName, done)


def apply_delivery(spark: SparkSession, delivery: DataFrame, cell_dim: DataFrame, records_path: str, stays_path: str) -> DataFrame:
    """Bring the stays stored at ``stays_path`` up to date with one more delivery and return them.

    Afterwards they equal the stays of all records delivered so far. Records
    are kept at ``records_path`` by event date; both folders belong to this job.
    A delivery applied twice changes nothing. Stays are written before the
    records, so a run that was interrupted is mended by repeating its delivery.
    """
    arrived = cleaning.deduplicate(cleaning.valid_rows(delivery).select(*RECORD_COLUMNS))
    arrived = materialize(arrived.join(cell_dim.select("cell_id"), "cell_id", "left_semi").select(*RECORD_COLUMNS))
    stored = _stored(spark, records_path)
    fresh = arrived
    if stored is not None:
        low, high = arrived.agg(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).first()
        known = stored.where(F.col("date").between(F.lit(low), F.lit(high))).select(
            "subscriber_id", "ts", "cell_id", F.col("record_id").alias("_known"))
        same = [F.col(f"a.{c}") == F.col(f"k.{c}") for c in cleaning.DEDUP_KEY]
        fresh = materialize(arrived.alias("a").join(known.alias("k"), [*same, F.col("k._known") <= F.col("a.record_id")], "left_anti"))
    if fresh.isEmpty():
        return read_stays(spark, stays_path)

    touched = _touched_stretches(stored, fresh, cell_dim)
    # Each stretch is cleaned like a subscriber of its own.
    alone = touched.withColumn("subscriber_id", F.struct("subscriber_id", "stretch")).select(
        *PLACE_COLUMNS, F.lit(None).cast("string").alias("event_type"))
    clean = cleaning.clean_signals(alone, cell_dim, keep_bucket=True)
    stays = trajectory.detect_stays(trajectory.cell_visits(clean)).withColumn("subscriber_id", F.col("subscriber_id.subscriber_id"))
    added = materialize(stays.select(*STAY_COLUMNS))
    _replace_stays(spark, touched, added, stays_path)
    fresh.withColumn("date", F.to_date("ts")).hint("rebalance", F.col("date")).write.mode("append").partitionBy("date").parquet(records_path)
    return read_stays(spark, stays_path)
