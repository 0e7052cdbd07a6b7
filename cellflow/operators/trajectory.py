"""Trajectories: steps, cell visits, stays, trips and positions at fixed times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions.geo import haversine_m
from cellflow.functions.timefn import US_PER_S, epoch_us, from_epoch_us, micros_between
from cellflow.operators import sequence as seq
from cellflow.schemas import TRIP_COLUMNS, VISIT_COLUMNS
from cellflow.session import materialize


def _bucketed(df: DataFrame) -> DataFrame:
    return df if seq.BUCKET in df.columns else seq.assign_buckets(df)


def step_metrics(clean: DataFrame) -> DataFrame:
    """Distance, elapsed time and speed from each record to the subscriber's previous one.

    ``step_m`` (haversine metres), ``step_us`` and ``speed_kmh`` are null on the
    first record; ``speed_kmh`` is null when no time passed.
    """
    n = seq.with_neighbours(_bucketed(clean), ["lon", "lat"], nxt=False)
    step_us = micros_between("prev_ts", "ts")
    step_m = haversine_m("prev_lon", "prev_lat", "lon", "lat")
    speed = F.when(step_us != 0, (step_m / F.lit(1000.0)) / (step_us / F.lit(3.6e9)))
    return n.withColumns({
        "step_m": F.when(F.col("prev_ts").isNotNull(), step_m),
        "step_us": step_us,
        "speed_kmh": F.when(F.col("prev_ts").isNotNull(), speed),
    }).drop("prev_ts", "prev_record_id", "prev_lon", "prev_lat")


def cell_visits(clean: DataFrame, max_gap_s: int = 3600, keep_bucket: bool = False) -> DataFrame:
    """Cut each subscriber's records into unbroken runs at one cell.

    A visit starts at the first record, whenever the cell changes and whenever
    more than ``max_gap_s`` passed since the previous record. ``visit_seq``
    numbers a subscriber's visits 1, 2, ... in time order.
    """
    n = seq.with_neighbours(_bucketed(clean), ["cell_id"], nxt=False)
    starts = (
        F.col("prev_ts").isNull()
        | (F.col("prev_cell_id") != F.col("cell_id"))
        | (micros_between("prev_ts", "ts") > F.lit(int(max_gap_s) * US_PER_S))
    )
    flagged = n.withColumn("_start", starts.cast("bigint"))
    numbered = seq.with_running_sum(flagged, "_start", "visit_seq")
    visits = numbered.groupBy("subscriber_id", "visit_seq").agg(
        F.min(F.struct("ts", "cell_id", "lon", "lat", "zone_id", seq.BUCKET)).alias("_f"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_records"),
    )
    return materialize(visits.select(
        "subscriber_id", "visit_seq",
        F.col("_f.cell_id").alias("cell_id"), F.col("_f.lon").alias("lon"),
        F.col("_f.lat").alias("lat"), F.col("_f.zone_id").alias("zone_id"),
        F.col("_f.ts").alias("start_ts"), "end_ts",
        micros_between(F.col("_f.ts"), F.col("end_ts")).alias("duration_us"),
        "n_records",
        *([F.col(f"_f.{seq.BUCKET}").alias(seq.BUCKET)] if keep_bucket else []),
    ))


def detect_stays(visits: DataFrame, min_duration_s: int = 900, keep_bucket: bool = False) -> DataFrame:
    """Visits lasting at least ``min_duration_s``; ``visit_seq`` keeps its number."""
    cols = VISIT_COLUMNS + ([seq.BUCKET] if keep_bucket and seq.BUCKET in visits.columns else [])
    return visits.where(F.col("duration_us") >= F.lit(int(min_duration_s) * US_PER_S)).select(*cols)


def extract_trips(stays: DataFrame, max_duration_s: int = 14400) -> DataFrame:
    """Trips between consecutive stays at different cells.

    Each stay pairs only with the subscriber's next stay; it is a trip when the
    cells differ and the next stay starts at most ``max_duration_s`` after this
    one ends. A subscriber has at most a few dozen stays a day, so this is
    balanced however active the subscriber is.
    """
    b = stays if seq.BUCKET in stays.columns else seq.uncut(stays)
    n = seq.with_neighbours(b, ["cell_id", "lon", "lat", "zone_id", "start_ts"], prev=False,
                            order=("visit_seq",))
    gap = micros_between("end_ts", "next_start_ts")
    trips = n.where(
        F.col("next_visit_seq").isNotNull()
        & (F.col("next_cell_id") != F.col("cell_id"))
        & (gap <= F.lit(int(max_duration_s) * US_PER_S))
    )
    return trips.select(
        "subscriber_id",
        F.col("cell_id").alias("origin_cell"), F.col("next_cell_id").alias("dest_cell"),
        F.col("zone_id").alias("origin_zone"), F.col("next_zone_id").alias("dest_zone"),
        F.col("end_ts").alias("depart_ts"), F.col("next_start_ts").alias("arrive_ts"),
        haversine_m("lon", "lat", "next_lon", "next_lat").alias("distance_m"),
    ).select(*TRIP_COLUMNS)


def positions_at(clean: DataFrame, slot_s: int = 3600, max_age_s: int = 3600) -> DataFrame:
    """Each subscriber's latest recent record at every slot boundary.

    Boundaries are multiples of ``slot_s`` from the epoch. A record is the
    latest one for the boundaries in [ts, next record's ts) and counts while the
    boundary is before ts + ``max_age_s``; each record is expanded into exactly
    those boundaries, an as-of lookup without a range join.
    """
    n = seq.with_neighbours(_bucketed(clean), [], prev=False)
    width = int(slot_s) * US_PER_S
    t0 = epoch_us("ts")
    first = (-F.floor(-t0 / F.lit(width))).cast("bigint") * F.lit(width)
    limit = t0 + F.lit(int(max_age_s) * US_PER_S)
    end = F.when(F.col("next_ts").isNull(), limit).otherwise(F.least(limit, epoch_us("next_ts")))
    last = end - F.lit(1)
    slots = F.when(first <= last, F.sequence(first, last, F.lit(width).cast("bigint")))
    return (
        n.withColumn("_slot", F.explode(slots))
        .select(from_epoch_us(F.col("_slot")).alias("slot_ts"), "subscriber_id", "record_id", "cell_id", "zone_id")
    )

