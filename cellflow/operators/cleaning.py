"""Cleaning of raw signaling records.

The chain is validate -> deduplicate -> locate -> remove drift -> suppress
ping-pong (:func:`clean_signals`). Every step is a DataFrame plan; the ordered
steps use the skew-safe helpers of :mod:`cellflow.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.geo import haversine_m
from cellflow.functions.timefn import micros_between
from cellflow.operators import sequence as seq
from cellflow.operators.joins import broadcast_if_small
from cellflow.schemas import LOCATED_COLUMNS

SIGNAL_COLUMNS = ["record_id", "subscriber_id", "ts", "cell_id", "event_type", "received_ts"]
DEDUP_KEY = ["subscriber_id", "ts", "cell_id"]


def reject_reason() -> F.Column:
    """The first reason a record is unusable, or null."""
    return (
        F.when(F.col("subscriber_id").isNull(), F.lit("null_subscriber"))
        .when(F.col("ts").isNull(), F.lit("null_ts"))
        .when(F.col("cell_id").isNull(), F.lit("null_cell"))
    )


def validate(signals: DataFrame) -> DataFrame:
    """Every row unchanged plus ``reject_reason`` (null for usable rows)."""
    return signals.withColumn("reject_reason", reject_reason())


def valid_rows(signals: DataFrame) -> DataFrame:
    """Rows with subscriber, time and cell all present."""
    return signals.where(
        F.col("subscriber_id").isNotNull() & F.col("ts").isNotNull() & F.col("cell_id").isNotNull()
    )


def deduplicate(signals: DataFrame, key=DEDUP_KEY, order: str = "record_id") -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` value.

    An aggregation (map-side combined) rather than a window, so a key repeated
    many times never lands whole in one task.
    """
    others = [c for c in signals.columns if c not in key and c != order]
    picked = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_m")
    out = signals.groupBy(*key).agg(picked)
    return out.select(*[F.col(c) for c in key], "_m.*").select(*signals.columns)


def deduplicate_in_buckets(valid: DataFrame, split_rows: int = seq.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """The rows of :func:`deduplicate` with ``_bucket``, placed so that ordered steps need no further exchange."""
    bucketed = seq.assign_buckets(valid, source=valid.select("subscriber_id", "ts"), split_rows=split_rows)
    # Rows with one record_id are equal. Ordering by nothing else lets columns that no later step reads stay behind.
    copies = Window.partitionBy(*DEDUP_KEY, seq.BUCKET).orderBy("record_id")
    numbered = bucketed.repartition(*seq.together(bucketed)).withColumn("_copy", F.row_number().over(copies))
    return numbered.where(F.col("_copy") == 1).drop("_copy")


def pseudonymize(df: DataFrame, secret: str, col: str = "subscriber_id") -> DataFrame:
    """Replace ``col`` by the hex SHA-256 of ``secret:<decimal id>``; null stays null.

    The mapping depends only on the id and the secret. Hashed traces remain
    re-identifiable from their movement, so published tables should also be
    aggregated and small counts suppressed.
    """
    hashed = F.sha2(F.concat(F.lit(secret + ":"), F.col(col).cast("string")), 256)
    return df.withColumn(col, F.when(F.col(col).isNotNull(), hashed))


def locate(records: DataFrame, cell_dim: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``lon, lat, zone_id`` of the serving cell.

    ``cell_dim`` is :func:`cellflow.operators.zones.cell_dimension` (cells with a
    position). It is broadcast after a size check. ``how="left_anti"`` returns
    the records whose cell has no known position instead.
    """
    dim = broadcast_if_small(cell_dim.select("cell_id", "lon", "lat", "zone_id"))
    if how == "left_anti":
        return records.join(dim, "cell_id", "left_anti").select(*records.columns)
    out = records.join(dim, "cell_id", how)
    return out.select(*records.columns, "lon", "lat", "zone_id")


def unknown_cell_records(signals: DataFrame, cells: DataFrame) -> DataFrame:
    """Rows whose non-null ``cell_id`` is absent from the cell inventory."""
    inventory = broadcast_if_small(cells.select("cell_id"))
    return signals.where(F.col("cell_id").isNotNull()).join(inventory, "cell_id", "left_anti").select(
        *signals.columns
    )


def too_fast(dist_m, dt_us, max_kmh: float) -> F.Column:
    """True when covering ``dist_m`` in ``dt_us`` needs more than ``max_kmh``.

    Written as distance > speed * time, so zero time with any distance is too fast.
    """
    return dist_m > F.lit(float(max_kmh)) * dt_us / F.lit(3.6e6)


def remove_drift(located: DataFrame, max_kmh: float = 200.0) -> DataFrame:
    """Drop isolated position spikes.

    A record with a previous record p and a next record n is dropped when the
    steps p -> it and it -> n are both too fast while p -> n is not. Decisions
    use the original neighbours in one pass; first and last records stay.
    ``located`` must carry ``_bucket`` (see :func:`prepare`).
    """
    n = seq.with_neighbours(located, ["lon", "lat"])
    into = too_fast(haversine_m("prev_lon", "prev_lat", "lon", "lat"),
                    micros_between("prev_ts", "ts"), max_kmh)
    out_of = too_fast(haversine_m("lon", "lat", "next_lon", "next_lat"),
                      micros_between("ts", "next_ts"), max_kmh)
    direct = too_fast(haversine_m("prev_lon", "prev_lat", "next_lon", "next_lat"),
                      micros_between("prev_ts", "next_ts"), max_kmh)
    spike = F.col("prev_ts").isNotNull() & F.col("next_ts").isNotNull() & into & out_of & ~direct
    return n.where(~spike).select(*located.columns)


def suppress_ping_pong(located: DataFrame, max_span_s: int = 600) -> DataFrame:
    """Replace short bounces by the cell the subscriber was really at.

    A record is a bounce when its previous and next records share one cell that
    differs from its own and lie at most ``max_span_s`` apart (original cells).
    A bounce takes cell, position and zone of the latest non-bounce record
    before it; the row count is unchanged. Adds ``orig_cell_id`` and ``is_bounce``.
    """
    n = seq.with_neighbours(located, ["cell_id"])
    bounce = (
        F.col("prev_ts").isNotNull() & F.col("next_ts").isNotNull()
        & (F.col("prev_cell_id") == F.col("next_cell_id"))
        & (F.col("prev_cell_id") != F.col("cell_id"))
        & (micros_between("prev_ts", "next_ts") <= F.lit(int(max_span_s) * 1_000_000))
    )
    flagged = n.withColumn("is_bounce", bounce).select(*located.columns, "is_bounce").withColumn(
        "_settled", ~F.col("is_bounce")
    )
    carried = seq.with_carry(flagged, "_settled", ["cell_id", "lon", "lat", "zone_id"], "_at")
    return carried.select(
        *[c for c in located.columns if c not in ("cell_id", "lon", "lat", "zone_id")],
        F.col("_at.cell_id").alias("cell_id"),
        F.col("_at.lon").alias("lon"),
        F.col("_at.lat").alias("lat"),
        F.col("_at.zone_id").alias("zone_id"),
        F.col("cell_id").alias("orig_cell_id"),
        "is_bounce",
    )


def prepare(signals: DataFrame, cell_dim: DataFrame, split_rows: int = seq.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Valid, deduplicated, located records with their ``_bucket`` column.

    Records are shuffled once, by subscriber (and bucket, where one is cut), before
    they get a position. Copies of a record share its bucket, so neither
    deduplication (the same rule as :func:`deduplicate`) nor the ordered steps of the
    cleaning chain and of visits need a further exchange. Nothing is written in
    between: computing the chain again moves less than writing and moving its result.
    """
    valid = valid_rows(signals).select("record_id", "subscriber_id", "ts", "cell_id", "event_type")
    return locate(deduplicate_in_buckets(valid, split_rows), cell_dim)


def clean_signals(signals: DataFrame, cell_dim: DataFrame, *, max_kmh: float = 200.0,
                  max_span_s: int = 600, split_rows: int = seq.DEFAULT_SPLIT_ROWS,
                  keep_bucket: bool = False) -> DataFrame:
    """The full cleaning chain; one row per kept record with the located columns.

    With ``keep_bucket`` the ``_bucket`` column is kept so later ordered steps
    (visits, steps, positions) reuse it.
    """
    prepared = prepare(signals, cell_dim, split_rows=split_rows)
    kept = remove_drift(prepared, max_kmh=max_kmh)
    cleaned = suppress_ping_pong(kept, max_span_s=max_span_s)
    cols = LOCATED_COLUMNS + ([seq.BUCKET] if keep_bucket else [])
    return cleaned.select(*cols)


def keep_active(records: DataFrame, min_days: int = 7, min_records: int = 50) -> DataFrame:
    """Subscribers seen on at least ``min_days`` dates with ``min_records`` records."""
    per_day = records.groupBy("subscriber_id", F.to_date("ts").alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_day.groupBy("subscriber_id")
        .agg(F.count(F.lit(1)).alias("n_days"), F.sum("_n").alias("n_records"))
        .where((F.col("n_days") >= min_days) & (F.col("n_records") >= min_records))
    )
