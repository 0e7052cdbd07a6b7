"""Parsing the raw text export of the legacy interface probe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.operators.cleaning import deduplicate
from cellflow.operators.joins import broadcast_if_small

# Event codes of the legacy probe and the record event types they stand for.
EVENT_CODES = {
    "MOC": "call_out",
    "MTC": "call_in",
    "SMS": "sms",
    "GPRS": "data",
    "HO": "handover",
    "LU": "location_update",
    "PLU": "periodic_update",
    "ATT": "attach",
    "DET": "detach",
}

RAW_COLUMNS = ["msisdn", "evt_time", "lac", "ci", "evt", "probe"]

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _strip(c: str) -> F.Column:
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def _parse_time(s: F.Column) -> F.Column:
    """A ``timestamp_ntz`` from ``yyyy-MM-dd HH:mm:ss`` text, null unless the
    text has exactly that form and names a real date and time."""
    def part(start: int, length: int) -> F.Column:
        return F.substring(s, start, length).try_cast("int")

    sec = part(18, 2)
    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), sec)
    return F.when(s.rlike(TIME_PATTERN) & (sec < 60), made)


def parse_feed_lines(feed_lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Every line with its raw text, the parsed ``subscriber_id, ts, cell_id,
    event_type`` and ``reject_reason`` (first of bad_subscriber, bad_ts,
    unknown_cell; null if kept)."""
    msisdn = _strip("msisdn")
    sub = F.when(msisdn.rlike(r"^[0-9]{1,19}$"), msisdn.try_cast("bigint"))
    lac, ci = _strip("lac"), _strip("ci")
    codes = F.create_map(*[F.lit(x) for kv in EVENT_CODES.items() for x in kv])
    parsed = feed_lines.select(
        "line_id", "src_file", *RAW_COLUMNS,
        sub.alias("subscriber_id"),
        _parse_time(_strip("evt_time")).alias("ts"),
        F.when(lac.rlike(r"^[0-9]+$"), lac.try_cast("int")).alias("_lac"),
        F.when(ci.rlike(r"^[0-9]+$"), ci.try_cast("int")).alias("_ci"),
        F.element_at(codes, F.upper(_strip("evt"))).alias("event_type"),
    )
    inventory = broadcast_if_small(cells.select(F.col("lac").alias("_lac"), F.col("ci").alias("_ci"), "cell_id"))
    located = parsed.join(inventory, ["_lac", "_ci"], "left").drop("_lac", "_ci")
    reason = (
        F.when(F.col("subscriber_id").isNull(), F.lit("bad_subscriber"))
        .when(F.col("ts").isNull(), F.lit("bad_ts"))
        .when(F.col("cell_id").isNull(), F.lit("unknown_cell"))
    )
    return located.withColumn("reject_reason", reason)


def feed_records(parsed: DataFrame) -> DataFrame:
    """Kept lines in the record layout, one per (subscriber, time, cell): the
    smallest line_id. ``record_id`` is the line_id."""
    kept = parsed.where(F.col("reject_reason").isNull()).select(
        F.col("line_id").alias("record_id"), "subscriber_id", "ts", "cell_id", "event_type", "src_file"
    )
    return deduplicate(kept)
