"""Declared schemas of the input tables and of the main intermediate tables."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "array<struct<lon:double,lat:double>>": T.ArrayType(
        T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
    ),
}


def _schema(ddl: str) -> T.StructType:
    """A StructType from ``name type, ...`` (the flat types used by the tables)."""
    fields = []
    for part in ddl.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()]))
    return T.StructType(fields)


SIGNALS = _schema(
    "record_id bigint, subscriber_id bigint, ts timestamp_ntz, cell_id bigint, "
    "event_type string, received_ts timestamp_ntz"
)
CELLS = _schema(
    "cell_id bigint, site_id bigint, radio string, lac int, ci int, lon double, lat double, azimuth int"
)
ZONES = _schema(
    "zone_id bigint, district_id bigint, zone_name string, population bigint, "
    "ring array<struct<lon:double,lat:double>>"
)
CELL_UPDATES = _schema(
    "change_id bigint, cell_id bigint, change_ts timestamp_ntz, action string, lon double, "
    "lat double, lac int, ci int, radio string, azimuth int"
)
SUBSCRIBERS = _schema(
    "subscriber_id bigint, segment string, plan string, device string, activated_on date, "
    "age_band string, billing_district_id bigint"
)
FEED_LINES = _schema(
    "line_id bigint, src_file string, msisdn string, evt_time string, lac string, ci string, "
    "evt string, probe string"
)
TRAVEL_SURVEY = _schema(
    "survey_id bigint, subscriber_id bigint, survey_date date, home_zone_id bigint, "
    "work_zone_id bigint, main_mode string, n_trips int, weight double"
)
COMMUTE_PANEL = _schema("answer_id bigint, subscriber_id bigint, answered_at timestamp_ntz, commute_mode string")

INPUTS = {
    "signals": SIGNALS,
    "cells": CELLS,
    "zones": ZONES,
    "cell_updates": CELL_UPDATES,
    "subscribers": SUBSCRIBERS,
    "feed_lines": FEED_LINES,
    "travel_survey": TRAVEL_SURVEY,
    "commute_panel": COMMUTE_PANEL,
}

LOCATED_COLUMNS = [
    "record_id", "subscriber_id", "ts", "cell_id", "event_type", "lon", "lat", "zone_id",
]
VISIT_COLUMNS = [
    "subscriber_id", "visit_seq", "cell_id", "lon", "lat", "zone_id", "start_ts", "end_ts",
    "duration_us", "n_records",
]
TRIP_COLUMNS = [
    "subscriber_id", "origin_cell", "dest_cell", "origin_zone", "dest_zone", "depart_ts",
    "arrive_ts", "distance_m",
]
ANCHOR_COLUMNS = ["subscriber_id", "home_cell", "home_zone", "work_cell", "work_zone"]
