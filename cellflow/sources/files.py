"""Reading a user's own raw record files into the record layout."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.timefn import from_epoch_us

IDS = ("record_id", "subscriber_id", "cell_id")


def _exact_shape(time_format: str) -> str:
    """A pattern for texts of the same form as ``time_format``: as many digits as letters."""
    parts = re.findall(r"'([^']*)'|(([A-Za-z])\3*)|(.)", time_format)
    return "^" + "".join(
        f"[0-9]{{{len(run)}}}" if run and (len(run) < 3 or letter in "yuS") else ".+" if run else re.escape(quoted or other)
        for quoted, run, letter, other in parts) + "$"


def _time(text: Column, time_format: str) -> Column:
    # Read as an instant in UTC and turned back into wall-clock time, so the session time zone has no part in it.
    instant = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(time_format + "XXX"))
    return F.when(text.rlike(_exact_shape(time_format)), from_epoch_us(F.unix_micros(instant)))


def read_signal_files(spark: SparkSession, path: str, file_format: str, columns: dict[str, str],
                      time_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Records from CSV (with a header), JSON (one object per line) or Parquet files.

    ``columns`` maps ``record_id, subscriber_id, ts, cell_id, event_type`` to the
    files' own column names. Ids are ASCII digits with an optional sign, times
    have exactly the form ``time_format``; white space around them is ignored and
    anything else becomes null, for :func:`cellflow.operators.cleaning.validate`
    to name. ``event_type`` stays as it is, but empty text becomes null. No row is
    dropped. A CSV record takes one line, so that large files can be split.
    """
    if file_format == "csv":
        raw = spark.read.option("header", True).option("escape", '"').csv(path)
    elif file_format == "json":
        raw = spark.read.schema(", ".join(f"`{name}` string" for name in dict.fromkeys(columns.values()))).json(path)
    elif file_format == "parquet":
        raw = spark.read.parquet(path)
    else:
        raise ValueError(f"unknown file format {file_format!r}; csv, json and parquet can be read")

    def text(name: str) -> Column:
        return F.regexp_replace(raw[columns[name]].cast("string"), r"^\s+|\s+$", "")

    typed_time = dict(raw.dtypes)[columns["ts"]].startswith("timestamp")
    ids = {name: F.when(text(name).rlike(r"^[+-]?[0-9]+$"), text(name).try_cast("bigint")) for name in IDS}
    return raw.select(
        ids["record_id"].alias("record_id"), ids["subscriber_id"].alias("subscriber_id"),
        (raw[columns["ts"]].cast("timestamp_ntz") if typed_time else _time(text("ts"), time_format)).alias("ts"),
        ids["cell_id"].alias("cell_id"), F.nullif(raw[columns["event_type"]].cast("string"), F.lit("")).alias("event_type"),
    )
