"""Parquet tables of one data folder.

A folder holds one ``<name>.parquet`` per table (signals, cells, zones,
cell_updates, subscribers, feed_lines, travel_survey, commute_panel). Timestamps are stored
without a time zone, so Spark reads them as ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow import schemas

TABLES = ("signals", "cells", "zones", "cell_updates", "subscribers", "feed_lines", "travel_survey",
          "commute_panel")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (columns in declared order)."""
    df = spark.read.parquet(table_path(folder, name))
    schema = schemas.INPUTS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def load_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {n: load_table(spark, folder, n) for n in names}
