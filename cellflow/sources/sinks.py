"""Writing results: whole tables and tables partitioned by date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_by_date(df: DataFrame, path: str, ts_col: str | None = None, date_col: str = "date") -> None:
    """Write Parquet partitioned by ``date_col`` (derived from ``ts_col`` if given).

    Dynamic partition overwrite: a run replaces exactly the dates present in
    ``df`` and leaves the other dates of the table as they were, so rerunning a
    job for some days is safe and repeatable. Rows are brought together by date
    first, so a date has few files; a large date is still split over several tasks.
    """
    out = df.withColumn(date_col, F.to_date(ts_col)) if ts_col else df
    (
        out.hint("rebalance", F.col(date_col)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Write Parquet, replacing the previous contents of ``path``."""
    df.write.mode("overwrite").parquet(path)
