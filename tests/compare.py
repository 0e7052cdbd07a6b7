"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from cellflow.sources.tables import TABLES, table_path


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def _normal(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _normal(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    rows = [tuple(_normal(v) for v in r) for r in pdf.itertuples(index=False, name=None)]

    def key(r):
        return tuple((v is None, round(v, 6) if isinstance(v, float) else v if v is not None else 0) for v in r)

    return sorted(rows, key=lambda r: tuple(str(k) for k in key(r)))


def assert_same(spark_df, con, sql: str, rel_tol: float = 1e-9, abs_tol: float = 1e-6) -> int:
    """Assert the Spark DataFrame and the SQL result hold the same multiset of rows."""
    columns = spark_df.columns
    left = _rows(spark_df.toPandas(), columns)
    expected = con.execute(sql).df()
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    right = _rows(expected, columns)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        for x, y, c in zip(a, b, columns):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, a, b)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=abs_tol), (c, a, b)
            else:
                assert x == y, (c, a, b)
    return len(left)
