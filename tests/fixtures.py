"""Small hand-built inputs: a grid of cells, square zones and short trajectories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cellflow import schemas

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def grid_cells(spark: SparkSession) -> DataFrame:
    """Cells 0-99 on a 10 x 10 grid 0.01 degrees apart, plus a remote cell 100
    and a cell 101 without a position."""
    rows = []
    for c in range(100):
        rows.append((c, c // 256, "4G", 1, c, 116 + (c % 10) * 0.01, 40 + (c // 10) * 0.01, None))
    rows.append((100, 0, "4G", 1, 100, 117.0, 41.0, None))
    rows.append((101, 0, "4G", 1, 101, None, None, None))
    return spark.createDataFrame(rows, schemas.CELLS)


def grid_zones(spark: SparkSession) -> DataFrame:
    """Zones 0-24: squares of 0.02 degrees covering 2 x 2 grid cells; zone 25
    around the remote cell. Rings are closed except zone 3's."""
    rows = []
    for z in range(26):
        if z < 25:
            x0, y0 = 115.995 + (z % 5) * 0.02, 39.995 + (z // 5) * 0.02
        else:
            x0, y0 = 116.99, 40.99
        ring = [(x0, y0), (x0 + 0.02, y0), (x0 + 0.02, y0 + 0.02), (x0, y0 + 0.02)]
        if z != 3:
            ring.append((x0, y0))
        rows.append((z, z // 5, f"zone {z}", 1000 + 100 * z, [{"lon": a, "lat": b} for a, b in ring]))
    return spark.createDataFrame(rows, schemas.ZONES)


def trajectory(spark: SparkSession, points: list[tuple[int, float]], subscriber: int = 1,
               start_id: int = 1) -> DataFrame:
    """Signals of one subscriber: ``(cell_id, minutes after T0)`` per record."""
    rows = []
    for k, (cell, minutes) in enumerate(points):
        ts = T0 + dt.timedelta(minutes=minutes)
        rows.append((start_id + k, subscriber, ts, cell, "data", ts + dt.timedelta(seconds=5)))
    return spark.createDataFrame(rows, schemas.SIGNALS)
