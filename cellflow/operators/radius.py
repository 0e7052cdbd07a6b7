"""Stays within a radius, so that a person between two cells is not split into false trips.

A subscriber's records are taken in order. A group begins at a record, its anchor,
and holds the following ones up to the first that is farther from the anchor than
the radius; that one begins the next group. So where a group begins depends on all
records before it. To work on many parts of one subscriber's records at once, each
time bucket first works out which anchor it leaves behind for every anchor it could
be entered with: the entering anchor lasts until the first place in the bucket that
is too far from it, and from there on everything is settled. These short summaries
are then walked through in order, which gives every bucket its true first anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.geo import EARTH_RADIUS_M
from cellflow.functions.timefn import US_PER_S, micros_between
from cellflow.operators import sequence as seq
from cellflow.session import materialize

Place = tuple[float, float]
PLACES = pa.list_(pa.struct([(name, pa.float64()) for name in ("lon", "lat", "left_lon", "left_lat")]))


def distance_m(a: Place, b: Place) -> float:
    """Haversine distance like :func:`cellflow.functions.geo.haversine_m`."""
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(b[0]) - math.radians(a[0])) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def leaving_anchors(points: list[Place], radius_m: float) -> list[tuple[Place, Place]]:
    """The different places of a bucket in order of appearance, each with the last
    anchor if a group begins where the place first appears."""
    places = list(dict.fromkeys(points))
    number = {place: i for i, place in enumerate(places)}
    at = np.array([number[p] for p in points])
    beyond: dict[int, np.ndarray] = {}
    last: dict[int, int] = {}

    def following(i: int) -> int | None:
        anchor = int(at[i])
        if anchor not in beyond:
            far = np.array([distance_m(places[anchor], p) > radius_m for p in places])
            beyond[anchor] = np.flatnonzero(far[at])
        k = int(np.searchsorted(beyond[anchor], i))
        return int(beyond[anchor][k]) if k < len(beyond[anchor]) else None

    out = []
    for place, first in zip(places, np.unique(at, return_index=True)[1].tolist()):
        path, i = [], first
        while i is not None and i not in last:
            path.append(i)
            i = following(i)
        end = last[i] if i is not None else int(at[path[-1]])
        last.update(dict.fromkeys(path, end))
        out.append((place, places[end]))
    return out


def _summaries(records: DataFrame, radius_m: float) -> DataFrame:
    """One row per bucket with its places and the anchors that they lead to."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, points = None, []

        def row() -> pa.RecordBatch:
            found = [{"lon": p[0], "lat": p[1], "left_lon": q[0], "left_lat": q[1]} for p, q in leaving_anchors(points, radius_m)]
            return pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]], pa.int64()), pa.array([found], PLACES)], [seq.KEY, seq.BUCKET, "places"])

        for batch in batches:
            for who, bucket, lon, lat in zip(*(batch[c].to_pylist() for c in (seq.KEY, seq.BUCKET, "lon", "lat"))):
                if (who, bucket) != key:
                    if points:
                        yield row()
                    key, points = (who, bucket), []
                points.append((lon, lat))
        if points:
            yield row()

    who = records.schema[seq.KEY].dataType.simpleString()
    return _in_order(records).mapInArrow(summarise, f"{seq.KEY} {who}, {seq.BUCKET} long, "
                                          "places array<struct<lon:double, lat:double, left_lon:double, left_lat:double>>")


def _in_order(records: DataFrame) -> DataFrame:
    return records.repartition(seq.KEY, seq.BUCKET).sortWithinPartitions(seq.KEY, seq.BUCKET, *seq.ORDER)


def _first_anchors(summaries: DataFrame, radius_m: float) -> DataFrame:
    """The anchor (``anchor_lon, anchor_lat``) with which each bucket is entered; null for a subscriber's first."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, anchor = None, None
        for batch in batches:
            entered = []
            for who, places in zip(batch[seq.KEY].to_pylist(), batch["places"].to_pylist()):
                if who != current:
                    current, anchor = who, None
                entered.append(anchor)
                for p in places:
                    if anchor is None or distance_m(anchor, (p["lon"], p["lat"])) > radius_m:
                        anchor = (p["left_lon"], p["left_lat"])
                        break
            lon, lat = ([a and a[i] for a in entered] for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch[seq.KEY], batch[seq.BUCKET], pa.array(lon, pa.float64()), pa.array(lat, pa.float64())],
                                             [seq.KEY, seq.BUCKET, "anchor_lon", "anchor_lat"])

    who = summaries.schema[seq.KEY].dataType.simpleString()
    ordered = summaries.repartition(seq.KEY).sortWithinPartitions(seq.KEY, seq.BUCKET)
    return ordered.mapInArrow(walk, f"{seq.KEY} {who}, {seq.BUCKET} long, anchor_lon double, anchor_lat double")


def _with_begins(records: DataFrame, radius_m: float) -> DataFrame:
    """Flag the records that begin a group, from the anchor that each bucket is entered with."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, anchor, near = None, None, {}
        for batch in batches:
            begins = []
            names = (seq.KEY, seq.BUCKET, "lon", "lat", "anchor_lon", "anchor_lat")
            for who, bucket, lon, lat, anchor_lon, anchor_lat in zip(*(batch[c].to_pylist() for c in names)):
                if (who, bucket) != key:
                    key, anchor, near = (who, bucket), None if anchor_lon is None else (anchor_lon, anchor_lat), {}
                place = (lon, lat)
                if anchor is not None and place not in near:
                    near[place] = distance_m(anchor, place) <= radius_m
                starts = anchor is None or not near[place]
                if starts:
                    anchor, near = place, {place: True}
                begins.append(int(starts))
            kept = batch.select([c for c in batch.schema.names if not c.startswith("anchor_")])
            yield kept.append_column("_begins", pa.array(begins, pa.int64()))

    schema = records.drop("anchor_lon", "anchor_lat").schema.add("_begins", "long")
    return _in_order(records).mapInArrow(scan, schema)


def radius_stays(clean: DataFrame, radius_m: float = 500.0, min_duration_s: int = 900) -> DataFrame:
    """Stays of at least ``min_duration_s`` during which a person keeps within ``radius_m`` of where it began.

    ``stay_seq`` numbers a subscriber's stays from 1; ``lon`` and ``lat`` are the
    means over the stay's records and ``n_cells`` counts its different cells.
    ``clean`` must carry ``_bucket``; the choice of buckets never changes a result.
    """
    # Read three times below.
    records = materialize(clean.select(seq.KEY, seq.BUCKET, *seq.ORDER, "cell_id", "lon", "lat"))
    anchors = _first_anchors(_summaries(records, radius_m), radius_m)
    grouped = seq.with_running_sum(_with_begins(records.join(anchors, [seq.KEY, seq.BUCKET]), radius_m), "_begins", "_group")
    per_cell = grouped.groupBy(seq.KEY, "_group", "cell_id").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n"),
        F.sum("lon").alias("lon"), F.sum("lat").alias("lat"))
    groups = per_cell.groupBy(seq.KEY, "_group").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("n").alias("n_records"),
        F.count(F.lit(1)).alias("n_cells"), (F.sum("lon") / F.sum("n")).alias("lon"), (F.sum("lat") / F.sum("n")).alias("lat"))
    stays = groups.where(micros_between("start_ts", "end_ts") >= F.lit(int(min_duration_s) * US_PER_S))
    number = F.row_number().over(Window.partitionBy(seq.KEY).orderBy("_group")).cast("bigint")
    return stays.select(seq.KEY, number.alias("stay_seq"), "start_ts", "end_ts", "n_records", "n_cells", "lon", "lat")
