"""Sharing data about people: how far stays single them out, and matrices that protect everyone in them."""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from secrets import SystemRandom

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.operators.joins import broadcast_if_small

LEVELS = ["cell", "zone", "district"]


def reidentification_risk(stays: DataFrame, zones: DataFrame, max_places: int = 3, crowd: int = 15) -> DataFrame:
    """How many subscribers their ``k`` main places single out, per place level and ``k``.

    A subscriber's places are ranked by stay time (ties to the smaller id), and
    the set of the first ``k`` is their signature. ``n_unique`` signatures
    belong to one subscriber only; ``n_small`` counts the subscribers who share
    theirs with fewer than ``crowd`` people, themselves included. Every level
    and ``k`` up to ``max_places`` has a row, also without any subscriber.
    """
    districts = broadcast_if_small(zones.select("zone_id", "district_id"))
    places = stays.join(districts, "zone_id", "left").select(
        "subscriber_id", "duration_us",
        F.explode(F.array(*[F.struct(F.lit(level).alias("level"), F.col(f"{level}_id").alias("place"))
                            for level in LEVELS])).alias("_p"),
    ).select("subscriber_id", "duration_us", "_p.*").where(F.col("place").isNotNull())
    time = places.groupBy("level", "subscriber_id", "place").agg(F.sum("duration_us").alias("_t"))
    rank = F.row_number().over(Window.partitionBy("level", "subscriber_id").orderBy(F.desc("_t"), "place"))
    top = time.withColumn("_rank", rank).where(F.col("_rank") <= max_places)
    ranked = top.groupBy("level", "subscriber_id").agg(
        F.array_sort(F.collect_list(F.struct("_rank", "place"))).alias("_top")
    ).select("level", F.transform("_top", lambda p: p["place"]).alias("_top"))
    signatures = ranked.select("level", "_top", F.explode(F.sequence(F.lit(1), F.size("_top"))).alias("k")).groupBy(
        "level", "k", F.array_sort(F.slice("_top", 1, F.col("k"))).alias("_signature")
    ).agg(F.count(F.lit(1)).alias("_n"))
    counts = signatures.groupBy("level", "k").agg(
        F.sum("_n").alias("n_subscribers"),
        F.count(F.when(F.col("_n") == 1, 1)).alias("n_unique"),
        F.sum(F.when(F.col("_n") < crowd, F.col("_n")).otherwise(0)).alias("n_small"),
    )
    grid = stays.sparkSession.createDataFrame(
        [(level, k) for level in LEVELS for k in range(1, max_places + 1)], "level string, k int")
    return grid.join(counts, ["level", "k"], "left").fillna(0, ["n_subscribers", "n_unique", "n_small"]).withColumn(
        "share_unique", F.try_divide("n_unique", "n_subscribers"))


def bounded_od_matrix(trips: DataFrame, zones: DataFrame, max_trips: float = 20.0) -> DataFrame:
    """Trips between all zones, where nobody adds more than ``max_trips`` in total: ``origin_zone, dest_zone, bounded``.

    Each trip of a subscriber with n trips weighs ``min(1, max_trips / n)``. Trips
    from or to a zone that is not in ``zones`` are left out first. Pairs of zones
    without trips have 0. Subscribers' trips are counted per pair before anything
    else, so one with very many of them is not gathered in one place.
    """
    names = [r["zone_id"] for r in zones.select("zone_id").distinct().collect()]
    every = zones.select(F.col("zone_id").alias("origin_zone")).distinct().select(
        "origin_zone", F.explode(F.lit(names).cast("array<bigint>")).alias("dest_zone"))
    known = trips.join(broadcast_if_small(every), ["origin_zone", "dest_zone"], "left_semi")
    own = known.groupBy("subscriber_id", "origin_zone", "dest_zone").agg(F.count(F.lit(1)).alias("_n"))
    total = own.groupBy("subscriber_id").agg(F.sum("_n").alias("_total"))
    weight = F.col("_n") * F.least(F.lit(1.0), F.lit(float(max_trips)) / F.col("_total"))
    sums = own.join(total, "subscriber_id").groupBy("origin_zone", "dest_zone").agg(F.sum(weight).alias("bounded"))
    return every.join(sums, ["origin_zone", "dest_zone"], "left").fillna(0.0, ["bounded"])


def add_laplace_noise(counts: DataFrame, col: str, scale: float, out: str) -> DataFrame:
    """Replace ``col`` by ``out``: its value plus Laplace noise of the given scale, drawn anew for each row.

    The noise comes from the operating system's secure source, so neither the
    data nor this code nor earlier results tell it. Every evaluation draws again:
    write the result once and publish only that, or the noise averages out.
    """
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = SystemRandom()
        for batch in batches:
            noise = [scale * (log(1 - source.random()) - log(1 - source.random())) for _ in range(len(batch))]
            noisy = pa.array([v + e for v, e in zip(batch[col].to_pylist(), noise)], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), noisy], [*kept, out])

    kept = [c for c in counts.columns if c != col]
    return counts.mapInArrow(draw, counts.select(*kept).schema.add(out, "double"))
