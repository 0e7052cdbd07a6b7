"""Rhythms of cells over time: lasting changes of their share of traffic, and kinds of area by daily activity."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.timefn import epoch_us, floor_ts, from_epoch_us, is_night, is_weekday
from cellflow.session import materialize

SLOTS = 48


def cell_hours(located: DataFrame) -> DataFrame:
    """Distinct subscribers per cell and clock hour: ``cell_id, bucket_ts, n_subscribers``."""
    seen = located.groupBy("cell_id", floor_ts("ts", 3600).alias("bucket_ts"), "subscriber_id").agg(F.lit(1))
    return seen.groupBy("cell_id", "bucket_ts").agg(F.count(F.lit(1)).alias("n_subscribers"))


def best_division(own: np.ndarray, everyone: np.ndarray, min_hours: int, penalty: float) -> list[int]:
    """Positions at which to divide the hours so that each stretch has a steady share.

    A stretch with ``a`` of ``b`` people scores ``a * ln(a / b)``, and every
    boundary costs ``penalty``. The best division of the first ``t`` hours ends
    with some last stretch after a best division of the hours before it.
    """
    n = len(own)
    a, b = (np.concatenate(([0.0], np.cumsum(x, dtype=np.float64))) for x in (own, everyone))
    best, previous = np.full(n + 1, -np.inf), np.zeros(n + 1, dtype=np.int64)
    best[0] = penalty  # the first stretch has no boundary before it
    # Only ends that leave room for another stretch, and the very end, are needed.
    for t in [*range(min_hours, n - min_hours + 1), n]:
        starts = np.concatenate(([0], np.arange(min_hours, t - min_hours + 1)))
        people = a[t] - a[starts]
        share = np.where(people > 0, people, 1) / np.where(people > 0, b[t] - b[starts], 1)
        score = best[starts] + people * np.log(share) - penalty
        last = int(np.argmax(score))
        best[t], previous[t] = score[last], starts[last]
    cuts, t = [], int(previous[n])
    while t:
        cuts.append(t)
        t = int(previous[t])
    return cuts[::-1]


def cell_level_shifts(hours: DataFrame, min_hours: int = 168, penalty: float = 10.0) -> DataFrame:
    """When a cell's share of all subscribers changed for good: ``cell_id, shift_ts, share_before, share_after``.

    ``hours`` comes from :func:`cell_hours`. Shares are of the sum over all
    cells, so a holiday or a growing network shifts no cell. Levels last at
    least ``min_hours`` hours; a higher ``penalty`` asks for clearer changes.
    An hour without a row counts as nobody at that cell. One task sees one
    cell's hours, and the network's totals are one number per hour.
    """
    hours = materialize(hours.select("cell_id", epoch_us("bucket_ts").alias("us"), "n_subscribers"))
    totals = hours.groupBy("us").agg(F.sum("n_subscribers").alias("n")).orderBy("us").toPandas()
    times, everyone = totals["us"].to_numpy(np.int64), totals["n"].to_numpy(np.float64)

    def shifts(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = np.zeros(len(times))
        own[np.searchsorted(times, rows["us"])] = rows["n_subscribers"]
        cuts = best_division(own, everyone, min_hours, penalty)
        edges = [0, *cuts, len(times)]
        share = [own[i:j].sum() / everyone[i:j].sum() for i, j in zip(edges, edges[1:])]
        return pd.DataFrame({"cell_id": np.full(len(cuts), key[0], np.int64), "us": times[cuts],
                             "share_before": share[:-1], "share_after": share[1:]})

    found = hours.groupBy("cell_id").applyInPandas(shifts, "cell_id long, us long, share_before double, share_after double")
    return found.select("cell_id", from_epoch_us("us").alias("shift_ts"), "share_before", "share_after")


def cell_land_use(hours: DataFrame, k: int = 5, starts: int = 8) -> DataFrame:
    """Cells sorted into ``k`` kinds of area by when people are there: ``cell_id, activity, class_id``.

    ``hours`` comes from :func:`cell_hours`. A cell's profile is how its activity
    spreads over the hours of the day, working days and weekends apart. Busy
    cells weigh more in the profile of their class. Class 1 is the one with the
    largest share at night (homes), the last one that with the smallest. The
    closest of ``starts`` clusterings is taken; fewer different profiles than
    ``k`` give fewer classes.
    """
    n, slot = F.col("n_subscribers"), F.hour("bucket_ts") + F.when(is_weekday("bucket_ts"), 0).otherwise(24)
    by_slot = hours.withColumn("_slot", slot).groupBy("cell_id").agg(
        F.sum(n).alias("activity"), F.sum(F.when(is_night("bucket_ts"), n).otherwise(0)).alias("_night"),
        F.array(*(F.sum(F.when(F.col("_slot") == i, n).otherwise(0)) for i in range(SLOTS))).alias("_slots"))
    cells = materialize(by_slot.withColumn("_profile", F.transform("_slots", lambda x: x / F.col("activity"))).drop("_slots"))
    if cells.isEmpty():
        return cells.select("cell_id", "activity", F.lit(1).alias("class_id"))
    points = cells.withColumn("_point", array_to_vector("_profile")).drop("_profile")
    # The "row" solver also accepts fewer different points than classes.
    means = KMeans(k=k, featuresCol="_point", weightCol="activity", predictionCol="_class", maxIter=500, tol=1e-12, solver="row")
    models = [means.copy({means.seed: seed}).fit(points) for seed in range(starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    classed = best.transform(points)
    night = classed.groupBy("_class").agg((F.sum("_night") / F.sum("activity")).alias("_share"))
    # One row per class.
    numbers = night.select("_class", F.row_number().over(Window.orderBy(F.desc("_share"), "_class")).alias("class_id"))
    return classed.join(F.broadcast(numbers), "_class").select("cell_id", "activity", "class_id")
