"""Per-subscriber measures over stays: anchors, top places, spread, daily patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.geo import haversine_m
from cellflow.functions.timefn import US_PER_S, floor_ts, is_night, is_work_time, micros_between
from cellflow.operators import sequence as seq


def _best_cell(stays: DataFrame, where: F.Column, exclude: DataFrame | None = None,
               exclude_col: str = "home_cell") -> DataFrame:
    """Per subscriber, the cell with the largest summed stay time among ``where`` stays.

    Ties go to the smaller cell_id. Implemented as two aggregations (per cell,
    then ``max`` of a (time, -cell) struct per subscriber), both map-side combined.
    """
    per_cell = stays.where(where).groupBy("subscriber_id", "cell_id", "zone_id").agg(
        F.sum("duration_us").alias("_t")
    )
    if exclude is not None:
        per_cell = (
            per_cell.join(exclude.select("subscriber_id", exclude_col), "subscriber_id", "left")
            .where(F.col(exclude_col).isNull() | (F.col("cell_id") != F.col(exclude_col)))
            .drop(exclude_col)
        )
    best = per_cell.groupBy("subscriber_id").agg(
        F.max(F.struct(F.col("_t"), (-F.col("cell_id")).alias("_neg"), F.col("cell_id"), F.col("zone_id"))).alias("_b")
    )
    return best.select("subscriber_id", F.col("_b.cell_id").alias("cell_id"), F.col("_b.zone_id").alias("zone_id"))


def home_work(stays: DataFrame) -> DataFrame:
    """Home and workplace cells per subscriber with at least one stay.

    Home: the cell with most stay time among stays starting 21:00-06:59.
    Work: likewise among stays starting Monday-Friday 09:00-16:59, leaving out
    the home cell. Null when there is no candidate.
    """
    home = _best_cell(stays, is_night("start_ts")).select(
        "subscriber_id", F.col("cell_id").alias("home_cell"), F.col("zone_id").alias("home_zone")
    )
    work = _best_cell(stays, is_work_time("start_ts"), exclude=home).select(
        "subscriber_id", F.col("cell_id").alias("work_cell"), F.col("zone_id").alias("work_zone")
    )
    subs = stays.select("subscriber_id").distinct()
    return (
        subs.join(home, "subscriber_id", "left")
        .join(work, "subscriber_id", "left")
        .select("subscriber_id", "home_cell", "home_zone", "work_cell", "work_zone")
    )


def top_locations(stays: DataFrame, k: int = 3) -> DataFrame:
    """Each subscriber's ``k`` cells with most stay time, with rank and share.

    The ranking window is per subscriber over their distinct cells, so its size
    is bounded by the cell inventory, not by activity.
    """
    per_cell = stays.groupBy("subscriber_id", "cell_id").agg(F.sum("duration_us").alias("total_us"))
    by_sub = Window.partitionBy("subscriber_id")
    ranked = per_cell.withColumns({
        "rank": F.row_number().over(by_sub.orderBy(F.desc("total_us"), F.asc("cell_id"))),
        "_all": F.sum("total_us").over(by_sub),
    })
    return ranked.where(F.col("rank") <= k).select(
        "subscriber_id", "rank", "cell_id", "total_us",
        F.when(F.col("_all") != 0, F.col("total_us") / F.col("_all")).alias("share"),
    )


def mobility_metrics(stays: DataFrame) -> DataFrame:
    """Distinct cells, radius of gyration and location entropy per subscriber.

    Every stay counts once. The radius of gyration is the root mean squared
    haversine distance of the stays from their mean position; the entropy is
    ``-sum(p * log2(p))`` over the subscriber's share of stays per cell.
    """
    per_cell = stays.groupBy("subscriber_id", "cell_id").agg(F.count(F.lit(1)).alias("_c"))
    n = F.sum("_c").over(Window.partitionBy("subscriber_id"))
    p = F.col("_c") / n
    entropy = per_cell.withColumn("_h", -p * F.log2(p)).groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("_h").alias("_entropy")
    )
    centre = stays.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("n_stays"), F.avg("lon").alias("_clon"), F.avg("lat").alias("_clat")
    )
    spread = (
        stays.select("subscriber_id", "lon", "lat")
        .join(centre, "subscriber_id")
        .groupBy("subscriber_id")
        .agg(F.avg(F.pow(haversine_m("lon", "lat", "_clon", "_clat"), 2)).alias("_msd"))
    )
    return (
        centre.join(entropy, "subscriber_id").join(spread, "subscriber_id")
        .select(
            "subscriber_id", "n_stays", "n_cells",
            F.when(F.col("n_cells") == 1, F.lit(0.0)).otherwise(F.sqrt("_msd")).alias("radius_gyration_m"),
            F.when(F.col("n_cells") == 1, F.lit(0.0)).otherwise(F.col("_entropy")).alias("entropy_bits"),
        )
    )


def daily_chains(stays: DataFrame) -> DataFrame:
    """Count daily movement patterns.

    A subscriber-day's stays, in order, become a chain such as ``1-2-1-3``:
    runs of one cell collapse and each cell is replaced by its order of first
    appearance that day. A day holds at most a few dozen stays (each lasts at
    least the stay threshold), so collecting one day's cells is bounded.
    """
    days = stays.groupBy("subscriber_id", F.to_date("start_ts").alias("_d")).agg(
        F.array_sort(F.collect_list(F.struct("visit_seq", "cell_id"))).alias("_s")
    )
    cells = F.transform("_s", lambda s: s["cell_id"])
    collapsed = F.filter(cells, lambda x, i: (i == 0) | (x != F.element_at(cells, i)))
    chain = F.array_join(
        F.transform(collapsed, lambda x: F.array_position(F.array_distinct(collapsed), x).cast("string")), "-"
    )
    per_sub = days.select("subscriber_id", chain.alias("chain")).groupBy("chain", "subscriber_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_sub.groupBy("chain").agg(
        F.sum("_n").alias("n_subscriber_days"), F.count(F.lit(1)).alias("n_subscribers")
    )


def week_start(ts) -> F.Column:
    """The Monday (date) of the week containing ``ts``."""
    d = F.to_date(ts)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def home_relocation(stays: DataFrame) -> DataFrame:
    """Subscriber-weeks whose home zone differs from the latest earlier known one.

    The home of a week is found by the night rule of :func:`home_work` over that
    week's stays. The comparison window runs per subscriber over weeks only.
    """
    weekly = stays.withColumn("_w", week_start("start_ts"))
    per_cell = weekly.where(is_night("start_ts")).groupBy("subscriber_id", "_w", "cell_id", "zone_id").agg(
        F.sum("duration_us").alias("_t")
    )
    best = per_cell.groupBy("subscriber_id", "_w").agg(
        F.max(F.struct("_t", (-F.col("cell_id")).alias("_neg"), "zone_id")).alias("_b")
    )
    homes = best.select("subscriber_id", F.col("_w").alias("week_start"), F.col("_b.zone_id").alias("new_zone")).where(
        F.col("new_zone").isNotNull()
    )
    w = Window.partitionBy("subscriber_id").orderBy("week_start")
    return (
        homes.withColumn("prev_zone", F.lag("new_zone").over(w))
        .where(F.col("prev_zone").isNotNull() & (F.col("prev_zone") != F.col("new_zone")))
        .select("subscriber_id", "week_start", "prev_zone", "new_zone")
    )


def trip_tours(trips: DataFrame, anchors: DataFrame) -> DataFrame:
    """Home-based tours: from a trip leaving home to the first trip returning home.

    Trips between a tour's end and the next departure from home belong to no
    tour, and a departure without a return before the next departure gives no
    tour. The ordering window runs per subscriber over trips, which follow stays
    of at least the stay threshold, so it is bounded by time, not activity.
    """
    t = trips.join(anchors.where(F.col("home_cell").isNotNull()).select("subscriber_id", "home_cell"), "subscriber_id")
    w = Window.partitionBy("subscriber_id").orderBy("depart_ts")
    t = t.withColumn("_tour", F.sum((F.col("origin_cell") == F.col("home_cell")).cast("int")).over(w))
    t = t.where(F.col("_tour") > 0)
    wt = Window.partitionBy("subscriber_id", "_tour")
    t = t.withColumn(
        "_end", F.min(F.when(F.col("dest_cell") == F.col("home_cell"), F.col("depart_ts"))).over(wt)
    ).where(F.col("_end").isNotNull() & (F.col("depart_ts") <= F.col("_end")))
    return t.groupBy("subscriber_id", "_tour").agg(
        F.min("depart_ts").alias("start_ts"),
        F.max("arrive_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_trips"),
        F.count_distinct(F.when(F.col("dest_cell") != F.col("home_cell"), F.col("dest_cell"))).alias("n_places"),
    ).drop("_tour")


def observation_gaps(records: DataFrame) -> DataFrame:
    """Per subscriber: records, longest silence, active hours and observed span.

    ``records`` must carry ``_bucket`` (see :mod:`cellflow.operators.sequence`).
    """
    n = seq.with_neighbours(records, [], nxt=False)
    gap = micros_between("prev_ts", "ts")
    per_hour = n.groupBy("subscriber_id", floor_ts("ts", 3600).alias("_h")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(gap).alias("_g"), F.min("ts").alias("_f"), F.max("ts").alias("_l")
    )
    out = per_hour.groupBy("subscriber_id").agg(
        F.sum("_n").alias("n_records"),
        F.max("_g").alias("_g"),
        F.count(F.lit(1)).alias("n_hours_active"),
        F.min("_f").alias("_f"),
        F.max("_l").alias("_l"),
    )
    return out.select(
        "subscriber_id", "n_records",
        F.coalesce(F.floor(F.col("_g") / F.lit(US_PER_S)).cast("bigint"), F.lit(0).cast("bigint")).alias("longest_gap_s"),
        "n_hours_active",
        (micros_between("_f", "_l") / F.lit(3600.0 * US_PER_S)).alias("span_hours"),
    )


def subscriber_daily_summary(steps: DataFrame) -> DataFrame:
    """One row per subscriber and date: activity, places, distance and top speed.

    A step belongs to the day of its later record.
    """
    return steps.groupBy("subscriber_id", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("cell_id").alias("n_cells"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(F.coalesce(F.col("step_m"), F.lit(0.0))).alias("distance_m"),
        F.max("speed_kmh").alias("max_speed_kmh"),
    )
