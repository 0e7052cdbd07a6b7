"""Population measures: origin-destination matrices, flows, presence and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.geo import haversine_m
from cellflow.functions.timefn import US_PER_S, floor_ts, is_weekday, micros_between
from cellflow.operators import sequence as seq
from cellflow.operators.joins import broadcast_if_small
from cellflow.session import materialize


def od_matrix(trips: DataFrame, bucket_s: int | None = None) -> DataFrame:
    """Trips and distinct travellers per origin and destination zone.

    Trips with an unknown zone at either end are left out; trips within one
    zone are kept. With ``bucket_s`` the matrix is split by departure bucket
    (``bucket_ts``).
    """
    known = trips.where(F.col("origin_zone").isNotNull() & F.col("dest_zone").isNotNull())
    keys = ["origin_zone", "dest_zone"]
    if bucket_s:
        known = known.withColumn("bucket_ts", floor_ts("depart_ts", bucket_s))
        keys = ["bucket_ts"] + keys
    return _trips_and_travellers(known, keys)


def _trips_and_travellers(trips: DataFrame, keys: list[str], extra: list | None = None) -> DataFrame:
    """``n_trips`` and distinct ``n_subscribers`` per ``keys``.

    Distinct travellers come from a two-level aggregation (per key and
    subscriber, then per key), which is map-side combined at both levels and so
    never gathers one busy subscriber's trips in one place.
    """
    extra = extra or []
    per_sub = trips.groupBy(*keys, "subscriber_id").agg(
        F.count(F.lit(1)).alias("_n"), *[e[0] for e in extra]
    )
    return per_sub.groupBy(*keys).agg(
        F.sum("_n").alias("n_trips"), F.count(F.lit(1)).alias("n_subscribers"), *[e[1] for e in extra]
    )


def suppress_small_counts(df: DataFrame, count_col: str = "n_subscribers", k: int = 15) -> DataFrame:
    """Drop aggregate rows describing fewer than ``k`` subscribers (null counts too).

    Not a formal privacy guarantee: subtotals can still reveal dropped rows.
    """
    return df.where(F.col(count_col) >= F.lit(k))


def day_kind(ts) -> F.Column:
    """``weekday`` for Monday to Friday, else ``weekend``."""
    return F.when(is_weekday(ts), F.lit("weekday")).otherwise(F.lit("weekend"))


def od_district_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips between districts by weekday or weekend, with mean distance."""
    districts = broadcast_if_small(zones.select("zone_id", "district_id"))
    known = (
        trips.where(F.col("origin_zone").isNotNull() & F.col("dest_zone").isNotNull())
        .join(districts.withColumnsRenamed({"zone_id": "origin_zone", "district_id": "origin_district"}), "origin_zone")
        .join(districts.withColumnsRenamed({"zone_id": "dest_zone", "district_id": "dest_district"}), "dest_zone")
        .withColumn("day_kind", day_kind("depart_ts"))
    )
    out = _trips_and_travellers(
        known, ["day_kind", "origin_district", "dest_district"],
        extra=[(F.sum("distance_m").alias("_d"), F.sum("_d").alias("_dist"))],
    )
    return out.select("day_kind", "origin_district", "dest_district", "n_trips", "n_subscribers",
                      (F.col("_dist") / F.col("n_trips")).alias("mean_distance_m"))


def trip_purpose(trips: DataFrame, anchors: DataFrame) -> DataFrame:
    """Trips with ``purpose``: hbw (home and work ends), hbo (one end home) or nhb."""
    t = trips.join(anchors.select("subscriber_id", "home_cell", "work_cell"), "subscriber_id", "left")
    o, d = F.col("origin_cell"), F.col("dest_cell")
    h, w = F.col("home_cell"), F.col("work_cell")
    hbw = ((o == h) & (d == w)) | ((o == w) & (d == h))
    hbo = (o == h) | (d == h)
    purpose = F.when(F.coalesce(hbw, F.lit(False)), F.lit("hbw")).when(
        F.coalesce(hbo, F.lit(False)), F.lit("hbo")
    ).otherwise(F.lit("nhb"))
    return t.withColumn("purpose", purpose).drop("home_cell", "work_cell")


def od_by_purpose(trips: DataFrame, anchors: DataFrame) -> DataFrame:
    """Origin-destination matrix by trip purpose."""
    t = trip_purpose(trips, anchors).where(F.col("origin_zone").isNotNull() & F.col("dest_zone").isNotNull())
    return _trips_and_travellers(t, ["purpose", "origin_zone", "dest_zone"])


def od_by_mode(trips: DataFrame, anchors: DataFrame, modes: DataFrame) -> DataFrame:
    """Origin-destination matrix by the travellers' commute mode.

    ``modes`` holds one ``predicted_mode`` per subscriber. Only trips between
    home and work have a mode; all others count under a null mode. ``share`` is
    a mode's part of the pair's trips with a known mode.
    """
    t = trip_purpose(trips, anchors).where(F.col("origin_zone").isNotNull() & F.col("dest_zone").isNotNull())
    t = t.join(modes, "subscriber_id", "left").withColumn(
        "mode", F.when(F.col("purpose") == "hbw", F.col("predicted_mode")))
    counts = _trips_and_travellers(t, ["origin_zone", "dest_zone", "mode"])
    known = F.when(F.col("mode").isNotNull(), F.col("n_trips"))
    total = F.sum(known).over(Window.partitionBy("origin_zone", "dest_zone"))
    return counts.withColumn("share", known / total)


def commute_matrix(anchors: DataFrame, cell_dim: DataFrame) -> DataFrame:
    """Subscribers and mean home-work distance per (home zone, work zone)."""
    pos = broadcast_if_small(cell_dim.select("cell_id", "lon", "lat"))
    a = (
        anchors.where(F.col("home_cell").isNotNull() & F.col("work_cell").isNotNull()
                      & F.col("home_zone").isNotNull() & F.col("work_zone").isNotNull())
        .join(pos.withColumnsRenamed({"cell_id": "home_cell", "lon": "_hlon", "lat": "_hlat"}), "home_cell")
        .join(pos.withColumnsRenamed({"cell_id": "work_cell", "lon": "_wlon", "lat": "_wlat"}), "work_cell")
    )
    return a.groupBy("home_zone", "work_zone").agg(
        F.count(F.lit(1)).alias("n_subscribers"),
        F.avg(haversine_m("_hlon", "_hlat", "_wlon", "_wlat")).alias("mean_distance_m"),
    )


def resident_weights(anchors: DataFrame, zones: DataFrame) -> DataFrame:
    """Per subscriber: ``weight`` = census population of their home zone divided by
    the detected residents of it; 0 without a home zone or a known population."""
    residents = anchors.where(F.col("home_zone").isNotNull()).groupBy("home_zone").agg(
        F.count(F.lit(1)).alias("_res")
    )
    per_zone = residents.join(
        broadcast_if_small(zones.select(F.col("zone_id").alias("home_zone"), "population")), "home_zone", "left"
    ).select("home_zone", (F.col("population") / F.col("_res")).alias("_w"))
    return anchors.select("subscriber_id", "home_zone").join(broadcast_if_small(per_zone), "home_zone", "left").select(
        "subscriber_id", F.coalesce(F.col("_w"), F.lit(0.0)).alias("weight")
    )


def zone_population(positions: DataFrame, anchors: DataFrame, zones: DataFrame) -> DataFrame:
    """Subscribers present per slot and zone, and the census-scaled estimate."""
    weights = resident_weights(anchors, zones)
    present = positions.where(F.col("zone_id").isNotNull()).join(weights, "subscriber_id", "left")
    return present.groupBy("slot_ts", "zone_id").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.sum(F.coalesce(F.col("weight"), F.lit(0.0))).alias("est_population"),
    )


def zone_catchment(stays: DataFrame, anchors: DataFrame, zones: DataFrame) -> DataFrame:
    """Where the people who spend time in each zone live.

    One row per zone and home zone with the subscribers who stayed there, the
    people they stand for by census weights, their hours, and the home zone's
    share of all those people (null if the weights of the zone sum to 0).
    """
    homes = anchors.where(F.col("home_zone").isNotNull()).select("subscriber_id", "home_zone").join(
        resident_weights(anchors, zones), "subscriber_id")
    per_sub = stays.where(F.col("zone_id").isNotNull()).groupBy("zone_id", "subscriber_id").agg(
        F.sum("duration_us").alias("_us"))
    out = per_sub.join(homes, "subscriber_id").groupBy("zone_id", "home_zone").agg(
        F.count(F.lit(1)).alias("n_subscribers"),
        F.sum("weight").alias("est_people"),
        (F.sum("_us") / F.lit(3600.0 * US_PER_S)).alias("person_hours"),
    )
    total = F.sum("est_people").over(Window.partitionBy("zone_id"))
    return out.withColumn("share", F.try_divide(F.col("est_people"), total))


def cell_load(located: DataFrame, cell_zones: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Records and distinct subscribers per time bucket at cell, zone, district
    and network level, in one table (one grouping-sets aggregation)."""
    dims = broadcast_if_small(cell_zones.select("cell_id", F.col("district_id").alias("_district")))
    r = located.join(dims, "cell_id", "left").select(
        floor_ts("ts", bucket_s).alias("bucket_ts"), "cell_id", "zone_id",
        F.when(F.col("zone_id").isNotNull(), F.col("_district")).alias("district_id"), "subscriber_id",
    )
    per_sub = r.groupingSets(
        [["bucket_ts", "cell_id", "subscriber_id"], ["bucket_ts", "zone_id", "subscriber_id"],
         ["bucket_ts", "district_id", "subscriber_id"], ["bucket_ts", "subscriber_id"]],
        "bucket_ts", "cell_id", "zone_id", "district_id", "subscriber_id",
    ).agg(F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_g"))
    out = per_sub.groupBy("_g", "bucket_ts", "cell_id", "zone_id", "district_id").agg(
        F.sum("_n").alias("n_records"), F.count(F.lit(1)).alias("n_subscribers")
    )
    level = (
        F.when(F.col("_g") == 6, F.lit("cell")).when(F.col("_g") == 10, F.lit("zone"))
        .when(F.col("_g") == 12, F.lit("district")).otherwise(F.lit("total"))
    )
    out = out.withColumn("level", level).where(
        ((F.col("level") != "zone") | F.col("zone_id").isNotNull())
        & ((F.col("level") != "district") | F.col("district_id").isNotNull())
    )
    return out.select("level", "bucket_ts", "cell_id", "zone_id", "district_id", "n_records", "n_subscribers")


def cell_transitions(visits: DataFrame, max_gap_s: int = 3600) -> DataFrame:
    """Moves between consecutive visits at different cells within ``max_gap_s``,
    with each move's share of all moves out of its origin cell."""
    b = visits if seq.BUCKET in visits.columns else seq.assign_buckets(visits, ts="start_ts")
    n = seq.with_neighbours(b, ["cell_id", "start_ts"], prev=False, order=("visit_seq",))
    moves = n.where(
        F.col("next_visit_seq").isNotNull() & (F.col("next_cell_id") != F.col("cell_id"))
        & (micros_between("end_ts", "next_start_ts") <= F.lit(int(max_gap_s) * US_PER_S))
    )
    counts = moves.groupBy(F.col("cell_id").alias("from_cell"), F.col("next_cell_id").alias("to_cell")).agg(
        F.count(F.lit(1)).alias("n_moves")
    )
    total = F.sum("n_moves").over(Window.partitionBy("from_cell"))
    return counts.withColumn("share", F.col("n_moves") / total)


def night_population_vs_census(anchors: DataFrame, zones: DataFrame) -> DataFrame:
    """Detected residents per zone against census population, with the
    expansion factor and penetration."""
    residents = anchors.where(F.col("home_zone").isNotNull()).groupBy(F.col("home_zone").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    z = zones.select("zone_id", "district_id", "population").join(residents, "zone_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return z.select(
        "zone_id", "district_id", "population", n.alias("n_residents"),
        F.when((n != 0) & F.col("population").isNotNull(), F.col("population") / n).alias("expansion"),
        F.when(F.col("population").isNotNull() & (F.col("population") != 0), n / F.col("population")).alias("penetration"),
    )


def zone_dwell_hours(stays: DataFrame) -> DataFrame:
    """Person-hours in stays per date and zone; stays are split at midnights."""
    s = stays.where(F.col("zone_id").isNotNull())
    day = F.explode(F.sequence(F.to_date("start_ts"), F.to_date("end_ts")))
    parts = s.select("subscriber_id", "zone_id", "start_ts", "end_ts", day.alias("date"))
    day_start = F.col("date").cast("timestamp_ntz")
    lo = F.greatest(F.col("start_ts"), day_start)
    hi = F.least(F.col("end_ts"), F.timestamp_add("DAY", F.lit(1), day_start))
    parts = parts.withColumn("_us", micros_between(lo, hi)).where(F.col("_us") > 0)
    per_sub = parts.groupBy("date", "zone_id", "subscriber_id").agg(F.sum("_us").alias("_us"))
    return per_sub.groupBy("date", "zone_id").agg(
        (F.sum("_us") / F.lit(3600.0 * US_PER_S)).alias("person_hours"), F.count(F.lit(1)).alias("n_subscribers")
    )


# Lower bounds (metres) of the trip distance bins; the last bin is open-ended.
DISTANCE_BINS_M = [0, 1000, 2000, 5000, 10000, 20000]


def trip_distance_histogram(trips: DataFrame) -> DataFrame:
    """Trip counts and shares per distance bin and weekday/weekend departure,
    with every (day kind, bin) combination present."""
    spark = trips.sparkSession
    binned = trips.select(day_kind("depart_ts").alias("day_kind"), "distance_m")
    lo = F.lit(None).cast("bigint")
    for b in DISTANCE_BINS_M:
        lo = F.when(F.col("distance_m") >= b, F.lit(b).cast("bigint")).otherwise(lo)
    counts = binned.groupBy("day_kind", lo.alias("bin_lo_m")).agg(F.count(F.lit(1)).alias("_n"))
    grid = spark.createDataFrame(
        [(k, b) for k in ("weekday", "weekend") for b in DISTANCE_BINS_M], "day_kind string, bin_lo_m bigint"
    )
    out = grid.join(F.broadcast(counts), ["day_kind", "bin_lo_m"], "left").withColumn(
        "n_trips", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    )
    total = F.sum("n_trips").over(Window.partitionBy("day_kind"))
    return out.select("day_kind", "bin_lo_m", "n_trips",
                      F.when(total > 0, F.col("n_trips") / total).alias("share"))


def travel_seconds() -> F.Column:
    return F.floor(micros_between("depart_ts", "arrive_ts") / F.lit(US_PER_S)).cast("bigint")


def trip_duration_by_od(trips: DataFrame) -> DataFrame:
    """Trips, lower-median, minimum and maximum travel time per zone pair.

    The median comes from counts per distinct travel time (whole seconds, at
    most the trip time limit), so no group's values are ever gathered.
    """
    t = trips.where(F.col("origin_zone").isNotNull() & F.col("dest_zone").isNotNull()).withColumn(
        "_s", travel_seconds()
    )
    counts = t.groupBy("origin_zone", "dest_zone", "_s").agg(F.count(F.lit(1)).alias("_c"))
    od = Window.partitionBy("origin_zone", "dest_zone")
    ranked = counts.withColumns({
        "_cum": F.sum("_c").over(od.orderBy("_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_n": F.sum("_c").over(od),
    })
    return ranked.groupBy("origin_zone", "dest_zone").agg(
        F.first("_n").alias("n_trips"),
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") / 2), F.col("_s"))).alias("median_s"),
        F.min("_s").alias("min_s"),
        F.max("_s").alias("max_s"),
    )


def commutes(trips: DataFrame, anchors: DataFrame) -> DataFrame:
    """Home-to-work trips departing Monday-Friday 05:00:00-11:59:59."""
    a = anchors.where(F.col("home_cell").isNotNull() & F.col("work_cell").isNotNull()).select(
        "subscriber_id", "home_cell", "home_zone", "work_cell"
    )
    hour = F.hour("depart_ts")
    return trips.join(a, "subscriber_id").where(
        (F.col("origin_cell") == F.col("home_cell")) & (F.col("dest_cell") == F.col("work_cell"))
        & is_weekday("depart_ts") & (hour >= 5) & (hour < 12)
    )


def commute_time_by_home_zone(trips: DataFrame, anchors: DataFrame) -> DataFrame:
    """Commuters, commutes and mean commute time per home zone (mean of each
    subscriber's mean travel time)."""
    c = commutes(trips, anchors).withColumn("_s", micros_between("depart_ts", "arrive_ts") / F.lit(float(US_PER_S)))
    per_sub = c.groupBy("subscriber_id", "home_zone").agg(F.avg("_s").alias("_m"), F.count(F.lit(1)).alias("_n"))
    return per_sub.where(F.col("home_zone").isNotNull()).groupBy("home_zone").agg(
        F.count(F.lit(1)).alias("n_commuters"), F.sum("_n").alias("n_commutes"), F.avg("_m").alias("mean_commute_s")
    )


def zone_inflow_outflow_hourly(trips: DataFrame) -> DataFrame:
    """Hourly arrivals and departures per zone over trips between different zones."""
    t = trips.where(
        F.col("origin_zone").isNotNull() & F.col("dest_zone").isNotNull() & (F.col("origin_zone") != F.col("dest_zone"))
    )
    outs = t.select(floor_ts("depart_ts", 3600).alias("hour_ts"), F.col("origin_zone").alias("zone_id"),
                    F.lit(0).alias("_in"), F.lit(1).alias("_out"))
    ins = t.select(floor_ts("arrive_ts", 3600).alias("hour_ts"), F.col("dest_zone").alias("zone_id"),
                   F.lit(1).alias("_in"), F.lit(0).alias("_out"))
    return outs.unionByName(ins).groupBy("hour_ts", "zone_id").agg(
        F.sum("_in").cast("bigint").alias("n_in"), F.sum("_out").cast("bigint").alias("n_out")
    ).withColumn("net", F.col("n_in") - F.col("n_out"))


def visitors_by_zone(clean: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Daily visitors (ids absent from the subscriber base) and their records per zone."""
    base = broadcast_if_small(subscribers.select("subscriber_id"))
    v = clean.where(F.col("zone_id").isNotNull()).join(base, "subscriber_id", "left_anti")
    per_sub = v.groupBy(F.to_date("ts").alias("date"), "zone_id", "subscriber_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_sub.groupBy("date", "zone_id").agg(
        F.count(F.lit(1)).alias("n_visitors"), F.sum("_n").alias("n_records")
    )


def segment_activity_daily(records: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Daily records and subscribers per customer segment and event type;
    ids absent from the subscriber base form the ``roamer`` segment."""
    seg = broadcast_if_small(subscribers.select("subscriber_id", "segment"))
    r = records.join(seg, "subscriber_id", "left").withColumn(
        "segment", F.coalesce(F.col("segment"), F.lit("roamer"))
    )
    per_sub = r.groupBy(F.to_date("ts").alias("date"), "segment", "event_type", "subscriber_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_sub.groupBy("date", "segment", "event_type").agg(
        F.sum("_n").alias("n_records"), F.count(F.lit(1)).alias("n_subscribers")
    )


def zone_activity_anomalies(zone_pop: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Zone-hours whose present subscribers are far from the usual level of that hour of the week.

    The usual level is the zone's mean over the slots with the same weekday and
    hour, and a deviation counts in units of the root mean square of all the
    zone's deviations. The period runs from the first to the last slot of
    ``zone_pop``; slots without a row have nobody present, and can be anomalous
    too. The full grid of zones and hours is bounded by the zone table.
    """
    counts = materialize(zone_pop.select("zone_id", "slot_ts", "n_present"))
    everything = Window.partitionBy()
    spans = counts.groupBy("zone_id").agg(F.min("slot_ts").alias("_lo"), F.max("slot_ts").alias("_hi")).select(
        "zone_id", F.min("_lo").over(everything).alias("_lo"), F.max("_hi").over(everything).alias("_hi"))
    grid = spans.select("zone_id", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("slot_ts"))
    filled = grid.join(counts, ["zone_id", "slot_ts"], "left").fillna(0, ["n_present"])
    usual = Window.partitionBy("zone_id", F.dayofweek("slot_ts"), F.hour("slot_ts"))
    deviation = F.col("n_present") - F.col("baseline_mean")
    spread = F.sqrt(F.avg(deviation * deviation).over(Window.partitionBy("zone_id")))
    return (
        filled.withColumn("baseline_mean", F.avg("n_present").over(usual))
        .withColumn("z", F.try_divide(deviation, spread))
        .where(F.abs("z") >= z_threshold)
        .select("slot_ts", "zone_id", "n_present", "baseline_mean", "z")
    )


def approx_distinct_subscribers_zone_day(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact records and approximate distinct subscribers (HyperLogLog++) per
    date and zone."""
    return clean.where(F.col("zone_id").isNotNull()).groupBy(F.to_date("ts").alias("date"), "zone_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct("subscriber_id", rsd).alias("n_subscribers_approx"),
    )


def approx_trip_distance_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact trip count and approximate median and 90th percentile distance per
    origin zone (rank error at most ``1 / accuracy`` of the count)."""
    q = F.percentile_approx("distance_m", [0.5, 0.9], accuracy)
    return trips.where(F.col("origin_zone").isNotNull()).groupBy("origin_zone").agg(
        F.count(F.lit(1)).alias("n_trips"), q.alias("_q")
    ).select("origin_zone", "n_trips", F.col("_q")[0].alias("p50_m"), F.col("_q")[1].alias("p90_m"))
