"""Who is present: peaks of presence at cells, and mergeable summaries of the visitors of zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.timefn import floor_ts

# Keeps about 2 ** 13 hashes per summary, for a standard error near one percent.
SKETCH_SIZE = 13


def peak_occupancy(visits: DataFrame) -> DataFrame:
    """The most subscribers present at one moment per cell and date, and the earliest such moment.

    A subscriber is present from the first to the last moment of a visit, both
    included; a visit over midnight counts on every date it touches. Arrivals
    and departures are added up per moment before they are swept in order, so a
    busy cell holds one row per moment of the day, however many people it sees.
    """
    days = F.explode(F.sequence(F.to_date("start_ts"), F.to_date("end_ts")))
    pieces = visits.select("subscriber_id", "cell_id", "start_ts", "end_ts", days.alias("date")).withColumns({
        "_from": F.greatest("start_ts", F.col("date").cast("timestamp_ntz")),
        "_last": F.to_date("end_ts") == F.col("date"),
    })
    begin = F.struct(F.col("_from").alias("ts"), F.lit(1).alias("begins"), F.lit(0).alias("ends"),
                     (F.col("_last") & (F.col("_from") == F.col("end_ts"))).cast("int").alias("brief"))
    end = F.when(F.col("_last"), F.struct(F.col("end_ts").alias("ts"), F.lit(0).alias("begins"), F.lit(1).alias("ends"), F.lit(0).alias("brief")))
    turns = pieces.select("date", "cell_id", "subscriber_id", F.explode(F.array_compact(F.array(begin, end))).alias("t")).groupBy(
        "date", "cell_id", "subscriber_id", "t.ts").agg(F.sum("t.begins").alias("_b"), F.sum("t.ends").alias("_e"), F.sum("t.brief").alias("_m"))
    # One visit may end at the very moment at which the next one at the cell begins: the person is there once.
    before, after = F.col("_e") > F.col("_m"), F.col("_b") > F.col("_m")
    moments = turns.groupBy("date", "cell_id", "ts").agg(
        F.sum((~before).cast("long")).alias("_in"), F.sum((~after).cast("long")).alias("_out"))
    day = Window.partitionBy("date", "cell_id").orderBy("ts")
    left = F.coalesce(F.sum("_out").over(day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    present = moments.withColumn("_n", F.sum("_in").over(day.rowsBetween(Window.unboundedPreceding, 0)) - left)
    best = present.groupBy("date", "cell_id").agg(F.max("_n").alias("n_subscribers"), F.min_by("ts", F.struct(-F.col("_n"), "ts")).alias("peak_ts"))
    return best.select("date", "cell_id", "n_subscribers", "peak_ts")


def visitor_summaries(clean: DataFrame) -> DataFrame:
    """One summary of the subscribers seen per zone and clock hour: ``hour_ts, zone_id, visitors``.

    A summary is a theta sketch: it has a limited size however many people it
    covers, and summaries can be united for longer periods or larger areas.
    """
    seen = clean.where(F.col("zone_id").isNotNull()).groupBy(floor_ts("ts", 3600).alias("hour_ts"), "zone_id", "subscriber_id").agg(F.lit(1))
    return seen.groupBy("hour_ts", "zone_id").agg(F.theta_sketch_agg("subscriber_id", SKETCH_SIZE).alias("visitors"))


def shared_visitors(summaries: DataFrame, period: F.Column, name: str) -> DataFrame:
    """Estimated visitors of either and of both of any two zones with visitors in a period.

    ``period`` tells the period of ``hour_ts`` and becomes column ``name``.
    Rows have ``zone_a`` < ``zone_b``, and pairs without common visitors have one too.
    """
    whole = summaries.groupBy(period.alias(name), "zone_id").agg(F.theta_union_agg("visitors", SKETCH_SIZE).alias("visitors"))
    a, b = (whole.select(name, F.col("zone_id").alias(f"zone_{x}"), F.col("visitors").alias(f"_{x}")) for x in "ab")
    pairs = a.join(b, name).where(F.col("zone_a") < F.col("zone_b"))
    return pairs.select(name, "zone_a", "zone_b",
                        F.theta_sketch_estimate(F.theta_union("_a", "_b", SKETCH_SIZE)).alias("n_either"),
                        F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).alias("n_both"))
