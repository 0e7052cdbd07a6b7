"""Network views: busiest cells, handover neighbours and their clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.geo import haversine_m
from cellflow.functions.timefn import US_PER_S, epoch_us, floor_ts, micros_between
from cellflow.operators import sequence as seq
from cellflow.operators.joins import broadcast_if_small
from cellflow.session import materialize


def cell_peak_hours_topk(located: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the ``k`` cells with the most distinct subscribers in their peak hour."""
    hourly = (
        located.groupBy("cell_id", floor_ts("ts", 3600).alias("_h"), "subscriber_id").agg(F.lit(1).alias("_x"))
        .groupBy("cell_id", "_h").agg(F.count(F.lit(1)).alias("_n"))
    )
    daily = hourly.groupBy("cell_id", F.to_date("_h").alias("date")).agg(
        F.max(F.struct(F.col("_n"), (-epoch_us("_h")).alias("_neg"), F.col("_h"))).alias("_p")
    )
    ranked = daily.select(
        "date", "cell_id", F.col("_p._h").alias("peak_hour"), F.col("_p._n").alias("n_subscribers")
    ).withColumn(
        "rank", F.row_number().over(Window.partitionBy("date").orderBy(F.desc("n_subscribers"), "cell_id"))
    )
    return ranked.where(F.col("rank") <= k).select("date", "rank", "cell_id", "peak_hour", "n_subscribers")


def cell_handover_pairs(located: DataFrame, cell_dim: DataFrame, max_s: int = 60) -> DataFrame:
    """Undirected cell pairs seen as a subscriber's successive records at most
    ``max_s`` apart, with counts and the distance between the cells.

    ``located`` must carry ``_bucket``.
    """
    n = seq.with_neighbours(located, ["cell_id"], prev=False)
    pairs = n.where(
        F.col("next_ts").isNotNull() & (F.col("next_cell_id") != F.col("cell_id"))
        & (micros_between("ts", "next_ts") <= F.lit(int(max_s) * US_PER_S))
    ).select(
        "subscriber_id",
        F.least("cell_id", "next_cell_id").alias("cell_a"),
        F.greatest("cell_id", "next_cell_id").alias("cell_b"),
    )
    per_sub = pairs.groupBy("cell_a", "cell_b", "subscriber_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = per_sub.groupBy("cell_a", "cell_b").agg(
        F.sum("_n").alias("n_pairs"), F.count(F.lit(1)).alias("n_subscribers")
    )
    pos = broadcast_if_small(cell_dim.select("cell_id", "lon", "lat"))
    return (
        counts.join(pos.withColumnsRenamed({"cell_id": "cell_a", "lon": "_alon", "lat": "_alat"}), "cell_a", "left")
        .join(pos.withColumnsRenamed({"cell_id": "cell_b", "lon": "_blon", "lat": "_blat"}), "cell_b", "left")
        .select("cell_a", "cell_b", "n_pairs", "n_subscribers",
                haversine_m("_alon", "_alat", "_blon", "_blat").alias("distance_m"))
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node of an undirected graph with the smallest node id of its component.

    Min-label propagation with pointer jumping: each round every node takes the
    smallest label among itself, its neighbours and the node that its label names.
    That node is one more neighbour of the round, so a round is one join and one
    aggregation. Labels only ever fall, so the rounds end by themselves once no
    label changes; the result is always complete.
    Each round's labels are written, so lineage stays short. They grow with the
    graph and are therefore never broadcast.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    around = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
                               F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b")))
    both = materialize(e.select(around.alias("e")).select("e.*").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")))
    while True:
        reach = both.unionByName(labels.select(F.col("node").alias("a"), F.col("label").alias("b")))
        own = F.min(F.when(F.col("a") == F.col("b"), F.col("label")))
        new = materialize(reach.join(labels.withColumnRenamed("node", "b").hint("merge"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("label").alias("label"), (F.min("label") < own).alias("changed")))
        labels = new.select("node", "label")
        if new.where("changed").isEmpty():
            return labels


def cell_graph_components(pairs: DataFrame, min_pairs: int = 5) -> DataFrame:
    """Connected clusters of the handover neighbour graph (edges with at least
    ``min_pairs`` pairs): component id is the smallest cell_id, with its size."""
    edges = pairs.where(F.col("n_pairs") >= min_pairs)
    labels = connected_components(edges, "cell_a", "cell_b")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("cell_id"), F.col("label").alias("component_id"), "component_size"
    )


def cell_outages(located: DataFrame, pairs: DataFrame, min_pairs: int = 5, min_expected: float = 20.0) -> DataFrame:
    """Silences of cells whose neighbours in the handover graph stay active.

    A silence is a longest run of clock hours without records at a cell, after
    its first active hour and up to the last hour with records anywhere. The
    records expected in it are those of the neighbours in the same hours, scaled
    by the cell's usual share. Hours are numbered per cell by how many active
    hours came before, so the neighbours' records of one silence are one group;
    windows run over the hours of one cell only.
    """
    hourly = materialize(located.groupBy("cell_id", floor_ts("ts", 3600).alias("_h")).agg(F.count(F.lit(1)).alias("_n")))
    last_hour = hourly.agg(F.max("_h")).first()[0]
    edges = pairs.where(F.col("n_pairs") >= min_pairs).select("cell_a", "cell_b")
    edges = materialize(edges.unionByName(edges.select(F.col("cell_b").alias("cell_a"), F.col("cell_a").alias("cell_b"))))
    around = hourly.withColumnRenamed("cell_id", "cell_b").join(edges, "cell_b").select(
        F.col("cell_a").alias("cell_id"), "_h", F.lit(0).cast("bigint").alias("_own"), F.col("_n").alias("_near"))
    own = hourly.join(edges.select(F.col("cell_a").alias("cell_id")).distinct(), "cell_id", "left_semi").select(
        "cell_id", "_h", F.col("_n").alias("_own"), F.lit(0).cast("bigint").alias("_near"))
    hours = own.unionByName(around).groupBy("cell_id", "_h").agg(F.sum("_own").alias("_own"), F.sum("_near").alias("_near"))
    active = F.col("_own") > 0
    cell = Window.partitionBy("cell_id")
    runs = hours.withColumns({
        "_run": F.count(F.when(active, 1)).over(cell.orderBy("_h")),
        "_ratio": F.sum("_own").over(cell) / F.sum("_near").over(cell),
    }).where(F.col("_run") > 0).groupBy("cell_id", "_run").agg(
        F.min("_h").alias("_active"), F.first("_ratio").alias("_ratio"),
        F.sum(F.when(active, 0).otherwise(F.col("_near"))).alias("neighbour_records"),
    )
    end = F.timestamp_add("HOUR", F.lit(1), F.lit(last_hour).cast("timestamp_ntz"))
    following = F.lead("_active").over(cell.orderBy("_run"))
    return runs.select(
        "cell_id", F.timestamp_add("HOUR", F.lit(1), F.col("_active")).alias("start_ts"),
        F.coalesce(following, end).alias("end_ts"), "neighbour_records",
        (F.col("neighbour_records") * F.col("_ratio")).alias("expected_records"), following.isNull().alias("ongoing"),
    ).where((F.col("start_ts") < F.col("end_ts")) & (F.col("expected_records") >= min_expected))


def unknown_cell_positions(records: DataFrame, cells: DataFrame, max_s: int = 900) -> DataFrame:
    """Estimated positions of cells that the inventory lacks or has no position for.

    The subscriber's records directly before and after a record at such a cell
    each give a sighting if they are at a placed cell and at most ``max_s``
    away. The estimate is the lower median of the sightings' longitudes and
    latitudes, each taken separately; null without sightings. ``records`` must
    carry ``_bucket``. The median keeps one count per distinct cell position.
    """
    placed = cells.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select("cell_id", "lon", "lat")
    n = seq.with_neighbours(records.join(broadcast_if_small(placed), "cell_id", "left"), ["lon", "lat"])

    def sighting(side: str) -> F.Column:
        near = F.abs(micros_between("ts", f"{side}_ts")) <= F.lit(int(max_s) * US_PER_S)
        return F.when(near & F.col(f"{side}_lon").isNotNull(),
                      F.struct(F.col(f"{side}_lon").alias("lon"), F.col(f"{side}_lat").alias("lat")))

    seen = n.where(F.col("lon").isNull()).select("cell_id", F.posexplode(F.array(sighting("prev"), sighting("next"))))
    return seen.groupBy("cell_id").agg(
        F.count(F.when(F.col("pos") == 0, 1)).alias("n_records"), F.count("col").alias("n_sightings"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY col.lon)").alias("lon"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY col.lat)").alias("lat"),
    )
