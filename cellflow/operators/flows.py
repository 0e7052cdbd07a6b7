"""Iterative measures on the zone-to-zone flow matrix: PageRank, IPF expansion and shortest routes.

Both iterate joins and aggregations over the matrix, whose size is bounded by
the number of zone pairs. Intermediate results are written every few rounds so
lineage stays short, and convergence is checked with one small aggregate.
"""

from __future__ import annotations

import itertools
import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from cellflow.session import materialize



def zone_flow_pagerank(od: DataFrame, damping: float = 0.85, tol: float = 1e-11) -> DataFrame:
    """PageRank of zones in the trip flow network.

    Nodes are the zones of any matrix row; edges run origin -> destination with
    weight n_trips (pairs within one zone are not edges). Nodes without
    outgoing edges spread their rank evenly over all nodes. Iterates until the
    largest change is below ``tol``; each round shrinks the change by at least
    the damping factor, so that always happens. ``rank_pos`` 1 is the largest rank.
    """
    nodes = materialize(
        od.select(F.col("origin_zone").alias("zone_id")).union(od.select(F.col("dest_zone").alias("zone_id")))
        .distinct()
    )
    n = nodes.count()
    edges = od.where(F.col("origin_zone") != F.col("dest_zone")).select(
        F.col("origin_zone").alias("src"), F.col("dest_zone").alias("dst"), F.col("n_trips").cast("double").alias("w")
    )
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    edges = materialize(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")))
    nodes = materialize(nodes.join(out_w.select(F.col("src").alias("zone_id"), F.lit(False).alias("_has_out")),
                                   "zone_id", "left").select("zone_id", F.col("_has_out").isNull().alias("_dangling")))
    ranks = nodes.select("zone_id", F.lit(1.0 / n).alias("pagerank"))
    everything = Window.partitionBy()
    # The node count is known, so the per-round rank table is broadcast only
    # when that count is small.
    small = n <= MAX_BROADCAST_ROWS
    base = (1.0 - damping) / n
    for round_no in itertools.count(1):
        prev = ranks
        side = prev.withColumnRenamed("zone_id", "src")
        contrib = edges.join(F.broadcast(side) if small else side, "src").groupBy(
            F.col("dst").alias("zone_id")
        ).agg(F.sum(F.col("p") * F.col("pagerank")).alias("_in"))
        # The dangling mass is a sum over all nodes; the node set is bounded by
        # the zone table, so a window over all of it is small.
        joined = nodes.join(prev, "zone_id").join(contrib, "zone_id", "left").withColumn(
            "_d", F.sum(F.when(F.col("_dangling"), F.col("pagerank")).otherwise(F.lit(0.0))).over(everything)
        )
        ranks = materialize(joined.select(
            "zone_id", "pagerank",
            (F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.col("_d") / n)).alias("_new"),
        ))
        checked = round_no % 5 == 0
        delta = ranks.agg(F.max(F.abs(F.col("_new") - F.col("pagerank")))).first()[0] if checked else None
        ranks = ranks.select("zone_id", F.col("_new").alias("pagerank"))
        if delta is not None and delta < tol:
            break
    order = Window.orderBy(F.desc("pagerank"), F.asc("zone_id"))
    return ranks.withColumn("rank_pos", F.row_number().over(order))


def od_expansion_ipf(od: DataFrame, zones: DataFrame, tol: float = 1e-9, check_every: int = 20,
                     least_gain: float = 0.2) -> DataFrame:
    """Scale the trip matrix so row and column totals match census population shares.

    The seed is the matrix restricted to zones with a known population. Row
    targets are T * population / P over origin zones of the seed, column
    targets likewise over destination zones, each rescaled to sum to T.
    Iterative proportional fitting alternates row and column factors until
    every margin is within ``tol`` (relative) of its target. Some sparse
    matrices cannot meet their targets at all. Fitting ends there once
    ``check_every`` rounds lower the error by less than ``least_gain`` of it,
    with a warning that gives the error that remains.
    """
    pop = broadcast_if_small(zones.where(F.col("population").isNotNull()).select("zone_id", "population"))
    seed = (
        od.join(pop.withColumnsRenamed({"zone_id": "origin_zone", "population": "_po"}), "origin_zone")
        .join(pop.withColumnsRenamed({"zone_id": "dest_zone", "population": "_pd"}), "dest_zone")
        .select("origin_zone", "dest_zone", F.col("n_trips").cast("double").alias("_x"), "n_trips")
    )
    seed = materialize(seed)
    total = seed.agg(F.sum("_x")).first()[0] or 0.0
    seed_zones = seed.select(F.col("origin_zone").alias("zone_id")).union(
        seed.select(F.col("dest_zone").alias("zone_id"))).distinct()
    p_total = seed_zones.join(pop, "zone_id").agg(F.sum("population")).first()[0] or 0.0

    def targets(col: str) -> DataFrame:
        zs = seed.where(F.col("_x") > 0).select(F.col(col).alias("zone_id")).distinct().join(pop, "zone_id")
        raw = zs.select("zone_id", (F.lit(total) * F.col("population") / F.lit(p_total)).alias("_t"))
        s = raw.agg(F.sum("_t")).first()[0] or 1.0
        return materialize(raw.select("zone_id", (F.col("_t") * F.lit(total / s)).alias("_t")))

    rows, cols = targets("origin_zone"), targets("dest_zone")
    a = rows.select(F.col("zone_id").alias("origin_zone"), F.lit(1.0).alias("_a"))
    b = cols.select(F.col("zone_id").alias("dest_zone"), F.lit(1.0).alias("_b"))
    last_err = float("inf")
    for round_no in itertools.count(1):
        cut = round_no % 10 == 0
        row_sums = seed.join(b, "dest_zone").groupBy("origin_zone").agg(F.sum(F.col("_x") * F.col("_b")).alias("_s"))
        a = rows.withColumnRenamed("zone_id", "origin_zone").join(row_sums, "origin_zone").select(
            "origin_zone", F.coalesce(F.try_divide(F.col("_t"), F.col("_s")), F.lit(0.0)).alias("_a"))
        a = materialize(a) if cut else a
        col_sums = seed.join(a, "origin_zone").groupBy("dest_zone").agg(F.sum(F.col("_x") * F.col("_a")).alias("_s"))
        b = cols.withColumnRenamed("zone_id", "dest_zone").join(col_sums, "dest_zone").select(
            "dest_zone", F.coalesce(F.try_divide(F.col("_t"), F.col("_s")), F.lit(0.0)).alias("_b"))
        b = materialize(b) if cut else b
        if round_no % check_every == 0:
            fitted = seed.join(a, "origin_zone").join(b, "dest_zone").withColumn("_y", F.col("_x") * F.col("_a") * F.col("_b"))
            r_err = fitted.groupBy("origin_zone").agg(F.sum("_y").alias("_s")).join(
                rows.withColumnRenamed("zone_id", "origin_zone"), "origin_zone").agg(
                F.max(F.when(F.col("_t") > 0, F.abs(F.col("_s") / F.col("_t") - 1)))).first()[0]
            if r_err is None or r_err < tol:
                break
            if r_err > (1 - least_gain) * last_err:
                warnings.warn(f"the matrix cannot meet its margins: relative error {r_err:.3g} after {round_no} rounds",
                              RuntimeWarning)
                break
            last_err = r_err
    return seed.join(a, "origin_zone", "left").join(b, "dest_zone", "left").select(
        "origin_zone", "dest_zone", "n_trips",
        (F.col("_x") * F.coalesce("_a", F.lit(0.0)) * F.coalesce("_b", F.lit(0.0))).alias("trips_expanded"),
    )


def zone_reachability(durations: DataFrame, min_trips: int = 5) -> DataFrame:
    """Shortest observed travel time between all zones: ``origin_zone, dest_zone, travel_s, n_legs``.

    A leg is a pair of zones with at least ``min_trips`` trips and takes their
    median time. Routes chain legs, changing costs nothing; among equally fast
    routes the one with the fewest legs counts. Pairs that no route connects
    have no row. Each round adds one leg, only to the routes that the round
    before found or improved, until none is; the table never passes one row per
    pair of zones.
    """
    legs = materialize(durations.where((F.col("n_trips") >= min_trips) & (F.col("origin_zone") != F.col("dest_zone")))
                       .select(F.col("origin_zone").alias("_via"), F.col("dest_zone").alias("_to"), "median_s"))
    routes = materialize(legs.select(
        F.col("_via").alias("origin_zone"), F.col("_to").alias("dest_zone"),
        F.struct(F.col("median_s").alias("travel_s"), F.lit(1).alias("n_legs")).alias("route"), F.lit(True).alias("_new")))
    while not routes.where("_new").isEmpty():
        longer = (routes.where("_new").join(legs, F.col("dest_zone") == F.col("_via")).where("origin_zone != _to")
                  .select("origin_zone", F.col("_to").alias("dest_zone"),
                          F.struct((F.col("route.travel_s") + F.col("median_s")).alias("travel_s"),
                                   (F.col("route.n_legs") + 1).alias("n_legs")).alias("route"), F.lit(None).alias("_known")))
        known = routes.select("origin_zone", "dest_zone", "route", F.col("route").alias("_known"))
        routes = materialize(
            known.unionByName(longer).groupBy("origin_zone", "dest_zone")
            .agg(F.min("route").alias("route"), F.min("_known").alias("_known"))
            .select("origin_zone", "dest_zone", "route", (F.col("_known").isNull() | (F.col("route") < F.col("_known"))).alias("_new")))
    return routes.select("origin_zone", "dest_zone", "route.travel_s", "route.n_legs")
