"""Iterative measures on small networks with known answers."""

import random
import warnings

import pytest

from cellflow.operators import network
from cellflow.operators.flows import od_expansion_ipf, zone_reachability
from cellflow.operators.network import connected_components


def flows(spark, rows):
    return spark.createDataFrame(rows, "origin_zone long, dest_zone long, n_trips long")


def zones(spark, populations):
    return spark.createDataFrame(list(populations.items()), "zone_id long, population long")


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, 8)], "src long, dst long")
    labels = {r["node"]: r["label"] for r in connected_components(chain).collect()}
    assert labels == {i: 100 for i in range(100, 161)} | {7: 7, 8: 7}


def test_labels_are_never_broadcast(spark, monkeypatch):
    """They grow with the graph, so they must not pass through the driver."""
    plans = []
    write = network.materialize
    monkeypatch.setattr(network, "materialize", lambda df: plans.append(df._jdf.queryExecution().toString()) or write(df))
    labels = connected_components(spark.createDataFrame([(1, 2), (2, 3), (9, 8)], "src long, dst long"))
    assert sorted(map(tuple, labels.collect())) == [(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)]
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_expansion_meets_its_margins(spark):
    od = flows(spark, [(1, 1, 10), (1, 2, 20), (2, 1, 30), (2, 2, 40)])
    with warnings.catch_warnings():
        warnings.simplefilter("error", RuntimeWarning)
        got = {(r[0], r[1]): r["trips_expanded"] for r in od_expansion_ipf(od, zones(spark, {1: 300, 2: 100})).collect()}
    assert got[1, 1] + got[1, 2] == pytest.approx(75) and got[1, 1] + got[2, 1] == pytest.approx(75)
    assert got[1, 1] * got[2, 2] / got[1, 2] / got[2, 1] == pytest.approx(10 * 40 / 20 / 30)


def test_expansion_reports_margins_out_of_reach(spark):
    # All trips out of zone 2 end in zone 1, whose share is too small for them.
    od = flows(spark, [(1, 1, 10), (1, 2, 10), (2, 1, 10)])
    with pytest.warns(RuntimeWarning, match="cannot meet its margins"):
        od_expansion_ipf(od, zones(spark, {1: 100, 2: 300})).count()


def test_shortest_routes_equal_a_plain_search(spark):
    """A small made-up network with one-way legs, legs of no time, rare trips and a part of its own."""
    rng = random.Random(3)
    rows = [(a, b, rng.randint(3, 12), rng.choice([0, 60, 120, 300, 900]))
            for part in (range(9), range(20, 24)) for a in part for b in part if rng.random() < 0.3]
    best = {(a, b): (s, 1) for a, b, n, s in rows if n >= 5 and a != b}
    zones = sorted({z for pair in best for z in pair})
    for via in zones:
        for a in zones:
            for b in zones:
                if a != b and (a, via) in best and (via, b) in best:
                    whole = tuple(x + y for x, y in zip(best[a, via], best[via, b]))
                    best[a, b] = min(best.get((a, b), whole), whole)
    table = spark.createDataFrame(rows, "origin_zone long, dest_zone long, n_trips long, median_s long")
    got = {(r["origin_zone"], r["dest_zone"]): (r["travel_s"], r["n_legs"]) for r in zone_reachability(table).collect()}
    assert got == best and max(legs for _, legs in got.values()) > 2
    assert zone_reachability(table.limit(0)).count() == 0
