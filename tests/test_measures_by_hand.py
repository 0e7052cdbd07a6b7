"""Measures over a few made-up rows whose answers can be worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellflow.operators import models, network, population, privacy, subscriber
from cellflow.operators import sequence as seq
from tests.fixtures import grid_cells, trajectory

STAYS = ("subscriber_id bigint, visit_seq bigint, cell_id bigint, lon double, lat double, zone_id bigint, "
         "start_ts timestamp_ntz, end_ts timestamp_ntz, duration_us bigint, n_records bigint")
DAY = dt.datetime(2024, 3, 4)


def stay(who, number, cell, zone, hour, hours):
    start = DAY + dt.timedelta(hours=hour)
    return (who, number, cell, 116.0, 40.0, zone, start, start + dt.timedelta(hours=hours), int(hours * 3.6e9), 2)


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([(1, 10, 100), (2, 10, 0), (3, 20, None)],
                                 "zone_id bigint, district_id bigint, population bigint")


def test_home_and_work_ties_go_to_the_smaller_cell(spark):
    rows = [stay(1, 1, 7, 1, 22, 1), stay(1, 2, 5, 2, 24, 1), stay(1, 3, 5, 2, 34, 3), stay(1, 4, 9, None, 40, 1),
            stay(2, 1, 4, 1, 12, 1)]
    got = {r[0]: tuple(r)[1:] for r in subscriber.home_work(spark.createDataFrame(rows, STAYS)).collect()}
    assert got == {1: (5, 2, 9, None), 2: (None, None, 4, 1)}


def test_main_places_that_single_people_out(spark, zones):
    rows = [stay(1, 1, 11, 1, 0, 5), stay(1, 2, 12, 2, 6, 2), stay(2, 1, 12, 2, 0, 5), stay(2, 2, 11, 1, 6, 2),
            stay(3, 1, 11, None, 0, 1)]
    risk = privacy.reidentification_risk(spark.createDataFrame(rows, STAYS), zones)
    got = {(r["level"], r["k"]): tuple(r)[2:] for r in risk.collect()}
    assert len(got) == 9
    assert got["cell", 1] == (3, 1, 3, pytest.approx(1 / 3))
    assert got["cell", 2] == (2, 0, 2, 0.0)  # the order of the two places does not matter
    assert got["zone", 1] == (2, 2, 2, 1.0)
    assert got["district", 1] == (2, 0, 2, 0.0)
    assert got["district", 2] == (0, 0, 0, None)


def test_catchment_weights_each_person_once(spark, zones):
    rows = [stay(1, 1, 11, 1, 0, 5), stay(1, 2, 12, 2, 6, 2), stay(1, 3, 12, 2, 9, 1), stay(2, 1, 13, 3, 0, 5),
            stay(2, 2, 12, 2, 6, 1), stay(3, 1, 12, 2, 12, 1)]
    anchors = spark.createDataFrame([(1, 11, 1), (2, 13, 3), (3, None, None)],
                                    "subscriber_id bigint, home_cell bigint, home_zone bigint")
    got = {(r[0], r[1]): tuple(r)[2:] for r in
           population.zone_catchment(spark.createDataFrame(rows, STAYS), anchors, zones).collect()}
    assert got == {(1, 1): (1, 100.0, 5.0, 1.0), (2, 1): (1, 100.0, 3.0, 1.0), (2, 3): (1, 0.0, 1.0, 0.0),
                   (3, 3): (1, 0.0, 5.0, None)}


def test_silent_cell_beside_a_busy_one(spark):
    active = {1: [0, 1, 5, 6], 2: range(10), 3: [0]}  # hours with ten records each; cell 3 has no neighbour
    rows = [(cell, DAY + dt.timedelta(hours=h, minutes=m)) for cell, hours in active.items() for h in hours for m in range(10)]
    pairs = spark.createDataFrame([(1, 2, 5), (2, 3, 4)], "cell_a bigint, cell_b bigint, n_pairs bigint")
    located = spark.createDataFrame(rows, "cell_id bigint, ts timestamp_ntz")
    found = network.cell_outages(located, pairs, min_expected=12).orderBy("start_ts").collect()
    hour = lambda h: DAY + dt.timedelta(hours=h)
    assert [tuple(r) for r in found] == [(1, hour(2), hour(5), 30, 12.0, False), (1, hour(7), hour(10), 30, 12.0, True)]


def test_unknown_cell_is_placed_between_its_users_other_cells(spark):
    points = [(0, 0), (500, 5), (9, 10), (500, 60), (0, 70), (101, 200), (500, 201)]
    records = seq.assign_buckets(trajectory(spark, points))
    got = {r[0]: tuple(r)[1:] for r in network.unknown_cell_positions(records, grid_cells(spark)).collect()}
    assert got == {500: (3, 3, 116.0, 40.0), 101: (1, 0, None, None)}


def test_panel_answers(spark):
    # Made-up answers: padded, in capitals, repeated, missing and unknown.
    rows = [(1, 1, DAY, " Bus "), (2, 1, DAY, "CAR"), (3, 1, DAY + dt.timedelta(1), None), (4, 2, DAY, "boat")]
    panel = spark.createDataFrame(rows, "answer_id bigint, subscriber_id bigint, answered_at timestamp_ntz, commute_mode string")
    assert [tuple(r) for r in models.panel_modes(panel).collect()] == [(1, "car")]


def commuters(spark, mode_of):
    """Made-up commuters who travel ten minutes over their own distance."""
    trips, anchors, labels = [], [], []
    for who in range(200):
        metres = 500.0 if who % 3 else 15000.0
        depart = DAY + dt.timedelta(hours=8)
        trips.append((who, 1, 2, 1, 2, depart, depart + dt.timedelta(minutes=10), metres))
        anchors.append((who, 1, 1, 2, 2))
        labels.append((who, mode_of(who)))
    return (spark.createDataFrame(trips, "subscriber_id bigint, origin_cell bigint, dest_cell bigint, origin_zone bigint, "
                                         "dest_zone bigint, depart_ts timestamp_ntz, arrive_ts timestamp_ntz, distance_m double"),
            spark.createDataFrame(anchors, "subscriber_id bigint, home_cell bigint, home_zone bigint, work_cell bigint, work_zone bigint"),
            spark.createDataFrame(labels, "subscriber_id bigint, mode string"))


def test_modes_are_learnt_when_distance_tells_them_apart(spark):
    trips, anchors, labels = commuters(spark, lambda who: "walk" if who % 3 else "car")
    modes = models.commute_mode_classifier(trips, anchors, labels)
    assert tuple(models.mode_accuracy(modes, labels).first()) == (60, 1.0)
    shares = {r["mode"]: (r["n_trips"], r["share"]) for r in population.od_by_mode(trips, anchors, modes).collect()}
    assert shares == {"walk": (133, 133 / 200), "car": (67, 67 / 200)}


def test_without_any_answers_everyone_gets_one_mode(spark):
    trips, anchors, labels = commuters(spark, lambda who: "bus")
    modes = models.commute_mode_classifier(trips, anchors, labels.where(F.lit(False)))
    assert modes.select("predicted_mode").distinct().count() == 1 and modes.count() == 200
