"""Learned models: quality on held-out subscribers."""

import os

import pytest
from pyspark.sql import functions as F

from cellflow.operators.models import held_out
from cellflow.plans import catalog
from cellflow.plans.inputs import Inputs


def test_device_classifier_separates_machines(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = catalog.iot_device_classifier(spark, folder)
    labels = Inputs(spark, folder).table("subscribers").select(
        "subscriber_id", (F.col("segment") == "iot").cast("int").alias("y"))
    h = scores.join(labels, "subscriber_id").where(held_out()).select("p_iot", "y").toPandas()
    pos, neg = h[h.y == 1].p_iot.values, h[h.y == 0].p_iot.values
    if len(pos) == 0 or len(neg) == 0:
        pytest.skip("no held-out subscribers of one class")
    auc = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert auc >= 0.9
    assert scores.count() == scores.select("subscriber_id").distinct().count()
