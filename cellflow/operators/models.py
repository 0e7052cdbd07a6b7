"""Validation against survey answers and learned models over signaling features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.session import materialize

def latest_answers(survey: DataFrame) -> DataFrame:
    """Each respondent's latest survey answer (largest date, then survey id)."""
    best = survey.groupBy("subscriber_id").agg(
        F.max(F.struct("survey_date", "survey_id", "home_zone_id", "work_zone_id", "main_mode")).alias("_a")
    )
    return best.select("subscriber_id", "_a.*")


def home_detection_validation(anchors: DataFrame, survey: DataFrame) -> DataFrame:
    """Per surveyed subscriber: reported and detected home zone and whether they
    agree on zone and on district (zone id div 100)."""
    a = latest_answers(survey).join(anchors.select("subscriber_id", "home_zone"), "subscriber_id", "left")
    rep, det = F.col("home_zone_id"), F.col("home_zone")
    return a.select(
        "subscriber_id", rep.alias("reported_zone"), det.alias("detected_zone"),
        (rep == det).alias("same_zone"),
        (F.floor(rep / 100) == F.floor(det / 100)).alias("same_district"),
    )


def next_zone_predictor(stays: DataFrame, test_from: str = "2024-03-25 00:00:00") -> DataFrame:
    """Score a per-subscriber first-order zone transition model on later stays.

    Transitions are consecutive stays with a zone (in visit order). Those whose
    second stay starts before ``test_from`` train: the prediction from zone a is
    the zone most often following a for that subscriber (ties to the smaller
    zone). Later transitions are scored: counted, predicted (a was seen in
    training) and correct.
    """
    from cellflow.operators import sequence as seq

    zoned = stays.where(F.col("zone_id").isNotNull())
    zoned = zoned if seq.BUCKET in zoned.columns else seq.uncut(zoned)
    n = seq.with_neighbours(zoned, ["zone_id"], nxt=False, order=("visit_seq",))
    t = n.where(F.col("prev_visit_seq").isNotNull()).select(
        "subscriber_id", F.col("prev_zone_id").alias("_a"), F.col("zone_id").alias("_b"),
        (F.col("start_ts") < F.lit(test_from).cast("timestamp_ntz")).alias("_train"),
    )
    counts = t.where("_train").groupBy("subscriber_id", "_a", "_b").agg(F.count(F.lit(1)).alias("_c"))
    model = counts.groupBy("subscriber_id", "_a").agg(
        F.max(F.struct(F.col("_c"), (-F.col("_b")).alias("_neg"), F.col("_b"))).alias("_m")
    ).select("subscriber_id", "_a", F.col("_m._b").alias("_pred"))
    test = t.where(~F.col("_train")).join(model, ["subscriber_id", "_a"], "left")
    return test.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count("_pred").alias("n_predicted"),
        F.count(F.when(F.col("_pred") == F.col("_b"), 1)).alias("n_correct"),
    )


def held_out(col: str = "subscriber_id") -> F.Column:
    """Respondents held out for scoring: id mod 10 below 3."""
    return F.pmod(F.col(col), F.lit(10)) < 3


def device_features(records: DataFrame) -> DataFrame:
    """Per subscriber: behaviour features from deduplicated records.

    Activity volume and spread over days and hours, distinct cells, event-type
    mix and regularity of the gaps between records. Computed with two
    map-side combined aggregations (per subscriber and hour, then per
    subscriber) plus the gap statistics from ordered neighbours.
    """
    from cellflow.functions.timefn import floor_ts, micros_between
    from cellflow.operators import sequence as seq

    event_types = ["data", "location_update", "periodic_update", "handover", "call_out", "call_in",
                   "sms_out", "sms_in", "attach", "detach"]
    n = seq.with_neighbours(records, [], nxt=False)
    gap_s = micros_between("prev_ts", "ts") / F.lit(1e6)
    per_hour = n.groupBy("subscriber_id", floor_ts("ts", 3600).alias("_h")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(gap_s).alias("_g"), F.sum(gap_s * gap_s).alias("_g2"), F.count(gap_s).alias("_gn"),
        *[F.count(F.when(F.col("event_type") == e, 1)).alias(f"_e_{e}") for e in event_types],
        F.count(F.when((F.hour("ts") < 6), 1)).alias("_night"),
    )
    cells = records.groupBy("subscriber_id", "cell_id").agg(F.count(F.lit(1)).alias("_c")).groupBy(
        "subscriber_id").agg(F.count(F.lit(1)).alias("n_cells"))
    days = records.groupBy("subscriber_id", F.to_date("ts").alias("_d")).agg(F.count(F.lit(1)).alias("_c")).groupBy(
        "subscriber_id").agg(F.count(F.lit(1)).alias("n_days"))
    agg = per_hour.groupBy("subscriber_id").agg(
        F.sum("_n").alias("n_records"), F.count(F.lit(1)).alias("n_hours"),
        F.sum("_g").alias("_g"), F.sum("_g2").alias("_g2"), F.sum("_gn").alias("_gn"),
        *[F.sum(f"_e_{e}").alias(f"_e_{e}") for e in event_types], F.sum("_night").alias("_night"),
    )
    mean_gap = F.col("_g") / F.col("_gn")
    sd_gap = F.sqrt(F.greatest(F.lit(0.0), F.col("_g2") / F.col("_gn") - mean_gap * mean_gap))
    feats = agg.join(cells, "subscriber_id").join(days, "subscriber_id").select(
        "subscriber_id",
        F.log1p("n_records").alias("f_log_records"),
        (F.col("n_records") / F.col("n_days")).alias("f_per_day"),
        (F.col("n_hours") / F.col("n_days")).alias("f_hours_per_day"),
        F.log1p("n_cells").alias("f_log_cells"),
        F.coalesce(mean_gap, F.lit(0.0)).alias("f_mean_gap"),
        F.coalesce(sd_gap / F.greatest(mean_gap, F.lit(1.0)), F.lit(0.0)).alias("f_gap_cv"),
        (F.col("_night") / F.col("n_records")).alias("f_night_share"),
        *[(F.col(f"_e_{e}") / F.col("n_records")).alias(f"f_share_{e}") for e in event_types],
    )
    return feats


def iot_device_classifier(records: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Probability that each subscriber is a machine device.

    Gradient-boosted trees (Spark ML) on :func:`device_features`, trained on the
    labelled subscribers outside the held-out set (segment iot or not), and
    applied to every subscriber of the records, roamers included.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # One row per subscriber, read by every stage of the training and for scoring.
    feats = materialize(device_features(records))
    cols = [c for c in feats.columns if c.startswith("f_")]
    labels = subscribers.select("subscriber_id", (F.col("segment") == "iot").cast("double").alias("label"))
    train = feats.join(labels, "subscriber_id").where(~held_out())
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=3, seed=7),
    ]).fit(train)
    scored = model.transform(feats)
    p = vector_to_array("probability")[1]
    return scored.select("subscriber_id", p.alias("p_iot"), (p >= 0.5).alias("is_iot"))


# Travel modes a commuter can be assigned.
MODES = ["walk", "bike", "bus", "metro", "car", "taxi"]


def commute_features(trips: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per commuter: mean distance, duration and speed of their morning commutes."""
    from cellflow.functions.timefn import micros_between
    from cellflow.operators.population import commutes

    c = commutes(trips, anchors).withColumn("_s", micros_between("depart_ts", "arrive_ts") / F.lit(1e6))
    return c.groupBy("subscriber_id").agg(
        F.avg("distance_m").alias("f_distance_m"),
        F.avg("_s").alias("f_duration_s"),
        (F.sum("distance_m") / F.greatest(F.sum("_s"), F.lit(1.0))).alias("f_speed_mps"),
        F.count(F.lit(1)).alias("f_n_commutes"),
    )


def survey_modes(survey: DataFrame) -> DataFrame:
    """Commute mode of working respondents by their latest survey answer."""
    return latest_answers(survey).where(F.col("work_zone_id").isNotNull() & F.col("main_mode").isNotNull()).select(
        "subscriber_id", F.col("main_mode").alias("mode"))


def panel_modes(panel: DataFrame) -> DataFrame:
    """Commute mode of panel members by their latest answer that names a known mode."""
    mode = F.lower(F.regexp_replace("commute_mode", r"^\s+|\s+$", ""))
    known = panel.select("subscriber_id", "answered_at", "answer_id", mode.alias("mode")).where(F.col("mode").isin(MODES))
    return known.groupBy("subscriber_id").agg(
        F.max(F.struct("answered_at", "answer_id", "mode")).alias("_a")).select("subscriber_id", "_a.mode")


def commute_mode_classifier(trips: DataFrame, anchors: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Predicted commute mode for every subscriber with a commute.

    ``labels`` holds one ``mode`` per respondent; those in the held-out set are
    not used. A shallow decision tree (Spark ML) over commute distance, duration
    and speed answers if it beats the most frequent training mode on training
    respondents that it has not seen, over ``folds`` folds. Otherwise that mode
    is the answer for everyone.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler

    feats = materialize(commute_features(trips, anchors))
    cols = [c for c in feats.columns if c.startswith("f_")]
    # Respondents are a small panel, so the training rows are few whatever the traffic.
    fold = F.pmod(F.xxhash64("subscriber_id"), F.lit(folds))
    train = materialize(feats.join(labels, "subscriber_id").where(~held_out()).withColumn("_fold", fold))

    def most_frequent(rows: DataFrame) -> str | None:
        top = rows.groupBy("mode").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n"), "mode").first()
        return top["mode"] if top else None

    def tree(rows: DataFrame):
        indexer = StringIndexer(inputCol="mode", outputCol="label").fit(rows)
        return Pipeline(stages=[
            VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep"),
            DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=3, minInstancesPerNode=3, seed=7),
            IndexToString(inputCol="prediction", outputCol="predicted_mode", labels=indexer.labels),
        ]).fit(indexer.transform(rows))

    gain = 0
    for k in range(folds):
        seen, unseen = train.where(F.col("_fold") != k), train.where(F.col("_fold") == k)
        usual = most_frequent(seen)
        if usual is None or unseen.isEmpty():
            continue
        right = (F.col("predicted_mode") == F.col("mode")).cast("int") - (F.col("mode") == usual).cast("int")
        gain += tree(seen).transform(unseen).agg(F.sum(right)).first()[0]
    if gain > 0:
        return tree(train).transform(feats).select("subscriber_id", "predicted_mode")
    return feats.select("subscriber_id", F.lit(most_frequent(train) or "car").alias("predicted_mode"))


def mode_accuracy(predicted: DataFrame, labels: DataFrame) -> DataFrame:
    """Accuracy of the predictions on held-out respondents: ``n`` and ``accuracy`` in one row."""
    both = predicted.join(labels, "subscriber_id").where(held_out())
    return both.agg(F.count(F.lit(1)).alias("n"),
                    F.avg((F.col("predicted_mode") == F.col("mode")).cast("int")).alias("accuracy"))
