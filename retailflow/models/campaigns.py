"""Scripted traffic detection for paid campaigns, trained on a manually labelled subset of devices."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    expr,
    lit,
    lower,
    trim,
)

from retailflow.models.automation import behaviour_events, compute_device_features
from retailflow.operators.versions import earliest, latest
from retailflow.session import materialize
from retailflow.sources.app_log import PLACEHOLDER_DEVICE_ID
from retailflow.sources.tables import read_table

_SEED = 1


def latest_device_labels(reviews: DataFrame) -> DataFrame:
    """Return each device's latest conclusive verdict as ``reviewed_as_script``, ignoring case and padding."""
    normalised = reviews.withColumn("verdict", lower(trim("verdict")))
    valid_reviews = normalised.filter(
        "mid IS NOT NULL AND verdict IN ('script', 'person')"
    )
    latest_reviews = latest(valid_reviews, ["mid"], ["review_time", "review_id"])
    return latest_reviews.selectExpr("mid", "verdict = 'script' AS reviewed_as_script")


def score_devices(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Predict each device's probability of being scripted with a random forest on its behavioural features.

    A third of the devices are ``held_out`` of training for evaluation. If the
    training data lacks either class, no model is fitted and the score is null.
    """
    features = compute_device_features(events)
    feature_cols = (
        coalesce(col(name).cast("double"), lit(-1.0))
        for name in features.columns
        if name != "mid"
    )
    model_cols = {
        "held_out": crc32("mid") % 3 == 0,
        "features": array_to_vector(array(*feature_cols)),
    }
    assembled = features.withColumns(model_cols).select("mid", "events", *model_cols)
    devices = materialize(assembled.join(latest_device_labels(reviews), "mid", "left"))
    training_data = (
        devices.filter("NOT held_out")
        .selectExpr("features", "double(reviewed_as_script) AS label")
        .dropna()
    )
    if training_data.select("label").distinct().count() < 2:
        scored = devices.withColumn("score", lit(None).cast("double"))
    else:
        forest = RandomForestClassifier(
            numTrees=40, maxDepth=9, minInstancesPerNode=2, seed=_SEED
        )
        scored = (
            forest.fit(training_data)
            .transform(devices)
            .withColumn("score", vector_to_array("probability")[1])
        )
    return scored.selectExpr(
        "mid",
        "events",
        "reviewed_as_script",
        "held_out",
        "score",
        "score >= 0.5 AS is_script",
    )


def scripted_device_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign device's probability of being scripted, with its manual review label."""
    events = behaviour_events(spark, data_dir, "campaign_log")
    return score_devices(events, read_table(spark, data_dir, "device_reviews"))


def campaign_channel_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many devices acquired by each install channel are scripted and so should not be paid for.

    Uses first-touch attribution. The placeholder device ID is excluded because many devices share it.
    """
    events = behaviour_events(spark, data_dir, "campaign_log").filter(
        col("mid") != PLACEHOLDER_DEVICE_ID
    )
    channels = earliest(events.select("mid", "ts", "seq", "ch"), ["mid"], ["ts", "seq"])
    devices = score_devices(events, read_table(spark, data_dir, "device_reviews")).join(
        channels, "mid"
    )
    return devices.groupBy(col("ch").alias("channel")).agg(
        count("*").alias("devices"),
        count_if("is_script").alias("scripted_devices"),
        avg("score").alias("expected_script_share"),
        expr("sum(if(is_script, events, 0)) / sum(events) AS scripted_event_share"),
    )
