"""Repeat purchase prediction and RFM buyer segmentation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    log,
    struct,
    when,
)

from retailflow import period
from retailflow.functions.numeric import total
from retailflow.functions.times import DAY_SECONDS, SECONDS, timestamp_to_epoch
from retailflow.session import materialize
from retailflow.sources.shop import ShopReader

HORIZON = timedelta(days=7)
_SEED = 1


def _features_and_label_at(cut: date, first_day: date) -> Column:
    """Aggregate a user's orders into features as of ``cut`` and a label for reordering within the horizon."""
    seconds_since_cutoff = (
        timestamp_to_epoch("created", SECONDS)
        - (cut - date(1970, 1, 1)).days * DAY_SECONDS
    )
    past_orders = count_if(seconds_since_cutoff < 0)
    return struct(
        past_orders.alias("past_orders"),
        bool_or(seconds_since_cutoff.between(0, HORIZON.days * DAY_SECONDS - 1)).alias(
            "reordered"
        ),
        log(past_orders / max((cut - first_day).days, 1)).alias("log_rate"),
        (
            -F.max(when(seconds_since_cutoff < 0, seconds_since_cutoff)) / DAY_SECONDS
        ).alias("idle_days"),
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cut: date = period.PREDICTED_WEEK,
    first_day: date = period.FIRST_DAY,
) -> DataFrame:
    """Return each existing buyer's probability of ordering in the week from ``cut``, with the actual outcome.

    A logistic regression on order rate and recency is trained on the week
    before the cutoff, so no data from the cutoff onwards leaks into the prediction.
    """
    orders = (
        ShopReader(spark, data_dir)
        .dated_orders("user_id")
        .filter("user_id IS NOT NULL")
    )
    users = materialize(
        orders.groupBy("user_id").agg(
            _features_and_label_at(cut - HORIZON, first_day).alias("then"),
            _features_and_label_at(cut, first_day).alias("now"),
        )
    )
    assemble = VectorAssembler(
        inputCols=["log_rate", "idle_days"], outputCol="features"
    ).transform
    training_users = users.select("then.*").filter("past_orders > 0")
    training_data = training_users.selectExpr(
        "log_rate", "idle_days", "double(reordered) AS label"
    )
    # One neutral example per class keeps the coefficients finite when the training data is empty or single-class.
    prior = spark.sql(
        "SELECT -1D AS log_rate, 7D AS idle_days, explode(array(0D, 1D)) AS label"
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        assemble(training_data.union(prior))
    )
    scored = model.transform(
        assemble(users.select("user_id", "now.*").filter("past_orders > 0"))
    )
    return scored.select(
        "user_id",
        "past_orders",
        "reordered",
        vector_to_array("probability")[1].alias("probability"),
    )


def buyer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = period.DAY_AFTER,
    num_segments: int = 5,
) -> DataFrame:
    """Cluster buyers with k-means on recency, frequency and spend. Segments are numbered by ascending spend.

    Frequency and spend are log-transformed, and all three features are standardised to mean 0 and variance 1.
    """
    orders = (
        ShopReader(spark, data_dir)
        .dated_orders("user_id", "final_total_amount")
        .filter("user_id IS NOT NULL")
    )
    buyers = materialize(
        orders.groupBy("user_id").agg(
            datediff(lit(as_of), F.max("day")).alias("recency_days"),
            count("*").alias("order_count"),
            total("final_total_amount").alias("spend"),
        )
    )
    feature_exprs = ["recency_days", "log1p(order_count)", "log1p(greatest(spend, 0))"]
    mean_stddev_exprs = (
        f"array(avg({c}), if(min({c}) < max({c}), stddev_pop({c}), 1))"
        for c in feature_exprs
    )
    feature_stats = buyers.selectExpr(*mean_stddev_exprs).first()
    if feature_stats[0][0] is None:
        return buyers.withColumn("segment", lit(0))
    scaled = array(
        *(
            (expr(c) - mean) / stddev
            for c, (mean, stddev) in zip(feature_exprs, feature_stats)
        )
    )
    buyer_features = buyers.withColumn("features", array_to_vector(scaled))

    model = KMeans(k=num_segments, seed=_SEED, maxIter=40, tol=1e-2).fit(buyer_features)
    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(buyer_features).select(
        *buyers.columns, segment.cast("int").alias("segment")
    )
