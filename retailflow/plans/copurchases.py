"""Market basket analysis of SKU co-purchases. An order's basket is its set of distinct SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from retailflow.operators.baskets import (
    co_occurrence_rank,
    frequent_pairs,
    partner_counts,
)
from retailflow.operators.lookups import enrich
from retailflow.session import run_concurrently, materialize
from retailflow.sources.shop import ShopReader


def _read_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = ShopReader(spark, data_dir).lines("order_id", "sku_id")
    return materialize(
        lines.selectExpr("order_id AS basket", "sku_id AS item").dropna().distinct()
    )


def skus_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return the SKU pairs that co-occur in at least ``min_orders`` orders, with confidence and lift."""
    items = _read_basket_items(spark, data_dir)
    order_counts, pair_counts = run_concurrently(
        spark,
        lambda: materialize(items.groupBy("item").agg(count("*").alias("orders"))),
        lambda: materialize(frequent_pairs(items, min_orders)),
    )
    basket_count = items.agg(count_distinct("basket")).scalar()
    pairs = pair_counts.selectExpr(
        "item AS sku_a",
        "partner AS sku_b",
        "together AS pair_orders",
        "xxhash64(item, partner) AS pair",
    )
    enriched_pairs = enrich(
        pairs,
        {
            "sku_a": order_counts.toDF("sku_a", "orders_a"),
            "sku_b": order_counts.toDF("sku_b", "orders_b"),
        },
        spread="pair",
    )
    confidence = col("pair_orders") / col("orders_a")
    return enriched_pairs.select(
        "sku_a",
        "sku_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        confidence.alias("confidence"),
        (confidence * basket_count / col("orders_b")).alias("lift"),
    )


def sku_copurchase_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each SKU's degree and weighted PageRank in the co-purchase graph."""
    items = _read_basket_items(spark, data_dir)
    degrees, scores = run_concurrently(
        spark,
        lambda: materialize(partner_counts(items)),
        lambda: co_occurrence_rank(items, iterations, damping),
    )
    return degrees.join(scores, "item").toDF("sku_id", "neighbours", "score")
