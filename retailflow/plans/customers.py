"""Customer summary table with one row of order and app activity metrics per customer."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    expr,
    lit,
    row_number,
    when,
)

from retailflow import period
from retailflow.functions.numeric import as_integer, total
from retailflow.functions.times import iso_day
from retailflow.session import materialize
from retailflow.sinks.named_tables import DailyTableSpec, NamedTables
from retailflow.sources.app_log import app_events
from retailflow.sources.shop import ShopReader

CUSTOMERS = DailyTableSpec(
    "customers",
    "user_id bigint, user_level string, first_order_date string, last_order_date string, order_count bigint, "
    "amount double, order_count_7d bigint, amount_7d double, top_category3_id bigint, last_active_date string, "
    "active_days bigint, longest_streak bigint, dt string",
)
_ZERO_FILL_COLUMNS = [
    "order_count",
    "amount",
    "order_count_7d",
    "amount_7d",
    "active_days",
    "longest_streak",
]


def _aggregate_spending(orders: DataFrame, run_date: date) -> DataFrame:
    is_recent = col("day") > run_date - timedelta(days=7)
    return orders.groupBy("user_id").agg(
        iso_day(F.min("day")).alias("first_order_date"),
        iso_day(F.max("day")).alias("last_order_date"),
        count("*").alias("order_count"),
        total("final_total_amount").alias("amount"),
        count_if(is_recent).alias("order_count_7d"),
        total(when(is_recent, col("final_total_amount"))).alias("amount_7d"),
    )


def _get_favourite_categories(orders: DataFrame, shop: ShopReader) -> DataFrame:
    categories = shop.skus("category3_id").dropna()
    lines = shop.join_lines(
        shop.lines("order_id", "sku_id"), categories, "sku_id", "inner"
    )
    purchases = shop.join_lines(
        lines, orders.select("order_id", "user_id"), "order_id", "inner"
    )
    counts = purchases.groupBy("user_id", "category3_id").agg(count("*").alias("lines"))
    top_category = expr(
        "min_by(category3_id, struct(-lines, category3_id)) AS top_category3_id"
    )
    return counts.groupBy("user_id").agg(top_category)


def _aggregate_app_activity(shop: ShopReader, run_date: date) -> DataFrame:
    """Compute each user's last active date, active day count and longest streak.

    Streaks use gaps and islands: date minus row number is constant across consecutive days.
    The window holds one row per user and day, regardless of event volume.
    """
    events = app_events(shop.messages("app_log"), "uid").filter(col("day") <= run_date)
    active_days = (
        events.select(as_integer("uid").alias("user_id"), "day").dropna().distinct()
    )
    streak_id = date_sub(
        "day", row_number().over(Window.partitionBy("user_id").orderBy("day"))
    )
    streaks = active_days.withColumn("streak", streak_id).groupBy("user_id", "streak")
    return (
        streaks.agg(count("*").alias("days"), F.max("day").alias("last_day"))
        .groupBy("user_id")
        .agg(
            iso_day(F.max("last_day")).alias("last_active_date"),
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
    )


def summarize_customers(tables: NamedTables, shop: ShopReader, run_date: date) -> None:
    """Overwrite the ``run_date`` partition of the customer summary.

    Include all registered users and anyone who had ordered or signed in by the end of that day.
    """
    dated_orders = shop.dated_orders("user_id", "final_total_amount").drop("created")
    orders = materialize(
        dated_orders.filter(col("user_id").isNotNull() & (col("day") <= run_date))
    )
    summaries = [
        shop.users("user_level"),
        _aggregate_spending(orders, run_date),
        _get_favourite_categories(orders, shop),
        _aggregate_app_activity(shop, run_date),
    ]
    customers = reduce(
        lambda left, right: left.join(right, "user_id", "full"), summaries
    ).fillna(0, _ZERO_FILL_COLUMNS)
    tables.replace_days(
        CUSTOMERS,
        customers.withColumn("dt", lit(run_date.isoformat())),
        [run_date.isoformat()],
    )


def customer_summary_table(
    spark: SparkSession, data_dir: str, run_date: date = period.LAST_DAY
) -> DataFrame:
    """Return one row per customer as of ``run_date``: level, orders, spend, favourite category and app activity."""
    tables = NamedTables.scratch(spark)
    summarize_customers(tables, ShopReader(spark, data_dir), run_date)
    return tables.read(CUSTOMERS).filter(col("dt") == run_date.isoformat()).drop("dt")
