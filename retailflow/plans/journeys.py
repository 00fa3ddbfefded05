"""Customer journey analytics, from app browsing to purchase."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from retailflow.functions.numeric import as_integer, coalesce_zero, total
from retailflow.functions.times import DAY_SECONDS, MILLIS, timestamp_to_epoch, iso_day
from retailflow.operators.lookups import lookup
from retailflow.operators.sequences import after, as_of_join, with_running_aggregates
from retailflow.operators.sizes import fits_broadcast
from retailflow.session import run_concurrently, materialize
from retailflow.sources.app_log import (
    SESSION_GAP_MS,
    extract_displayed_skus,
    deduplicate_events,
    read_app_events,
)
from retailflow.sources.shop import ShopReader

FUNNEL_PAGES = ("product", "cart", "checkout", "payment")
ATTRIBUTION_WINDOW_MS = DAY_SECONDS * MILLIS


def page_transitions(
    spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Count page transitions, with the average dwell time on the source page. A null ``to_page`` is an exit."""
    events = read_app_events(spark, data_dir, "page_id", "during_time").filter(
        "page_id IS NOT NULL"
    )
    views = deduplicate_events(
        events, "mid", "ts", "page_id", as_integer("during_time").alias("during_time")
    )
    next_view = after(F.min, struct("ts", "seq", "page_id"))
    with_next_view = with_running_aggregates(
        materialize(views.drop("digest")), ["mid"], ["ts", "seq"], following=next_view
    )
    to_page = when(col("following.ts") - col("ts") <= gap_ms, col("following.page_id"))
    transitions = with_next_view.groupBy(
        col("page_id").alias("from_page"), to_page.alias("to_page")
    ).agg(count("*").alias("moves"), avg("during_time").alias("average_during_time"))
    share = col("moves") / F.sum("moves").over(Window.partitionBy("from_page"))
    return transitions.select(
        "from_page", "to_page", "moves", share.alias("share"), "average_during_time"
    )


def purchase_funnel(
    spark: SparkSession, data_dir: str, pages: Sequence[str] = FUNNEL_PAGES
) -> DataFrame:
    """Count the devices that reach each funnel step from product page to payment, in order and on the same day.

    Other pages may be viewed between steps. Any day with a funnel page view has a row for every step.
    ``share`` is the conversion rate from the previous step, or null if no device reached that step.
    """
    events = read_app_events(spark, data_dir, "page_id").filter(
        col("page_id").isin(*pages)
    )
    views = materialize(events.select("day", "mid", "page_id", "ts").distinct())
    join_keys = ["day", "mid"]
    can_broadcast = fits_broadcast(views)
    zero_counts = views.selectExpr("day", "0 AS devices").distinct()
    step_dfs, reached_devices = [], None
    for step, page in enumerate(pages, start=1):
        step_views = views.filter(col("page_id") == page)
        if reached_devices is not None:
            step_views = lookup(
                step_views,
                reached_devices,
                join_keys,
                spread="ts",
                how="inner",
                fits=can_broadcast,
            ).filter("ts >= reached_at")
        reached_devices = step_views.groupBy(*join_keys).agg(
            F.min("ts").alias("reached_at")
        )
        increments = reached_devices.selectExpr("day", "1 AS devices").union(
            zero_counts
        )
        step_dfs.append(
            increments.withColumns(
                {"dt": iso_day("day"), "step": lit(step), "page": lit(page)}
            )
        )
    counts = (
        reduce(DataFrame.union, step_dfs)
        .groupBy("dt", "step", "page")
        .agg(F.sum("devices").alias("devices"))
    )
    previous_step_count = lag("devices").over(Window.partitionBy("dt").orderBy("step"))
    return counts.withColumn(
        "share", try_divide("devices", coalesce(previous_step_count, "devices"))
    )


def active_to_buyer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same-day conversion rate of signed-in app users and the daily count of buyers with no app activity."""
    active_users = read_app_events(spark, data_dir, "uid").select(
        "day", as_integer("uid").alias("user_id"), lit(True).alias("active")
    )
    buyers = (
        ShopReader(spark, data_dir)
        .dated_orders("user_id")
        .selectExpr("day", "user_id", "false AS active")
    )
    daily_users = (
        active_users.unionByName(buyers)
        .filter("user_id IS NOT NULL")
        .groupBy("day", "user_id")
        .agg(expr("bool_or(active) AS active"), expr("bool_or(NOT active) AS buys"))
    )
    daily_counts = daily_users.groupBy(iso_day("day").alias("dt")).agg(
        expr("count_if(active) AS active_users"),
        expr("count_if(active AND buys) AS active_buyers"),
        expr("count_if(NOT active) AS other_buyers"),
    )
    return daily_counts.filter("active_users > 0").withColumn(
        "conversion", expr("active_buyers / active_users")
    )


def sku_exposure_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impressions, distinct devices reached, order lines and units sold for each SKU."""
    events = read_app_events(spark, data_dir, "displays").filter("size(displays) > 0")
    exposure = (
        deduplicate_events(
            events, "mid", extract_displayed_skus()["sku_id"].alias("skus")
        )
        .select("mid", explode("skus").alias("sku_id"))
        .groupBy("sku_id")
        .agg(count("*").alias("impressions"), count_distinct("mid").alias("devices"))
    )
    sales = (
        ShopReader(spark, data_dir)
        .lines("sku_id", "sku_num")
        .filter("sku_id IS NOT NULL")
        .groupBy("sku_id")
        .agg(count("*").alias("lines"), total("sku_num").alias("units"))
    )
    count_columns = (
        coalesce_zero(name).alias(name)
        for name in ("impressions", "devices", "lines", "units")
    )
    return exposure.join(sales, "sku_id", "full").select("sku_id", *count_columns)


def display_attribution(
    spark: SparkSession, data_dir: str, lookback_ms: int = ATTRIBUTION_WINDOW_MS
) -> DataFrame:
    """Aggregate daily sales by display type, using last-touch attribution per buyer and SKU.

    Lines with no impression within ``lookback_ms`` (one day by default) before the order have ``attributed`` false.
    """
    events = read_app_events(spark, data_dir, "uid", "displays").withColumn(
        "user_id", as_integer("uid")
    )
    displays = events.filter("user_id IS NOT NULL").select(
        "user_id", "ts", col("ts").alias("shown_at"), inline(extract_displayed_skus())
    )
    sales = (
        ShopReader(spark, data_dir)
        .sales("user_id")
        .withColumn("ts", timestamp_to_epoch("created", MILLIS))
    )
    displays, lines = run_concurrently(
        spark,
        lambda: materialize(displays),
        lambda: materialize(
            sales.select("user_id", "sku_id", "ts", "day", "order_price", "sku_num")
        ),
    )
    with_last_display = as_of_join(lines, displays, ["user_id", "sku_id"], "ts")
    is_attributed = coalesce(col("ts") - col("shown_at") <= lookback_ms, lit(False))
    return with_last_display.groupBy(
        iso_day("day").alias("dt"),
        is_attributed.alias("attributed"),
        when(is_attributed, col("display_type")).alias("display_type"),
    ).agg(
        count("*").alias("lines"),
        total("sku_num").alias("units"),
        total(col("order_price") * col("sku_num")).alias("amount"),
    )
