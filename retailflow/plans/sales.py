"""Sales reports over current orders of every status. Null amounts do not contribute to totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    lit,
    min_by,
    percentile_approx,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from retailflow import period
from retailflow.functions.buyers import age_group, gender_name
from retailflow.functions.numeric import from_cents, line_cents, coalesce_zero, total
from retailflow.functions.times import (
    DAY_SECONDS,
    MINUTE_SECONDS,
    SECONDS,
    timestamp_to_epoch,
    iso_day,
    epoch_to_bucket,
    epoch_to_timestamp,
)
from retailflow.operators.lookups import lookup
from retailflow.operators.sizes import fits_broadcast
from retailflow.operators.versions import top_n_per_key
from retailflow.sources.shop import ShopReader

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def _order_measures() -> list[Column]:
    return [
        count("*").alias("order_count"),
        count_distinct("user_id").alias("buyers"),
        total("final_total_amount").alias("amount"),
    ]


def province_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by province and day."""
    shop = ShopReader(spark, data_dir)
    orders = shop.dated_orders("province_id", "user_id", "final_total_amount")
    daily_totals = orders.groupBy(iso_day("day").alias("dt"), "province_id").agg(
        *_order_measures()
    )
    provinces = shop.provinces("name", "area_code").toDF(
        "province_id", "province_name", "province_area_code"
    )
    return daily_totals.join(provinces, "province_id", "left").select(
        "dt", *provinces.columns, "order_count", "buyers", "amount"
    )


def age_gender_revenue(
    spark: SparkSession, data_dir: str, as_of_date: date = period.LAST_DAY
) -> DataFrame:
    """Aggregate orders, buyers and revenue by age group and gender; both are null for unknown buyers."""
    shop = ShopReader(spark, data_dir)
    user_totals = (
        shop.dated_orders("user_id", "final_total_amount")
        .groupBy("user_id")
        .agg(
            count("*").alias("orders"),
            count("final_total_amount").alias("amounts"),
            F.sum("final_total_amount").alias("amount"),
        )
    )
    demographics = shop.users("birthday", "gender").select(
        "user_id",
        age_group("birthday", as_of_date).alias("user_age_group"),
        gender_name("gender").alias("user_gender"),
    )
    return (
        user_totals.join(demographics, "user_id", "left")
        .groupBy("user_age_group", "user_gender")
        .agg(
            F.sum("orders").alias("order_count"),
            count("user_id").alias("buyers"),
            total("amount").alias("amount"),
            try_divide(F.sum("amount"), F.sum("amounts")).alias("average_amount"),
        )
    )


def product_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by category and trademark, with subtotals for both category levels and a grand total.

    ``level`` is the number of grouping columns for a row, which distinguishes subtotals from null dimension values.
    """
    shop = ShopReader(spark, data_dir)
    skus = shop.skus("category3_id", "tm_id")
    categories = shop.categories("category2_id")
    sku_categories = lookup(skus, categories, "category3_id", spread="sku_id")
    sales = shop.join_lines(
        shop.sales(), sku_categories, "sku_id", fits=fits_broadcast(skus, categories)
    )
    hierarchy = ("category2_id", "category3_id", "tm_id")
    totals = sales.rollup(*hierarchy).agg(
        (len(hierarchy) - bit_count(grouping_id())).alias("level"),
        count_distinct("order_id").alias("order_count"),
        total("sku_num").alias("units"),
        total(col("order_price") * col("sku_num")).alias("amount"),
    )
    return totals.select("level", *hierarchy, "order_count", "units", "amount")


def daily_top_spus(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return each day's top products by revenue, computed in cents. Ties go to the lowest ``spu_id``."""
    shop = ShopReader(spark, data_dir)
    measures = (total("units").alias("units"), F.sum("amount").alias("amount"))
    order_lines = shop.sales().select(
        "day", "sku_id", col("sku_num").alias("units"), line_cents().alias("amount")
    )
    # Pre-aggregate to one row per SKU and day so that popular SKUs do not skew the join.
    product_totals = (
        order_lines.groupBy("day", "sku_id")
        .agg(*measures)
        .join(shop.skus("spu_id").filter("spu_id IS NOT NULL"), "sku_id")
        .groupBy("day", "spu_id")
        .agg(*measures)
    )
    top_products = top_n_per_key(
        product_totals, ["day"], [desc("amount"), "spu_id"], top_n
    )
    return top_products.join(shop.spus("spu_name"), "spu_id", "left").select(
        iso_day("day").alias("dt"),
        "rank",
        "spu_id",
        "spu_name",
        "units",
        from_cents("amount").alias("amount"),
    )


def _read_buyer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = (
        ShopReader(spark, data_dir)
        .dated_orders("user_id", "final_total_amount")
        .filter("user_id IS NOT NULL")
    )
    return orders.withColumn("amount", coalesce_zero("final_total_amount"))


def new_and_returning_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning buyers per day, and split revenue into first and repeat orders."""
    buyer_days = (
        _read_buyer_orders(spark, data_dir)
        .groupBy("user_id", "day")
        .agg(
            F.sum("amount").alias("amount"),
            min_by("amount", struct("created", "order_id")).alias("opening_amount"),
        )
        .withColumn(
            "is_new", col("day") == F.min("day").over(Window.partitionBy("user_id"))
        )
    )
    return buyer_days.groupBy(iso_day("day").alias("dt")).agg(
        expr("count_if(is_new) AS new_buyers"),
        expr("count_if(NOT is_new) AS returning_buyers"),
        expr("sum(if(is_new, opening_amount, 0)) AS first_order_amount"),
        expr("sum(if(is_new, amount - opening_amount, amount)) AS repeat_amount"),
    )


def buyer_cohort_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly buyer retention, with cohorts defined by first-order week (Monday to Sunday)."""
    buyer_weeks = (
        _read_buyer_orders(spark, data_dir)
        .groupBy("user_id", trunc("day", "week").alias("week"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn("cohort", F.min("week").over(Window.partitionBy("user_id")))
    )
    cohort_weeks = buyer_weeks.groupBy(
        iso_day("cohort").alias("cohort_week"),
        expr("int(datediff(week, cohort) / 7) AS week_offset"),
    ).agg(count("*").alias("buyers"), F.sum("amount").alias("amount"))
    # Every cohort member orders in week 0, so the maximum weekly buyer count is the cohort size.
    with_cohort_size = cohort_weeks.withColumn(
        "cohort_size", F.max("buyers").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.selectExpr(
        "cohort_week",
        "week_offset",
        "buyers",
        "cohort_size",
        "buyers / cohort_size AS share",
        "amount",
    )


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per province using mergeable sketches."""
    orders = (
        ShopReader(spark, data_dir)
        .orders("province_id", "final_total_amount")
        .filter("final_total_amount IS NOT NULL")
    )
    approx_quantiles = percentile_approx(
        "final_total_amount", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    province_stats = orders.groupBy("province_id").agg(
        count("*").alias("order_count"), approx_quantiles.alias("quantiles")
    )
    quantile_cols = (
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return province_stats.select("province_id", "order_count", *quantile_cols)


def category_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's cancelled and refunded amounts, to the cent, and their share of ordered value."""
    shop = ShopReader(spark, data_dir)
    measures = {
        "lines": lit(1),
        "amount": line_cents(),
        "cancelled_amount": when(col("order_status") == "CANCELLED", line_cents()),
        "refunded_amount": when(col("order_status") == "REFUNDED", line_cents()),
    }
    category_totals = (
        shop.sales("order_status")
        .groupBy("sku_id")
        .agg(*(total(value).alias(name) for name, value in measures.items()))
        .join(shop.skus("category3_id"), "sku_id", "left")
        .groupBy("category3_id")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return category_totals.join(shop.categories("name"), "category3_id", "left").select(
        "category3_id",
        col("name").alias("category3_name"),
        "lines",
        *(from_cents(name).alias(name) for name in measures if name != "lines"),
        expr("try_divide(cancelled_amount + refunded_amount, amount) AS lost_share"),
    )


def flash_sale_bursts(
    spark: SparkSession, data_dir: str, rate_multiplier: int = 10, min_orders: int = 5
) -> DataFrame:
    """Detect bursts: consecutive minutes with an order rate at least ``rate_multiplier`` times that day's average.

    Each minute also needs ``min_orders`` orders, to avoid false positives on low-volume days. Bursts are split at midnight.
    """
    minute_totals = (
        ShopReader(spark, data_dir)
        .dated_orders("final_total_amount")
        .groupBy(
            "day",
            epoch_to_bucket(
                timestamp_to_epoch("created", SECONDS), MINUTE_SECONDS
            ).alias("minute"),
        )
        .agg(count("*").alias("orders"), total("final_total_amount").alias("amount"))
    )
    day_window = Window.partitionBy("day")
    projected_daily_orders = col("orders") * (DAY_SECONDS // MINUTE_SECONDS)
    is_busy = (col("orders") >= min_orders) & (
        projected_daily_orders >= rate_multiplier * F.sum("orders").over(day_window)
    )
    busy_minutes = minute_totals.withColumn("is_busy", is_busy).filter("is_busy")
    # Gaps and islands: minute minus row number is constant across consecutive minutes.
    islands = busy_minutes.withColumn(
        "run", col("minute") - row_number().over(day_window.orderBy("minute"))
    )
    bursts = islands.groupBy("day", "run").agg(
        epoch_to_timestamp(F.min("minute") * MINUTE_SECONDS, SECONDS)
        .cast("string")
        .alias("start_time"),
        count("*").alias("minutes"),
        F.sum("orders").alias("order_count"),
        F.max("orders").alias("peak_orders"),
        F.sum("amount").alias("amount"),
    )
    return bursts.drop("day", "run")
