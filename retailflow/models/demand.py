"""Week-ahead demand forecast per category."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, greatest, lit, posexplode

from retailflow import period
from retailflow.functions.numeric import coalesce_zero, total
from retailflow.functions.times import iso_day
from retailflow.session import materialize
from retailflow.sources.shop import ShopReader

WEEK = 7


def next_week_profile(daily_units: np.ndarray) -> np.ndarray:
    """Forecast the next seven days as multiples of the mean of ``daily_units``, which must cover whole weeks.

    Multiplies day-of-week seasonality by a linear trend fitted to the weekly
    means. Negative daily units and forecasts are clipped to zero.
    """
    weeks = np.clip(daily_units, 0, None).reshape(-1, WEEK)
    if not weeks.any():
        return np.ones(WEEK)
    weeks = weeks / weeks.mean()
    slope = (
        np.polyfit(np.arange(len(weeks)), weeks.mean(axis=1), 1)[0]
        if len(weeks) > 1
        else 0.0
    )
    growth = slope * (len(weeks) + 1) / 2
    return weeks.mean(axis=0) * max(1 + growth, 0)


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    week_start: date = period.PREDICTED_WEEK,
    training_weeks: int = 3,
) -> DataFrame:
    """Return forecast and actual units per category for the seven days from ``week_start``.

    The baseline level is estimated per category. Weekly seasonality and trend are
    estimated shop-wide, because a few weeks of one category are mostly noise.
    """
    shop = ShopReader(spark, data_dir)
    training_days = training_weeks * WEEK
    sales = shop.sales().select(
        "sku_id", "sku_num", datediff("day", lit(week_start)).alias("ahead")
    )
    units = materialize(
        sales.filter(col("ahead").between(-training_days, WEEK - 1))
        .groupBy("sku_id", "ahead")
        .agg(total("sku_num").alias("units"))
        .join(shop.skus("category3_id").filter("category3_id IS NOT NULL"), "sku_id")
        .groupBy("category3_id", "ahead")
        .agg(F.sum("units").alias("units"))
    )
    training_data = units.filter("ahead < 0")
    shop_units = dict(training_data.groupBy("ahead").agg(F.sum("units")).collect())
    profile = next_week_profile(
        np.array(
            [shop_units.get(day, 0) for day in range(-training_days, 0)], dtype=float
        )
    )

    levels = training_data.groupBy("category3_id").agg(
        (greatest(F.sum("units"), lit(0)) / training_days).alias("level")
    )
    forecasts = levels.select(
        "*", posexplode(lit(profile.tolist())).alias("ahead", "factor")
    )
    return forecasts.join(units, ["category3_id", "ahead"], "left").select(
        "category3_id",
        iso_day(date_add(lit(week_start), "ahead")).alias("dt"),
        coalesce_zero("units").alias("actual_units"),
        (col("level") * col("factor")).alias("forecast_units"),
    )
