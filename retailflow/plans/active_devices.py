"""Reports on daily active devices.

Windows in this module run over one row per device and day, or per day, so
high-volume devices do not skew the window partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    format_string,
    lead,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    to_date,
    unix_date,
)

from retailflow import period
from retailflow.functions.times import HOUR_SECONDS, MILLIS, iso_day, epoch_to_bucket
from retailflow.session import materialize
from retailflow.sinks.tables import KeyedTable, TableSpec
from retailflow.sinks.warehouse import Warehouse
from retailflow.sources.app_log import read_app_events
from retailflow.streaming.app_activity import (
    DAILY_DEVICES,
    REMEMBERED_DAYS,
    record_daily_devices,
)
from retailflow.streaming.context import JobContext

DAILY_TOTALS = TableSpec(
    "activity/daily_totals",
    "dt string, published bigint, within_three_days bigint, restated bigint",
    key=("dt",),
)

RETENTION_DAYS = (1, 3, 7)
ROLLING_DAYS = {"dau": 1, "wau": 7, "mau": 30}

_RESPONSE_TEMPLATE = '[{"id":"dau","name":"add","value":"%d"}]'


def _build_responses(daily_devices: DataFrame, day: date) -> DataFrame:
    """Build a response for each date in ``daily_devices``, and for ``day`` even if it has no records."""
    requested_day = daily_devices.sparkSession.sql(
        "SELECT :day AS dt, 0 AS entries", {"day": day.isoformat()}
    )
    totals = (
        daily_devices.selectExpr("dt", "1 AS entries")
        .union(requested_day)
        .groupBy("dt")
        .agg(F.sum("entries").alias("total"))
    )
    return totals.withColumn("response", format_string(_RESPONSE_TEMPLATE, "total"))


def dau_response(warehouse: Warehouse, day: date) -> DataFrame:
    """Return the dashboard's DAU response for ``day``, reading only that day's records."""
    return _build_responses(
        warehouse.table(DAILY_DEVICES).read(col("dt") == day.isoformat()), day
    )


def dau_total_response(
    spark: SparkSession, data_dir: str, day: date = period.DAY_AFTER
) -> DataFrame:
    """Return the dashboard's DAU response for ``day`` and for every date with stored records."""
    warehouse = JobContext.replay(spark, data_dir).run(record_daily_devices)
    return _build_responses(warehouse.table(DAILY_DEVICES).read(), day)


def dau_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's devices by hour of first visit, with running totals for that day and the previous day."""
    first_visits = (
        read_app_events(spark, data_dir)
        .groupBy("day", "mid")
        .agg(F.min("ts").alias("ts"))
    )
    # Use one counter per hour so every day gets 24 rows, including hours with no visits.
    counters = array(*(expr(f"count_if(hour = {hour})") for hour in range(24))).alias(
        "hours"
    )
    daily_counts = (
        first_visits.withColumn(
            "hour", epoch_to_bucket("ts", HOUR_SECONDS * MILLIS) % 24
        )
        .groupBy("day")
        .agg(counters)
    )
    hourly_counts = daily_counts.select(
        "day", posexplode("hours").alias("visit_hour", "first_visits")
    ).withColumn(
        "running_dau",
        F.sum("first_visits").over(Window.partitionBy("day").orderBy("visit_hour")),
    )
    previous_day_window = (
        Window.partitionBy("visit_hour").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    return hourly_counts.select(
        iso_day("day").alias("dt"),
        "visit_hour",
        "first_visits",
        "running_dau",
        coalesce(F.max("running_dau").over(previous_day_window), lit(0)).alias(
            "previous_running_dau"
        ),
    )


def dau_by_channel_and_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active devices by the install channel and app version of their first event that day."""
    first_events = (
        read_app_events(spark, data_dir, "ch", "vc")
        .groupBy("day", "mid")
        .agg(min_by(struct("ch", "vc"), struct("ts", "seq")).alias("first"))
    )
    device_counts = first_events.groupBy(
        iso_day("day").alias("dt"),
        col("first.ch").alias("channel"),
        col("first.vc").alias("version"),
    ).agg(count("*").alias("devices"))
    return device_counts.withColumn(
        "share", col("devices") / F.sum("devices").over(Window.partitionBy("dt"))
    )


def totals_by_delay(events: DataFrame) -> DataFrame:
    """Count daily active devices as of the end of the day, three days later, and including all late events."""
    delays = events.groupBy("day", "mid").agg(
        F.min(datediff(to_date("recv_time"), "day")).alias("delay")
    )
    return delays.groupBy(iso_day("day").alias("dt")).agg(
        count_if(col("delay") <= 0).alias("published"),
        count_if(col("delay") <= REMEMBERED_DAYS).alias("within_three_days"),
        count("*").alias("restated"),
    )


def store_daily_totals(totals: DataFrame, warehouse: Warehouse) -> KeyedTable:
    """Upsert the daily totals that are new or have changed."""
    table = warehouse.during("store_daily_totals").table(DAILY_TOTALS)
    return table.upsert(totals.join(table.read(), table.columns, "left_anti"))


def dau_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DAU as published at the end of each day and as restated for late-arriving events."""
    warehouse = Warehouse.scratch(spark)
    totals = materialize(totals_by_delay(read_app_events(spark, data_dir)))
    published_totals = totals.selectExpr(
        "dt", "published", "published AS within_three_days", "published AS restated"
    )
    store_daily_totals(published_totals, warehouse)
    store_daily_totals(totals, warehouse)
    return warehouse.table(DAILY_TOTALS).read()


def _device_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_app_events(spark, data_dir).select("mid", "day").distinct()


def new_device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and new devices per day, with day 1, 3 and 7 retention for each new-device cohort."""
    cohorts = (
        _device_days(spark, data_dir)
        .withColumn("first_day", F.min("day").over(Window.partitionBy("mid")))
        .groupBy("first_day", "day")
        .agg(count("*").alias("devices"))
    )
    # Each group counts towards active devices on its activity date and towards retention on its cohort date.
    stacked = cohorts.selectExpr(
        "devices",
        "stack(2, day, NULL, first_day, datediff(day, first_day)) AS (day, age)",
    )
    conditions = {
        "active_devices": "age IS NULL",
        "new_devices": "age = 0",
        **{f"day{age}": f"age = {age}" for age in RETENTION_DAYS},
    }
    sums = (
        expr(f"sum(if({condition}, devices, 0)) AS {name}")
        for name, condition in conditions.items()
    )
    return stacked.groupBy(iso_day("day").alias("dt")).agg(*sums)


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact active device counts over rolling 1-, 7- and 30-day windows.

    Each visit counts only until the device's next active day. This avoids distinct
    counts over windows, and only daily aggregates are exploded across dates.
    """
    next_active_day = lead("day").over(Window.partitionBy("mid").orderBy("day"))
    spans = (
        _device_days(spark, data_dir)
        .withColumn(
            "span",
            least(datediff(next_active_day, "day"), lit(max(ROLLING_DAYS.values()))),
        )
        .groupBy("day", "span")
        .agg(count("*").alias("devices"))
    )
    exploded_spans = spans.selectExpr(
        "day", "devices", "explode(sequence(0, span - 1)) AS age"
    )
    sums = (
        expr(f"sum(if(age < {window_days}, devices, 0)) AS {name}")
        for name, window_days in ROLLING_DAYS.items()
    )
    daily_counts = exploded_spans.groupBy(
        iso_day(date_add("day", "age")).alias("dt")
    ).agg(*sums)
    return daily_counts.filter("dau > 0").withColumn("stickiness", expr("dau / mau"))
