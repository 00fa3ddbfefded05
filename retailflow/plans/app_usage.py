"""App event ingestion and reports on sessions, launch times, devices and user identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
)

from retailflow.functions.columns import fingerprint, null_if_empty
from retailflow.functions.numeric import as_integer, coalesce_zero
from retailflow.functions.times import MILLIS, epoch_to_date, iso_day
from retailflow.operators.graphs import connected_components
from retailflow.operators.lookups import lookup
from retailflow.operators.sequences import (
    after,
    with_running_aggregates,
    cumulative_aggregate,
)
from retailflow.operators.sessions import merge_sessions, partial_sessions
from retailflow.operators.sizes import fits_broadcast
from retailflow.operators.versions import earliest
from retailflow.session import cached, run_concurrently, materialize
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import Warehouse, raw_if_rejected, select_rejects
from retailflow.sources.app_log import (
    COMMON_FIELDS,
    PLACEHOLDER_DEVICE_ID,
    SESSION_GAP_MS,
    deduplicate_events,
    is_launch,
    parse_app_log,
    read_app_events,
)
from retailflow.sources.tables import read_table

APP_EVENTS = TableSpec(
    "events/app",
    "seq bigint, dt string, ts bigint, mid string, "
    + "".join(f"{name} string, " for name in COMMON_FIELDS)
    + "is_start boolean, page_id string, during_time bigint, display_count int, digest binary",
    key=("dt", "digest"),
    order=("seq",),
    keep=earliest,
    partition_by=("dt",),
)

HEAVY_HITTER_THRESHOLD = 1 / 1000
LAUNCH_PERCENTILES = {"median_ms": 50, "p95_ms": 95, "slowest_ms": 100}


def load_app_events(messages: DataFrame, warehouse: Warehouse) -> None:
    """Upsert valid app events from ``messages`` into the event table and quarantine the rest.

    Events are partitioned by event date and merged with the partition's existing rows.
    """
    parsed = parse_app_log(
        messages, *COMMON_FIELDS, "start", "page_id", "during_time", "displays"
    ).select(
        "seq",
        iso_day("day").alias("dt"),
        "ts",
        "mid",
        *COMMON_FIELDS,
        is_launch().alias("is_start"),
        "page_id",
        as_integer("during_time").alias("during_time"),
        coalesce_zero(array_size("displays")).alias("display_count"),
        fingerprint("message").alias("digest"),
        "reason",
        raw_if_rejected("message"),
    )
    with cached(parsed):
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(APP_EVENTS).upsert(parsed.filter("reason IS NULL")),
            lambda: warehouse.quarantine().append(
                select_rejects(parsed, "seq", "message")
            ),
        )


def app_log_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app events as a flat, typed table with resent messages deduplicated."""
    warehouse = Warehouse.scratch(spark)
    load_app_events(
        read_table(spark, data_dir, "app_log"), warehouse.during("load_app_events")
    )
    return warehouse.table(APP_EVENTS).read().drop("digest")


def daily_visit_quality(
    spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Report session counts, page depth, duration and bounce rate (at most one page view) by session start date."""
    events = read_app_events(spark, data_dir, "page_id")
    deduplicated = deduplicate_events(
        events, "mid", "ts", isnotnull("page_id").alias("is_view")
    )
    sessions = merge_sessions(partial_sessions(deduplicated, gap_ms), gap_ms)
    return sessions.groupBy(iso_day(epoch_to_date("start_ts", MILLIS)).alias("dt")).agg(
        count("*").alias("visits"),
        count_distinct("mid").alias("devices"),
        expr("count_if(page_views <= 1) / count(*) AS bounce_share"),
        avg("page_views").alias("average_page_views"),
        (avg(col("end_ts") - col("start_ts")) / MILLIS).alias("average_seconds"),
    )


def app_launch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute launch time percentiles per app version to detect performance regressions.

    Percentiles are exact and computed from cumulative counts per millisecond. Outliers are included.
    """
    launches = read_app_events(spark, data_dir, "vc", "loading_time").withColumn(
        "ms", as_integer("loading_time")
    )
    histogram = materialize(
        deduplicate_events(launches.filter("ms >= 0"), "vc", "ms")
        .groupBy("vc", "ms")
        .count()
    )
    cumulative_counts = with_running_aggregates(
        histogram,
        ["vc"],
        ["ms"],
        as_fast=cumulative_aggregate(F.sum, "count"),
        slower=after(F.sum, "count"),
    )
    with_total = cumulative_counts.withColumn(
        "launches", col("as_fast") + coalesce_zero("slower")
    )
    percentiles = (
        expr(f"min(ms) FILTER (WHERE as_fast * 100 >= launches * {percent}) AS {name}")
        for name, percent in LAUNCH_PERCENTILES.items()
    )
    return with_total.groupBy(col("vc").alias("version"), "launches").agg(*percentiles)


def heavy_devices(
    spark: SparkSession, data_dir: str, threshold: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Return the devices whose fraction of all app events exceeds ``threshold``, with exact counts."""
    counts = (
        read_app_events(spark, data_dir).groupBy("mid").agg(count("*").alias("events"))
    )
    with_total = counts.withColumn("total_events", counts.agg(F.sum("events")).scalar())
    return with_total.filter(col("events") / col("total_events") > threshold)


def device_user_identity(
    spark: SparkSession, data_dir: str, placeholder_id: str = PLACEHOLDER_DEVICE_ID
) -> DataFrame:
    """Group devices into connected components by shared sign-ins, to count people or households.

    The placeholder device ID is excluded because it would link unrelated users.
    """
    events = read_app_events(spark, data_dir, "uid").filter(
        col("mid") != placeholder_id
    )
    sign_ins = materialize(
        events.select("mid", null_if_empty("uid").alias("uid")).distinct()
    )
    # Represent each user by one of their devices so the graph has only device vertices.
    anchor_devices = (
        sign_ins.filter("uid IS NOT NULL")
        .groupBy("uid")
        .agg(F.min("mid").alias("anchor"))
    )
    edges = lookup(sign_ins, anchor_devices, "uid", spread="mid", how="inner").filter(
        "mid != anchor"
    )
    components = connected_components(edges.selectExpr("mid AS a", "anchor AS b")).toDF(
        "mid", "component"
    )

    devices = (
        sign_ins.selectExpr("mid", "0 AS users")
        .union(anchor_devices.selectExpr("anchor", "1"))
        .groupBy("mid")
        .agg(F.sum("users").alias("users"))
        .join(components, "mid", "left")
        .withColumn("component", coalesce("component", "mid"))
    )
    component_stats = devices.groupBy("component").agg(
        F.min("mid").alias("group_id"),
        count("*").alias("group_devices"),
        F.sum("users").alias("group_users"),
    )
    members = devices.select("mid", "component")
    return lookup(
        members,
        component_stats,
        "component",
        spread="mid",
        fits=fits_broadcast(sign_ins, sign_ins),
    ).drop("component")
