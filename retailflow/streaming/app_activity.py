"""Streaming app activity metrics: daily active devices, approximate distinct counts and sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, to_date
from pyspark.sql.streaming import StreamingQuery

from retailflow.functions.columns import ColumnOrName, distinct_sketch, null_if_empty
from retailflow.functions.times import iso_day
from retailflow.operators.probes import KeyFilter, overlaps
from retailflow.operators.sessions import merge_sessions, partial_sessions
from retailflow.operators.versions import earliest
from retailflow.session import run_concurrently
from retailflow.sinks.tables import DELETED, KeyedTable, TableSpec
from retailflow.sinks.warehouse import Warehouse, raw_if_rejected, select_rejects
from retailflow.sources.app_log import (
    SESSION_GAP_MS,
    app_events,
    deduplicate_events,
    parse_app_log,
)
from retailflow.streaming.context import JobContext

DAILY_DEVICES = TableSpec(
    "activity/daily_devices",
    "mid string, dt string, ts bigint",
    key=("dt", "mid"),
    order=("ts",),
    keep=earliest,
    partition_by=("dt",),
)
REMEMBERED_DAYS = 3

DAILY_ESTIMATES = TableSpec(
    "activity/daily_estimates",
    "dt string, events bigint, devices bigint, users bigint",
    key=("dt",),
)

SESSIONS = TableSpec(
    "activity/sessions",
    f"mid string, start_ts bigint, end_ts bigint, events bigint, page_views bigint, {DELETED} boolean",
    key=("start_ts", "mid"),
)
_SEEN_EVENTS = TableSpec(
    "state/seen_events",
    "ts bigint, digest binary, mid string, is_view boolean",
    key=("ts", "digest"),
)


def _upsert_first_visits(
    events: DataFrame, devices_table: KeyedTable, remembered_days: int
) -> None:
    visits = events.groupBy("dt", "mid").agg(F.min("ts").alias("ts"))
    latest_day = (
        None if devices_table.is_new else events.agg(F.max("arrival_day")).first()[0]
    )
    if latest_day:
        recent = visits.filter(
            col("dt") >= (latest_day - timedelta(remembered_days)).isoformat()
        )
        existing = devices_table.fetch(recent.select("dt", "mid")).withColumnRenamed(
            "ts", "known_ts"
        )
        visits = visits.join(existing, ["dt", "mid"], "left").filter(
            "known_ts IS NULL OR ts < known_ts"
        )
    devices_table.upsert(visits)


def record_daily_devices(
    context: JobContext, remembered_days: int = REMEMBERED_DAYS
) -> StreamingQuery:
    """Store one row per device and day, with the timestamp of the day's first event.

    Each batch is compared with the stored rows for the last ``remembered_days`` days,
    and only new or earlier visits are written. Older partitions are not read: their
    visits are upserted unconditionally and deduplicated by the table's key.
    """
    parsed = parse_app_log(context.stream("app_log")).select(
        "seq",
        "mid",
        "ts",
        iso_day("day").alias("dt"),
        to_date("recv_time").alias("arrival_day"),
        "reason",
        raw_if_rejected("message"),
    )

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: _upsert_first_visits(
                batch.filter("reason IS NULL"),
                warehouse.table(DAILY_DEVICES),
                remembered_days,
            ),
            lambda: warehouse.quarantine().append(
                select_rejects(batch, "seq", "message")
            ),
        )

    return context.start("record_daily_devices", parsed, process_batch, cache=True)


def app_dau_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily active devices, with each device's first event time per day."""
    return (
        JobContext.replay(spark, data_dir)
        .run(record_daily_devices)
        .table(DAILY_DEVICES)
        .read()
    )


def estimate_daily_activity(context: JobContext) -> StreamingQuery:
    """Estimate each day's distinct devices and users from two HyperLogLog sketches per day.

    The state per day has a fixed size, so it is never evicted and late events are still counted.
    """

    def estimate_distinct(column: ColumnOrName) -> Column:
        return hll_sketch_estimate(distinct_sketch(column))

    daily_estimates = (
        app_events(context.stream("app_log"), "uid")
        .groupBy(iso_day("day").alias("dt"))
        .agg(
            count("*").alias("events"),
            estimate_distinct("mid").alias("devices"),
            estimate_distinct(null_if_empty("uid")).alias("users"),
        )
    )
    return context.start_aggregate(
        "estimate_daily_activity", daily_estimates, DAILY_ESTIMATES
    )


def dau_estimate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's exact event count and approximate active device and user counts."""
    return (
        JobContext.replay(spark, data_dir)
        .run(estimate_daily_activity)
        .table(DAILY_ESTIMATES)
        .read()
    )


def _read_candidate_sessions(
    sessions: KeyedTable, events: DataFrame, gap_ms: int
) -> DataFrame:
    """Read the stored sessions that ``events`` may extend, scanning only the time ranges around the events."""
    if sessions.is_new:
        return sessions.read()
    event_bounds = events.groupBy("mid").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    candidates = sessions.read(
        overlaps(
            "start_ts", "end_ts", KeyFilter(events.select("ts")).ranges("ts", gap_ms)
        )
    )
    within_gap = f"end_ts >= first_ts - {gap_ms} AND start_ts <= last_ts + {gap_ms}"
    return (
        candidates.join(event_bounds, "mid")
        .filter(within_gap)
        .select(*sessions.columns)
    )


def cut_sessions(context: JobContext, gap_ms: int = SESSION_GAP_MS) -> StreamingQuery:
    """Sessionize events per device, ending a session after more than ``gap_ms`` of inactivity.

    Resent messages are deduplicated. A late event can extend a stored session or merge two sessions.
    """
    events = app_events(context.stream("app_log"), "page_id").selectExpr(
        "seq", "message", "mid", "ts", "page_id IS NOT NULL AS is_view"
    )

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        seen_events = warehouse.table(_SEEN_EVENTS)
        sessions = warehouse.table(SESSIONS)
        new_events = seen_events.insert_missing(
            deduplicate_events(batch, "mid", "ts", "is_view")
        ).written()
        existing = _read_candidate_sessions(sessions, new_events, gap_ms)
        sessions.replace(
            existing,
            merge_sessions(
                partial_sessions(new_events, gap_ms).unionByName(existing), gap_ms
            ),
        )

    return context.start("cut_sessions", events, process_batch, cache=False)


def app_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's sessions, including open ones, split on more than 30 minutes of inactivity."""
    return JobContext.replay(spark, data_dir).run(cut_sessions).table(SESSIONS).read()
