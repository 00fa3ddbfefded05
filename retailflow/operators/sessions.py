"""Sessionize events by device without sorting the raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from retailflow.functions.times import epoch_to_bucket


def partial_sessions(events: DataFrame, gap_ms: int) -> DataFrame:
    """Pre-aggregate each device's events into ``gap_ms`` buckets; events in a bucket always share a session."""
    return (
        events.groupBy("mid", epoch_to_bucket("ts", gap_ms).alias("slot"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("events"),
            count_if("is_view").alias("page_views"),
        )
        .drop("slot")
    )


def merge_sessions(partials: DataFrame, gap_ms: int) -> DataFrame:
    """Merge each device's partial sessions that are at most ``gap_ms`` apart.

    A device has at most about one partial session per ``gap_ms``, regardless of event volume,
    so its partial sessions can be sorted in one task.
    """
    device_window = Window.partitionBy("mid").orderBy("start_ts", "end_ts")
    idle_ms = col("start_ts") - F.max("end_ts").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_session_id = partials.withColumn("opens", idle_ms > gap_ms).withColumn(
        "session",
        count_if("opens").over(device_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    sums = (F.sum(name).alias(name) for name in ("events", "page_views"))
    merged = with_session_id.groupBy("mid", "session").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), *sums
    )
    return merged.drop("session")
