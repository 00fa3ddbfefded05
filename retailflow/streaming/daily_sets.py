"""Daily sets of active ids, from the change feed and from the player log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from retailflow.functions.columns import null_if_empty
from retailflow.functions.times import (
    MILLIS,
    SECONDS,
    compact_day,
    epoch_to_date,
    iso_day,
)
from retailflow.session import run_concurrently
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import Warehouse, raw_if_rejected, select_rejects
from retailflow.sources.change_feed import row_envelopes
from retailflow.sources.player_log import parse_player_log
from retailflow.streaming.context import JobContext

# The CDC source table whose changes count as activity.
ACTIVITY_DATABASE = "airflowpy"
ACTIVITY_TABLE = "dag"

DAILY_IDS = TableSpec(
    "activity/daily_ids",
    "mid string, dt string, doc_id string, ts bigint, events bigint",
    key=("dt", "mid", "doc_id"),
    partition_by=("dt",),
)
# ``hours`` is a bitmask: bit h is set if the id arrived in hour h of the day.
HOURS_SEEN = TableSpec(
    "activity/hours_seen",
    "dt string, mid string, hours int",
    ("dt", "mid"),
    partition_by=("dt",),
)
DAILY_WATCHERS = TableSpec(
    "activity/daily_watchers",
    "watch_date string, uid string",
    ("watch_date", "uid"),
    partition_by=("watch_date",),
)


def _read_activity_stream(context: JobContext, database: str, table: str) -> DataFrame:
    """Stream the id and date of each change to ``table``. The table filter also drops malformed JSON."""
    envelopes = row_envelopes(context.stream("maxwell_log"), "dag_id")
    changes = envelopes.filter(
        (col("source_database") == database) & (col("source_table") == table)
    )
    activity = changes.select(
        "recv_time", "ts", null_if_empty("data.dag_id").alias("mid")
    ).dropna()
    return activity.withColumn("dt", iso_day(epoch_to_date("ts", SECONDS)))


def count_daily_ids(
    context: JobContext, database: str = ACTIVITY_DATABASE, table: str = ACTIVITY_TABLE
) -> StreamingQuery:
    """Store one row per id and day, with its earliest timestamp and a running count of its changes."""
    activity = _read_activity_stream(context, database, table).selectExpr(
        "mid",
        "dt",
        "concat(dt, '_', mid) AS doc_id",
        f"ts * {MILLIS} AS ts",
        "1 AS events",
    )

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        warehouse.table(DAILY_IDS).accumulate(batch, ts=F.min, events=F.sum)

    return context.start("count_daily_ids", activity, process_batch, cache=False)


def change_feed_dau_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily active ids in the change feed, with their earliest timestamp and event count."""
    return (
        JobContext.replay(spark, data_dir).run(count_daily_ids).table(DAILY_IDS).read()
    )


def track_todays_ids(
    context: JobContext, database: str = ACTIVITY_DATABASE, table: str = ACTIVITY_TABLE
) -> StreamingQuery:
    """Record the hours in which each id arrives, ignoring changes whose arrival date differs from their event date."""
    same_day_activity = _read_activity_stream(context, database, table).filter(
        col("dt") == iso_day("recv_time")
    )
    hour_masks = same_day_activity.selectExpr(
        "dt", "mid", "shiftleft(1, hour(recv_time)) AS hours"
    )

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        warehouse.table(HOURS_SEEN).accumulate(batch, hours=bit_or)

    return context.start("track_todays_ids", hour_masks, process_batch, cache=False)


def running_distinct_ids(warehouse: Warehouse) -> DataFrame:
    hour_masks = warehouse.table(HOURS_SEEN).read()
    active_hours = hour_masks.selectExpr(
        "dt", "hours", "explode(sequence(0, 23)) AS recv_hour"
    ).filter("getbit(hours, recv_hour) = 1")
    is_first_hour = expr("hours % shiftleft(1, recv_hour) = 0")
    new_id_counts = active_hours.groupBy("dt", "recv_hour").agg(
        count_if(is_first_hour).alias("newcomers")
    )
    running_total = F.sum("newcomers").over(
        Window.partitionBy("dt").orderBy("recv_hour")
    )
    return new_id_counts.select("dt", "recv_hour", running_total.alias("uv"))


def change_feed_running_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's cumulative count of distinct active ids at the end of every hour with activity."""
    return running_distinct_ids(
        JobContext.replay(spark, data_dir).run(track_todays_ids)
    )


def record_daily_watchers(context: JobContext) -> StreamingQuery:
    """Store the distinct users per day from the watch records, and quarantine all other lines."""
    parsed = parse_player_log(context.stream("behavior_log")).select(
        "line_id",
        compact_day("day").alias("watch_date"),
        "uid",
        "reason",
        raw_if_rejected("line"),
    )

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        watchers_table = warehouse.table(DAILY_WATCHERS)
        watchers = (
            batch.filter("reason IS NULL").select(*watchers_table.columns).distinct()
        )
        run_concurrently(
            warehouse.spark,
            lambda: watchers_table.insert_missing(watchers),
            lambda: warehouse.quarantine().append(
                select_rejects(batch, "line_id", "line")
            ),
        )

    return context.start("record_daily_watchers", parsed, process_batch, cache=True)


def daily_watchers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users who watched a video on each day."""
    return (
        JobContext.replay(spark, data_dir)
        .run(record_daily_watchers)
        .table(DAILY_WATCHERS)
        .read()
    )
