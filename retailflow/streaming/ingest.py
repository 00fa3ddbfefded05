"""Raw feed ingestion: validation, routing and throughput metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from retailflow import folders
from retailflow.functions.strict_json import with_json
from retailflow.functions.times import (
    HOUR_SECONDS,
    MICROS,
    SECONDS,
    timestamp_to_epoch,
    epoch_to_bucket,
    epoch_to_timestamp,
)
from retailflow.session import run_concurrently
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import Warehouse, select_rejects, topic_spec
from retailflow.sources.app_log import is_launch
from retailflow.sources.player_log import is_well_formed
from retailflow.sources.schemas import SCHEMAS
from retailflow.streaming.context import JobContext

PLAYER_LANDING = "landing/behavior_log.parquet"
RAW_APP_LOG = TableSpec("raw/app_log", SCHEMAS["app_log"])
APP_TOPICS = topic_spec("app_log", "seq bigint", keyed=False)
INTERVAL_COUNTS = TableSpec(
    "metrics/feed_intervals",
    "feed string, slot bigint, messages bigint, last_seq bigint",
    key=("feed", "slot"),
)

HIGH_VOLUME_FEEDS = (
    "order_info",
    "order_detail",
    "app_log",
    "maxwell_log",
    "canal_log",
)
_INTERVAL_SECONDS = 5


def validate_lines(context: JobContext) -> StreamingQuery:
    """Copy the well-formed player log lines, unchanged, to the landing directory.

    Spark's file sink records each batch's files in a metadata log that readers use, so
    a restart neither loses nor duplicates lines.
    """
    valid = context.stream("behavior_log").filter(is_well_formed())
    return (
        context.writer("validate_lines", valid)
        .format("parquet")
        .start(f"{context.warehouse.root}/{PLAYER_LANDING}")
    )


def landed_lines(warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    path = f"{warehouse.root}/{PLAYER_LANDING}"
    reader = spark.read.schema(SCHEMAS["behavior_log"])
    return reader.parquet(path) if folders.exists(spark, path) else reader.parquet()


def ingest_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player log lines that pass ingestion validation: those with exactly ten fields."""
    return landed_lines(JobContext.replay(spark, data_dir).run(validate_lines)).select(
        "line_id", "line"
    )


def route_app_log(context: JobContext) -> StreamingQuery:
    """Archive the raw app log, and route launches to the ``start`` topic and all other JSON objects to ``event``."""
    routed = with_json(context.stream("app_log"), "message", ["start"]).select(
        "seq",
        "recv_time",
        "message",
        when(is_launch("doc.start"), "start").otherwise("event").alias("topic"),
        when(isnull("doc"), "not_json").alias("reason"),
    )

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        accepted = batch.filter("reason IS NULL").selectExpr(
            "seq", "topic", "message AS payload"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.log(RAW_APP_LOG).append(batch),
            lambda: warehouse.publish(APP_TOPICS, accepted),
            lambda: warehouse.quarantine().append(
                select_rejects(batch, "seq", "message")
            ),
        )

    return context.start("route_app_log", routed, process_batch, cache=True)


def routed_messages(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.log(APP_TOPICS)
        .read()
        .selectExpr("seq", "topic", "payload AS message")
    )


def app_log_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app log message that is a JSON object, with the topic it was routed to."""
    return routed_messages(JobContext.replay(spark, data_dir).run(route_app_log))


def count_feed_intervals(
    context: JobContext, feeds: Sequence[str] = HIGH_VOLUME_FEEDS
) -> StreamingQuery:
    """Count all messages, including malformed ones, per feed and five-second arrival interval."""
    slot = epoch_to_bucket(
        timestamp_to_epoch("recv_time", MICROS), _INTERVAL_SECONDS * MICROS
    )
    arrivals = context.streams(*feeds).select(
        "feed",
        slot.alias("slot"),
        lit(1).alias("messages"),
        col("seq").alias("last_seq"),
    )

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        warehouse.table(INTERVAL_COUNTS).accumulate(
            batch, messages=F.sum, last_seq=F.max
        )

    return context.start("count_feed_intervals", arrivals, process_batch, cache=False)


def hourly_load(warehouse: Warehouse) -> DataFrame:
    hour_start = epoch_to_timestamp(
        epoch_to_bucket("slot", HOUR_SECONDS // _INTERVAL_SECONDS) * HOUR_SECONDS,
        SECONDS,
    ).cast("string")
    return (
        warehouse.table(INTERVAL_COUNTS)
        .read()
        .groupBy("feed", hour_start.alias("hour_start"))
        .agg(
            F.sum("messages").alias("messages"),
            count("*").alias("busy_intervals"),
            F.max("messages").alias("peak_messages"),
            F.max("last_seq").alias("last_seq"),
        )
    )


def feed_interval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's hourly message volume and peak five-second count, for sizing rate limits."""
    return hourly_load(JobContext.replay(spark, data_dir).run(count_feed_intervals))
