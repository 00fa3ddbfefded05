"""Profile feed arrival delays to help choose join time bounds and state retention periods."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from retailflow.functions.columns import ColumnOrName
from retailflow.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MILLIS,
    MINUTE_SECONDS,
    SECONDS,
    as_time,
    timestamp_to_epoch,
    epoch_to_bucket,
)
from retailflow.sources.app_log import parse_app_log
from retailflow.sources.change_feed import row_envelopes, statement_envelopes
from retailflow.sources.player_log import parse_player_log
from retailflow.sources.tables import read_table

# Maps each count column of the profile to its maximum delay in seconds (inclusive).
DELAY_LIMITS = {
    "early": -1,
    "within_five_seconds": 5,
    "within_minute": MINUTE_SECONDS,
    "within_hour": HOUR_SECONDS,
    "within_day": DAY_SECONDS,
    "within_three_days": 3 * DAY_SECONDS,
}


def _read_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's ``feed`` and ``delay`` in whole seconds (null if it has no valid event time)."""

    def read_feed(feed: str) -> DataFrame:
        return read_table(spark, data_dir, feed).withColumn("feed", lit(feed))

    def to_epoch_seconds(column: ColumnOrName) -> Column:
        return timestamp_to_epoch(as_time(column), SECONDS)

    feed_event_times = [
        (
            read_feed("order_info"),
            to_epoch_seconds(coalesce("operate_time", "create_time")),
        ),
        (read_feed("order_detail"), to_epoch_seconds("create_time")),
        (parse_app_log(read_feed("app_log")), epoch_to_bucket("ts", MILLIS)),
        (row_envelopes(read_feed("maxwell_log"), "id"), col("ts")),
        (statement_envelopes(read_feed("canal_log")), epoch_to_bucket("es", MILLIS)),
        (parse_player_log(read_feed("behavior_log")), col("ts")),
    ]
    arrival = timestamp_to_epoch("recv_time", SECONDS)
    return reduce(
        DataFrame.union,
        (
            df.select("feed", (arrival - event_time).alias("delay"))
            for df, event_time in feed_event_times
        ),
    )


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per feed that arrive within each delay threshold. The counts are cumulative."""
    count_columns = (
        count_if(col("delay") <= limit).alias(name)
        for name, limit in DELAY_LIMITS.items()
    )
    return (
        _read_arrival_delays(spark, data_dir)
        .groupBy("feed")
        .agg(
            count("*").alias("messages"),
            count("delay").alias("dated"),
            *count_columns,
            F.max("delay").alias("longest_delay_seconds"),
        )
    )
