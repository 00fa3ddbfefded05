"""Reports on the video player's watch records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    when,
)

from retailflow.functions.columns import distinct_sketch, null_if_empty
from retailflow.functions.numeric import as_integer, total
from retailflow.functions.times import compact_day
from retailflow.operators.lookups import lookup
from retailflow.operators.regions import with_region
from retailflow.operators.sequences import before, with_running_aggregates
from retailflow.session import materialize
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import Warehouse
from retailflow.sources.player_log import as_milliseconds, read_watch_records
from retailflow.sources.tables import read_table

WATCHER_SKETCHES = TableSpec(
    "summaries/course_watchers",
    "day date, cosid string, sketch binary",
    key=("day", "cosid"),
)


def watch_records_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed watch records enriched with the region of the viewer's IP address, or 'unknown'."""
    records = read_watch_records(
        spark, data_dir, "ip", "value.cid", "value.cpid", "value.cosid", "value.wsize"
    )
    enriched = with_region(
        records.drop("line"),
        "ip",
        read_table(spark, data_dir, "ip_ranges"),
        spread="line_id",
    )
    return enriched.select(
        "line_id",
        "uid",
        "region",
        "cid",
        "cpid",
        "cosid",
        as_integer("wsize").alias("wsize"),
        "ts",
        compact_day("day").alias("watch_date"),
    )


def region_daily_watchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct watchers per day and region. A user seen in multiple regions is counted in each."""
    visits = (
        read_watch_records(spark, data_dir, "ip").select("day", "uid", "ip").distinct()
    )
    enriched = with_region(
        visits, "ip", read_table(spark, data_dir, "ip_ranges"), spread="uid"
    )
    return enriched.groupBy(compact_day("day").alias("watch_date"), "region").agg(
        count_distinct("uid").alias("watchers")
    )


def course_daily_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate records, watchers, videos and watch time by course and day, after deduplicating log lines."""
    played_ms = as_milliseconds("wsize").alias("played")
    records = (
        read_watch_records(spark, data_dir, "value.cosid", "value.cid", "value.wsize")
        .filter("cosid != ''")
        .select(
            "line_id",
            "day",
            "cosid",
            "uid",
            null_if_empty("cid").alias("cid"),
            played_ms,
        )
        .distinct()
    )
    return records.groupBy(compact_day("day").alias("watch_date"), "cosid").agg(
        count("*").alias("records"),
        count_distinct("uid").alias("watchers"),
        count_distinct("cid").alias("videos"),
        total("played").alias("played_ms"),
    )


def _read_played_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the played intervals (``start``, ``end``) per user ``uid`` and video ``cid``, with video length ``vdsize``."""
    ms_fields = ("stapos", "wsize", "vdsize")
    records = read_watch_records(
        spark, data_dir, "value.cid", *(f"value.{name}" for name in ms_fields)
    )
    typed_records = records.filter("cid != ''").select(
        "uid", "cid", *(as_milliseconds(name).alias(name) for name in ms_fields)
    )
    return typed_records.dropna().selectExpr(
        "uid", "cid", "greatest(stapos - wsize, 0) AS start", "stapos AS end", "vdsize"
    )


def video_watch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute watch coverage per user and video. Replayed intervals count once; skipped intervals are excluded."""
    key_cols = ["uid", "cid"]
    intervals = materialize(
        _read_played_intervals(spark, data_dir)
        .groupBy(*key_cols, "start")
        .agg(F.max("end").alias("end"), F.max("vdsize").alias("vdsize"))
    )
    video_lengths = intervals.groupBy(*key_cols).agg(F.max("vdsize").alias("video_ms"))
    # Trim overlaps: count only the part of each interval beyond the maximum end of earlier-starting intervals.
    with_prior_max_end = with_running_aggregates(
        intervals, key_cols, ["start"], reach=before(F.max, "end")
    )
    trimmed_intervals = with_prior_max_end.selectExpr(
        *key_cols, "greatest(start, reach) AS start", "end"
    )
    with_video_length = lookup(
        trimmed_intervals,
        video_lengths,
        key_cols,
        spread="end",
        how="inner",
        keys_from=intervals,
    )
    clipped_duration = expr("greatest(least(end, video_ms) - start, 0)")
    coverage_totals = with_video_length.groupBy(*key_cols, "video_ms").agg(
        F.sum(clipped_duration).alias("covered_ms")
    )
    return coverage_totals.withColumn("coverage", expr("covered_ms / video_ms"))


def video_audience_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience retention: for each tenth of a video, count the viewers who played any part of it."""
    segment_conditions = {
        f"played_{tenth}": expr(
            f"start * 10 < vdsize * {tenth} AND end * 10 > vdsize * {tenth - 1}"
        )
        for tenth in range(1, 11)
    }
    retention_curves = (
        _read_played_intervals(spark, data_dir)
        .groupBy("cid", "uid")
        .agg(
            *(
                bool_or(condition).alias(name)
                for name, condition in segment_conditions.items()
            )
        )
        .groupBy("cid")
        .agg(
            count("*").alias("audience"),
            array(*map(count_if, segment_conditions)).alias("curve"),
        )
    )
    segments = retention_curves.select(
        "cid", "audience", posexplode("curve").alias("index", "viewers")
    )
    return segments.selectExpr(
        "cid", "index + 1 AS tenth", "viewers", "viewers / audience AS share"
    )


def summarize_watchers(records: DataFrame, warehouse: Warehouse) -> None:
    """Merge watch records into one stored HyperLogLog sketch of users per course and day.

    The merge is idempotent, so reprocessing a record has no effect.
    """
    sketches = (
        records.filter("cosid != ''")
        .groupBy("day", "cosid")
        .agg(distinct_sketch("uid").alias("sketch"))
    )
    warehouse.table(WATCHER_SKETCHES).accumulate(sketches, sketch=hll_union_agg)


def estimate_watchers_between(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct watchers per course over an inclusive date range, using only the stored sketches."""
    sketches = warehouse.table(WATCHER_SKETCHES).read(
        col("day").between(start_date, end_date)
    )
    return sketches.groupBy("cosid").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("watchers")
    )


def estimate_rolling_watchers(warehouse: Warehouse, window_days: int = 7) -> DataFrame:
    """Estimate distinct watchers per stored course and day, both for that day and for the ``window_days`` ending on it."""
    exploded_sketches = (
        warehouse.table(WATCHER_SKETCHES)
        .read()
        .selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS age")
    )
    estimates = exploded_sketches.groupBy(
        compact_day(date_add("day", "age")).alias("watch_date"), "cosid"
    ).agg(
        F.max(when(col("age") == 0, hll_sketch_estimate("sketch"))).alias(
            "day_watchers"
        ),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("week_watchers"),
    )
    return estimates.filter("day_watchers IS NOT NULL")


def rolling_watchers_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day distinct watchers per course."""
    warehouse = Warehouse.scratch(spark)
    summarize_watchers(
        read_watch_records(spark, data_dir, "value.cosid"),
        warehouse.during("summarize_watchers"),
    )
    return estimate_rolling_watchers(warehouse)
