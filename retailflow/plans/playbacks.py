"""Playback facts built from the player's watch records. A playback is one play of one video by one user."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    struct,
    to_date,
)

from retailflow.functions.numeric import as_integer, coalesce_zero
from retailflow.functions.times import (
    HOUR_SECONDS,
    MILLIS,
    SECONDS,
    compact_day,
    epoch_to_date,
    epoch_to_bucket,
    epoch_to_timestamp,
)
from retailflow.operators.sequences import before, with_running_aggregates
from retailflow.session import run_concurrently, materialize
from retailflow.sinks.named_tables import DailyTableSpec, NamedTables
from retailflow.sinks.warehouse import REJECT_COLUMNS, raw_if_rejected, select_rejects
from retailflow.sources.player_log import (
    filter_by_arrival_days,
    as_milliseconds,
    parse_player_log,
    read_watch_records,
)
from retailflow.sources.tables import read_lines, read_table, table_path

_PLAYBACK_KEY = ["uid", "cid", "wid"]
_ID_COLUMNS = "uid string, cid string, wid string, cosid string"
_MEASURE_COLUMNS = (
    "start_ts bigint, end_ts bigint, records bigint, drags bigint, pauses bigint, ended boolean, "
    "played_ms bigint, last_pos bigint"
)
PLAYBACKS = DailyTableSpec(
    "playbacks",
    f"{_ID_COLUMNS}, {_MEASURE_COLUMNS}, last_load_day string, watch_date string",
)
# Partial aggregates per playback and load day, so one day can be reloaded without reprocessing adjacent days.
PLAYBACK_PARTS = DailyTableSpec(
    "playback_parts",
    f"{_ID_COLUMNS}, {_MEASURE_COLUMNS}, last_line bigint, load_day string",
)
PLAYBACK_REJECTS = DailyTableSpec(
    "playback_rejects", f"{REJECT_COLUMNS}, load_day string"
)


def _merge_playback_parts(parts: DataFrame, key_cols: list[str]) -> DataFrame:
    """Merge partial playback aggregates by key, taking the course and position from the latest record."""
    latest_record = F.max(struct("end_ts", "last_line", "cosid", "last_pos")).alias(
        "last"
    )
    agg_funcs = {"start_ts": F.min, "ended": bool_or, "load_day": F.max}
    agg_funcs |= dict.fromkeys(("records", "drags", "pauses", "played_ms"), F.sum)
    merged = parts.groupBy(*key_cols).agg(
        latest_record,
        *(
            func(name).alias(name)
            for name, func in agg_funcs.items()
            if name not in key_cols
        ),
    )
    return merged.select("*", "last.*").drop("last")


def _parse_playback_parts(lines: DataFrame) -> DataFrame:
    """Parse each log line into a single-record playback part, with a reject ``reason`` if the line is invalid."""
    field_paths = (
        f"value.{name}" for name in ("cid", "wid", "cosid", "optype", "wsize", "stapos")
    )
    missing_key_reason = (
        "if(coalesce(cid != '' AND wid != '', false), NULL, 'no_playback')"
    )
    validated = parse_player_log(lines, *field_paths).withColumn(
        "reason", expr(f"coalesce(reason, {missing_key_reason})")
    )
    return validated.select(
        *_PLAYBACK_KEY,
        "cosid",
        *(col("ts").alias(name) for name in ("start_ts", "end_ts")),
        lit(1).alias("records"),
        expr("int(optype <=> 'drag') AS drags"),
        expr("int(optype <=> 'pause') AS pauses"),
        expr("optype <=> 'end' AS ended"),
        coalesce_zero(as_milliseconds("wsize")).alias("played_ms"),
        as_integer("stapos").alias("last_pos"),
        col("line_id").alias("last_line"),
        compact_day("recv_time").alias("load_day"),
        "reason",
        raw_if_rejected("line"),
    )


def load_playbacks(
    tables: NamedTables, input_path: str, load_days: Collection[date]
) -> None:
    """Load the lines that arrived on ``load_days`` into the playback table, replacing earlier loads of those days.

    Only the affected playbacks are recomputed, and only the ``watch_date``
    partitions that contain or previously contained them are overwritten. An
    interrupted load must be rerun before any other load.
    """
    spark = tables.spark
    load_partitions = [f"{day:%Y%m%d}" for day in load_days]
    parsed = materialize(
        _parse_playback_parts(
            filter_by_arrival_days(
                read_lines(spark, input_path, "behavior_log"), load_days
            )
        )
    )
    valid_records = parsed.filter("reason IS NULL").drop("reason", "line").distinct()
    new_parts = materialize(
        _merge_playback_parts(valid_records, [*_PLAYBACK_KEY, "load_day"])
    )

    stored_parts = tables.read(PLAYBACK_PARTS)
    stored_playbacks = tables.read(PLAYBACKS)
    is_reloaded = col("load_day").isin(load_partitions)
    affected_keys = materialize(
        new_parts.select(*_PLAYBACK_KEY)
        .union(stored_parts.filter(is_reloaded).select(*_PLAYBACK_KEY))
        .distinct()
    )
    previous_parts = materialize(
        stored_parts.join(affected_keys, _PLAYBACK_KEY, "left_semi")
    )
    watch_date = compact_day(epoch_to_date("start_ts", SECONDS))
    recomputed = _merge_playback_parts(
        new_parts.unionByName(previous_parts.filter(~is_reloaded)), _PLAYBACK_KEY
    )

    # Safe to collect: there is at most one row per calendar day.
    start_times = recomputed.select("start_ts").union(
        _merge_playback_parts(previous_parts, _PLAYBACK_KEY).select("start_ts")
    )
    affected_dates = [
        day for (day,) in start_times.select(watch_date).distinct().collect()
    ]
    unchanged = stored_playbacks.filter(col("watch_date").isin(affected_dates)).join(
        affected_keys, _PLAYBACK_KEY, "left_anti"
    )
    updates = recomputed.withColumns(
        {"watch_date": watch_date, "last_load_day": col("load_day")}
    )
    tables.replace_days(
        PLAYBACKS,
        materialize(unchanged.unionByName(updates.select(*stored_playbacks.columns))),
        affected_dates,
    )
    run_concurrently(
        spark,
        lambda: tables.replace_days(PLAYBACK_PARTS, new_parts, load_partitions),
        lambda: tables.replace_days(
            PLAYBACK_REJECTS,
            select_rejects(parsed, "last_line", "line", "load_day"),
            load_partitions,
        ),
    )


def playback_fact_daily_load(
    spark: SparkSession, data_dir: str, num_loads: int = 2
) -> DataFrame:
    """Load all days of the player log, split round-robin across ``num_loads`` loads, and return the playback table."""
    arrival_dates = (
        read_table(spark, data_dir, "behavior_log")
        .select(to_date("recv_time"))
        .distinct()
    )
    days = sorted(day for (day,) in arrival_dates.collect())
    tables = NamedTables.scratch(spark)
    for load_index in range(num_loads):
        load_playbacks(
            tables, table_path(data_dir, "behavior_log"), days[load_index::num_loads]
        )
    playbacks = tables.read(PLAYBACKS)
    return playbacks.select(
        *playbacks.columns[:4], "watch_date", *playbacks.columns[4:-1]
    )


def peak_concurrent_playbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent playbacks per hour, for video delivery capacity planning.

    Each record covers an interval of ``wsize``, rounded up to seconds, ending at its
    timestamp. Overlaps within a playback are trimmed, then a sweep line runs over
    each hour's start and stop events, aggregated into at most 3,600 one-second steps.
    """
    records = read_watch_records(
        spark, data_dir, "value.cid", "value.wid", "value.wsize"
    )
    start = col("ts") - ceil(as_milliseconds("wsize") / MILLIS)
    valid_records = (
        records.filter("cid != '' AND wid != ''")
        .select(*_PLAYBACK_KEY, start.alias("start"), "ts")
        .dropna()
    )
    intervals = materialize(
        valid_records.groupBy(*_PLAYBACK_KEY, "start").agg(F.max("ts").alias("end"))
    )
    with_prior_max_end = with_running_aggregates(
        intervals, _PLAYBACK_KEY, ["start"], reach=before(F.max, "end")
    )
    disjoint_intervals = with_prior_max_end.withColumn(
        "start", greatest("start", "reach")
    ).filter("start < end")

    hours = explode(
        sequence(
            epoch_to_bucket("start", HOUR_SECONDS),
            epoch_to_bucket(col("end") - 1, HOUR_SECONDS),
        )
    )
    hourly_intervals = materialize(
        disjoint_intervals.drop("reach")
        .withColumn("hour", hours)
        .withColumn("hour", col("hour") * HOUR_SECONDS)
    )
    boundary_events = f"stack(2, greatest(start, hour), 1, least(end, hour + {HOUR_SECONDS}), -1) AS (second, step)"
    deltas = (
        hourly_intervals.selectExpr("hour", boundary_events)
        .groupBy("hour", "second")
        .agg(F.sum("step").alias("step"))
    )
    concurrency = deltas.withColumn(
        "running", F.sum("step").over(Window.partitionBy("hour").orderBy("second"))
    )
    peaks = concurrency.groupBy("hour").agg(
        F.max("running").alias("peak"),
        expr("max_by(second, struct(running, -second)) AS peak_ts"),
        expr("sum(step * (hour - second)) AS played_seconds"),
    )
    playback_counts = hourly_intervals.groupBy("hour").agg(
        count_distinct(*_PLAYBACK_KEY).alias("playbacks")
    )
    hour_start = epoch_to_timestamp("hour", SECONDS).cast("string").alias("hour_start")
    return peaks.join(playback_counts, "hour").select(
        hour_start, "peak", "peak_ts", "playbacks", "played_seconds"
    )
