"""Jobs for the member activity logs, which have 17 tab-separated fields per line, including a phone number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    get,
    isnull,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from retailflow.functions.columns import prevent_filter_pushdown
from retailflow.functions.numeric import as_integer
from retailflow.functions.text import (
    mask_phone_digits,
    mask_phone_positions,
    split_tab_fields,
    replace_field,
)
from retailflow.functions.times import SECONDS, as_epoch, compact_day, epoch_to_date
from retailflow.operators.versions import earliest
from retailflow.session import run_concurrently, materialize, new_scratch_path
from retailflow.sinks.files import rejects_path, write_text
from retailflow.sinks.warehouse import select_rejects
from retailflow.sources.tables import read_lines, table_path

# Field names and types, in the order they appear in a line.
FIELDS = {
    "uid": "string",
    "nickname": "string",
    "gender": "string",
    "level": "int",
    "is_vip": "int",
    "os": "string",
    "channel": "string",
    "network": "string",
    "ip": "string",
    "phone": "string",
    "video_id": "string",
    "video_length": "int",
    "start_pos": "int",
    "end_pos": "bigint",
    "app_version": "string",
    "event_key": "string",
    "event_time": "bigint",
}
EVENT_KEY = ("uid", "event_key", "event_time")
_PHONE_FIELD_INDEX = list(FIELDS).index("phone")


def _read_complete_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = read_lines(spark, path, "activity_log")
    split_lines = lines.select(
        "line_no", prevent_filter_pushdown(split_tab_fields("line")).alias("fields")
    )
    return split_lines.filter(size("fields") == len(FIELDS))


def _cast_field(index: int, name: str) -> Column:
    raw_value = get("fields", index)
    if name == "phone":
        return mask_phone_digits(raw_value)
    if name == "event_time":
        return as_epoch(raw_value, SECONDS)
    return (
        raw_value if FIELDS[name] == "string" else as_integer(raw_value, FIELDS[name])
    )


def read_member_events(spark: SparkSession, path: str) -> DataFrame:
    """Read typed events with masked phone numbers and the event date as ``dt``.

    Lines with a field that fails to cast are skipped. Events are deduplicated,
    keeping the first occurrence. Phone numbers are masked before the shuffle.
    """
    event_struct = struct(
        "line_no",
        *(_cast_field(index, name).alias(name) for index, name in enumerate(FIELDS)),
    )
    events = (
        _read_complete_lines(spark, path)
        .select(prevent_filter_pushdown(event_struct).alias("event"))
        .select("event.*")
    )
    # Avoid dropna: a single predicate over this many aliases takes the optimizer exponential time.
    valid_events = events.filter(
        " AND ".join(
            f"{name} IS NOT NULL" for name in FIELDS if FIELDS[name] != "string"
        )
    )
    event_day = compact_day(epoch_to_date("event_time", SECONDS))
    return earliest(valid_events, EVENT_KEY, ["line_no"]).select(
        *FIELDS, event_day.alias("dt")
    )


def write_activity_by_day(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write the events to a new directory, partitioned by event date, and read them back."""
    events = read_member_events(spark, input_path)
    events.hint("rebalance", "dt").write.partitionBy("dt").parquet(output_path)
    return spark.read.schema(events.schema).parquet(output_path)


def activity_log_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated member events with masked phone numbers, partitioned by event date."""
    return write_activity_by_day(
        spark,
        table_path(data_dir, "activity_log"),
        new_scratch_path(spark, "activity-days"),
    )


def member_video_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active members and video completion rate (finishes per play) by VIP status."""
    daily_counts = (
        read_member_events(spark, table_path(data_dir, "activity_log"))
        .groupBy("dt", "is_vip")
        .agg(
            count_distinct("uid").alias("members"),
            count_if(col("event_key") == "play_video").alias("plays"),
            count_if(col("event_key") == "finish_video").alias("finishes"),
        )
    )
    return daily_counts.withColumn("completion", try_divide("finishes", "plays"))


def export_masked_lines(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write the complete lines as text with the middle of the phone number masked.

    Lines whose phone number is too short to mask are written to ``<output_path>.rejected`` with an empty phone field.
    """
    lines = _read_complete_lines(spark, input_path).withColumn(
        "phone", mask_phone_positions(get("fields", _PHONE_FIELD_INDEX))
    )
    redacted_line = replace_field(
        col("fields"), _PHONE_FIELD_INDEX, coalesce("phone", lit(""))
    )
    redacted_df = materialize(
        lines.select("line_no", "phone", redacted_line.alias("line"))
    )
    masked_df = redacted_df.filter("phone IS NOT NULL")
    rejected_df = select_rejects(
        redacted_df.withColumn("reason", when(isnull("phone"), "short_phone")),
        "line_no",
        "line",
    )
    run_concurrently(
        spark,
        lambda: write_text(masked_df.select("line"), output_path),
        lambda: rejected_df.write.parquet(rejects_path(output_path)),
    )
    return masked_df


def phone_mask_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exportable member activity lines, with characters 4 to 7 of the phone number masked."""
    return export_masked_lines(
        spark,
        table_path(data_dir, "activity_log"),
        new_scratch_path(spark, "masked-lines"),
    )
