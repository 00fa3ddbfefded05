"""Parsing for the video player's request log.

A well-formed line has ten tab-separated fields. The last is a URL-encoded form
that ends in a JSON payload. A *watch record* is a line whose payload has a
non-empty ``uid`` and a ``ts`` in epoch seconds or as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from retailflow.functions.columns import prevent_filter_pushdown, null_if_empty
from retailflow.functions.numeric import as_integer, null_if_out_of_range
from retailflow.functions.strict_json import with_json
from retailflow.functions.text import from_first_brace, last_field, url_decode
from retailflow.functions.times import (
    SECONDS,
    as_epoch,
    as_time,
    epoch_to_date,
    timestamp_to_epoch,
)
from retailflow.sources.tables import read_table

FIELD_COUNT = 10
NICKNAME_FIELD_INDEX = 1

_MAX_DURATION_MS = 2**31 - 1


def as_milliseconds(column: str) -> Column:
    """Parse a playback position or duration, returning null if it is invalid or outside the player's range."""
    return null_if_out_of_range(as_integer(column), 1, _MAX_DURATION_MS)


def filter_by_arrival_days(lines: DataFrame, days: Collection[date]) -> DataFrame:
    """Keep the lines that arrived on one of ``days``. Range filters on the raw column allow predicate pushdown."""
    day_starts = (f"timestamp_ntz '{day.isoformat()}'" for day in days)
    predicates = (
        f"recv_time >= {start} AND recv_time < {start} + INTERVAL 1 DAY"
        for start in day_starts
    )
    return lines.filter(" OR ".join(predicates) or "false")


def is_well_formed(line_column: str = "line") -> Column:
    return last_field(line_column, FIELD_COUNT).isNotNull()


def with_form(lines: DataFrame) -> DataFrame:
    """Add the URL-encoded ``form`` column, which is null for malformed lines."""
    return lines.select(
        "*", prevent_filter_pushdown(last_field("line", FIELD_COUNT)).alias("form")
    )


def parse_player_log(lines: DataFrame, *json_paths: str) -> DataFrame:
    """Add ``uid``, ``ts`` in seconds, ``day``, and a rejection ``reason`` for lines that are not watch records.

    Each of ``json_paths``, such as ``ip`` or ``value.cid``, adds a string column named after its last segment.
    """
    decoded = with_form(lines).withColumn("_decoded", url_decode("form"))
    parsed = with_json(
        decoded, from_first_brace("_decoded"), ["uid", "ts", *json_paths]
    ).withColumns(
        {
            "uid": null_if_empty("doc.uid"),
            "ts": coalesce(
                as_epoch("doc.ts", SECONDS),
                timestamp_to_epoch(as_time("doc.ts"), SECONDS),
            ),
        }
    )
    reason = """
        CASE WHEN form IS NULL THEN 'field_count'
             WHEN _decoded IS NULL THEN 'bad_escape'
             WHEN doc IS NULL THEN 'bad_json'
             WHEN uid IS NULL THEN 'no_uid'
             WHEN ts IS NULL THEN 'bad_ts' END"""
    fields = (f"doc.{path}" for path in json_paths)
    return parsed.select(
        *lines.columns,
        "uid",
        "ts",
        epoch_to_date("ts", SECONDS).alias("day"),
        *fields,
        expr(reason).alias("reason"),
    )


def read_watch_records(
    spark: SparkSession, data_dir: str, *json_paths: str
) -> DataFrame:
    """Read the valid watch records, including duplicates; see :func:`parse_player_log`."""
    parsed = parse_player_log(read_table(spark, data_dir, "behavior_log"), *json_paths)
    return parsed.filter("uid IS NOT NULL AND ts IS NOT NULL").drop("reason")
