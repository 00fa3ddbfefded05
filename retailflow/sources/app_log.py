"""Parsing for the shop app's launch and page view events.

A valid *app event* is a JSON object with a non-empty device id (``common.mid``)
and a ``ts`` in epoch milliseconds. Its day is the UTC date of ``ts``, regardless
of arrival time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, transform, when

from retailflow.functions.columns import fingerprint, null_if_empty
from retailflow.functions.numeric import as_integer
from retailflow.functions.strict_json import parse_json_fields, object_texts, with_json
from retailflow.functions.times import MILLIS, as_epoch, epoch_to_date
from retailflow.sources.tables import read_table

PLACEHOLDER_DEVICE_ID = "mid_0"
SESSION_GAP_MS = 1_800_000

COMMON_FIELDS = ("uid", "ar", "ba", "ch", "md", "os", "vc")
_DETAIL_PATHS = {
    **{name: f"common.{name}" for name in COMMON_FIELDS},
    "start": "start",
    "loading_time": "start.loading_time",
    "page_id": "page.page_id",
    "during_time": "page.during_time",
    "displays": "displays[]",
}


def is_launch(start_column: str = "start") -> Column:
    """Check whether the ``start`` field is present: an empty object counts, null and the empty string do not."""
    return null_if_empty(start_column).isNotNull()


def extract_displayed_skus(displays_column: str = "displays") -> Column:
    """Return the SKU displays as an array of structs with ``sku_id`` and ``display_type``."""

    def to_sku_struct(display: Column) -> Column:
        sku_id = when(display["item_type"] == "sku_id", as_integer(display["item"]))
        return struct(
            sku_id.alias("sku_id"), display["display_type"].alias("display_type")
        )

    parsed = transform(
        displays_column,
        lambda text: parse_json_fields(text, ["item_type", "item", "display_type"]),
    )
    return F.filter(
        transform(parsed, to_sku_struct), lambda display: display["sku_id"].isNotNull()
    )


def parse_app_log(messages: DataFrame, *fields: str) -> DataFrame:
    """Add ``mid``, ``ts``, ``day``, the given ``fields`` as strings, and a rejection ``reason`` for invalid messages.

    Only the requested fields are parsed. ``displays`` is an array of JSON strings,
    with null for elements that are not objects.
    """
    paths = {name: _DETAIL_PATHS[name] for name in fields}
    field_columns = (
        (
            object_texts("message", name) if name == "displays" else col(f"doc.{path}")
        ).alias(name)
        for name, path in paths.items()
    )
    parsed = with_json(
        messages, "message", ["ts", "common.mid", *paths.values()]
    ).select(
        *messages.columns,
        null_if_empty("doc.common.mid").alias("mid"),
        as_epoch("doc.ts", MILLIS).alias("ts"),
        *field_columns,
        isnull("doc").alias("_unreadable"),
    )
    reason = "CASE WHEN _unreadable THEN 'not_json' WHEN mid IS NULL THEN 'no_device' WHEN ts IS NULL THEN 'bad_ts' END"
    return parsed.withColumns(
        {"day": epoch_to_date("ts", MILLIS), "reason": expr(reason)}
    ).drop("_unreadable")


def app_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse messages and return only the valid app events; see :func:`parse_app_log`."""
    return parse_app_log(messages, *fields).filter("reason IS NULL").drop("reason")


def read_app_events(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return app_events(read_table(spark, data_dir, "app_log"), *fields)


def deduplicate_events(events: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate by message text, returning its ``digest``, its minimum ``seq`` and ``columns`` derived from it."""
    return events.groupBy(fingerprint("message").alias("digest"), *columns).agg(
        F.min("seq").alias("seq")
    )
