"""Change data capture (CDC) audits: filter outcomes, field profiling, schema validation and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    lower,
    map_keys,
    posexplode,
    when,
)

from retailflow.functions.columns import fingerprint
from retailflow.functions.numeric import as_integer
from retailflow.functions.strict_json import json_number, parse_json_fields, with_json
from retailflow.functions.times import (
    MILLIS,
    SECONDS,
    as_epoch,
    iso_day,
    epoch_to_bucket,
)
from retailflow.session import cached, run_concurrently
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import Warehouse, select_rejects
from retailflow.sources import schemas
from retailflow.sources.change_feed import (
    ORDER_TABLES,
    OUTLET_DATABASE,
    is_marker,
    row_envelopes,
    statement_envelopes,
    statement_rows,
)
from retailflow.sources.tables import read_table
from retailflow.streaming.change_split import with_outcome

TYPED_LINE_CHANGES = TableSpec(
    "changes/order_lines", f"seq bigint, change_type string, {schemas.ORDER_LINE}"
)

_LINE_NUMERIC_PARSERS = {
    "id": as_integer,
    "order_id": as_integer,
    "sku_id": as_integer,
    "order_price": json_number,
    "sku_num": as_integer,
}
_LINE_STRING_FIELDS = ("sku_name", "create_time")


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row-level CDC envelopes per day by outcome: forwarded, or dropped by a given filter.

    ``repeats`` counts exact duplicates of earlier messages.
    """
    envelopes = with_outcome(row_envelopes(read_table(spark, data_dir, "maxwell_log")))
    message_counts = envelopes.groupBy(
        fingerprint("message").alias("digest"),
        iso_day("recv_time").alias("dt"),
        "outcome",
    ).agg(count("*").alias("messages"), F.min("seq").alias("seq"))
    # Each digest has one row per day at this point, so duplicates do not skew the window.
    is_original = col("seq") == F.min("seq").over(Window.partitionBy("digest"))
    duplicate_count = when(isnull("digest"), 0).otherwise(
        col("messages") - is_original.cast("int")
    )
    return (
        message_counts.withColumn("repeats", duplicate_count)
        .groupBy("dt", "outcome")
        .agg(F.sum("messages").alias("messages"), F.sum("repeats").alias("repeats"))
    )


def change_feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each captured table's fields: message count, null count, and first and last timestamps seen."""
    parsed = with_json(
        read_table(spark, data_dir, "maxwell_log"),
        "message",
        ["database", "table", "ts", "data{}"],
    )
    fields = parsed.filter("doc.database IS NOT NULL AND doc.table IS NOT NULL").select(
        col("doc.database").alias("source_database"),
        col("doc.table").alias("source_table"),
        as_epoch("doc.ts", SECONDS).alias("ts"),
        map_keys("doc.data").alias("names"),
        posexplode("doc.data").alias("pos", "field", "value"),
    )
    is_last_occurrence = "NOT array_contains(slice(names, pos + 2, size(names)), field)"
    return (
        fields.filter(is_last_occurrence)
        .groupBy("source_database", "source_table", "field")
        .agg(
            count("*").alias("messages"),
            count_if(isnull("value")).alias("null_values"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def type_line_changes(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store order-line changes as typed records and quarantine those that fail schema validation.

    ``id`` is required. Other numeric fields are optional but must be parseable if present.
    """
    numeric_fields = (
        f"{name}<>" if parser is json_number else name
        for name, parser in _LINE_NUMERIC_PARSERS.items()
    )
    envelopes = row_envelopes(messages, *numeric_fields, *_LINE_STRING_FIELDS)
    line_changes = envelopes.filter(
        "source_table = 'order_detail' AND data IS NOT NULL"
    ).filter(~is_marker())
    typed = line_changes.withColumns(
        {name: parser(f"data.{name}") for name, parser in _LINE_NUMERIC_PARSERS.items()}
    )
    parse_error_cases = " ".join(
        f"WHEN {name} IS NULL AND string(data.{name}) IS NOT NULL THEN 'bad_{name}'"
        for name in _LINE_NUMERIC_PARSERS
    )
    validated = typed.selectExpr(
        "seq",
        "message",
        "change_type",
        *_LINE_NUMERIC_PARSERS,
        *(f"data.{name}" for name in _LINE_STRING_FIELDS),
        f"CASE {parse_error_cases} WHEN id IS NULL THEN 'no_id' END AS reason",
    )
    with cached(validated):
        change_log, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.log(TYPED_LINE_CHANGES).append(
                validated.filter("reason IS NULL")
            ),
            lambda: warehouse.quarantine().append(
                select_rejects(validated, "seq", "message")
            ),
        )
    return change_log.written()


def change_feed_typed_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order-line changes that pass schema validation, as typed records."""
    warehouse = Warehouse.scratch(spark).during("type_line_changes")
    return type_line_changes(read_table(spark, data_dir, "maxwell_log"), warehouse)


def change_feed_reconciliation(
    spark: SparkSession, data_dir: str, database: str = OUTLET_DATABASE
) -> DataFrame:
    """Return the order and order-line changes that appear in only one of the Maxwell and Canal feeds."""
    common_columns = (
        "source_database",
        "source_table",
        lower("change_type").alias("change_type"),
    )
    maxwell_changes = row_envelopes(
        read_table(spark, data_dir, "maxwell_log"), "id"
    ).select(
        *common_columns,
        as_integer("data.id").alias("id"),
        col("ts").alias("change_second"),
        lit(True).alias("by_row"),
    )
    canal_changes = statement_rows(
        statement_envelopes(read_table(spark, data_dir, "canal_log"))
    ).select(
        *common_columns,
        as_integer(parse_json_fields("data", ["id"])["id"]),
        epoch_to_bucket("es", MILLIS),
        lit(False),
    )
    changes = (
        maxwell_changes.union(canal_changes)
        .filter(
            (col("source_database") == database)
            & col("source_table").isin(*ORDER_TABLES)
        )
        .filter(
            "change_type IN ('insert', 'update', 'delete') AND id IS NOT NULL AND change_second IS NOT NULL"
        )
    )
    key = ("source_table", "id", "change_type", "change_second")
    source_flags = changes.groupBy(*key).agg(
        bool_and("by_row").alias("only_by_row"), bool_or("by_row").alias("by_row")
    )
    return source_flags.filter("only_by_row = by_row").selectExpr(
        *key, "if(by_row, 'canal_log', 'maxwell_log') AS missing_from"
    )
