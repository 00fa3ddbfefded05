"""Build the outlet's warehouse layers, from raw CDC envelopes to daily sales per product."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline

from retailflow.functions.numeric import as_integer, total
from retailflow.functions.strict_json import json_number, parse_json_fields
from retailflow.operators.lookups import enrich
from retailflow.operators.order_lines import DEFAULT_BOUND_SECONDS, join_lines_to_orders
from retailflow.operators.versions import latest
from retailflow.session import materialize
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import Warehouse
from retailflow.sources.change_feed import (
    OUTLET_DATABASE,
    SHOP_TABLES,
    STATEMENT_TOPIC_PREFIX,
)
from retailflow.sources.shop import ShopReader
from retailflow.streaming.change_split import (
    STATEMENT_TOPICS,
    TopicFeedSource,
    split_row_changes,
    split_statement_changes,
)
from retailflow.streaming.context import JobContext
from retailflow.streaming.dimensions import NAME_DIMENSIONS, PROVINCES, SKUS, USERS
from retailflow.streaming.order_totals import spu_revenue, sum_spu_revenue
from retailflow.streaming.order_wide import join_orders_and_lines

WIDE_LAYER = TableSpec(
    "outlet/wide_lines",
    "order_detail_id bigint, order_id bigint, sku_id bigint, sku_num bigint, order_price double, "
    "create_time string, spu_id bigint, dt string",
    editions=True,
)
TOTALS_LAYER = TableSpec(
    "outlet/daily_product_totals",
    "dt string, spu_id bigint, spu_name string, lines bigint, amount double",
    editions=True,
)
# Order statuses for which payment has been received and not refunded.
PAID_STATUSES = ("PAID", "SHIPPED")


def get_current_rows(
    changes: DataFrame, table: str, *string_fields: str, numbers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each row in an outlet table, excluding deleted rows.

    The result contains ``id``, the ``string_fields`` and the numeric fields listed in ``numbers``.
    """
    table_changes = (
        changes.filter(col("channel") == STATEMENT_TOPIC_PREFIX + table.upper())
        .filter(
            (col("source_database") == OUTLET_DATABASE) & (col("source_table") == table)
        )
        .filter("change_type IN ('INSERT', 'UPDATE', 'DELETE') AND es IS NOT NULL")
    )
    order_by = ("es", "seq", "pos")
    json_paths = ["id", *string_fields, *(f"{name}<>" for name in numbers)]
    parsed_changes = table_changes.select(
        *order_by,
        "change_type",
        inline(array(parse_json_fields("payload", json_paths))),
    )
    casts = {"id": as_integer("id"), **{name: json_number(name) for name in numbers}}
    valid_changes = parsed_changes.withColumns(casts).filter("id IS NOT NULL")
    return (
        latest(valid_changes, ["id"], order_by)
        .filter("change_type != 'DELETE'")
        .select("id", *string_fields, *numbers)
    )


def wide_lines(changes: DataFrame, shop: ShopReader, bound_seconds: int) -> DataFrame:
    orders = get_current_rows(changes, "order_info", "create_time").withColumnRenamed(
        "id", "order_id"
    )
    integer_columns = ("order_id", "sku_id", "sku_num")
    typed_lines = get_current_rows(
        changes,
        "order_detail",
        *integer_columns,
        "create_time",
        numbers=["order_price"],
    ).select(
        col("id").alias("order_detail_id"),
        *(as_integer(name).alias(name) for name in integer_columns),
        "order_price",
        "create_time",
    )
    lines = materialize(typed_lines)
    with_product = enrich(
        lines, {"sku_id": shop.skus("spu_id")}, spread="order_detail_id"
    )
    matched_lines = join_lines_to_orders(
        with_product, orders, bound_seconds, keys_from=lines
    ).filter("reason IS NULL")
    return matched_lines.select(
        *with_product.columns, col("create_time").substr(1, 10).alias("dt")
    )


def daily_product_totals(wide_df: DataFrame, shop: ShopReader) -> DataFrame:
    totals = wide_df.groupBy("dt", "spu_id").agg(
        count("*").alias("lines"),
        total(col("order_price") * col("sku_num")).alias("amount"),
    )
    return totals.join(shop.spus("spu_name"), "spu_id", "left").select(
        "dt", "spu_id", "spu_name", "lines", "amount"
    )


def build_outlet_layers(
    context: JobContext, shop: ShopReader, bound_seconds: int = DEFAULT_BOUND_SECONDS
) -> DataFrame:
    """Update the CDC layer, rebuild the wide and totals layers, and return the totals.

    The CDC layer resumes from its checkpoint and the others are written as full snapshots, so
    rerunning after an interruption creates no duplicates. ``context`` must have no trigger interval.
    """
    warehouse = context.run(split_statement_changes)
    store = warehouse.during("build_outlet_layers")
    wide_snapshot = store.log(WIDE_LAYER).append(
        wide_lines(warehouse.log(STATEMENT_TOPICS).read(), shop, bound_seconds)
    )
    return (
        store.log(TOTALS_LAYER)
        .append(daily_product_totals(wide_snapshot.written(), shop))
        .written()
    )


def change_feed_to_spu_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlet's line counts and sales per day and product, built from the statement-level CDC feed."""
    return build_outlet_layers(
        JobContext.replay(spark, data_dir), ShopReader(spark, data_dir)
    )


def run_streaming_layers(
    context: JobContext, database: str = OUTLET_DATABASE
) -> Warehouse:
    """Process the row-level CDC feed through every streaming layer: topics, dimensions, wide table and revenue.

    Each layer reads the stored output of the previous one and has its own checkpoint,
    so later runs process only new messages. ``context`` must have no trigger interval.
    """
    context.run(partial(split_row_changes, tables=SHOP_TABLES))
    downstream_context = replace(
        context, feeds=TopicFeedSource(context.warehouse, database)
    )
    downstream_context.run(
        *(dimension.sync for dimension in (PROVINCES, USERS, *NAME_DIMENSIONS))
    )
    for job in (
        SKUS.sync,
        join_orders_and_lines,
        partial(sum_spu_revenue, statuses=PAID_STATUSES),
    ):
        downstream_context.run(job)
    return context.warehouse


def outlet_paid_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlet's paid revenue per product, reading both orders and dimensions from the row-level CDC feed.

    Unpaid, cancelled and refunded orders are excluded, as are deleted orders and lines.
    """
    return spu_revenue(run_streaming_layers(JobContext.replay(spark, data_dir)))
