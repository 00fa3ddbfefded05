"""Incremental join of the order and order-line streams.

Either side may be corrected days later, and a correction must replace the earlier
join result. A stream-stream join is append-only and evicts state older than its
watermark. These jobs therefore keep the current orders and lines in tables and
rejoin only the rows affected by each batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from retailflow import period
from retailflow.operators.order_lines import (
    DEFAULT_BOUND_SECONDS,
    paid_share,
    join_lines_to_orders,
)
from retailflow.session import cached, run_concurrently, measured
from retailflow.sinks.tables import DELETED, TableSpec
from retailflow.sinks.warehouse import Warehouse
from retailflow.sources import schemas
from retailflow.sources.shop import ORDER_VERSION_COLUMNS
from retailflow.streaming.context import JobContext
from retailflow.streaming.dimensions import (
    PRODUCT_COLUMNS,
    PROVINCES,
    SKUS,
    load_dimensions,
    build_user_dimension,
    with_product,
)
from retailflow.streaming.order_facts import ORDER_DOCUMENTS, USER_STATE, upsert_orders
from retailflow.streaming.order_feeds import (
    find_duplicate_ids,
    report_joined_rows,
    split_orders_and_lines,
)

WIDE = TableSpec(
    "wide/rows",
    "order_detail_id bigint, order_id bigint, order_status string, create_time string, user_id bigint, "
    "sku_id bigint, sku_price double, sku_num bigint, sku_name string, benefit_reduce_amount double, "
    "original_total_amount double, feight_fee double, final_total_amount double, final_detail_amount double, "
    "if_first_order string, province_name string, province_area_code string, user_age_group string, "
    f"user_gender string, dt string, {PRODUCT_COLUMNS}, {DELETED} boolean",
    key=("order_detail_id",),
    partition_by=("dt",),
    range_by="order_detail_id",
)
# Change log of the wide table: sign 1 adds a row, sign -1 retracts a replaced or deleted row.
WIDE_CHANGES = TableSpec(
    "wide/changes",
    "order_detail_id bigint, order_status string, spu_id bigint, spu_name string, final_detail_amount double, sign int",
)
_WIDE_ORDERS = replace(ORDER_DOCUMENTS, name="wide/orders", partition_by=())
_WIDE_BUYERS = replace(USER_STATE, name="wide/buyers")
_WIDE_LINES = TableSpec(
    "wide/lines",
    f"{schemas.ORDER_LINE}, seq bigint",
    key=("id",),
    order=("seq",),
    range_by="id",
)

UNMATCHED = TableSpec(
    "unmatched/rows",
    f"side string, id bigint, order_id bigint, reason string, gap_seconds bigint, {DELETED} boolean",
    key=("id", "side"),
    range_by="id",
)
_TIMESTAMPED_ORDERS = TableSpec(
    "unmatched/orders",
    "id bigint, create_time string, operate_time string, seq bigint",
    key=("id",),
    order=ORDER_VERSION_COLUMNS,
    range_by="id",
)
_TIMESTAMPED_LINES = TableSpec(
    "unmatched/lines",
    "id bigint, order_id bigint, create_time string, seq bigint",
    key=("id",),
    order=("seq",),
    range_by="id",
)


def _join_lines_to_orders(
    lines: DataFrame, orders: DataFrame, bound_seconds: int
) -> DataFrame:
    lines = lines.withColumnRenamed("id", "order_detail_id").drop("seq")
    return join_lines_to_orders(
        lines,
        orders.withColumnRenamed("id", "order_id").drop("seq"),
        bound_seconds,
        keys_from=lines,
    )


class WideJoinResult(NamedTuple):
    """Stored rows of the affected lines before and after a batch, plus the new rows with all ``WIDE`` columns."""

    previous: DataFrame
    written: DataFrame
    whole: DataFrame


class WideJoin(NamedTuple):
    """Table specs for one job's current orders, current lines and selected columns of the join result."""

    orders: TableSpec
    lines: TableSpec
    rows: TableSpec
    looks_up_products: bool

    @contextmanager
    def update(
        self,
        store: Warehouse,
        changed_orders: DataFrame,
        changed_lines: DataFrame,
        bound_seconds: int,
    ) -> Iterator[WideJoinResult]:
        """Rejoin changed lines and the lines of changed orders, and yield their wide rows before and after."""
        line_table = store.table(self.lines)
        wide_table = store.table(self.rows)
        lines, orders = run_concurrently(
            store.spark,
            lambda: line_table.with_stored(
                changed_lines, changed_orders.selectExpr("id AS order_id")
            ),
            lambda: store.table(self.orders).with_stored(
                changed_orders, changed_lines.selectExpr("order_id AS id")
            ),
        )
        with measured(lines, orders, when=not line_table.is_new):
            matched = _join_lines_to_orders(lines, orders, bound_seconds).filter(
                "reason IS NULL"
            )
            if self.looks_up_products:
                matched = with_product(
                    matched, store, spread="order_detail_id", keys_from=lines
                )
            allocated = matched.withColumn("final_detail_amount", paid_share())
            renamed = allocated.withColumnsRenamed(
                {"order_price": "sku_price", "create_date": "dt"}
            )
            wide_rows = renamed.select(
                *(
                    name
                    for name in schemas.column_names(WIDE.columns)
                    if name != DELETED
                )
            )
            with cached(
                wide_table.fetch(lines.selectExpr("id AS order_detail_id")),
                when=not wide_table.is_new,
            ) as previous:
                yield WideJoinResult(
                    previous,
                    wide_table.replace(
                        previous, wide_rows.select(*wide_table.columns)
                    ).written(),
                    wide_rows,
                )


_WIDE_JOIN = WideJoin(_WIDE_ORDERS, _WIDE_LINES, WIDE, looks_up_products=True)


def to_wide_changes(wide_rows: DataFrame, sign: int) -> DataFrame:
    return wide_rows.withColumn("sign", lit(sign)).select(
        *schemas.column_names(WIDE_CHANGES.columns)
    )


def join_orders_and_lines(
    context: JobContext, bound_seconds: int = DEFAULT_BOUND_SECONDS
) -> StreamingQuery:
    """Maintain one wide row per order line created within ``bound_seconds`` of its order.

    ``final_detail_amount`` is the line's share of the amount paid. Each batch
    reports its joined row count before and after deduplication.
    """

    def process(batch: DataFrame, store: Warehouse) -> None:
        order_messages, line_messages = split_orders_and_lines(batch)
        with cached(find_duplicate_ids(batch)) as duplicates:
            changed_orders, changed_lines, _ = run_concurrently(
                store.spark,
                lambda: upsert_orders(
                    order_messages, store, _WIDE_ORDERS, _WIDE_BUYERS
                ),
                lambda: store.table(_WIDE_LINES).advance(line_messages).new,
                duplicates.count,
            )
            with _WIDE_JOIN.update(
                store, changed_orders, changed_lines, bound_seconds
            ) as (previous, written, _):
                run_concurrently(
                    store.spark,
                    lambda: store.log(WIDE_CHANGES).append(
                        to_wide_changes(previous, -1).union(to_wide_changes(written, 1))
                    ),
                    lambda: report_joined_rows(store, duplicates, written),
                )

    messages = context.streams("order_info", "order_detail").drop("recv_time")
    return context.start("join_orders_and_lines", messages, process)


def order_wide_stream(
    spark: SparkSession,
    data_dir: str,
    bound_seconds: int = DEFAULT_BOUND_SECONDS,
    today: date = period.LAST_DAY,
) -> DataFrame:
    """Return the wide fact table: each order line with its order, buyer, province and product."""
    context = JobContext.replay(spark, data_dir)
    load_dimensions(
        context.warehouse, data_dir, PROVINCES, build_user_dimension(today), SKUS
    )
    return (
        context.run(partial(join_orders_and_lines, bound_seconds=bound_seconds))
        .table(WIDE)
        .read()
    )


def _find_unmatched(joined: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the unmatched lines in ``joined`` and the ``orders`` that have no matching line."""
    unmatched_lines = joined.filter("reason IS NOT NULL").selectExpr(
        "'detail' AS side",
        "order_detail_id AS id",
        "order_id",
        "reason",
        "if(reason = 'outside_bound', gap_seconds, NULL) AS gap_seconds",
    )
    matched_order_ids = (
        joined.filter("reason IS NULL").selectExpr("order_id AS id").distinct()
    )
    unmatched_orders = orders.join(matched_order_ids, "id", "left_anti").selectExpr(
        "'order' AS side", "id", "id AS order_id", "'no_detail' AS reason"
    )
    return unmatched_lines.unionByName(unmatched_orders, allowMissingColumns=True)


def track_unmatched(
    context: JobContext, bound_seconds: int = DEFAULT_BOUND_SECONDS
) -> StreamingQuery:
    """Maintain a side output of the lines and orders that the wide join leaves unmatched.

    An entry is deleted when a matching record arrives.
    """

    def process(batch: DataFrame, store: Warehouse) -> None:
        order_messages, line_messages = split_orders_and_lines(batch)
        order_table = store.table(_TIMESTAMPED_ORDERS)
        line_table = store.table(_TIMESTAMPED_LINES)
        order_changes, line_changes = run_concurrently(
            store.spark,
            lambda: order_table.advance(order_messages),
            lambda: line_table.advance(line_messages),
        )
        parent_order_ids = line_changes.old.union(line_changes.new).select("order_id")
        affected_order_ids = order_changes.new.selectExpr("id AS order_id").union(
            parent_order_ids
        )
        lines = line_table.with_stored(line_changes.new, affected_order_ids)
        orders = order_table.with_stored(
            order_changes.new, affected_order_ids.selectExpr("order_id AS id")
        )
        affected_keys = lines.selectExpr("'detail' AS side", "id").union(
            orders.selectExpr("'order'", "id")
        )
        side_output = store.table(UNMATCHED)
        with (
            measured(lines, orders, when=not line_table.is_new),
            cached(
                _join_lines_to_orders(
                    lines, orders.drop("operate_time"), bound_seconds
                ).drop("create_time")
            ) as joined,
        ):
            side_output.replace(
                side_output.fetch(affected_keys), _find_unmatched(joined, orders)
            )

    feeds = context.streams("order_info", "order_detail")
    messages = feeds.select(
        "feed", "seq", "id", "order_id", "create_time", "operate_time"
    )
    return context.start("track_unmatched", messages, process)


def order_join_unmatched(
    spark: SparkSession, data_dir: str, bound_seconds: int = DEFAULT_BOUND_SECONDS
) -> DataFrame:
    """Return the order lines and orders that the wide join leaves unmatched, each with the reason."""
    job = partial(track_unmatched, bound_seconds=bound_seconds)
    return JobContext.replay(spark, data_dir).run(job).table(UNMATCHED).read()
