"""First-order flags that are assigned on arrival and never retracted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from retailflow.functions.times import MICROS, timestamp_to_epoch, epoch_to_bucket
from retailflow.operators.order_lines import flag_first_orders
from retailflow.session import cached, run_concurrently
from retailflow.sinks.tables import KeyedTable, TableSpec
from retailflow.sinks.warehouse import Warehouse
from retailflow.streaming.backlog import sort_backlog
from retailflow.streaming.context import JobContext

FIRST_ORDER_FLAGS = TableSpec(
    "facts/arrival_flags",
    "seq bigint, id bigint, user_id bigint, if_first_order string",
)
HAS_ORDERED = TableSpec(
    "state/has_ordered",
    "user_id bigint, if_consumed string",
    key=("user_id",),
    range_by="user_id",
)
PENDING_ORDERS = TableSpec(
    "state/open_interval",
    "seq bigint, id bigint, user_id bigint, create_time string, slot bigint",
    editions=True,
)

_INTERVAL_MICROS = 5 * MICROS


def _flag_first_order_messages(
    messages: DataFrame, has_ordered: KeyedTable
) -> DataFrame:
    sort_key = struct("slot", isnull("create_time"), "create_time", "seq")
    first_orders = (
        messages.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(min_by("seq", sort_key).alias("seq"))
    )
    new_user_orders = first_orders.join(
        has_ordered.fetch(messages.select("user_id")), "user_id", "left_anti"
    )
    return flag_first_orders(messages, new_user_orders, "seq").select(
        "seq", "id", "user_id", "if_first_order"
    )


def flag_orders_on_arrival(context: JobContext) -> StreamingQuery:
    """Flag one message per user: the earliest-created order in the first five-second interval containing that user.

    The feed must be read in arrival order; use :mod:`retailflow.streaming.backlog` to sort a backlog.
    A batch may end mid-interval, so the latest interval is buffered until a later one begins.
    """
    slot = epoch_to_bucket(timestamp_to_epoch("recv_time", MICROS), _INTERVAL_MICROS)
    messages = context.stream("order_info").select(
        "seq", "id", "user_id", "create_time", slot.alias("slot")
    )

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        pending_log = warehouse.log(PENDING_ORDERS)
        has_ordered = warehouse.table(HAS_ORDERED)
        with cached(batch.unionByName(pending_log.read_last())) as pending_orders:
            is_open = col("slot") == lit(pending_orders.agg(F.max("slot")).first()[0])

            def emit_closed_intervals() -> None:
                emitted = (
                    warehouse.log(FIRST_ORDER_FLAGS)
                    .append(
                        _flag_first_order_messages(
                            pending_orders.filter(~is_open), has_ordered
                        )
                    )
                    .written()
                )
                has_ordered.upsert(
                    emitted.filter("if_first_order = '1'").selectExpr(
                        "user_id", "'1' AS if_consumed"
                    )
                )

            run_concurrently(
                warehouse.spark,
                emit_closed_intervals,
                lambda: pending_log.append(pending_orders.filter(is_open)),
            )

    return context.start("flag_orders_on_arrival", messages, process_batch, cache=False)


def arrival_flags(warehouse: Warehouse) -> DataFrame:
    """Return the emitted flags, plus provisional flags for buffered messages as if their interval closed now."""
    pending_flags = _flag_first_order_messages(
        warehouse.log(PENDING_ORDERS).read_last(), warehouse.table(HAS_ORDERED)
    )
    return warehouse.log(FIRST_ORDER_FLAGS).read().unionByName(pending_flags)


def first_order_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order message, flagged '1' if it was the first seen for its user."""
    context = sort_backlog(JobContext.replay(spark, data_dir), "order_info")
    return arrival_flags(context.run(flag_orders_on_arrival))
