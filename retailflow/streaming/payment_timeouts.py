"""Streaming detection of orders that miss their payment deadline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from retailflow.functions.times import (
    SECONDS,
    as_time,
    timestamp_to_epoch,
    valid_time_text,
)
from retailflow.session import run_concurrently
from retailflow.sinks.tables import DELETED, TableSpec
from retailflow.sinks.warehouse import Warehouse
from retailflow.sources.shop import ORDER_VERSION_COLUMNS
from retailflow.streaming.context import JobContext

TIMEOUTS = TableSpec(
    "reports/payment_timeouts",
    f"id bigint, user_id bigint, expire_time string, late_paid_time string, {DELETED} boolean",
    key=("id",),
)
_DEADLINES = TableSpec(
    "state/payment_deadlines",
    "id bigint, newest struct<operate_time:string,seq:bigint,user_id:bigint,expire_time:string,deadline:bigint>, "
    "settled_time string, paid_time string",
    key=("id",),
    range_by="id",
)
_DEADLINE_AGGREGATIONS = {"newest": F.max, "settled_time": F.min, "paid_time": F.min}
_FEED_CLOCK = TableSpec("state/order_feed_clock", "now bigint", editions=True)


def _extract_deadline_fields(messages: DataFrame) -> DataFrame:
    """Extract the payment deadline, settlement (paid or cancelled) time and payment time from each order message."""
    changed_at = valid_time_text("operate_time")
    status = col("order_status")
    deadline = timestamp_to_epoch(as_time("expire_time"), SECONDS).alias("deadline")
    return messages.select(
        "id",
        struct(*ORDER_VERSION_COLUMNS, "user_id", "expire_time", deadline).alias(
            "newest"
        ),
        when(status.isin("PAID", "CANCELLED"), changed_at).alias("settled_time"),
        when(status == "PAID", changed_at).alias("paid_time"),
    )


def report_payment_timeouts(context: JobContext) -> StreamingQuery:
    """Report orders that were neither paid nor cancelled by their deadline.

    The feed's latest arrival time is used as the current time. Each batch evaluates its own
    orders and those whose deadline has passed since the previous batch. A timeout is
    retracted if the message for an on-time payment or cancellation arrives late.
    """

    def process(batch: DataFrame, store: Warehouse) -> None:
        deadline_table = store.table(_DEADLINES)
        clock_log = store.log(_FEED_CLOCK)
        timeout_table = store.table(TIMEOUTS)
        arrival_times = clock_log.read_last().union(
            batch.select(timestamp_to_epoch("recv_time", SECONDS))
        )
        changed_orders, now = run_concurrently(
            store.spark,
            lambda: deadline_table.accumulate(
                _extract_deadline_fields(batch), **_DEADLINE_AGGREGATIONS
            ).written(),
            lambda: clock_log.append(arrival_times.selectExpr("max(now) AS now"))
            .written()
            .first()["now"],
        )
        is_due = col("newest.deadline") <= lit(now)
        candidates = changed_orders
        if not clock_log.is_new:
            was_due = col("newest.deadline") <= lit(
                clock_log.read_last().first()["now"]
            )
            candidates = deadline_table.with_stored(
                changed_orders, deadline_table.search(is_due & ~was_due).select("id")
            )
        overdue = candidates.filter(is_due).filter(
            "settled_time IS NULL OR settled_time > newest.expire_time"
        )
        timeouts = overdue.selectExpr(
            "id", "newest.user_id", "newest.expire_time", "paid_time AS late_paid_time"
        )
        timeout_table.replace(
            timeout_table.fetch(changed_orders.select("id")), timeouts
        )

    required_columns = (
        "recv_time",
        "id",
        "user_id",
        "order_status",
        "expire_time",
        *ORDER_VERSION_COLUMNS,
    )
    return context.start(
        "report_payment_timeouts",
        context.stream("order_info").select(*required_columns),
        process,
    )


def order_payment_timeouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that missed their payment deadline, with the time of any late payment."""
    return (
        JobContext.replay(spark, data_dir)
        .run(report_payment_timeouts)
        .table(TIMEOUTS)
        .read()
    )
