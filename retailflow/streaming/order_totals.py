"""Streaming aggregations over orders and order lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from retailflow.functions.numeric import EXACT_SUM, coalesce_zero
from retailflow.functions.times import (
    MICROS,
    MINUTE_SECONDS,
    SECONDS,
    timestamp_to_epoch,
    epoch_to_bucket,
    epoch_to_timestamp,
    valid_time_text,
)
from retailflow.operators.order_lines import (
    DEFAULT_BOUND_SECONDS,
    paid_share,
    join_lines_to_orders,
)
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import Warehouse
from retailflow.sources.feeds import DEFAULT_BYTES_PER_BATCH, build_rate_limit_options
from retailflow.sources.shop import ORDER_VERSION_COLUMNS, ShopReader
from retailflow.streaming.context import JobContext
from retailflow.streaming.order_wide import WIDE_CHANGES, to_wide_changes

SPU_STATISTICS = TableSpec(
    "statistics/spu_revenue",
    "stat_time timestamp, spu_id bigint, spu_name string, amount double, lines bigint",
)

HOURLY_TOTALS = TableSpec(
    "statistics/hourly_orders",
    f"create_date string, create_hour string, order_count bigint, cancelled_count bigint, amount {EXACT_SUM}",
    key=("create_date", "create_hour"),
)
_COUNTED_ORDERS = TableSpec(
    "state/counted_orders",
    "id bigint, order_status string, final_total_amount double, create_time string, operate_time string, seq bigint",
    key=("id",),
    order=ORDER_VERSION_COLUMNS,
    range_by="id",
)

SKU_WINDOWS = TableSpec(
    "statistics/sku_windows",
    "window_start string, sku_id bigint, messages bigint, units bigint, amount double",
    key=("window_start", "sku_id"),
)

STATUS_RATES = TableSpec(
    "statistics/status_rates",
    "minute_start string, order_status string, messages bigint, amount double",
    key=("minute_start", "order_status"),
)


def sum_spu_revenue(
    context: JobContext,
    statuses: Sequence[str] | None = None,
    max_bytes: int = DEFAULT_BYTES_PER_BATCH,
) -> StreamingQuery:
    """Append each batch's paid amounts per product to the statistics table.

    The input is the change log of the wide table, so a corrected line is retracted
    before it is added again. Each batch's rows are committed atomically under its
    batch number, so a replay cannot double-count them.

    :param statuses: count an order only while it has one of these statuses. Defaults to all orders.
    """
    changes = context.warehouse.log(WIDE_CHANGES).stream(
        build_rate_limit_options(max_bytes=max_bytes)
    )
    if statuses is not None:
        changes = changes.filter(col("order_status").isin(*statuses))

    def process(batch: DataFrame, store: Warehouse) -> None:
        totals = batch.groupBy("spu_id").agg(
            max_by("spu_name", "sign").alias("spu_name"),
            F.sum(col("sign") * col("final_detail_amount")).alias("amount"),
            F.sum("sign").alias("lines"),
        )
        store.report(
            SPU_STATISTICS, totals.withColumn("stat_time", current_timestamp())
        )

    return context.start("sum_spu_revenue", changes, process, cache=False)


def spu_revenue(warehouse: Warehouse) -> DataFrame:
    """Return revenue per product summed over all batches, with each product's latest name."""
    totals = (
        warehouse.log(SPU_STATISTICS)
        .read()
        .groupBy("spu_id")
        .agg(
            max_by("spu_name", "stat_time").alias("spu_name"),
            F.sum("amount").alias("amount"),
            F.sum("lines").alias("lines"),
        )
    )
    return totals.filter("lines > 0").drop("lines")


def backfill_wide_changes(
    warehouse: Warehouse, shop: ShopReader, bound_seconds: int = DEFAULT_BOUND_SECONDS
) -> None:
    """Backfill the wide table's change log in a single pass, for a warehouse that does not run the wide join."""
    lines = shop.lines("order_id", "sku_id", "order_price", "sku_num", "create_time")
    orders = shop.orders(
        "create_time", "order_status", "final_total_amount", "original_total_amount"
    )
    matched = join_lines_to_orders(
        lines, orders, bound_seconds, shop.messages("order_detail")
    ).filter("reason IS NULL")
    allocated = matched.withColumn("final_detail_amount", paid_share())
    wide_rows = shop.with_product_name(allocated)
    warehouse.during("backfill_wide_changes", 0).log(WIDE_CHANGES).append(
        to_wide_changes(wide_rows, 1)
    )


def spu_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product, allocating each order's total to its lines in proportion to their value."""
    context = JobContext.replay(spark, data_dir)
    backfill_wide_changes(context.warehouse, ShopReader(spark, data_dir))
    return spu_revenue(context.run(sum_spu_revenue))


def _compute_hourly_deltas(orders: DataFrame, sign: int) -> DataFrame:
    valid_orders = orders.withColumn("created", valid_time_text("create_time")).filter(
        "created IS NOT NULL"
    )
    return valid_orders.selectExpr(
        "substr(created, 1, 10) AS create_date",
        "substr(created, 12, 2) AS create_hour",
        f"{sign} AS order_count",
        f"if(order_status = 'CANCELLED', {sign}, 0) AS cancelled_count",
        f"CAST({sign} * coalesce(final_total_amount, 0) AS {EXACT_SUM}) AS amount",
    )


def total_orders_by_hour(context: JobContext) -> StreamingQuery:
    """Upsert the hourly totals affected by each batch. A new version of an order replaces its earlier contribution."""

    def process(batch: DataFrame, store: Warehouse) -> None:
        old, new = store.table(_COUNTED_ORDERS).advance(batch)
        deltas = _compute_hourly_deltas(old, -1).union(_compute_hourly_deltas(new, 1))
        store.table(HOURLY_TOTALS).accumulate(
            deltas, order_count=F.sum, cancelled_count=F.sum, amount=F.sum
        )

    orders = context.stream("order_info").select(
        *context.warehouse.table(_COUNTED_ORDERS).columns
    )
    return context.start("total_orders_by_hour", orders, process)


def hourly_totals(warehouse: Warehouse) -> DataFrame:
    totals = warehouse.table(HOURLY_TOTALS).read().filter("order_count > 0")
    daily_running_total = F.sum("amount").over(
        Window.partitionBy("create_date").orderBy("create_hour")
    )
    return totals.withColumns(
        {
            "day_amount": daily_running_total.cast("double"),
            "amount": col("amount").cast("double"),
        }
    )


def hourly_order_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, cancellations and revenue per creation hour, with a daily running total of revenue."""
    return hourly_totals(JobContext.replay(spark, data_dir).run(total_orders_by_hour))


def sum_sku_windows(
    context: JobContext, window_seconds: int = 20, slide_seconds: int = 10
) -> StreamingQuery:
    """Aggregate order-line messages per SKU over sliding windows of arrival time.

    Each batch is merged into the stored window totals, so late messages are never dropped.
    """
    window = F.window(
        "recv_time", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )
    windowed_lines = (
        context.stream("order_detail")
        .filter("sku_id IS NOT NULL")
        .select(
            window,
            "sku_id",
            lit(1).alias("messages"),
            coalesce_zero("sku_num").alias("units"),
            coalesce_zero(col("order_price") * col("sku_num")).alias("amount"),
        )
        .selectExpr(
            "string(window.start) AS window_start",
            "sku_id",
            "messages",
            "units",
            "amount",
        )
    )

    def process(batch: DataFrame, store: Warehouse) -> None:
        store.table(SKU_WINDOWS).accumulate(
            batch, messages=F.sum, units=F.sum, amount=F.sum
        )

    return context.start("sum_sku_windows", windowed_lines, process, cache=False)


def sku_sliding_window_sum(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = 20,
    slide_seconds: int = 10,
) -> DataFrame:
    """Return message count, units and amount per SKU and sliding window (by default 20 seconds, sliding by 10)."""
    job = partial(
        sum_sku_windows, window_seconds=window_seconds, slide_seconds=slide_seconds
    )
    return JobContext.replay(spark, data_dir).run(job).table(SKU_WINDOWS).read()


def count_status_rates(context: JobContext) -> StreamingQuery:
    """Aggregate order messages by status and arrival minute, so that payment outages show up immediately.

    Each batch is merged into the stored per-minute totals, so files may be read in any order.
    """
    minute = epoch_to_bucket(
        timestamp_to_epoch("recv_time", MICROS), MINUTE_SECONDS * MICROS
    )
    messages = context.stream("order_info").select(
        epoch_to_timestamp(minute * MINUTE_SECONDS, SECONDS)
        .cast("string")
        .alias("minute_start"),
        expr("coalesce(order_status, 'unknown') AS order_status"),
        lit(1).alias("messages"),
        coalesce_zero("final_total_amount").alias("amount"),
    )

    def process(batch: DataFrame, store: Warehouse) -> None:
        store.table(STATUS_RATES).accumulate(batch, messages=F.sum, amount=F.sum)

    return context.start("count_status_rates", messages, process, cache=False)


def order_status_rates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of order messages per status and arrival minute."""
    return (
        JobContext.replay(spark, data_dir)
        .run(count_status_rates)
        .table(STATUS_RATES)
        .read()
    )
