"""Order-level batch jobs: amount allocation, first-order flags and status transitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from retailflow import period
from retailflow.functions.numeric import (
    from_cents,
    line_cents,
    coalesce_zero,
    prorate,
    to_cents,
)
from retailflow.functions.times import (
    SECONDS,
    as_time,
    epoch_to_date,
    timestamp_to_epoch,
    iso_day,
)
from retailflow.operators.order_lines import first_order_per_user, flag_first_orders
from retailflow.operators.versions import earliest
from retailflow.session import cached, materialize
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import Warehouse
from retailflow.sources.shop import ORDER_VERSION_COLUMNS, ShopReader
from retailflow.sources.tables import read_table

EXISTING_BUYERS = TableSpec(
    "state/earlier_buyers", "user_id bigint, if_consumed string", key=("user_id",)
)
LOAD_FLAGS = TableSpec(
    "facts/load_flags",
    "id bigint, user_id bigint, create_time string, if_first_order string",
)


def order_amount_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's paid amount to its lines in proportion to their value, exact to the cent.

    The rounding remainder is assigned to the line with the highest ID, so allocations always sum to the paid amount.
    """
    shop = ShopReader(spark, data_dir)
    lines = shop.lines("order_id", "order_price", "sku_num")
    orders = shop.orders("final_total_amount", "original_total_amount").select(
        "order_id",
        to_cents("final_total_amount").alias("paid"),
        to_cents("original_total_amount").alias("list_total"),
    )
    line_values = shop.join_lines(lines, orders, "order_id", "inner").withColumn(
        "value", line_cents()
    )
    share = when(
        isnotnull("paid"), coalesce_zero(prorate("paid", "value", "list_total"))
    )
    allocations = materialize(
        line_values.select(
            "order_detail_id", "order_id", "value", "paid", share.alias("share")
        )
    )
    remainders = allocations.groupBy("order_id").agg(
        F.max("order_detail_id").alias("order_detail_id"),
        (F.max("paid") - F.sum("share")).alias("remainder"),
    )
    # Join on the line ID rather than the order ID so a very large order cannot skew the join.
    with_remainders = allocations.join(
        remainders.filter("remainder != 0").drop("order_id"), "order_detail_id", "left"
    )
    return with_remainders.select(
        "order_detail_id",
        "order_id",
        from_cents("value").alias("line_amount"),
        from_cents(col("share") + coalesce_zero("remainder")).alias(
            "final_detail_amount"
        ),
    )


def upsert_buyers(users: DataFrame, store: Warehouse) -> None:
    """Upsert users into the existing buyers table."""
    buyers = users.select("user_id").dropna().distinct()
    store.table(EXISTING_BUYERS).upsert(buyers.withColumn("if_consumed", lit("1")))


def flag_new_orders(
    orders: DataFrame, warehouse: Warehouse, load_number: int
) -> DataFrame:
    """Flag the first order of each new buyer, and add those users to the existing buyers table.

    Reruns with the same ``load_number`` are idempotent: they read the pre-load buyer state and return the same flags.
    """
    store = warehouse.during("flag_new_orders", load_number)
    with cached(orders):
        new_buyer_orders = first_order_per_user(orders).join(
            store.table(EXISTING_BUYERS).read(), "user_id", "left_anti"
        )
        flagged_orders = (
            store.log(LOAD_FLAGS)
            .append(flag_first_orders(orders, new_buyer_orders, "id"))
            .written()
        )
    upsert_buyers(flagged_orders.filter("if_first_order = '1'"), store)
    return flagged_orders


def first_order_with_saved_state(
    spark: SparkSession, data_dir: str, cutoff_date: date = period.STATE_CUTOFF_DATE
) -> DataFrame:
    """Add first-order flags to orders first seen on or after ``cutoff_date``, using buyer state from earlier messages."""
    messages = ShopReader(spark, data_dir).messages("order_info")
    warehouse = Warehouse.scratch(spark)
    is_before_cutoff = expr(f"recv_time < timestamp_ntz '{cutoff_date.isoformat()}'")
    upsert_buyers(
        messages.filter(is_before_cutoff), warehouse.during("save_earlier_buyers")
    )
    orders = messages.groupBy("id").agg(
        bool_or(is_before_cutoff).alias("seen_before"),
        max_by(struct("user_id", "create_time"), struct(*ORDER_VERSION_COLUMNS)).alias(
            "newest"
        ),
    )
    return flag_new_orders(
        orders.filter("NOT seen_before").select("id", "newest.*"),
        warehouse,
        load_number=0,
    )


def compute_status_intervals(messages: DataFrame) -> DataFrame:
    """Return each order's status intervals, with ``since`` and ``until`` in epoch seconds and the ``next_status``.

    Only the earliest message per order and status is kept, so window partitions stay small.
    """
    start_time = timestamp_to_epoch(
        as_time(coalesce("operate_time", "create_time")), SECONDS
    )
    status_events = messages.select(
        "id", "order_status", start_time.alias("since"), "seq"
    ).dropna()
    order_window = Window.partitionBy("id").orderBy("since", "seq")
    return earliest(status_events, ["id", "order_status"], ["since", "seq"]).select(
        "order_status",
        "since",
        lead("since").over(order_window).alias("until"),
        lead("order_status").over(order_window).alias("next_status"),
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and the average and maximum duration of each order status transition."""
    transitions = compute_status_intervals(
        read_table(spark, data_dir, "order_info")
    ).filter("next_status IS NOT NULL")
    duration = col("until") - col("since")
    return transitions.groupBy(
        col("order_status").alias("from_status"), col("next_status").alias("to_status")
    ).agg(
        count("*").alias("moves"),
        avg(duration).alias("average_seconds"),
        F.max(duration).alias("max_seconds"),
    )


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each status, such as paid but not shipped, at the end of each day.

    Each status has a row for every day from its first order to the last status change
    of any order, including days with no activity.
    """
    intervals = compute_status_intervals(read_table(spark, data_dir, "order_info"))
    changes = intervals.selectExpr(
        "order_status", "stack(2, since, true, until, false) AS (second, enters)"
    )
    daily_changes = materialize(
        changes.filter("second IS NOT NULL")
        .groupBy(epoch_to_date("second", SECONDS).alias("day"), "order_status")
        .agg(
            expr("count_if(enters) AS entered"), expr("count_if(NOT enters) AS exited")
        )
    )
    spine_day = explode(
        sequence("first_day", daily_changes.agg(F.max("day")).scalar())
    ).alias("day")
    date_spine = (
        daily_changes.groupBy("order_status")
        .agg(F.min("day").alias("first_day"))
        .select(spine_day, "order_status")
    )
    daily_counts = date_spine.join(
        daily_changes, ["day", "order_status"], "left"
    ).fillna(0)
    backlog = F.sum(col("entered") - col("exited")).over(
        Window.partitionBy("order_status").orderBy("day")
    )
    return daily_counts.select(
        iso_day("day").alias("dt"),
        "order_status",
        "entered",
        "exited",
        backlog.alias("orders"),
    )
