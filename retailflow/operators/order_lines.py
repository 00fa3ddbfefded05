"""Business rules for joining order lines to orders, allocating payments and flagging first orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, try_divide, when

from retailflow.functions.numeric import coalesce_zero
from retailflow.functions.times import SECONDS, as_time, timestamp_to_epoch
from retailflow.operators.lookups import lookup
from retailflow.operators.versions import earliest

DEFAULT_BOUND_SECONDS = 10


def join_lines_to_orders(
    lines: DataFrame, orders: DataFrame, bound_seconds: int, keys_from: DataFrame
) -> DataFrame:
    """Left-join lines to their orders, adding ``gap_seconds`` and a mismatch ``reason``.

    A line matches its order, and the reason is null, if both have a valid ``create_time``
    and these are at most ``bound_seconds`` apart. Only the order's ``create_time`` is kept.

    :param keys_from: the stored or cached lines, or their messages, used to count the lines per order.
    """
    epoch_seconds = timestamp_to_epoch(as_time("create_time"), SECONDS)
    lines_with_ts = lines.withColumn("_line_stamp", epoch_seconds).drop("create_time")
    orders_with_ts = orders.withColumns(
        {"_order_stamp": epoch_seconds, "_known": lit(True)}
    )
    joined = lookup(
        lines_with_ts,
        orders_with_ts,
        "order_id",
        spread="order_detail_id",
        keys_from=keys_from,
    )
    gap = col("_line_stamp") - col("_order_stamp")
    reason = (
        when(isnull("_known"), "no_order")
        .when(gap.isNull(), "bad_time")
        .when(F.abs(gap) > bound_seconds, "outside_bound")
    )
    return joined.withColumns({"gap_seconds": gap, "reason": reason}).drop(
        "_line_stamp", "_order_stamp", "_known"
    )


def paid_share() -> Column:
    """Return a line's unrounded pro rata share of the order's paid amount, or 0 if it cannot be computed."""
    numerator = col("final_total_amount") * col("order_price") * col("sku_num")
    return coalesce_zero(try_divide(numerator, "original_total_amount"))


def first_order_per_user(orders: DataFrame) -> DataFrame:
    """Return each user's earliest order with a valid ``create_time``, breaking ties by the smallest ID."""
    candidates = orders.filter(
        col("user_id").isNotNull() & as_time("create_time").isNotNull()
    )
    return earliest(candidates, ["user_id"], ["create_time", "id"])


def flag_first_orders(df: DataFrame, first_orders: DataFrame, on: str) -> DataFrame:
    """Set ``if_first_order`` to '1' for the rows listed in ``first_orders`` and to '0' for all others.

    The join key is the row's own ID rather than the user ID, so a high-volume buyer cannot cause skew.
    """
    flags = first_orders.select(on, lit("1").alias("if_first_order"))
    return (
        df.drop("if_first_order")
        .join(flags, on, "left")
        .fillna({"if_first_order": "0"})
    )
