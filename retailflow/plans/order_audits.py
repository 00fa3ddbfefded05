"""Order data quality audits: reconciliation of totals, referential integrity and join window loss."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from retailflow.functions.numeric import from_cents, line_cents, coalesce_zero, to_cents
from retailflow.functions.times import MICROS, timestamp_to_epoch
from retailflow.operators.versions import earliest
from retailflow.sources.schemas import (
    CATEGORY_SOURCE,
    PROVINCE_SOURCE,
    TRADEMARK_SOURCE,
)
from retailflow.sources.shop import ShopReader

JOIN_BOUNDS_SECONDS = (5, 10, 15, 60, 600, 86_400)

# Referencing table -> {foreign key column: referenced table}.
FOREIGN_KEYS = {
    "order_info": {"user_id": "user_info", "province_id": PROVINCE_SOURCE},
    "order_detail": {"order_id": "order_info", "sku_id": "sku_info"},
    "sku_info": {
        "spu_id": "spu_info",
        "tm_id": TRADEMARK_SOURCE,
        "category3_id": CATEGORY_SOURCE,
    },
}


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have no lines, or whose totals do not reconcile with their lines or discount and freight.

    Amounts are compared in whole cents, and nulls are treated as 0.
    """
    shop = ShopReader(spark, data_dir)
    amount_columns = (
        "final_total_amount",
        "original_total_amount",
        "benefit_reduce_amount",
        "feight_fee",
    )
    paid, list_total, discount, freight = (
        coalesce_zero(to_cents(name)) for name in amount_columns
    )
    line_totals = (
        shop.lines("order_id", "order_price", "sku_num")
        .groupBy("order_id")
        .agg(count("*").alias("lines"), F.sum(line_cents()).alias("line_total"))
    )
    differences = (
        shop.orders(*amount_columns)
        .join(line_totals, "order_id", "left")
        .select(
            "order_id",
            coalesce_zero("lines").alias("lines"),
            (list_total - coalesce_zero("line_total")).alias("lines_gap"),
            (paid - (list_total - discount + freight)).alias("total_gap"),
        )
    )
    unreconciled_orders = differences.filter(
        "lines = 0 OR lines_gap != 0 OR total_gap != 0"
    )
    return unreconciled_orders.withColumns(
        {name: from_cents(name) for name in ("lines_gap", "total_gap")}
    )


def _get_lookup_keys(shop: ShopReader, table: str, df: DataFrame) -> DataFrame:
    """Union a table's foreign key values (``uses`` = 1) with the referenced tables' IDs (``found``), per ``lookup``."""
    labels = {key: f"'{table}.{key}'" for key in FOREIGN_KEYS[table]}
    stack_args = ", ".join(f"{label}, {key}" for key, label in labels.items())
    keys = df.selectExpr(
        f"stack({len(labels)}, {stack_args}) AS (lookup, key)",
        "1 AS uses",
        "false AS found",
    )
    for key, referenced_table in FOREIGN_KEYS[table].items():
        keys = keys.union(
            shop.records(referenced_table).selectExpr(labels[key], "id", "0", "true")
        )
    # Add a placeholder row so each lookup appears in the result even if both of its tables are empty.
    return keys.union(
        shop.spark.sql(
            f"SELECT explode(array({', '.join(labels.values())})), NULL, 0, false"
        )
    )


def dimension_miss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current rows with a null or unmatched foreign key for each warehouse lookup.

    Foreign keys and referenced keys are aggregated together to avoid a join that a hot key could skew.
    """
    shop = ShopReader(spark, data_dir)
    readers = {
        "order_info": shop.orders,
        "order_detail": shop.lines,
        "sku_info": shop.skus,
    }
    key_dfs = (
        _get_lookup_keys(shop, table, readers[table](*keys))
        for table, keys in FOREIGN_KEYS.items()
    )
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("lookup", "key")
        .agg(F.sum("uses").alias("uses"), bool_or("found").alias("found"))
        .groupBy("lookup")
        .agg(
            expr("sum(uses) AS checked_rows"),
            expr("sum(if(key IS NULL, uses, 0)) AS null_rows"),
            expr("sum(if(key IS NULL OR found, 0, uses)) AS missed_rows"),
            expr("count_if(key IS NOT NULL AND NOT found) AS missed_keys"),
        )
    )


def order_join_window_loss(
    spark: SparkSession, data_dir: str, bounds: Sequence[int] = JOIN_BOUNDS_SECONDS
) -> DataFrame:
    """Count the lines that would match or miss their order for each join bound in seconds, by first arrival time."""
    shop = ShopReader(spark, data_dir)
    arrival = timestamp_to_epoch("recv_time", MICROS)
    orders = (
        shop.messages("order_info")
        .groupBy("id")
        .agg(F.min(arrival))
        .toDF("order_id", "order_arrival")
    )
    messages = shop.messages("order_detail").select(
        col("id").alias("order_detail_id"), "order_id", arrival.alias("arrival"), "seq"
    )
    lines = earliest(messages, ["order_detail_id"], ["arrival", "seq"])
    arrival_lag = col("arrival") - col("order_arrival")

    def count_join_outcomes(bound_seconds: int) -> Column:
        return struct(
            lit(bound_seconds).alias("bound_seconds"),
            count_if(F.abs(arrival_lag) <= bound_seconds * MICROS).alias("matched"),
            count_if(arrival_lag < -bound_seconds * MICROS).alias("too_early"),
            count_if(arrival_lag > bound_seconds * MICROS).alias("too_late"),
            count_if(arrival_lag.isNull()).alias("no_order"),
        )

    outcomes = shop.join_lines(lines, orders, "order_id").agg(
        array(*map(count_join_outcomes, bounds)).alias("outcomes")
    )
    return outcomes.select(inline("outcomes"))
