"""Dimension maintenance jobs: SCD Type 2 history and refresh of denormalized names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from retailflow.functions.times import MICROS, timestamp_to_epoch
from retailflow.operators.lookups import lookup
from retailflow.operators.sequences import (
    after,
    as_of_join,
    before,
    with_running_aggregates,
    cumulative_aggregate,
)
from retailflow.operators.versions import latest
from retailflow.session import cached, run_concurrently, materialize
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import Warehouse
from retailflow.sources.schemas import CATEGORY_SOURCE, TRADEMARK_SOURCE
from retailflow.sources.shop import ShopReader
from retailflow.streaming.dimensions import (
    NAME_DIMENSIONS,
    SKUS,
    load_dimensions,
    with_product_names,
)

USER_ATTRIBUTES = ("user_level", "birthday", "gender")
USER_HISTORY = TableSpec(
    "history/users",
    "id bigint, version int, user_level string, birthday string, gender string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, seq bigint",
    key=("id", "version"),
)

# Maps each denormalized name column in the SKU table to its lookup key.
DENORMALIZED_NAME_KEYS = {
    "spu_name": "spu_id",
    "tm_name": "tm_id",
    "category3_name": "category3_id",
}
NAME_REPAIRS = TableSpec(
    "reports/sku_name_repairs",
    "sku_id bigint, attribute string, stored_name string, current_name string",
)


def merge_user_history(messages: DataFrame, store: Warehouse) -> None:
    """Apply an SCD Type 2 merge: add a version for each change to a user and close the previous version.

    Batches must be loaded in ``seq`` order. The merge uses only the current versions
    of the users in ``messages``, and writes only those and the new versions.
    """
    history = store.table(USER_HISTORY)
    columns = ("id", "seq", *USER_ATTRIBUTES)
    current_versions = history.fetch(messages.select("id")).filter("is_current")
    stored_seqs = current_versions.selectExpr("id", "seq AS stored_seq")
    new_messages = lookup(messages, stored_seqs, "id", spread="seq").filter(
        "stored_seq IS NULL OR seq > stored_seq"
    )
    # Version numbers are a running sum, seeded with the number of the current version.
    candidates = new_messages.selectExpr(
        *columns, "recv_time AS valid_from", "1 AS step"
    ).union(current_versions.select(*columns, "valid_from", "version"))
    with_previous = with_running_aggregates(
        candidates,
        ["id"],
        ["seq"],
        previous=before(F.max, struct("seq", *USER_ATTRIBUTES)),
    )
    is_unchanged = " AND ".join(
        f"previous.{name} <=> {name}" for name in USER_ATTRIBUTES
    )
    version_starts = materialize(
        with_previous.filter(f"previous IS NULL OR NOT ({is_unchanged})").drop(
            "previous"
        )
    )
    next_version = after(F.min, struct("seq", "valid_from"))
    versions = with_running_aggregates(
        version_starts,
        ["id"],
        ["seq"],
        version=cumulative_aggregate(F.sum, "step"),
        successor=next_version,
    )
    history.upsert(
        versions.selectExpr(
            "*", "successor.valid_from AS valid_to", "successor IS NULL AS is_current"
        )
    )


def user_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user with its validity period."""
    warehouse = Warehouse.scratch(spark)
    merge_user_history(
        ShopReader(spark, data_dir).messages("user_info"),
        warehouse.during("merge_user_history"),
    )
    return warehouse.table(USER_HISTORY).read().drop("seq")


def get_skus_with_names_at_arrival(shop: ShopReader) -> DataFrame:
    """Return the latest message for each SKU, enriched with dimension names as of its arrival time."""
    arrival = timestamp_to_epoch("recv_time", MICROS).alias("arrival")
    feeds = {
        "spu_name": shop.records("spu_info").withColumnRenamed("spu_name", "name"),
        "tm_name": shop.records(TRADEMARK_SOURCE),
        "category3_name": shop.records(CATEGORY_SOURCE),
    }
    version_dfs = (
        feed.select(
            lit(attribute).alias("attribute"),
            col("id").alias("key"),
            arrival,
            "seq",
            "name",
        )
        for attribute, feed in feeds.items()
    )
    name_versions = reduce(DataFrame.union, version_dfs)
    skus = latest(shop.messages("sku_info"), ["id"], ["seq"])
    stack_args = ", ".join(
        f"'{name}', {key}" for name, key in DENORMALIZED_NAME_KEYS.items()
    )
    lookup_keys = skus.select(
        "id",
        arrival,
        expr(f"stack({len(DENORMALIZED_NAME_KEYS)}, {stack_args}) AS (attribute, key)"),
    )
    resolved_names = as_of_join(
        lookup_keys, name_versions, ["attribute", "key"], "arrival"
    )
    return skus.join(
        resolved_names.groupBy("id")
        .pivot("attribute", list(DENORMALIZED_NAME_KEYS))
        .agg(F.max("name")),
        "id",
    )


def repair_sku_names(warehouse: Warehouse) -> DataFrame:
    """Refresh denormalized names whose dimension records changed or arrived late, and return the repairs.

    Only SKUs with a stale name are written. Run this while the SKU sync is stopped.
    """
    store = warehouse.during("repair_sku_names")
    sku_table = store.table(SKUS.table)
    stored_skus = sku_table.read().withColumnsRenamed(
        {name: f"stored_{name}" for name in DENORMALIZED_NAME_KEYS}
    )
    is_stale = " OR ".join(
        f"stored_{name} IS DISTINCT FROM {name}" for name in DENORMALIZED_NAME_KEYS
    )
    stack_args = ", ".join(
        f"'{name}', stored_{name}, {name}" for name in DENORMALIZED_NAME_KEYS
    )
    with cached(with_product_names(stored_skus, store).filter(is_stale)) as stale_skus:
        name_pairs = stale_skus.selectExpr(
            "id AS sku_id",
            f"stack({len(DENORMALIZED_NAME_KEYS)}, {stack_args}) AS (attribute, stored_name, current_name)",
        )
        repairs = store.log(NAME_REPAIRS).append(
            name_pairs.filter("stored_name IS DISTINCT FROM current_name")
        )
        sku_table.upsert(stale_skus)
    return repairs.written()


def sku_stale_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair names in the SKU table that no longer match their dimension, and return the old and new values."""
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: warehouse.during("load_skus")
        .table(SKUS.table)
        .upsert(get_skus_with_names_at_arrival(ShopReader(spark, data_dir))),
        lambda: load_dimensions(warehouse, data_dir, *NAME_DIMENSIONS),
    )
    return repair_sku_names(warehouse)
