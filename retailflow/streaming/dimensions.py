"""The shop's dimension tables (SCD Type 1) and lookups against them.

The message with the highest ``seq`` overwrites the entire row. Rows are never deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from retailflow import period
from retailflow.functions.buyers import age_group, gender_name
from retailflow.operators.lookups import enrich, lookup
from retailflow.operators.sizes import fits_broadcast
from retailflow.session import run_concurrently
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import Warehouse
from retailflow.sources import schemas
from retailflow.sources.schemas import (
    CATEGORY_SOURCE,
    PROVINCE_SOURCE,
    TRADEMARK_SOURCE,
)
from retailflow.sources.shop import filter_base_records
from retailflow.sources.tables import read_table
from retailflow.streaming.context import JobContext


@dataclass(frozen=True)
class Dimension:
    """A dimension table, its source feed, and the transformation from feed messages to dimension rows."""

    name: str
    columns: str
    feed: str
    entries: Callable[[DataFrame, Warehouse], DataFrame]

    @property
    def table(self) -> TableSpec:
        return TableSpec(
            f"dimensions/{self.name}",
            f"{self.columns}, seq bigint",
            key=("id",),
            order=("seq",),
        )

    def upsert(self, messages: DataFrame, warehouse: Warehouse) -> None:
        warehouse.table(self.table).upsert(
            self.entries(messages.filter("id IS NOT NULL"), warehouse)
        )

    def sync(self, context: JobContext) -> StreamingQuery:
        """Sync the dimension table from its feed, keeping one row per id."""
        return context.start(
            f"sync_{self.name}", context.stream(self.feed), self.upsert, cache=False
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.table(self.table).read().drop("seq")

    def for_facts(
        self, warehouse: Warehouse, facts: DataFrame, join_key: str, *columns: str
    ) -> DataFrame:
        """Return the current dimension rows for joining to ``facts``, with ``id`` aliased as ``join_key``.

        If the table is too large to broadcast and the batch is small, fetch only the referenced rows to avoid a shuffle.
        """
        table = warehouse.table(self.table)
        dimension_rows = table.read()
        fact_keys = facts.select(col(join_key).alias("id"))
        if not fits_broadcast(dimension_rows) and fits_broadcast(fact_keys):
            dimension_rows = table.fetch(fact_keys)
        return dimension_rows.selectExpr(f"id AS {join_key}", *columns)


PROVINCES = Dimension(
    "provinces",
    "id bigint, name string, region_id bigint, area_code string",
    "base_info",
    lambda messages, _: filter_base_records(messages, PROVINCE_SOURCE),
)
CATEGORIES = Dimension(
    "categories",
    "id bigint, name string, category2_id bigint",
    "base_info",
    lambda messages, _: filter_base_records(messages, CATEGORY_SOURCE),
)
TRADEMARKS = Dimension(
    "trademarks",
    "id bigint, tm_name string",
    "base_info",
    lambda messages, _: filter_base_records(
        messages, TRADEMARK_SOURCE
    ).withColumnRenamed("name", "tm_name"),
)
SPUS = Dimension("spus", schemas.SPU, "spu_info", lambda messages, _: messages)


def build_user_dimension(today: date | None) -> Dimension:
    """Build the user dimension with age groups as of ``today``, or each batch's processing date if None."""

    def add_demographics(messages: DataFrame, _: Warehouse) -> DataFrame:
        age_group_col = age_group("birthday", today or datetime.now(UTC).date())
        return messages.withColumns(
            {"age_group": age_group_col, "gender_name": gender_name("gender")}
        )

    return Dimension(
        "users",
        f"{schemas.USER}, age_group string, gender_name string",
        "user_info",
        add_demographics,
    )


USERS = build_user_dimension(None)


def sync_users(context: JobContext, today: date | None = None) -> StreamingQuery:
    """Sync the user dimension with age groups as of ``today``, or each batch's processing date if None."""
    return build_user_dimension(today).sync(context)


def with_product_names(skus: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the current category, product and trademark names. ``skus`` must have their ids and a ``seq`` column."""
    name_lookups = {
        "category3_id": CATEGORIES.for_facts(
            warehouse, skus, "category3_id", "name AS category3_name"
        ),
        "spu_id": SPUS.for_facts(warehouse, skus, "spu_id", "spu_name"),
        "tm_id": TRADEMARKS.for_facts(warehouse, skus, "tm_id", "tm_name"),
    }
    return enrich(skus, name_lookups, spread="seq")


SKUS = Dimension(
    "skus",
    f"{schemas.SKU}, category3_name string, spu_name string, tm_name string",
    "sku_info",
    with_product_names,
)
NAME_DIMENSIONS = (CATEGORIES, SPUS, TRADEMARKS)
DIMENSIONS = {
    dimension.name: dimension
    for dimension in (PROVINCES, USERS, *NAME_DIMENSIONS, SKUS)
}
PRODUCT_COLUMNS = "spu_id bigint, tm_id bigint, category3_id bigint, spu_name string, tm_name string, category3_name string"


def with_product(
    lines: DataFrame,
    warehouse: Warehouse,
    spread: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Enrich each order line with its SKU's product, trademark and category; unmatched SKUs get nulls.

    :param keys_from: a cheaper source of the join keys, containing the same lines or a superset.
    """
    keys_from = lines if keys_from is None else keys_from
    products = SKUS.for_facts(
        warehouse, keys_from, "sku_id", *schemas.column_names(PRODUCT_COLUMNS)
    )
    return lookup(lines, products, "sku_id", spread=spread, keys_from=keys_from)


def load_dimensions(
    warehouse: Warehouse, data_dir: str, *dimensions: Dimension
) -> None:
    """Backfill dimension tables from all existing messages, e.g. before a fact job's first run.

    Loading the SKU table first loads the three dimensions it looks up names from.
    """
    scoped_warehouse = warehouse.during("load_dimensions")

    def load(dimension: Dimension) -> None:
        if dimension is SKUS:
            load_dimensions(warehouse, data_dir, *NAME_DIMENSIONS)
        dimension.upsert(
            read_table(scoped_warehouse.spark, data_dir, dimension.feed),
            scoped_warehouse,
        )

    run_concurrently(
        scoped_warehouse.spark, *(partial(load, dimension) for dimension in dimensions)
    )


def _sync_and_read(context: JobContext, dimension: Dimension) -> DataFrame:
    return dimension.read(context.run(dimension.sync))


def province_dim_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the province dimension after applying all change messages."""
    return _sync_and_read(JobContext.replay(spark, data_dir), PROVINCES)


def category_dim_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third-level category dimension after applying all change messages."""
    return _sync_and_read(JobContext.replay(spark, data_dir), CATEGORIES)


def trademark_dim_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trademark dimension after applying all change messages."""
    return _sync_and_read(JobContext.replay(spark, data_dir), TRADEMARKS)


def spu_dim_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product (SPU) dimension after applying all change messages."""
    return _sync_and_read(JobContext.replay(spark, data_dir), SPUS)


def user_dim_sync(
    spark: SparkSession, data_dir: str, today: date = period.LAST_DAY
) -> DataFrame:
    """Return the user dimension, with each user's gender label and age group as of ``today``."""
    return _sync_and_read(
        JobContext.replay(spark, data_dir), build_user_dimension(today)
    )


def sku_dim_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU dimension, enriched with category, product and trademark names."""
    context = JobContext.replay(spark, data_dir)
    load_dimensions(context.warehouse, data_dir, *NAME_DIMENSIONS)
    return _sync_and_read(context, SKUS)
