"""End-of-day dimension snapshots, stored as plain tables compatible with any Parquet reader."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, lit, size, to_date

from retailflow.operators.lookups import lookup
from retailflow.operators.versions import latest
from retailflow.session import run_concurrently, materialize
from retailflow.sinks.named_tables import DailyTableSpec, NamedTables
from retailflow.sources import schemas
from retailflow.sources.schemas import (
    CATEGORY_SOURCE,
    PROVINCE_SOURCE,
    TRADEMARK_SOURCE,
)
from retailflow.sources.shop import ShopReader

# Maps each dimension to its schema and human-readable label column.
_DIMENSION_SPECS = {
    "user_info": (schemas.USER, "user_level"),
    "spu_info": (schemas.SPU, "spu_name"),
    PROVINCE_SOURCE: (
        "id bigint, name string, region_id bigint, area_code string",
        "name",
    ),
    CATEGORY_SOURCE: ("id bigint, name string, category2_id bigint", "name"),
    TRADEMARK_SOURCE: ("id bigint, name string", "name"),
    "sku_info": (
        f"{schemas.SKU}, spu_name string, tm_name string, category3_name string",
        "sku_name",
    ),
}
SNAPSHOT_TABLES = {
    name: DailyTableSpec(f"dim_{name}", f"{columns}, seq bigint, dt string")
    for name, (columns, _) in _DIMENSION_SPECS.items()
}
# Maps each denormalized name column on a SKU to its source dimension and join key.
_SKU_NAME_LOOKUPS = {
    "spu_name": ("spu_info", "spu_id"),
    "tm_name": (TRADEMARK_SOURCE, "tm_id"),
    "category3_name": (CATEGORY_SOURCE, "category3_id"),
}
_FEEDS = ("user_info", "sku_info", "spu_info", "base_info")


def get_latest_versions_by_day(messages: DataFrame, days: Sequence[str]) -> DataFrame:
    """Return each id's latest message by ``seq`` received by the end of each day, with that day as ``dt``.

    ``days`` must be sorted. Messages are first deduplicated per id and day,
    so each window partition holds at most ``len(days)`` rows.
    """
    snapshot_dates = lit(list(days)).cast("array<string>")
    arrival_date = to_date("recv_time")
    first_day_index = size(
        F.filter(snapshot_dates.cast("array<date>"), lambda day: day < arrival_date)
    )
    eligible_messages = messages.withColumn("since", first_day_index).filter(
        col("since") < len(days)
    )
    id_window = Window.partitionBy("id").orderBy("since")
    daily_versions = latest(eligible_messages, ["id", "since"], ["seq"]).withColumn(
        "newest", F.max("seq").over(id_window)
    )
    validity_intervals = daily_versions.filter("seq = newest").withColumn(
        "until", lead("since", 1, len(days)).over(id_window)
    )
    return validity_intervals.withColumn(
        "dt",
        explode(F.slice(snapshot_dates, col("since") + 1, col("until") - col("since"))),
    )


def publish_snapshots(
    tables: NamedTables, shop: ShopReader, days: Collection[date]
) -> None:
    """Add or overwrite each dimension's partitions for ``days``, enriching SKUs with names from the same day."""
    snapshot_dates = sorted({day.isoformat() for day in days})

    def publish_dimension(name: str) -> None:
        tables.replace_days(
            SNAPSHOT_TABLES[name],
            get_latest_versions_by_day(shop.records(name), snapshot_dates),
            snapshot_dates,
        )

    base_skus, *_ = run_concurrently(
        shop.spark,
        lambda: materialize(
            get_latest_versions_by_day(shop.records("sku_info"), snapshot_dates)
        ),
        *(
            partial(publish_dimension, name)
            for name in SNAPSHOT_TABLES
            if name != "sku_info"
        ),
    )
    skus = base_skus
    for name_column, (dimension, join_key) in _SKU_NAME_LOOKUPS.items():
        snapshots = tables.read(SNAPSHOT_TABLES[dimension]).filter(
            col("dt").isin(snapshot_dates)
        )
        name_lookup = snapshots.selectExpr(
            "dt",
            f"id AS {join_key}",
            f"{_DIMENSION_SPECS[dimension][1]} AS {name_column}",
        )
        skus = lookup(
            skus, name_lookup, ["dt", join_key], spread="id", keys_from=base_skus
        )
    tables.replace_days(SNAPSHOT_TABLES["sku_info"], skus, snapshot_dates)


def dimension_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of all six dimensions for each day on which any of them received a message."""
    shop = ShopReader(spark, data_dir)
    tables = NamedTables.scratch(spark)
    arrival_dates = reduce(
        DataFrame.union,
        (shop.messages(feed).select(to_date("recv_time")) for feed in _FEEDS),
    )
    publish_snapshots(
        tables, shop, [day for (day,) in arrival_dates.distinct().collect()]
    )

    def read_snapshots(name: str) -> DataFrame:
        name_columns = (
            column if name == "sku_info" else f"string(NULL) AS {column}"
            for column in _SKU_NAME_LOOKUPS
        )
        common_columns = (
            "dt",
            f"'{name}' AS dim_table",
            "id",
            "seq",
            f"{_DIMENSION_SPECS[name][1]} AS label",
        )
        return tables.read(SNAPSHOT_TABLES[name]).selectExpr(
            *common_columns, *name_columns
        )

    return reduce(DataFrame.union, map(read_snapshots, SNAPSHOT_TABLES))
