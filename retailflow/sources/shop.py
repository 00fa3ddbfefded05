"""The current state of the shop's tables, derived from their change feeds.

Each feed holds one message per row version. The *current* row for an id is the one
with the highest ``seq``; for orders, it is the one with the latest
``operate_time`` (nulls sort lowest), with ties broken by ``seq``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from retailflow.functions.times import as_time
from retailflow.operators.lookups import lookup
from retailflow.operators.sizes import fits_broadcast
from retailflow.operators.versions import latest
from retailflow.sources.schemas import (
    CATEGORY_SOURCE,
    PROVINCE_SOURCE,
    get_source_tables,
)
from retailflow.sources.tables import read_table

ORDER_VERSION_COLUMNS = ("operate_time", "seq")


def filter_base_records(base_info: DataFrame, source_table: str) -> DataFrame:
    """Return the records with a non-null id for one of the three small dimensions in ``base_info``."""
    return base_info.filter(
        (col("source_table") == source_table) & col("id").isNotNull()
    )


@dataclass(frozen=True)
class ShopReader:
    """A reader for the current rows of the feeds in ``data_dir``.

    Each entity method returns the id, aliased to its foreign key name, and the
    requested ``columns``, so that no other columns are read or shuffled.
    """

    spark: SparkSession
    data_dir: str

    def messages(self, feed: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, feed)

    def records(self, table: str) -> DataFrame:
        """Read a table's change records from its own feed or from the shared ``base_info`` feed."""
        if table in get_source_tables("base_info"):
            return filter_base_records(self.messages("base_info"), table)
        return self.messages(table)

    def orders(self, *columns: str) -> DataFrame:
        messages = self.messages("order_info").select(
            *dict.fromkeys(["id", *columns, *ORDER_VERSION_COLUMNS])
        )
        return latest(messages, ["id"], ORDER_VERSION_COLUMNS).select(
            col("id").alias("order_id"), *columns
        )

    def dated_orders(self, *columns: str) -> DataFrame:
        """Return orders with a valid ``create_time``, parsed into the timestamp ``created`` and the date ``day``."""
        orders = self.orders("create_time", *columns).withColumn(
            "created", as_time("create_time")
        )
        return orders.filter("created IS NOT NULL").selectExpr(
            "order_id", "created", "date(created) AS day", *columns
        )

    def lines(self, *columns: str) -> DataFrame:
        return self._current("order_detail", "order_detail_id", columns)

    def users(self, *columns: str) -> DataFrame:
        return self._current("user_info", "user_id", columns)

    def skus(self, *columns: str) -> DataFrame:
        return self._current("sku_info", "sku_id", columns)

    def spus(self, *columns: str) -> DataFrame:
        return self._current("spu_info", "spu_id", columns)

    def provinces(self, *columns: str) -> DataFrame:
        return self._current(PROVINCE_SOURCE, "province_id", columns)

    def categories(self, *columns: str) -> DataFrame:
        return self._current(CATEGORY_SOURCE, "category3_id", columns)

    def join_lines(
        self,
        lines: DataFrame,
        lookup_df: DataFrame,
        join_key: str,
        how: str = "left",
        fits: bool | None = None,
    ) -> DataFrame:
        """Join order lines to a table with one row per ``order_id`` or ``sku_id``.

        Hot keys are detected by reading only the join key column of the raw feed.
        """
        feed = self.messages("order_detail")
        return lookup(
            lines,
            lookup_df,
            join_key,
            spread="order_detail_id",
            how=how,
            fits=fits,
            keys_from=feed,
        )

    def with_product_name(self, lines: DataFrame) -> DataFrame:
        """Add the ``spu_id`` of each line's SKU and that product's ``spu_name``, or nulls where unmatched."""
        skus = self.skus("spu_id")
        spus = self.spus("spu_name")
        enriched_skus = lookup(skus, spus, "spu_id", spread="sku_id")
        return self.join_lines(
            lines, enriched_skus, "sku_id", fits=fits_broadcast(skus, spus)
        )

    def sales(self, *order_columns: str) -> DataFrame:
        """Join lines to orders with a valid ``create_time``, regardless of the gap between their timestamps."""
        lines = self.lines("order_id", "sku_id", "order_price", "sku_num")
        return self.join_lines(
            lines, self.dated_orders(*order_columns), "order_id", "inner"
        )

    def _current(
        self, table: str, id_alias: str, columns: tuple[str, ...]
    ) -> DataFrame:
        latest_records = latest(
            self.records(table).select("id", "seq", *columns), ["id"], ["seq"]
        )
        return latest_records.select(col("id").alias(id_alias), *columns)
