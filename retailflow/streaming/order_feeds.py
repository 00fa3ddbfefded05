"""Shared helpers for jobs that read both the order and order-line feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from retailflow.functions.numeric import total
from retailflow.operators.lookups import lookup
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import Warehouse


def split_orders_and_lines(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a combined batch into order messages and order-line messages."""
    return batch.filter("feed = 'order_info'"), batch.filter("feed = 'order_detail'")


def row_counts_spec(job: str) -> TableSpec:
    """Return the table spec for a job's per-batch row counts before and after deduplication."""
    return TableSpec(
        f"metrics/{job}", "batch bigint, rows_before bigint, rows_after bigint"
    )


def report_counts(store: Warehouse, before: DataFrame, after: DataFrame) -> None:
    _report_row_counts(
        store,
        before.selectExpr("1 AS before", "0 AS after").union(
            after.selectExpr("0", "1")
        ),
    )


def find_duplicate_ids(batch: DataFrame) -> DataFrame:
    """Return each (``feed``, ``id``) pair that occurs more than once in a batch, with its count in ``messages``."""
    return (
        batch.groupBy("feed", "id")
        .agg(count("*").alias("messages"))
        .filter("messages > 1")
    )


def report_joined_rows(
    store: Warehouse, duplicates: DataFrame, wide_rows: DataFrame
) -> None:
    """Report a batch's joined row count before and after deduplication.

    The count before deduplication is derived from ``duplicates`` (see :func:`find_duplicate_ids`): one row per
    pair of line message and order message. A side that is absent from the batch counts once, for its stored row.
    """
    joined = wide_rows.select("order_id", "order_detail_id")
    for feed_duplicates, key in zip(split_orders_and_lines(duplicates), joined.columns):
        counts = feed_duplicates.selectExpr(
            f"id AS {key}", f"messages AS {key}_messages"
        )
        joined = lookup(
            joined, counts, key, spread="order_detail_id" if key == "order_id" else None
        )
    pair_count_expr = (
        "coalesce(order_id_messages, 1) * coalesce(order_detail_id_messages, 1)"
    )
    _report_row_counts(
        store, joined.selectExpr(f"{pair_count_expr} AS before", "1 AS after")
    )


def _report_row_counts(store: Warehouse, counts: DataFrame) -> None:
    sums = (total(column).alias(f"rows_{column}") for column in ("before", "after"))
    store.report(
        row_counts_spec(store.load.job),
        counts.select(lit(store.load.number).alias("batch"), *sums),
    )
