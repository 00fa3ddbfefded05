"""Erase the customer data of closed accounts from copies of the stored feeds."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from retailflow import folders
from retailflow.functions.numeric import as_integer
from retailflow.functions.strict_json import with_json
from retailflow.operators.lookups import lookup
from retailflow.operators.versions import latest
from retailflow.session import run_concurrently, new_scratch_path
from retailflow.sources.change_feed import (
    OUTLET_DATABASE,
    ROW_CHANGE_TYPES,
    row_envelopes,
)
from retailflow.sources.tables import read_table, table_path

CLOSED_ACCOUNTS = "closed_accounts"
ERASURE_COUNTS = "erasure_counts"


def _make_owner_extractor(column: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.withColumns({"owner": col(column), "readable": lit(True)})


def _with_app_log_owner(messages: DataFrame) -> DataFrame:
    parsed = with_json(messages, "message", ["common.uid"])
    return parsed.withColumns(
        {"owner": as_integer("doc.common.uid"), "readable": isnotnull("doc")}
    ).drop("doc")


class _ErasurePolicy(NamedTuple):
    """Erasure rules for one feed.

    ``with_owner`` derives each row's ``owner``. ``blanked`` is the column to set to null
    for closed accounts; if it is None, their rows are dropped instead.
    """

    with_owner: Callable[[DataFrame], DataFrame]
    blanked: str | None = None


_POLICIES = {
    "user_info": _ErasurePolicy(_make_owner_extractor("id")),
    "order_info": _ErasurePolicy(_make_owner_extractor("user_id"), blanked="user_id"),
    "app_log": _ErasurePolicy(_with_app_log_owner),
}


def closed_accounts(messages: DataFrame, database: str = OUTLET_DATABASE) -> DataFrame:
    """Return the ``user_id`` of each account whose latest CDC event, ordered by ``ts`` then ``seq``, is a delete."""
    changes = (
        row_envelopes(messages, "id")
        .filter(
            (col("source_database") == database) & (col("source_table") == "user_info")
        )
        .filter(col("change_type").isin(*ROW_CHANGE_TYPES))
        .select(as_integer("data.id").alias("user_id"), "ts", "seq", "change_type")
    )
    return (
        latest(changes.dropna(), ["user_id"], ["ts", "seq"])
        .filter("change_type = 'delete'")
        .select("user_id")
    )


def _flag_closed_accounts(
    df: DataFrame, policy: _ErasurePolicy, closed: DataFrame
) -> DataFrame:
    closed_flags = closed.selectExpr("user_id AS owner", "true AS is_closed")
    return lookup(policy.with_owner(df), closed_flags, "owner", spread="seq").fillna(
        {"is_closed": False}
    )


def _write_erased_feed(
    spark: SparkSession, data_dir: str, output_dir: str, closed: DataFrame, feed: str
) -> tuple:
    """Write and validate a sanitized copy of a feed, and return (feed, rows read, rows removed, rows changed)."""
    policy = _POLICIES[feed]
    source_df = read_table(spark, data_dir, feed)
    flagged_df = _flag_closed_accounts(source_df, policy, closed)
    if policy.blanked:
        sanitized_df = flagged_df.withColumn(
            policy.blanked, when(~col("is_closed"), col(policy.blanked))
        )
    else:
        sanitized_df = flagged_df.filter("readable AND NOT is_closed")
    sanitized_df.select(*source_df.columns).write.parquet(table_path(output_dir, feed))

    count_exprs = ("count(*)", f"count({policy.blanked or 'NULL'})")
    output_df = _flag_closed_accounts(
        read_table(spark, output_dir, feed), policy, closed
    )
    output_count, output_non_nulls, violation_count = output_df.selectExpr(
        *count_exprs, "count_if(is_closed OR NOT readable)"
    ).first()
    if violation_count:
        raise RuntimeError(
            f"{violation_count} rows of the copy of {feed} may still name a closed account"
        )
    source_count, source_non_nulls = source_df.selectExpr(*count_exprs).first()
    return (
        feed,
        source_count,
        source_count - output_count,
        source_non_nulls - output_non_nulls,
    )


def erase_closed_accounts(
    spark: SparkSession, data_dir: str, output_dir: str, database: str = OUTLET_DATABASE
) -> None:
    """Write the user, order and app feeds to the new directory ``output_dir`` with closed accounts erased.

    User records and app messages of closed accounts are dropped, as are unparseable app messages, whose owner
    is unknown. Their orders are kept with a null ``user_id`` to preserve totals. The only other outputs
    are the closed account IDs and the row counts. The directory is published once all copies pass validation.
    """
    if folders.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    with folders.staging_folder(
        spark, folders.qualify_path(spark, output_dir).rpartition("/")[0]
    ) as staging_dir:
        closed_accounts_path = table_path(staging_dir, CLOSED_ACCOUNTS)
        closed_accounts(
            read_table(spark, data_dir, "maxwell_log"), database
        ).write.parquet(closed_accounts_path)
        write_feed = partial(
            _write_erased_feed,
            spark,
            data_dir,
            staging_dir,
            spark.read.parquet(closed_accounts_path),
        )
        counts = run_concurrently(
            spark, *(partial(write_feed, feed) for feed in _POLICIES)
        )
        schema = "source_table string, rows_read bigint, rows_removed bigint, rows_changed bigint"
        spark.createDataFrame(counts, schema).coalesce(1).write.parquet(
            table_path(staging_dir, ERASURE_COUNTS)
        )
        folders.publish(spark, staging_dir, output_dir)


def closed_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts and return the ``user_id`` of each remaining row in the user, order and app feeds."""
    output_dir = new_scratch_path(spark, "erased")
    erase_closed_accounts(spark, data_dir, output_dir)

    def read_row_owners(feed: str) -> DataFrame:
        feed_df = _POLICIES[feed].with_owner(read_table(spark, output_dir, feed))
        return feed_df.selectExpr(
            f"'{feed}' AS source_table", "seq", "owner AS user_id"
        )

    return reduce(DataFrame.union, map(read_row_owners, _POLICIES))
