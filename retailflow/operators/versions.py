"""Deduplicate versioned records to one row per key.

Each task reduces its input to one row per key before the shuffle, so keys with
many versions do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, max_by, min_by, row_number
from pyspark.sql.types import NumericType


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a ``rank`` column.

    For limits of up to 1,000, Spark applies the rank filter both before and after the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= n)


def latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order``.

    Tied rows must be identical. A single order column must not be null; with
    multiple order columns, nulls sort lowest.
    """
    return _deduplicate_by_key(rows, key, order, max_by, desc)


def earliest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the earliest row per key by ``order``; see :func:`latest`."""
    return _deduplicate_by_key(rows, key, order, min_by, asc)


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregate: Callable,
    sort_direction: Callable,
) -> DataFrame:
    value_fields = [field for field in rows.schema if field.name not in key]
    if len(order) == 1 and all(
        isinstance(field.dataType, NumericType) for field in value_fields
    ):
        # Only numeric values can use hash aggregation, which avoids a sort.
        deduplicated = rows.groupBy(*key).agg(
            *(
                aggregate(field.name, order[0]).alias(field.name)
                for field in value_fields
            )
        )
    else:
        deduplicated = top_n_per_key(
            rows, key, [sort_direction(name) for name in order], 1
        )
    return deduplicated.select(*rows.columns)
