"""Size estimation for broadcast joins and hot key detection for skewed data."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, isnull

# The target split size is the average row count per task divided by this value.
_SPLITS_PER_TASK = 4
_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate Spark uses to choose a join strategy, derived from the input file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(*tables: DataFrame) -> bool:
    """Return whether the tables' combined estimated size is within the broadcast threshold."""
    return sum(map(estimated_bytes, tables)) <= broadcast_limit(tables[0].sparkSession)


def num_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_shuffle_splits(spark: SparkSession) -> int:
    """Return the number of equal-sized logical splits in a shuffle."""
    return _SPLITS_PER_TASK * num_shuffle_partitions(spark)


def has_null_key(key: Sequence[str]) -> Column:
    return reduce(or_, map(isnull, key))


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Return the keys, including null, whose rows exceed one split, with their split count in ``_pieces``.

    There are fewer hot keys than splits regardless of input size, so they are
    collected once and marked for broadcast. Return None if there are no hot keys.
    """
    spark = rows.sparkSession
    counts = rows.groupBy(*key).agg(count("*").alias("_rows"))
    row_fraction = col("_rows") / counts.agg(F.sum("_rows")).scalar()
    hot_keys = counts.select(
        *key, ceil(row_fraction * num_shuffle_splits(spark)).alias("_pieces")
    ).filter("_pieces > 1")
    arrow_table = hot_keys.toArrow()
    return (
        broadcast(spark.createDataFrame(arrow_table, hot_keys.schema))
        if arrow_table.num_rows
        else None
    )
