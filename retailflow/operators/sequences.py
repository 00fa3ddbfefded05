"""Skew-tolerant running aggregates and as-of joins that split hot keys across tasks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from retailflow.functions.columns import ColumnOrName
from retailflow.operators.sizes import (
    find_hot_keys,
    has_null_key,
    num_shuffle_partitions,
)
from retailflow.session import materialize

_COMBINE = {
    F.max: greatest,
    F.min: least,
    F.sum: lambda left, right: coalesce(left + right, left, right),
}


class RunningAggregate(NamedTuple):
    """``F.max``, ``F.min`` or ``F.sum`` of a value over the rows preceding or following the current row."""

    aggregate: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    forward: bool
    inclusive: bool

    def over(self, partition_by: Sequence[str], order: Sequence[str]) -> Column:
        # An unbounded following frame takes quadratic time, so reverse the sort order instead.
        window = Window.partitionBy(*partition_by).orderBy(
            *(order if self.forward else map(desc, order))
        )
        frame_end = Window.currentRow if self.inclusive else -1
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def before(aggregate: Callable, value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(aggregate, value, forward=True, inclusive=False)


def cumulative_aggregate(aggregate: Callable, value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(aggregate, value, forward=True, inclusive=True)


def after(aggregate: Callable, value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(aggregate, value, forward=False, inclusive=False)


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, equivalent to using a window partitioned by ``key``.

    Regular keys use a plain window. Hot keys are range-partitioned into slices, each of
    which is aggregated separately and combined with the other slices' partial aggregates.
    ``rows`` should be cheap to read, because it is read several times.
    """

    def apply_windows(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        return df.withColumns(
            {name: spec.over(partition_by, order) for name, spec in aggregates.items()}
        )

    hot_keys = find_hot_keys(rows, key)
    if hot_keys is None:
        return apply_windows(rows, key)
    # Struct equality treats null fields as equal, so joining on a struct is null-safe.
    key_struct = struct(*key).alias("_key")
    keyed = rows.select("*", key_struct)
    hot_keys = hot_keys.select(key_struct)
    regular_rows = apply_windows(
        keyed.join(hot_keys, "_key", "left_anti").drop("_key"), key
    )

    sliced = _range_partition(
        keyed.join(hot_keys, "_key", "left_semi").drop("_key"), [*key, *order]
    )
    # Safe to broadcast: at most one row per slice, plus one per hot key.
    cross_slice_aggs = broadcast(
        _aggregate_other_slices(sliced, key, aggregates)
        .select("*", key_struct)
        .drop(*key)
    )
    repartitioned = sliced.repartitionById(
        num_shuffle_partitions(rows.sparkSession), "_slice"
    )
    local_aggs = apply_windows(repartitioned, [*key, "_slice"]).select("*", key_struct)
    combined = (
        _COMBINE[spec.aggregate](col(name), col(f"_far_{name}")).alias(name)
        for name, spec in aggregates.items()
    )
    return regular_rows.unionByName(
        local_aggs.join(cross_slice_aggs, ["_key", "_slice"]).select(
            *rows.columns, *combined
        )
    )


def _range_partition(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``_slice``. Tied rows may span slices.

    Spark resamples the range boundaries for each job, so the result is materialized before use.
    """
    partitioned = rows.repartitionByRange(*order, xxhash64(*rows.columns))
    return materialize(partitioned.withColumn("_slice", spark_partition_id()))


def _aggregate_other_slices(
    sliced: DataFrame, key: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each key and slice, aggregate the preceding or following slices, according to each aggregate's direction."""
    partial_aggs = sliced.groupBy(*key, "_slice").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    cross_slice_exprs = (
        spec._replace(value=name, inclusive=False)
        .over(key, ["_slice"])
        .alias(f"_far_{name}")
        for name, spec in aggregates.items()
    )
    return partial_aggs.select(*key, "_slice", *cross_slice_exprs)


def as_of_join(
    facts: DataFrame, versions: DataFrame, key: Sequence[str], time_column: str
) -> DataFrame:
    """Join each fact to a version with the same key and an equal or earlier ``time_column``.

    ``versions`` holds the key, time and value columns. The greatest eligible
    version is selected, comparing the value columns in order. Unmatched facts
    get nulls. The inputs are unioned and sorted rather than joined pairwise,
    so a key may be skewed on both sides.
    """
    value_columns = [
        name for name in versions.columns if name not in (*key, time_column)
    ]
    version_structs = versions.filter(~has_null_key(key)).select(
        *key,
        time_column,
        struct(*value_columns).alias("_version"),
        lit(False).alias("_is_fact"),
    )
    timeline = facts.withColumn("_is_fact", lit(True)).unionByName(
        version_structs, allowMissingColumns=True
    )
    matched = with_running_aggregates(
        timeline,
        key,
        [time_column, "_is_fact"],
        _match=cumulative_aggregate(F.max, "_version"),
    )
    return matched.filter("_is_fact").select(*facts.columns, "_match.*")
