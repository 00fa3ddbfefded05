"""Helpers for running NumPy code on Arrow batches in Spark tasks and checkpointing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retailflow.operators.lookups import lookup
from retailflow.session import new_scratch_path

Batches = Iterable[pa.RecordBatch]
BatchFunction = Callable[[pa.RecordBatch], Mapping[str, Any]]

# Small enough that the arrays built from one slice of text fit in the CPU cache.
_SLICE_BYTES = 1 << 19
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_batches(
    df: DataFrame,
    func: BatchFunction,
    schema: str,
    rebatch: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Apply ``func`` to each batch that ``rebatch`` yields for a partition.

    ``func`` must return the columns of ``schema``, keyed by name.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            yield pa.RecordBatch.from_pydict(func(batch), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def text_slices(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield slices with about 512 KiB of ``text``. Rows are never split, so a long text can exceed that size."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from split_runs(batch, np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES)


def map_texts(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Run :func:`map_batches` on the batches produced by :func:`text_slices`."""
    return map_batches(df, func, schema, text_slices)


def map_groups(
    df: DataFrame,
    key: str,
    func: BatchFunction,
    schema: str,
    *,
    order: str,
    singly: bool = True,
) -> DataFrame:
    """Group by the integer ``key`` and apply ``func`` to each group, sorted by ``order``.

    The caller must bound the group size. If ``singly`` is false, each call can receive
    multiple complete groups, which is much cheaper when most groups are small.
    """

    def iter_complete_groups(batches: Batches) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = run_bounds(batch[key].to_numpy())[-2]
            pending = [batch.slice(last_group_start)]
            if last_group_start:
                complete = batch.slice(0, last_group_start)
                yield from (
                    split_runs(complete, complete[key].to_numpy())
                    if singly
                    else [complete]
                )
        yield from pending

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, order),
        func,
        schema,
        iter_complete_groups,
    )


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def split_runs(batch: pa.RecordBatch, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split the batch into one slice per run of equal ``values``."""
    return (
        batch.slice(start, stop - start) for start, stop in pairwise(run_bounds(values))
    )


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's parent list index and its position in that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(lengths) - lengths)[parent_indices],
    )


def flatten(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list column into parent row indices and values."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy()


def unflatten(
    parent_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Build a column of ``n_rows`` lists, inverting :func:`flatten`. ``parent_indices`` must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def local_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame that has size statistics and can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def checkpoint_to_storage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, letting Spark clean up the upstream shuffle files."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``, preserving all columns and any rows with a null id."""
    remaining_docs = lookup(
        docs,
        checkpoint_to_storage(rejected.select("doc_id")),
        "doc_id",
        spread=None,
        how="left_anti",
    )
    return remaining_docs.select(docs["*"])
