"""Appends and upserts on plain Parquet, atomic per micro-batch.

Each write is staged and then renamed into place (see :mod:`retailflow.sinks.loads`).
Published files are immutable, so readers need no coordination. A table supports
one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from retailflow import folders
from retailflow.operators.probes import KeyFilter
from retailflow.operators.versions import earliest, latest
from retailflow.session import cached
from retailflow.sinks.loads import LOAD_DIR_GLOB, Load, LoadDirectory, PublishedLoads

DELETED = "deleted"
_VERSION_COLUMN = "_version"
_KEY_RANGE_COLUMN = "key_range"
# A range spans 2 ** 15 consecutive values. Round-robin assignment caps the partition count, even for sparse keys.
_RANGE_BITS, _RANGE_FOLDERS = 15, 256
# Lookups read whole Parquet pages, so keyed tables use small pages.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}
# A row group is read by a single task, so files that are scanned in full use small row groups.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 << 20)}
# A published directory is always complete, so it needs no _SUCCESS marker.
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_DIRS_PER_COMPACTION = 8
_SMALL_DIR_BYTES = 1 << 20


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage layout of a table.

    :param key: the primary key columns; empty for an append-only table.
    :param order: the ordering columns ``keep`` uses to select one row per key. If
        empty, the last write wins.
    :param range_by: an integer key column. The table is also partitioned by ranges
        of it, so a lookup scans only the partitions that its batch touches.
    :param arrange: how a write distributes rows across files; by default few files per partition, sorted by key.
    :param editions: whether each write is a full snapshot, in which case empty writes are committed too.
    :param files_in_order: whether a stream must read the files of a write in partition order.

    If a keyed table has a boolean ``deleted`` column, rows where it is true are tombstones and are hidden from reads.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    keep: Callable[..., DataFrame] = latest
    partition_by: tuple[str, ...] = ()
    range_by: str | None = None
    arrange: Callable[[DataFrame], DataFrame] | None = None
    editions: bool = False
    files_in_order: bool = False


class ChangeSet(NamedTuple):
    """The rows for the affected keys before and after a write."""

    old: DataFrame
    new: DataFrame


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def _get_range_partitions(ranges: Sequence[tuple[int, int]]) -> list[int]:
    """Return the partitions that cover the given key ranges."""
    id_spans = (
        range(low >> _RANGE_BITS, (high >> _RANGE_BITS) + 1)[:_RANGE_FOLDERS]
        for low, high in ranges
    )
    return sorted({range_id % _RANGE_FOLDERS for span in id_spans for range_id in span})


class _Table:
    """A snapshot of a table before ``load``, or a read-only view of its current state if no load is given."""

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, load: Load | None = None
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.load = load
        self._schema = StructType.fromDDL(f"{spec.columns}, {_VERSION_COLUMN} bigint")
        self.columns = [
            name
            for name in self._schema.names
            if name not in (DELETED, _VERSION_COLUMN)
        ]
        self._partitions = (
            [*spec.partition_by, _KEY_RANGE_COLUMN]
            if spec.range_by
            else list(spec.partition_by)
        )
        self._published = PublishedLoads(spark, path)
        self._written: list[LoadDirectory] = []

    @property
    def is_new(self) -> bool:
        """Whether nothing was written before this load."""
        return self._version == 0

    @property
    def is_replay(self) -> bool:
        """Whether an earlier attempt of this load already committed to the table."""
        return self._own is not None

    def written(self) -> DataFrame:
        """Read back the rows that this load just wrote."""
        return self._live(
            self._scan(self._written).filter(f"{_VERSION_COLUMN} = {self._version}")
        )

    @cached_property
    def _own(self) -> LoadDirectory | None:
        job, batch_id = self.load or (None, None)
        latest_dir = None if batch_id is None else self._published.last_of(job)
        if latest_dir and latest_dir.load.number > batch_id:
            raise RuntimeError(
                f"{self.path} is ahead of {self.load}; it belongs to another recovery folder"
            )
        return latest_dir if latest_dir and latest_dir.load.number == batch_id else None

    @property
    def _version(self) -> int:
        """The table version that this load writes."""
        return self._own.last if self._own else self._published.writes

    @cached_property
    def _visible(self) -> list[LoadDirectory]:
        return self._published.covering(self._version)

    def _open(self, load_dirs: Sequence[LoadDirectory]) -> DataFrame:
        if not load_dirs:
            return create_empty_df(self.spark, self._schema)
        schema = (
            StructType(list(self._schema)).add(_KEY_RANGE_COLUMN, "integer")
            if self.spec.range_by
            else self._schema
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{load_dir.name}" for load_dir in load_dirs)
        )

    def _scan(self, load_dirs: Sequence[LoadDirectory]) -> DataFrame:
        return self._open(load_dirs).selectExpr(*self._schema.names)

    def _live(self, rows: DataFrame) -> DataFrame:
        if DELETED in self._schema.names:
            rows = rows.filter(f"{DELETED} IS NOT TRUE")
        return rows.selectExpr(*self.columns)

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_VERSION_COLUMN, lit(self._version)).to(self._schema)

    def _commit(self, rows: DataFrame, first: int) -> Self:
        """Commit ``rows``, covering the versions from ``first`` onward. Skip replays and empty non-snapshot writes."""
        if self.load is None:
            raise RuntimeError(f"{self.path} was opened for reading only")
        if self._own:
            self._written = [self._own]
            return self
        with folders.staging_folder(self.spark, self.path) as staging_dir:
            layout = _SMALL_PAGE_OPTIONS if self.spec.key else SMALL_ROW_GROUP_OPTIONS
            self._arranged(rows).write.options(
                **_NO_SUCCESS_FILE_OPTIONS, **layout
            ).partitionBy(*self._partitions).parquet(staging_dir)
            if self.spec.editions or folders.has_rows(self.spark, staging_dir):
                self._publish(staging_dir, first)
        return self

    def _publish(self, staging_dir: str, first: int) -> None:
        if self.spec.files_in_order:
            folders.set_mtimes_in_name_order(self.spark, staging_dir)
        if PublishedLoads(self.spark, self.path).writes != self._version:
            raise RuntimeError(
                f"another job has written {self.path} during {self.load}"
            )
        load = (
            self.load._replace(number=self._version)
            if self.load.number is None
            else self.load
        )
        load_dir = LoadDirectory(first, self._version, load)
        folders.publish(self.spark, staging_dir, f"{self.path}/{load_dir.name}")
        self._written = [load_dir]

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Distribute rows into few files per partition, sorted so that key range filters can skip most of each file.

        Unlike a plain repartition, rebalancing splits a partition that is too large for one task.
        """
        spec = self.spec
        if spec.arrange:
            return spec.arrange(rows)
        if spec.range_by:
            rows = rows.withColumn(
                _KEY_RANGE_COLUMN,
                expr(f"pmod({spec.range_by} >> {_RANGE_BITS}, {_RANGE_FOLDERS})"),
            )
        sort_columns = dict.fromkeys([*self._partitions, *spec.key])
        rows = rows.hint("rebalance", *self._partitions) if self._partitions else rows
        return rows.sortWithinPartitions(*sort_columns) if sort_columns else rows


class AppendTable(_Table):
    """An append-only table."""

    def read(self) -> DataFrame:
        return self._scan(self._visible).drop(_VERSION_COLUMN)

    def read_last(self) -> DataFrame:
        """Read only the most recent write, for tables where each write is a full snapshot."""
        return self._scan(self._visible[-1:]).drop(_VERSION_COLUMN)

    def stream(
        self, options: dict[str, str], partitions: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Stream existing rows and newly published writes, without the partition column."""
        pattern = "".join(
            f"/{name}={{{','.join(partitions)}}}" for name in self.spec.partition_by
        )
        reader = self.spark.readStream.schema(self.spec.columns).options(**options)
        return reader.parquet(f"{self.path}/{LOAD_DIR_GLOB}{pattern}").drop(
            *self.spec.partition_by
        )

    def append(self, rows: DataFrame) -> Self:
        return self._commit(self._stamped(rows), first=self._version)


class KeyedTable(_Table):
    """A merge-on-read table with one row per key. Writes store only changed rows, and reads deduplicate by key.

    ``where`` predicates are pushed into the scan and applied before deduplication,
    so a predicate that matches one version of a key must match all its later versions.
    """

    def read(self, where: Column | None = None) -> DataFrame:
        return self._current(self._stored(where))

    def fetch(self, lookup_keys: DataFrame, where: Column | None = None) -> DataFrame:
        """Return the rows that match a row of ``lookup_keys`` on all of its columns.

        The lookup value ranges are pushed into the scan, so a batch reads only
        the partitions, files and pages that may contain its rows.
        """
        if self.is_new:
            return self.read()
        unbound_columns = [
            name for name in self.spec.key if name not in lookup_keys.columns
        ]
        key_filter = KeyFilter(lookup_keys)
        salt_column = unbound_columns[-1] if unbound_columns else None
        candidates = key_filter.matching(
            self._stored(where, key_filter), spread=salt_column
        )
        if (
            key_filter.is_empty
            or set(lookup_keys.columns) <= set(self.spec.key)
            or len(self._visible) == 1
        ):
            return self._current(candidates)
        # A later version of a row may have different values, so look up the candidates again by primary key.
        return key_filter.matching(
            self.fetch(candidates.select(*self.spec.key), where), spread=salt_column
        )

    def search(self, condition: Column) -> DataFrame:
        """Return the rows matching an arbitrary predicate, merging only the keys that have a matching version."""
        return self.fetch(self._stored(condition).select(*self.spec.key)).filter(
            condition
        )

    def with_stored(self, updates: DataFrame, lookup_keys: DataFrame) -> DataFrame:
        """Union ``updates`` with the stored rows that match ``lookup_keys`` and are not superseded by an update."""
        if self.is_new:
            return updates
        unchanged = self.fetch(lookup_keys).join(
            updates, list(self.spec.key), "left_anti"
        )
        return updates.unionByName(unchanged, allowMissingColumns=True)

    def upsert(self, rows: DataFrame) -> Self:
        """Insert or replace ``rows``. Keys must be unique unless the table has ordering columns."""
        versioned = self._stamped(rows)
        dirs_to_compact = self._due_for_merge()
        if dirs_to_compact:
            versioned = versioned.unionByName(self._scan(dirs_to_compact))
        if dirs_to_compact or self.spec.order:
            versioned = self._winners(versioned)
        return self._commit(
            versioned,
            first=dirs_to_compact[0].first if dirs_to_compact else self._version,
        )

    def insert_missing(self, rows: DataFrame) -> Self:
        """Insert the rows whose key is not yet in the table. Keys in ``rows`` must be unique."""
        if self.is_new:
            return self.upsert(rows)
        with cached(rows):
            return self.upsert(
                rows.join(
                    self.fetch(rows.select(*self.spec.key)),
                    list(self.spec.key),
                    "left_anti",
                )
            )

    def advance(self, rows: DataFrame) -> ChangeSet:
        """Upsert into a table with ordering columns and return the affected rows before and after the write."""
        existing = self.fetch(rows.select(*self.spec.key))
        return ChangeSet(
            existing, self.upsert(rows.select(*self.columns).union(existing)).written()
        )

    def accumulate(
        self, rows: DataFrame, **aggregates: Callable[[str], Column]
    ) -> Self:
        """Merge ``rows`` into the stored rows by key, using one aggregate function per column."""

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.spec.key).agg(
                *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
            )

        if self.is_new:
            return self.upsert(aggregate_by_key(rows))
        with cached(aggregate_by_key(rows)) as aggregated:
            return self.upsert(
                aggregate_by_key(
                    aggregated.unionByName(
                        self.fetch(aggregated.select(*self.spec.key))
                    )
                )
            )

    def replace(self, existing: DataFrame, rows: DataFrame) -> Self:
        """Upsert ``rows`` and delete the keys of ``existing`` that are missing from them."""
        rows = rows.withColumn(DELETED, lit(False))
        if self.is_new:
            return self.upsert(rows)
        tombstones = existing.withColumn(DELETED, lit(True))
        return self.upsert(
            earliest(
                rows.unionByName(tombstones, allowMissingColumns=True),
                self.spec.key,
                [DELETED],
            )
        )

    def _due_for_merge(self) -> list[LoadDirectory]:
        """Return the newest directories to compact into this write, once there are enough of a similar size.

        Size-tiered compaction limits the number of directories to scan. A much larger directory,
        such as an initial load, is not rewritten until later changes reach a comparable size.
        """
        if len(self._visible) < _DIRS_PER_COMPACTION:
            return []
        candidates, total_bytes = [], 0
        for load_dir in reversed(self._visible):
            size = folders.content(self.spark, f"{self.path}/{load_dir.name}").size
            if candidates and size > max(2 * total_bytes, _SMALL_DIR_BYTES):
                break
            candidates.insert(0, load_dir)
            total_bytes += size
        return candidates if len(candidates) >= _DIRS_PER_COMPACTION else []

    @cached_property
    def _files(self) -> DataFrame:
        """All stored rows. The file listing is computed once and reused across lookups."""
        return self._open(self._visible)

    def _stored(
        self, where: Column | None, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        rows = self._files if where is None else self._files.filter(where)
        if key_filter and self.spec.range_by in key_filter.columns:
            rows = rows.filter(
                col(_KEY_RANGE_COLUMN).isin(
                    _get_range_partitions(key_filter.ranges(self.spec.range_by))
                )
            )
        return rows.selectExpr(*self._schema.names)

    def _current(self, stored: DataFrame) -> DataFrame:
        # Keys are unique within a directory, so a single directory needs no deduplication.
        return self._live(self._winners(stored) if len(self._visible) > 1 else stored)

    def _winners(self, rows: DataFrame) -> DataFrame:
        if not self.spec.order:
            return latest(rows, self.spec.key, [_VERSION_COLUMN])
        # Ties must go to the later write, or it could not read back its own rows.
        tiebreaker = (
            col(_VERSION_COLUMN) if self.spec.keep is latest else -col(_VERSION_COLUMN)
        )
        return self.spec.keep(
            rows.withColumn("_tie", tiebreaker),
            self.spec.key,
            [*self.spec.order, "_tie"],
        ).drop("_tie")
