"""Remove boilerplate lines using an incremental, LSM-style index of line hashes.

The index is a set of *runs*: Parquet folders of hashes and their document
counts, bucketed and sorted by hash. Each batch is sort-merge anti-joined against
the runs to exclude known boilerplate, and the remainder is written as a level 0
run. When a level is full, its runs are compacted into one run at the next
level. The number of runs therefore grows logarithmically, and bucketing lets
them be read without a shuffle.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, whitespace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from retailflow import folders
from retailflow.llm.tasks import checkpoint_to_storage
from retailflow.operators.sizes import num_shuffle_partitions
from retailflow.session import new_scratch_path

_RUN_NAME = re.compile(r"batches-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)")


class IndexRun(NamedTuple):
    """Metadata for a run containing the line hashes of batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    buckets: int

    @property
    def name(self) -> str:
        return f"batches-{self.first}-{self.last}-level-{self.level}-buckets-{self.buckets}"


@dataclass(frozen=True)
class LineIndex:
    """An index of document frequency per line, persisted in ``folder`` so that any process can resume it.

    A line's key is the line trimmed of ASCII whitespace, with A-Z lower-cased. A line is
    boilerplate if its key is non-empty and appears in at least ``min_documents`` documents.
    A document must not appear in more than one batch, and ``min_documents`` must not be increased later.
    """

    spark: SparkSession
    folder: str
    min_documents: int = 10
    runs_per_level: int = 4

    def runs(self) -> list[IndexRun]:
        """List the active runs, oldest first. Runs superseded by compaction are ignored and may be expired."""
        matches = map(_RUN_NAME.fullmatch, folders.entry_names(self.spark, self.folder))
        active_runs: list[IndexRun] = []
        for run in sorted(
            (IndexRun(*map(int, match.groups())) for match in matches if match),
            key=lambda r: (r.first, -r.level),
        ):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def process(self, docs: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch of documents and remove its boilerplate lines, based on all batches so far.

        Batch ids must increase; a replayed batch is not counted twice.
        See :func:`remove_frequent_lines` for the output schema.
        """
        lines = checkpoint_to_storage(line_hashes(docs))
        self.add(lines, batch_id)
        return _remove_boilerplate(docs, lines, self.boilerplate())

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Write the :func:`line_hashes` of one batch as a run, then compact any full levels."""
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            num_buckets = (
                runs[0].buckets if runs else num_shuffle_partitions(self.spark)
            )
            # Checkpoint the counts to avoid skew: Spark may otherwise join first, sending all copies of a line to one task.
            counts = checkpoint_to_storage(
                lines.groupBy("hash").agg(count_distinct("doc_id").alias("documents"))
            )
            candidate_counts = counts.join(
                self.boilerplate().hint("merge"), "hash", "left_anti"
            )
            self._write(candidate_counts, IndexRun(batch_id, batch_id, 0, num_buckets))
        self._compact()

    def boilerplate(self) -> DataFrame:
        """Return the ``hash`` of each line that appears in at least ``min_documents`` documents."""
        if not (runs := self.runs()):
            return self.spark.range(0).limit(0).toDF("hash")
        return (
            self._merged(runs)
            .filter(col("documents") >= self.min_documents)
            .select("hash")
        )

    def _compact(self) -> None:
        while True:
            runs = self.runs()
            level_runs = [run for run in runs if run.level == runs[-1].level]
            if len(level_runs) < max(self.runs_per_level, 2):
                return
            self._write(
                self._merged(level_runs),
                level_runs[0]._replace(
                    last=level_runs[-1].last, level=level_runs[0].level + 1
                ),
            )

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        """Sort-merge join the runs, newest (smallest) first, and sum their document counts."""

        def merge_counts(newer: DataFrame, older: DataFrame) -> DataFrame:
            joined = newer.toDF("hash", "more").join(
                older.hint("merge"), "hash", "full"
            )
            return joined.selectExpr(
                "hash", "coalesce(documents, 0) + coalesce(more, 0) AS documents"
            )

        return reduce(merge_counts, map(self._read, reversed(runs)))

    # Spark keeps bucketing metadata only in its catalog, so a run is briefly registered as an external table for I/O.

    def _read(self, run: IndexRun) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        bucket_spec = f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS"
        ddl = f"CREATE TABLE {table} (hash long, documents long) USING parquet {bucket_spec} LOCATION :folder"
        self.spark.sql(ddl, args={"folder": f"{self.folder}/{run.name}"})
        try:
            return self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def _write(self, counts: DataFrame, run: IndexRun) -> None:
        table = f"line_run_{uuid.uuid4().hex}"
        staging_path = f"{self.folder}/_{table}"
        writer = (
            counts.repartition(run.buckets, "hash")
            .write.bucketBy(run.buckets, "hash")
            .sortBy("hash")
        )
        writer.saveAsTable(table, format="parquet", path=staging_path)
        self.spark.sql(f"DROP TABLE {table}")
        folders.publish(self.spark, staging_path, f"{self.folder}/{run.name}")


def remove_frequent_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 3
) -> DataFrame:
    """Remove all lines whose key appears in at least ``min_documents`` documents.

    Documents are added to a new :class:`LineIndex` in ``batches`` batches; the
    batch count does not affect the result. Returns one row per input row: ``doc_id``,
    ``n_lines``, ``n_dropped``, the remaining ``text``, and the input row as the
    struct ``original``. Null or empty text counts as one empty line. Rows with a
    null id are not counted and have no lines removed.
    """
    spark = docs.sparkSession
    index = LineIndex(
        spark, new_scratch_path(spark, "lines"), min_documents, runs_per_level=2
    )
    lines = checkpoint_to_storage(line_hashes(docs))
    for batch_id in range(batches):
        index.add(
            lines.filter(pmod(xxhash64("doc_id"), lit(batches)) == batch_id), batch_id
        )
    return _remove_boilerplate(docs, lines, index.boilerplate())


def line_hashes(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id``, zero-based ``line`` number and 64-bit ``hash`` of each line with a non-empty key."""
    lines = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", posexplode(_split_lines("text")).alias("line", "content")
    )
    stripped = lines.withColumn("content", btrim("content", lit(whitespace))).filter(
        "content != ''"
    )
    # ``translate`` is slow, so use it only for non-ASCII lines, where ``lower`` could change more than A-Z.
    is_ascii = length("content") == octet_length("content")
    key = when(is_ascii, lower("content")).otherwise(
        translate("content", ascii_uppercase, ascii_lowercase)
    )
    return stripped.select("doc_id", "line", xxhash64(key).alias("hash"))


def _split_lines(text_col: str) -> Column:
    return split(coalesce(text_col, lit("")), "\n")


def _remove_boilerplate(
    docs: DataFrame, lines: DataFrame, boilerplate: DataFrame
) -> DataFrame:
    # Checkpointing makes the boilerplate a plain join input, so AQE can split partitions skewed by frequent lines.
    lines_to_drop = lines.join(checkpoint_to_storage(boilerplate), "hash", "left_semi")
    dropped_by_doc = lines_to_drop.groupBy("doc_id").agg(
        collect_set("line").alias("dropped")
    )
    # Most documents drop a line, so this side grows with the corpus. A shuffle hash join avoids sorting the texts.
    joined = docs.select("doc_id", struct("*").alias("original")).join(
        dropped_by_doc.hint("shuffle_hash"), "doc_id", "left"
    )
    with_lines = joined.withColumn("lines", _split_lines("original.text"))
    retained_indices = "array_except(sequence(0, size(lines) - 1), dropped)"
    return with_lines.selectExpr(
        "doc_id",
        "bigint(size(lines)) AS n_lines",
        "bigint(coalesce(array_size(dropped), 0)) AS n_dropped",
        f"array_join(if(dropped IS NULL, lines, transform({retained_indices}, line -> lines[line])), '\\n') AS text",
        "original",
    )
