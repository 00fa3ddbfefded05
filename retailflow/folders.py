"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Content(NamedTuple):
    files: int
    size: int


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def make_dirs(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_path(spark, location)
    file_system.mkdirs(path)


def content(spark: SparkSession, location: str) -> Content:
    """Return the recursive file count and total size in bytes of an existing path."""
    file_system, path = _resolve_path(spark, location)
    summary = file_system.getContentSummary(path)
    return Content(summary.getFileCount(), summary.getLength())


def entry_names(spark: SparkSession, location: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _resolve_path(spark, location)
    if not file_system.exists(path):
        return []
    # Fetch the whole listing as one string, because a JVM round trip per entry is slow.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return re.findall(r"/([^/,]+)(?:,|\}$)", listing)


def has_rows(spark: SparkSession, written: str) -> bool:
    """Check whether Parquet output has any rows. An empty write leaves no partitions and at most one file."""
    names = [
        name for name in entry_names(spark, written) if not name.startswith(("_", "."))
    ]
    if len(names) != 1 or not names[0].startswith("part-"):
        return bool(names)
    open_file = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open
    with closing(
        open_file(
            spark._jsc.hadoopConfiguration(),
            _resolve_path(spark, f"{written}/{names[0]}")[1],
        )
    ) as reader:
        return reader.getRecordCount() > 0


def set_mtimes_in_name_order(spark: SparkSession, staged: str) -> None:
    """Assign increasing modification times in file name order, so a file stream reads them in that order."""
    now_ms = time.time_ns() // 1_000_000
    for index, name in enumerate(
        sorted(entry_names(spark, staged), key=lambda name: (len(name), name))
    ):
        file_system, path = _resolve_path(spark, f"{staged}/{name}")
        file_system.setTimes(path, now_ms + index, -1)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent``, deleting any unpublished data on exit."""
    staged = f"{parent}/_staged/{uuid.uuid4().hex}"
    try:
        yield staged
    finally:
        file_system, path = _resolve_path(spark, staged)
        file_system.delete(path, True)


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Publish a completed staging directory with a single rename to its final path."""
    file_system, source = _resolve_path(spark, staged)
    _, target = _resolve_path(spark, final)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(
            f"could not publish {staged} as {final}; is another job writing this table?"
        )
