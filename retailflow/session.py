"""Spark session setup, shared scratch storage, and helpers for caching and materializing intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The order jobs generate more classes per batch than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # The jobs add no JARs of their own, so all streams can use one class loader and share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "retailflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and partition counts are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Where that is unset, a session without separate executors takes a temporary
    folder. On a cluster it is an error, because no default is known to be shared.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    shared_dir = shared_dir or tempfile.mkdtemp(prefix="retailflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    The copy survives executor loss, supports column pruning, and gives the
    optimizer accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, when: bool = True) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context for reuse across outputs, unless ``when`` is false."""
    if not when:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def measured(*tables: DataFrame, when: bool = True) -> Iterator[None]:
    """Eagerly cache ``tables`` within the context, unless ``when`` is false.

    Spark estimates a small filtered subset to be as large as its source table.
    Caching gives the optimizer the actual size for choosing a join strategy.
    """
    with ExitStack() as stack:
        if when:
            run_concurrently(
                tables[0].sparkSession,
                *(stack.enter_context(cached(df)).count for df in tables),
            )
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
        return [future.result() for future in futures]
