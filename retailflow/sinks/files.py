"""File exports for consumers outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text(lines: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write a single text column to a directory that must not already exist.

    Uses ``repartition`` to produce ``num_files`` files, because ``coalesce``
    would also reduce upstream parallelism to that many tasks.
    """
    (lines.repartition(num_files) if num_files else lines).write.mode(
        "errorifexists"
    ).text(path)


def rejects_path(output_path: str) -> str:
    """Return the quarantine path for input rejected by a batch job that writes to ``output_path``."""
    return f"{output_path.rstrip('/')}.rejected"
