"""A test landing zone that receives messages one file at a time."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from itertools import count
from pathlib import Path

from pyspark.sql import SparkSession

from retailflow.sinks.warehouse import Warehouse
from retailflow.sources.feeds import FileFeedSource
from retailflow.streaming.context import JobContext
from tests.odd_feeds import write_feed

NOON = datetime(2023, 2, 6, 12)


class LandingZone:
    def __init__(self, spark: SparkSession, folder: Path):
        self.folder = folder / "landing"
        self.warehouse = Warehouse(spark, str(folder / "warehouse"))
        self.context = JobContext(
            FileFeedSource(str(self.folder)), self.warehouse, interval=None
        )
        self._numbers = count(1)

    def deliver(self, feed: str, *messages: dict) -> None:
        """Add one file to a feed. ``seq`` defaults to the next sequence number and ``recv_time`` to ``NOON``."""
        rows = [
            {"seq": next(self._numbers), "recv_time": NOON, **message}
            for message in messages
        ]
        path = self.folder / f"{feed}.parquet" / f"{next(self._numbers)}.parquet"
        # Spark ignores underscore-prefixed files, so a running job never reads a partially written file.
        write_feed(path.with_name("_arriving"), feed, rows)
        path.with_name("_arriving").rename(path)

    def run(self, *jobs: Callable) -> Warehouse:
        return self.context.run(*jobs)

    def forget_last_commits(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
        for commits_dir in Path(self.warehouse.root).glob("recovery/*/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            for path in [
                *commits_dir.glob(f"{last_batch_id}*"),
                *commits_dir.glob(f".{last_batch_id}.*"),
            ]:
                path.unlink()
