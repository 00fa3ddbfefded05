"""Sort a file backlog by arrival time, for jobs whose results depend on arrival order."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from retailflow.operators.sizes import estimated_bytes
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import Warehouse
from retailflow.sources.feeds import FileFeedSource, build_rate_limit_options
from retailflow.sources.schemas import SCHEMAS
from retailflow.streaming.context import JobContext

_BYTES_PER_FILE = 128 << 20


def _sorted_feed_spec(feed: str) -> TableSpec:
    return TableSpec(f"sorted/{feed}", SCHEMAS[feed], files_in_order=True)


@dataclass(frozen=True)
class _SortedFeedSource:
    """Feed source that reads ``feed`` from its sorted copy and the rest from ``landing``, with the same rate limits."""

    landing: FileFeedSource
    warehouse: Warehouse
    feed: str

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        if name != self.feed:
            return self.landing.stream(spark, name)
        return self.warehouse.log(_sorted_feed_spec(name)).stream(
            build_rate_limit_options(self.landing.max_files, self.landing.max_bytes)
        )


def sort_by_arrival(context: JobContext, feed: str) -> StreamingQuery:
    """Append a file feed's newly landed records to its sorted copy.

    Backlog files have no guaranteed order. A single distributed sort rewrites them as
    files with ascending arrival times, which downstream jobs read under their rate limits.
    """
    landing = context.feeds
    target_file_bytes = min(landing.max_bytes or _BYTES_PER_FILE, _BYTES_PER_FILE)

    def sort_batch(backlog: DataFrame, warehouse: Warehouse) -> None:
        num_files = max(math.ceil(estimated_bytes(backlog) / target_file_bytes), 1)
        warehouse.log(_sorted_feed_spec(feed)).append(
            backlog.repartitionByRange(num_files, "recv_time", backlog.columns[0])
        )

    unthrottled_stream = replace(landing, max_files=None, max_bytes=None).stream(
        context.spark, feed
    )
    return context.start(f"sort_{feed}", unthrottled_stream, sort_batch, cache=False)


def with_sorted_feed(context: JobContext, feed: str) -> JobContext:
    """Return a context that reads ``feed`` from the sorted copy maintained by :func:`sort_by_arrival`."""
    return replace(
        context, feeds=_SortedFeedSource(context.feeds, context.warehouse, feed)
    )


def sort_backlog(context: JobContext, feed: str) -> JobContext:
    """Sort a file feed's backlog now and return a context that reads it. ``context`` must have no trigger interval."""
    context.run(partial(sort_by_arrival, feed=feed))
    return with_sorted_feed(context, feed)
