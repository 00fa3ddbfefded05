"""Runtime context that connects a streaming job to its feeds, warehouse and checkpoint directory."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from retailflow.session import cached
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import Warehouse
from retailflow.sources.feeds import FeedSource, FileFeedSource

DEFAULT_TRIGGER_INTERVAL = "5 seconds"
_POLL_INTERVAL_SECONDS = 1
_CACHE_COMPRESSION_CONFIG_KEY = "spark.sql.inMemoryColumnarStorage.compressed"


@dataclass(frozen=True)
class JobContext:
    """Shared dependencies and settings for streaming jobs.

    :param interval: the trigger interval. If None, a job processes
        all available data and stops.
    :param recovery_dir: the checkpoint directory; by default inside the
        warehouse. A job resumes from its checkpoint, or else starts at the first message.
    """

    feeds: FeedSource
    warehouse: Warehouse
    interval: str | None = DEFAULT_TRIGGER_INTERVAL
    recovery_dir: str | None = None

    @classmethod
    def replay(
        cls, spark: SparkSession, data_dir: str, max_files: int | None = None
    ) -> JobContext:
        """Create a context that processes the feeds in ``data_dir`` once, into an empty scratch warehouse."""
        return cls(
            FileFeedSource(data_dir, max_files, must_exist=True),
            Warehouse.scratch(spark),
            interval=None,
        )

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def stream(self, name: str) -> DataFrame:
        return self.feeds.stream(self.spark, name)

    def streams(self, *names: str) -> DataFrame:
        """Union several feeds into one stream, so that their offsets are checkpointed together.

        The ``feed`` column identifies each row's source; columns specific to other feeds are null.
        """
        tagged = (self.stream(name).withColumn("feed", lit(name)) for name in names)
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged,
        )

    def writer(self, job_name: str, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with the job's trigger and checkpoint location."""
        checkpoint_dir = self.recovery_dir or f"{self.warehouse.root}/recovery"
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.trigger(**trigger).option(
            "checkpointLocation", f"{checkpoint_dir}/{job_name}"
        )

    def start(
        self,
        job_name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, Warehouse], object],
        *,
        cache: bool | None = None,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and a warehouse scoped to that batch.

        Offsets are committed only after ``process_batch`` returns. An interrupted
        batch is replayed and completes any missing writes.

        :param cache: whether to cache a batch while it is processed. By default all but the first are cached:
            the first holds the backlog and runs against empty tables, so it is large and rarely reread.
        """

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            # The session is private to this query. Its caches last only one batch, so compression is not worth the cost.
            conf = batch.sparkSession.conf
            conf.set(
                _CACHE_COMPRESSION_CONFIG_KEY,
                conf.get(_CACHE_COMPRESSION_CONFIG_KEY, "false"),
            )
            with cached(batch, when=batch_id > 0 if cache is None else cache):
                process_batch(
                    batch,
                    replace(self.warehouse, spark=batch.sparkSession).during(
                        job_name, batch_id
                    ),
                )

        return (
            self.writer(job_name, stream)
            .outputMode(mode)
            .foreachBatch(on_batch)
            .start()
        )

    def start_aggregate(
        self, job_name: str, aggregates: DataFrame, spec: TableSpec
    ) -> StreamingQuery:
        """Start a query that upserts the updated rows of a streaming aggregation into a table on each batch."""

        def process_batch(updates: DataFrame, warehouse: Warehouse) -> None:
            table = warehouse.table(spec)
            if table.is_replay:
                # Spark commits aggregation state while computing the batch, so force evaluation even on a replay.
                updates.write.format("noop").mode("append").save()
            else:
                table.upsert(updates)

        return self.start(
            job_name, aggregates, process_batch, cache=False, mode="update"
        )

    def run(self, *jobs: Callable[[JobContext], StreamingQuery]) -> Warehouse:
        """Run jobs concurrently until they terminate, and return the warehouse they wrote to.

        If one fails, the others are stopped and its error is raised.
        """
        with ExitStack() as stack:
            active_queries = deque()
            for job in jobs:
                active_queries.append(job(self))
                stack.callback(active_queries[-1].stop)
            while active_queries:
                query = active_queries.popleft()
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS):
                    active_queries.append(query)
        return self.warehouse
