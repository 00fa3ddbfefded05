"""Route change data capture (CDC) envelopes to one topic per table as keyed messages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    upper,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from retailflow.functions.strict_json import parse_json_fields
from retailflow.session import run_concurrently
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import (
    Warehouse,
    raw_if_rejected,
    select_rejects,
    topic_spec,
)
from retailflow.sources.change_feed import (
    ORDER_TABLES,
    OUTLET_DATABASE,
    ROW_TOPIC_PREFIX,
    STATEMENT_TOPIC_PREFIX,
    is_marker,
    row_envelopes,
    statement_envelopes,
    statement_rows,
    typed_records,
    with_retractions,
)
from retailflow.sources.feeds import DEFAULT_BYTES_PER_BATCH, build_rate_limit_options
from retailflow.sources.schemas import RECORD_FEEDS, get_source_tables
from retailflow.streaming.context import JobContext

_SOURCE_COLUMNS = (
    "seq bigint, source_database string, source_table string, change_type string"
)
ROW_TOPICS = topic_spec("row_changes", f"{_SOURCE_COLUMNS}, recv_time timestamp_ntz")
STATEMENT_TOPICS = topic_spec(
    "statement_changes", f"{_SOURCE_COLUMNS}, pos int, es bigint"
)


def with_outcome(
    envelopes: DataFrame, tables: Sequence[str] = ORDER_TABLES
) -> DataFrame:
    """Add an ``outcome`` column: 'forwarded', or the first filter that excludes the row-level envelope."""
    outcome = (
        when(~col("readable"), "not_json")
        .when(~coalesce(col("source_table").isin(*tables), lit(False)), "other_table")
        .when(is_marker(), "marker")
        .when(expr("data IS NULL OR data = '{}'"), "no_data")
        .otherwise("forwarded")
    )
    return envelopes.withColumn("outcome", outcome)


def _to_keyed_messages(changes: DataFrame, topic_prefix: str) -> DataFrame:
    """Build messages keyed by table and row id, so that all changes to a row stay in order."""
    row_id = coalesce(parse_json_fields("data", ["id"])["id"], lit("null"))
    return changes.withColumns(
        {
            "topic": concat(lit(topic_prefix), upper("source_table")),
            "msg_key": concat_ws("_", "source_table", row_id),
            "payload": col("data"),
        }
    )


def _start_split_stream(
    context: JobContext,
    job_name: str,
    envelopes: DataFrame,
    topics: TableSpec,
    build_messages: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    def process_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.publish(topics, build_messages(batch)),
            lambda: warehouse.quarantine().append(
                select_rejects(batch, "seq", "message")
            ),
        )

    return context.start(
        job_name,
        envelopes.withColumn("message", raw_if_rejected("message")),
        process_batch,
        cache=True,
    )


def split_row_changes(
    context: JobContext, tables: Sequence[str] = ORDER_TABLES
) -> StreamingQuery:
    """Forward changes from ``tables`` to ``ODS_T_<TABLE>``. Updates and deletes are forwarded like inserts."""
    envelopes = with_outcome(row_envelopes(context.stream("maxwell_log")), tables)
    validated = envelopes.withColumn("reason", expr("if(readable, NULL, outcome)"))

    def build_messages(batch: DataFrame) -> DataFrame:
        return _to_keyed_messages(
            batch.filter("outcome = 'forwarded'"), ROW_TOPIC_PREFIX
        )

    return _start_split_stream(
        context, "split_row_changes", validated, ROW_TOPICS, build_messages
    )


def maxwell_change_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order and order line changes published from the row-level (Maxwell) CDC feed."""
    warehouse = JobContext.replay(spark, data_dir).run(split_row_changes)
    return (
        warehouse.log(ROW_TOPICS)
        .read()
        .select("seq", "topic", "msg_key", "change_type", "payload")
    )


@dataclass(frozen=True)
class TopicFeedSource:
    """Feed source that reads one database's typed feeds from the topics written by :func:`split_row_changes`.

    This lets the dimension and fact jobs run downstream of the splitter without a message broker.
    Deleted orders and lines are retracted. Deleted dimension rows are retained because facts may reference them.
    """

    warehouse: Warehouse
    database: str = OUTLET_DATABASE
    max_files: int | None = None
    max_bytes: int | None = DEFAULT_BYTES_PER_BATCH

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        if name not in RECORD_FEEDS:
            raise ValueError(
                f"{name} is a raw feed; the topics carry {', '.join(RECORD_FEEDS)}"
            )
        topics = [ROW_TOPIC_PREFIX + table.upper() for table in get_source_tables(name)]
        messages = self.warehouse.log(ROW_TOPICS).stream(
            build_rate_limit_options(self.max_files, self.max_bytes), partitions=topics
        )
        changes = messages.filter(col("source_database") == self.database)
        if name in ORDER_TABLES:
            return with_retractions(typed_records(changes, name, "change_type"))
        return typed_records(changes, name)


def split_statement_changes(context: JobContext) -> StreamingQuery:
    """Publish each row of each captured statement to ``DW_<TABLE>``."""
    reason = expr(
        "CASE WHEN NOT readable THEN 'not_json' WHEN source_table IS NULL THEN 'no_table' END"
    )
    validated = statement_envelopes(context.stream("canal_log")).withColumn(
        "reason", reason
    )

    def build_messages(batch: DataFrame) -> DataFrame:
        return _to_keyed_messages(
            statement_rows(batch.filter("reason IS NULL")), STATEMENT_TOPIC_PREFIX
        )

    return _start_split_stream(
        context, "split_statement_changes", validated, STATEMENT_TOPICS, build_messages
    )


def canal_change_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed rows published from the statement-level (Canal) CDC feed."""
    warehouse = JobContext.replay(spark, data_dir).run(split_statement_changes)
    return (
        warehouse.log(STATEMENT_TOPICS)
        .read()
        .select("seq", "pos", "topic", "msg_key", "change_type", "payload")
    )
