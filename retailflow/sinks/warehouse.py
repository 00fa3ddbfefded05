"""Storage for the tables, topics and rejected records that jobs write."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    regexp_replace,
    sha2,
    struct,
    to_json,
)

from retailflow import folders
from retailflow.session import new_scratch_path
from retailflow.sinks.databases import Database
from retailflow.sinks.loads import Load
from retailflow.sinks.tables import (
    SMALL_ROW_GROUP_OPTIONS,
    AppendTable,
    KeyedTable,
    TableSpec,
)

REJECT_COLUMNS = "position bigint, reason string, raw string"

# The characters that Kafka treats as distinct in topic names are also safe in directory names.
_INVALID_TOPIC_CHARS = "[^A-Za-z0-9_-]"
_MAX_TOPIC_NAME_LENGTH = 160


def sanitize_topic_name(topic: str) -> Column:
    """Return a topic name that is safe for storage and Kafka. Altered names get a hash suffix to avoid collisions."""
    sanitized = regexp_replace(topic, _INVALID_TOPIC_CHARS, "_").substr(
        1, _MAX_TOPIC_NAME_LENGTH
    )
    return F.when(sanitized == col(topic), sanitized).otherwise(
        concat_ws("-", sanitized, sha2(topic, 256))
    )


def by_message_key(messages: DataFrame) -> DataFrame:
    """Repartition messages by key and sort them by position, matching Kafka's per-partition ordering.

    Messages without a key need no ordering and are distributed evenly.
    """
    sort_columns = [
        name
        for name in ("channel", "msg_key", "seq", "pos")
        if name in messages.columns
    ]
    return messages.repartition(
        coalesce("msg_key", col("seq").cast("string"))
    ).sortWithinPartitions(*sort_columns)


def topic_spec(name: str, columns: str, keyed: bool = True) -> TableSpec:
    """Define a message table with ``topic``, ``msg_key``, ``payload`` and extra ``columns``, including ``seq``.

    If ``keyed``, the messages of a batch that share a key are written to one file, in order.
    """
    schema_ddl = (
        f"{columns}, topic string, msg_key string, payload string, channel string"
    )
    arrange = (
        by_message_key
        if keyed
        else lambda messages: messages.sortWithinPartitions("channel", "seq")
    )
    return TableSpec(
        f"topics/{name}", schema_ddl, partition_by=("channel",), arrange=arrange
    )


def update_topic_spec(name: str, columns: str) -> TableSpec:
    """Define a topic with at most one message per key per batch, so no shuffle is needed to preserve order."""
    return replace(topic_spec(name, columns), arrange=lambda messages: messages)


def to_messages(
    df: DataFrame, topic: str, key_column: str, columns: Sequence[str]
) -> DataFrame:
    """Convert rows to messages keyed by ``key_column``, with ``columns`` as the JSON payload. Requires ``seq``."""
    return df.select(
        "seq",
        lit(topic).alias("topic"),
        col(key_column).cast("string").alias("msg_key"),
        to_json(struct(*columns)).alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema of Spark's Kafka sink. Extra columns become headers."""
    header_columns = [
        name
        for name in messages.columns
        if name not in ("topic", "msg_key", "payload", "channel")
    ]
    headers = ", ".join(
        f"struct('{name}' AS key, binary(string({name})) AS value)"
        for name in header_columns
    )
    return messages.selectExpr(
        "channel AS topic",
        "msg_key AS key",
        "payload AS value",
        f"array({headers}) AS headers",
    )


def raw_if_rejected(raw_column: str) -> Column:
    """Keep the raw text only for rows with a rejection ``reason``. Valid rows do not need it downstream."""
    return F.when(isnotnull("reason"), col(raw_column)).alias(raw_column)


def select_rejects(
    df: DataFrame, position: str, raw: str, *extra_columns: str
) -> DataFrame:
    """Select the rows with a rejection ``reason``, projected to the quarantine schema."""
    return df.filter("reason IS NOT NULL").selectExpr(
        f"{position} AS position", "reason", f"{raw} AS raw", *extra_columns
    )


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``root``.

    :param brokers: Kafka brokers that receive a copy of every published message.
    :param database: a database that receives a copy of all reported metrics.
    :param load: the load that table writes belong to; see :meth:`during`.
    """

    spark: SparkSession
    root: str
    brokers: str | None = None
    database: Database | None = None
    load: Load | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def during(self, job: str, batch_id: int | None = None) -> Warehouse:
        """Return a writable view of the warehouse for one load. Reads exclude that load's own writes.

        Streams pass their batch id. A run without one is always treated as a new load.
        """
        return replace(self, load=Load(job, batch_id))

    def table(self, spec: TableSpec) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{spec.name}", spec, self.load)

    def log(self, spec: TableSpec) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/{spec.name}", spec, self.load)

    @contextmanager
    def spooled(self, df: DataFrame, when: bool = True) -> Iterator[DataFrame]:
        """Materialize ``df`` to temporary files for the duration of the block, unless ``when`` is false.

        Unlike caching, this uses no memory, gives accurate size statistics, and truncates the lineage of ``df``.
        """
        if not when:
            yield df
            return
        with folders.staging_folder(self.spark, self.root) as staging_dir:
            # Dictionary encoding costs more than it saves for files that are read only a few times.
            df.write.options(**SMALL_ROW_GROUP_OPTIONS).option(
                "parquet.enable.dictionary", "false"
            ).parquet(staging_dir)
            yield self.spark.read.schema(df.schema).parquet(staging_dir)

    def publish(self, spec: TableSpec, messages: DataFrame) -> None:
        """Store messages exactly once, partitioned by topic, and send them to Kafka at least once."""
        table = self.log(spec).append(
            messages.withColumn("channel", sanitize_topic_name("topic"))
        )
        if self.brokers:
            sorted_records = to_kafka_records(spec.arrange(table.written()))
            sorted_records.write.format("kafka").option(
                "kafka.bootstrap.servers", self.brokers
            ).save()

    def report(self, spec: TableSpec, metrics: DataFrame) -> None:
        """Append a batch's distinct rows to a table and to its copy in the database, exactly once to each."""
        table = self.log(spec).append(metrics)
        if self.database:
            self.database.append_once(
                table.written(), spec.name.replace("/", "_"), self.load
            )

    def quarantine(self, job: str | None = None) -> AppendTable:
        """Return the table of records rejected by ``job``, which defaults to the current load's job."""
        return self.log(TableSpec(f"quarantine/{job or self.load.job}", REJECT_COLUMNS))
