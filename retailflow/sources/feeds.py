"""Streaming sources for the raw feeds, backed by landing directories or Kafka."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, unix_micros

from retailflow import folders
from retailflow.functions.times import MICROS, epoch_to_timestamp
from retailflow.sources.change_feed import ROW_TOPIC_PREFIX, typed_records
from retailflow.sources.schemas import (
    RECORD_FEEDS,
    SCHEMAS,
    column_names,
    get_source_tables,
)
from retailflow.sources.tables import parse_player_text_files, table_path

DEFAULT_BYTES_PER_BATCH = 64 << 30
DEFAULT_RECORDS_PER_BATCH = 10_000_000
UNLIMITED_FILE_AGE = "36500d"
_MAX_PARTITIONS = 1 << 16


class FeedSource(Protocol):
    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        """Stream the feed ``name`` with its declared schema, starting from the earliest message."""


def build_rate_limit_options(
    max_files: int | None = None, max_bytes: int | None = DEFAULT_BYTES_PER_BATCH
) -> dict[str, str]:
    """Build the file source options that limit a batch to ``max_files`` if given, otherwise to ``max_bytes``.

    Files are never split across batches, so a file larger than the limit gets its own batch.
    """
    if max_files:
        return {"maxFilesPerTrigger": str(max_files)}
    return {"maxBytesPerTrigger": str(max_bytes)} if max_bytes else {}


@dataclass(frozen=True)
class FileFeedSource:
    """A source for feeds that land as ``NAME.parquet`` under ``data_dir``.

    :param max_files: the maximum number of files per feed per batch; overrides ``max_bytes``.
    :param player_text_dir: a directory of raw text files to read the player log from instead.
    :param must_exist: whether to fail on a missing feed instead of waiting for its first files.
    :param max_bytes: the maximum number of bytes per feed per batch.
    :param max_file_age: the maximum age of an incoming file relative to the newest one. Spark tracks
        file names for that long and skips older files. By default no file is ever skipped.
    """

    data_dir: str
    max_files: int | None = None
    player_text_dir: str | None = None
    must_exist: bool = False
    max_bytes: int | None = DEFAULT_BYTES_PER_BATCH
    max_file_age: str = UNLIMITED_FILE_AGE

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        reader = spark.readStream.options(
            **build_rate_limit_options(self.max_files, self.max_bytes),
            maxFileAge=self.max_file_age,
        )
        if name == "behavior_log" and self.player_text_dir:
            return parse_player_text_files(reader.text(self.player_text_dir))
        path = table_path(self.data_dir, name)
        if self.must_exist and not folders.exists(spark, path):
            raise FileNotFoundError(path)
        # Use a glob so that the path can be a single file or a directory, and need not exist yet.
        return reader.schema(SCHEMAS[name]).parquet(
            table_path(self.data_dir, f"{{{name}}}")
        )


@dataclass(frozen=True)
class KafkaFeedSource:
    """A source for feeds in Kafka topics; requires the ``spark-sql-kafka`` package.

    A raw feed is read from the topic of the same name, and a table's records from
    ``ODS_T_<TABLE>``, where the CDC splitter publishes them.

    :param max_records: the maximum number of records per feed per batch.
    :param topics: topic name overrides, keyed by raw feed or table.
    """

    brokers: str
    max_records: int = DEFAULT_RECORDS_PER_BATCH
    topics: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        return self.as_feed(
            spark.readStream.format("kafka").options(**self.options(name)).load(), name
        )

    def options(self, name: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": ",".join(self._sources(name)),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.max_records),
        }

    def as_feed(self, records: DataFrame, name: str) -> DataFrame:
        """Convert Kafka records to the schema of the feed ``name``.

        The sequence number is unique per topic and increases within a partition, so it orders the versions of a key.
        """
        topic_to_source = create_map(
            *(lit(text) for pair in self._sources(name).items() for text in pair)
        )
        messages = records.select(
            (col("offset") * _MAX_PARTITIONS + col("partition")).alias("seq"),
            epoch_to_timestamp(unix_micros("timestamp"), MICROS).alias("recv_time"),
            col("value").cast("string").alias("payload"),
            topic_to_source[col("topic")].alias("source_table"),
        )
        if name in RECORD_FEEDS:
            return typed_records(messages, name)
        return messages.drop("source_table").toDF(*column_names(SCHEMAS[name]))

    def _sources(self, name: str) -> dict[str, str]:
        """Map each topic of a feed to its source table or raw feed."""
        if name not in RECORD_FEEDS:
            return {self.topics.get(name, name): name}
        return {
            self.topics.get(table, ROW_TOPIC_PREFIX + table.upper()): table
            for table in get_source_tables(name)
        }
