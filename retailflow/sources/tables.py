"""Batch readers for the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    unix_micros,
    xxhash64,
)

from retailflow.functions.times import MICROS, epoch_to_timestamp
from retailflow.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a feed. ``NAME.parquet`` may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _read_parquet(spark, table_path(data_dir, name), name)


def _read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def parse_player_text_files(text_df: DataFrame) -> DataFrame:
    """Convert raw text to the player log schema. Identical lines share an id; arrival time is the file's mtime."""
    recv_time = epoch_to_timestamp(
        unix_micros("_metadata.file_modification_time"), MICROS
    )
    return text_df.select(
        xxhash64("value").alias("line_id"),
        recv_time.alias("recv_time"),
        col("value").alias("line"),
    )


def read_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``behavior_log`` or ``activity_log`` as Parquet if ``path`` ends in ``.parquet``, otherwise as raw text."""
    if is_parquet(path):
        return _read_parquet(spark, path, name)
    text_df = spark.read.text(path)
    if name == "behavior_log":
        return parse_player_text_files(text_df)
    return text_df.select(
        monotonically_increasing_id().alias("line_no"), col("value").alias("line")
    )
