"""Read and write SQL database tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit

from retailflow.sinks.loads import Load

# Use explicit VARCHAR types, because some databases default to a text type that does not support comparison.
_ATTEMPT_TYPE = "attempt VARCHAR(32)"
_LEDGER_TYPES = f"job VARCHAR(200), {_ATTEMPT_TYPE}"


@dataclass(frozen=True)
class Database:
    """A SQL database whose JDBC driver is on Spark's classpath.

    :param options: additional options for Spark's JDBC source, such as ``user`` and ``password``.
    :param connections: maximum number of tasks that connect to the database concurrently.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table and lowercase its column names. Set ``split_by`` to a numeric partition column to read in parallel."""
        reader = self._reader(spark).option("dbtable", table)
        if split_by:
            bounds_query = f"SELECT MIN({split_by}) AS lowest, MAX({split_by}) AS highest FROM {table}"
            lower_bound, upper_bound = (
                self._reader(spark).option("query", bounds_query).load().first()
            )
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=int(lower_bound),
                    upperBound=int(upper_bound),
                )
        df = reader.load()
        return df.toDF(*(name.lower() for name in df.columns))

    def append_once(self, df: DataFrame, table: str, load: Load) -> None:
        """Append a load to ``table``. The write is atomic and idempotent when read through :meth:`committed`.

        Spark tasks cannot share a transaction, so rows are tagged with an attempt ID
        and become visible only once a single row in ``<table>_loads`` commits that
        attempt. Input rows must be distinct, because duplicates are treated as task retries and dropped on read.
        """
        spark = df.sparkSession
        attempt_id = uuid.uuid4().hex
        ledger_entry = spark.sql(
            "SELECT :job AS job, bigint(:batch) AS batch, :attempt AS attempt",
            {"job": load.job, "batch": load.number, "attempt": attempt_id},
        )
        # Append an empty DataFrame to create the ledger table if it does not exist.
        self._append(ledger_entry.limit(0), f"{table}_loads", _LEDGER_TYPES)
        ledger = self.read(spark, f"{table}_loads")
        if ledger.filter(
            (col("job") == load.job) & (col("batch") == load.number)
        ).isEmpty():
            self._append(
                df.withColumn("attempt", lit(attempt_id)), table, _ATTEMPT_TYPE
            )
            self._append(ledger_entry, f"{table}_loads", _LEDGER_TYPES)

    def committed(self, spark: SparkSession, table: str) -> DataFrame:
        """Return the deduplicated rows of all loads committed by :meth:`append_once`."""
        ledger = self.read(spark, f"{table}_loads")
        return (
            self.read(spark, table)
            .join(ledger, "attempt", "left_semi")
            .distinct()
            .drop("attempt")
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(**self._settings())

    def _append(self, df: DataFrame, table: str, column_types: str) -> None:
        writer = df.write.format("jdbc").options(**self._settings())
        writer.options(dbtable=table, createTableColumnTypes=column_types).mode(
            "append"
        ).save()

    def _settings(self) -> dict[str, str]:
        return {
            "url": self.url,
            "numPartitions": str(self.connections),
            "fetchsize": "10000",
            **self.options,
        }
