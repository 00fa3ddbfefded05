"""Day-partitioned Parquet tables registered in the catalog so they can be queried by name.

Each table has a fixed location. If a table is missing from the catalog, for example
when no metastore is configured, it is registered over the existing files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from retailflow import folders
from retailflow.session import new_scratch_path
from retailflow.sources.schemas import column_names

DEFAULT_DATABASE = "retailflow"


class DailyTableSpec(NamedTuple):
    """A table definition for :class:`NamedTables`. The last of ``columns`` is the day partition column."""

    name: str
    columns: str


@dataclass(frozen=True)
class NamedTables:
    """Tables stored under ``root`` and registered in the catalog as ``database.name``."""

    spark: SparkSession
    root: str
    database: str = DEFAULT_DATABASE

    @classmethod
    def scratch(cls, spark: SparkSession) -> NamedTables:
        """Return an empty database in the session's shared scratch directory."""
        database, root = new_scratch_table(spark, "tables")
        return cls(spark, root, database)

    def exists(self, spec: DailyTableSpec) -> bool:
        return folders.exists(self.spark, f"{self.root}/{spec.name}")

    def attach(self, spec: DailyTableSpec) -> str:
        """Register the table in the catalog if needed and return its qualified name."""
        spark = self.spark
        table_name = f"{self.database}.{spec.name}"
        root = folders.qualify_path(spark, self.root)
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [self.database, root],
        )
        if _get_database_location(spark, self.database) != root:
            raise ValueError(
                f"the database {self.database} does not lie in {root}; choose another name"
            )
        if not spark.catalog.tableExists(table_name):
            _create_table(
                spark,
                table_name,
                spec.columns,
                column_names(spec.columns)[-1],
                f"{root}/{spec.name}",
            )
        return table_name

    def read(self, spec: DailyTableSpec) -> DataFrame:
        return self.spark.table(self.attach(spec))

    def replace_days(
        self, spec: DailyTableSpec, df: DataFrame, days: Iterable[str]
    ) -> None:
        """Overwrite the partitions for ``days`` with ``df``, leaving all other partitions untouched.

        ``df`` must contain only those days, must not be read from the target table, and should be cheap to read twice.
        """
        table_name = self.attach(spec)
        columns = column_names(spec.columns)
        existing_partitions = self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:table)", {"table": table_name}
        ).collect()
        days_to_clear = {
            row.partition.partition("=")[2] for row in existing_partitions
        } & set(days)
        if days_to_clear:
            days_to_clear -= {
                day for (day,) in df.select(columns[-1]).distinct().collect()
            }
        overwrite_day_partitions(df.select(*columns), table_name)
        for day in days_to_clear:
            overwrite_day_partitions(df.select(*columns).limit(0), table_name, day=day)


def new_scratch_table(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """Return a unique name and a location for it in the shared scratch directory."""
    return f"{prefix}_{uuid.uuid4().hex}", new_scratch_path(spark, prefix)


def _get_database_location(spark: SparkSession, database: str) -> str:
    return dict(
        spark.sql("DESCRIBE DATABASE IDENTIFIER(:name)", {"name": database}).collect()
    )["Location"]


def _resolve_default_location(spark: SparkSession, table: str) -> str:
    """Return the table's path under its database location, creating the database if it does not exist."""
    database, _, name = table.rpartition(".")
    if database:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    return f"{_get_database_location(spark, database or spark.catalog.currentDatabase())}/{name.lower()}"


def _create_table(
    spark: SparkSession, table: str, schema_ddl: str, day_column: str, location: str
) -> None:
    folders.make_dirs(spark, location)
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:table) ({schema_ddl}) USING parquet PARTITIONED BY ({day_column}) "
        "OPTIONS (partitionOverwriteMode 'dynamic') LOCATION :location",
        {"table": table, "location": location},
    )
    if folders.entry_names(spark, location):
        spark.catalog.recoverPartitions(table)


def _uses_dynamic_overwrite(spark: SparkSession, table: str) -> bool:
    if spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "dynamic":
        return True
    description = spark.sql("DESCRIBE EXTENDED IDENTIFIER(:table)", {"table": table})
    return not description.filter(
        col("data_type").ilike("%partitionOverwriteMode=dynamic%")
    ).isEmpty()


def overwrite_day_partitions(
    df: DataFrame, table: str, location: str | None = None, day: str | None = None
) -> None:
    """Overwrite only the day partitions present in ``df``, whose last column is the partition column.

    If ``day`` is given, overwrite exactly that partition, even if ``df`` is empty.

    :param location: the table's location if it is not in the catalog; defaults to a path under its database.
    """
    spark = df.sparkSession
    day_column = df.columns[-1]
    if not spark.catalog.tableExists(table):
        _create_table(
            spark,
            table,
            df.schema.toDDL(),
            day_column,
            location or _resolve_default_location(spark, table),
        )
    elif day is None and not _uses_dynamic_overwrite(spark, table):
        raise ValueError(
            f"{table} would lose its other days; load it day by day or set partitionOverwriteMode"
        )

    if day is None:
        df.hint("rebalance", day_column).write.insertInto(table, overwrite=True)
    else:
        target = f"IDENTIFIER(:table) PARTITION ({day_column} = :day)"
        statement = f"INSERT OVERWRITE {target} SELECT /*+ REBALANCE */ * FROM {{rows}}"
        spark.sql(statement, {"table": table, "day": day}, rows=df.drop(day_column))
