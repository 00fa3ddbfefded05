"""Import dimensions from a database and export warehouse documents for a search index."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, to_json

from retailflow.sinks.databases import Database
from retailflow.sinks.files import write_text
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import Warehouse
from retailflow.sources.schemas import parse_column_types
from retailflow.streaming.app_activity import DAILY_DEVICES
from retailflow.streaming.daily_sets import DAILY_IDS
from retailflow.streaming.dimensions import Dimension
from retailflow.streaming.order_facts import ORDER_DOCUMENTS

# Document tables searched by dashboards, each partitioned by day.
DOCUMENT_TABLES = {
    "daily_devices": DAILY_DEVICES,
    "daily_ids": DAILY_IDS,
    "orders": ORDER_DOCUMENTS,
}

_MIN_SEQ = -(2**63)


def import_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    database: Database,
    table: str,
    split_by: str | None = None,
) -> None:
    """Bootstrap a dimension from a database table with the same columns, when its feed no longer retains full history.

    Source IDs may be strings. Feed messages take precedence over imported records, regardless of load order.
    """
    source_df = database.read(warehouse.spark, table, split_by)
    typed_df = source_df.select(
        *(
            col(name).try_cast(data_type)
            for name, data_type in parse_column_types(dimension.columns).items()
        )
    )
    records = typed_df.filter("id IS NOT NULL").withColumn("seq", lit(_MIN_SEQ))
    warehouse.during("import_dimension").table(dimension.table).upsert(records)


def build_bulk_requests(
    documents: DataFrame, index: Column, document_id: Column
) -> DataFrame:
    """Format each document as the action and source lines of an Elasticsearch/OpenSearch bulk index request.

    The explicit document ID makes requests idempotent: resending a document replaces it.
    """
    action = struct(
        struct(index.alias("_index"), document_id.alias("_id")).alias("index")
    )
    return documents.select(
        concat_ws("\n", to_json(action), to_json(struct("*"))).alias("request")
    )


def export_documents(
    warehouse: Warehouse,
    spec: TableSpec,
    day: date,
    index_prefix: str,
    output_path: str,
) -> None:
    """Write one day's documents to a new directory as bulk requests for the index ``<index_prefix>_<day>``."""
    documents = warehouse.table(spec).search(
        col(spec.partition_by[0]) == day.isoformat()
    )
    index = lit(f"{index_prefix}_{day.isoformat()}")
    write_text(
        build_bulk_requests(documents, index, concat_ws("_", *spec.key)), output_path
    )
