"""Tests for the JDBC, Kafka and search index connectors. The database is embedded in the Spark process."""

from __future__ import annotations

import json
import uuid
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from retailflow.plans.exchange import export_documents, import_dimension
from retailflow.sinks.databases import Database
from retailflow.sinks.loads import Load
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import to_kafka_records
from retailflow.sources.feeds import KafkaFeedSource
from retailflow.sources.schemas import SCHEMAS, parse_column_types
from retailflow.streaming.app_activity import DAILY_DEVICES
from retailflow.streaming.dimensions import SPUS
from retailflow.streaming.order_facts import LINE_TOPIC, publish_line_facts
from tests.comparison import assert_same_rows, create_df

METRICS_TABLE = TableSpec("statistics/figures", "name string, amount double")
KAFKA_RECORD_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, value binary"
)


@pytest.fixture
def database() -> Database:
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def test_metrics_are_written_to_database_exactly_once(spark, warehouse, database):
    jdbc_warehouse = replace(warehouse, database=database)
    for batch_id in (0, 1, 1):
        jdbc_warehouse.during("job", batch_id).report(
            METRICS_TABLE,
            create_df(spark, METRICS_TABLE.columns, [("a", 1.5), (None, 2.0)]),
        )
    assert_same_rows(
        database.committed(spark, "statistics_figures").collect(),
        [("a", 1.5), (None, 2.0)] * 2,
    )


def test_failed_append_commits_no_rows(spark, database):
    df = spark.range(0, 100, numPartitions=4)
    with pytest.raises(Exception, match="lost"):
        database.append_once(
            df.selectExpr("if(id < 99, id, raise_error('lost')) AS id"),
            "ids",
            Load("job", 0),
        )
    assert database.committed(spark, "ids").isEmpty()
    database.append_once(df, "ids", Load("job", 0))
    assert_same_rows(database.committed(spark, "ids").collect(), df.collect())


def test_jdbc_read_uses_one_partition_per_connection(spark, database):
    spark.range(100).toDF("ID").write.jdbc(database.url, "numbers")
    df = database.read(spark, "numbers", split_by="ID")
    assert df.selectExpr("count(DISTINCT id)", "count(*)").first() == (100, 100)
    assert df.rdd.getNumPartitions() == database.connections


def test_feed_records_take_precedence_over_imported_rows(spark, landing, database):
    rows = [("1", "imported"), ("2", "imported"), ("n/a", "no id")]
    create_df(spark, "ID string, SPU_NAME string", rows).write.jdbc(
        database.url, "products"
    )
    landing.deliver("spu_info", {"id": 1, "spu_name": "from the feed"})
    warehouse = landing.run(SPUS.sync)
    import_dimension(warehouse, SPUS, database, "products")
    assert_same_rows(
        SPUS.read(warehouse).collect(), [(1, "from the feed"), (2, "imported")]
    )


def test_kafka_records_are_parsed_to_feed_schema(spark):
    source = KafkaFeedSource(
        "unused", max_records=1000, topics={"base_province": "provinces"}
    )
    recv_time = datetime(2023, 2, 6, 12)
    payloads = [
        ("provinces", '{"id":"3","name":"Coast","region_id":"n/a","area_code":"007"}'),
        ("ODS_T_BASE_TRADEMARK", '{"tm_id":4,"tm_name":"Acme"}'),
        ("ODS_T_BASE_CATEGORY3", '{"name":"no id"}'),
        ("provinces", '{"id":5,'),
    ]
    records = [
        (topic, 1, offset, recv_time.replace(tzinfo=UTC), text.encode())
        for offset, (topic, text) in enumerate(payloads)
    ]
    feed_df = source.as_feed(
        create_df(spark, KAFKA_RECORD_SCHEMA, records), "base_info"
    )

    assert (
        source.options("base_info")["subscribe"]
        == "provinces,ODS_T_BASE_CATEGORY3,ODS_T_BASE_TRADEMARK"
    )
    assert source.options("base_info")["maxOffsetsPerTrigger"] == "1000"
    assert feed_df.dtypes == list(parse_column_types(SCHEMAS["base_info"]).items())
    assert [tuple(row) for row in feed_df.orderBy("seq").drop("seq").collect()] == [
        (recv_time, "base_province", 3, "Coast", None, "007", None),
        (recv_time, "base_trademark", 4, "Acme", None, None, None),
    ]


@pytest.mark.parametrize(
    "feed", ["order_info", "order_detail", "sku_info", "app_log", "behavior_log"]
)
def test_kafka_feed_schema_matches_file_feed_schema(spark, feed):
    feed_df = KafkaFeedSource("unused").as_feed(
        create_df(spark, KAFKA_RECORD_SCHEMA, []), feed
    )
    assert feed_df.dtypes == list(parse_column_types(SCHEMAS[feed]).items())


def test_published_messages_convert_to_kafka_records(landing):
    landing.deliver("order_detail", {"seq": 5, "id": 1, "order_id": 7})
    record = to_kafka_records(
        landing.run(publish_line_facts).log(LINE_TOPIC).read()
    ).first()
    assert (record.topic, record.key, json.loads(record.value)) == (
        "DW_ORDER_DETAIL",
        "7",
        {"id": 1, "order_id": 7},
    )
    assert [tuple(header) for header in record.headers] == [("seq", b"5")]


def test_export_documents_writes_one_day_in_bulk_index_format(
    spark, warehouse, tmp_path
):
    documents_df = create_df(
        spark,
        DAILY_DEVICES.columns,
        [("a\nb", "2023-02-06", 1), ("c", "2023-02-07", 2)],
    )
    warehouse.during("job").table(DAILY_DEVICES).upsert(documents_df)
    export_documents(
        warehouse, DAILY_DEVICES, date(2023, 2, 6), "devices", str(tmp_path / "bulk")
    )
    lines = "".join(
        path.read_text() for path in (tmp_path / "bulk").glob("part-*")
    ).splitlines()
    assert list(map(json.loads, lines)) == [
        {"index": {"_index": "devices_2023-02-06", "_id": "2023-02-06_a\nb"}},
        {"mid": "a\nb", "dt": "2023-02-06", "ts": 1},
    ]
