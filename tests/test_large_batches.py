"""Tests that large batches are split across tasks and avoid unnecessary shuffles. The shop data is synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from retailflow.operators.probes import KeyFilter
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import Warehouse
from retailflow.streaming.order_facts import publish_line_facts, publish_order_facts
from retailflow.streaming.wide_topic import WIDE_TOPIC, join_fact_topics
from tests.event_log import recorded
from tests.landing import NOON

NAME_LENGTH = 1024
# Hash digests do not compress, so shuffle bytes indicate how many times the names were shuffled.
LONG_NAME_EXPR = f"array_join(transform(sequence(1, {NAME_LENGTH // 64}), part -> sha2(concat(id, '/', part), 256)), '')"


def test_large_log_file_is_read_in_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "4")
    warehouse = Warehouse(session, str(tmp_path))
    spec = TableSpec("names", "id bigint, name string")
    df = session.range(20_000, numPartitions=1).selectExpr(
        "id", f"{LONG_NAME_EXPR} AS name"
    )
    warehouse.during("load").log(spec).append(df)

    rows_per_partition = [
        row["count"]
        for row in warehouse.log(spec)
        .read()
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(rows_per_partition) == 20_000
    assert max(rows_per_partition) < 10_000


def test_joined_rows_are_written_to_wide_topic_without_extra_shuffles(
    spark, landing, tmp_path
):
    line_count = 4000
    common_exprs = (
        "id AS seq",
        f"timestamp_ntz '{NOON}' AS recv_time",
        "id",
        f"'{NOON}' AS create_time",
    )
    spark.range(line_count // 4).selectExpr(*common_exprs).write.parquet(
        f"{landing.folder}/order_info.parquet"
    )
    details_df = spark.range(line_count).selectExpr(
        *common_exprs, "id DIV 4 AS order_id", f"{LONG_NAME_EXPR} AS sku_name"
    )
    details_df.write.parquet(f"{landing.folder}/order_detail.parquet")
    landing.run(publish_order_facts, publish_line_facts)

    with recorded(spark, tmp_path / "log") as metrics:
        published_df = landing.run(join_fact_topics).log(WIDE_TOPIC).read()
    names_df = published_df.selectExpr(
        "bigint(msg_key)", "get_json_object(payload, '$.sku_name')"
    )
    assert sorted(names_df.collect()) == sorted(
        details_df.select("id", "sku_name").collect()
    )
    assert metrics.bytes_shuffled < 3 * line_count * NAME_LENGTH


def test_key_filter_ranges_merge_small_gaps_and_isolate_outliers(spark):
    keys_df = (
        spark.range(1_000_001, 1_200_000)
        .filter("id % 256 > 0")
        .union(spark.range(7, 8))
    )
    assert KeyFilter(keys_df).ranges("id") == [(7, 7), (1_000_001, 1_199_999)]


def test_spool_files_are_cleaned_up_on_batch_failure(spark, warehouse):
    with pytest.raises(TimeoutError), warehouse.spooled(spark.range(3)) as df:
        assert sorted(df.collect()) == [(0,), (1,), (2,)]
        raise TimeoutError
    assert [path for path in Path(warehouse.root).rglob("*") if path.is_file()] == []
