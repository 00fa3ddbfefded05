"""Test streaming job behavior across micro-batches. Malformed messages are synthetic test data."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, timedelta
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import array, from_json, inline

from retailflow.plans.active_devices import dau_response
from retailflow.plans.outlet_layers import run_streaming_layers
from retailflow.sources.feeds import FileFeedSource
from retailflow.streaming.app_activity import DAILY_DEVICES, record_daily_devices
from retailflow.streaming.backlog import sort_backlog
from retailflow.streaming.change_split import STATEMENT_TOPICS, split_statement_changes
from retailflow.streaming.context import JobContext
from retailflow.streaming.daily_sets import DAILY_WATCHERS, record_daily_watchers
from retailflow.streaming.dimensions import SKUS, SPUS
from retailflow.streaming.first_orders import arrival_flags, flag_orders_on_arrival
from retailflow.streaming.ingest import APP_TOPICS, RAW_APP_LOG, route_app_log
from retailflow.streaming.order_facts import (
    LINE_FACT,
    LINE_FACTS,
    LINE_TOPIC,
    ORDER_TOPIC,
    USER_STATE,
    publish_line_facts,
    publish_order_facts,
)
from retailflow.streaming.order_feeds import row_counts_spec
from retailflow.streaming.order_totals import (
    STATUS_RATES,
    count_status_rates,
    spu_revenue,
)
from retailflow.streaming.order_wide import join_orders_and_lines
from retailflow.streaming.payment_timeouts import TIMEOUTS, report_payment_timeouts
from retailflow.streaming.wide_topic import WIDE_TOPIC, join_fact_topics
from tests.comparison import assert_same_rows
from tests.landing import NOON, LandingZone
from tests.odd_feeds import to_epoch_ms, make_player_log_line


def at(offset_seconds: int) -> str:
    return str(NOON + timedelta(seconds=offset_seconds))


def make_visit_event(device_id: str, offset_seconds: int = 0) -> dict:
    return {
        "message": json.dumps(
            {
                "common": {"mid": device_id},
                "ts": to_epoch_ms(NOON) + 1000 * offset_seconds,
            }
        )
    }


def captured(table: str, kind: str = "insert", **row: object) -> dict:
    return {
        "message": json.dumps(
            {"database": "outlet", "table": table, "type": kind, "data": row}
        )
    }


def test_max_files_splits_backlog_into_batches(landing):
    for spu_id in range(3):
        landing.deliver("spu_info", {"id": spu_id})
    query = SPUS.sync(
        replace(landing.context, feeds=FileFeedSource(str(landing.folder), max_files=2))
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 1]


def test_max_bytes_splits_backlog_into_batches(landing):
    for spu_id in range(3):
        landing.deliver("spu_info", {"id": spu_id})
    file_bytes = max(path.stat().st_size for path in landing.folder.glob("*/*.parquet"))
    query = SPUS.sync(
        replace(
            landing.context,
            feeds=FileFeedSource(str(landing.folder), max_bytes=2 * file_bytes + 1),
        )
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 1]


def test_handles_out_of_order_backlog_with_one_file_per_batch(landing):
    for order_id, day in ((1, 9), (2, 10), (3, 0)):
        landing.deliver(
            "order_info",
            {"id": order_id, "user_id": 5, "recv_time": NOON + timedelta(days=day)},
        )
    context = replace(
        landing.context, feeds=FileFeedSource(str(landing.folder), max_bytes=1000)
    )
    assert (
        context.run(count_status_rates)
        .table(STATUS_RATES)
        .read()
        .select("messages")
        .collect()
        == [(1,)] * 3
    )

    query = flag_orders_on_arrival(sort_backlog(context, "order_info"))
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert dict(
        arrival_flags(landing.warehouse).select("id", "if_first_order").collect()
    ) == {1: "0", 2: "0", 3: "1"}


def test_distinct_tables_route_to_distinct_channels(landing):
    tables = [
        "订单",
        "用户",
        "a/b",
        "a b",
        "a_b",
        "a.b",
        "x" * 300 + "1",
        "x" * 300 + "2",
    ]
    landing.deliver(
        "canal_log",
        *({"message": json.dumps({"table": table, "data": [{}]})} for table in tables),
    )
    channel_dirs = list(
        Path(landing.run(split_statement_changes).root, STATEMENT_TOPICS.name).glob(
            "*/*/channel=*"
        )
    )
    assert len(channel_dirs) == len(tables) and "channel=DW_A_B" in [
        path.name for path in channel_dirs
    ]


def test_large_batch_writes_each_key_to_one_file_in_sequence_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    landing = LandingZone(session, tmp_path)
    for file_index in range(4):
        lines = (
            {
                "seq": 4 * line_id - file_index,
                "id": line_id,
                "order_id": line_id % 50 or None,
            }
            for line_id in range(1000)
        )
        landing.deliver("order_detail", *lines)
    files = Path(landing.run(publish_line_facts).root, LINE_TOPIC.name).rglob(
        "*.parquet"
    )
    key_runs = [
        (key, [row["seq"] for row in rows])
        for path in files
        for key, rows in groupby(
            pq.ParquetFile(path).read().to_pylist(), lambda row: row["msg_key"]
        )
    ]
    assert sorted(int(key) for key, _ in key_runs if key) == list(range(1, 50))
    assert all(seq_numbers == sorted(seq_numbers) for _, seq_numbers in key_runs)
    assert sum(key is None for key, _ in key_runs) > 1


def test_replay_raises_on_missing_feed(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        JobContext.replay(spark, str(tmp_path)).run(SPUS.sync)


def test_running_job_picks_up_dimension_updates(landing):
    query = publish_line_facts(replace(landing.context, interval="100 milliseconds"))
    try:
        for line_id, spu_id in ((1, 100), (2, 200)):
            landing.deliver("sku_info", {"id": 7, "spu_id": spu_id})
            landing.run(SKUS.sync)
            landing.deliver("order_detail", {"id": line_id, "sku_id": 7})
            query.processAllAvailable()
    finally:
        query.stop()
    assert dict(
        landing.warehouse.log(LINE_FACTS).read().select("id", "spu_id").collect()
    ) == {1: 100, 2: 200}


def test_job_failure_stops_concurrent_jobs(spark, landing):
    def start_failing_job(context):
        return context.start(
            "failing",
            context.stream("spu_info"),
            lambda df, warehouse: df.select("missing"),
        )

    landing.deliver("spu_info", {"id": 1})
    with pytest.raises(StreamingQueryException):
        replace(landing.context, interval="1 second").run(SPUS.sync, start_failing_job)
    assert not spark.streams.active


def test_later_visit_does_not_rewrite_known_device(landing):
    landing.deliver(
        "app_log",
        make_visit_event("a", 5),
        make_visit_event("b", 5),
        {"message": "{"},
        make_visit_event(""),
    )
    landing.run(record_daily_devices)
    landing.deliver(
        "app_log",
        make_visit_event("a", 9),
        make_visit_event("b", 1),
        make_visit_event("late", -30 * 86_400),
    )
    warehouse = landing.run(record_daily_devices)

    second_batch_df = warehouse.spark.read.parquet(
        *map(str, Path(warehouse.root, DAILY_DEVICES.name).glob("*/load=1-*"))
    )
    assert_same_rows(second_batch_df.select("mid").collect(), [("b",), ("late",)])
    rejected_df = warehouse.quarantine("record_daily_devices").read()
    assert_same_rows(
        rejected_df.select("reason").collect(), [("not_json",), ("no_device",)]
    )
    assert (
        dau_response(warehouse, NOON.date()).first().response
        == '[{"id":"dau","name":"add","value":"2"}]'
    )
    assert dau_response(warehouse, date(2023, 2, 7)).first().total == 0


def test_reads_player_log_from_raw_text(landing, tmp_path):
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "day.log").write_text(
        f"{make_player_log_line({'uid': '7', 'ts': at(0)})}\n{make_player_log_line({})}\n"
    )
    context = replace(
        landing.context,
        feeds=FileFeedSource(
            str(landing.folder), player_text_dir=str(tmp_path / "text")
        ),
    )
    warehouse = context.run(record_daily_watchers)
    assert warehouse.table(DAILY_WATCHERS).read().collect() == [("20230206", "7")]
    assert (
        warehouse.quarantine("record_daily_watchers").read().first().reason == "no_uid"
    )


def test_app_messages_are_stored_raw_and_either_routed_or_quarantined(landing):
    landing.deliver(
        "app_log",
        {"message": '{"start":{}}'},
        {"message": '{"start":""}'},
        {"message": None},
    )
    warehouse = landing.run(route_app_log)
    topics = sorted(
        path.name
        for path in Path(warehouse.root, APP_TOPICS.name).glob("*/load=*/channel=*")
    )
    assert topics == ["channel=event", "channel=start"]
    assert (
        warehouse.log(RAW_APP_LOG).read().count(),
        warehouse.quarantine("route_app_log").read().count(),
    ) == (3, 1)


def test_order_lines_are_published_contiguously(spark, odd_data):
    warehouse = JobContext.replay(spark, odd_data).run(publish_line_facts)
    published_df = warehouse.log(LINE_TOPIC).read()
    keys_in_stored_order = [
        key for key, _ in groupby(row.msg_key for row in published_df.collect()) if key
    ]
    assert len(keys_in_stored_order) == len(set(keys_in_stored_order))
    parsed_df = published_df.select(
        "seq", "msg_key", inline(array(from_json("payload", LINE_FACT)))
    )
    assert_same_rows(parsed_df.collect(), warehouse.log(LINE_FACTS).read().collect())


def test_order_is_republished_when_first_order_flag_is_cleared(landing):
    for order_id, offset_seconds in ((2, 60), (1, 0)):
        landing.deliver(
            "order_info",
            {"id": order_id, "user_id": 9, "create_time": at(offset_seconds)},
        )
        warehouse = landing.run(publish_order_facts)
    flags_df = (
        warehouse.log(ORDER_TOPIC)
        .read()
        .selectExpr("msg_key", "get_json_object(payload, '$.if_first_order')")
    )
    assert_same_rows(flags_df.collect(), [("2", "1"), ("2", "0"), ("1", "1")])
    assert warehouse.table(USER_STATE).read().collect() == [(9, "1", 1, at(0))]


def test_timeout_is_retracted_when_on_time_payment_event_arrives_late(landing):
    def ingest_and_get_timeout_ids(message: dict) -> list:
        landing.deliver("order_info", message)
        return [
            row.id
            for row in landing.run(report_payment_timeouts)
            .table(TIMEOUTS)
            .read()
            .collect()
        ]

    order = {"id": 1, "order_status": "CREATED", "expire_time": at(900)}
    assert ingest_and_get_timeout_ids(order) == []
    assert ingest_and_get_timeout_ids(
        {"id": 2, "recv_time": NOON + timedelta(hours=1)}
    ) == [1]
    assert (
        ingest_and_get_timeout_ids(
            {**order, "order_status": "PAID", "operate_time": at(900)}
        )
        == []
    )


def test_orders_only_batch_counts_joined_rows_before_and_after_deduplication(landing):
    landing.deliver(
        "order_detail",
        *({"id": line_id, "order_id": 7, "create_time": at(0)} for line_id in range(3)),
    )
    landing.run(join_orders_and_lines)
    landing.deliver("order_info", *[{"id": 7, "create_time": at(0)}] * 2)
    counts_df = (
        landing.run(join_orders_and_lines)
        .log(row_counts_spec("join_orders_and_lines"))
        .read()
    )
    assert_same_rows(counts_df.collect(), [(0, 0, 0), (1, 6, 3)])


def test_wide_topic_receives_full_rows_and_tombstones(landing):
    def run_pipeline():
        landing.run(publish_order_facts, publish_line_facts)
        return landing.run(join_fact_topics)

    landing.deliver(
        "order_info", {"id": 7, "user_id": 5, "create_time": at(0), "feight_fee": 0.1}
    )
    landing.deliver(
        "order_detail",
        {"id": 1, "order_id": 7, "create_time": at(10), "sku_name": "墨"},
    )
    run_pipeline()
    landing.deliver("order_detail", {"id": 1, "order_id": 7, "create_time": "never"})
    warehouse = run_pipeline()

    message, tombstone = warehouse.log(WIDE_TOPIC).read().orderBy("seq").collect()
    order = {
        "order_id": 7,
        "user_id": 5,
        "create_time": at(0),
        "dt": "2023-02-06",
        "if_first_order": "1",
    }
    line = {
        "order_detail_id": 1,
        "sku_name": "墨",
        "feight_fee": 0.1,
        "final_detail_amount": 0.0,
    }
    assert (message.topic, json.loads(message.payload)) == (
        "DWS_ORDER_DETAIL_WIDE",
        order | line,
    )
    assert (tombstone.msg_key, tombstone.payload) == (message.msg_key, None)
    assert warehouse.quarantine("join_fact_topics").read().select(
        "reason"
    ).collect() == [("bad_time",)]


def test_revenue_counts_only_paid_orders_and_retracts_deleted_rows(landing):
    def make_order_event(order_id: int, status: str, kind: str = "insert") -> dict:
        amounts = {"final_total_amount": 1, "original_total_amount": 1}
        return captured(
            "order_info",
            kind,
            id=order_id,
            order_status=status,
            create_time=at(0),
            **amounts,
        )

    def make_line_event(order_id: int, kind: str = "insert") -> dict:
        pricing = {"order_price": 10**order_id, "sku_num": 1}
        return captured(
            "order_detail",
            kind,
            id=order_id,
            order_id=order_id,
            create_time=at(0),
            **pricing,
        )

    statuses = ["PAID", "SHIPPED", "PAID", "CREATED", "CANCELLED"]
    landing.deliver(
        "maxwell_log",
        *map(make_order_event, range(5), statuses),
        *map(make_line_event, range(5)),
    )
    assert spu_revenue(run_streaming_layers(landing.context)).first().amount == 111
    landing.deliver(
        "maxwell_log",
        make_order_event(1, "SHIPPED", "delete"),
        make_order_event(3, "PAID", "update"),
    )
    landing.deliver("maxwell_log", make_line_event(2, "delete"), make_line_event(2))
    assert spu_revenue(run_streaming_layers(landing.context)).first().amount == 1001


def test_order_line_correction_propagates_through_all_layers(landing):
    amounts = {"final_total_amount": 50, "original_total_amount": 100}
    order = {"id": 1, "order_status": "PAID", "create_time": at(0), **amounts}
    line = {
        "id": 5,
        "order_id": 1,
        "sku_id": 7,
        "order_price": "10.00",
        "create_time": at(10),
    }
    dimension_events = [
        captured("sku_info", id=7, spu_id=3),
        captured("spu_info", id=3, spu_name="kettle"),
    ]
    landing.deliver("maxwell_log", *dimension_events, captured("order_info", **order))
    landing.deliver("maxwell_log", *[captured("order_detail", **line, sku_num=4)] * 2)
    assert spu_revenue(run_streaming_layers(landing.context)).collect() == [
        (3, "kettle", 20.0)
    ]

    landing.deliver("maxwell_log", captured("order_detail", **line, sku_num=1))
    assert spu_revenue(run_streaming_layers(landing.context)).collect() == [
        (3, "kettle", 5.0)
    ]
    counts_df = landing.warehouse.log(row_counts_spec("join_orders_and_lines")).read()
    assert_same_rows(counts_df.collect(), [(0, 2, 1), (1, 1, 1)])
