"""Tests for date-partitioned table jobs and account erasure. Malformed lines and messages are synthetic."""

from __future__ import annotations

import json
import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from retailflow.plans.customers import CUSTOMERS, summarize_customers
from retailflow.plans.dimension_snapshots import SNAPSHOT_TABLES, publish_snapshots
from retailflow.plans.erasure import (
    CLOSED_ACCOUNTS,
    ERASURE_COUNTS,
    erase_closed_accounts,
)
from retailflow.plans.playbacks import (
    PLAYBACK_REJECTS,
    PLAYBACKS,
    load_playbacks,
    peak_concurrent_playbacks,
)
from retailflow.plans.player_logs import load_player_log
from retailflow.sinks.named_tables import NamedTables
from retailflow.sources.shop import ShopReader
from retailflow.sources.tables import table_path
from tests.comparison import assert_same_rows
from tests.landing import NOON
from tests.odd_feeds import to_epoch_ms, make_player_log_line, write_feeds


@pytest.fixture
def tables(spark, tmp_path) -> NamedTables:
    return NamedTables(spark, str(tmp_path / "tables"), f"shop_{uuid.uuid4().hex}")


def drop_catalog_entries(tables: NamedTables) -> None:
    """Drop the tables from the catalog but keep their files, simulating a new process without a metastore."""
    for row in (
        tables.spark.sql(f"SHOW TABLES IN {tables.database}")
        .filter("NOT isTemporary")
        .collect()
    ):
        tables.spark.sql(f"DROP TABLE {tables.database}.{row.tableName}")


def make_february_timestamp(day: int) -> datetime:
    return datetime(2023, 2, day, 12)


def make_watch_event(
    line_id: int, arrival_day: int, event_time: str, wid: str = "w", **fields: object
) -> dict:
    line = make_player_log_line(
        {
            "uid": "7",
            "ts": f"2023-02-{event_time}",
            "value": {"cid": "c", "wid": wid, **fields},
        }
    )
    return {
        "line_id": line_id,
        "recv_time": make_february_timestamp(arrival_day),
        "line": line,
    }


def test_player_log_load_preserves_other_partitions_after_restart(spark, tmp_path):
    table = f"logs_{uuid.uuid4().hex}.events"
    for day, text in ((6, "first"), (7, "second"), (6, "again")):
        (tmp_path / text).write_text(make_player_log_line(text))
        load_player_log(
            spark,
            str(tmp_path / text),
            date(2023, 2, day),
            table,
            str(tmp_path / "rejected"),
        )
        loaded_rows = spark.table(table).select("dt", "log_str").collect()
        spark.sql(f"DROP TABLE {table}")
    assert_same_rows(loaded_rows, [("20230206", "again"), ("20230207", "second")])


def test_late_event_moves_playback_without_rewriting_unaffected_partitions(
    tables, tmp_path
):
    end_event = make_watch_event(
        2, 7, "07 00:00:30", optype="end", stapos=9, wsize=40, cosid="k"
    )
    late_event = make_watch_event(3, 8, "06 23:59:00", optype="drag", wsize=2)
    events = [
        make_watch_event(1, 5, "05 10:00:00", "other"),
        end_event,
        end_event,
        late_event,
        make_watch_event(4, 8, "08 10:00:00", wid=""),
    ]
    source_path = table_path(
        write_feeds(tmp_path, {"behavior_log": events}), "behavior_log"
    )
    load_playbacks(tables, source_path, [date(2023, 2, 5), date(2023, 2, 7)])
    unaffected_files = set(Path(tables.root, "playbacks/watch_date=20230205").iterdir())
    for _ in range(2):
        drop_catalog_entries(tables)
        load_playbacks(tables, source_path, [date(2023, 2, 8)])

    assert_same_rows(
        tables.read(PLAYBACKS).drop("uid", "cid", "start_ts", "end_ts").collect(),
        [
            ("other", None, 1, 0, 0, False, 0, None, "20230205", "20230205"),
            ("w", "k", 2, 1, 0, True, 42, 9, "20230208", "20230206"),
        ],
    )
    assert (
        set(Path(tables.root, "playbacks/watch_date=20230205").iterdir())
        == unaffected_files
    )
    assert tables.read(PLAYBACK_REJECTS).select("position", "reason").collect() == [
        (4, "no_playback")
    ]


def test_peak_concurrency_counts_playback_once_per_second_across_hours(spark, tmp_path):
    events = [
        make_watch_event(1, 6, "06 10:00:02", wsize=4001),
        make_watch_event(2, 6, "06 10:00:03", wsize=2000),
        make_watch_event(3, 6, "06 10:00:04", "other", wsize=3000),
    ]
    hour_start = to_epoch_ms(datetime(2023, 2, 6, 10)) // 1000
    peaks = peak_concurrent_playbacks(
        spark, write_feeds(tmp_path, {"behavior_log": events})
    ).collect()
    assert_same_rows(
        peaks,
        [
            ("2023-02-06 09:00:00", 1, hour_start - 3, 1, 3),
            ("2023-02-06 10:00:00", 2, hour_start + 1, 2, 6),
        ],
    )


def test_snapshot_files_have_one_point_in_time_row_per_sku_and_day(
    spark, tables, tmp_path
):
    name_updates = [(1, 5, "old"), (3, 7, "new"), (2, 8, "overtaken")]
    feeds = {
        "spu_info": [
            {
                "seq": seq,
                "recv_time": make_february_timestamp(day),
                "id": 1,
                "spu_name": name,
            }
            for seq, day, name in name_updates
        ],
        "sku_info": [
            {
                "seq": seq,
                "recv_time": make_february_timestamp(6),
                "id": 9,
                "spu_id": 1,
                "price": str(seq),
            }
            for seq in (1, 2)
        ],
    }
    shop = ShopReader(spark, write_feeds(tmp_path, feeds))
    for days in ((5, 6, 7), (7, 8)):
        publish_snapshots(tables, shop, [date(2023, 2, day) for day in days])
        drop_catalog_entries(tables)
    snapshots = pq.read_table(
        Path(tables.root, SNAPSHOT_TABLES["sku_info"].name),
        columns=["dt", "price", "spu_name"],
    )
    expected = [
        ("2023-02-06", "2", "old"),
        ("2023-02-07", "2", "new"),
        ("2023-02-08", "2", "new"),
    ]
    assert_same_rows([row.values() for row in snapshots.to_pylist()], expected)


def test_customer_summary_is_partitioned_by_run_date_and_excludes_later_data(
    spark, tables, tmp_path
):
    def add_feed_metadata(rows):
        return [{"seq": seq, "recv_time": NOON, **row} for seq, row in enumerate(rows)]

    orders = [
        {
            "id": day,
            "user_id": 1,
            "create_time": str(make_february_timestamp(day)),
            "final_total_amount": 2.5,
        }
        for day in (2, 9)
    ]
    events = [
        {
            "common": {"mid": "m", "uid": "1"},
            "ts": to_epoch_ms(make_february_timestamp(day)),
        }
        for day in (1, 3, 4, 4, 5, 9)
    ]
    feeds = {
        "order_info": add_feed_metadata(orders),
        "app_log": add_feed_metadata(
            {"message": json.dumps(event)} for event in events
        ),
    }
    for day in (4, 9):
        summarize_customers(
            tables, ShopReader(spark, write_feeds(tmp_path, feeds)), date(2023, 2, day)
        )
    assert_same_rows(
        tables.read(CUSTOMERS)
        .select("dt", "amount", "order_count_7d", "active_days", "longest_streak")
        .collect(),
        [("2023-02-04", 2.5, 1, 3, 2), ("2023-02-09", 5.0, 1, 5, 3)],
    )


def test_attach_rejects_same_database_at_different_location(tables, tmp_path):
    tables.attach(CUSTOMERS)
    with pytest.raises(ValueError, match="does not lie in"):
        NamedTables(tables.spark, str(tmp_path / "elsewhere"), tables.database).attach(
            CUSTOMERS
        )


def test_erasure_preserves_order_totals_and_writes_audit_counts(
    spark, landing, tmp_path
):
    def make_cdc_event(user_id: int, operation: str, ts: int) -> dict:
        envelope = {
            "database": "outlet",
            "table": "user_info",
            "type": operation,
            "ts": ts,
            "data": {"id": user_id},
        }
        return {"message": json.dumps(envelope)}

    landing.deliver(
        "maxwell_log", make_cdc_event(1, "delete", 9), make_cdc_event(1, "update", 5)
    )
    landing.deliver(
        "maxwell_log", make_cdc_event(2, "delete", 5), make_cdc_event(2, "insert", 5)
    )
    landing.deliver("user_info", {"id": 1}, {"id": 1}, {"id": 2})
    landing.deliver(
        "order_info",
        *(
            {"id": user_id, "user_id": user_id, "final_total_amount": 4.0}
            for user_id in (1, 2)
        ),
    )
    landing.deliver(
        "app_log",
        *(
            {"message": text}
            for text in ('{"common":{"uid":"1"}}', '{"common":{"uid":1', "{}")
        ),
    )
    erase_closed_accounts(spark, str(landing.folder), str(tmp_path / "clean"))

    def read_output(name: str):
        return spark.read.parquet(table_path(tmp_path / "clean", name))

    assert read_output(CLOSED_ACCOUNTS).collect() == [(1,)]
    assert read_output("app_log").select("message").collect() == [("{}",)]
    assert_same_rows(
        read_output("order_info").select("user_id", "final_total_amount").collect(),
        [(None, 4.0), (2, 4.0)],
    )
    expected_counts = [
        ("user_info", 3, 2, 0),
        ("order_info", 2, 0, 1),
        ("app_log", 3, 2, 0),
    ]
    assert_same_rows(read_output(ERASURE_COUNTS).collect(), expected_counts)
