"""Test which records batch jobs write, retain and quarantine. Phone numbers and malformed lines are synthetic."""

from __future__ import annotations

import json
import uuid
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import to_date

from retailflow.check_sql import check_sql
from retailflow.plans.active_devices import DAILY_TOTALS, store_daily_totals
from retailflow.plans.app_usage import (
    APP_EVENTS,
    app_launch_times,
    app_log_typed_table,
    load_app_events,
)
from retailflow.plans.change_audits import type_line_changes
from retailflow.plans.dimension_upkeep import (
    USER_HISTORY,
    merge_user_history,
    repair_sku_names,
    user_dim_history,
)
from retailflow.plans.journeys import purchase_funnel
from retailflow.plans.member_activity import export_masked_lines, write_activity_by_day
from retailflow.plans.orders import (
    EXISTING_BUYERS,
    daily_order_backlog,
    flag_new_orders,
    upsert_buyers,
)
from retailflow.plans.outlet_layers import (
    TOTALS_LAYER,
    build_outlet_layers,
    change_feed_to_spu_revenue,
)
from retailflow.plans.player_logs import (
    behavior_log_day_partition,
    export_player_records,
    load_player_log,
    preview_table,
    repair_nicknames,
    write_player_forms,
)
from retailflow.plans.sales import flash_sale_bursts
from retailflow.sinks.files import rejects_path
from retailflow.sources.schemas import SCHEMAS
from retailflow.sources.shop import ShopReader
from retailflow.sources.tables import read_table, table_path
from retailflow.streaming.dimensions import SKUS, SPUS
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    run_sql,
    run_sql_with_views,
)
from tests.landing import NOON
from tests.odd_feeds import make_feeds, make_player_log_line, write_feeds


def write_text_file(directory: Path, *lines: str) -> str:
    path = directory / f"{uuid.uuid4().hex}.log"
    path.write_text("\n".join(lines))
    return str(path)


def read_output_lines(directory: Path) -> list[str]:
    return sorted(
        line
        for path in directory.glob("part-*")
        for line in path.read_text().splitlines()
    )


def activity_line(
    phone: str = "10000000001", time: object = 1675684800, level: str = "1"
) -> str:
    member_fields = [
        "u1",
        "Nick",
        "F",
        level,
        "0",
        "os",
        "web",
        "4G",
        "10.0.0.1",
        phone,
    ]
    return "\t".join(
        [*member_fields, "v1", "300", "0", "99", "v3", "play_video", str(time)]
    )


def test_player_export_writes_three_files_to_new_directory(spark, tmp_path):
    valid_lines = [
        make_player_log_line({"uid": str(uid), "value": {"optype": "a\tb"}})
        for uid in range(9)
    ]
    source = write_text_file(
        tmp_path, *valid_lines, "too\tshort", make_player_log_line('{"uid":')
    )
    output = tmp_path / "records"
    export_player_records(spark, source, str(output), fields="uid,os-optype")

    assert read_output_lines(output) == [f"{uid}\tnull\ta b" for uid in range(9)]
    assert len(list(output.glob("part-*"))) == 3
    rejected_df = spark.read.parquet(rejects_path(str(output))).select("reason", "raw")
    assert dict(rejected_df.collect()) == {
        "field_count": "too\tshort",
        "bad_json": make_player_log_line('{"uid":'),
    }
    with pytest.raises(FileExistsError):
        export_player_records(spark, source, str(output))


def test_reloading_a_day_overwrites_only_its_partition(spark, tmp_path):
    table = f"events_{uuid.uuid4().hex}"
    quarantine_path = str(tmp_path / "rejected")

    def load_day(day: int, *lines: str) -> list:
        load_player_log(
            spark,
            write_text_file(tmp_path, *lines),
            date(2023, 2, day),
            table,
            quarantine_path,
        )
        return spark.table(table).select("dt", "log_str").collect()

    load_day(6, make_player_log_line("first"))
    load_day(7, make_player_log_line("a&b=c"), make_player_log_line("x") + "%")
    assert_same_rows(
        load_day(6, make_player_log_line("second")),
        [("20230206", "second"), ("20230207", "a&b=c")],
    )
    assert spark.read.parquet(quarantine_path).select("reason").collect() == [
        ("bad_escape",)
    ]
    assert_same_rows(load_day(6, "no usable line"), [("20230207", "a&b=c")])


def test_loads_only_requested_day_from_parquet_log(spark, odd_data, tmp_path):
    table = f"events_{uuid.uuid4().hex}"
    source = table_path(odd_data, "behavior_log")
    spark.sql(
        f"CREATE TABLE {table} (en_type string, log_str string, dt string) USING parquet PARTITIONED BY (dt)"
    )
    load_player_log(spark, source, date(2023, 2, 7), table, str(tmp_path / "rejected"))
    with pytest.raises(ValueError, match="would lose its other days"):
        load_player_log(spark, source, None, table, str(tmp_path / "rejected"))
    _, expected = run_sql(
        f"{check_sql(behavior_log_day_partition)} WHERE dt = '20230207'", odd_data
    )
    assert expected
    assert_same_rows(spark.table(table).collect(), expected)


def test_multi_day_write_preserves_other_partitions(spark):
    table = f"forms_{uuid.uuid4().hex}"
    for batch_id, days in enumerate([(6, 7), (7, 8)]):
        rows = [
            (batch_id, datetime(2023, 2, day), make_player_log_line({})) for day in days
        ]
        write_player_forms(create_df(spark, SCHEMAS["behavior_log"], rows), table)
    stored_df = preview_table(spark, table).select("dt", "line_id")
    assert_same_rows(
        stored_df.collect(), [("20230206", 0), ("20230207", 1), ("20230208", 1)]
    )


def test_activity_is_partitioned_by_event_date(spark, tmp_path):
    lines = [
        activity_line(),
        activity_line(level="2"),
        activity_line(time=86_400),
        activity_line(time="soon"),
        "",
    ]
    events_df = write_activity_by_day(
        spark, write_text_file(tmp_path, *lines), str(tmp_path / "days")
    )
    assert sorted(path.name for path in (tmp_path / "days").glob("dt=*")) == [
        "dt=19700102",
        "dt=20230206",
    ]
    assert_same_rows(
        events_df.select("level", "phone").collect(), [(1, "100****0001")] * 2
    )


def test_phone_numbers_are_redacted_in_output_and_quarantine(spark, tmp_path):
    source = write_text_file(tmp_path, activity_line(), activity_line(phone="55501"))
    output = tmp_path / "masked"
    export_masked_lines(spark, source, str(output))
    assert read_output_lines(output) == [activity_line(phone="100xxxx0001")]
    assert spark.read.parquet(rejects_path(str(output))).first().raw == activity_line(
        phone=""
    )


def test_repair_nicknames_removes_embedded_newlines(spark, tmp_path):
    feed = [
        {
            "line_id": 1,
            "recv_time": NOON,
            "line": make_player_log_line({}, nickname="two\nlines"),
        }
    ]
    source = table_path(write_feeds(tmp_path, {"behavior_log": feed}), "behavior_log")
    repair_nicknames(spark, source, str(tmp_path / "repaired"))
    assert read_output_lines(tmp_path / "repaired") == [
        make_player_log_line({}, nickname="twolines")
    ]


def test_rewrites_only_days_with_changed_totals(spark, warehouse):
    unchanged_row = ("2023-02-06", 1, 1, 1)
    updated_row = ("2023-02-07", 4, 5, 6)
    store_daily_totals(
        create_df(
            spark, DAILY_TOTALS.columns, [unchanged_row, ("2023-02-07", 4, 4, 4)]
        ),
        warehouse,
    )
    totals = store_daily_totals(
        create_df(spark, DAILY_TOTALS.columns, [unchanged_row, updated_row]), warehouse
    )
    assert_same_rows(totals.written().collect(), [updated_row])
    assert_same_rows(
        warehouse.table(DAILY_TOTALS).read().collect(), [unchanged_row, updated_row]
    )


def test_late_app_events_merge_into_existing_days(spark, warehouse, odd_data):
    messages_df = read_table(spark, odd_data, "app_log")
    is_early = to_date("recv_time") < date(2023, 2, 9)
    for batch_df in (messages_df.filter(is_early), messages_df.filter(~is_early)):
        load_app_events(batch_df, warehouse.during("load"))
    assert_matches_sql(
        warehouse.table(APP_EVENTS).read().drop("digest"), app_log_typed_table, odd_data
    )
    expected_rejects = run_sql_with_views(
        "SELECT seq FROM app_log EXCEPT SELECT seq FROM app_events", odd_data
    )
    assert_same_rows(
        warehouse.quarantine("load").read().select("position").collect(),
        expected_rejects,
    )


def test_user_history_merge_handles_overlapping_batches(spark, warehouse, odd_data):
    messages_df = read_table(spark, odd_data, "user_info")
    for seq_filter in (
        "seq < 2000000",
        "seq BETWEEN 1000000 AND 3500000",
        "seq > 3500000",
    ):
        merge_user_history(messages_df.filter(seq_filter), warehouse.during("merge"))
    assert_matches_sql(
        warehouse.table(USER_HISTORY).read().drop("seq"), user_dim_history, odd_data
    )


def test_first_order_flagging_is_idempotent(spark, warehouse):
    def flag_batch(batch_id: int, *orders: tuple) -> dict:
        batch_df = create_df(
            spark,
            "id bigint, user_id bigint, create_time string",
            [(*order, str(NOON)) for order in orders],
        )
        return dict(
            flag_new_orders(batch_df, warehouse, batch_id)
            .select("id", "if_first_order")
            .collect()
        )

    upsert_buyers(create_df(spark, "user_id bigint", [(1,)]), warehouse.during("seed"))
    for _ in range(2):
        assert flag_batch(0, (10, 1), (11, 2), (12, 2), (13, None)) == {
            10: "0",
            11: "1",
            12: "0",
            13: "0",
        }
    assert flag_batch(1, (14, 2), (15, 3)) == {14: "0", 15: "1"}
    assert_same_rows(
        warehouse.table(EXISTING_BUYERS).read().collect(),
        [(1, "1"), (2, "1"), (3, "1")],
    )


def test_repair_sku_names_updates_only_stale_names(landing):
    landing.deliver(
        "spu_info", {"id": 1, "spu_name": "old"}, {"id": 2, "spu_name": "same"}
    )
    landing.deliver(
        "sku_info", {"id": 10, "spu_id": 1, "price": "1.50"}, {"id": 20, "spu_id": 2}
    )
    landing.run(SPUS.sync)
    landing.run(SKUS.sync)
    landing.deliver("spu_info", {"id": 1, "spu_name": "new"})
    warehouse = landing.run(SPUS.sync)

    assert_same_rows(
        repair_sku_names(warehouse).collect(), [(10, "spu_name", "old", "new")]
    )
    skus_df = SKUS.read(warehouse).select("id", "price", "spu_name")
    assert_same_rows(skus_df.collect(), [(10, "1.50", "new"), (20, None, "same")])
    assert repair_sku_names(warehouse).isEmpty()


def test_line_changes_violating_schema_are_quarantined_with_raw_message(
    spark, warehouse
):
    rows = [{"id": "1"}, {"id": 2, "sku_num": "two"}, {"sku_num": 1}]
    raw_messages = [json.dumps({"table": "order_detail", "data": row}) for row in rows]
    messages_df = create_df(
        spark,
        SCHEMAS["maxwell_log"],
        [(seq, NOON, text) for seq, text in enumerate(raw_messages)],
    )
    assert type_line_changes(messages_df, warehouse.during("typing")).select(
        "id"
    ).collect() == [(1,)]
    rejected_df = warehouse.quarantine("typing").read()
    assert_same_rows(
        rejected_df.collect(),
        [(1, "bad_sku_num", raw_messages[1]), (2, "no_id", raw_messages[2])],
    )


def test_typed_line_changes_exclude_scientific_notation_and_overridden_payloads(
    spark, warehouse
):
    payloads = [
        '{"id":1,"order_price":1e2}',
        '{"id":2,"order_price":"1.5E7"}',
        '{"id":4},"data":5',
        '"\\u007b}"',
    ]
    raw_messages = [
        f'{{"table":"order_detail","data":{data}}}'
        for data in [*payloads, '{"id":6,"order_price":15000000.5}']
    ]
    messages_df = create_df(
        spark,
        SCHEMAS["maxwell_log"],
        [(seq, NOON, text) for seq, text in enumerate(raw_messages)],
    )
    typed_df = type_line_changes(messages_df, warehouse.during("typing"))
    assert typed_df.select("id", "order_price").collect() == [(6, 15000000.5)]


def test_rebuilding_outlet_layers_does_not_double_count(spark, landing, odd_data):
    messages = make_feeds(seed=1)["canal_log"]
    for batch_index in range(2):
        landing.deliver("canal_log", *messages[batch_index::2])
        build_outlet_layers(landing.context, ShopReader(spark, odd_data))
        landing.forget_last_commits()
    assert_matches_sql(
        landing.warehouse.log(TOTALS_LAYER).read_last(),
        change_feed_to_spu_revenue,
        odd_data,
    )


def make_app_event(**fields: object) -> dict:
    return {
        "message": json.dumps({"common": {"mid": "a", "vc": "1"}, "ts": 0, **fields})
    }


def test_launch_times_include_slow_outliers(spark, landing):
    landing.deliver(
        "app_log",
        *(make_app_event(start={"loading_time": ms}) for ms in (100, 700_000, 800_000)),
    )
    assert app_launch_times(spark, str(landing.folder)).collect() == [
        ("1", 3, 700_000, 800_000, 800_000)
    ]


def test_funnel_includes_steps_with_zero_devices(spark, landing):
    landing.deliver(
        "app_log",
        *(make_app_event(page={"page_id": page}) for page in ("product", "cart")),
    )
    funnel_df = (
        purchase_funnel(spark, str(landing.folder))
        .orderBy("step")
        .select("devices", "share")
    )
    assert funnel_df.collect() == [(1, 1.0), (1, 1.0), (0, 0.0), (0, None)]


def test_backlog_carries_forward_on_days_without_changes(spark, landing):
    status_changes = [(1, "PAID", 6), (2, "CREATED", 7), (2, "CANCELLED", 8)]
    orders = (
        {"id": n, "order_status": status, "operate_time": f"2023-02-0{day} 10:00:00"}
        for n, status, day in status_changes
    )
    landing.deliver("order_info", *orders)
    paid_df = (
        daily_order_backlog(spark, str(landing.folder))
        .filter("order_status = 'PAID'")
        .drop("order_status")
    )
    assert_same_rows(
        paid_df.collect(),
        [("2023-02-06", 1, 0, 1), ("2023-02-07", 0, 0, 1), ("2023-02-08", 0, 0, 1)],
    )


def test_burst_ends_at_below_threshold_minute_or_midnight(spark, tmp_path):
    orders_per_minute = {
        datetime(2023, 2, 6, 23, minute): count
        for minute, count in ((55, 5), (56, 7), (57, 4), (59, 6))
    }
    order_times = [
        time
        for time, count in {**orders_per_minute, datetime(2023, 2, 7): 5}.items()
        for _ in range(count)
    ]
    orders = [
        {"seq": n, "id": n, "recv_time": time, "create_time": str(time)}
        for n, time in enumerate(order_times)
    ]
    bursts_df = flash_sale_bursts(
        spark, write_feeds(tmp_path, {"order_info": orders})
    ).drop("amount")
    expected = [
        ("2023-02-06 23:55:00", 2, 12, 7),
        ("2023-02-06 23:59:00", 1, 6, 6),
        ("2023-02-07 00:00:00", 1, 5, 5),
    ]
    assert_same_rows(bursts_df.collect(), expected)
