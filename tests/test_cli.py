from __future__ import annotations

import json
from datetime import datetime

import pytest

from retailflow.catalog import QUERIES, STREAM_JOBS, VIEWS
from retailflow.cli import main
from retailflow.streaming.change_split import ROW_TOPICS
from tests.comparison import assert_matches_sql, run_sql_with_views


def test_list_describes_all_queries_and_jobs(capsys):
    main(["list"])
    entries = dict(
        line.strip().split(": ", 1)
        for line in capsys.readouterr().out.splitlines()
        if ": " in line
    )
    assert entries.keys() == {*QUERIES, *STREAM_JOBS}


def test_query_writes_result_to_output_path(spark, odd_data, tmp_path):
    main(
        [
            "query",
            "province_daily_revenue",
            odd_data,
            "--output",
            str(tmp_path / "result"),
        ],
        spark,
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        QUERIES["province_daily_revenue"],
        odd_data,
    )


def test_dau_sql_and_export_commands_read_stream_output(
    spark, odd_data, warehouse, tmp_path, capsys
):
    main(
        [
            "stream",
            warehouse.root,
            "record_daily_devices",
            "--data",
            odd_data,
            "--drain",
        ],
        spark,
    )
    main(["dau", warehouse.root, "2023-02-07"], spark)
    [(device_count,)] = run_sql_with_views(
        "SELECT count(*) FROM device_days WHERE day = '2023-02-07'", odd_data
    )
    assert json.loads(capsys.readouterr().out) == [
        {"id": "dau", "name": "add", "value": str(device_count)}
    ]

    statement = "SELECT count(*) AS devices FROM daily_devices WHERE dt = '2023-02-07'"
    main(
        ["sql", warehouse.root, statement, "--output", str(tmp_path / "answer")], spark
    )
    assert spark.read.parquet(str(tmp_path / "answer")).first().devices == device_count

    main(
        [
            "export-documents",
            warehouse.root,
            "2023-02-07",
            str(tmp_path / "bulk"),
            "daily_devices",
        ],
        spark,
    )
    assert spark.read.text(str(tmp_path / "bulk")).count() == 2 * device_count


def test_drained_jobs_see_upstream_output(spark, odd_data, warehouse):
    ordered_jobs = ["sync_categories", "sync_trademarks", "sync_spus", "sync_skus"]
    main(
        ["stream", warehouse.root, *ordered_jobs, "--data", odd_data, "--drain"], spark
    )
    assert_matches_sql(VIEWS["skus"](warehouse), QUERIES["sku_dim_sync"], odd_data)


def test_first_order_flag_is_independent_of_file_order(spark, landing):
    for order_id, day in ((1, 8), (2, 9), (3, 7)):
        landing.deliver(
            "order_info",
            {"id": order_id, "user_id": 5, "recv_time": datetime(2023, 2, day)},
        )
    options = [f"--data={landing.folder}", "--drain", "--max-files=1"]
    main(["stream", landing.warehouse.root, "flag_orders_on_arrival", *options], spark)
    assert VIEWS["arrival_flags"](landing.warehouse).filter(
        "if_first_order = '1'"
    ).select("id").collect() == [(3,)]


def test_jobs_read_parameters_from_settings_file(spark, odd_data, warehouse, tmp_path):
    settings_path = tmp_path / "jobs.toml"
    command = [
        "stream",
        warehouse.root,
        "split_row_changes",
        "--data",
        odd_data,
        "--drain",
        f"--settings={settings_path}",
    ]
    settings_path.write_text('[split_row_changes]\ntables = ["user_info"]\n')
    main(command, spark)
    assert warehouse.log(ROW_TOPICS).read().select("topic").distinct().collect() == [
        ("ODS_T_USER_INFO",)
    ]

    settings_path.write_text("[split_rows]\n")
    with pytest.raises(ValueError, match="unknown jobs: split_rows"):
        main(command, spark)


def test_watchers_are_counted_from_stored_sketches(
    spark, odd_data, warehouse, tmp_path
):
    main(["summarize-watchers", warehouse.root, odd_data], spark)
    main(
        [
            "watchers",
            warehouse.root,
            "2023-01-01",
            "2023-12-31",
            "--output",
            str(tmp_path / "result"),
        ],
        spark,
    )
    exact_sql = "SELECT cosid, count(DISTINCT uid) FROM watch_records WHERE cosid <> '' GROUP BY cosid"
    assert dict(spark.read.parquet(str(tmp_path / "result")).collect()) == dict(
        run_sql_with_views(exact_sql, odd_data)
    )


# Maps each batch command to a directory it must create. {data} is the feed directory; {out} is a new output directory.
BATCH_COMMANDS = {
    "load-dimensions {out} {data} --today 2023-02-28": "dimensions/skus",
    "merge-user-history {out} {data}": "history/users",
    "repair-sku-names {out}": "reports/sku_name_repairs",
    "outlet-layers {out} {data}": "outlet/daily_product_totals",
    "load-app-events {out} {data}": "events/app",
    "export-player-records {data}/behavior_log.parquet {out}/records --fields uid-cid --files 1": "records",
    "load-player-log {data}/behavior_log.parquet 2023-02-07 played {out}/bad --location {out}/days": "days/dt=20230207",
    "repair-nicknames {data}/behavior_log.parquet {out}/lines": "lines",
    "store-activity {data}/activity_log.parquet {out}/days": "days/dt=20230207",
    "mask-phones {data}/activity_log.parquet {out}/lines": "lines.rejected",
    "load-playbacks {out} {data}/behavior_log.parquet 2023-02-07 --schema played": "tables/playbacks",
    "publish-snapshots {out} {data} 2023-02-07 --schema published": "tables/dim_sku_info/dt=2023-02-07",
    "summarize-customers {out} {data} 2023-02-07 --schema summed": "tables/customers/dt=2023-02-07",
    "erase-accounts {data} {out}/clean": "clean/order_info.parquet",
}


@pytest.mark.parametrize(
    "command", BATCH_COMMANDS, ids=lambda command: command.split()[0]
)
def test_batch_commands_write_output(
    command, spark, odd_data, tmp_path_factory, side_by_side
):
    def check(command):
        output_dir = tmp_path_factory.mktemp(command.split()[0])
        main(
            [arg.format(data=odd_data, out=output_dir) for arg in command.split()],
            spark,
        )
        assert (output_dir / BATCH_COMMANDS[command]).is_dir()

    side_by_side(check)


def test_import_dimension_uses_database_from_settings_file(spark, warehouse, tmp_path):
    url = "jdbc:derby:memory:imported;create=true"
    settings_path = tmp_path / "database.toml"
    settings_path.write_text(f'url = "{url}"\n')
    spark.sql("SELECT 1 AS ID, 'kettle' AS SPU_NAME").write.jdbc(url, "products")
    main(
        [
            "import-dimension",
            warehouse.root,
            str(settings_path),
            "products",
            "spus",
            "--split-by",
            "ID",
        ],
        spark,
    )
    assert VIEWS["spus"](warehouse).collect() == [(1, "kettle")]


def test_lists_directories_superseded_by_compaction(spark, tmp_path, capsys):
    for name in ("load=0-0.job.0", "load=0-1.job.1", "load=2-2.job.2", "_staged"):
        (tmp_path / "writes=0" / name).mkdir(parents=True)
    main(["superseded", str(tmp_path)], spark)
    assert capsys.readouterr().out.split() == [
        str(tmp_path / "writes=0" / "load=0-0.job.0")
    ]
