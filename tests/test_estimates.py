"""Tests that compare approximate aggregations with exact results."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest

from retailflow.plans.sales import QUANTILES, order_amount_quantiles
from retailflow.plans.watching import (
    rolling_watchers_estimate,
    summarize_watchers,
    estimate_watchers_between,
)
from retailflow.sources.player_log import read_watch_records
from retailflow.streaming.app_activity import (
    DAILY_ESTIMATES,
    dau_estimate_stream,
    estimate_daily_activity,
)
from tests.comparison import run_sql_with_views
from tests.odd_feeds import make_feeds

DAILY_COUNTS_SQL = """
    SELECT day::VARCHAR, count(*), count(DISTINCT mid), count(DISTINCT nullif(doc ->> '$.common.uid', ''))
    FROM app_events GROUP BY day ORDER BY day"""


@pytest.fixture(params=["sample", "odd"])
def data(request, sample_data, odd_data) -> str:
    return odd_data if request.param == "odd" else str(sample_data / "sf0.1")


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def get_expected_daily_counts(data_dir: str) -> list[tuple]:
    daily_counts = run_sql_with_views(DAILY_COUNTS_SQL, data_dir)
    return [
        (day, events, approx_count(devices), approx_count(users))
        for day, events, devices, users in daily_counts
    ]


def test_daily_device_and_user_estimates_are_within_tolerance(spark, data):
    assert sorted(
        map(tuple, dau_estimate_stream(spark, data).collect())
    ) == get_expected_daily_counts(data)


def test_daily_sketches_survive_restarts_and_replays(landing, odd_data):
    messages = make_feeds(seed=1)["app_log"]
    for batch_index in range(3):
        landing.deliver("app_log", *messages[batch_index::3])
        warehouse = landing.run(estimate_daily_activity)
        landing.forget_last_commits()
    assert sorted(
        map(tuple, warehouse.table(DAILY_ESTIMATES).read().collect())
    ) == get_expected_daily_counts(odd_data)


def test_rolling_watcher_estimates_are_within_tolerance(spark, data):
    exact_sql = """
        WITH visits AS (SELECT DISTINCT watch_date, ts // 86400 AS day, cosid, uid FROM watch_records WHERE cosid <> '')
        SELECT d.watch_date, d.cosid, count(DISTINCT uid) FILTER (v.day = d.day), count(DISTINCT uid)
        FROM (SELECT DISTINCT watch_date, day, cosid FROM visits) d
        JOIN visits v ON v.cosid = d.cosid AND d.day - v.day BETWEEN 0 AND 6
        GROUP BY ALL ORDER BY ALL"""
    expected = [
        (*key, approx_count(daily), approx_count(weekly))
        for *key, daily, weekly in run_sql_with_views(exact_sql, data)
    ]
    assert (
        sorted(map(tuple, rolling_watchers_estimate(spark, data).collect())) == expected
    )


def test_date_range_estimate_is_unaffected_by_repeated_sketch_merge(
    spark, warehouse, odd_data
):
    for _ in range(2):
        summarize_watchers(
            read_watch_records(spark, odd_data, "value.cosid"),
            warehouse.during("summarize"),
        )
    exact_sql = """
        SELECT cosid, count(DISTINCT uid) FROM watch_records
        WHERE cosid <> '' AND watch_date BETWEEN '20230206' AND '20230209' GROUP BY cosid"""
    estimates_df = estimate_watchers_between(
        warehouse, date(2023, 2, 6), date(2023, 2, 9)
    )
    assert dict(estimates_df.collect()) == dict(run_sql_with_views(exact_sql, odd_data))


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data):
    amounts_by_province = defaultdict(list)
    amounts_sql = "SELECT province_id, final_total_amount FROM current_orders WHERE final_total_amount IS NOT NULL"
    for province_id, amount in run_sql_with_views(amounts_sql, data):
        amounts_by_province[province_id].append(amount)

    rows = order_amount_quantiles(spark, data).collect()
    assert {row.province_id: row.order_count for row in rows} == {
        key: len(amounts) for key, amounts in amounts_by_province.items()
    }
    for row in rows:
        amounts = amounts_by_province[row.province_id]
        for name, quantile in QUANTILES.items():
            assert row[name] in amounts
            assert sum(amount < row[name] for amount in amounts) <= (
                quantile + 0.005
            ) * len(amounts)
            assert sum(amount <= row[name] for amount in amounts) >= (
                quantile - 0.005
            ) * len(amounts)
