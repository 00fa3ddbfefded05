"""Tests that evaluate the models on held-out weeks, against simple baselines, and on synthetic feeds."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from retailflow.models.automation import (
    SIGNALS,
    automated_device_detection,
    behaviour_events,
    dau_without_automated_devices,
    classify_devices,
)
from retailflow.models.buyers import buyer_segments, repeat_purchase_model
from retailflow.models.campaigns import (
    campaign_channel_quality,
    latest_device_labels,
    scripted_device_model,
)
from retailflow.models.demand import category_demand_forecast, next_week_profile
from retailflow.models.recommendations import recommend, sku_recommendations
from retailflow.sources.tables import read_table
from tests.comparison import assert_same_rows, create_df, run_sql_with_views
from tests.landing import NOON
from tests.odd_feeds import to_epoch_ms, make_feeds, write_feeds

PURCHASES_SQL = """
    SELECT DISTINCT user_id, sku_id FROM current_lines d JOIN dated_orders o ON o.id = d.order_id
    WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND dt >= '{}' AND dt < '{}'"""


@pytest.fixture
def month(sample_data) -> str:
    return str(sample_data / "sf0.1")


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_repeat_purchase_model_outperforms_order_count_baseline(spark, month):
    users_pdf = repeat_purchase_model(spark, month).toPandas()
    assert compute_roc_auc(
        users_pdf.probability, users_pdf.reordered
    ) >= compute_roc_auc(users_pdf.past_orders, users_pdf.reordered)
    assert (
        (users_pdf.probability - users_pdf.reordered) ** 2
    ).mean() < users_pdf.reordered.var(ddof=0)


def test_repeat_purchase_model_scores_all_past_buyers(spark, odd_data):
    users_df = repeat_purchase_model(spark, odd_data)
    expected_sql = """
        SELECT user_id, count(*) FILTER (dt < '2023-02-22') AS past, bool_or(dt BETWEEN '2023-02-22' AND '2023-02-28')
        FROM dated_orders WHERE user_id IS NOT NULL GROUP BY user_id HAVING past > 0"""
    scored_df = users_df.where("probability BETWEEN 0 AND 1").drop("probability")
    assert_same_rows(scored_df.collect(), run_sql_with_views(expected_sql, odd_data))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_buyer_segments_form_compact_clusters(spark, sample_data, scale):
    users_pdf = buyer_segments(spark, str(sample_data / scale)).toPandas()
    features = np.column_stack(
        [
            users_pdf.recency_days,
            np.log1p(users_pdf.order_count),
            np.log1p(users_pdf.spend.clip(lower=0)),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(users_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[users_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(users_pdf)), users_pdf.segment].sum()
        <= 0.3 * (features**2).sum()
    )


def test_buyer_segments_cover_all_buyers(spark, odd_data):
    expected_sql = """
        SELECT user_id, DATE '2023-03-01' - max(created)::DATE, count(*), coalesce(sum(final_total_amount), 0)
        FROM dated_orders WHERE user_id IS NOT NULL GROUP BY user_id"""
    users_df = (
        buyer_segments(spark, odd_data).where("segment BETWEEN 0 AND 4").drop("segment")
    )
    assert_same_rows(users_df.collect(), run_sql_with_views(expected_sql, odd_data))


def test_demand_forecast_outperforms_category_mean_baseline(spark, month):
    units_sold_sql = """
        SELECT category3_id, dt, coalesce(sum(sku_num), 0)::BIGINT
        FROM current_lines d JOIN dated_orders o ON o.id = d.order_id JOIN current_skus s ON s.id = d.sku_id
        WHERE category3_id IS NOT NULL GROUP BY ALL"""
    units = {
        (category, day): count
        for category, day, count in run_sql_with_views(units_sold_sql, month)
    }
    means = defaultdict(float)
    for (category, day), count in units.items():
        if "2023-02-01" <= day <= "2023-02-21":
            means[category] += count / 21

    forecasts = category_demand_forecast(spark, month).collect()
    holdout_days = [f"2023-02-{day}" for day in range(22, 29)]
    assert_same_rows(
        [row[:3] for row in forecasts],
        [(c, day, units.get((c, day), 0)) for c in means for day in holdout_days],
    )
    total_abs_error = sum(
        abs(row.forecast_units - row.actual_units) for row in forecasts
    )
    assert total_abs_error <= 0.9 * sum(
        abs(means[row.category3_id] - row.actual_units) for row in forecasts
    )


def test_recommendations_outperform_popularity_baseline(spark, month):
    train_purchases = set(
        run_sql_with_views(PURCHASES_SQL.format("1970", "2023-02-22"), month)
    )
    holdout_purchases = set(
        run_sql_with_views(PURCHASES_SQL.format("2023-02-22", "2023-03-01"), month)
    )
    buyer_counts = Counter(sku for _, sku in train_purchases)
    best_sellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline = {
        (user, sku)
        for user in {user for user, _ in train_purchases}
        for sku in islice(
            (sku for sku in best_sellers if (user, sku) not in train_purchases), 10
        )
    }
    recommended = set(
        map(
            tuple,
            sku_recommendations(spark, month).select("user_id", "sku_id").collect(),
        )
    )
    assert len(recommended) == len(baseline) and not recommended & train_purchases
    assert len(recommended & holdout_purchases) >= 1.2 * len(
        baseline & holdout_purchases
    )


def test_recommends_remaining_skus_when_nearly_all_are_purchased(
    spark_without_broadcasts,
):
    all_skus, rng = range(2500), random.Random(1)
    skus_by_user = {1: set(all_skus), 2: set(all_skus) - {7, 1500, 2499}}
    skus_by_user |= {user: set(rng.sample(range(40), 5)) for user in range(3, 30)}
    purchases = [(user, sku) for user, skus in skus_by_user.items() for sku in skus]
    recs_pdf = recommend(
        create_df(spark_without_broadcasts, "user_id bigint, sku_id bigint", purchases),
        top=10,
    ).toPandas()
    for user, skus in skus_by_user.items():
        user_recs_pdf = recs_pdf[recs_pdf.user_id == user].sort_values("rank")
        assert list(user_recs_pdf["rank"]) == list(
            range(1, min(10, len(all_skus) - len(skus)) + 1)
        )
        assert (
            user_recs_pdf.sku_id.is_unique
            and skus.isdisjoint(user_recs_pdf.sku_id)
            and user_recs_pdf.score.is_monotonic_decreasing
        )


@pytest.mark.parametrize(
    "model", [repeat_purchase_model, category_demand_forecast, sku_recommendations]
)
def test_holdout_orders_do_not_leak_into_predictions(
    model, spark, odd_data, tmp_path_factory, side_by_side
):
    def check(model):
        feeds = make_feeds(seed=1)
        holdout_ids = {
            row[0]
            for row in run_sql_with_views(
                "SELECT id FROM dated_orders WHERE dt >= '2023-02-22'", odd_data
            )
        }
        feeds["order_info"] = [
            order for order in feeds["order_info"] if order["id"] not in holdout_ids
        ]
        train_only_dir = write_feeds(tmp_path_factory.mktemp("earlier"), feeds)
        full_df, train_only_df = (
            model(spark, data_dir).drop("reordered", "actual_units")
            for data_dir in (odd_data, train_only_dir)
        )
        assert holdout_ids and not full_df.isEmpty()
        assert_same_rows(full_df.collect(), train_only_df.collect())

    side_by_side(check)


def test_next_week_profile_extrapolates_steep_trend():
    assert next_week_profile(np.repeat([10.0, 20.0, 30.0], 7)) * 20 == pytest.approx(
        [40.0] * 7
    )


def test_scripted_device_model_predicts_holdout_labels(spark, month):
    devices_pdf = (
        scripted_device_model(spark, month)
        .where("held_out AND reviewed_as_script IS NOT NULL")
        .toPandas()
    )
    assert compute_roc_auc(devices_pdf.score, devices_pdf.reviewed_as_script) > 0.85
    assert devices_pdf.reviewed_as_script[devices_pdf.is_script].mean() > 0.8


def test_automation_signals_meet_holdout_precision_and_recall_thresholds(spark, month):
    labels_df = latest_device_labels(read_table(spark, month, "device_reviews")).where(
        "crc32(mid) % 3 = 0"
    )
    devices_pdf = (
        classify_devices(behaviour_events(spark, month, "campaign_log"))
        .join(labels_df, "mid")
        .toPandas()
    )
    assert devices_pdf.reviewed_as_script[devices_pdf.is_automated].mean() > 0.8
    assert devices_pdf.is_automated[devices_pdf.reviewed_as_script].mean() > 0.4


def test_each_campaign_device_is_attributed_to_one_channel(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    channels_pdf = campaign_channel_quality(spark, data_dir).toPandas()
    devices_df = (
        behaviour_events(spark, data_dir, "campaign_log")
        .where("mid != 'mid_0'")
        .select("mid")
        .distinct()
    )
    assert (
        channels_pdf.devices.sum()
        == devices_df.count()
        > channels_pdf.scripted_devices.sum()
        > 0
    )


def test_distinguishes_automated_devices_from_human_traffic(spark, tmp_path):
    rng = random.Random(1)
    start_ms = to_epoch_ms(datetime(2023, 2, 6))

    def make_events(
        mid,
        gaps_ms,
        md=lambda n: "phone",
        uid=lambda n: "1",
        dwell_ms=lambda n: 10 ** (n % 4),
        page=str,
    ):
        return [
            {
                "common": {"mid": mid, "md": md(n), "uid": uid(n)},
                "page": {"page_id": page(n), "during_time": dwell_ms(n)},
                "ts": int(ts),
            }
            for n, ts in enumerate(start_ms + np.cumsum(gaps_ms))
        ]

    def sample_human_gaps(count):
        return [1000 + int(rng.expovariate(1 / 20_000)) for _ in range(count)]

    events = [
        *make_events("person", sample_human_gaps(80)) * 3,
        *make_events("passer-by", [10_000] * 3),
        *make_events("metronome", [10_000 + rng.randrange(100) for _ in range(60)]),
        *make_events("too_fast", [rng.randrange(1, 400) for _ in range(60)]),
        *make_events("fixed_stay", sample_human_gaps(40), dwell_ms=lambda n: 3000),
        *make_events(
            "false_stay", sample_human_gaps(20), dwell_ms=lambda n: 10 ** (6 + n % 2)
        ),
        *make_events("one_page", sample_human_gaps(20), page=lambda n: "home"),
        *make_events("never_sleeps", [3_600_000] * 22),
        *make_events("many_models", sample_human_gaps(10), md=str),
        *make_events("many_accounts", sample_human_gaps(15), uid=str),
    ]
    messages = [*map(json.dumps, events), None, "{"]
    feed = [
        {"seq": seq, "recv_time": NOON, "message": message}
        for seq, message in enumerate(messages)
    ]
    data_dir = write_feeds(tmp_path, {"app_log": feed})

    signals = dict(
        automated_device_detection(spark, data_dir).select("mid", "signals").collect()
    )
    assert signals == {
        "person": "",
        "passer-by": "",
        **{name: name for name in SIGNALS},
    }
    assert_same_rows(
        dau_without_automated_devices(spark, data_dir).collect(),
        [("2023-02-06", 10, 8, 2)],
    )
