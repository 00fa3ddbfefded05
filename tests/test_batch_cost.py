"""Test that batch cost scales with batch size rather than stored history. The order history is synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from retailflow.catalog import STREAM_JOBS
from retailflow.operators.baskets import partner_counts
from retailflow.session import run_concurrently
from tests.event_log import UNWANTED_OPERATORS, recorded
from tests.landing import NOON, LandingZone

ORDERS_PER_WEEK = 10_000


def prepare_order_history(
    spark: SparkSession, base_dir: Path, job: str, weeks: int
) -> LandingZone:
    """Run a job over ``weeks`` weeks of two-line orders, then stage a small batch with one order arriving a week late."""
    landing = LandingZone(spark, base_dir)
    num_orders = weeks * ORDERS_PER_WEEK
    common_exprs = (
        "-1 - id AS seq",
        f"timestamp_ntz '{NOON}' AS recv_time",
        "id",
        f"'{NOON}' AS create_time",
    )
    spark.range(num_orders).selectExpr(
        *common_exprs, "id DIV 2 AS user_id"
    ).write.parquet(f"{landing.folder}/order_info.parquet")
    lines_df = spark.range(2 * num_orders).selectExpr(
        *common_exprs, "id DIV 2 AS order_id"
    )
    lines_df.write.parquet(f"{landing.folder}/order_detail.parquet")
    landing.run(STREAM_JOBS[job])

    order_ids = [num_orders - ORDERS_PER_WEEK, *range(num_orders, num_orders + 20)]
    batch_orders = [
        {"id": order_id, "create_time": str(NOON)} for order_id in order_ids
    ]
    landing.deliver(
        "order_info",
        *({**order, "user_id": order["id"] // 2} for order in batch_orders),
    )
    landing.deliver(
        "order_detail",
        *(
            {**order, "id": 2 * order["id"], "order_id": order["id"]}
            for order in batch_orders
        ),
    )
    return landing


@pytest.mark.parametrize(
    "job", ["join_orders_and_lines", "publish_order_facts", "total_orders_by_hour"]
)
def test_batch_reads_similar_row_count_with_ten_times_the_history(spark, tmp_path, job):
    landing_zones = run_concurrently(
        spark,
        lambda: prepare_order_history(spark, tmp_path / "young", job, weeks=2),
        lambda: prepare_order_history(spark, tmp_path / "old", job, weeks=20),
    )
    rows_read = []
    for landing in landing_zones:
        with recorded(spark, landing.folder.parent / "log") as metrics:
            landing.run(STREAM_JOBS[job])
        rows_read.append(metrics.rows_read)
        assert "BroadcastHashJoin" in metrics.operators
        assert [
            name
            for name in metrics.operators
            if any(unwanted in name for unwanted in UNWANTED_OPERATORS)
        ] == []
    assert rows_read[1] < 1.5 * rows_read[0] < 3 * ORDERS_PER_WEEK


def test_partner_counts_cost_is_linear_for_two_identical_large_baskets(spark, tmp_path):
    items_df = spark.range(5000).selectExpr(
        "id AS item", "explode(array(1, 2)) AS basket"
    )
    with recorded(spark, tmp_path / "log") as metrics:
        assert partner_counts(items_df).groupBy("partners").count().collect() == [
            (4999, 5000)
        ]
    assert metrics.rows_read + metrics.rows_shuffled < 100 * 5000
