"""Test the table operators against brute-force results on skewed data, where one key has a third of the rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from retailflow.operators.baskets import (
    co_occurrence_rank,
    frequent_pairs,
    partner_counts,
)
from retailflow.operators.graphs import connected_components
from retailflow.operators.lookups import lookup
from retailflow.operators.regions import with_region
from retailflow.operators.sequences import (
    after,
    as_of_join,
    before,
    with_running_aggregates,
    cumulative_aggregate,
)
from retailflow.operators.sizes import broadcast_limit
from retailflow.operators.versions import earliest, latest
from retailflow.sources.schemas import SCHEMAS
from tests.comparison import assert_same_rows, create_df


def generate_skewed_keys(
    num_rows: int, num_keys: int, seed: int = 0
) -> list[int | None]:
    rng = random.Random(seed)
    return [
        0 if index % 3 == 0 else rng.choice([None, *range(num_keys)])
        for index in range(num_rows)
    ]


@pytest.fixture(params=["spark", "spark_without_broadcasts"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def spark_with_all_tasks(spark):
    """Return a session with AQE and automatic broadcast joins disabled, so small inputs shuffle like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def compute_max_task_share(df, count_col: str) -> float:
    partition_counts = dict(
        df.groupBy(spark_partition_id()).agg(F.count(count_col)).collect()
    )
    return max(partition_counts.values()) / sum(partition_counts.values())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_matches_plain_join(spark, how):
    fact_df = create_df(
        spark, "id int, key int", enumerate(generate_skewed_keys(600, 40))
    )
    dim_df = create_df(
        spark,
        "key int, name string",
        [(key, f"name {key}") for key in [None, *range(30)]],
    )
    salted_df = lookup(fact_df, dim_df, "key", spread="id", how=how, fits=False)
    assert_same_rows(salted_df.collect(), fact_df.join(dim_df, "key", how).collect())


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_lookup_distributes_hot_key(spark_with_all_tasks, hot_key):
    ids_df = spark_with_all_tasks.range(30_000)
    fact_df = ids_df.selectExpr("id", f"if(id % 3 = 0, {hot_key}, id) AS key")
    assert (
        compute_max_task_share(
            lookup(fact_df, ids_df.toDF("key"), "key", spread="id"), "id"
        )
        < 1 / 4
    )


def test_running_aggregates_distribute_rows_with_same_key_and_time(
    spark_with_all_tasks,
):
    df = spark_with_all_tasks.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "0 AS at"
    )
    numbered_df = with_running_aggregates(
        df, ["key"], ["at"], number=cumulative_aggregate(F.sum, lit(1))
    )
    assert compute_max_task_share(numbered_df, "number") < 1 / 4
    assert numbered_df.selectExpr("count(DISTINCT number)", "max(number)").first() == (
        10_000,
        10_000,
    )


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("10MB", 10 << 20), ("1g", 1 << 30), ("512b", 512)],
)
def test_broadcast_limit_uses_session_config(spark, setting, limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    assert broadcast_limit(session) == limit


def test_version_ordering_sorts_nulls_first(spark):
    df = create_df(
        spark,
        "id int, time string, seq int",
        [(1, None, 9), (1, "a", 2), (1, "a", 1), (None, "b", 3)],
    )
    assert_same_rows(
        latest(df, ["id"], ["time", "seq"]).collect(), [(1, "a", 2), (None, "b", 3)]
    )
    assert_same_rows(
        earliest(df, ["id"], ["time", "seq"]).collect(), [(1, None, 9), (None, "b", 3)]
    )


def test_null_in_latest_version_overwrites_earlier_value(spark):
    df = create_df(spark, "id int, price double, seq int", [(1, 2.5, 1), (1, None, 2)])
    assert_same_rows(latest(df, ["id"], ["seq"]).collect(), [(1, None, 2)])


def test_latest_deduplicates_before_shuffle(spark, capsys):
    latest(
        spark.range(100).selectExpr("id % 3 AS key", "id", "string(id) AS text"),
        ["key"],
        ["id"],
    ).explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("hot_key", [0, None])
def test_running_aggregates_match_brute_force(spark_with_all_tasks, hot_key):
    spark = spark_with_all_tasks
    rng = random.Random(1)
    keys = [key or hot_key for key in generate_skewed_keys(400, 60)]
    rows = [(key, ts, rng.choice([None, 1, 5, -2])) for ts, key in enumerate(keys)]
    result_df = with_running_aggregates(
        create_df(spark, "key int, at int, value int", rows),
        ["key"],
        ["at"],
        sum_so_far=cumulative_aggregate(F.sum, "value"),
        previous=before(F.max, "at"),
        lowest_to_come=after(F.min, "value"),
    )

    def compute_expected_row(key, ts, value):
        key_rows = [row for row in rows if row[0] == key]
        prefix = [v for _, t, v in key_rows if t <= ts and v is not None]
        suffix = [v for _, t, v in key_rows if t > ts and v is not None]
        previous_ts = max((t for _, t, _ in key_rows if t < ts), default=None)
        return (
            key,
            ts,
            value,
            sum(prefix) if prefix else None,
            previous_ts,
            min(suffix, default=None),
        )

    assert_same_rows(result_df.collect(), [compute_expected_row(*row) for row in rows])


def test_as_of_join_selects_highest_version_at_or_before_fact_time(
    spark_with_all_tasks,
):
    spark = spark_with_all_tasks
    rng = random.Random(2)
    facts = [
        (fact_id, key, rng.randrange(50))
        for fact_id, key in enumerate(generate_skewed_keys(300, 50))
    ]
    versions = [
        (key, rng.randrange(50), seq)
        for seq, key in enumerate(generate_skewed_keys(90, 50, seed=1))
    ]
    history_df = create_df(spark, "key int, at int, seq int", versions)
    joined_df = as_of_join(
        create_df(spark, "id int, key int, at int", facts), history_df, ["key"], "at"
    )

    def get_expected_seq(key, ts):
        return max(
            (seq for k, t, seq in versions if key is not None and k == key and t <= ts),
            default=None,
        )

    assert_same_rows(
        joined_df.collect(), [(*fact, get_expected_seq(*fact[1:])) for fact in facts]
    )


def test_region_lookup_uses_matching_ip_range_with_highest_start(any_spark):
    rng = random.Random(3)
    starts = rng.sample(range(400_000), 40)
    ranges = [
        (start, start + rng.choice([0, 64, 70_000]), rng.choice([None, str(start)]))
        for start in starts
    ]
    addresses = [
        max(bound + offset, 0)
        for low, high, _ in ranges
        for bound in (low, high)
        for offset in (-1, 0, 1)
    ]
    df = create_df(
        any_spark,
        "number bigint, ip string",
        [(a, ".".join(map(str, a.to_bytes(4)))) for a in addresses],
    )
    ranges_df = create_df(any_spark, SCHEMAS["ip_ranges"], ranges)

    def get_expected_region(address):
        matching_ranges = [
            ip_range for ip_range in ranges if ip_range[0] <= address <= ip_range[1]
        ]
        return (max(matching_ranges)[2] if matching_ranges else None) or "unknown"

    result_df = with_region(df, "ip", ranges_df, spread="number").drop("ip")
    assert_same_rows(
        result_df.collect(),
        [(address, get_expected_region(address)) for address in addresses],
    )


def test_connected_components_handles_long_chain_and_star(any_spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, node) for node in range(1001, 1080)]
    edges_df = create_df(
        any_spark,
        "a int, b int",
        [*chain, *star, (2000, 2001), (2001, 2000), (3000, 3000)],
    )
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    components = sorted(map(sorted, nodes_by_component.values()))
    assert components == [
        list(range(151)),
        list(range(1000, 1080)),
        [2000, 2001],
        [3000],
    ]


@pytest.fixture
def baskets() -> list[set[int]]:
    """Return small baskets skewed toward item 0, single-item baskets, and three large baskets."""
    rng = random.Random(4)
    small_baskets = [
        {rng.choice([0, rng.randrange(30)]) for _ in range(rng.randint(1, 5))}
        for _ in range(80)
    ]
    return [
        *small_baskets,
        {98},
        *(set(rng.sample(range(40), size)) for size in (20, 30, 40)),
    ]


def make_baskets_df(spark, baskets):
    return create_df(
        spark,
        "basket int, item int",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_includes_large_baskets(spark, baskets, min_baskets):
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    ]
    assert_same_rows(
        frequent_pairs(make_baskets_df(spark, baskets), min_baskets, large=4).collect(),
        expected,
    )


def test_partner_counts_deduplicates_pairs(spark, baskets):
    expected = Counter(
        item
        for item, _ in {pair for basket in baskets for pair in permutations(basket, 2)}
    )
    assert_same_rows(
        partner_counts(make_baskets_df(spark, baskets), large=4).collect(),
        list(expected.items()),
    )


def test_co_occurrence_rank_matches_pagerank_on_explicit_graph(any_spark, baskets):
    edge_weights = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    out_weights = Counter(item for item, _ in edge_weights.elements())
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(3):
        previous_scores = scores
        scores = dict.fromkeys(out_weights, 0.15 / len(out_weights))
        for (source, target), weight in edge_weights.items():
            scores[target] += (
                0.85 * previous_scores[source] * weight / out_weights[source]
            )
    assert_same_rows(
        co_occurrence_rank(make_baskets_df(any_spark, baskets), 3, 0.85).collect(),
        list(scores.items()),
    )
