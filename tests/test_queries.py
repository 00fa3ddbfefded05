"""Test each catalog query against its reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from retailflow.catalog import QUERIES
from retailflow.check_sql import check_sql
from tests.comparison import assert_matches_sql
from tests.event_log import UNWANTED_OPERATORS

EXACT_QUERIES = [name for name, query in QUERIES.items() if check_sql(query)]


def assert_scalable_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert [operator for operator in UNWANTED_OPERATORS if operator in plan] == []


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Check the physical plan of every intermediate Parquet write, including those in streaming micro-batches."""
    original_write = DataFrameWriter.parquet

    def write_with_plan_check(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        yield


def matches_sql(spark, data_dir):
    def check_query(name):
        result_df = QUERIES[name](spark, str(data_dir))
        assert_scalable_plan(result_df)
        assert_matches_sql(result_df, QUERIES[name], str(data_dir))

    return check_query


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_on_sample_feeds(name, spark, sample_data, side_by_side):
    side_by_side(matches_sql(spark, sample_data / "sf0.01"))


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_on_edge_cases_with_salted_joins(
    name, spark_without_broadcasts, odd_data, side_by_side
):
    side_by_side(matches_sql(spark_without_broadcasts, odd_data))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_feeds(name, spark, empty_data, side_by_side):
    def check_query(name):
        if name in EXACT_QUERIES:
            matches_sql(spark, empty_data)(name)
        else:
            assert QUERIES[name](spark, empty_data).isEmpty()

    side_by_side(check_query)
