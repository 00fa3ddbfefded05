"""Tests for the built-in reports against reference implementations and on empty tables."""

from __future__ import annotations

import hashlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from retailflow.llm import queries, warc
from retailflow.llm.hosts import RULE_COLUMNS, classify_urls
from tests.comparison import assert_same_rows, create_df
from tests.llm.corpus import words_of
from tests.llm.test_personal_data import REFERENCE_RULES, find_reference_spans

EXACT_REPORTS = [
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.frequent_lines,
]
OTHER_REPORTS = [
    queries.near_duplicate_classes,
    queries.toxicity_scores,
    queries.nearest_embeddings,
    queries.source_mix,
    queries.personal_data_spans,
]


@pytest.fixture(scope="module")
def data(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.mark.parametrize("report", EXACT_REPORTS)
def test_report_matches_reference_sql(report, spark, data):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{data}/{name}.parquet'")
        expected = connection.sql(queries.report_sql(report))
        result_df = report(spark, data)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_personal_data_counts_and_hashes_match_reference(spark, data):
    expected = []
    for doc_id, text in (
        queries.read(spark, data, "documents").select("doc_id", "text").collect()
    ):
        spans = find_reference_spans(text)
        counts, serialized = Counter(kind for kind, _, _ in spans), ",".join(
            "{}:{}:{}".format(*span) for span in spans
        )
        expected.append(
            (
                doc_id,
                *(counts[kind] for kind in REFERENCE_RULES),
                hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    assert_same_rows(
        queries.personal_data_spans(spark, data).drop("spans").collect(), expected
    )


def test_source_mix_meets_targets_to_nearest_word(spark, data):
    mix_pdf = queries.source_mix(spark, data).toPandas()
    docs = queries.read(spark, data, "documents").collect()
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == {
        doc.doc_id: len(words_of(doc.text)) for doc in docs
    }
    totals_pdf = mix_pdf.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first")
    )
    assert (abs(totals_pdf.taken - totals_pdf.target) <= 0.5).all() and (
        mix_pdf.taken <= 3 * mix_pdf["size"]
    ).all()
    assert totals_pdf.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert list(totals_pdf.target[:4] / totals_pdf.target.iloc[0]) == pytest.approx(
        [1, 2, 3, 1]
    )


@pytest.mark.parametrize("report", EXACT_REPORTS + OTHER_REPORTS)
def test_empty_tables_produce_no_rows(
    report, spark, data, tmp_path_factory, side_by_side
):
    def check(report):
        empty_dir = tmp_path_factory.mktemp("nothing")
        for name in ("documents", "benchmark", "labels", "embeddings"):
            pq.write_table(
                pq.read_schema(f"{data}/{name}.parquet").empty_table(),
                empty_dir / f"{name}.parquet",
            )
        assert report(spark, str(empty_dir)).collect() == []

    side_by_side(check)


def test_empty_input_produces_no_url_verdicts_or_warc_records(spark, tmp_path):
    pages_df = create_df(spark, "page_id long, url string, bad boolean", [])
    assert (
        classify_urls(pages_df, pages_df, create_df(spark, RULE_COLUMNS, [])).collect()
        == []
    )
    warc.write_archives(
        create_df(spark, warc.RECORD_COLUMNS, []), str(tmp_path / "out")
    )
    assert (
        warc.derive_records(warc.read_archives(spark, str(tmp_path / "out"))).collect()
        == []
    )
