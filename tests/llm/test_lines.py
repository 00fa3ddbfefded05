from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from retailflow.llm.lines import LineIndex, line_hashes, remove_frequent_lines
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_random_words


def brute_force_line_deduplication(
    rows: list[tuple], min_documents: int
) -> list[tuple]:
    def normalize(line):
        return line.encode().strip().lower()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if normalize(line) and doc_id is not None:
                doc_ids_by_line[normalize(line)].add(doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None or len(doc_ids_by_line[normalize(line)]) < min_documents
        ]
        result.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return result


@pytest.mark.parametrize("batches", [1, 5])
def test_removes_frequent_lines_regardless_of_batch_count(
    spark_without_broadcasts, batches
):
    rng = random.Random(1)
    line_pool = [
        "Menu",
        " menu\r",
        "\x0bMENU\x0c",
        "menu\u00a0",
        "École",
        "école",
        "",
        " ",
        *map(str, range(25)),
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randrange(1, 12))) for _ in range(60)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "alone\n" * 50,
                "\nmenu\n".join(generate_random_words("book", 30_000)),
            ]
        )
    )
    rows += [rows[0], (None, "menu")]
    result_df = remove_frequent_lines(
        documents(spark_without_broadcasts, rows), batches=batches
    )
    assert_same_rows(
        result_df.drop("original").collect(), brute_force_line_deduplication(rows, 10)
    )


def test_batch_processing_is_cumulative_and_idempotent(spark, tmp_path):
    def process_batch(batch_id, *rows):
        cleaned_df = LineIndex(spark, str(tmp_path), min_documents=2).process(
            documents(spark, rows), batch_id
        )
        return dict(cleaned_df.select("doc_id", "text").collect())

    assert (
        process_batch(0, (1, "footer\nfirst"))
        == process_batch(0, (1, "footer\nfirst"))
        == {1: "footer\nfirst"}
    )
    assert process_batch(1, (2, "second\nFooter")) == {2: "second"}
    assert process_batch(2, (3, "footer\nthird")) == {3: "third"}
    latest_run = LineIndex(spark, str(tmp_path)).runs()[-1]
    assert spark.read.parquet(str(tmp_path / latest_run.name)).count() == 1


def test_full_levels_compact_into_sorted_runs_that_join_without_shuffle(
    spark, tmp_path
):
    index = LineIndex(spark, str(tmp_path), min_documents=5, runs_per_level=2)
    for batch_id in range(5):
        index.add(
            line_hashes(
                documents(
                    spark,
                    [
                        (
                            batch_id,
                            "\n".join(["always", *generate_random_words(batch_id, 50)]),
                        )
                    ],
                )
            ),
            batch_id,
        )
    assert [run[:3] for run in index.runs()] == [(0, 3, 2), (4, 4, 0)]
    for path in Path(tmp_path, index.runs()[0].name).glob("*.parquet"):
        hashes = pq.read_table(path)["hash"].to_pylist()
        assert hashes == sorted(hashes)
    assert index.boilerplate().count() == 1
    plan = spark.sql(
        "EXPLAIN SELECT * FROM {lines}", lines=index.boilerplate()
    ).first()[0]
    assert "SortMergeJoin" in plan and "Exchange" not in plan
