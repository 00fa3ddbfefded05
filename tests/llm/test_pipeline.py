"""End-to-end tests for the corpus pipeline. All documents, including the toxic ones, are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from retailflow.llm.queries import read
from retailflow.llm.tasks import checkpoint_to_storage
from tests.comparison import create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_random_words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "All rights reserved"


def write_tables(
    spark, data_dir, texts: dict, toxic_ids: set[int], benchmark_items: list[str]
) -> str:
    sources = ["a", "b", None]
    rows = [
        (doc_id, text, None, sources[(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": documents(spark, rows + rows[-1:], DOCUMENT_SCHEMA),
        "labels": create_df(
            spark,
            "doc_id long, toxic int",
            [(doc_id, int(doc_id in toxic_ids)) for doc_id in texts],
        ),
        "benchmark": create_df(
            spark, "item_id long, text string", enumerate(benchmark_items)
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    question = " ".join(generate_random_words("question", 12))
    toxic_ids = set(range(40))
    texts = {None: "no id", **dict(enumerate(EDGE_CASE_TEXTS, start=300))}
    texts |= {
        doc_id: " ".join(generate_random_words(doc_id, 100))
        + " dunderhead" * (doc_id in toxic_ids)
        for doc_id in range(200)
    }
    texts |= {doc_id: f"{texts[doc_id]}\n{FOOTER}" for doc_id in range(50, 70)}
    texts |= {
        70: FOOTER,
        80: texts[75],
        81: texts[75] + " more",
        90: f"{texts[90]} {question}",
    }
    data_dir = write_tables(spark, tmp_path, texts, toxic_ids, [question])

    docs_df, remaining_ids = read(spark, data_dir, "documents"), set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, {70}, {80, 81}, {90}]
    ):
        docs_df, remaining_ids = (
            checkpoint_to_storage(stage(spark, docs_df, data_dir)),
            remaining_ids - removed_ids,
        )
        assert docs_df.dtypes == read(spark, data_dir, "documents").dtypes
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids
    for row in docs_df.collect():
        assert row.text == (
            texts[row.doc_id] and texts[row.doc_id].removesuffix(f"\n{FOOTER}")
        )
        assert (row.n_chars, row.original) == (len(row.text or ""), "original")

    mix_pdf = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).toPandas()
    word_counts = mix_pdf.groupby("source", dropna=False).taken.sum()
    assert set(mix_pdf.doc_id) <= remaining_ids and list(
        word_counts / word_counts.sum()
    ) == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=1e-3)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, {}, set(), [])
        ).collect()
        == []
    )
