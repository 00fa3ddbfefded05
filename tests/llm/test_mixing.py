from __future__ import annotations

import random
from collections import Counter

import pytest

from retailflow.llm.mixing import (
    capped_targets,
    compute_doc_sizes,
    mixed_documents,
    build_mix_schedule,
    source_sizes,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_random_words, words_of

BLOCK_SIZE = 16
TARGETS = {
    "hot": 1500.4,
    "small": 900.0,
    None: 601.0,
    "wordless": 50.0,
    "unknown": 70.0,
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 150 + ["small"] * 15 + [None] * 40 + ["unwanted"] * 5
    random_rows = [
        (doc_id, " ".join(generate_random_words(doc_id, rng.randrange(50))), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [
        (doc_id, text, "hot") for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=1000)
    ]
    return [
        *random_rows,
        *edge_case_rows,
        (2000, None, "wordless"),
        (None, "no id", "hot"),
        random_rows[0],
        random_rows[151],
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return documents(spark, rows, "doc_id long, text string, source string")


@pytest.fixture(scope="module")
def pieces(docs):
    return build_mix_schedule(compute_doc_sizes(docs), TARGETS, BLOCK_SIZE)


def test_excess_from_capped_sources_is_redistributed_by_weight():
    sizes = {"a": 10, "b": 100, "c": 890, None: 0}
    weights = {"a": 3, "b": 2, "c": 1, None: 1}
    assert capped_targets(sizes, weights, 1000) == {
        "a": 30,
        "b": 300,
        "c": 670,
        None: 0,
    }
    assert capped_targets(sizes, weights, 330) == {"a": 30, "b": 200, "c": 100, None: 0}
    assert capped_targets(sizes, {"a": 1, "b": 0}, 1000) == {
        "a": 30,
        "b": 0,
        "c": 0,
        None: 0,
    }


def test_source_sizes_sorts_by_code_point_and_enforces_max_sources(docs):
    sizes_df = compute_doc_sizes(docs)
    assert list(source_sizes(sizes_df)) == [
        "hot",
        "small",
        "unwanted",
        "wordless",
        None,
    ]
    with pytest.raises(ValueError, match="more than 4 sources"):
        source_sizes(sizes_df, max_sources=4)


def test_schedule_fills_blocks_and_interleaves_sources_proportionally(pieces):
    words_by_slot, source_by_slot = Counter(), {}
    for segment in pieces.orderBy("slot", "offset").collect():
        assert (
            segment.offset == words_by_slot[segment.slot]
            and source_by_slot.setdefault(segment.slot, segment.source)
            == segment.source
        )
        words_by_slot[segment.slot] += segment.length
    assert sorted(set(words_by_slot.values()) - {BLOCK_SIZE}) == sorted(
        [1500 % BLOCK_SIZE, 900 % BLOCK_SIZE, 601 % BLOCK_SIZE]
    )

    source_order = list(source_by_slot.values())
    for source in ("hot", "small", None):
        assert sum(
            count
            for slot, count in words_by_slot.items()
            if source_by_slot[slot] == source
        ) == round(TARGETS[source])
        share = source_order.count(source) / len(source_order)
        assert (
            max(
                abs(source_order[:stop].count(source) - share * stop)
                for stop in range(len(source_order))
            )
            < 3
        )


def test_source_is_exhausted_before_repeating_and_texts_match_schedule(
    docs, rows, pieces
):
    texts = {doc_id: text for doc_id, text, _ in rows}
    samples = mixed_documents(docs, pieces).collect()
    assert all(
        words_of(sample.text) == words_of(texts[sample.doc_id])[: sample.taken]
        for sample in samples
    )
    assert sum(sample.taken for sample in samples) == 3001
    assert sum(sample.text != texts[sample.doc_id] for sample in samples) <= 3
    sample_counts = Counter(
        sample.doc_id for sample in samples if sample.source == "small"
    )
    assert min(sample_counts.values()) >= max(sample_counts.values()) - 1 >= 1
    assert {sample.epoch for sample in samples if sample.source == "hot"} == {0}


def test_schedule_depends_on_seed_but_not_partitioning(docs, pieces):
    assert_same_rows(
        build_mix_schedule(
            compute_doc_sizes(docs.repartition(5)), TARGETS, BLOCK_SIZE
        ).collect(),
        pieces.collect(),
    )
    assert set(
        build_mix_schedule(
            compute_doc_sizes(docs), TARGETS, BLOCK_SIZE, seed=1
        ).collect()
    ) != set(pieces.collect())
