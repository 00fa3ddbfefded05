from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from retailflow.llm.forest import LSHForest
from retailflow.llm.near_duplicates import drop_near_duplicates, jaccard_join
from tests.comparison import assert_same_rows
from tests.event_log import recorded
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_random_words, words_of


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    def get_shingles(text):
        words = [word.encode().lower() for word in words_of(text)]
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingles = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    cluster_ids, link_counts = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        if shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            merged_ids = {cluster_ids[a], cluster_ids[b]}
            cluster_ids = {
                doc_id: min(merged_ids) if label in merged_ids else label
                for doc_id, label in cluster_ids.items()
            }
    return [(doc_id, cluster_ids[doc_id], link_counts[doc_id]) for doc_id in shingles]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate near-duplicates around the threshold, a long revision chain, exact duplicates and a shared passage."""
    rng = random.Random(1)
    original = generate_random_words("original", 120)
    chain_words = generate_random_words("road", 400)

    def replace_random_words(count):
        positions = rng.sample(range(len(original)), count)
        return [
            f"x{rng.random()}" if position in positions else word
            for position, word in enumerate(original)
        ]

    texts = [
        *(replace_random_words(i % 4) for i in range(60)),
        *(chain_words[start : start + 100] for start in range(0, 300, 10)),
        *(original[:40] + generate_random_words(i, 30) for i in range(40)),
        *(generate_random_words("edge", size) for size in (54, 44, 43)),
        *(generate_random_words("book", size) for size in (100_000, 95_000)),
        *(
            ["Two", "words"],
            ["two", "\nWORDS"],
            ["two", "words", "more"],
            ["la"] * 9,
            ["la"] * 90,
        ),
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    doc_rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    return [*doc_rows, doc_rows[0], doc_rows[1], (None, texts[0])]


def test_jaccard_join_matches_brute_force(spark, rows):
    assert_same_rows(
        jaccard_join(documents(spark, rows)).collect(),
        brute_force_near_duplicates(rows),
    )


def test_splitting_large_groups_into_blocks_preserves_link_counts(
    spark_without_broadcasts, rows
):
    assert_same_rows(
        jaccard_join(documents(spark_without_broadcasts, rows), block=1).collect(),
        brute_force_near_duplicates(rows),
    )


def test_shuffle_is_linear_for_large_near_duplicate_cluster(spark, tmp_path):
    template = " ".join(generate_random_words("template", 100))
    count = 3000
    docs_df = documents(
        spark, [(doc_id, f"{template} page{doc_id}") for doc_id in range(count)]
    )
    with recorded(spark, tmp_path / "log") as metrics:
        assert jaccard_join(docs_df, block=4).groupBy(
            "class_id", "n_links"
        ).count().collect() == [(0, count - 1, count)]
    assert metrics.rows_shuffled < 100 * count


@pytest.mark.parametrize("own_words, linked", [(12, True), (13, False), (30, False)])
def test_shuffle_is_linear_for_templated_pages(spark, tmp_path, own_words, linked):
    """Two pages with 96 shared shingles and 12 unique shingles each are exactly at the Jaccard threshold."""
    template = generate_random_words("template", 100)
    count = 2000
    pages = [
        " ".join(template + [f"{word}of{page}" for word in range(own_words)])
        for page in range(count)
    ]
    with recorded(spark, tmp_path / "log") as metrics:
        actual = jaccard_join(documents(spark, enumerate(pages)), block=4).collect()
    assert_same_rows(
        actual,
        [(page, 0, count - 1) if linked else (page, page, 0) for page in range(count)],
    )
    assert metrics.rows_shuffled < 250 * count


def test_shuffle_is_linear_for_long_revision_chain(spark, tmp_path):
    """Each revision matches two on either side; the first three also match many near-duplicates of the first."""
    num_revisions = 2000
    num_copies = 5000
    chain_words = generate_random_words("road", 9000, vocabulary=10**6)
    texts = [" ".join(chain_words[4 * i : 4 * i + 104]) for i in range(num_revisions)]
    texts += [f"{texts[0]} page{i}" for i in range(num_copies)]
    link_counts = [
        min(i, 2) + min(num_revisions - 1 - i, 2) + num_copies * (i < 3)
        for i in range(num_revisions)
    ]
    link_counts += [num_copies - 1 + 3] * num_copies
    with recorded(spark, tmp_path / "log") as metrics:
        actual = jaccard_join(documents(spark, enumerate(texts)), block=8).collect()
    assert_same_rows(
        actual, [(doc_id, 0, count) for doc_id, count in enumerate(link_counts)]
    )
    assert metrics.rows_shuffled < 250 * len(texts)


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs_df = documents(spark, [(3, "a b"), (2, "a b"), (4, None), (None, "a b")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.collect(), docs_df.filter("doc_id IS DISTINCT FROM 3").collect()
    )


def test_prefixes_are_shortened_to_meet_target_recall():
    assert [
        LSHForest(recall=recall).shortest_prefix
        for recall in (0.9, 0.999, 0.9999, 0.999999)
    ] == [8, 6, 5, 3]
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(trees=2).least_agreement


@pytest.mark.parametrize("recall", [0.9, 0.9999])
def test_meets_target_recall_for_pairs_at_threshold(recall):
    forest = LSHForest(recall=recall, trees=24 if recall > 0.9 else 6)
    num_pairs = 2000
    shingles = (
        np.random.default_rng(1).integers(0, 2**63, (num_pairs, 100)).view(np.uint64)
    )
    shingle_sets = np.stack([shingles[:, :90], shingles[:, 10:]], axis=1)
    signatures, nodes = forest.sign(shingle_sets.ravel(), np.arange(2 * num_pairs) * 90)
    shares_node = (nodes[0::2] == nodes[1::2]).any(axis=1)
    signatures_agree = (signatures[0::2] == signatures[1::2]).sum(
        axis=1
    ) >= forest.least_agreement
    assert (shares_node & signatures_agree).mean() >= recall - 4 * np.sqrt(
        recall * (1 - recall) / num_pairs
    )
