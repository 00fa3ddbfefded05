from __future__ import annotations

import math

import numpy as np
import pytest

from retailflow.llm.neighbours import build_index, prune_candidate_pairs
from retailflow.llm.queries import nearest_embeddings, read
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def recall(result_df, ids: np.ndarray, vectors: np.ndarray, k: int = 20) -> float:
    """Return mean recall@k against brute-force search, asserting that scores are exact and ranks are ordered."""
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    recalls = []
    for query_id, neighbours in (
        result_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        scores = (vectors.astype(float) * vectors[index_by_id[query_id]]).sum(axis=1)
        assert np.allclose(
            neighbours.score,
            scores[[index_by_id[vec_id] for vec_id in neighbours.vec_id]],
            rtol=1e-12,
        )
        assert (
            list(neighbours["rank"]) == list(range(1, k + 1))
            and neighbours.score.is_monotonic_decreasing
        )
        expected_ids = [
            vec_id for vec_id in ids[np.lexsort((ids, -scores))] if vec_id != query_id
        ][:k]
        recalls.append(len(set(expected_ids) & set(neighbours.vec_id)) / k)
    assert len(recalls) == np.count_nonzero(ids % 20 == 0)
    return np.mean(recalls)


def test_recall_on_sample_embeddings(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    embeddings_pdf = read(spark, data_dir, "embeddings").toPandas()
    assert (
        recall(
            nearest_embeddings(spark, data_dir),
            embeddings_pdf.vec_id.to_numpy(),
            np.stack(embeddings_pdf.embedding),
        )
        >= 0.9
    )


def test_clustered_vectors_need_few_probes_despite_varying_norms_and_duplicates(
    spark_without_broadcasts,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 48))[rng.integers(40, size=7500)] + 0.3 * rng.normal(
        size=(7500, 48)
    )
    vectors = (vectors * rng.uniform(0.5, 2, (7500, 1))).astype(np.float32)
    vectors[::3] = vectors[0] * 2
    vectors_df = documents(
        spark_without_broadcasts, enumerate(vectors.tolist()), VECTOR_SCHEMA
    )
    index = build_index(vectors_df, max_sample=2000)
    assert index.quantizer.probes < len(index.quantizer.centroids) / 2
    assert index.shards.selectExpr(
        "sum(length(ids)) / 8", "max(length(ids)) / 8 < 2500"
    ).first() == (7500, True)
    assert (
        recall(
            index.search(vectors_df.where("vec_id % 20 = 0")), np.arange(7500), vectors
        )
        >= 0.9
    )


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (4, [-3.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = documents(
        spark, [*rows, *enumerate(invalid_vectors, start=10)], VECTOR_SCHEMA
    )
    result_df = build_index(vectors_df).search(
        vectors_df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert_same_rows(
        result_df.collect(), [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -3.0)]
    )


def test_small_index_probes_extra_lists_to_return_k_neighbours(spark):
    vectors = np.random.default_rng(1).normal(size=(64, 8)).astype(np.float32)
    vectors_df = documents(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df, recall=0.01)
    assert index.quantizer.probes == 1 and index.list_sizes.min() < 20
    assert index.search(vectors_df).count() == 64 * 20


@pytest.mark.parametrize("caution, survives", [(0.5, False), (10.0, True)])
def test_prunes_candidates_on_leading_dimensions(caution, survives):
    query = [np.zeros((1, 4), np.float32)] * 4
    candidate = [np.zeros((1, 4), np.float32)] * 4
    candidate[0] = np.full((1, 4), 0.45, np.float32)
    rows, _ = prune_candidate_pairs(
        query, candidate, np.ones((1, 1), np.float32), caution
    )
    assert bool(len(rows)) == survives
