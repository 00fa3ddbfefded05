"""Approximate nearest neighbour search by inner product, using inverted lists (IVF) and adaptive dimension sampling.

Vectors are normalised, randomly rotated, grouped by nearest centroid and stored
in column blocks. After rotation, any subset of dimensions gives an unbiased
sample of the distance between two vectors. A query therefore scans a probed list one
column block at a time, and prunes a candidate as soon as a hypothesis test on
its partial distance indicates that it cannot beat the current top k
(ADSampling; Gao and Long, 2023). The remaining candidates are scored exactly on the original vectors.

Lists are split into shards and queries into batches, both of bounded size. A task scans one
group of a list's shards (a ``band``), so a heavily duplicated vector is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from retailflow.llm.tasks import (
    Batches,
    BatchFunction,
    unflatten,
    map_batches,
    map_groups,
    ragged_indices,
    run_bounds,
    checkpoint_to_storage,
)

_SHARD_VECTORS = 2048
_BAND_SHARDS = 16
_QUERIES_PER_BATCH = 512
_KMEANS_PASSES = 8
_CALIBRATION_QUERIES = 250
# Well above the float32 rounding error of a squared distance between unit vectors.
_EPSILON = 1e-4
# Below this fraction of active pairs, indexing them individually is cheaper than dense matrix multiplication.
_SPARSE_SHARE = 1 / 16


@dataclass(frozen=True)
class Quantizer:
    """Coarse quantizer holding the rotation matrix, the list centroids and the number of lists to probe per query."""

    rotation: np.ndarray
    centroids: np.ndarray
    probes: int

    def turn(self, vectors: np.ndarray) -> np.ndarray:
        return (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.rotation
        ).astype(np.float32)

    def closeness(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each vector to each centroid."""
        return self.turn(vectors) @ self.centroids.T


@dataclass(frozen=True)
class VectorIndex:
    """IVF index of all valid vectors. ``shards`` holds one checkpointed row per shard of an inverted list."""

    quantizer: Quantizer
    list_sizes: np.ndarray
    shards: DataFrame
    block_columns: int

    def search(
        self, queries: DataFrame, k: int = 20, caution: float = 2.1
    ) -> DataFrame:
        """Return the approximate top ``k`` vectors by inner product for each query (``vec_id``, ``embedding``).

        Output columns are ``query_id``, a one-based ``rank``, ``vec_id`` and the exact ``score``;
        ties go to the smaller id. The vector with the query's own id is excluded.
        Queries that :func:`build_index` would reject as invalid produce no rows.

        :param caution: margin, in units of sampling error, by which a partial distance
            must exceed the bound before the candidate is pruned.
        """
        truncated_embedding = F.slice("embedding", 1, len(self.quantizer.rotation))
        valid_queries = _filter_valid_vectors(
            queries.withColumn("embedding", truncated_embedding)
        )
        assigned_queries = checkpoint_to_storage(
            _assign_nearest_lists(
                valid_queries,
                self.quantizer,
                partial(_probe_counts, self.quantizer, self.list_sizes, k),
            )
        )
        scan_fn = partial(
            _scan,
            quantizer=self.quantizer,
            width=self.block_columns,
            k=k,
            caution=caution,
        )
        # Search the nearest lists first to get a tight bound for pruning the rest.
        initial_probes = math.ceil(self.quantizer.probes / 8)
        unbounded = assigned_queries.withColumn("bound", lit(-math.inf))
        initial_results = checkpoint_to_storage(
            _top_k(
                self._probe(unbounded, F.slice("lists", 1, initial_probes), scan_fn), k
            )
        )
        bounds = initial_results.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS bound"
        )
        bounded = assigned_queries.join(bounds, "vec_id", "left").withColumn(
            "bound", coalesce("bound", lit(-math.inf))
        )
        remaining_results = self._probe(
            bounded, F.slice("lists", initial_probes + 1, len(self.list_sizes)), scan_fn
        )
        return _top_k(initial_results.drop("rank").unionByName(remaining_results), k)

    def _probe(
        self, queries: DataFrame, lists: Column, scan_fn: BatchFunction
    ) -> DataFrame:
        """Replicate each query to every band of its probed lists, then scan each (query batch, shard) pair."""
        last_band = _lookup_by_list(
            np.maximum(self.list_sizes - 1, 0) // (_SHARD_VECTORS * _BAND_SHARDS)
        )
        requests = queries.withColumn("list", explode(lists))
        partitioned = requests.withColumn(
            "part",
            _assign_list_partition(
                _count_by_list(requests, self.quantizer), _QUERIES_PER_BATCH
            ),
        )
        replicated = partitioned.withColumn(
            "band", explode(sequence(lit(0), last_band))
        ).repartition("list", "band")
        query_batches = replicated.groupBy("list", "band", "part").agg(
            expr("collect_list(struct(vec_id, vector, bound)) AS pack")
        )
        batch_shard_pairs = query_batches.join(self.shards, ["list", "band"]).select(
            "pack", "ids", "vectors", "columns"
        )
        return map_batches(
            batch_shard_pairs,
            scan_fn,
            "query_id long, vec_id long, score double",
            _single_rows,
        )


def build_index(
    vectors: DataFrame,
    *,
    recall: float = 0.97,
    k: int = 20,
    block_columns: int = 16,
    max_sample: int = 20_000,
    max_lists: int = 1024,
) -> VectorIndex:
    """Build an index over the valid rows of ``vectors`` (``vec_id``, ``embedding``).

    Rows with a null id are dropped, as are vectors that are null, zero or contain a
    null or non-finite component. Duplicate rows are removed, and vectors are
    zero-padded to the length of the longest.

    :param recall: target recall of the true top ``k`` on the sample, used to calibrate the number of probes.
    :param block_columns: number of dimensions scanned between pruning tests.
    :param max_sample: maximum number of vectors, sampled by id hash, collected to fit the centroids.
    :param max_lists: cap on the number of lists, which grows with the square root of the vector count.
        Every task holds all centroids. For billions of vectors, raise it together with ``max_sample``.
    """
    valid_vectors = checkpoint_to_storage(_filter_valid_vectors(vectors))
    num_vectors, dimensions = valid_vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    sample = (
        valid_vectors.orderBy(xxhash64("vec_id"), "vec_id")
        .limit(max_sample)
        .toArrow()["vector"]
        .combine_chunks()
    )
    num_lists = max(1, min(math.isqrt(num_vectors) // 2, max_lists, len(sample)))
    quantizer = _fit_quantizer(_to_matrix(sample, dimensions), num_lists, recall, k)

    def build_shard(batch: pa.RecordBatch) -> dict:
        raw_vectors = _to_matrix(batch["vector"], dimensions)
        blocks = _column_blocks(quantizer.turn(raw_vectors), block_columns)
        return {
            "list": batch["list"][:1],
            "band": [batch["part"][0].as_py() // _BAND_SHARDS],
            "ids": [batch["vec_id"].to_numpy().tobytes()],
            "vectors": [raw_vectors.tobytes()],
            "columns": [[block.tobytes() for block in blocks]],
        }

    assigned_vectors = checkpoint_to_storage(
        _assign_nearest_lists(valid_vectors, quantizer, lambda order: 1).selectExpr(
            "vec_id", "vector", "lists[0] AS list"
        )
    )
    list_sizes = _count_by_list(assigned_vectors, quantizer)
    partitioned = assigned_vectors.withColumn(
        "part", _assign_list_partition(list_sizes, _SHARD_VECTORS)
    ).withColumn("shard", xxhash64("list", "part"))
    schema = "list int, band long, ids binary, vectors binary, columns array<binary>"
    shards = checkpoint_to_storage(
        map_groups(partitioned, "shard", build_shard, schema, order="vec_id")
    )
    return VectorIndex(quantizer, list_sizes, shards, block_columns)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
    all_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return typed.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(vector, x -> x != 0)"
    ).distinct()


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    matrix[ragged_indices(vectors.value_lengths().to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _column_blocks(matrix: np.ndarray, width: int) -> list[np.ndarray]:
    return [
        np.ascontiguousarray(matrix[:, start : start + width])
        for start in range(0, matrix.shape[1], width)
    ]


def _fit_quantizer(
    sample: np.ndarray, num_lists: int, recall: float, k: int
) -> Quantizer:
    """Fit spherical k-means on the sample and calibrate the number of probes to reach ``recall`` on it."""
    dimensions = sample.shape[1]
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(dimensions, dimensions))
    )[0]
    if len(sample) <= k + 1:
        return Quantizer(rotation, np.ones((1, dimensions), np.float32), 1)
    rotated = Quantizer(rotation, np.empty(0), 0).turn(sample)
    centroids = rotated[:num_lists]
    for _ in range(_KMEANS_PASSES):
        sums = centroids.copy()
        np.add.at(sums, (rotated @ centroids.T).argmax(axis=1), rotated)
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), _EPSILON
        )

    similarities = rotated @ centroids.T
    scores = sample[-_CALIBRATION_QUERIES:] @ sample.T
    np.fill_diagonal(scores[:, -_CALIBRATION_QUERIES:], -np.inf)
    neighbour_lists = similarities.argmax(axis=1)[
        np.argpartition(-scores, k, axis=1)[:, :k]
    ]
    probe_ranks = (
        np.argsort(
            np.argsort(-similarities[-_CALIBRATION_QUERIES:], axis=1, kind="stable"),
            axis=1,
        )
        + 1
    )
    num_probes = np.quantile(
        np.take_along_axis(probe_ranks, neighbour_lists, axis=1),
        recall,
        method="higher",
    )
    return Quantizer(rotation, centroids, int(num_probes))


def _probe_counts(
    quantizer: Quantizer, list_sizes: np.ndarray, k: int, order: np.ndarray
) -> np.ndarray:
    """Return each query's probe count, raised above the default if its lists hold fewer than ``k`` other vectors."""
    insufficient_probes = np.count_nonzero(
        np.cumsum(list_sizes[order], axis=1) <= k, axis=1, keepdims=True
    )
    return np.maximum(insufficient_probes + 1, quantizer.probes)


def _assign_nearest_lists(
    vectors: DataFrame,
    quantizer: Quantizer,
    count_fn: Callable[[np.ndarray], np.ndarray | int],
) -> DataFrame:
    """Add the nearest ``lists``, nearest first. ``count_fn`` maps each vector's list ranking to the number to keep."""

    def assign_lists(batch: pa.RecordBatch) -> dict:
        similarities = quantizer.closeness(
            _to_matrix(batch["vector"], len(quantizer.rotation))
        )
        order = np.argsort(-similarities, axis=1, kind="stable").astype(np.int32)
        rows, ranks = np.nonzero(
            np.broadcast_to(np.arange(order.shape[1]) < count_fn(order), order.shape)
        )
        lists = unflatten(rows, order[rows, ranks], len(batch))
        return {"vec_id": batch["vec_id"], "vector": batch["vector"], "lists": lists}

    return map_batches(
        vectors,
        assign_lists,
        f"vec_id long, vector {dict(vectors.dtypes)['vector']}, lists array<int>",
    )


def _count_by_list(df: DataFrame, quantizer: Quantizer) -> np.ndarray:
    """Collect the row count of each list. The result size is bounded by the number of centroids."""
    counts = dict(df.groupBy("list").count().collect())
    return np.array(
        [counts.get(list_id, 0) for list_id in range(len(quantizer.centroids))]
    )


def _lookup_by_list(values: np.ndarray) -> Column:
    return lit(values)[col("list")]


def _assign_list_partition(row_counts: np.ndarray, target_size: int) -> Column:
    """Hash each list's rows into partitions of at most roughly ``target_size`` rows."""
    return pmod(xxhash64("vec_id"), _lookup_by_list(-(-row_counts // target_size)))


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _single_rows(batches: Batches) -> Batches:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = (-2 * left) @ right.T
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    return distances


def prune_candidate_pairs(
    query_blocks: list[np.ndarray],
    shard_blocks: list[np.ndarray],
    radii: np.ndarray,
    caution: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) pairs whose partial squared distances pass every test against ``radii``."""
    dimensions_scanned = np.cumsum([block.shape[1] for block in query_blocks])
    # Once all dimensions are scanned the distance is exact, so the test reduces to a plain comparison.
    limits = np.minimum(
        dimensions_scanned
        / dimensions_scanned[-1]
        * (1 + caution / np.sqrt(dimensions_scanned)) ** 2,
        1,
    ).astype(np.float32)
    steps = zip(query_blocks, shard_blocks, limits)
    distances = np.zeros_like(radii)
    active = np.ones(radii.shape, bool)
    for queries, candidates, limit in steps:
        distances += _squared_distances(queries, candidates)
        active &= distances <= limit * radii
        if np.count_nonzero(active) < _SPARSE_SHARE * active.size:
            break
    rows, columns = np.nonzero(active)
    distances = distances[rows, columns]
    radii = radii[rows, columns]
    for queries, candidates, limit in steps:
        distances += np.square(queries[rows] - candidates[columns]).sum(axis=1)
        active = distances <= limit * radii
        rows = rows[active]
        columns = columns[active]
        distances = distances[active]
        radii = radii[active]
    return rows, columns


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute exact scores in chunks of a few thousand pairs. Identical vectors get bitwise identical scores."""
    chunks = np.array_split(np.arange(len(rows)), 1 + len(rows) // _SHARD_VECTORS)
    return np.concatenate(
        [
            (queries[rows[chunk]] * vectors[columns[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )


def _scan(
    meeting: pa.RecordBatch, quantizer: Quantizer, width: int, k: int, caution: float
) -> dict:
    """Return a shard's top ``k`` vectors for each query in a batch, pruning against the query's score bound."""
    query_batch = meeting["pack"].flatten()
    dimensions = len(quantizer.rotation)
    query_ids = query_batch.field("vec_id").to_numpy()
    bounds = query_batch.field("bound").to_numpy().copy()
    queries = _to_matrix(query_batch.field("vector"), dimensions)
    ids = np.frombuffer(meeting["ids"][0].as_py(), np.int64)
    vectors = np.frombuffer(meeting["vectors"][0].as_py()).reshape(len(ids), -1)
    shard_blocks = [
        np.frombuffer(block, np.float32).reshape(len(ids), -1)
        for block in meeting["columns"][0].as_py()
    ]
    query_blocks = _column_blocks(quantizer.turn(queries), width)

    # Seed missing bounds from the nearest candidates on the first block. One of them may be the query's own vector.
    unbounded = np.flatnonzero(np.isinf(bounds))
    seed_pairs = np.empty(0, np.int64)
    if len(unbounded) and len(ids) > 2 * k:
        partial_distances = _squared_distances(
            query_blocks[0][unbounded], shard_blocks[0]
        )
        seed_pairs = (
            unbounded[:, None] * len(ids)
            + np.argpartition(partial_distances, 2 * k, axis=1)[:, : 2 * k]
        ).ravel()
        scores = _inner_products(queries, vectors, *np.divmod(seed_pairs, len(ids)))
        bounds[unbounded] = np.sort(scores.reshape(-1, 2 * k), axis=1)[:, k - 1]

    # An inner product reaches the bound if and only if the unit vectors are within this squared distance.
    cosines = np.outer(
        bounds / np.linalg.norm(queries, axis=1), 1 / np.linalg.norm(vectors, axis=1)
    )
    radii = np.float32(2 + _EPSILON) - 2 * np.clip(cosines, -2, 2).astype(np.float32)
    rows, columns = prune_candidate_pairs(query_blocks, shard_blocks, radii, caution)
    rows, columns = np.divmod(
        np.union1d(rows * len(ids) + columns, seed_pairs), len(ids)
    )
    not_self_match = query_ids[rows] != ids[columns]
    rows = rows[not_self_match]
    columns = columns[not_self_match]
    scores = _inner_products(queries, vectors, rows, columns)
    order = np.lexsort((-scores, rows))
    top_indices = order[ragged_indices(np.diff(run_bounds(rows)))[1] < k]
    return {
        "query_id": query_ids[rows[top_indices]],
        "vec_id": ids[columns[top_indices]],
        "score": scores[top_indices],
    }
