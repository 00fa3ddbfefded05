"""Self-join documents on the Jaccard similarity of their word n-grams.

1. Documents with identical shingle sets are deduplicated into one text.
2. Texts that share an LSH forest node and most of their signature are grouped into candidate clusters (``family``).
3. Exact similarities are computed within each cluster by matrix multiplication.

Pairs are never materialized as rows. For each text, a task emits its match count
and the smallest id in its connected component.

A node or cluster too large for one task is split into blocks that are compared pairwise.
For common kinds of skew, most of those comparisons are skipped and the work is linear.
Texts already in the same cluster need no comparison within a node. The exact bounds in
:mod:`retailflow.llm.bounds` prove that near-identical copies all match and that templated pages do not.
A large but sparse cluster, such as a long chain of revisions, is compared tree by tree.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    substring,
    xxhash64,
)

from retailflow.llm.bounds import find_core_docs, find_dissimilar_docs
from retailflow.llm.crowds import (
    assign_block,
    merge_clusters,
    mark_settled,
    replicate_to_tiles,
    tiling_cost,
)
from retailflow.llm.forest import LSHForest, union_components
from retailflow.llm.shingles import shingle_sets
from retailflow.llm.tasks import (
    flatten,
    unflatten,
    map_groups,
    map_texts,
    run_bounds,
    checkpoint_to_storage,
    exclude_docs,
)
from retailflow.llm.words import mix64
from retailflow.operators.lookups import lookup

# A signature block holds this many times as many rows as a text block. Text blocks are also capped by shingle count.
_SIGNATURES_PER_TEXT = 16
_SHINGLES_PER_BLOCK = 1 << 20
_EMPTY_EARLIER_EXPR = "CAST(array() AS array<long>) AS earlier"


def jaccard_join(
    docs: DataFrame, shingle: int = 5, forest: LSHForest = LSHForest(), block: int = 256
) -> DataFrame:
    """Match documents whose sets of ``shingle``-word n-grams reach the forest's Jaccard similarity threshold.

    Returns one row per ``doc_id``: ``class_id`` is the smallest id in its connected
    component, and ``n_links`` is the number of other documents it matches directly.
    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle`` words forms a single shingle. Null texts and texts without words
    match nothing, and rows with a null id are dropped.

    :param block: number of texts per block when a large cluster is split; a task compares one block with another.
    """
    docs = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    signature_schema = (
        "doc_id long, digest binary, size long, digits binary, nodes array<long>"
    )
    signatures = checkpoint_to_storage(
        map_texts(
            docs,
            partial(_compute_signatures, shingle=shingle, forest=forest),
            signature_schema,
        )
    )
    signature_aggs = [
        any_value(name).alias(name) for name in ("size", "digits", "nodes")
    ]
    unique_texts = checkpoint_to_storage(
        signatures.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *signature_aggs)
    )
    doc_digests = signatures.select("doc_id", "digest").distinct()
    copy_counts = doc_digests.groupBy("digest").agg(count("*").alias("copies"))
    text_stats = checkpoint_to_storage(
        unique_texts.select("digest", "doc_id", "size").join(copy_counts, "digest")
    )

    clusters = _candidate_families(
        docs, unique_texts, shingle, forest, block * _SIGNATURES_PER_TEXT
    )
    candidates = clusters.join(text_stats.drop("digest"), "doc_id")
    matches = _verify_candidates(
        docs,
        candidates,
        unique_texts.select("doc_id", "nodes"),
        shingle,
        forest.threshold,
        block,
    )
    match_stats = merge_clusters(matches).join(
        matches.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id"
    )
    per_text = text_stats.join(match_stats, "doc_id", "left").selectExpr(
        "digest",
        "coalesce(class_id, doc_id) AS class_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    return lookup(
        doc_digests,
        checkpoint_to_storage(per_text),
        "digest",
        spread="doc_id",
        keys_from=signatures,
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 5, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_join` component, preserving all columns."""
    return exclude_docs(
        docs, jaccard_join(docs, shingle, forest).filter("class_id != doc_id")
    )


def _compute_signatures(batch: pa.RecordBatch, shingle: int, forest: LSHForest) -> dict:
    rows, hashes, sizes = shingle_sets(batch["text"], shingle)
    starts = run_bounds(rows)[:-1]
    signatures, nodes = forest.sign(hashes, starts)
    digests = np.stack(
        [
            np.add.reduceat(hash_values, starts)
            for hash_values in (hashes, mix64(hashes))
        ],
        axis=1,
    )
    signature_indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
    return {
        "doc_id": batch["doc_id"],
        "digest": pa.array([digest.tobytes() for digest in digests], pa.binary()).take(
            signature_indices
        ),
        "size": sizes,
        "digits": pa.array(
            [signature.tobytes() for signature in signatures], pa.binary()
        ).take(signature_indices),
        "nodes": unflatten(
            np.repeat(rows[starts], forest.trees), nodes.ravel(), len(batch)
        ),
    }


def _candidate_families(
    docs: DataFrame,
    unique_texts: DataFrame,
    shingle: int,
    forest: LSHForest,
    block: int,
) -> DataFrame:
    """Return the ``family`` of each text with a candidate match. Signatures are shuffled only to shared nodes."""
    doc_nodes = unique_texts.select("doc_id", posexplode("nodes").alias("tree", "node"))
    # Checkpoint the counts so that they are a plain join input and adaptive query execution can split skewed nodes.
    shared_nodes = checkpoint_to_storage(
        doc_nodes.groupBy("node").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    node_members = doc_nodes.join(shared_nodes, "node")

    def find_candidates(tiles: DataFrame) -> DataFrame:
        tiles_by_doc = tiles.groupBy("doc_id").agg(
            expr("collect_list(struct(tree, tile)) AS visits")
        )
        with_signatures = tiles_by_doc.join(unique_texts, "doc_id").select(
            "doc_id", "digits", inline("visits")
        )
        label = substring("digits", col("tree") * forest.depth + 1, lit(forest.depth))
        cluster_fn = partial(_cluster_candidates, forest=forest)
        schema = "doc_id long, root long"
        return map_groups(
            with_signatures.withColumn("label", label),
            "tile",
            cluster_fn,
            schema,
            order="label",
            singly=False,
        )

    block_key = xxhash64("node", assign_block("node", ceil(col("crowd") / block)))
    clusters = checkpoint_to_storage(
        merge_clusters(
            find_candidates(node_members.withColumn("tile", block_key))
        ).toDF("doc_id", "family")
    )
    if shared_nodes.filter(col("crowd") > block).isEmpty():
        return clusters

    skewed_members = checkpoint_to_storage(
        node_members.filter(col("crowd") > block).join(clusters, "doc_id", "left")
    )
    skewed_docs = lookup(
        docs,
        checkpoint_to_storage(skewed_members.select("doc_id").distinct()),
        "doc_id",
        spread=None,
        how="left_semi",
    )
    dissimilar_docs = find_dissimilar_docs(
        skewed_docs, shingle, forest.threshold
    ).withColumn("kind", lit("loner"))
    marked = mark_settled(
        skewed_members.join(dissimilar_docs, "doc_id", "left"),
        "node",
        "kind",
        col("family").cast("string"),
    )
    cross_block_candidates = find_candidates(
        replicate_to_tiles(marked.withColumn("fill", lit(1 / block)), "node")
    )
    return checkpoint_to_storage(
        merge_clusters(cross_block_candidates.union(clusters)).toDF("doc_id", "family")
    )


def _byte_matrix(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(
        len(values), -1
    )


def _cluster_candidates(tiles: pa.RecordBatch, forest: LSHForest) -> dict:
    ids = tiles["doc_id"].to_numpy()
    cluster_indices = forest.climb(
        tiles["tile"].to_numpy(),
        _byte_matrix(tiles["label"]),
        _byte_matrix(tiles["digits"]),
    )
    min_ids = ids.copy()
    np.minimum.at(min_ids, cluster_indices, ids)
    has_candidate = np.bincount(cluster_indices)[cluster_indices] > 1
    return {
        "doc_id": ids[has_candidate],
        "root": min_ids[cluster_indices[has_candidate]],
    }


def _verify_candidates(
    docs: DataFrame,
    candidates: DataFrame,
    nodes: DataFrame,
    shingle: int,
    threshold: float,
    block: int,
) -> DataFrame:
    """Return the number of matching documents (``links``) and the component ``root`` per text and task."""
    block_fraction = least(
        greatest(lit(1 / block), col("size") / _SHINGLES_PER_BLOCK), lit(1)
    )
    weighted_candidates = candidates.select(
        "doc_id", "family", "copies", block_fraction.alias("fill")
    )
    block_counts = checkpoint_to_storage(
        weighted_candidates.groupBy("family").agg(ceil(F.sum("fill")).alias("blocks"))
    )
    members = checkpoint_to_storage(
        lookup(
            docs,
            checkpoint_to_storage(weighted_candidates.join(block_counts, "family")),
            "doc_id",
            spread=None,
            how="inner",
        )
    )

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        projected = tiles.select("tile", "side", "earlier", "doc_id", "copies", "text")
        verify_fn = partial(_verify_tile, shingle=shingle, threshold=threshold)
        return map_groups(
            projected,
            "tile",
            verify_fn,
            "doc_id long, root long, links long",
            order="doc_id",
        )

    single_block = members.filter("blocks = 1").selectExpr(
        "*", "family AS tile", "0Y AS side", _EMPTY_EARLIER_EXPR
    )
    multi_block = members.filter("blocks > 1")
    if multi_block.isEmpty():
        return checkpoint_to_storage(verify_tiles(single_block))
    core_docs = find_core_docs(multi_block, shingle, threshold).withColumn(
        "kind", lit("core")
    )
    dissimilar_docs = find_dissimilar_docs(
        multi_block.join(core_docs, "doc_id", "left_anti"), shingle, threshold
    ).withColumn("kind", lit("loner"))
    classified = (
        multi_block.drop("text")
        .distinct()
        .join(core_docs.union(dissimilar_docs), "doc_id", "left")
    )
    marked = checkpoint_to_storage(
        mark_settled(classified, "family", "kind").join(nodes, "doc_id")
    )
    settled_core = marked.filter("settled AND kind = 'core'")
    core_totals = checkpoint_to_storage(
        settled_core.groupBy("family").agg(
            F.min("doc_id").alias("root"), F.sum("copies").alias("total")
        )
    )
    core_matches = settled_core.join(core_totals, "family").selectExpr(
        "doc_id", "root", "total - copies AS links"
    )
    tiles = replicate_to_tiles(_assign_comparison_groups(marked), "meeting").join(
        multi_block.select("doc_id", "text"), "doc_id"
    )
    return checkpoint_to_storage(
        verify_tiles(single_block.unionByName(tiles, allowMissingColumns=True)).union(
            core_matches
        )
    )


def _assign_comparison_groups(members: DataFrame) -> DataFrame:
    """Assign each member to a cluster-wide comparison group (``meeting``) or, if cheaper, to one group per tree.

    In the per-tree case, whole nodes are hashed into bins of about a quarter block. Two texts may
    share a bin in several trees, so their ``earlier`` bins are tracked to avoid counting a pair twice.
    """
    by_cluster = members.selectExpr(
        "*", "false AS by_tree", "family AS meeting", _EMPTY_EARLIER_EXPR
    )
    binned = members.withColumn(
        "nodes", expr("transform(nodes, node -> pmod(node, 4 * blocks))")
    )
    group_expr = "struct(xxhash64(family, tree, bin) AS meeting, slice(nodes, 1, tree) AS earlier)"
    by_tree = binned.selectExpr(
        "*", "true AS by_tree", f"inline(transform(nodes, (bin, tree) -> {group_expr}))"
    )
    strategies = by_cluster.unionByName(by_tree).drop("nodes", "blocks")
    costs = strategies.groupBy("family", "by_tree", "meeting").agg(
        tiling_cost().alias("cost")
    )
    best_strategy = costs.groupBy("family").agg(
        expr("sum(if(by_tree, cost, -cost)) < 0 AS by_tree")
    )
    return strategies.join(checkpoint_to_storage(best_strategy), ["family", "by_tree"])


def _verify_tile(tile: pa.RecordBatch, shingle: int, threshold: float) -> dict:
    tile = tile.take(run_bounds(tile["doc_id"].to_numpy())[:-1])
    ids, sides, copy_counts = (
        tile[name].to_numpy() for name in ("doc_id", "side", "copies")
    )
    adjacency = (shingle_sets(tile["text"], shingle).similarities() >= threshold) & (
        sides[:, None] + sides == 0
    )
    for bins in (
        flatten(tile["earlier"])[1].reshape(len(ids), len(tile["earlier"][0])).T
    ):
        adjacency &= bins[:, None] != bins
    roots = union_components(np.arange(len(ids)), *np.nonzero(np.triu(adjacency)))
    has_match = adjacency.any(axis=1)
    return {
        "doc_id": ids[has_match],
        "root": ids[roots[has_match]],
        "links": adjacency[has_match] @ copy_counts,
    }
