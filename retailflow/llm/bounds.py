"""Exact Jaccard similarity bounds that prune pairwise comparisons within large candidate groups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from retailflow.llm.crowds import assign_block
from retailflow.llm.shingles import shingle_sets
from retailflow.llm.tasks import map_groups, map_texts, checkpoint_to_storage

_EPSILON = 1e-9


def find_core_docs(docs: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """Return the ``doc_id`` of documents so close to their ``family`` consensus that any two meet the threshold.

    The bound assumes the worst case: two documents miss different consensus shingles and add
    different extra ones. It holds for any centre set, so the consensus is computed from just
    one of the family's ``blocks``.
    """

    def compute_consensus(block: pa.RecordBatch) -> dict:
        return {
            "family": block["family"][:1],
            "centre": [shingle_sets(block["text"], shingle).consensus()],
        }

    def filter_core_docs(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], shingle)
        centre_sizes = batch["centre"].value_lengths().to_numpy()
        overlap = sets.common_with(batch["centre"])
        missing = centre_sizes - overlap
        extra = sets.sizes - overlap
        return {
            "doc_id": batch["doc_id"].filter(
                (centre_sizes - 2 * missing) / (centre_sizes + 2 * extra) >= threshold
            )
        }

    sample = docs.filter(assign_block("family", "blocks") == 0).select(
        "family", "doc_id", "text"
    )
    centres = checkpoint_to_storage(
        map_groups(
            sample,
            "family",
            compute_consensus,
            "family long, centre array<long>",
            order="doc_id",
        )
    )
    return checkpoint_to_storage(
        map_texts(
            docs.join(centres, "family"), filter_core_docs, "doc_id long"
        ).distinct()
    )


def find_dissimilar_docs(docs: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """Return the ``doc_id`` of documents with so many exclusive shingles that no two can meet the threshold.

    A typical case is pages that share a template but differ in content. A matching pair must share at
    least ``2 * threshold / (1 + threshold)`` of its mean set size, and these documents have too few
    shared shingles to do so.
    """

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        rows, hashes, sizes = shingle_sets(batch["text"], shingle)
        return {
            "doc_id": batch["doc_id"].take(rows),
            "size": sizes[rows],
            "hash": hashes.view(np.int64),
        }

    by_hash = map_texts(
        docs.select("doc_id", "text"),
        explode_shingles,
        "doc_id long, size long, hash long",
    ).groupBy("hash")
    shingle_stats = by_hash.agg(
        F.min("doc_id").alias("doc_id"),
        F.max("doc_id").alias("last_id"),
        F.max("size").alias("size"),
    )
    exclusive_counts = (
        shingle_stats.filter("doc_id = last_id").groupBy("doc_id", "size").count()
    )
    shared_fraction = 1 - col("count") / col("size")
    return checkpoint_to_storage(
        exclusive_counts.filter(
            shared_fraction + _EPSILON < 2 * threshold / (1 + threshold)
        ).select("doc_id")
    )
