"""Tile groups that are too large for one task to compare pairwise, and merge the per-task clusters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from retailflow.llm.forest import union_components
from retailflow.llm.tasks import flatten, map_batches, checkpoint_to_storage
from retailflow.operators.graphs import connected_components
from retailflow.operators.sizes import fits_broadcast

_OPEN = "sum(if(settled, 0, fill))"
_SETTLED = "sum(if(settled, fill, 0))"


def assign_block(group_col: str, num_blocks: Column | str) -> Column:
    """Hash-partition the members of a group evenly into ``num_blocks`` blocks."""
    return pmod(xxhash64("doc_id", group_col), num_blocks)


def mark_settled(
    members: DataFrame, group_col: str, *label_cols: Column | str
) -> DataFrame:
    """Flag members that have their group's most frequent label as ``settled``.

    Each of ``label_cols`` gives a member a label or null. Members that share a label need not be compared.
    """
    labels = members.select(group_col, explode(array(*label_cols)).alias("name"))
    label_counts = labels.groupBy(group_col, "name").agg(count("name").alias("members"))
    top_labels = checkpoint_to_storage(
        label_counts.groupBy(group_col).agg(
            expr("max_by(name, struct(members, name)) AS commonest")
        )
    )
    is_settled = coalesce(
        array_contains(array(*label_cols), F.col("commonest")), lit(False)
    )
    return members.join(top_labels, group_col).select(
        *members.columns, is_settled.alias("settled")
    )


def replicate_to_tiles(members: DataFrame, group_col: str) -> DataFrame:
    """Split each group into blocks and replicate each member to every ``tile`` (block pair) that includes its block.

    ``fill`` is the fraction of a block that a member occupies. ``settled`` members are not
    compared with each other, so the cost of a mostly settled group is nearly linear in its size.
    ``side`` is 0 when a block is paired with itself; otherwise it distinguishes the two blocks.
    """
    block_counts = members.groupBy(group_col).agg(
        expr(f"if(count(*) > 1, ceil({_OPEN}), 0) AS open_blocks"),
        expr(f"ceil({_SETTLED}) AS settled_blocks"),
    )
    own_block = when(
        F.col("settled"), -1 - assign_block(group_col, "settled_blocks")
    ).otherwise(assign_block(group_col, "open_blocks"))
    other_blocks = expr(
        "explode(sequence(if(settled, 0, -settled_blocks), open_blocks - 1)) AS other"
    )
    replicated = members.join(
        checkpoint_to_storage(block_counts.filter("open_blocks > 0")), group_col
    ).select("*", own_block.alias("own"), other_blocks)
    tile = xxhash64(group_col, least("own", "other"), greatest("own", "other"))
    return replicated.select(
        *members.columns,
        tile.alias("tile"),
        expr("tinyint(signum(own - other)) AS side"),
    )


def tiling_cost() -> Column:
    """Return an aggregate for the data volume, in blocks, that :func:`replicate_to_tiles` would emit for a group."""
    cost_sql = (
        f"{_OPEN} * (ceil({_OPEN}) + ceil({_SETTLED})) + {_SETTLED} * ceil({_OPEN})"
    )
    return expr(f"if(count(*) > 1, {cost_sql}, 0)")


def merge_clusters(local_clusters: DataFrame) -> DataFrame:
    """Merge per-task clusters (``doc_id``, ``root``), using each merged cluster's smallest id as ``class_id``.

    Most documents get the same root from every task, so connected components runs on only a few roots.
    """
    roots = checkpoint_to_storage(
        local_clusters.groupBy("doc_id").agg(
            F.min("root").alias("a"), collect_set("root").alias("all")
        )
    )
    root_edges = checkpoint_to_storage(
        roots.select("a", explode("all").alias("b")).filter("a != b").distinct()
    )
    return roots.join(_resolve_min_roots(root_edges), "a", "left").selectExpr(
        "doc_id", "coalesce(class_id, a) AS class_id"
    )


def _resolve_min_roots(root_edges: DataFrame) -> DataFrame:
    """Map each root ``a`` to its component's smallest root, in a single task if the edges fit in a broadcast."""
    if fits_broadcast(root_edges):
        edges = root_edges.coalesce(1).agg(
            collect_list("a").alias("a"), collect_list("b").alias("b")
        )
        return broadcast(map_batches(edges, _union_roots, "a long, class_id long"))
    components = connected_components(root_edges)
    min_roots = checkpoint_to_storage(
        components.groupBy("component").agg(F.min("node").alias("class_id"))
    )
    return checkpoint_to_storage(
        components.join(min_roots, "component").selectExpr("node AS a", "class_id")
    )


def _union_roots(edges: pa.RecordBatch) -> dict:
    roots, endpoints = np.unique(
        [flatten(col)[1] for col in edges.columns], return_inverse=True
    )
    return {
        "a": roots,
        "class_id": roots[
            union_components(np.arange(len(roots)), *endpoints.reshape(2, -1))
        ],
    }
