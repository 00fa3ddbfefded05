"""Connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from retailflow.operators.lookups import lookup
from retailflow.operators.sizes import fits_broadcast
from retailflow.session import materialize


def _assign_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Point each node at its lowest-hash neighbour, then pick the lower-hash of the next two hops as ``leader``.

    Following two hops collapses a star graph, such as one formed by a shared device, in a single iteration.
    """

    def hash_expr(node_col: str) -> str:
        # A string seed is not inlined in the generated code, so all iterations can reuse that code.
        return f"xxhash64({node_col}, '{seed}')"

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    pointers = symmetric_edges.groupBy("node").agg(
        expr(f"min_by(neighbour, {hash_expr('neighbour')}) AS near")
    )
    # There are at most two nodes per edge.
    two_hops = lookup(
        pointers,
        pointers.toDF("near", "far"),
        "near",
        spread="node",
        fits=fits_broadcast(edges, edges),
    )
    return materialize(
        two_hops.selectExpr(
            "node", f"if({hash_expr('near')} < {hash_expr('far')}, near, far) AS leader"
        )
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, then drop self-loops and duplicate edges."""
    relabelled = edges
    for endpoint, other in (("a", "b"), ("b", "a")):
        relabelled = lookup(
            relabelled,
            representatives.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            spread=other,
            how="inner",
            keys_from=edges,
        )
    contracted = relabelled.filter("new_a != new_b").selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )
    return materialize(contracted.distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with its ``component``, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration
    merges nodes into representatives chosen by a reseeded hash and removes a constant
    fraction of them, so even a long chain converges in a logarithmic number of iterations.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(_assign_representatives(edges, seed=len(mappings)))
        edges = _contract_edges(edges, mappings[-1])

    components = next_mapping = mappings.pop()
    for mapping in reversed(mappings):
        resolved = components.toDF("leader", "component")
        merged = lookup(
            mapping,
            resolved,
            "leader",
            spread="node",
            fits=fits_broadcast(next_mapping),
        )
        components = merged.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
        next_mapping = mapping
    return materialize(components.toDF("node", "component"))
