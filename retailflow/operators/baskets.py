"""Exact basket co-occurrence without a quadratic self-join on the largest baskets.

All functions take ``items``: distinct rows of ``basket`` and ``item`` that are
cheap to read more than once. A small basket produces a bounded number of pairs
per row. An item's largest baskets are deferred instead of expanded, and are
only probed for candidate pairs found in other baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, count, desc, expr, lit, xxhash64

from retailflow.functions.numeric import total
from retailflow.operators.lookups import lookup
from retailflow.operators.sizes import broadcast_limit, fits_broadcast
from retailflow.operators.versions import top_n_per_key
from retailflow.session import cached, materialize

LARGE_BASKET_THRESHOLD = 32
_BYTES_PER_SCORE = 32
_STEPS_PER_PLAN = 5
_ROWS_PER_TASK = 250_000


def _large_basket_rows(items: DataFrame, large: int) -> DataFrame:
    """Return the rows of baskets with more than ``large`` items, with the basket ``size`` added."""
    sizes = materialize(
        items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > large)
    )
    return materialize(lookup(items, sizes, "basket", spread="item", how="inner"))


def _largest_baskets_per_item(large_baskets: DataFrame, limit: int) -> DataFrame:
    return materialize(
        top_n_per_key(large_baskets, ["item"], [desc("size"), "basket"], limit).drop(
            "rank"
        )
    )


def _expand_basket_pairs(
    anchors: DataFrame, items: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Pair each row of ``anchors`` with every other item (``partner``) in its basket."""
    partners = items.selectExpr("basket", "item AS partner")
    anchor_items = anchors.select("basket", "item")
    pairs = lookup(
        partners,
        anchor_items,
        "basket",
        spread="partner",
        how="inner",
        keys_from=large_baskets,
    )
    return pairs.filter("item != partner").select("item", "partner")


def _probe_deferred_baskets(
    pairs: DataFrame, deferred: DataFrame, large_baskets: DataFrame, how: str
) -> DataFrame:
    """Join each pair to its item's deferred baskets, then semi- or anti-join on the partner being in the basket."""
    candidates = lookup(
        pairs, deferred.select("item", "basket"), "item", spread="partner"
    )
    basket_items = large_baskets.selectExpr("basket", "item AS partner")
    return candidates.join(basket_items, ["basket", "partner"], how).select(
        *pairs.columns
    )


def frequent_pairs(
    items: DataFrame, min_support: int, large: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return the pairs ``item < partner`` in at least ``min_support`` baskets, with that count as ``together``.

    Items below the minimum support cannot be in a frequent pair and are pruned first. At most
    ``min_support - 1`` baskets are deferred per item, so every frequent pair still occurs in an expanded basket.
    """
    frequent_items = materialize(
        items.groupBy("item").count().filter(col("count") >= min_support).select("item")
    )
    items = materialize(
        lookup(items, frequent_items, "item", spread="basket", how="left_semi")
    )
    pair_key = ("item", "partner")
    large_baskets = _large_basket_rows(items, large)
    deferred = _largest_baskets_per_item(large_baskets, min_support - 1)
    pairs = _expand_basket_pairs(
        items.join(deferred, ["item", "basket"], "left_anti"), items, large_baskets
    )
    counts = materialize(
        pairs.filter("item < partner")
        .groupBy(*pair_key)
        .agg(count("*").alias("together"))
    )
    all_counts = counts.unionByName(
        _probe_deferred_baskets(
            counts, deferred, large_baskets, "left_semi"
        ).withColumn("together", lit(1))
    )
    return (
        all_counts.groupBy(*pair_key)
        .agg(F.sum("together").alias("together"))
        .filter(col("together") >= min_support)
    )


def partner_counts(items: DataFrame, large: int = LARGE_BASKET_THRESHOLD) -> DataFrame:
    """Count the distinct co-occurring items (``partners``) of each item that has any.

    Items in the same set of large baskets share the union of those baskets' items.
    That union is counted once, for a representative item (``proxy``): the size of its largest
    basket plus the additional items in its other large baskets. Small baskets add the remaining partners.
    """
    large_baskets = _large_basket_rows(items, large)
    signature = array(
        *(bit_xor(xxhash64("basket", lit(seed))) for seed in range(2))
    ).alias("baskets")
    signatures = materialize(large_baskets.groupBy("item").agg(signature))
    signature_proxies = signatures.groupBy("baskets").agg(F.min("item").alias("proxy"))
    proxies = materialize(
        lookup(
            signatures,
            signature_proxies,
            "baskets",
            spread="item",
            fits=fits_broadcast(signatures),
        ).drop("baskets")
    )

    largest = _largest_baskets_per_item(large_baskets, 1)

    def find_pairs_outside_largest(
        anchors: DataFrame, basket_items: DataFrame
    ) -> DataFrame:
        return _probe_deferred_baskets(
            materialize(
                _expand_basket_pairs(anchors, basket_items, large_baskets).distinct()
            ),
            largest,
            large_baskets,
            "left_anti",
        )

    proxy_rows = large_baskets.join(largest, ["item", "basket"], "left_anti").join(
        proxies.filter("item = proxy"), "item"
    )
    extra_pairs = materialize(find_pairs_outside_largest(proxy_rows, large_baskets))
    proxy_counts = largest.selectExpr("item AS proxy", "size - 1 AS partners").union(
        extra_pairs.selectExpr("item", "1")
    )
    large_basket_counts = proxies.join(
        materialize(
            proxy_counts.groupBy("proxy").agg(F.sum("partners").alias("partners"))
        ),
        "proxy",
    )

    small_baskets = items.join(large_baskets, ["item", "basket"], "left_anti")
    small_basket_pairs = find_pairs_outside_largest(small_baskets, small_baskets)
    counted_pairs = extra_pairs.toDF("proxy", "partner")
    uncounted_pairs = small_basket_pairs.join(proxies, "item", "left").join(
        counted_pairs, ["proxy", "partner"], "left_anti"
    )
    counts = large_basket_counts.select("item", "partners").union(
        uncounted_pairs.selectExpr("item", "1")
    )
    return counts.groupBy("item").agg(F.sum("partners").alias("partners"))


def co_occurrence_rank(
    items: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Compute each item's PageRank ``score``, with edges weighted by the number of shared baskets.

    The edge list is never built. In each iteration, an item contributes equally to
    each of its baskets and receives the other items' contributions, so the cost
    is linear in the number of rows in ``items``.
    """
    sizes = (
        items.groupBy("basket")
        .agg((count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    linked_items = materialize(
        lookup(
            items,
            sizes,
            "basket",
            spread="item",
            how="inner",
            fits=fits_broadcast(items),
        )
    )
    weights = materialize(
        linked_items.groupBy("item").agg(
            F.sum("others").alias("weight"), count("*").alias("rows")
        )
    )
    item_count, row_count = weights.agg(count("*"), total("rows")).first()
    can_broadcast = item_count * _BYTES_PER_SCORE <= broadcast_limit(items.sparkSession)
    uniform_score = 1 / max(item_count, 1)

    def update_scores(basket_items: DataFrame, scores: DataFrame) -> DataFrame:
        contributions = scores.selectExpr("item", "weight", "score / weight AS stake")
        joined = lookup(
            basket_items,
            contributions,
            "item",
            spread="basket",
            how="inner",
            fits=can_broadcast,
            keys_from=linked_items,
        )
        if can_broadcast:
            # A window is safe here: basket size is bounded by the item count, which is small enough to broadcast.
            joined = joined.selectExpr(
                "*", "sum(stake) OVER (PARTITION BY basket) AS pot"
            )
        else:
            joined = materialize(joined)
            basket_totals = joined.groupBy("basket").agg(F.sum("stake").alias("pot"))
            joined = lookup(
                joined,
                basket_totals,
                "basket",
                spread="item",
                how="inner",
                keys_from=linked_items,
            )
        score_expr = f"{(1 - damping) * uniform_score!r}D + {damping!r}D * sum(pot - stake) AS score"
        return joined.groupBy("item", "weight").agg(expr(score_expr))

    basket_items = linked_items.select("basket", "item")
    if can_broadcast:
        # Partition and sort by basket once to avoid reshuffling these rows in each iteration.
        basket_items = basket_items.repartition(
            row_count // _ROWS_PER_TASK + 1, "basket"
        ).sortWithinPartitions("basket")
    scores = weights.withColumn("score", lit(uniform_score))
    with cached(basket_items):
        for iteration in range(1, num_iterations + 1):
            scores = update_scores(basket_items, scores)
            if (
                iteration == num_iterations
                or iteration % _STEPS_PER_PLAN == 0
                or not can_broadcast
            ):
                scores = materialize(scores)
    return scores.select("item", "score")
