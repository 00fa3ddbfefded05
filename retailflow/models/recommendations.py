"""SKU recommendations using cluster-based collaborative filtering.

Buyers are clustered by label propagation on the bipartite buyer-SKU graph. A SKU's
score for a buyer is its purchase rate in the buyer's cluster, smoothed towards its
purchase rate among all buyers. Buyers are never cross-joined with each other or
with the full catalogue, so the cost scales with the number of purchases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, log, min_by, struct

from retailflow import period
from retailflow.operators.lookups import lookup
from retailflow.operators.sequences import with_running_aggregates, cumulative_aggregate
from retailflow.operators.sizes import num_shuffle_partitions
from retailflow.operators.versions import top_n_per_key
from retailflow.session import materialize
from retailflow.sources.shop import ShopReader

# Smoothing strength: the shop-wide prior counts as this many extra members of every cluster.
_PRIOR_MEMBERS = 10
# Clusters are seeded from SKUs bought by about this share of all buyers: common, but not bought by everyone.
_SEED_SHARE = 0.01
_REFINEMENT_ITERATIONS = 2

_SHOP_LIST = "shop"
_RANKS_PER_BLOCK = 1_000


def _argmax_label(label_col: str, score: Column) -> Column:
    """Return the label with the highest score, breaking ties by the smallest label."""
    return min_by(label_col, struct(-score, label_col))


def _assign_buyers(purchases: DataFrame, sku_votes: DataFrame) -> DataFrame:
    """Assign each buyer to the cluster (``taste``) with the highest total vote from their purchased SKUs."""
    votes = lookup(purchases, sku_votes, "sku_id", spread="user_id", how="inner")
    vote_totals = votes.groupBy("user_id", "taste").agg(
        F.sum("vote").alias("votes"), count("*").alias("owned")
    )
    buyers = vote_totals.groupBy("user_id").agg(
        _argmax_label("taste", col("votes")).alias("taste"),
        F.sum("owned").alias("owned"),
    )
    return materialize(buyers)


def _group_sizes(buyers: DataFrame) -> DataFrame:
    return buyers.groupBy("taste").agg(count("*").alias("members"))


def _group_purchases(
    purchases: DataFrame, buyers: DataFrame, skus: DataFrame
) -> DataFrame:
    """Count buyers per cluster and SKU, and add the cluster size (``members``) and the SKU's overall ``share``."""
    clustered = lookup(
        purchases,
        buyers.select("user_id", "taste"),
        "user_id",
        spread="sku_id",
        how="inner",
    )
    counts = clustered.groupBy("taste", "sku_id").agg(count("*").alias("bought"))
    with_sizes = lookup(
        counts, _group_sizes(buyers), "taste", spread="sku_id", keys_from=buyers
    )
    return materialize(
        lookup(with_sizes, skus, "sku_id", spread="taste", keys_from=purchases)
    )


def _sku_votes(cluster_purchases: DataFrame, buyer_count: int) -> DataFrame:
    """Give each SKU a vote for the cluster that most exceeds its expected purchases, weighted by specificity."""
    excess = col("bought") - col("members") * col("share")
    weight = F.max(excess) / (F.max("share") * buyer_count) * -log(F.max("share"))
    # Integer sums are order-independent, which keeps the clustering deterministic.
    vote = F.round(weight * 1e6).cast("bigint")
    return cluster_purchases.groupBy("sku_id").agg(
        _argmax_label("taste", excess).alias("taste"), vote.alias("vote")
    )


def _cluster_buyers(
    purchases: DataFrame, skus: DataFrame, buyer_count: int
) -> tuple[DataFrame, DataFrame]:
    """Run label propagation and return the buyers' cluster assignments and the purchase counts per cluster."""
    seed_share = max(_SEED_SHARE, _PRIOR_MEMBERS / buyer_count)
    votes = skus.selectExpr(
        "sku_id", "sku_id AS taste", f"share * exp(-share / {seed_share}D) AS vote"
    )
    for _ in range(_REFINEMENT_ITERATIONS + 1):
        buyers = _assign_buyers(purchases, votes)
        cluster_purchases = _group_purchases(purchases, buyers, skus)
        votes = _sku_votes(cluster_purchases, buyer_count)
    return buyers, cluster_purchases


def _ranked_lists(cluster_purchases: DataFrame, skus: DataFrame) -> DataFrame:
    """Rank SKUs by descending ``weight``, per cluster and shop-wide. The rank is returned as ``place``."""
    prior = f"{_PRIOR_MEMBERS} * share"
    weights = cluster_purchases.selectExpr(
        "string(taste) AS list", "sku_id", f"bought + {prior} AS weight"
    ).union(skus.selectExpr(f"'{_SHOP_LIST}'", "sku_id", prior))
    with_sort_key = weights.withColumn("lightness", -col("weight"))
    return with_running_aggregates(
        with_sort_key,
        ["list"],
        ["lightness", "sku_id"],
        place=cumulative_aggregate(F.sum, lit(1)),
    ).drop("lightness")


def _candidates(buyers: DataFrame, rankings: DataFrame, top: int) -> DataFrame:
    """Generate candidates per buyer that include their ``top`` unpurchased SKUs by ``weight``.

    Those must be within the first ``top + owned`` ranks of the cluster or shop-wide
    ranking. Ranks are expanded in blocks to split a buyer with many purchases across tasks.
    """
    requests = buyers.selectExpr(
        "user_id",
        "members",
        f"owned + {top} AS depth",
        f"explode(array(string(taste), '{_SHOP_LIST}')) AS list",
    )
    blocks = requests.selectExpr(
        "*", f"explode(sequence(1, depth, {_RANKS_PER_BLOCK})) AS block"
    )
    ranks = blocks.repartition(
        num_shuffle_partitions(buyers.sparkSession), "user_id", "block"
    ).selectExpr(
        "*",
        f"explode(sequence(block, least(block + {_RANKS_PER_BLOCK - 1}, depth))) AS place",
    )
    candidates = lookup(
        ranks, rankings, ["list", "place"], spread="user_id", how="inner"
    )
    return candidates.groupBy("user_id", "sku_id").agg(
        F.max("weight").alias("weight"), F.max("members").alias("members")
    )


def recommend(purchases: DataFrame, top: int) -> DataFrame:
    """Return each buyer's ``top`` highest-scoring unpurchased SKUs. ``purchases`` must be deduplicated."""
    purchases = materialize(purchases)
    buyer_count = max(purchases.select("user_id").distinct().count(), 1)
    skus = materialize(
        purchases.groupBy("sku_id").agg((count("*") / buyer_count).alias("share"))
    )
    buyers, cluster_purchases = _cluster_buyers(purchases, skus, buyer_count)
    buyers = lookup(buyers, _group_sizes(buyers), "taste", spread="user_id")

    candidates = _candidates(
        buyers, materialize(_ranked_lists(cluster_purchases, skus)), top
    )
    unpurchased = candidates.join(purchases, ["user_id", "sku_id"], "left_anti")
    top_skus = top_n_per_key(unpurchased, ["user_id"], [desc("weight"), "sku_id"], top)
    return top_skus.selectExpr(
        "user_id", "rank", "sku_id", f"weight / (members + {_PRIOR_MEMBERS}) AS score"
    )


def sku_recommendations(
    spark: SparkSession, data_dir: str, cut: date = period.PREDICTED_WEEK, top: int = 10
) -> DataFrame:
    """Recommend ``top`` unpurchased SKUs to each buyer, based on the orders created before ``cut``."""
    sales = ShopReader(spark, data_dir).sales("user_id").filter(col("day") < cut)
    return recommend(sales.select("user_id", "sku_id").dropna().distinct(), top)
