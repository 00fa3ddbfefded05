"""Fact-to-dimension joins that broadcast small dimensions and otherwise salt hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from retailflow.operators.sizes import (
    fits_broadcast,
    find_hot_keys,
    has_null_key,
    num_shuffle_splits,
)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    *,
    spread: str | None,
    how: str = "left",
    fits: bool | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dimension`` on columns of the same name.

    If the dimension is too large to broadcast, fact rows are first counted per join key to find and salt hot keys.

    :param spread: the ``facts`` column to derive the salt from, which must vary within a key; None disables salting.
    :param fits: whether the dimension may be broadcast, if the caller has a
        better measure of its size than Spark's estimate.
    :param keys_from: a DataFrame with about the same key distribution as ``facts`` that is cheaper to scan.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits is None:
        fits = fits_broadcast(dimension)
    if fits:
        return facts.join(broadcast(dimension), join_keys, how)
    hot_keys = (
        find_hot_keys(facts if keys_from is None else keys_from, join_keys)
        if spread
        else None
    )
    if hot_keys is None:
        return facts.join(dimension, join_keys, how)
    return _salted_join(facts, dimension, join_keys, spread, how, hot_keys)


def enrich(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], *, spread: str
) -> DataFrame:
    """Left-join several dimensions, given as a mapping from join key to DataFrame."""
    enriched = facts
    for join_key, dimension in dimensions.items():
        enriched = lookup(enriched, dimension, join_key, spread=spread, keys_from=facts)
    return enriched


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: list[str],
    spread: str,
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    """Salt the fact rows of each hot key across several tasks and replicate its dimension rows for each salt.

    Adaptive query execution cannot do this when the dimension is itself an
    aggregate, as most are here. The salt is a hash, so task retries are
    deterministic. Facts with a null key match nothing and are distributed across all tasks.
    """
    salts_per_key = coalesce("_pieces", lit(1))
    num_salts = when(
        has_null_key(join_keys), num_shuffle_splits(facts.sparkSession)
    ).otherwise(salts_per_key)
    left = (
        facts.join(hot_keys, join_keys, "left")
        .withColumn("_salt", pmod(xxhash64(spread), num_salts))
        .drop("_pieces")
    )
    all_salts = explode(sequence(lit(0), salts_per_key - 1))
    right = (
        dimension.join(hot_keys, join_keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_pieces")
    )
    return left.join(right, [*join_keys, "_salt"], how).drop("_salt")
