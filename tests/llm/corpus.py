"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import create_df

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "class_id dropped family hash kind line lines n_words original owned score size start starts token words".split()
EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "one", "墨绿 😀 é\u00a0x \x00"]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(
    seed: object, count: int, vocabulary: int = 5000
) -> list[str]:
    """Sample words uniformly, with replacement, from a synthetic vocabulary."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns to expose column name collisions."""
    return (
        create_df(spark, schema_ddl, rows)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
        .coalesce(3)
    )
