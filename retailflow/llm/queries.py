"""Predefined reports, each applying one operator with its default settings to the tables in a directory.

Texts and lists are reported as SHA-256 digests, so two runs over a corpus can be
compared without storing another copy. If a report can be expressed in plain SQL,
the reference query is in ``sql/<report>.sql`` and the tests compare the results.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    trim,
)

from retailflow.llm import mixing
from retailflow.llm.decontamination import find_contamination
from retailflow.llm.lines import remove_frequent_lines
from retailflow.llm.near_duplicates import jaccard_join
from retailflow.llm.neighbours import build_index
from retailflow.llm.personal_data import RECOGNIZERS, find_personal_data
from retailflow.llm.substrings import remove_repeated_passages
from retailflow.llm.tasks import local_table
from retailflow.llm.toxicity import (
    REJECT_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from retailflow.sources.tables import table_path

_COUNTED_KINDS = ("email", "ip", "card", "phone")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def report_sql(report: Callable) -> str | None:
    """Return a report's DuckDB reference query, or None if it has no exact expected result."""
    path = Path(__file__).parent / "sql" / f"{report.__name__}.sql"
    return path.read_text() if path.exists() else None


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard_join(read(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a classifier on two thirds of the labels, holding out the rest for evaluation."""
    return train_toxicity(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").filter(~_is_held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, whether it would be rejected, and whether it is in the holdout set."""
    scores = score_toxicity(
        read(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= REJECT_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word sequences that appear in an earlier document."""
    deduplicated = remove_repeated_passages(read(spark, data_dir, "documents"))
    normalised_text = trim(regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are in a 10-gram shared with a benchmark item, and which items match."""
    return find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def cyclic_weight_targets(
    sizes: dict[mixing.Source, int],
) -> dict[mixing.Source, float]:
    """Compute targets for a mix the size of its input, weighting sources in order 1, 2, 3, 1, 2, 3 and so on."""
    return mixing.capped_targets(
        sizes, dict(zip(sizes, cycle((1, 2, 3)))), sum(sizes.values())
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, including repeats, using :func:`cyclic_weight_targets`."""
    doc_sizes = mixing.compute_doc_sizes(read(spark, data_dir, "documents"))
    source_sizes = mixing.source_sizes(doc_sizes)
    targets = cyclic_weight_targets(source_sizes)
    sampled = (
        mixing.build_mix_schedule(doc_sizes, targets)
        .groupBy("doc_id")
        .agg(F.sum("length").alias("taken"))
    )
    rows = [(source, size, targets[source]) for source, size in source_sizes.items()]
    sources = broadcast(
        local_table(spark, rows, "name string, source_size long, target double")
    )
    enriched = doc_sizes.join(sources, col("source").eqNullSafe(col("name"))).join(
        sampled, "doc_id", "left"
    )
    return enriched.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the four basic kinds."""
    docs = read(spark, data_dir, "documents")
    kind_order = array_position(
        lit([recognizer.kind for recognizer in RECOGNIZERS]), col("kind")
    )
    span = struct(
        kind_order,
        "start",
        "kind",
        concat_ws(":", "kind", "start", "end").alias("label"),
    )
    spans_by_doc = (
        find_personal_data(docs)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(span)).alias("found"))
    )

    def get_labels(*kinds: str) -> Column:
        return coalesce(F.filter("found", lambda x: x.kind.isin(*kinds)).label, array())

    return (
        docs.select("doc_id")
        .join(spans_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *(
                F.size(get_labels(kind)).cast("long").alias(f"n_{kind}")
                for kind in _COUNTED_KINDS
            ),
            sha2(array_join(get_labels(*_COUNTED_KINDS), ","), 256).alias(
                "base_sha256"
            ),
            concat_ws(",", "found.label").alias("spans"),
        )
    )


def frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing lines that appear in ten or more documents."""
    cleaned = remove_frequent_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )
