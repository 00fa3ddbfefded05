"""Pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the output of the previous stage, and the
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All
stages except the last preserve their input columns. Null and empty texts, rows
without an id and duplicate rows pass the filters like any clean document; the
mixing stage only includes documents with an id and at least one word.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from retailflow.llm import mixing
from retailflow.llm.decontamination import drop_contaminated
from retailflow.llm.lines import remove_frequent_lines
from retailflow.llm.near_duplicates import drop_near_duplicates
from retailflow.llm.queries import read, cyclic_weight_targets, toxicity_model
from retailflow.llm.tasks import checkpoint_to_storage
from retailflow.llm.toxicity import drop_toxic
from retailflow.session import build_session


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and drop documents left blank as a result."""
    cleaned_df = remove_frequent_lines(docs).filter(
        (col("n_dropped") == 0) | col("text").rlike(r"\S")
    )
    updated_columns = {"text": col("text"), "n_chars": length("text")}
    columns = {name: col("original")[name] for name in docs.columns}
    for name in updated_columns.keys() & columns.keys():
        columns[name] = when(col("n_dropped") > 0, updated_columns[name]).otherwise(
            columns[name]
        )
    return cleaned_df.select(*(expr.alias(name) for name, expr in columns.items()))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def reject_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per document occurrence, with its position in the training order."""
    doc_sizes = mixing.compute_doc_sizes(docs)
    return mixing.mixed_documents(
        docs,
        mixing.build_mix_schedule(
            doc_sizes, cyclic_weight_targets(mixing.source_sizes(doc_sizes))
        ),
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", reject_benchmark_text),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to shared storage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data",
        help="the folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="a new folder for the mix, in the order of training"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).orderBy(
        "slot", "offset"
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
