"""Mix sources by target weight, so that any contiguous range of the output also approximates those weights.

Each source's documents are randomly ordered, concatenated, repeated if the source
is too small, and split into blocks with a fixed word count. The mix is a sequence
of slots. Slot ``i`` is assigned to the source whose cumulative weight interval
contains the ``i``-th van der Corput point. A source's ``r``-th slot holds its
``r``-th block. Only ids and sizes are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    lit,
    min_by,
    xxhash64,
)

from retailflow.llm.tasks import (
    local_table,
    map_batches,
    map_texts,
    checkpoint_to_storage,
)
from retailflow.llm.words import VERBATIM, split_words, to_utf8_bytes
from retailflow.operators.sequences import with_running_aggregates, cumulative_aggregate

Source = str | None


def compute_doc_sizes(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``source`` and ``size`` of each document, deduplicated and checkpointed.

    The size is the number of words separated by ASCII whitespace, or 0 for null
    text. A null source is treated as its own source. Rows with a null id are dropped.
    """

    def count_words(batch: pa.RecordBatch) -> dict:
        sizes = split_words(batch["text"], VERBATIM).counts
        return {"doc_id": batch["doc_id"], "source": batch["source"], "size": sizes}

    valid_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(source) AS source", "text"
    ).filter("doc_id IS NOT NULL")
    return checkpoint_to_storage(
        map_texts(
            valid_docs, count_words, "doc_id long, source string, size long"
        ).distinct()
    )


def source_sizes(doc_sizes: DataFrame, max_sources: int = 100_000) -> dict[Source, int]:
    """Return word counts per source in code point order, null last. Raise if there are more than ``max_sources``."""
    totals = (
        doc_sizes.groupBy("source")
        .sum("size")
        .orderBy(asc_nulls_last("source"))
        .limit(max_sources + 1)
        .collect()
    )
    if len(totals) > max_sources:
        raise ValueError(
            f"there are more than {max_sources} sources; group them before giving them weights"
        )
    return dict(totals)


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total_words: int,
    max_epochs: int = 3,
) -> dict[Source, float]:
    """Allocate ``total_words`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed to the other sources by weight. A source without a
    positive weight gets 0. If every source is capped, the targets sum to less than requested.
    """
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_words = Fraction(total_words)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            remaining_words * positive_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining_words -= target
        remaining_weight -= positive_weights[source]
    return targets


def build_mix_schedule(
    doc_sizes: DataFrame,
    targets: Mapping[Source, float],
    block_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Build a schedule that samples each source in :func:`compute_doc_sizes` to its rounded target word count.

    Each row places ``length`` words of ``doc_id``, starting at word ``start``, at
    ``offset`` in the block for ``slot``; ``epoch`` counts the document's earlier
    occurrences. Slots define the order, and their numbering has gaps. Only a source's
    last block may be partial, and only its last document is truncated. The result
    is deterministic for a given ``seed``, regardless of partitioning.
    """
    spark = doc_sizes.sparkSession
    available_words = source_sizes(doc_sizes)
    quotas = {
        source: round(target)
        for source, target in targets.items()
        if available_words.get(source) and target > 0.5
    }
    rows = [
        (source_index, source, available_words[source], quota)
        for source_index, (source, quota) in enumerate(quotas.items())
    ]
    quota_table = local_table(
        spark, rows, "number long, planned string, available long, quota long"
    )

    eligible_docs = doc_sizes.filter("size > 0").join(
        broadcast(quota_table), col("source").eqNullSafe(col("planned"))
    )
    doc_epochs = eligible_docs.withColumn(
        "epoch", expr("explode(sequence(0, int((quota - 1) DIV available)))")
    )
    with_sort_key = doc_epochs.withColumn(
        "draw", xxhash64("doc_id", "epoch", lit(seed))
    ).drop("planned", "available")
    with_offsets = with_running_aggregates(
        checkpoint_to_storage(with_sort_key),
        ["number"],
        ["epoch", "draw", "doc_id"],
        end=cumulative_aggregate(F.sum, "size"),
    )
    within_quota = with_offsets.selectExpr(
        "*", "end - size AS begin", "least(end, quota) AS stop"
    ).filter("begin < quota")
    segments = within_quota.withColumn(
        "rank",
        expr(f"explode(sequence(begin DIV {block_size}, (stop - 1) DIV {block_size}))"),
    )

    slots = _ranked_slots(spark, [-(-quota // block_size) for quota in quotas.values()])
    return segments.join(slots, ["number", "rank"]).selectExpr(
        "slot",
        f"greatest(begin - rank * {block_size}, 0) AS offset",
        "source",
        "doc_id",
        "epoch",
        f"greatest(rank * {block_size} - begin, 0) AS start",
        f"least(stop, (rank + 1) * {block_size}) - greatest(begin, rank * {block_size}) AS length",
    )


def mixed_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the start position and sampled ``text`` of each document occurrence in :func:`build_mix_schedule`."""
    occurrences = schedule.groupBy("doc_id", "epoch", "source").agg(
        F.min("slot").alias("slot"),
        min_by("offset", "slot").alias("offset"),
        F.sum("length").alias("taken"),
    )

    def truncate_texts(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"], VERBATIM)
        word_limits = batch["taken"].to_numpy()
        texts = to_utf8_bytes(batch["text"])
        for row in np.flatnonzero(word_limits < words.counts):
            texts[row] = texts[row][
                : words.ends[words.bounds[row] + word_limits[row] - 1]
                - words.text_starts[row]
            ]
        return dict(
            zip(batch.column_names, batch.columns),
            text=pa.array(texts, pa.binary()).view(pa.string()),
        )

    with_text = (
        docs.select("doc_id", "text")
        .dropna()
        .dropDuplicates(["doc_id"])
        .join(checkpoint_to_storage(occurrences), "doc_id")
    )
    schema = "doc_id long, epoch int, source string, slot long, offset long, taken long, text string"
    return map_texts(with_text, truncate_texts, schema)


def _ranked_slots(spark: SparkSession, block_counts: list[int]) -> DataFrame:
    """Return each used ``slot`` with its source ``number`` and its zero-based ``rank`` within that source.

    The first ``2 ** bits`` van der Corput points, scaled by that number, are the
    bit-reversed slot indices. They form a permutation, so each source gets exactly
    its entry in ``block_counts``. Points beyond the last source are unused.
    """
    cumulative_blocks = np.cumsum(block_counts)
    bits = sum(block_counts).bit_length()

    def assign_sources(batch: pa.RecordBatch) -> dict:
        slots = batch["id"].to_numpy()
        points = np.zeros_like(slots)
        for bit in range(bits):
            points = points << 1 | slots >> bit & 1
        source_indices = np.searchsorted(cumulative_blocks, points, side="right")
        return {
            "slot": slots[source_indices < len(block_counts)],
            "number": source_indices[source_indices < len(block_counts)],
        }

    slots = checkpoint_to_storage(
        map_batches(spark.range(1 << bits), assign_sources, "slot long, number long")
    )
    ranked = with_running_aggregates(
        slots, ["number"], ["slot"], count=cumulative_aggregate(F.sum, lit(1))
    )
    return ranked.selectExpr("slot", "number", "count - 1 AS rank")
