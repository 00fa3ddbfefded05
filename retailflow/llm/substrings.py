"""Deduplicate passages across documents by iteratively doubling the window length.

Two documents can share a long window of words only if they share the shorter
windows within it. The search starts with short windows, keeps the positions where
they repeat, and checks only those positions at twice the length, until it reaches
the full length or no candidates remain.

Only a candidate's *anchor*, the short window with the smallest hash (its minimizer),
is looked up. Identical passages have the same anchor, so no duplicate is missed.
Adjacent candidates share anchors, so the first level shuffles about one hash per twenty words.

Each level runs one aggregation to determine the *owner* of each hash. A window is
a duplicate in any document that does not own it. No join uses the hash as its key, so
a passage found in a third of the corpus costs only one row per task. The full corpus
is shuffled once; later levels shuffle only the documents that still have candidates.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, size

from retailflow.llm.tasks import (
    flatten,
    unflatten,
    map_texts,
    ragged_indices,
    run_bounds,
    checkpoint_to_storage,
)
from retailflow.llm.words import (
    VERBATIM,
    isin_hashes,
    split_words,
    hash_with_tags,
    to_utf8_bytes,
    window_hashes,
)

# Candidates are the windows starting at zero-based word indices ``starts[i] <= word < stops[i]``.
_CANDIDATE_SCHEMA = "doc_id long, text string, starts array<long>, stops array<long>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, first_length: int = 13
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim using 64-bit hashes.
    Matching uses the original input, and repeats within a single document are kept.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    the ``removed`` word ranges, and the remaining ``text`` with its original
    formatting. Null text is treated as empty. Rows with a null id are excluded
    from matching and keep all their words.

    :param first_length: window length of the first level. Affects performance only.
    """
    if min(window, first_length) < 1:
        raise ValueError("windows must hold at least one word")
    docs = docs.select(col("doc_id").cast("long"), "text")
    resolved = [docs.filter("doc_id IS NULL")]
    candidates = docs.filter("doc_id IS NOT NULL")
    length = first_length
    while length < window and not candidates.isEmpty():
        pruned = checkpoint_to_storage(
            _prune_candidates(candidates, length, window).withColumn(
                "open", size("starts") > 0
            ),
            partition_by="open",
        )
        resolved.append(pruned.filter("NOT open").drop("open"))
        candidates = pruned.filter("open").drop("open")
        length = 2 * length
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    annotated = reduce(
        union_by_name, resolved, _prune_candidates(candidates, window, window)
    )
    schema = "doc_id long, n_words long, n_removed long, removed array<struct<start long, stop long>>, text string"
    return map_texts(annotated, partial(_remove_spans, window=window), schema)


def _prune_candidates(candidates: DataFrame, length: int, window: int) -> DataFrame:
    """Run one pruning level, dropping candidates whose anchor is owned by their document.

    A short window has an owner only if it appears in exactly one document.
    A full-length window is owned by the document with the smallest id.
    """
    anchors = map_texts(
        candidates,
        partial(_emit_anchor_hashes, length=length, window=window),
        "doc_id long, hash long",
    )
    owners = anchors.groupBy("hash").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
    )
    if length < window:
        owners = owners.filter("doc_id = last_id")
    # The collected list is bounded: a document owns at most one hash per word.
    owned_hashes = (
        owners.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("hash").alias("owned"))
    )
    drop_owned = partial(_drop_owned_candidates, length=length, window=window)
    return map_texts(
        candidates.join(owned_hashes, "doc_id", "left"), drop_owned, _CANDIDATE_SCHEMA
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _anchors(
    batch: pa.RecordBatch, length: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each candidate's row index, start position and minimum hash over its windows of ``length`` words."""
    words = split_words(batch["text"], VERBATIM)
    if "starts" in batch.column_names:
        range_rows, starts = flatten(batch["starts"])
        range_indices, offsets = ragged_indices(flatten(batch["stops"])[1] - starts)
        rows = range_rows[range_indices]
        positions = starts[range_indices] + offsets
    else:
        rows, positions = ragged_indices(np.maximum(words.counts - window + 1, 0))
    min_hashes = _sliding_minimum(
        window_hashes(words.hashes(), length), window - length + 1
    )
    return rows, positions, min_hashes[words.bounds[rows] + positions]


def _emit_anchor_hashes(batch: pa.RecordBatch, length: int, window: int) -> dict:
    rows, _, anchors = _anchors(batch, length, window)
    run_starts = run_bounds(hash_with_tags(anchors, rows))[:-1]
    return {
        "doc_id": batch["doc_id"].take(rows[run_starts]),
        "hash": anchors[run_starts].view(np.int64),
    }


def _drop_owned_candidates(batch: pa.RecordBatch, length: int, window: int) -> dict:
    """Drop candidates whose anchor is owned by their document."""
    rows, positions, anchors = _anchors(batch, length, window)
    owner_rows, owned_hashes = flatten(batch["owned"])
    keys = hash_with_tags(anchors, rows)
    key_bounds = run_bounds(keys)
    is_repeated = np.repeat(
        ~isin_hashes(keys[key_bounds[:-1]], hash_with_tags(owned_hashes, owner_rows)),
        np.diff(key_bounds),
    )
    rows = rows[is_repeated]
    positions = positions[is_repeated]
    range_bounds = run_bounds(
        hash_with_tags(positions - np.arange(len(positions)), rows)
    )
    return {
        "doc_id": batch["doc_id"],
        "text": batch["text"],
        "starts": unflatten(
            rows[range_bounds[:-1]], positions[range_bounds[:-1]], len(batch)
        ),
        "stops": unflatten(
            rows[range_bounds[:-1]], positions[range_bounds[1:] - 1] + 1, len(batch)
        ),
    }


def _covered_word_ranges(
    starts: list[int], stops: list[int], window: int
) -> list[tuple[int, int]]:
    """Convert ranges of window starts to the word ranges they cover, merging overlapping or adjacent ranges."""
    spans: list[tuple[int, int]] = []
    for start, stop in zip(starts, stops):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, stop + window - 1))
    return spans


def _remove_spans(batch: pa.RecordBatch, window: int) -> dict:
    words = split_words(batch["text"], VERBATIM)
    texts = to_utf8_bytes(batch["text"])
    ranges = zip(batch["starts"].to_pylist(), batch["stops"].to_pylist())
    removed = [
        _covered_word_ranges(starts or [], stops or [], window)
        for starts, stops in ranges
    ]
    for row, spans in enumerate(removed):
        word_offset, byte_offset = words.bounds[row], words.text_starts[row]
        keep_starts = [
            0,
            *(words.ends[word_offset + stop - 1] - byte_offset for _, stop in spans),
        ]
        keep_stops = [
            *(words.starts[word_offset + start] - byte_offset for start, _ in spans),
            None,
        ]
        texts[row] = b"".join(
            texts[row][keep_start:keep_stop]
            for keep_start, keep_stop in zip(keep_starts, keep_stops)
        )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": [sum(stop - start for start, stop in spans) for spans in removed],
        "removed": removed,
        "text": pa.array(texts, pa.binary()).view(pa.string()),
    }
