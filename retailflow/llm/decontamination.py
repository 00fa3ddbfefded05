"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus
frequency. A document span that is missing at most ``k`` of these shingles must
contain one of the first ``k + 1``, the window's *prefix*. Only prefix shingles
are therefore joined, and they rarely match by chance. A match determines the
window's position in the document. If the window fits within the document at that
position, the words there are verified against it.

The texts are scanned twice and never shuffled. A size-capped Bloom filter removes
non-matching shingles before the joins, which scale to a benchmark of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    bit_or,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    md5,
    row_number,
    sort_array,
    unhex,
)

from retailflow.llm.tasks import (
    unflatten,
    map_batches,
    map_texts,
    ragged_indices,
    checkpoint_to_storage,
    exclude_docs,
)
from retailflow.llm.words import ALPHANUMERIC, Words, mix64, split_words, window_hashes

_BLOOM_PROBES = 3
_BLOOM_BYTES_PER_TOKEN = 16
_MAX_BLOOM_BYTES = 64 << 20


class _ShingleBloomFilter(NamedTuple):
    """A Bloom filter of shingles, along with their distinct widths in words."""

    bits: Broadcast[np.ndarray]
    widths: list[int]

    def passing(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and hash of each shingle that may be in the filter."""
        hashes = words.hashes()
        words_remaining = words.room
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for width in self.widths:
            tokens = window_hashes(hashes, width)
            positions = np.flatnonzero(
                self._is_set(tokens) & (words_remaining >= width)
            )
            all_set = np.all(
                [self._is_set(probe) for probe in _bloom_hashes(tokens[positions])],
                axis=0,
            )
            matches.append(
                (positions[all_set], tokens[positions[all_set]].view(np.int64))
            )
        return tuple(map(np.concatenate, zip(*matches)))

    def _is_set(self, probe: np.ndarray) -> np.ndarray:
        byte_index, bit_mask = _bit_position(probe, len(self.bits.value))
        return self.bits.value[byte_index] & bit_mask > 0


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    containment: float = 1.0,
    shingle: int = 3,
) -> DataFrame:
    """Find the words in each document that fall within a match of a ``benchmark`` item window.

    Items have an ``item_id`` and a ``text``. A window is ``window`` consecutive
    words of an item, or the whole item if it is shorter. Words are runs of digits,
    letters and non-ASCII characters, with A-Z lower-cased; null text has no words.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, the zero-based
    positions in ``hit_words``, and the sorted distinct ``item_ids``. Items with a null
    id produce hits but are not listed. Documents with a null id have no hits.

    :param containment: the fraction of a window's shingles that must match by position; 1 requires an exact match.
    :param shingle: the number of words per shingle.
    """
    if not (0 < containment <= 1 and 1 <= shingle <= window):
        raise ValueError(
            "containment must lie in (0, 1], and a shingle must fit a window"
        )
    docs = docs.select(col("doc_id").cast("long"), "text")
    item_windows = checkpoint_to_storage(_item_windows(benchmark, window, shingle))
    prefixes = checkpoint_to_storage(_prefix_shingles(docs, item_windows, containment))
    find_candidates = partial(
        _find_candidate_matches, screen=_build_bloom_filter(prefixes), window=window
    )
    scanned = checkpoint_to_storage(
        map_texts(
            docs,
            find_candidates,
            "doc_id long, n_words long, place long, token long, around array<string>",
        )
    )

    candidates = scanned.join(prefixes, "token").withColumn(
        "start", col("place") - col("offset")
    )
    in_bounds = candidates.filter(
        "n_words >= size(words) AND start BETWEEN 0 AND n_words - size(words)"
    )
    span = expr(
        f"slice(around, int(greatest(least(place, {window}) - offset, 0) + 1), size(words))"
    )
    matching_shingles = "filter(sequence(1, shingles), i -> slice(stretch, i, width) = slice(words, i, width))"
    verified = in_bounds.withColumn("stretch", span).filter(
        f"stretch = words OR size({matching_shingles}) >= needed"
    )
    occurrences = checkpoint_to_storage(
        verified.selectExpr(
            "doc_id", "window_id", "start", "start + size(words) - 1 AS last"
        )
    )

    hit_words = occurrences.selectExpr(
        "doc_id", "explode(sequence(start, last)) AS word"
    ).groupBy("doc_id")
    hit_items = (
        occurrences.select("doc_id", "window_id")
        .distinct()
        .join(item_windows, "window_id")
        .groupBy("doc_id")
    )
    return (
        scanned.filter("token IS NULL")
        .join(
            hit_words.agg(sort_array(collect_set("word")).alias("hit")),
            "doc_id",
            "left",
        )
        .join(
            hit_items.agg(sort_array(collect_set("item_id")).alias("ids")),
            "doc_id",
            "left",
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(hit, array()) AS hit_words",
            "coalesce(ids, array()) AS item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents with any :func:`find_contamination` hit, preserving all columns."""
    return exclude_docs(
        docs, find_contamination(docs, benchmark, window).filter("size(hit_words) > 0")
    )


def _item_windows(benchmark: DataFrame, window: int, shingle: int) -> DataFrame:
    """Return one row per item window, with its ``words`` and the hashes (``tokens``) of its ``width``-word shingles."""

    def extract_windows(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"], ALPHANUMERIC)
        rows, offsets = ragged_indices(
            np.maximum(words.counts - window + 1, words.counts > 0)
        )
        starts = words.bounds[rows] + offsets
        sizes = np.minimum(words.counts[rows], window)
        widths = np.minimum(sizes, shingle)
        hashes = words.hashes()
        hashes_by_width = np.stack(
            [window_hashes(hashes, width + 1) for width in range(shingle)]
        ).view(np.int64)
        word_windows, word_offsets = ragged_indices(sizes)
        token_windows, token_offsets = ragged_indices(sizes - widths + 1)
        return {
            "item_id": batch["item_id"].take(rows),
            "words": unflatten(
                word_windows,
                words.spell(starts[word_windows] + word_offsets),
                len(rows),
            ),
            "tokens": unflatten(
                token_windows,
                hashes_by_width[
                    widths[token_windows] - 1, starts[token_windows] + token_offsets
                ],
                len(rows),
            ),
            "width": widths,
        }

    schema = f"item_id {dict(benchmark.dtypes)['item_id']}, words array<string>, tokens array<long>, width int"
    windows = map_texts(benchmark.select("item_id", "text"), extract_windows, schema)
    return windows.withColumn("window_id", unhex(md5(array_join("words", " "))))


def _prefix_shingles(
    docs: DataFrame, item_windows: DataFrame, containment: float
) -> DataFrame:
    """Select enough of each distinct window's rarest shingles that any match must contain at least one."""
    shingles = item_windows.dropDuplicates(["window_id"]).selectExpr(
        "window_id",
        "words",
        "width",
        "size(tokens) AS shingles",
        "posexplode(tokens) AS (offset, token)",
    )
    bloom_filter = _build_bloom_filter(
        item_windows.select("width", explode("tokens").alias("token"))
    )

    def count_shingles(batch: pa.RecordBatch) -> dict:
        _, tokens = bloom_filter.passing(split_words(batch["text"], ALPHANUMERIC))
        return dict(zip(("token", "seen"), np.unique(tokens, return_counts=True)))

    partial_counts = map_texts(
        docs.select("text"), count_shingles, "token long, seen long"
    )
    frequencies = checkpoint_to_storage(
        partial_counts.groupBy("token").agg(F.sum("seen").alias("seen"))
    )
    rarity_rank = row_number().over(
        Window.partitionBy("window_id").orderBy(asc_nulls_first("seen"), "offset")
    )
    min_matches = ceil(F.round(col("shingles") * containment, 9))
    ranked = shingles.join(frequencies, "token", "left").withColumns(
        {"rarity": rarity_rank, "needed": min_matches}
    )
    return ranked.filter("rarity <= shingles - needed + 1").drop("rarity", "seen")


def _bloom_hashes(tokens: np.ndarray) -> Iterator[np.ndarray]:
    for _ in range(_BLOOM_PROBES):
        yield tokens
        tokens = mix64(tokens)


def _bit_position(probe: np.ndarray, num_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte index and bit mask for a probe. The filter size ``num_bytes`` must be a power of two."""
    return (probe.view(np.int64) >> 3) & (num_bytes - 1), np.uint8(1) << (
        probe.astype(np.uint8) & np.uint8(7)
    )


def _build_bloom_filter(shingles: DataFrame) -> _ShingleBloomFilter:
    """Build the Bloom filter on the executors and broadcast it. Its size is capped at ``_MAX_BLOOM_BYTES``."""
    num_shingles, widths = shingles.agg(count("*"), collect_set("width")).first()
    num_bytes = min(
        _BLOOM_BYTES_PER_TOKEN << num_shingles.bit_length(), _MAX_BLOOM_BYTES
    )

    def set_bits(batch: pa.RecordBatch) -> dict:
        probes = np.concatenate(
            [probe.view(np.int64) for probe in _bloom_hashes(batch["token"].to_numpy())]
        )
        byte_index, bit_mask = _bit_position(probes, num_bytes)
        return {
            "word": byte_index // 8,
            "bits": bit_mask.astype(np.int64) << byte_index % 8 * 8,
        }

    masks_by_word = map_batches(
        shingles.select("token"), set_bits, "word int, bits long"
    ).groupBy("word")
    merged_masks = masks_by_word.agg(bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(num_bytes // 8, "<i8")
    bits[merged_masks["word"].to_numpy()] = merged_masks["bits"].to_numpy()
    return _ShingleBloomFilter(
        shingles.sparkSession.sparkContext.broadcast(bits.view(np.uint8)), widths
    )


def _find_candidate_matches(
    batch: pa.RecordBatch, screen: _ShingleBloomFilter, window: int
) -> dict:
    """Emit a row per candidate prefix shingle with its context in ``around``, then a null-token row per document."""
    words = split_words(batch["text"], ALPHANUMERIC)
    positions, tokens = screen.passing(words)
    rows = np.searchsorted(words.bounds, positions, side="right") - 1
    context_starts = np.maximum(positions - window, words.bounds[rows])
    match_indices, offsets = ragged_indices(
        np.minimum(positions + window, words.bounds[rows + 1]) - context_starts
    )
    all_rows = np.concatenate([rows, np.arange(len(batch))])
    nulls = pa.nulls(len(batch), pa.int64())
    return {
        "doc_id": batch["doc_id"].take(all_rows),
        "n_words": words.counts[all_rows],
        "place": pa.concat_arrays([pa.array(positions - words.bounds[rows]), nulls]),
        "token": pa.concat_arrays([pa.array(tokens), nulls]),
        "around": unflatten(
            match_indices,
            words.spell(context_starts[match_indices] + offsets),
            len(all_rows),
        ),
    }
