"""Build shingle sets (hashed word n-grams) and compute exact Jaccard similarities within a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from retailflow.llm.tasks import flatten, run_bounds
from retailflow.llm.words import (
    LOWER_CASE,
    isin_hashes,
    split_words,
    hash_with_tags,
    window_hashes,
)

_MATRIX_CELLS = 1 << 22


class ShingleSets(NamedTuple):
    """Row indices and hashes of each text's distinct shingles, sorted by row, plus the size of each set."""

    rows: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray

    def similarities(self) -> np.ndarray:
        """Compute pairwise Jaccard similarities from the incidence matrix times its transpose. The diagonal is zero."""
        n_texts = len(self.sizes)
        order = np.argsort(self.hashes)
        doc_freqs = np.diff(run_bounds(self.hashes[order]))
        rows = self.rows[order][np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]
        columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
        intersections = np.zeros((n_texts, n_texts))
        block_width = max(1, _MATRIX_CELLS // n_texts)
        for start in range(0, len(doc_freqs), block_width):
            block = slice(*np.searchsorted(columns, [start, start + block_width]))
            incidence = np.zeros(
                (n_texts, min(block_width, len(doc_freqs) - start)), np.float32
            )
            incidence[rows[block], columns[block] - start] = 1
            intersections += incidence @ incidence.T
        np.fill_diagonal(intersections, 0)
        return intersections / np.maximum(
            self.sizes[:, None] + self.sizes - intersections, 1
        )

    def common_with(self, other_sets: pa.Array) -> np.ndarray:
        """Count the shingles each text shares with the hash set in the same row of ``other_sets``."""
        other_rows, other_hashes = flatten(other_sets)
        is_shared = isin_hashes(
            hash_with_tags(self.hashes, self.rows),
            hash_with_tags(other_hashes, other_rows),
        )
        return np.bincount(self.rows[is_shared], minlength=len(self.sizes))

    def consensus(self) -> np.ndarray:
        """Return the hashes that appear in more than half of the texts."""
        hashes, doc_freqs = np.unique(self.hashes, return_counts=True)
        return hashes[2 * doc_freqs > len(self.sizes)].view(np.int64)


def shingle_sets(texts: pa.Array, shingle: int) -> ShingleSets:
    """Build each text's shingle set, splitting on ASCII whitespace and lowercasing A-Z.

    A text with at least one word but fewer than ``shingle`` produces a single shingle.
    """
    words = split_words(texts, LOWER_CASE)
    # Zero padding between texts completes the single shingle of a short text.
    padded = np.zeros(len(words.starts) + shingle * len(texts), np.uint64)
    padded[np.arange(len(words.starts)) + shingle * words.rows] = words.hashes()
    windows = window_hashes(padded, shingle)
    offsets = words.bounds[:-1] + shingle * np.arange(len(texts))
    counts = np.maximum(words.counts - shingle + 1, words.counts > 0)
    hashes = np.concatenate(
        [
            np.sort(windows[offset : offset + count])
            for offset, count in zip(offsets, counts)
        ]
    )
    rows = np.repeat(np.arange(len(texts)), counts)
    distinct = run_bounds(hash_with_tags(hashes, rows))[:-1]
    return ShingleSets(
        rows[distinct],
        hashes[distinct],
        np.bincount(rows[distinct], minlength=len(texts)),
    )
