"""Vectorised tokenisation of text batches, with 64-bit word and n-gram hashes."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from retailflow.llm.tasks import ragged_indices

# Translation tables that normalise UTF-8 bytes. Word delimiters are mapped to spaces.
VERBATIM = re.sub(rb"[\x09-\x0D]", b" ", bytes(range(256)))
LOWER_CASE = VERBATIM.lower()
ALPHANUMERIC = re.sub(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", LOWER_CASE)

# The increment and the two multipliers of the SplitMix64 generator.
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values.view(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_with_tags(hashes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Combine hashes with integer ``tags``, so that equal hashes stay equal only if their tags match."""
    return hashes.view(np.uint64) + tags.astype(np.uint64) * np.uint64(_ODD_MULTIPLIER)


def isin_hashes(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the ``hashes`` found in ``known_hashes``. Unlike ``numpy.isin``, this does not sort."""
    return pc.is_in(
        pa.array(hashes), pa.array(known_hashes.view(hashes.dtype))
    ).to_numpy(zero_copy_only=False)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each word. N-grams that overrun their text are invalid."""
    padded = np.concatenate([hashes, np.zeros(length - 1, np.uint64)])
    result, width = padded, 1
    for bit in f"{length:b}"[1:]:
        result = (
            result[:-width] * np.uint64(pow(_ODD_MULTIPLIER, width, 1 << 64))
            + result[width:]
        )
        width *= 2
        if bit == "1":
            result = result[:-1] * np.uint64(_ODD_MULTIPLIER) + padded[width:]
            width += 1
    return mix64(result)


class Words(NamedTuple):
    """A tokenised batch with batch-wide word indices. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def room(self) -> np.ndarray:
        """For each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_bytes`` bytes. Words are read in 8-byte chunks."""
        sizes = (
            self.ends - self.starts
            if prefix_bytes is None
            else np.minimum(self.ends - self.starts, prefix_bytes)
        )
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        result = hash_with_tags(
            mix64(chunks[self.starts] & _LOW_BYTES[np.minimum(sizes, 8)]), sizes
        )
        long_word_ids = np.flatnonzero(sizes > 8)
        parent_indices, chunk_indices = ragged_indices((sizes[long_word_ids] - 1) // 8)
        word_ids = long_word_ids[parent_indices]
        offsets = 8 * (chunk_indices + 1)
        tail_chunks = (
            chunks[self.starts[word_ids] + offsets]
            & _LOW_BYTES[np.minimum(sizes[word_ids] - offsets, 8)]
        )
        np.add.at(result, word_ids, mix64(hash_with_tags(mix64(tail_chunks), offsets)))
        return result

    def spell(self, selection: np.ndarray) -> pa.Array:
        """Return the selected words as an Arrow string array."""
        spans = zip(self.starts[selection].tolist(), self.ends[selection].tolist())
        return pa.array(
            [self.data[start:end] for start, end in spans], pa.binary()
        ).view(pa.string())


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes. Nulls become empty byte strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Normalise each text with ``translation_table`` and split all of it into words. A null text has no words."""
    encoded = to_utf8_bytes(texts)
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))
