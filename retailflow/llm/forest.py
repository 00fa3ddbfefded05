"""Task-local operations on an LSH forest of MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree labels a document with a string of MinHash digits. Two documents with
Jaccard similarity ``s`` match on each digit with probability ``s``, so more similar
documents share longer prefixes. Rows sorted by label are the leaves of that tree's
trie, and consecutive rows with a common prefix form one of its nodes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from retailflow.llm.words import mix64, hash_with_tags


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest that finds a pair with similarity >= ``threshold`` with probability >= ``recall``."""

    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 24
    depth: int = 8

    def _reach(self, prefix_len: int) -> float:
        """Return the probability that a pair at the threshold shares a ``prefix_len``-digit prefix in any tree."""
        return 1 - (1 - self.threshold**prefix_len) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The shortest prefix length that must be searched to meet the target recall."""
        for prefix_len in range(self.depth, 0, -1):
            if self._reach(prefix_len) >= self.recall:
                return prefix_len
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
        )

    @property
    def least_agreement(self) -> int:
        """Minimum matching digits across all trees for a candidate pair, given the recall margin left by the prefix."""
        num_digits = self.trees * self.depth
        recall_margin = self._reach(self.shortest_prefix) - self.recall
        for matches in range(num_digits):
            recall_margin -= (
                math.comb(num_digits, matches)
                * self.threshold**matches
                * (1 - self.threshold) ** (num_digits - matches)
            )
            if recall_margin < 0:
                return matches
        return num_digits

    def sign(
        self, shingles: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute signature digits and per-tree node ids for the non-empty ``shingles`` sets at offsets ``starts``.

        A digit is one byte of a MinHash. Node ids hash the full MinHash values of the
        shortest prefix, so unrelated documents do not collide as the corpus grows.
        """
        values = shingles.astype(np.uint32) | np.uint32(1)
        multipliers = mix64(np.arange(1, self.trees * self.depth + 1)).astype(
            np.uint32
        ) | np.uint32(1)
        minhashes = np.stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        mixed = mix64(minhashes.astype(np.uint64))
        nodes = np.tile(np.arange(self.trees), (len(starts), 1))
        for level in range(self.shortest_prefix):
            nodes = mix64(hash_with_tags(mixed[:, level :: self.depth], nodes))
        return mixed.astype(np.uint8), nodes.view(np.int64)

    def climb(
        self, nodes: np.ndarray, labels: np.ndarray, signatures: np.ndarray
    ) -> np.ndarray:
        """Cluster candidate rows, sorted by node and label, and return the first row index of each row's cluster.

        Rows are compared with those that share their full label, then progressively
        shorter prefixes. A trie node whose rows already form one cluster is
        skipped, so a large group of near-duplicates takes linear time.
        """
        common_prefix_lens = np.cumprod(labels[1:] == labels[:-1], axis=1).sum(
            axis=1
        ) * (nodes[1:] == nodes[:-1])
        roots = np.arange(len(nodes))
        min_matches = self.least_agreement
        for prefix_len in range(self.depth, self.shortest_prefix - 1, -1):
            bounds = np.flatnonzero(
                np.concatenate([[True], common_prefix_lens < prefix_len, [True]])
            )
            node_ends = np.repeat(bounds[1:], np.diff(bounds))
            rows = _unmerged_rows(np.arange(len(nodes)), roots, node_ends)
            offset = 1
            while len(rows := rows[rows + offset < node_ends[rows]]):
                unmerged = rows[roots[rows] != roots[rows + offset]]
                similar = unmerged[
                    np.count_nonzero(
                        signatures[unmerged] == signatures[unmerged + offset], axis=1
                    )
                    >= min_matches
                ]
                if len(similar):
                    roots = union_components(roots, similar, similar + offset)
                    rows = _unmerged_rows(rows, roots, node_ends)
                offset += 1
        return roots


def _unmerged_rows(
    rows: np.ndarray, roots: np.ndarray, node_ends: np.ndarray
) -> np.ndarray:
    """Return the rows whose trie node contains a later row from a different cluster."""
    root_changes = np.concatenate([[0], np.cumsum(roots[1:] != roots[:-1])])
    return rows[root_changes[node_ends[rows] - 1] > root_changes[rows]]


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left[i]`` with ``right[i]`` and return the new roots. A root is its component's first row index."""
    roots = roots.copy()
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
