"""Batch key lookups in a large sorted table, using predicate pushdown to minimise the data scanned."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from heapq import nlargest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, shiftright

from retailflow.operators.lookups import lookup
from retailflow.operators.sizes import broadcast_limit

Range = tuple[int, int]

# Integers are bucketed into cells of 2 ** bits values, from fine to coarse, until there are few enough to collect.
_CELL_BITS = (0, 8, 16, 32, 63)
_MAX_CELLS = 2048
_MAX_RANGES = 128
# Each range adds a predicate per row, so a gap is only kept if it skips one value for every this many scanned.
_READ_PER_SPARED = 1024


class KeyFilter:
    """A reusable filter for the rows of ``keys``, whose statistics are collected once. Keys with a null are ignored.

    Each integer column is summarised as a bounded set of ranges, which lets a
    Parquet scan skip files and pages. A late-arriving row therefore adds its own narrow
    range instead of widening the scan to everything since. A small set of IDs needs no join at all.
    """

    def __init__(self, keys: DataFrame):
        self.columns = keys.columns
        self._wanted = keys.dropna()
        self._integers = [
            name for name, data_type in keys.dtypes if data_type == "bigint"
        ]
        row_bytes = " + ".join(
            f"16 + octet_length(CAST({name} AS string))" for name in keys.columns
        )
        agg_exprs = [
            f"sum({row_bytes}) AS _bytes",
            *(f"array(min({c}), max({c})) AS {c}" for c in keys.columns),
        ]
        for bits in _CELL_BITS:
            cells = self._wanted.groupBy(
                *(shiftright(name, bits) for name in self._integers)
            )
            self._cells = (
                cells.agg(*map(expr, agg_exprs))
                .filter("_bytes > 0")
                .limit(_MAX_CELLS + 1)
                .collect()
            )
            if len(self._cells) <= _MAX_CELLS:
                break
        self._knows_each_value = (
            bits == 0 and len(self._integers) == len(self.columns) == 1
        )

    @property
    def is_empty(self) -> bool:
        return not self._cells

    def ranges(self, name: str, margin: int = 0) -> list[Range]:
        """Return closed ranges that cover every key value of an integer column, padded by ``margin`` on each side."""
        return _merge_ranges(
            (cell[name][0] - margin, cell[name][1] + margin) for cell in self._cells
        )

    def matching(self, df: DataFrame, *, spread: str | None) -> DataFrame:
        """Return the rows of ``df`` that match a key on all key columns. See :func:`lookup` for ``spread``."""
        if self.is_empty:
            return df.limit(0)
        for name in self.columns:
            if name in self._integers:
                df = df.filter(overlaps(name, name, self.ranges(name)))
            else:
                values = [value for cell in self._cells for value in cell[name]]
                df = df.filter(col(name).between(min(values), max(values)))
        if self._knows_each_value:
            [name] = self.columns
            return df.filter(
                f"{name} IN ({', '.join(f'{cell[name][0]}L' for cell in self._cells)})"
            )
        can_broadcast = sum(cell["_bytes"] for cell in self._cells) <= broadcast_limit(
            df.sparkSession
        )
        keys = self._wanted if can_broadcast else self._wanted.distinct()
        return lookup(
            df, keys, self.columns, spread=spread, how="left_semi", fits=can_broadcast
        ).selectExpr(*df.columns)


def overlaps(start_col: str, end_col: str, ranges: Sequence[Range]) -> Column:
    """Build a pushdown-compatible predicate for whether the interval between two integer columns overlaps any range."""
    return expr(
        " OR ".join(
            f"{end_col} >= {low}L AND {start_col} <= {high}L" for low, high in ranges
        )
        or "false"
    )


def _merge_ranges(ranges: Iterable[Range]) -> list[Range]:
    """Merge overlapping or adjacent ranges, then close the smallest gaps until at most ``_MAX_RANGES`` remain.

    Gaps that are negligible relative to the ranges are always closed, so the dense IDs of a large batch give one range.
    """
    disjoint: list[Range] = []
    for low, high in sorted(ranges):
        if disjoint and low <= disjoint[-1][1] + 1:
            low, high = disjoint[-1][0], max(disjoint.pop()[1], high)
        disjoint.append((low, high))
    gaps = {i: disjoint[i][0] - disjoint[i - 1][1] for i in range(1, len(disjoint))}
    gap_threshold = sum(high - low for low, high in disjoint) // _READ_PER_SPARED
    splits = sorted(
        i
        for i in nlargest(_MAX_RANGES - 1, gaps, key=gaps.get)
        if gaps[i] > gap_threshold
    )
    return [
        (disjoint[start][0], disjoint[stop - 1][1])
        for start, stop in zip([0, *splits], [*splits, len(disjoint)])
        if disjoint
    ]
