"""Small helpers shared by the other expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    lit,
    nullif,
    sha2,
    unhex,
)

ColumnOrName = Column | str

# 2^14 registers take at most 16 KB per sketch and have a standard error of 0.8%.
_SKETCH_BITS = 14


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(column(text), lit(""))


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters reuse its result.

    Spark pushes a filter below a projection by inlining the projected
    expression, which re-evaluates it for every reference. A filter on a
    generator's output is never pushed below the generator.
    """
    return explode(array(value))


def fingerprint(text: ColumnOrName) -> Column:
    """Return a 32-byte SHA-256 digest, for comparing messages without shuffling their full text."""
    return unhex(sha2(text, 256))


def distinct_sketch(values: ColumnOrName) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch that can be stored and merged."""
    return hll_sketch_agg(values, _SKETCH_BITS)
