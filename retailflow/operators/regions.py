"""Look up the region of an IP address in a table of possibly nested IP ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, expr, lead, lit, max_by, shiftright

from retailflow.functions.network import MAX_IPV4_ADDRESS, ipv4_to_long
from retailflow.operators.lookups import lookup
from retailflow.operators.sizes import broadcast_limit, estimated_bytes

# Ranges are split into blocks of 2^16 addresses, which turns the range join into an equi-join.
_BLOCK_BITS = 16


def disjoint_segments(ranges: DataFrame) -> DataFrame:
    """Split every block that intersects a range into non-overlapping segments with at most one region each.

    Where ranges overlap, the highest start address takes precedence. Gaps get a null region name.
    There are at most two segments per range, plus one per block.
    """
    block_start = f"shiftleft(_block, {_BLOCK_BITS})"
    next_block_start = f"shiftleft(_block + 1, {_BLOCK_BITS})"
    blocks = (
        f"sequence(shiftright(low, {_BLOCK_BITS}), shiftright(high, {_BLOCK_BITS}))"
    )
    block_ranges = (
        ranges.selectExpr(
            "*",
            "greatest(ip_start, 0) AS low",
            f"least(ip_end, {MAX_IPV4_ADDRESS}) AS high",
        )
        .filter("low <= high")
        .selectExpr("*", f"explode({blocks}) AS _block")
    )
    # The fixed block size bounds the number of rows per group and join key below.
    boundaries = (
        block_ranges.selectExpr(
            "_block",
            f"explode(array({block_start}, greatest(low, {block_start}), high + 1)) AS _first",
        )
        .filter(f"_first < {next_block_start}")
        .distinct()
    )
    join_condition = expr(
        "border._block = piece._block AND _first BETWEEN low AND high"
    )
    segments = (
        boundaries.alias("border")
        .join(block_ranges.alias("piece"), join_condition, "left")
        .groupBy("border._block", "_first")
        .agg(max_by("region_name", "ip_start").alias("_name"))
    )
    next_boundary = lead("_first").over(Window.partitionBy("_block").orderBy("_first"))
    return segments.withColumn(
        "_last", coalesce(next_boundary, expr(next_block_start)) - 1
    )


def with_region(
    df: DataFrame,
    ip_column: str,
    ranges: DataFrame,
    *,
    spread: str,
    default_region: str = "unknown",
) -> DataFrame:
    """Add ``region`` for the dotted-decimal IPv4 address in ``ip_column``, without dropping or duplicating rows."""
    with_address = df.withColumn("_address", ipv4_to_long(ip_column))
    with_block = with_address.withColumn("_block", shiftright("_address", _BLOCK_BITS))
    can_broadcast = 2 * estimated_bytes(ranges) <= broadcast_limit(df.sparkSession)
    candidates = lookup(
        with_block,
        disjoint_segments(ranges),
        "_block",
        spread=spread,
        fits=can_broadcast,
    )
    resolved = candidates.filter("_first IS NULL OR _address BETWEEN _first AND _last")
    return resolved.select(
        *df.columns, coalesce("_name", lit(default_region)).alias("region")
    )
