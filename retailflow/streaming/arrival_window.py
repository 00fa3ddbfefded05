"""Sliding-window join of orders and order lines by arrival time rather than event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when
from pyspark.sql.streaming import StreamingQuery

from retailflow.functions.times import MICROS, timestamp_to_epoch, epoch_to_bucket
from retailflow.operators.probes import KeyFilter, overlaps
from retailflow.operators.sequences import after, before, with_running_aggregates
from retailflow.operators.versions import earliest
from retailflow.session import cached
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import Warehouse
from retailflow.streaming.context import JobContext
from retailflow.streaming.order_feeds import report_counts

_ORDER_COLUMNS = (
    "order_status",
    "user_id",
    "final_total_amount",
    "original_total_amount",
)
_LINE_COLUMNS = ("sku_id", "sku_num", "sku_price")
_PAIR_COLUMNS = (
    "order_id bigint, order_status string, user_id bigint, final_total_amount double, "
    "original_total_amount double, sku_id bigint, sku_num bigint, sku_price double"
)
_PAIR_SORT_KEY = ("paired_at", "seq", "order_seq")
FIRST_PAIRS = TableSpec(
    "arrival_window/pairs",
    f"order_detail_id bigint, {_PAIR_COLUMNS}, paired_at bigint, seq bigint, order_seq bigint",
    key=("order_detail_id",),
    range_by="order_detail_id",
)
_ARRIVALS = TableSpec(
    "arrival_window/messages",
    f"feed string, seq bigint, arrival bigint, id bigint, {_PAIR_COLUMNS}",
    key=("arrival", "feed", "seq"),
)


def join_in_sliding_window(
    messages: DataFrame, window_seconds: int, slide_seconds: int
) -> DataFrame:
    """Join each order line message to the first order message that shares a sliding window with it.

    The match is the order message with the lowest ``seq`` among those already in the line's
    oldest window, or else the next to arrive before its newest window closes. Both are computed
    as running minimums over an order's messages, which avoids a many-to-many join.
    """
    if window_seconds % slide_seconds:
        raise ValueError("the window must be a whole number of slides")
    slide_micros = slide_seconds * MICROS
    num_slides = window_seconds // slide_seconds
    timeline = messages.withColumn(
        "is_line", col("feed") == "order_detail"
    ).withColumns(
        {
            "order_id": expr("if(is_line, order_id, id)"),
            "slot": epoch_to_bucket("arrival", slide_micros),
        }
    )

    def build_order_candidate(rank: Column) -> Column:
        return when(
            ~col("is_line"),
            struct(rank.alias("rank"), col("seq").alias("order_seq"), *_ORDER_COLUMNS),
        )

    # Windows that start a full window apart do not overlap, so one running minimum per slide offset is enough.
    window_starts = {
        f"present_{offset}": expr(f"slot - pmod(slot - {offset}, {num_slides})")
        for offset in range(num_slides)
    }
    with_candidates = with_running_aggregates(
        timeline.filter("order_id IS NOT NULL").drop("feed"),
        ["order_id"],
        ["arrival", "is_line"],
        coming=after(F.min, build_order_candidate(col("arrival"))),
        **{
            name: before(F.min, build_order_candidate(-start))
            for name, start in window_starts.items()
        },
    )
    oldest_start = col("slot") - num_slides + 1
    prior_order = coalesce(
        *(when(col(name)["rank"] == -oldest_start, col(name)) for name in window_starts)
    )
    next_order = when(
        col("coming.rank") < (col("slot") + num_slides) * slide_micros, col("coming")
    )
    pairs = with_candidates.filter("is_line").select(
        col("id").alias("order_detail_id"),
        "order_id",
        "seq",
        *_LINE_COLUMNS,
        when(prior_order.isNull(), col("coming.rank"))
        .otherwise(col("arrival"))
        .alias("paired_at"),
        coalesce(prior_order, next_order).alias("partner"),
    )
    return (
        pairs.filter("partner IS NOT NULL")
        .select("*", "partner.*")
        .drop("partner", "rank")
    )


def join_by_arrival(
    context: JobContext, window_seconds: int = 15, slide_seconds: int = 5
) -> StreamingQuery:
    """Emit each order line once, the first time it shares a sliding arrival-time window with its order.

    Each batch is joined with the stored messages that arrived within one window length of
    it. The job reports the number of matched line messages and the number of lines emitted.
    """
    feeds = context.streams("order_info", "order_detail").withColumnRenamed(
        "order_price", "sku_price"
    )
    messages = feeds.select(
        "feed",
        "seq",
        timestamp_to_epoch("recv_time", MICROS).alias("arrival"),
        "id",
        "order_id",
        *_ORDER_COLUMNS,
        *_LINE_COLUMNS,
    )
    window_micros = window_seconds * MICROS

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        arrivals_table = warehouse.table(_ARRIVALS)
        pairs_table = warehouse.table(FIRST_PAIRS)
        candidates = arrivals_table.upsert(batch).written()
        if not arrivals_table.is_new:
            arrival_ranges = KeyFilter(candidates.select("arrival")).ranges(
                "arrival", window_micros
            )
            candidates = candidates.unionByName(
                arrivals_table.read(overlaps("arrival", "arrival", arrival_ranges))
            )
        with cached(
            join_in_sliding_window(candidates, window_seconds, slide_seconds)
        ) as pairs:
            existing_pairs = pairs_table.fetch(pairs.select("order_detail_id"))
            first_pairs = earliest(
                pairs.unionByName(existing_pairs), ["order_detail_id"], _PAIR_SORT_KEY
            )
            pairs_table.upsert(
                first_pairs.join(
                    existing_pairs, ["order_detail_id", *_PAIR_SORT_KEY], "left_anti"
                )
            )
            report_counts(warehouse, pairs, pairs_table.written())

    return context.start("join_by_arrival", messages, process_batch, cache=False)


def order_wide_arrival_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its first matching order message in a 15-second window sliding by 5 seconds."""
    return (
        JobContext.replay(spark, data_dir)
        .run(join_by_arrival)
        .table(FIRST_PAIRS)
        .read()
        .drop(*_PAIR_SORT_KEY)
    )
