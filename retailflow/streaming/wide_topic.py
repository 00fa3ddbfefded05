"""Topic-to-topic wide join, and a sales cube maintained solely from its output topic.

``DW_ORDER_INFO`` and ``DW_ORDER_DETAIL`` are already enriched, so no dimension
lookups are needed. ``DWS_ORDER_DETAIL_WIDE`` is keyed by order line: a later
message replaces the line's wide row, and a tombstone (null payload) deletes it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct, to_json, when
from pyspark.sql.streaming import StreamingQuery

from retailflow import period
from retailflow.functions.numeric import EXACT_SUM
from retailflow.functions.times import as_time
from retailflow.operators.order_lines import DEFAULT_BOUND_SECONDS
from retailflow.operators.sizes import estimated_bytes
from retailflow.session import run_concurrently
from retailflow.sinks.tables import DELETED, TableSpec
from retailflow.sinks.warehouse import (
    Warehouse,
    to_messages,
    select_rejects,
    update_topic_spec,
)
from retailflow.sources.feeds import DEFAULT_BYTES_PER_BATCH, build_rate_limit_options
from retailflow.sources.tables import read_table
from retailflow.streaming.backlog import sort_backlog
from retailflow.streaming.context import JobContext
from retailflow.streaming.dimensions import (
    PROVINCES,
    SKUS,
    load_dimensions,
    build_user_dimension,
)
from retailflow.streaming.order_facts import (
    LINE_FACT,
    LINE_TOPIC,
    ORDER_FACT,
    ORDER_TOPIC,
    publish_line_facts,
    publish_order_facts,
)
from retailflow.streaming.order_feeds import (
    find_duplicate_ids,
    report_joined_rows,
    split_orders_and_lines,
)
from retailflow.streaming.order_wide import WIDE, WideJoin

WIDE_TOPIC = update_topic_spec("wide_rows", "seq bigint")
# The topic holds the full wide rows. Emitting a tombstone only requires knowing which keys were published.
_PUBLISHED_COLUMNS = f"order_detail_id bigint, order_id bigint, {DELETED} boolean"
_WIDE_JOIN = WideJoin(
    orders=TableSpec(
        "topic_join/orders",
        f"{ORDER_FACT}, seq bigint",
        ("id",),
        ("seq",),
        range_by="id",
    ),
    lines=TableSpec(
        "topic_join/lines", f"{LINE_FACT}, seq bigint", ("id",), ("seq",), range_by="id"
    ),
    rows=replace(
        WIDE, name="topic_join/rows", columns=_PUBLISHED_COLUMNS, partition_by=()
    ),
    looks_up_products=False,
)

_CUBE_DIMENSIONS = ("dt", "province_name", "category3_id", "if_first_order")
_CUBE_DIMENSION_COLUMNS = (
    "dt string, province_name string, category3_id bigint, if_first_order string"
)
# ``rolled_up`` is a bitmask of the rolled-up dimensions, with the first dimension as the most significant bit.
_CATEGORY_ROLLUP_BIT = 2
# Dimensions are nullable but keys are not, so the ``cell`` key serializes them as JSON.
SALES_CUBE = TableSpec(
    "statistics/sales_cube",
    f"cell string, rolled_up int, {_CUBE_DIMENSION_COLUMNS}, lines bigint, order_count bigint, amount {EXACT_SUM}",
    key=("cell",),
)
_COUNTED_LINES = TableSpec(
    "state/cube_lines",
    f"id bigint, order_id bigint, {_CUBE_DIMENSION_COLUMNS}, final_detail_amount double, seq bigint",
    key=("id",),
    order=("seq",),
    range_by="id",
)
_LINES_PER_ORDER = TableSpec(
    "state/cube_orders",
    "order_id bigint, cell string, lines bigint",
    key=("order_id", "cell"),
    range_by="order_id",
)


def _read_payload_stream(
    context: JobContext,
    topic: TableSpec,
    payload_schema: str,
    max_bytes: int,
    *extra_exprs: str,
) -> DataFrame:
    """Stream a stored topic, selecting ``extra_exprs`` and the JSON payload fields in ``payload_schema``."""
    messages = context.warehouse.log(topic).stream(
        build_rate_limit_options(max_bytes=max_bytes)
    )
    return messages.selectExpr(
        *extra_exprs, f"inline(array(from_json(payload, '{payload_schema}')))"
    )


def _to_wide_messages(
    wide_rows: DataFrame, deleted_rows: DataFrame, batch_id: int
) -> DataFrame:
    """Build upsert and tombstone messages. A line is sent at most once per batch, so ``batch_id`` serves as ``seq``."""
    topic = "DWS_ORDER_DETAIL_WIDE"
    upserts, deletes = (
        to_messages(
            df.withColumn("seq", lit(batch_id)), topic, "order_detail_id", df.columns
        )
        for df in (wide_rows, deleted_rows)
    )
    # Set the topic again: a union hides that it is constant, and the write would then sort all messages by it.
    return upserts.union(deletes.withColumn("payload", lit(None))).withColumn(
        "topic", lit(topic)
    )


def join_fact_topics(
    context: JobContext,
    bound_seconds: int = DEFAULT_BOUND_SECONDS,
    max_bytes: int = DEFAULT_BYTES_PER_BATCH,
) -> StreamingQuery:
    """Join the two fact topics and publish every wide row, however late, to ``DWS_ORDER_DETAIL_WIDE``.

    Messages without a valid ``create_time`` are quarantined. They still replace
    their previous version, which retracts the wide rows that version produced.
    """
    orders = _read_payload_stream(
        context,
        ORDER_TOPIC,
        ORDER_FACT,
        max_bytes,
        "'order_info' AS feed",
        "revision AS seq",
    )
    lines = _read_payload_stream(
        context, LINE_TOPIC, LINE_FACT, max_bytes, "'order_detail' AS feed", "seq"
    )

    def join_and_publish(batch: DataFrame, store: Warehouse) -> None:
        order_messages, line_messages = split_orders_and_lines(batch)
        changed_orders, changed_lines = run_concurrently(
            store.spark,
            lambda: store.table(_WIDE_JOIN.orders).advance(order_messages).new,
            lambda: store.table(_WIDE_JOIN.lines).advance(line_messages).new,
        )
        flagged_messages = batch.withColumn(
            "reason", when(as_time("create_time").isNull(), "bad_time")
        )
        with _WIDE_JOIN.update(store, changed_orders, changed_lines, bound_seconds) as (
            previous,
            written,
            wide_rows,
        ):
            deleted_rows = previous.join(written, "order_detail_id", "left_anti")
            run_concurrently(
                store.spark,
                lambda: store.publish(
                    WIDE_TOPIC,
                    _to_wide_messages(wide_rows, deleted_rows, store.load.number),
                ),
                lambda: store.quarantine().append(
                    select_rejects(
                        flagged_messages, "seq", "to_json(struct(* EXCEPT (reason)))"
                    )
                ),
                lambda: report_joined_rows(store, find_duplicate_ids(batch), written),
            )

    def process(batch: DataFrame, store: Warehouse) -> None:
        with store.spooled(batch) as parsed:
            join_and_publish(parsed, store)

    return context.start(
        "join_fact_topics",
        orders.unionByName(lines, allowMissingColumns=True),
        process,
        cache=False,
    )


def _nullify_rolled_up_dimensions(df: DataFrame) -> DataFrame:
    """Set the dimensions flagged in the ``rolled_up`` bitmask to null."""
    bits = {
        name: 1 << position for position, name in enumerate(reversed(_CUBE_DIMENSIONS))
    }
    return df.withColumns(
        {
            name: expr(f"if(rolled_up & {bit} = 0, {name}, NULL)")
            for name, bit in bits.items()
        }
    )


def _with_cell_key(df: DataFrame) -> DataFrame:
    """Set the rolled-up dimensions to null and add the JSON ``cell`` key."""
    return _nullify_rolled_up_dimensions(df).withColumn(
        "cell", to_json(struct("rolled_up", *_CUBE_DIMENSIONS))
    )


def _expand_category_rollup(df: DataFrame) -> DataFrame:
    """Emit each row twice: once with its category and once with the category rolled up."""
    return _nullify_rolled_up_dimensions(
        df.withColumn("rolled_up", explode(lit([0, _CATEGORY_ROLLUP_BIT])))
    )


def _add_to_cube(
    signed_lines: DataFrame, order_changes: DataFrame, store: Warehouse
) -> None:
    """Apply ``signed_lines`` and ``order_changes`` to their cube cells and to every rollup of those cells."""
    sales_deltas = signed_lines.groupBy(*_CUBE_DIMENSIONS).agg(
        F.sum("sign").alias("lines"),
        expr(f"sum(CAST(sign * final_detail_amount AS {EXACT_SUM})) AS amount"),
    )
    order_count_deltas = order_changes.groupBy("rolled_up", *_CUBE_DIMENSIONS).agg(
        expr("sum(int(had + lines > 0) - int(had > 0)) AS order_count")
    )
    deltas = _expand_category_rollup(sales_deltas).unionByName(
        order_count_deltas, allowMissingColumns=True
    )
    base_cells = deltas.groupBy("rolled_up", *_CUBE_DIMENSIONS).agg(
        *(F.sum(name).alias(name) for name in ("lines", "order_count", "amount"))
    )
    rollup_masks = explode(
        lit(
            [
                mask
                for mask in range(2 ** len(_CUBE_DIMENSIONS))
                if not mask & _CATEGORY_ROLLUP_BIT
            ]
        )
    )
    cells = _with_cell_key(
        base_cells.withColumn("further", rollup_masks).withColumn(
            "rolled_up", expr("rolled_up | further")
        )
    )
    dimension_aggs = dict.fromkeys(["rolled_up", *_CUBE_DIMENSIONS], F.max)
    store.table(SALES_CUBE).accumulate(
        cells, **dimension_aggs, lines=F.sum, order_count=F.sum, amount=F.sum
    )


def keep_sales_cube(
    context: JobContext, max_bytes: int = DEFAULT_BYTES_PER_BATCH
) -> StreamingQuery:
    """Maintain a cube of line counts, order counts and sales by day, province, category and first-order flag.

    Each batch from the wide topic is applied as a delta. Category is the only dimension
    that varies within an order, so it is enough to track each order's line count per
    category and overall. An order counts towards a cell while it has at least one line there.
    """
    payload_schema = (
        f"order_id bigint, {_CUBE_DIMENSION_COLUMNS}, final_detail_amount double"
    )
    wide_rows = _read_payload_stream(
        context, WIDE_TOPIC, payload_schema, max_bytes, "bigint(msg_key) AS id", "seq"
    )

    def process(batch: DataFrame, store: Warehouse) -> None:
        old, new = store.table(_COUNTED_LINES).advance(batch)
        signed_lines = (
            old.withColumn("sign", lit(-1))
            .union(new.withColumn("sign", lit(1)))
            .filter("order_id IS NOT NULL")
        )
        line_count_deltas = (
            _expand_category_rollup(signed_lines)
            .groupBy("order_id", "rolled_up", *_CUBE_DIMENSIONS)
            .agg(F.sum("sign").alias("lines"))
        )
        keyed_deltas = _with_cell_key(line_count_deltas)
        line_count_table = store.table(_LINES_PER_ORDER)
        key = list(_LINES_PER_ORDER.key)
        previous_counts = line_count_table.fetch(
            keyed_deltas.select(*key)
        ).withColumnRenamed("lines", "had")
        with store.spooled(
            keyed_deltas.join(previous_counts, key, "left").fillna({"had": 0})
        ) as order_changes:
            run_concurrently(
                store.spark,
                lambda: line_count_table.upsert(
                    order_changes.selectExpr(*key, "had + lines AS lines")
                ),
                lambda: _add_to_cube(signed_lines, order_changes, store),
            )

    return context.start("keep_sales_cube", wide_rows, process)


def sales_cube(warehouse: Warehouse) -> DataFrame:
    """Return the non-empty cube cells. ``rolled_up`` is a bitmask (8, 4, 2, 1) of the rolled-up dimensions."""
    cells = warehouse.table(SALES_CUBE).read().filter("lines > 0").drop("cell")
    return cells.withColumn("amount", col("amount").cast("double"))


def wide_topic_sales_cube(
    spark: SparkSession, data_dir: str, min_batches: int = 3
) -> DataFrame:
    """Build the sales cube by day, province, category and first-order flag via the fact and wide topics.

    Each feed is replayed in arrival order, with a byte limit that splits it into at least ``min_batches`` batches.
    """
    context = JobContext.replay(spark, data_dir)
    load_dimensions(
        context.warehouse,
        data_dir,
        PROVINCES,
        build_user_dimension(period.LAST_DAY),
        SKUS,
    )

    def replay_feed(feed: str, job: Callable[[JobContext], StreamingQuery]) -> None:
        bytes_per_batch = math.ceil(
            estimated_bytes(read_table(spark, data_dir, feed)) / min_batches
        )
        feeds = replace(
            context.feeds, max_bytes=min(bytes_per_batch, DEFAULT_BYTES_PER_BATCH)
        )
        sort_backlog(replace(context, feeds=feeds), feed).run(job)

    fact_jobs = {"order_info": publish_order_facts, "order_detail": publish_line_facts}
    run_concurrently(
        spark, *(partial(replay_feed, feed, job) for feed, job in fact_jobs.items())
    )
    context.run(join_fact_topics)
    return sales_cube(context.run(keep_sales_cube))
