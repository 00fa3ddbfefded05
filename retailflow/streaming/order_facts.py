"""Streaming jobs that enrich orders and order lines with dimension attributes and publish them."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from retailflow import period
from retailflow.functions.times import MICROS, timestamp_to_epoch, valid_time_text
from retailflow.operators.lookups import enrich, lookup
from retailflow.operators.order_lines import first_order_per_user, flag_first_orders
from retailflow.operators.sequences import as_of_join
from retailflow.operators.versions import latest
from retailflow.sinks.tables import DELETED, ChangeSet, KeyedTable, TableSpec
from retailflow.sinks.warehouse import (
    Warehouse,
    to_messages,
    topic_spec,
    update_topic_spec,
)
from retailflow.sources import schemas
from retailflow.sources.schemas import column_names
from retailflow.sources.shop import ORDER_VERSION_COLUMNS
from retailflow.streaming.context import JobContext
from retailflow.streaming.dimensions import (
    PRODUCT_COLUMNS,
    PROVINCES,
    SKUS,
    USERS,
    load_dimensions,
    build_user_dimension,
    with_product,
)

ORDER_FACT = (
    f"{schemas.ORDER}, create_date string, create_hour string, if_first_order string, "
    "province_name string, province_area_code string, user_age_group string, user_gender string"
)
LINE_FACT = f"{schemas.ORDER_LINE}, {PRODUCT_COLUMNS}"

ORDER_DOCUMENTS = TableSpec(
    "facts/orders",
    f"{ORDER_FACT}, seq bigint",
    key=("id",),
    partition_by=("create_date",),
    range_by="id",
)
# One row per user who has placed an order, with the id and time of their first order.
USER_STATE = TableSpec(
    "state/user_state",
    f"user_id bigint, if_consumed string, id bigint, create_time string, {DELETED} boolean",
    key=("user_id",),
    range_by="user_id",
)
# An order is published at most once per batch. ``revision`` is the batch number, so the highest is the latest version.
ORDER_TOPIC = update_topic_spec("order_facts", "seq bigint, revision bigint")
LINE_FACTS = TableSpec("facts/lines", f"seq bigint, msg_key string, {LINE_FACT}")
LINE_TOPIC = topic_spec("line_facts", "seq bigint")

_SKU_COLUMNS = (
    "sku_seq bigint, price string, spu_id bigint, tm_id bigint, category3_id bigint"
)
SKU_VERSIONS = TableSpec(
    "state/sku_versions",
    f"sku_id bigint, arrival bigint, {_SKU_COLUMNS}",
    key=("sku_id", "sku_seq"),
)
LINES_AT_ARRIVAL = TableSpec(
    "facts/lines_at_arrival",
    f"seq bigint, id bigint, sku_id bigint, {_SKU_COLUMNS}, arrival bigint",
    key=("arrival", "seq"),
)


def _update_first_orders(
    latest_orders: DataFrame,
    previous_orders: DataFrame,
    order_table: KeyedTable,
    buyer_table: KeyedTable,
    materialize: Callable[[DataFrame], DataFrame],
) -> ChangeSet:
    """Update the first order of each user affected by ``latest_orders``.

    A new order only needs to be compared with its user's stored first order. A user's other
    orders are read only when that first order's ``create_time`` or ``user_id`` has changed.

    :param materialize: persists a lookup result so that it is not recomputed on each use.
    """
    columns = ["user_id", "id", "create_time"]
    invalidated_users = materialize(
        previous_orders.filter("if_first_order = '1'")
        .join(latest_orders, columns, "left_anti")
        .select("user_id")
    )
    old = materialize(
        buyer_table.fetch(
            latest_orders.select("user_id").union(invalidated_users)
        ).select(*columns)
    )
    stored_candidates = old.union(
        order_table.fetch(invalidated_users).select(*columns)
    ).join(latest_orders, "id", "left_anti")
    new = first_order_per_user(
        latest_orders.select(*columns).unionByName(stored_candidates)
    )
    return ChangeSet(
        old, buyer_table.replace(old, new.withColumn("if_consumed", lit("1"))).written()
    )


def enrich_orders(orders: DataFrame, store: Warehouse, spread: str) -> DataFrame:
    """Add the creation date and hour, province and user attributes to each order. Unknown values are null."""
    created_at = valid_time_text("create_time")
    dimensions = {
        "province_id": PROVINCES.for_facts(
            store,
            orders,
            "province_id",
            "name AS province_name",
            "area_code AS province_area_code",
        ),
        "user_id": USERS.for_facts(
            store,
            orders,
            "user_id",
            "age_group AS user_age_group",
            "gender_name AS user_gender",
        ),
    }
    date_columns = {
        "create_date": created_at.substr(1, 10),
        "create_hour": created_at.substr(12, 2),
    }
    return enrich(orders, dimensions, spread=spread).withColumns(date_columns)


def upsert_orders(
    messages: DataFrame, store: Warehouse, order_spec: TableSpec, buyer_spec: TableSpec
) -> DataFrame:
    """Upsert enriched orders and update the table of each buyer's first order.

    Returns the orders written: those in ``messages``, plus stored orders whose first-order flag changed.
    """
    table = store.table(order_spec)
    columns = [*column_names(schemas.ORDER), "seq"]
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(store.spooled(df, when=not table.is_new))

        previous_orders = materialize(
            table.fetch(messages.select("id")).select(*columns, "if_first_order")
        )
        versions = messages.select(*columns).union(previous_orders.select(*columns))
        latest_orders = stack.enter_context(
            store.spooled(latest(versions, ["id"], ORDER_VERSION_COLUMNS))
        )
        first_orders = _update_first_orders(
            latest_orders, previous_orders, table, store.table(buyer_spec), materialize
        )
        id_counts = (
            first_orders.old.select("id")
            .union(first_orders.new.select("id"))
            .groupBy("id")
            .count()
        )
        flag_changed_ids = materialize(
            id_counts.filter("count = 1")
            .select("id")
            .join(latest_orders, "id", "left_anti")
        )
        changed_orders = latest_orders.union(
            materialize(table.fetch(flag_changed_ids).select(*columns))
        )
        enriched = enrich_orders(changed_orders, store, spread="id")
        return table.upsert(
            flag_first_orders(enriched, first_orders.new, "id")
        ).written()


def publish_order_facts(context: JobContext) -> StreamingQuery:
    """Upsert orders into the date-partitioned fact table, update user state and publish to ``DW_ORDER_INFO``.

    The first-order flag is based on ``create_time``. When an older order arrives
    late, the order that loses the flag is rewritten and republished.
    """

    def process(batch: DataFrame, store: Warehouse) -> None:
        written = upsert_orders(batch, store, ORDER_DOCUMENTS, USER_STATE)
        messages = to_messages(written, "DW_ORDER_INFO", "id", column_names(ORDER_FACT))
        store.publish(
            ORDER_TOPIC, messages.withColumn("revision", lit(store.load.number))
        )

    return context.start(
        "publish_order_facts", context.stream("order_info").drop("recv_time"), process
    )


def order_fact_stream(
    spark: SparkSession, data_dir: str, today: date = period.LAST_DAY
) -> DataFrame:
    """Return the latest version of each order with its date, hour, first-order flag, province and user attributes."""
    context = JobContext.replay(spark, data_dir)
    load_dimensions(context.warehouse, data_dir, PROVINCES, build_user_dimension(today))
    return context.run(publish_order_facts).table(ORDER_DOCUMENTS).read().drop("seq")


def publish_line_facts(context: JobContext) -> StreamingQuery:
    """Store each order-line message with product attributes and publish it to ``DW_ORDER_DETAIL``, keyed by order."""

    def process(batch: DataFrame, store: Warehouse) -> None:
        lines = with_product(batch, store, spread="seq").withColumn(
            "msg_key", col("order_id").cast("string")
        )
        written = store.log(LINE_FACTS).append(lines).written()
        store.publish(
            LINE_TOPIC,
            to_messages(written, "DW_ORDER_DETAIL", "msg_key", column_names(LINE_FACT)),
        )

    return context.start(
        "publish_line_facts",
        context.stream("order_detail").drop("recv_time"),
        process,
        cache=False,
    )


def order_detail_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order-line message with its product, trademark, category and message key."""
    context = JobContext.replay(spark, data_dir)
    load_dimensions(context.warehouse, data_dir, SKUS)
    return context.run(publish_line_facts).log(LINE_FACTS).read()


def stamp_lines_with_sku(context: JobContext) -> StreamingQuery:
    """Join each order line to the version of its SKU as of the line's arrival time.

    One job reads both feeds. If the SKU feed lags, lines that were processed
    ahead of an applicable SKU version are rejoined once that version is read.
    """
    feeds = context.streams("order_detail", "sku_info").withColumn(
        "arrival", timestamp_to_epoch("recv_time", MICROS)
    )
    line_columns = ("seq", "id", "sku_id", "arrival")
    sku_columns = (
        "id AS sku_id",
        "arrival",
        "seq AS sku_seq",
        "price",
        "spu_id",
        "tm_id",
        "category3_id",
    )

    def process(batch: DataFrame, store: Warehouse) -> None:
        line_table = store.table(LINES_AT_ARRIVAL)
        sku_history = store.table(SKU_VERSIONS)
        new_versions = sku_history.upsert(
            batch.filter("feed = 'sku_info'").selectExpr(*sku_columns)
        ).written()
        lines = batch.filter("feed = 'order_detail'").select(*line_columns)
        min_arrival = (
            None if line_table.is_new else new_versions.agg(F.min("arrival")).first()[0]
        )
        if min_arrival is not None:
            recent_lines = line_table.read(col("arrival") >= min_arrival).select(
                *line_columns
            )
            changed_skus = new_versions.select("sku_id").distinct()
            lines = lines.unionByName(
                lookup(
                    recent_lines, changed_skus, "sku_id", spread="seq", how="left_semi"
                )
            )
        sku_versions = sku_history.with_stored(new_versions, lines.select("sku_id"))
        line_table.upsert(as_of_join(lines, sku_versions, ["sku_id"], "arrival"))

    messages = feeds.select(
        "feed", *line_columns, "price", "spu_id", "tm_id", "category3_id"
    )
    return context.start("stamp_lines_with_sku", messages, process)


def order_detail_sku_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order-line message with its SKU's price and classification as of the message's arrival."""
    return (
        JobContext.replay(spark, data_dir)
        .run(stamp_lines_with_sku)
        .table(LINES_AT_ARRIVAL)
        .read()
        .drop("arrival")
    )
