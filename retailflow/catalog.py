"""Registry of built-in queries, streaming jobs and job outputs, keyed by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from retailflow import models, plans, streaming
from retailflow.plans import (
    app_usage,
    customers,
    dimension_snapshots,
    dimension_upkeep,
    playbacks,
)
from retailflow.sinks.named_tables import NamedTables
from retailflow.sinks.tables import TableSpec
from retailflow.sinks.warehouse import Warehouse
from retailflow.streaming import (
    app_activity,
    arrival_window,
    change_split,
    change_tables,
    daily_sets,
    dimensions,
    first_orders,
    ingest,
    order_facts,
    order_totals,
    order_wide,
    payment_timeouts,
    wide_topic,
)


def _discover_queries(package: ModuleType) -> Iterator[Callable[..., DataFrame]]:
    """Yield public functions in a package's modules whose required parameters are ``spark`` and ``data_dir``."""
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for name, function in vars(import_module(module_info.name)).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                parameters = inspect.signature(function).parameters.values()
                if [
                    param.name for param in parameters if param.default is param.empty
                ] == ["spark", "data_dir"]:
                    yield function


# Each query takes a SparkSession and a feed directory, and returns a DataFrame.
QUERIES = {
    query.__name__: query
    for package in (streaming, plans, models)
    for query in _discover_queries(package)
}

# Each job takes a JobContext and returns the active StreamingQuery.
STREAM_JOBS = {
    "validate_lines": ingest.validate_lines,
    "route_app_log": ingest.route_app_log,
    "count_feed_intervals": ingest.count_feed_intervals,
    "split_row_changes": change_split.split_row_changes,
    "split_statement_changes": change_split.split_statement_changes,
    "merge_order_changes": change_tables.merge_order_changes,
    "sync_all_dimensions": change_tables.sync_all_dimensions,
    "sync_provinces": dimensions.PROVINCES.sync,
    "sync_categories": dimensions.CATEGORIES.sync,
    "sync_trademarks": dimensions.TRADEMARKS.sync,
    "sync_spus": dimensions.SPUS.sync,
    "sync_skus": dimensions.SKUS.sync,
    "sync_users": dimensions.sync_users,
    "publish_order_facts": order_facts.publish_order_facts,
    "publish_line_facts": order_facts.publish_line_facts,
    "stamp_lines_with_sku": order_facts.stamp_lines_with_sku,
    "flag_orders_on_arrival": first_orders.flag_orders_on_arrival,
    "join_orders_and_lines": order_wide.join_orders_and_lines,
    "join_fact_topics": wide_topic.join_fact_topics,
    "keep_sales_cube": wide_topic.keep_sales_cube,
    "track_unmatched": order_wide.track_unmatched,
    "join_by_arrival": arrival_window.join_by_arrival,
    "sum_spu_revenue": order_totals.sum_spu_revenue,
    "total_orders_by_hour": order_totals.total_orders_by_hour,
    "sum_sku_windows": order_totals.sum_sku_windows,
    "count_status_rates": order_totals.count_status_rates,
    "report_payment_timeouts": payment_timeouts.report_payment_timeouts,
    "record_daily_devices": app_activity.record_daily_devices,
    "estimate_daily_activity": app_activity.estimate_daily_activity,
    "cut_sessions": app_activity.cut_sessions,
    "count_daily_ids": daily_sets.count_daily_ids,
    "track_todays_ids": daily_sets.track_todays_ids,
    "record_daily_watchers": daily_sets.record_daily_watchers,
}


def _stored(spec: TableSpec) -> Callable[[Warehouse], DataFrame]:
    return lambda warehouse: (warehouse.table if spec.key else warehouse.log)(
        spec
    ).read()


# Each view takes a Warehouse and returns the current data, which is empty if the producing job has not run.
VIEWS = {
    "landed_lines": ingest.landed_lines,
    "app_messages": ingest.routed_messages,
    "feed_load": ingest.hourly_load,
    "row_changes": _stored(change_split.ROW_TOPICS),
    "statement_changes": _stored(change_split.STATEMENT_TOPICS),
    "outlet_orders": _stored(change_tables.ORDER_SNAPSHOT),
    "outlet_dimensions": change_tables.dimension_entries,
    **{name: dimension.read for name, dimension in dimensions.DIMENSIONS.items()},
    "user_history": _stored(dimension_upkeep.USER_HISTORY),
    "user_state": _stored(order_facts.USER_STATE),
    "order_facts": _stored(order_facts.ORDER_DOCUMENTS),
    "line_facts": _stored(order_facts.LINE_FACTS),
    "lines_at_arrival": _stored(order_facts.LINES_AT_ARRIVAL),
    "arrival_flags": first_orders.arrival_flags,
    "wide_rows": _stored(order_wide.WIDE),
    "wide_messages": _stored(wide_topic.WIDE_TOPIC),
    "sales_cube": wide_topic.sales_cube,
    "unmatched_rows": _stored(order_wide.UNMATCHED),
    "arrival_pairs": _stored(arrival_window.FIRST_PAIRS),
    "spu_revenue": order_totals.spu_revenue,
    "hourly_orders": order_totals.hourly_totals,
    "sku_windows": _stored(order_totals.SKU_WINDOWS),
    "status_rates": _stored(order_totals.STATUS_RATES),
    "payment_timeouts": _stored(payment_timeouts.TIMEOUTS),
    "app_events": _stored(app_usage.APP_EVENTS),
    "daily_devices": _stored(app_activity.DAILY_DEVICES),
    "daily_estimates": _stored(app_activity.DAILY_ESTIMATES),
    "sessions": _stored(app_activity.SESSIONS),
    "daily_ids": _stored(daily_sets.DAILY_IDS),
    "running_ids": daily_sets.running_distinct_ids,
    "daily_watchers": _stored(daily_sets.DAILY_WATCHERS),
}

# Plain tables that batch jobs publish as daily partitions.
DAY_TABLES = (
    playbacks.PLAYBACKS,
    playbacks.PLAYBACK_REJECTS,
    customers.CUSTOMERS,
    *dimension_snapshots.SNAPSHOT_TABLES.values(),
)


def register_daily_tables(tables: NamedTables) -> None:
    """Register each published table in ``DAY_TABLES`` with the SQL catalog."""
    for table in filter(tables.exists, DAY_TABLES):
        tables.attach(table)


def register_views(warehouse: Warehouse) -> None:
    """Register each entry in ``VIEWS`` as a temp view over the warehouse's current state."""
    for name, read_view in VIEWS.items():
        read_view(warehouse).createOrReplaceTempView(name)
