"""Command-line interface. See ``python -m retailflow --help``."""

from __future__ import annotations

import argparse
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from retailflow.catalog import (
    QUERIES,
    STREAM_JOBS,
    VIEWS,
    register_daily_tables,
    register_views,
)
from retailflow.plans import (
    active_devices,
    app_usage,
    customers,
    dimension_snapshots,
    dimension_upkeep,
    erasure,
    exchange,
    member_activity,
    outlet_layers,
    playbacks,
    player_logs,
    watching,
)
from retailflow.session import build_session
from retailflow.sinks.databases import Database
from retailflow.sinks.loads import PublishedLoads
from retailflow.sinks.named_tables import DEFAULT_DATABASE, NamedTables
from retailflow.sinks.warehouse import Warehouse
from retailflow.sources.feeds import (
    UNLIMITED_FILE_AGE,
    DEFAULT_BYTES_PER_BATCH,
    DEFAULT_RECORDS_PER_BATCH,
    FeedSource,
    FileFeedSource,
    KafkaFeedSource,
)
from retailflow.sources.player_log import read_watch_records
from retailflow.sources.shop import ShopReader
from retailflow.sources.tables import read_table
from retailflow.streaming import dimensions
from retailflow.streaming.backlog import with_sorted_feed, sort_by_arrival
from retailflow.streaming.change_split import TopicFeedSource
from retailflow.streaming.context import DEFAULT_TRIGGER_INTERVAL, JobContext


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _named_tables(spark: SparkSession, args: argparse.Namespace) -> NamedTables:
    return NamedTables(spark, f"{args.warehouse}/tables", args.schema)


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a directory of feeds."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.output)


def ask_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement against the warehouse's tables and views."""
    register_views(Warehouse(spark, args.warehouse))
    register_daily_tables(_named_tables(spark, args))
    _write_or_show(spark.sql(args.statement), args.output)


def _load_database_config(settings_file: str | None) -> Database | None:
    """Load the database ``url`` and any additional JDBC options from a TOML file."""
    if settings_file is None:
        return None
    settings = tomllib.loads(Path(settings_file).read_text())
    return Database(settings.pop("url"), settings)


def _build_feeds(warehouse: Warehouse, args: argparse.Namespace) -> FeedSource:
    if args.kafka:
        return KafkaFeedSource(
            args.kafka,
            args.max_records,
            dict(pair.split("=", 1) for pair in args.topic),
        )
    if args.captured:
        return TopicFeedSource(warehouse, args.captured, args.max_files, args.max_bytes)
    return FileFeedSource(
        args.data,
        args.max_files,
        args.player_text,
        args.drain,
        args.max_bytes,
        args.max_file_age,
    )


def _configure_job(
    name: str, settings_file: str | None
) -> Callable[[JobContext], StreamingQuery]:
    """Bind a streaming job to the parameters in its section of a TOML file."""
    sections = tomllib.loads(Path(settings_file).read_text()) if settings_file else {}
    if unknown_jobs := sections.keys() - STREAM_JOBS.keys():
        raise ValueError(
            f"{settings_file} has sections for unknown jobs: {', '.join(sorted(unknown_jobs))}"
        )
    return partial(STREAM_JOBS[name], **sections.get(name, {}))


def _resolve_jobs(
    name: str, args: argparse.Namespace
) -> list[Callable[[JobContext], StreamingQuery]]:
    """Return the named job, preceded by a sort job if it needs its input files in arrival order."""
    job = _configure_job(name, args.settings)
    if name != "flag_orders_on_arrival" or not args.data:
        return [job]
    return [
        partial(sort_by_arrival, feed="order_info"),
        lambda context: job(with_sorted_feed(context, "order_info")),
    ]


def run_streams(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run streaming jobs against a warehouse."""
    warehouse = Warehouse(
        spark, args.warehouse, args.publish_to, _load_database_config(args.database)
    )
    context = JobContext(
        _build_feeds(warehouse, args),
        warehouse,
        None if args.drain else args.interval,
        args.recovery,
    )
    jobs = [job for name in args.jobs for job in _resolve_jobs(name, args)]
    if args.drain:
        # Run sequentially so that each job sees the output of the earlier jobs.
        for job in jobs:
            context.run(job)
    else:
        context.run(*jobs)


def fill_dimensions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the six dimension tables from all messages received so far."""
    tables = (
        dimensions.PROVINCES,
        dimensions.build_user_dimension(args.today),
        dimensions.SKUS,
    )
    dimensions.load_dimensions(Warehouse(spark, args.warehouse), args.data, *tables)


def import_dimension(spark: SparkSession, args: argparse.Namespace) -> None:
    """Seed a dimension table from a database table."""
    warehouse = Warehouse(spark, args.warehouse)
    dimension = dimensions.DIMENSIONS[args.dimension]
    exchange.import_dimension(
        warehouse,
        dimension,
        _load_database_config(args.database),
        args.table,
        args.split_by,
    )


def merge_user_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new user messages into the user history table."""
    store = Warehouse(spark, args.warehouse).during("merge_user_history")
    dimension_upkeep.merge_user_history(
        read_table(spark, args.data, "user_info"), store
    )


def repair_sku_names(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the stale names in the SKU table."""
    _write_or_show(
        dimension_upkeep.repair_sku_names(Warehouse(spark, args.warehouse)), None
    )


def build_outlet_layers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the outlet's warehouse layers, from CDC envelopes to daily product totals."""
    context = JobContext(
        FileFeedSource(args.data, must_exist=True),
        Warehouse(spark, args.warehouse),
        interval=None,
    )
    outlet_layers.build_outlet_layers(context, ShopReader(spark, args.data))


def answer_dau(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the dashboard response for one day's active devices."""
    print(
        active_devices.dau_response(Warehouse(spark, args.warehouse), args.day).first()[
            "response"
        ]
    )


def export_documents(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export one day's documents as bulk requests for a search index."""
    spec = exchange.DOCUMENT_TABLES[args.documents]
    exchange.export_documents(
        Warehouse(spark, args.warehouse), spec, args.day, args.documents, args.output
    )


def load_app_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load app messages into the typed event table."""
    store = Warehouse(spark, args.warehouse).during("load_app_events")
    app_usage.load_app_events(read_table(spark, args.data, "app_log"), store)


def summarize_watchers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the player log into the daily viewer summaries for each course."""
    store = Warehouse(spark, args.warehouse).during("summarize_watchers")
    watching.summarize_watchers(
        read_watch_records(spark, args.data, "value.cosid"), store
    )


def count_watchers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Estimate distinct viewers per course over a date range from the daily summaries."""
    _write_or_show(
        watching.estimate_watchers_between(
            Warehouse(spark, args.warehouse), args.first_day, args.last_day
        ),
        args.output,
    )


def list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a table's superseded directories, which are no longer read and can be expired."""
    for folder in PublishedLoads(spark, args.table).superseded():
        print(f"{args.table}/{folder.name}")


def export_player_records(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the player log as tab-separated records."""
    player_logs.export_player_records(
        spark, args.input, args.output, args.fields, args.files
    )


def load_player_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one day of the player log into its partition of a catalog table."""
    player_logs.load_player_log(
        spark, args.input, args.day, args.table, args.quarantine, args.location
    )


def load_playbacks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the given days of the player log into the playback table."""
    playbacks.load_playbacks(_named_tables(spark, args), args.input, args.days)


def publish_snapshots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish end-of-day snapshots of the six dimensions for the given days."""
    dimension_snapshots.publish_snapshots(
        _named_tables(spark, args), ShopReader(spark, args.data), args.days
    )


def summarize_customers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one day's partition of the customer table."""
    customers.summarize_customers(
        _named_tables(spark, args), ShopReader(spark, args.data), args.day
    )


def erase_accounts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write copies of the user, order and app feeds with closed accounts removed."""
    erasure.erase_closed_accounts(spark, args.data, args.output)


def repair_nicknames(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a copy of the player log with no line feeds in nicknames."""
    player_logs.repair_nicknames(spark, args.input, args.output)


def store_activity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write member activity as typed events, partitioned by day."""
    member_activity.write_activity_by_day(spark, args.input, args.output)


def mask_phones(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export member activity lines with phone numbers masked."""
    member_activity.export_masked_lines(spark, args.input, args.output)


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("jobs", nargs="+", choices=STREAM_JOBS, metavar="JOB")
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="the folder in which the feeds land as NAME.parquet"
    )
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="read the feeds from Kafka"
    )
    source_group.add_argument(
        "--captured",
        metavar="DATABASE",
        help="read that database's changes from the stored topics",
    )
    parser.add_argument(
        "--topic",
        action="append",
        default=[],
        metavar="FEED=TOPIC",
        help="a feed's Kafka topic",
    )
    parser.add_argument(
        "--player-text", help="a folder of raw text files to take the player log from"
    )
    parser.add_argument(
        "--publish-to", metavar="SERVERS", help="also send published messages to Kafka"
    )
    parser.add_argument(
        "--database",
        metavar="FILE",
        help="also write reported figures to this database",
    )
    parser.add_argument(
        "--settings", metavar="FILE", help="job parameters, one TOML section per job"
    )
    parser.add_argument(
        "--recovery",
        help="the folder for saved positions; by default inside the warehouse",
    )
    parser.add_argument(
        "--interval", default=DEFAULT_TRIGGER_INTERVAL, help="the time between batches"
    )
    parser.add_argument(
        "--drain",
        action="store_true",
        help="work off what has arrived, job by job, then stop",
    )
    parser.add_argument(
        "--max-bytes",
        type=int,
        default=DEFAULT_BYTES_PER_BATCH,
        help="per file feed and batch",
    )
    parser.add_argument(
        "--max-files", type=int, help="per file feed and batch, instead of --max-bytes"
    )
    parser.add_argument(
        "--max-file-age",
        default=UNLIMITED_FILE_AGE,
        help="forget and skip landed files older than this",
    )
    parser.add_argument(
        "--max-records",
        type=int,
        default=DEFAULT_RECORDS_PER_BATCH,
        help="per Kafka feed and batch",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="retailflow")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(
                positional,
                type=date.fromisoformat if positional.endswith("day") else str,
            )
        return subparser

    subparsers.add_parser(
        "list", help="List the queries, streaming jobs and views."
    ).set_defaults(action=None)
    query_parser = add_command("query", run_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "data", help="the folder that holds the feeds as NAME.parquet"
    )
    sql_parser = add_command("sql", ask_warehouse, "warehouse", "statement")
    watchers_parser = add_command(
        "watchers", count_watchers, "warehouse", "first_day", "last_day"
    )
    for report_parser in (query_parser, sql_parser, watchers_parser):
        report_parser.add_argument(
            "--output",
            help="a new folder for the result; without it, the first rows are shown",
        )
    _add_stream_options(add_command("stream", run_streams, "warehouse"))

    dimensions_parser = add_command(
        "load-dimensions", fill_dimensions, "warehouse", "data"
    )
    dimensions_parser.add_argument(
        "--today", type=date.fromisoformat, help="the day for which ages are worked out"
    )
    import_parser = add_command(
        "import-dimension", import_dimension, "warehouse", "database", "table"
    )
    import_parser.add_argument("dimension", choices=dimensions.DIMENSIONS)
    import_parser.add_argument(
        "--split-by", help="a numeric column by which to read in parallel"
    )
    add_command("merge-user-history", merge_user_history, "warehouse", "data")
    add_command("repair-sku-names", repair_sku_names, "warehouse")
    add_command("outlet-layers", build_outlet_layers, "warehouse", "data")
    add_command("load-app-events", load_app_events, "warehouse", "data")
    add_command("dau", answer_dau, "warehouse", "day")
    documents_parser = add_command(
        "export-documents", export_documents, "warehouse", "day", "output"
    )
    documents_parser.add_argument("documents", choices=exchange.DOCUMENT_TABLES)
    add_command("summarize-watchers", summarize_watchers, "warehouse", "data")
    add_command("superseded", list_superseded, "table")
    playbacks_parser = add_command(
        "load-playbacks", load_playbacks, "warehouse", "input"
    )
    snapshots_parser = add_command(
        "publish-snapshots", publish_snapshots, "warehouse", "data"
    )
    for daily_parser in (playbacks_parser, snapshots_parser):
        daily_parser.add_argument(
            "days", nargs="+", type=date.fromisoformat, metavar="DAY"
        )
    customers_parser = add_command(
        "summarize-customers", summarize_customers, "warehouse", "data", "day"
    )
    for catalog_parser in (
        sql_parser,
        playbacks_parser,
        snapshots_parser,
        customers_parser,
    ):
        catalog_parser.add_argument(
            "--schema",
            default=DEFAULT_DATABASE,
            help="the catalog's name for the warehouse's tables",
        )
    add_command("erase-accounts", erase_accounts, "data", "output")

    export_parser = add_command(
        "export-player-records", export_player_records, "input", "output"
    )
    export_parser.add_argument(
        "--fields",
        default=player_logs.DEFAULT_FIELDS,
        help="members, a dash, members of value",
    )
    export_parser.add_argument(
        "--files",
        type=int,
        default=player_logs.DEFAULT_NUM_FILES,
        help="how many; 0 for one per task",
    )
    player_log_parser = add_command(
        "load-player-log", load_player_log, "input", "day", "table", "quarantine"
    )
    player_log_parser.add_argument(
        "--location", help="the table's folder; by default in spark.sql.warehouse.dir"
    )
    add_command("repair-nicknames", repair_nicknames, "input", "output")
    add_command("store-activity", store_activity, "input", "output")
    add_command("mask-phones", mask_phones, "input", "output")
    return parser


def _print_catalog() -> None:
    for title, entries in (("Queries", QUERIES), ("Streaming jobs", STREAM_JOBS)):
        print(f"{title}:")
        for name, function in entries.items():
            print(f"  {name}: {function.__doc__.splitlines()[0]}")
    print("Views:", *VIEWS, sep="\n  ")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.action is None:
        _print_catalog()
    else:
        args.action(spark or build_session(), args)
