"""Clean and load the video player's raw log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    replace,
    size,
    when,
)

from retailflow import folders
from retailflow.functions.columns import prevent_filter_pushdown
from retailflow.functions.strict_json import with_json
from retailflow.functions.text import (
    form_value,
    from_first_brace,
    has_stray_percent,
    lenient_url_decode,
    single_line,
    split_tab_fields,
    replace_field,
)
from retailflow.functions.times import compact_day
from retailflow.session import cached, run_concurrently, materialize, new_scratch_path
from retailflow.sinks.files import rejects_path, write_text
from retailflow.sinks.named_tables import overwrite_day_partitions, new_scratch_table
from retailflow.sinks.warehouse import raw_if_rejected, select_rejects
from retailflow.sources.player_log import (
    FIELD_COUNT,
    NICKNAME_FIELD_INDEX,
    filter_by_arrival_days,
    parse_player_log,
    with_form,
)
from retailflow.sources.tables import is_parquet, read_lines, read_table, table_path

# Top-level payload fields come before the dash; fields of the nested ``value`` object come after it.
DEFAULT_FIELDS = (
    "uid,did,ip,os,model,chl,ver,ts-cid,cpid,cosid,optype,stapos,endpos,wsize"
)
DEFAULT_NUM_FILES = 3


def parse_field_paths(fields: str) -> list[str]:
    """Parse a field list such as ``uid,ts-cid,optype`` into JSON field paths."""
    common_fields, _, event_fields = fields.partition("-")
    paths = [
        prefix + name.strip()
        for prefix, names in (("", common_fields), ("value.", event_fields))
        for name in names.split(",")
    ]
    return [path for path in paths if path not in ("", "value.")]


def player_records(lines: DataFrame, fields: str = DEFAULT_FIELDS) -> DataFrame:
    """Add a tab-separated ``record`` to each line, or a reject ``reason`` if it cannot be parsed.

    Stray percent signs are dropped before URL decoding. Missing fields are written as ``null``.
    """
    paths = parse_field_paths(fields)
    decoded = with_form(lines).withColumn("_decoded", lenient_url_decode("form"))
    field_values = (coalesce(single_line(f"doc.{path}"), lit("null")) for path in paths)
    return with_json(decoded, from_first_brace("_decoded"), paths).select(
        *lines.columns,
        when(isnotnull("doc"), concat_ws("\t", *field_values)).alias("record"),
        expr(
            "CASE WHEN form IS NULL THEN 'field_count' WHEN doc IS NULL THEN 'bad_json' END AS reason"
        ),
    )


def export_player_records(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    fields: str = DEFAULT_FIELDS,
    num_files: int | None = DEFAULT_NUM_FILES,
) -> DataFrame:
    """Write valid records as text to a new directory, and rejected lines to ``<output_path>.rejected``.

    :param num_files: number of output files. If None or 0, each task writes its own file, avoiding a shuffle.
    """
    if folders.exists(spark, output_path):
        raise FileExistsError(output_path)
    lines = read_lines(spark, input_path, "behavior_log")
    parsed = materialize(
        player_records(lines, fields).select(
            "line_id", "record", "reason", raw_if_rejected("line")
        )
    )
    records = parsed.filter("record IS NOT NULL").select("line_id", "record")
    run_concurrently(
        spark,
        lambda: write_text(records.select("record"), output_path, num_files),
        lambda: select_rejects(parsed, "line_id", "line").write.parquet(
            rejects_path(output_path)
        ),
    )
    return records


def behavior_log_to_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert player log lines to tab-separated records of the configured JSON fields."""
    return export_player_records(
        spark,
        table_path(data_dir, "behavior_log"),
        new_scratch_path(spark, "player-records"),
    )


def _read_lines_for_day(
    spark: SparkSession, input_path: str, day: date | None
) -> DataFrame:
    """Read log lines and add the load day ``dt``. Parquet input is filtered by arrival day; raw text is read in full."""
    lines = read_lines(spark, input_path, "behavior_log")
    if day is None:
        return lines.withColumn("dt", compact_day("recv_time"))
    if is_parquet(input_path):
        lines = filter_by_arrival_days(lines, [day])
    return lines.withColumn("dt", lit(f"{day:%Y%m%d}"))


def load_player_log(
    spark: SparkSession,
    input_path: str,
    load_day: date | None,
    table: str,
    quarantine_path: str,
    location: str | None = None,
) -> None:
    """Overwrite a day's partition of ``table`` with the event type and log text of that day's lines.

    If ``load_day`` is None, all arrival days are loaded in one pass. Lines that
    cannot be decoded are appended to ``quarantine_path`` with the run timestamp.
    """
    forms = with_form(_read_lines_for_day(spark, input_path, load_day))
    reason = when(isnull("form"), "field_count").when(
        has_stray_percent("form"), "bad_escape"
    )
    event_cols = {
        "en_type": form_value("form", "ltype"),
        "log_str": form_value("form", "log"),
    }
    validated = forms.withColumn("reason", prevent_filter_pushdown(reason)).withColumns(
        event_cols
    )
    with cached(
        validated.select(
            "line_id", *event_cols, "dt", "reason", raw_if_rejected("line")
        )
    ) as parsed:
        valid_rows = parsed.filter("reason IS NULL").select(*event_cols, "dt")
        rejected_rows = select_rejects(
            parsed, "line_id", "line", "dt", "now() AS loaded_at"
        )
        run_concurrently(
            spark,
            lambda: overwrite_day_partitions(
                valid_rows, table, location, load_day and f"{load_day:%Y%m%d}"
            ),
            lambda: rejected_rows.write.mode("append").parquet(quarantine_path),
        )


def behavior_log_day_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all days of the player log and return the warehouse table of event types and log text."""
    table, location = new_scratch_table(spark, "player_events")
    load_player_log(
        spark,
        table_path(data_dir, "behavior_log"),
        None,
        table,
        rejects_path(location),
        location,
    )
    return spark.table(table)


def write_player_forms(
    lines: DataFrame, table: str, location: str | None = None
) -> None:
    """Write the URL-encoded forms of well-formed lines to a catalog table partitioned by arrival day."""
    forms = with_form(lines).select(
        "line_id", "form", compact_day("recv_time").alias("dt")
    )
    overwrite_day_partitions(forms.filter("form IS NOT NULL"), table, location)


def preview_table(spark: SparkSession, table: str, num_rows: int = 10) -> DataFrame:
    return spark.sql(
        "SELECT * FROM IDENTIFIER(:table) ORDER BY line_id LIMIT :rows",
        {"table": table, "rows": num_rows},
    )


def warehouse_table_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 10
) -> DataFrame:
    """Write well-formed player log lines to a catalog table and query its first rows with SQL."""
    table, location = new_scratch_table(spark, "player_forms")
    write_player_forms(read_table(spark, data_dir, "behavior_log"), table, location)
    return preview_table(spark, table, num_rows)


def repair_nicknames(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Remove line feeds from the nickname field and write the well-formed lines as text."""
    lines = read_lines(spark, input_path, "behavior_log")
    split_lines = lines.select(
        "line_id", prevent_filter_pushdown(split_tab_fields("line")).alias("fields")
    )
    nickname = replace(get("fields", NICKNAME_FIELD_INDEX), lit("\n"))
    repaired_line = replace_field(col("fields"), NICKNAME_FIELD_INDEX, nickname).alias(
        "line"
    )
    valid_lines = split_lines.filter(size("fields") == FIELD_COUNT)
    repaired = materialize(
        valid_lines.select("line_id", nickname.alias("nickname"), repaired_line)
    )
    write_text(repaired.select("line"), output_path)
    return repaired


def nickname_newline_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player log with line feeds removed from nicknames, so they do not split a record across lines."""
    return repair_nicknames(
        spark,
        table_path(data_dir, "behavior_log"),
        new_scratch_path(spark, "repaired-lines"),
    )


def behavior_log_reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player log lines by arrival day and outcome: 'ok' for watch records, otherwise the reject reason."""
    parsed = parse_player_log(read_table(spark, data_dir, "behavior_log"))
    return parsed.groupBy(
        compact_day("recv_time").alias("dt"), expr("coalesce(reason, 'ok') AS outcome")
    ).agg(
        count("*").alias("lines"),
        count_distinct("line_id").alias("distinct_lines"),
        F.min("line_id").alias("first_line_id"),
    )
