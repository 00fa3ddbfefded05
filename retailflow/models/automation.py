"""Rule-based bot detection for devices driven by scripts or emulators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    concat_ws,
    count_distinct,
    count_if,
    expr,
    log1p,
    stddev,
    struct,
    try_divide,
    when,
)

from retailflow.functions.columns import null_if_empty
from retailflow.functions.numeric import as_integer, null_if_out_of_range
from retailflow.functions.times import HOUR_SECONDS, MILLIS, iso_day, epoch_to_bucket
from retailflow.operators.sequences import after, before, with_running_aggregates
from retailflow.session import materialize
from retailflow.sources.app_log import SESSION_GAP_MS, app_events, deduplicate_events
from retailflow.sources.tables import read_table

# Each signal flags behaviour that is implausible for a person with one phone. The timing thresholds
# were tuned to about 90% precision on the manually reviewed campaign devices.
SIGNALS = {
    "metronome": "steps >= 8 AND similar_share > 0.5",
    "too_fast": "steps >= 8 AND exp(mean_log_gap) < 1500",
    "fixed_stay": "steps >= 5 AND spread_log_stay < 0.3",
    "false_stay": "steps >= 5 AND overstay_share > 0.5",
    "one_page": "steps >= 8 AND same_page_share > 0.4",
    "never_sleeps": "busiest_day_hours >= 20",
    "many_models": "models >= 4",
    "many_accounts": "accounts >= 12",
}
# Boolean features of a step (the transition to the next event). Gap and stay (dwell time) are in milliseconds.
_STEP_FEATURES = {
    "steady": "gap > 0 AND abs(gap - previous_gap) <= gap / 10",
    "similar": "abs(gap - previous_gap) <= gap / 3",
    "rapid": "gap < 500",
    "same_stay": "stay = following.stay",
    "overstay": "stay > gap + 1000",
    "true_stay": "abs(stay - gap) <= 1000 + gap / 5",
    "same_page": "page_id = following.page_id",
    "turning_back": "preceding.page_id = following.page_id",
}
_NIGHT_END_HOUR = 6


def behaviour_events(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read and deduplicate a feed's app events. Resent duplicates would look like impossibly fast taps."""
    events = app_events(
        read_table(spark, data_dir, feed), "uid", "md", "ch", "page_id", "during_time"
    )
    identity_cols = (null_if_empty(name).alias(name) for name in ("uid", "md", "ch"))
    dwell_time = as_integer("during_time").cast("double").alias("stay")
    return materialize(
        deduplicate_events(
            events, "mid", "ts", "day", "page_id", dwell_time, *identity_cols
        ).drop("digest")
    )


def _with_event_gaps(events: DataFrame) -> DataFrame:
    """Add each event's previous and next event and the time gaps to them. Gaps across sessions are null."""
    event_struct = struct("ts", "seq", "stay", "page_id")
    timeline = events.select("mid", "day", "ts", "seq", "stay", "page_id")
    neighbours = {
        "preceding": before(F.max, event_struct),
        "following": after(F.min, event_struct),
    }
    with_neighbours = with_running_aggregates(
        timeline, ["mid"], ["ts", "seq"], **neighbours
    )
    gaps = {"gap": expr("following.ts - ts"), "previous_gap": expr("ts - preceding.ts")}
    return with_neighbours.withColumns(
        {
            name: null_if_out_of_range(gap, 0, SESSION_GAP_MS)
            for name, gap in gaps.items()
        }
    )


def compute_device_features(events: DataFrame) -> DataFrame:
    """Compute timing statistics, step feature shares, daily activity and model and account counts per device."""
    hour = epoch_to_bucket("ts", HOUR_SECONDS * MILLIS) % 24
    step_counts = {
        feature: count_if(expr(f"gap IS NOT NULL AND {rule}"))
        for feature, rule in _STEP_FEATURES.items()
    }
    event_stats = (
        _with_event_gaps(events)
        .groupBy("mid")
        .agg(
            F.count("*").alias("events"),
            F.count("gap").alias("steps"),
            *(
                try_divide(count, F.count("gap")).alias(f"{feature}_share")
                for feature, count in step_counts.items()
            ),
            *(avg(log1p(name)).alias(f"mean_log_{name}") for name in ("gap", "stay")),
            *(
                stddev(log1p(name)).alias(f"spread_log_{name}")
                for name in ("gap", "stay")
            ),
            avg((hour < _NIGHT_END_HOUR).cast("int")).alias("night_share"),
            expr(
                "count(DISTINCT page_id, following.page_id) / count(*) AS move_variety"
            ),
        )
    )
    daily_hours = events.groupBy("mid", "day").agg(count_distinct(hour).alias("hours"))
    activity = daily_hours.groupBy("mid").agg(
        F.count("*").alias("active_days"), F.max("hours").alias("busiest_day_hours")
    )
    identity_counts = events.groupBy("mid").agg(
        count_distinct("md").alias("models"), count_distinct("uid").alias("accounts")
    )
    return event_stats.join(activity, "mid").join(identity_counts, "mid")


def classify_devices(events: DataFrame) -> DataFrame:
    """Return one row per device with its features, triggered ``signals`` and ``is_automated`` flag."""
    signals = concat_ws(
        ",", *(when(expr(rule), name) for name, rule in SIGNALS.items())
    )
    return compute_device_features(events).withColumns(
        {"signals": signals, "is_automated": signals != ""}
    )


def automated_device_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every device in the app log as automated or not, with its features and triggered signals."""
    return classify_devices(behaviour_events(spark, data_dir, "app_log"))


def dau_without_automated_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active devices, split into automated and human."""
    events = behaviour_events(spark, data_dir, "app_log")
    automated = (
        classify_devices(events).filter("is_automated").select("mid", "is_automated")
    )
    device_days = events.select("mid", "day").distinct().join(automated, "mid", "left")
    return device_days.groupBy(iso_day("day").alias("dt")).agg(
        F.count("*").alias("devices"),
        F.count("is_automated").alias("automated_devices"),
        expr("count_if(is_automated IS NULL) AS human_devices"),
    )
