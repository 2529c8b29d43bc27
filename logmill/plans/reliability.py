"""Reliability metrics: outages, release regressions, crash hotspots and peak concurrency."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.functions.clock import SECOND, period_start
from logmill.functions.logic import is_true
from logmill.functions.text import is_release_version, version_sort_key
from logmill.operators.timeline import merge_spans
from logmill.record import is_failure, log_totals

# A crash report stores its stack trace in the action column, one frame per line, innermost first.
_CRASH_PREFIX = "crash_report:"
_STACK_FRAME_PATTERN = r"\bat ([\w.]+):[0-9]+"


def detect_region_outages(
    logs: DataFrame,
    bucket_size: timedelta = timedelta(minutes=15),
    min_addresses: int = 3,
    min_failed_percent: float = 50,
) -> DataFrame:
    """Detect outages as consecutive time buckets in which a region has a high failure rate.

    A bucket's failures must come from at least ``min_addresses`` distinct IP addresses, so a
    single client retrying or brute-forcing passwords is not reported as an outage.
    """
    total = F.col("total_logs")
    failures = F.col("failed_logs")
    start = F.col("session_start")
    failing_ip_count = F.count_distinct(F.when(is_failure(), F.col("ip_address")))
    outage_buckets = (
        logs.groupBy(
            "region",
            period_start(F.col("timestamp"), bucket_size).alias("session_start"),
        )
        .agg(*log_totals(), failing_ip_count.alias("_addresses"))
        .filter(F.col("_addresses") >= min_addresses)
        .filter(failures * 100 >= total * min_failed_percent)
        .select(
            "region",
            start,
            (start + F.lit(bucket_size)).alias("session_end"),
            total,
            failures,
        )
    )
    return merge_spans(outage_buckets, "region", gap=timedelta(0)).select(
        "region",
        start.alias("outage_start"),
        F.col("session_end").alias("outage_end"),
        total,
        failures,
    )


def detect_release_regressions(
    logs: DataFrame, min_logs: int = 30, min_z: float = 3
) -> DataFrame:
    """Compare each action's failure rate in every release with the previous release.

    ``z_score`` is the increase in standard errors (two-proportion z-test). A regression is flagged
    when it reaches ``min_z`` and both releases have at least ``min_logs`` rows for the action.
    """
    window = Window.partitionBy("action").orderBy(version_sort_key(F.col("version")))
    total = F.col("total_logs")
    failures = F.col("failed_logs")
    prev_total = F.lag(total).over(window)
    prev_failures = F.lag(failures).over(window)
    rate = failures / total
    prev_rate = prev_failures / prev_total
    pooled_rate = (failures + prev_failures) / (total + prev_total)
    std_error = F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / total + 1 / prev_total))
    z_score = F.try_divide(rate - prev_rate, std_error)
    has_min_logs = (total >= min_logs) & (prev_total >= min_logs)
    return (
        logs.filter(is_release_version(F.col("version")))
        .groupBy("action", "version")
        .agg(*log_totals())
        .select(
            "action",
            "version",
            F.lag("version").over(window).alias("previous_version"),
            total,
            rate.alias("failure_rate"),
            prev_rate.alias("previous_rate"),
            z_score.alias("z_score"),
            is_true(has_min_logs & (z_score >= min_z)).alias("is_regression"),
        )
    )


def find_crash_hotspots(logs: DataFrame) -> DataFrame:
    """Count crashes and affected users for each function in the crash stack traces.

    ``crashes`` counts a report once even if the function appears in several frames. ``innermost``
    counts the reports in which the function is the innermost frame.
    """
    frames = F.array_distinct(
        F.regexp_extract_all("action", F.lit(_STACK_FRAME_PATTERN))
    )
    return (
        logs.filter(F.col("action").startswith(_CRASH_PREFIX))
        .select("timestamp", "user_id", F.posexplode(frames).alias("depth", "function"))
        .groupBy("function")
        .agg(
            F.count("*").alias("crashes"),
            F.count_if(F.col("depth") == 0).alias("innermost"),
            F.count_distinct("user_id").alias("users"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def compute_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute each date's peak concurrent sessions per second and when the peak first occurs.

    Sessions are split at midnight, so the sweep line runs independently per date. Start and end
    deltas are pre-aggregated per second, which limits the running sum to 86,401 rows per date.
    """
    start, end = (
        period_start(F.col(name), SECOND) for name in ("session_start", "session_end")
    )
    midnight = F.col("date").cast("timestamp_ntz")
    open_ts = F.greatest(start, midnight)
    close_ts = F.least(end + F.lit(SECOND), midnight + F.lit(timedelta(days=1)))
    deltas = F.stack(F.lit(2), open_ts, F.lit(1), close_ts, F.lit(-1)).alias(
        "_time", "_change"
    )
    return (
        sessions.withColumn(
            "date", F.explode(F.sequence(start.cast("date"), end.cast("date")))
        )
        .select("date", deltas)
        .groupBy("date", "_time")
        .agg(
            F.sum("_change").alias("_change"),
            F.count_if(F.col("_change") > 0).alias("_opened"),
        )
        .withColumn(
            "_open", F.sum("_change").over(Window.partitionBy("date").orderBy("_time"))
        )
        .groupBy("date")
        .agg(
            F.sum("_opened").alias("sessions"),
            F.max("_open").alias("peak_sessions"),
            F.min_by("_time", F.struct(-F.col("_open"), "_time")).alias("peak_time"),
        )
    )
