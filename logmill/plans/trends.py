"""Dashboard metrics: rate trends, subtotals, top users and version adoption.

Logs are aggregated first, so the windows here run over one row per day or per version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logmill.functions.logic import is_true, true_condition_names
from logmill.functions.text import is_release_version, version_sort_key
from logmill.operators.groups import top_n_per_group
from logmill.record import is_failure, log_date, log_totals, is_success


def compute_success_rate_trend(logs: DataFrame) -> DataFrame:
    """Compute the daily and trailing 7-day success rates per region."""
    window_7d = _region_date_window(-6, 0)
    return _count_daily_logs(logs, is_success(), "success_logs").withColumns(
        {
            "success_rate": F.col("success_logs") / F.col("total_logs"),
            "success_rate_7d": F.sum("success_logs").over(window_7d)
            / F.sum("total_logs").over(window_7d),
        }
    )


def detect_failure_spikes(
    logs: DataFrame, factor: int = 2, min_logs: int = 10
) -> DataFrame:
    """Flag dates when a region's failure rate is at least ``factor`` times its prior 7-day rate.

    The date and its baseline period each need ``min_logs`` rows. Rates are compared by exact
    cross-multiplication, using decimals because the products overflow 64 bits on large tables.
    """
    baseline_window = _region_date_window(-7, -1)
    total = F.col("total_logs")
    failures = F.col("failed_logs")
    baseline_total = F.sum(total).over(baseline_window)
    baseline_failures = F.sum(failures).over(baseline_window)
    decimal_type = "decimal(19, 0)"
    meets_threshold = (
        failures.cast(decimal_type) * baseline_total
        >= (baseline_failures * factor).cast(decimal_type) * total
    )
    is_spike = (
        (total >= min_logs)
        & (baseline_total >= min_logs)
        & (failures > 0)
        & meets_threshold
    )
    return _count_daily_logs(logs, is_failure(), "failed_logs").select(
        "region",
        "date",
        total,
        (failures / total).alias("failure_rate"),
        (baseline_failures / baseline_total).alias("baseline_rate"),
        is_true(is_spike).alias("is_spike"),
    )


def compute_activity_subtotals(
    logs: DataFrame, dimensions: Sequence[str] = ("region", "version", "action")
) -> DataFrame:
    """Count logs, failures and exact distinct users over a cube of ``dimensions``.

    ``grouped_by`` identifies the grouping set, which distinguishes subtotals from null values.
    Rows are pre-aggregated per user before the cube expands them.
    """
    grouping_set = true_condition_names(
        {name: F.grouping(name) == 0 for name in dimensions}
    )
    return (
        logs.groupBy(*dimensions, "user_id")
        .agg(*log_totals())
        .cube(*dimensions)
        .agg(
            F.array_join(grouping_set, ",").alias("grouped_by"),
            F.sum("total_logs").alias("total_logs"),
            F.sum("failed_logs").alias("failed_logs"),
            F.count_distinct("user_id").alias("users"),
        )
        .select("grouped_by", *dimensions, "total_logs", "failed_logs", "users")
    )


def get_top_users_per_region(logs: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most active users per region, with their share of the region's rows."""
    activity = logs.groupBy("region", "user_id").agg(
        F.count("*").alias("activity_count")
    )
    totals = activity.groupBy(F.col("region").alias("_region")).agg(
        F.sum("activity_count").alias("_total")
    )
    top_users = top_n_per_group(
        activity, ["region"], [F.desc("activity_count"), "user_id"], n
    )
    return top_users.join(totals, F.col("region").eqNullSafe(F.col("_region"))).select(
        "region",
        "position",
        "user_id",
        "activity_count",
        (F.col("activity_count") / F.col("_total")).alias("region_share"),
    )


def compute_version_adoption(logs: DataFrame) -> DataFrame:
    """Count users per date by the highest well-formed version they used that day."""
    version = F.col("version")
    return (
        logs.filter(is_release_version(version))
        .select(log_date(), "user_id", version)
        .distinct()
        .groupBy("date", "user_id")
        .agg(F.max(version_sort_key(version))["version"].alias("version"))
        .groupBy("date", "version")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "user_share",
            F.col("users") / F.sum("users").over(Window.partitionBy("date")),
        )
    )


def _count_daily_logs(logs: DataFrame, condition: Column, output_col: str) -> DataFrame:
    return logs.groupBy("region", log_date()).agg(
        F.count("*").alias("total_logs"), F.count_if(condition).alias(output_col)
    )


def _region_date_window(start: int, end: int) -> WindowSpec:
    return (
        Window.partitionBy("region")
        .orderBy(F.unix_date("date"))
        .rangeBetween(start, end)
    )
