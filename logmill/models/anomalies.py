"""Detect anomalous days in each user's activity.

Each day is compared with a leave-one-out baseline of the same user's other days. A busy service
account is therefore not flagged for its normal volume, and an anomalous day can't skew its own
baseline. Every window here runs over one row per date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.record import log_date, log_totals

_BEHAVIOUR_SIGNALS = ("hours", "addresses", "regions")
SIGNALS = ("volume", *_BEHAVIOUR_SIGNALS, "failures")

_HOURS_PER_BAND = 4
# Squared and added to the measured variance, so very regular users aren't flagged for small changes.
_MIN_STDDEV = {
    "volume": 0.5,
    "hours": 0.75,
    "addresses": 0.75,
    "regions": 0.75,
    "failures": 1.0,
}


def score_user_days(logs: DataFrame, min_days: int = 5) -> DataFrame:
    """Compute an anomaly score for each user and active day.

    Each ``<signal>_z`` is the day's z-score relative to the user's other days. ``score`` combines
    them, and ``main_reason`` names the largest contributor. Users with fewer than ``min_days``
    active days are flagged with ``short_history``, as their scores are less reliable. A user with
    a single active day has no baseline and scores 0.
    """
    user_window = Window.partitionBy("user_id")
    daily_logs = F.col("total_logs")
    failures = F.col("failed_logs")
    other_day_count = F.count("*").over(user_window) - 1

    def sum_other_days(value: Column) -> Column:
        return F.sum(value).over(user_window) - value

    def z_score(signal: str) -> Column:
        value = F.col(signal)
        mean = F.try_divide(sum_other_days(value), other_day_count)
        variance = F.try_divide(sum_other_days(value**2), other_day_count) - mean**2
        return (value - mean) / F.sqrt(variance + _MIN_STDDEV[signal] ** 2)

    baseline_rate = (sum_other_days(failures) + 1) / (sum_other_days(daily_logs) + 2)
    expected_failures = daily_logs * baseline_rate
    metrics = {
        "other_days": other_day_count,
        "usual_logs": F.try_divide(sum_other_days(daily_logs), other_day_count),
        "volume": F.log(daily_logs),
        **{
            name: F.log(sum_other_days(daily_logs) + 1) - F.col(name)
            for name in _BEHAVIOUR_SIGNALS
        },
        "failures": (failures - expected_failures)
        / F.sqrt(expected_failures * (1 - baseline_rate)),
    }
    # Only volume is two-sided: more familiar behaviour or fewer failures is not anomalous.
    signal_scores = {name: F.greatest(f"{name}_z", F.lit(0.0)) for name in SIGNALS}
    signal_scores["volume"] = F.greatest(F.abs("volume_z"), F.lit(0.0))
    reasons = [
        F.struct(score, F.lit(name).alias("name"))
        for name, score in signal_scores.items()
    ]
    return (
        _aggregate_user_days(logs)
        .withColumns(metrics)
        .select(
            "user_id",
            "date",
            "total_logs",
            "failed_logs",
            "usual_logs",
            (F.col("other_days") < min_days - 1).alias("short_history"),
            *[z_score(name).alias(f"{name}_z") for name in SIGNALS],
        )
        .withColumn("score", F.sqrt(sum(score**2 for score in signal_scores.values())))
        .withColumn(
            "main_reason", F.when(F.col("score") > 0, F.greatest(*reasons)["name"])
        )
    )


def rank_user_days(logs: DataFrame) -> DataFrame:
    """Return all user-days, sorted by descending anomaly score."""
    return score_user_days(logs).orderBy(F.desc("score"), "user_id", "date")


def _aggregate_user_days(logs: DataFrame) -> DataFrame:
    """Aggregate log counts and the familiarity of each behaviour signal per user and day.

    Familiarity is the mean, over the day's rows, of the logarithm of how often the row's value
    occurs on the user's other days. Null regions carry no information and are excluded.
    """
    signal_values = F.create_map(
        F.lit("hours"),
        F.floor(F.hour("timestamp") / _HOURS_PER_BAND).cast("string"),
        F.lit("addresses"),
        F.col("ip_address"),
        F.lit("regions"),
        F.col("region"),
    )
    row_count = F.col("total_logs")
    baseline_count = (
        F.sum(row_count).over(Window.partitionBy("user_id", "habit", "value"))
        - row_count
    )

    def sum_for_signal(signal: str, amount: Column) -> Column:
        return F.sum(F.when((F.col("habit") == signal) & F.isnotnull("value"), amount))

    def mean_familiarity(signal: str) -> Column:
        return (
            sum_for_signal(signal, F.col("familiarity"))
            / sum_for_signal(signal, row_count)
        ).alias(signal)

    return (
        logs.select(
            "user_id",
            log_date(),
            "status",
            F.explode(signal_values).alias("habit", "value"),
        )
        .groupBy("user_id", "date", "habit", "value")
        .agg(*log_totals())
        .withColumn("familiarity", row_count * F.log(baseline_count + 0.5))
        .groupBy("user_id", "date")
        .agg(
            sum_for_signal("hours", row_count).alias("total_logs"),
            sum_for_signal("hours", F.col("failed_logs")).alias("failed_logs"),
            *map(mean_familiarity, _BEHAVIOUR_SIGNALS),
        )
    )
