"""User behaviour analytics: sessions, paths, funnels, activity and failure recovery."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.functions.clock import seconds_between
from logmill.functions.logic import any_null
from logmill.operators.skew import KEY_ROW_COUNT, salted_join
from logmill.operators.timeline import (
    IS_LOOKBACK,
    TIME_BUCKET,
    build_activity_spans,
    as_of_join,
    merge_spans,
    bucket_with_lookback,
)
from logmill.record import DEFAULTS, is_failure, log_date, log_totals, is_success

SESSION_GAP = timedelta(minutes=30)

# Ordered purchase funnel steps, mapping each output column to the action that completes the step.
PURCHASE_FUNNEL = {
    "logged_in": "login",
    "viewed": "view",
    "carted": "add_to_cart",
    "purchased": "purchase",
}


def sessionize_logs(logs: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each user's logs into numbered sessions, split by inactivity longer than ``gap``."""
    spans = build_activity_spans(logs, "user_id", "timestamp", gap, log_totals())
    return merge_spans(spans, "user_id", gap)


def count_action_transitions(
    logs: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count action transitions within sessions, breaking timestamp ties by action name.

    Duplicate events are pre-aggregated: n occurrences of an action yield n - 1 self-transitions.
    """
    event_counts = logs.groupBy("user_id", "timestamp", "action").agg(
        F.count("*").alias("_copies")
    )
    bucket_window = Window.partitionBy("user_id", TIME_BUCKET).orderBy(
        "timestamp", "action"
    )
    is_same_session = F.col("timestamp") - F.lag("timestamp").over(
        bucket_window
    ) <= F.lit(gap)
    incoming_transitions = F.stack(
        F.lit(2), "_previous", F.lit(1).cast("long"), "action", F.col("_copies") - 1
    ).alias("from_action", "transitions")
    transition_counts = (
        bucket_with_lookback(event_counts, "timestamp", gap)
        .withColumn(
            "_previous", F.when(is_same_session, F.lag("action").over(bucket_window))
        )
        .filter(~F.col(IS_LOOKBACK))
        .select(incoming_transitions, F.col("action").alias("to_action"))
        .filter(F.isnotnull("from_action") & (F.col("transitions") > 0))
        .groupBy("from_action", "to_action")
        .agg(F.sum("transitions").alias("transitions"))
    )
    # Actions are free text, so a common action has too many successors for one window partition.
    totals = transition_counts.groupBy("from_action").agg(
        F.sum("transitions").alias(KEY_ROW_COUNT)
    )
    return salted_join(
        transition_counts, totals, ["from_action"], "inner", counts=totals
    ).select(
        *transition_counts.columns,
        (F.col("transitions") / F.col(KEY_ROW_COUNT)).alias("share"),
    )


def compute_daily_funnel(
    logs: DataFrame, steps: Mapping[str, str] = PURCHASE_FUNNEL
) -> DataFrame:
    """Count the users who successfully complete each funnel step in strict time order, per date.

    Greedily matching the earliest event is optimal, so one timestamp per step is enough. Events
    are deduplicated first, leaving at most one row per step and second for each user and date.
    """
    user_day_window = Window.partitionBy("date", "user_id")
    timestamp = F.col("timestamp")
    funnel_df = (
        logs.filter(is_success() & F.col("action").isin(*steps.values()))
        .select(log_date(), "user_id", "action", timestamp)
        .distinct()
    )
    is_after_previous = F.lit(True)
    for name, action in steps.items():
        step_time = F.min(
            F.when((F.col("action") == action) & is_after_previous, timestamp)
        ).over(user_day_window)
        funnel_df = funnel_df.withColumn(name, step_time)
        is_after_previous = timestamp > F.col(name)
    return (
        funnel_df.select("date", "user_id", *steps)
        .dropna(subset=next(iter(steps)))
        .distinct()
        .groupBy("date")
        .agg(*[F.count(name).alias(name) for name in steps])
    )


def count_rolling_active_users(
    logs: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new users and exact distinct users per trailing window, for each date with logs.

    A visit is effective until the user's next visit, so a user counts at most once on any date.
    This turns distinct counts into sums, which are aggregated before exploding the dates.
    """
    user_window = Window.partitionBy("user_id").orderBy("date")
    effective_days = F.least(
        F.datediff(F.lead("date").over(user_window), "date"), F.lit(max(window_days))
    )
    age_days = F.col("_age")
    user_count = F.col("_users")
    active_counts = [
        F.sum(F.when(age_days < days, user_count)).alias(f"users_{days}d")
        for days in window_days
    ]
    return (
        logs.select("user_id", log_date())
        .distinct()
        .select(
            "date",
            effective_days.alias("_days"),
            F.lag("date").over(user_window).alias("_before"),
        )
        .groupBy("date", "_days")
        .agg(
            F.count("*").alias("_users"), F.count_if(F.isnull("_before")).alias("_new")
        )
        .withColumn("_age", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)))
        .groupBy(F.date_add("date", age_days).alias("date"))
        .agg(
            *active_counts,
            F.sum(F.when(age_days == 0, F.col("_new"))).alias("new_users"),
        )
        .dropna(subset="new_users")
    )


def compute_weekly_retention(logs: DataFrame) -> DataFrame:
    """Compute active users and retention by weekly cohort and offset. Weeks start on Monday."""
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    return (
        logs.select("user_id", F.trunc(log_date(), "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_offset)
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def compute_recovery_times(logs: DataFrame) -> DataFrame:
    """Compute the time from each failure to the user's next success at that action, if any."""
    join_keys = ["user_id", "action"]
    failures = logs.filter(is_failure()).select("log_id", "timestamp", *join_keys)
    successes = logs.filter(is_success()).select(
        *join_keys, "timestamp", F.col("timestamp").alias("recovered_at")
    )
    recovery_seconds = seconds_between(F.col("timestamp"), F.col("recovered_at")).cast(
        "long"
    )
    joined_df = as_of_join(
        failures, successes, join_keys, "timestamp", ahead=True, strict=True
    )
    return joined_df.withColumn("recovery_seconds", recovery_seconds)


def forward_fill_nulls(
    logs: DataFrame, columns: Sequence[str] = ("region", "version")
) -> DataFrame:
    """Forward-fill nulls with the user's last known value, falling back to the default.

    Rows with no nulls in ``columns`` bypass the join.
    """
    has_nulls = any_null(columns)
    known_values = logs.select(
        "user_id", "timestamp", *[F.col(c).alias(f"_known_{c}") for c in columns]
    )
    filled_df = (
        as_of_join(logs.filter(has_nulls), known_values, ["user_id"], "timestamp")
        .withColumns(
            {c: F.coalesce(c, f"_known_{c}", F.lit(DEFAULTS[c])) for c in columns}
        )
        .select(*logs.columns)
    )
    return logs.filter(~has_nulls).unionByName(filled_df)
