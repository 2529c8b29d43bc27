"""Per-key time series operations that avoid sending all of a key's rows to one task.

A window partitioned only by key would stall on a hot key, such as a service account with a third
of the rows. These operators use fixed-width time buckets instead. Rows are sorted only within a
bucket, and per-key windows read one summary row per bucket, so their size depends on the time
range rather than the data volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.functions.clock import HOUR, period_index
from logmill.functions.logic import any_null, is_true
from logmill.operators.layout import union_tables
from logmill.operators.skew import count_rows_by_key, salted_join

TIME_BUCKET = "_slice"
IS_LOOKBACK = "_is_context"

# Bucket width as a multiple of the lookback, so about one row in twelve is replicated.
_BUCKET_TO_LOOKBACK_RATIO = 12
_IS_PROBE = "_asked"


def build_activity_spans(
    df: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    aggregations: Sequence[Column],
) -> DataFrame:
    """Pre-aggregate rows into partial sessions for ``merge_spans``.

    Buckets are ``gap`` wide, so a key's rows in one bucket always belong to the same session.
    ``aggregations`` must be additive.
    """
    return (
        df.groupBy(key, period_index(F.col(time_col), gap).alias(TIME_BUCKET))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            *aggregations,
        )
        .drop(TIME_BUCKET)
    )


def merge_spans(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge spans that overlap or are at most ``gap`` apart, summing their other columns.

    ``session_no`` numbers each key's sessions chronologically, starting at 1.
    """
    metric_cols = [
        name
        for name in spans.columns
        if name not in (key, "session_start", "session_end")
    ]
    key_window = Window.partitionBy(key).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens", ~is_true(F.col("session_start") - max_previous_end <= F.lit(gap))
        )
        .withColumn("session_no", F.count_if("_opens").over(key_window))
        .groupBy(key, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[F.sum(name).alias(name) for name in metric_cols],
        )
    )


def bucket_with_lookback(
    df: DataFrame, time_col: str, lookback: timedelta
) -> DataFrame:
    """Add ``TIME_BUCKET`` and replicate the last ``lookback`` of each bucket into the next.

    A window that looks back at most ``lookback`` can then be partitioned by key and
    ``TIME_BUCKET``. Drop the rows flagged ``IS_LOOKBACK`` after applying the window.
    """
    bucket_width = lookback * _BUCKET_TO_LOOKBACK_RATIO
    first_bucket = period_index(F.col(time_col), bucket_width)
    last_bucket = period_index(F.col(time_col) + F.lit(lookback), bucket_width)
    bucketed_df = df.select(
        "*",
        F.posexplode(F.sequence(first_bucket, last_bucket)).alias(
            IS_LOOKBACK, TIME_BUCKET
        ),
    )
    return bucketed_df.withColumn(IS_LOOKBACK, F.col(IS_LOOKBACK) > 0)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    time_col: str,
    *,
    ahead: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Join each left row to the nearest non-null value of each value column in ``right``.

    Right rows match on the key and a timestamp at or before the left row's (at or after with
    ``ahead``), with no limit on distance. ``strict`` excludes exact timestamp matches. Timestamp
    ties resolve to the largest value, or the smallest with ``ahead``.
    """
    join_keys = [*key, time_col]
    value_cols = [name for name in right.columns if name not in join_keys]
    nearest_agg, sort_order = (
        (F.min, F.desc_nulls_first) if ahead else (F.max, F.asc_nulls_first)
    )

    def build_fill_exprs(
        partition_cols: Sequence[str], order_col: str, frame_end: int
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(sort_order(order_col))
        window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: F.last(name, ignorenulls=True).over(window) for name in value_cols
        }

    has_probe = F.max(_IS_PROBE).alias(_IS_PROBE)
    per_timestamp_df = (
        union_tables([left.select(*join_keys, F.lit(True).alias(_IS_PROBE)), right])
        .filter(~any_null(join_keys))
        .groupBy(*join_keys)
        .agg(has_probe, *[nearest_agg(name).alias(name) for name in value_cols])
        .withColumn(TIME_BUCKET, period_index(F.col(time_col), HOUR))
    )
    boundary_values = [
        nearest_agg(F.when(F.isnotnull(name), F.struct(time_col, name)))[name].alias(
            name
        )
        for name in value_cols
    ]
    # Seed each bucket with values from preceding ones. The seed's null timestamp sorts first.
    bucket_seeds = (
        per_timestamp_df.groupBy(*key, TIME_BUCKET)
        .agg(has_probe, *boundary_values)
        .withColumns(build_fill_exprs(key, TIME_BUCKET, -1))
        .filter(_IS_PROBE)
        .drop(_IS_PROBE)
    )
    lookup_df = (
        union_tables([per_timestamp_df, bucket_seeds])
        .withColumns(
            build_fill_exprs([*key, TIME_BUCKET], time_col, -1 if strict else 0)
        )
        .filter(_IS_PROBE)
        .select(*join_keys, *value_cols)
    )
    return salted_join(
        left, lookup_df, join_keys, "left", counts=count_rows_by_key(left, join_keys)
    )
