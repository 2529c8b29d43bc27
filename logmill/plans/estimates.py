"""Approximate metrics that trade a small, bounded error for far less shuffling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.functions.clock import parse_clock, seconds_between
from logmill.record import log_date

# A sketch of 2**15 registers takes about 16 KB and has a standard error of 0.6%.
_SKETCH_PRECISION = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def build_daily_user_sketches(logs: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of users for each date and region.

    User IDs are hashed first because the sketch ignores empty strings.
    """
    return logs.groupBy(log_date(), "region").agg(
        F.count("*").alias("total_logs"),
        F.hll_sketch_agg(F.xxhash64("user_id"), _SKETCH_PRECISION).alias("user_sketch"),
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users by day, week and month by merging the daily sketches."""
    period_starts = {
        "day": F.col("date"),
        **{unit: F.trunc("date", unit) for unit in ("week", "month")},
    }
    periods = [
        F.struct(F.lit(period).alias("period"), start.alias("period_start"))
        for period, start in period_starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("period", "period_start", "region")
        .agg(
            F.sum("total_logs").alias("total_logs"),
            F.hll_sketch_estimate(F.hll_union_agg("user_sketch")).alias("users"),
        )
    )


def estimate_arrival_delays(feed: DataFrame) -> DataFrame:
    """Estimate quantiles of event-to-arrival delay, in seconds, by arrival date and region."""
    delay = seconds_between(parse_clock(F.col("timestamp")), F.col("received_at")).cast(
        "double"
    )
    quantiles = F.percentile_approx(
        "_delay", list(_DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        feed.withColumn("_delay", delay)
        .groupBy(F.col("received_at").cast("date").alias("date"), "region")
        .agg(F.count("_delay").alias("deliveries"), quantiles.alias("_quantiles"))
        .filter(F.col("deliveries") > 0)
        .withColumns(
            {name: F.col("_quantiles")[i] for i, name in enumerate(_DELAY_QUANTILES)}
        )
        .drop("_quantiles")
    )
