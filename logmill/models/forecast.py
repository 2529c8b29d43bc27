"""Forecast each region's hourly log volume for the week after a cutoff.

Spark counts the logs per region and hour. Each region's time series (8,760 points per year) is
then modelled independently, starting from the region's first week.

Each hour of the week is estimated by its exponentially weighted mean over past weeks. That mean is
noisy, so it is shrunk towards the region's daily and weekly seasonality to the extent that noise
explains the difference. The result is scaled to the latest week. If a seasonal naive forecast
(repeating the previous week) does better in a backtest on recent weeks, it is used instead.
"""

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.functions.clock import HOUR, timestamp_ntz_literal, period_index

_HOURS_PER_DAY = 24
_WEEK = 7 * _HOURS_PER_DAY
# The weight of each week relative to the following week.
_WEEKLY_DECAY = 0.75
# A longer gap resets a region's history, so stray timestamps from years ago are ignored.
_MAX_INACTIVE_HOURS = 4 * _WEEK
# The number of standard deviations beyond which a difference is considered significant.
_SIGNIFICANCE_THRESHOLD = 5
_BACKTEST_WEEKS = 3


def forecast_hourly_volume(logs: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast the 168 hours starting at ``cutoff`` for each region seen before it.

    ``cutoff`` must be on the hour. Rows at or after it are only used for ``actual_logs``.
    """
    hour_offset = period_index(F.col("timestamp"), HOUR) - period_index(
        timestamp_ntz_literal(cutoff), HOUR
    )
    schema = "region string, hour long, actual_logs long, forecast_logs double"
    return (
        logs.groupBy("region", hour_offset.alias("hour"))
        .count()
        .filter(F.col("hour") < _WEEK)
        .groupBy("region")
        .applyInArrow(_forecast_region_week, schema)
        .withColumn("hour", timestamp_ntz_literal(cutoff) + F.lit(HOUR) * F.col("hour"))
        .withColumnRenamed("hour", "hour_start")
    )


def _forecast_region_week(hourly: pa.Table) -> pa.Table:
    hourly = hourly.sort_by("hour")
    hours = hourly["hour"].to_numpy()
    counts = hourly["count"].to_numpy()
    is_history = hours < 0
    forecast = pa.table(
        {
            "region": pa.repeat(hourly["region"][0], _WEEK),
            "hour": np.arange(_WEEK),
            "actual_logs": np.bincount(
                hours[~is_history], counts[~is_history], _WEEK
            ).astype(np.int64),
            "forecast_logs": _forecast_next_week(
                _build_weekly_history(hours[is_history], counts[is_history])
            ),
        }
    )
    return forecast if is_history.any() else forecast.slice(0, 0)


def _build_weekly_history(hours: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return one row of hourly counts per week up to the cutoff, with NaN before the series starts."""
    gap_indices = np.flatnonzero(np.diff(hours, append=0) > _MAX_INACTIVE_HOURS)
    start = gap_indices.max(initial=-1) + 1
    # Less than two days is too short to estimate seasonality, so zero-fill the rest of that week.
    first_hour = (
        hours[start]
        if start < len(hours) and hours[start] <= -2 * _HOURS_PER_DAY
        else -_WEEK
    )
    series = np.full(-(first_hour // _WEEK) * _WEEK, np.nan)
    series[first_hour:] = 0
    series[hours[start:]] = counts[start:]
    return series.reshape(-1, _WEEK)


def _forecast_next_week(weeks: np.ndarray) -> np.ndarray:
    """Return the smoothed forecast, or the seasonal naive one if it backtests at least as well."""
    error_reduction = 0.0
    for test_week in range(1, len(weeks))[-_BACKTEST_WEEKS:]:
        naive = np.nan_to_num(weeks[test_week - 1])
        smoothed = _compute_smoothed_forecast(weeks[:test_week])
        error_reduction += np.sum(
            (naive - weeks[test_week]) ** 2 - (smoothed - weeks[test_week]) ** 2
        )
    return (
        _compute_smoothed_forecast(weeks)
        if error_reduction > 0 or len(weeks) == 1
        else weeks[-1]
    )


def _compute_smoothed_forecast(weeks: np.ndarray) -> np.ndarray:
    weeks = _cap_outliers(weeks)
    weights = _WEEKLY_DECAY ** np.arange(len(weeks))[::-1, None] * ~np.isnan(weeks)
    observed = weights.any(axis=0)
    weights = weights[:, observed] / weights[:, observed].sum(axis=0)
    counts = np.nan_to_num(weeks[:, observed])
    mean = (weights * counts).sum(axis=0)
    if not mean.any():
        return np.zeros(_WEEK)

    sum_sq_weights = (weights**2).sum(axis=0).mean()
    variance = (weights * (counts - mean) ** 2).sum(axis=0).mean()
    # Variance can't be estimated from a single week, so assume Poisson counts in that case.
    noise_variance = (
        variance * sum_sq_weights / (1 - sum_sq_weights)
        if len(weeks) > 1
        else mean.mean()
    )
    forecast = _estimate_seasonality(mean, np.flatnonzero(observed))
    residuals = mean - forecast[observed]
    # Shrink residuals less when their overall power exceeds the noise, or one is significant alone.
    power = np.maximum(
        np.mean(residuals**2), (residuals / _SIGNIFICANCE_THRESHOLD) ** 2
    )
    forecast[observed] += (
        np.clip(1 - noise_variance / np.maximum(power, 1e-12), 0, 1) * residuals
    )
    return forecast * counts[-1].sum() / mean.sum()


def _cap_outliers(weeks: np.ndarray) -> np.ndarray:
    """Cap each spike at the highest count for the same hour in any other week."""
    if len(weeks) < 3:
        return weeks
    second_highest = np.sort(np.nan_to_num(weeks), axis=0)[-2]
    is_outlier = weeks > 2 * second_highest + _SIGNIFICANCE_THRESHOLD * np.sqrt(
        second_highest + 1
    )
    return np.where(is_outlier, second_highest, weeks)


def _estimate_seasonality(counts: np.ndarray, hours: np.ndarray) -> np.ndarray:
    """Estimate a full week's seasonal profile as hour-of-day means times day-of-week factors."""

    def ratio_by_group(
        group_ids: np.ndarray, num_groups: int, baseline: np.ndarray, default: float
    ) -> np.ndarray:
        totals = np.bincount(group_ids, counts, num_groups)
        baselines = np.bincount(group_ids, baseline, num_groups)
        return np.divide(
            totals, baselines, out=np.full(num_groups, default), where=baselines > 0
        )

    hourly_mean = ratio_by_group(
        hours % _HOURS_PER_DAY, _HOURS_PER_DAY, np.ones(len(hours)), counts.mean()
    )
    return np.outer(
        ratio_by_group(
            hours // _HOURS_PER_DAY, 7, hourly_mean[hours % _HOURS_PER_DAY], 1.0
        ),
        hourly_mean,
    ).ravel()
