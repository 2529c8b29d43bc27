"""Predict a request's failure probability from its action, region, version and hour.

The model is additive in log odds, starting from each action's failure rate. The other features'
effects are fitted sequentially, controlling for action and day, so that a one-day spike in failures
is not attributed to regions or hours. The model is a table with one row per observed value and no
cardinality limit: fitting is a few aggregations, and scoring is a join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.operators.layout import union_tables
from logmill.record import log_date, log_totals
from logmill.sources.parquet import write_parquet
from logmill.sources.scratch import materialize

FEATURES = ("action", "region", "version", "hour")

# Pseudo-count of logs that shrinks each action's failure rate towards the baseline rate.
_PRIOR_LOGS = 2
# Pseudo-count of failures and of successes that shrinks the other features' effects towards zero.
# It is scaled by the overdispersion across days, since a one-off outage has little predictive value.
_PRIOR_OUTCOMES = 25
_MIN_PROBABILITY = 1e-9
# The model's intercept row: the baseline log odds to which all effects are added.
_BASELINE = "typical"
_LOG_ODDS = "_log_odds"


def count_by_features(logs: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count total and failed logs for each combination of the features and ``extra_keys``."""
    with_hour = logs.withColumn("hour", F.hour("timestamp"))
    return with_hour.groupBy(*FEATURES, *extra_keys).agg(*log_totals())


def train_failure_model(logs: DataFrame, path: str) -> DataFrame:
    """Fit the model and save it at ``path`` as Parquet: ``feature``, ``value`` and ``effect``."""
    counts_df = materialize(count_by_features(logs, log_date()), "failure-cells")
    baseline_rate = _baseline_failure_rate(counts_df)
    actions_df = _log_odds_by(counts_df, ["action"], baseline_rate)
    effect_dfs = [
        logs.sparkSession.range(1).select(
            *_effect_columns(_BASELINE, F.lit(None), _log_odds(baseline_rate))
        ),
        actions_df.select(
            *_effect_columns(
                "action", F.col("action"), F.col(_LOG_ODDS) - _log_odds(baseline_rate)
            )
        ),
    ]
    scored_df = counts_df.join(
        _log_odds_by(counts_df, ["action", "date"], baseline_rate), ["action", "date"]
    )
    for feature in FEATURES[1:]:
        effect_dfs.append(
            materialize(_fit_residual_effects(scored_df, feature), "effects")
        )
        scored_df = _add_effects(scored_df, effect_dfs[-1], feature)
    return write_parquet(union_tables(effect_dfs), path)


def score_failure_risk(logs: DataFrame, model: DataFrame) -> DataFrame:
    """Return the counts and ``failure_probability`` of each feature combination in ``logs``.

    Values not seen during training have no effect.
    """
    [intercept] = model.filter(F.col("feature") == _BASELINE).select("effect").first()
    scored_df = count_by_features(logs).withColumn(_LOG_ODDS, F.lit(intercept))
    for feature in FEATURES:
        scored_df = _add_effects(scored_df, model, feature)
    return scored_df.withColumn("failure_probability", _predicted_probability()).drop(
        _LOG_ODDS
    )


def _baseline_failure_rate(counts_df: DataFrame) -> Column:
    """Return the mean failure rate across actions, Laplace-smoothed to avoid 0 and 1."""
    rates_df = counts_df.groupBy("action").agg(
        (F.sum("failed_logs") / F.sum("total_logs")).alias("rate")
    )
    rate_sum, action_count = rates_df.agg(F.sum("rate"), F.count("*")).first()
    return F.lit(((rate_sum or 0) + 1) / (action_count + 2))


def _log_odds_by(
    counts_df: DataFrame, key: list[str], baseline_rate: Column
) -> DataFrame:
    rate = (F.sum("failed_logs") + _PRIOR_LOGS * baseline_rate) / (
        F.sum("total_logs") + _PRIOR_LOGS
    )
    return counts_df.groupBy(*key).agg(_log_odds(rate).alias(_LOG_ODDS))


def _fit_residual_effects(scored_df: DataFrame, feature: str) -> DataFrame:
    """Estimate each value's effect as the log ratio of observed to expected odds, with shrinkage."""
    total = F.col("total_logs")
    probability = _predicted_probability()
    daily_df = scored_df.groupBy(feature, "date").agg(
        F.sum(total).alias("logs"),
        F.sum("failed_logs").alias("failed"),
        F.sum(total * probability).alias("expected"),
        F.sum(total * probability * (1 - probability)).alias("variance"),
    )
    value_window = Window.partitionBy(feature)
    residual = F.col("failed") - F.col("expected")
    variance = F.col("variance")
    expected_residual = (
        variance
        * F.sum(residual).over(value_window)
        / F.sum(variance).over(value_window)
    )
    prior = _PRIOR_OUTCOMES * F.greatest(F.sum("scatter") / F.sum(variance), F.lit(1.0))

    def smoothed_log_odds(failures_col: str) -> Column:
        return _log_odds((F.sum(failures_col) + prior) / (F.sum("logs") + 2 * prior))

    return (
        daily_df.withColumn("scatter", (residual - expected_residual) ** 2)
        .groupBy(feature)
        .agg(
            (smoothed_log_odds("failed") - smoothed_log_odds("expected")).alias(
                "effect"
            )
        )
        .select(*_effect_columns(feature, F.col(feature), F.col("effect")))
    )


def _add_effects(scored_df: DataFrame, model: DataFrame, feature: str) -> DataFrame:
    effects_df = model.filter(F.col("feature") == feature).select("value", "effect")
    return (
        scored_df.join(
            effects_df, F.col(feature).cast("string").eqNullSafe(F.col("value")), "left"
        )
        .withColumn(_LOG_ODDS, F.col(_LOG_ODDS) + F.coalesce("effect", F.lit(0.0)))
        .drop("value", "effect")
    )


def _predicted_probability() -> Column:
    low = F.lit(_MIN_PROBABILITY)
    high = F.lit(1 - _MIN_PROBABILITY)
    return F.least(F.greatest(1 / (1 + F.exp(-F.col(_LOG_ODDS))), low), high)


def _effect_columns(feature: str, value: Column, effect: Column) -> list[Column]:
    value = value.cast("string")
    return [
        F.lit(feature).alias("feature"),
        value.alias("value"),
        effect.alias("effect"),
    ]


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
