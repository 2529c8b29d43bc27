"""Test models against simple baselines on held-out data and on degenerate input."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logmill.models.anomalies import rank_user_days
from logmill.models.failure_risk import score_failure_risk, train_failure_model
from logmill.models.forecast import forecast_hourly_volume
from logmill.models.segments import segment_users
from logmill.queries import estimates
from logmill.queries.dataset import Dataset
from tests.builders import Log, make_df, get_physical_plan
from tests.comparison import to_multiset


@pytest.fixture(scope="module")
def data_dir(datasets) -> str:
    return f"{datasets}/sf0.01"


@pytest.fixture(scope="module")
def logs(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/stored_logs.parquet").to_pylist()


def make_stored_row_at(
    timestamp: datetime, user_id: str = "u1", **fields: str | None
) -> tuple:
    return Log(None, timestamp.isoformat(), user_id, **fields).stored()


def compute_relative_log_loss(
    scored_rows: list, total_counts: dict, failure_counts: dict
) -> float:
    def log_loss(predict_proba) -> float:
        return -sum(
            row.failed_logs * math.log(predict_proba(row))
            + (row.total_logs - row.failed_logs) * math.log(1 - predict_proba(row))
            for row in scored_rows
        )

    baseline_loss = log_loss(
        lambda row: (failure_counts[row.action] + 1) / (total_counts[row.action] + 2)
    )
    return log_loss(lambda row: row.failure_probability) / baseline_loss


def test_failure_risk_beats_per_action_baseline_on_holdout(spark, data_dir, logs):
    train_logs = [log for log in logs if log["timestamp"] < estimates.RISK_CUTOFF]
    total_counts = Counter(log["action"] for log in train_logs)
    failure_counts = Counter(
        log["action"] for log in train_logs if log["status"] == "failed"
    )
    scored_rows = estimates.failure_risk_model(spark, data_dir).collect()
    assert sum(row.total_logs for row in scored_rows) == len(logs) - len(train_logs)
    assert compute_relative_log_loss(scored_rows, total_counts, failure_counts) < 1


@pytest.mark.parametrize("actions", [900, 1_500])
def test_failure_risk_matches_baseline_with_high_cardinality_actions(
    spark, tmp_path, actions
):
    def generate_logs(seed: int):
        action = F.col("id") % actions
        draws = [
            F.pmod(F.xxhash64("id", F.lit(seed), F.lit(n)), F.lit(100))
            for n in range(4)
        ]
        is_failure = draws[0] < F.when(action % 2 == 0, 5).otherwise(60)
        return spark.range(100 * actions).select(
            action.cast("string").alias("action"),
            F.when(is_failure, "failed").otherwise("success").alias("status"),
            (draws[1] % 4).cast("string").alias("region"),
            (draws[2] % 2).cast("string").alias("version"),
            F.timestamp_seconds(draws[3] * 8 * 3_600).alias("timestamp"),
        )

    model = train_failure_model(generate_logs(1), str(tmp_path / "model"))
    failure_counts = Counter(
        dict(
            generate_logs(1)
            .filter("status = 'failed'")
            .groupBy("action")
            .count()
            .collect()
        )
    )
    scored_rows = score_failure_risk(generate_logs(2), model).collect()
    assert (
        compute_relative_log_loss(scored_rows, defaultdict(lambda: 100), failure_counts)
        < 1.002
    )


@pytest.mark.parametrize("training", [[], [Log().stored()] * 50])
def test_saved_model_scores_unseen_values_regardless_of_status(
    spark, tmp_path, training
):
    path = str(tmp_path / "model")
    train_failure_model(make_df(spark, training, "stored_logs"), path)
    holdout_df = make_df(
        spark, [Log().stored(), Log(action="new", region=None).stored()], "stored_logs"
    )
    model = spark.read.parquet(path)
    success_scores, failure_scores = (
        to_multiset(
            score_failure_risk(df, model).select("action", "failure_probability")
        )
        for df in (holdout_df, holdout_df.withColumn("status", F.lit("failed")))
    )
    assert success_scores == failure_scores
    assert all(0 < probability < 1 for _, probability in success_scores)


def test_repeated_failures_raise_risk_only_for_their_action(spark, data_dir, tmp_path):
    stored_df = Dataset(spark, data_dir).stored
    retry_df = make_df(
        spark, [Log(action="view", status="failed").stored()], "stored_logs"
    )
    retry_storm_df = retry_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(6_000)))
    ).drop("copy")
    model = train_failure_model(
        stored_df.unionByName(retry_storm_df), str(tmp_path / "model")
    )
    scored_rows = score_failure_risk(stored_df, model).collect()
    for is_view, retries in ((True, 6_000), (False, 0)):
        rows = [row for row in scored_rows if (row.action == "view") == is_view]
        log_counts = [row.total_logs for row in rows]
        failures = sum(row.failed_logs for row in rows)
        predicted = fmean([row.failure_probability for row in rows], log_counts)
        assert predicted == pytest.approx(
            (failures + retries) / (sum(log_counts) + retries), rel=0.1
        )


def test_failure_model_learns_consistent_effect_of_each_feature(spark, tmp_path):
    high_risk_features = [{"region": "AU"}, {"version": None}, {"hour": 3}]

    def make_row(day: int, hour: int = 9, **fields: str | None) -> tuple:
        return make_stored_row_at(datetime(2024, 3, day, hour), **fields)

    rows = [
        make_row(
            day, status="failed" if n < (20 if fields else 4) else "success", **fields
        )
        for fields in [*high_risk_features, *[{}] * 5]
        for day in range(1, 21)
        for n in range(40)
    ]
    logs_df = make_df(spark, rows, "stored_logs")
    scored_df = score_failure_risk(
        logs_df, train_failure_model(logs_df, str(tmp_path / "model"))
    )
    baseline, *high_risk_rows = scored_df.orderBy(F.desc("total_logs")).collect()
    assert all(
        row.failure_probability > 2 * baseline.failure_probability
        for row in high_risk_rows
    )


def test_users_are_assigned_to_nearest_centroid(spark, data_dir, logs):
    action_counts = Counter(log["action"] for log in logs)
    top_actions = sorted(
        action_counts, key=lambda action: (-action_counts[action], action)
    )[:10]
    counts_by_user = defaultdict(Counter)
    for log in logs:
        counts_by_user[log["user_id"]][log["action"]] += 1
    active_users = {
        user: counts for user, counts in counts_by_user.items() if counts.total() >= 20
    }
    profiles = {
        user: [counts[a] / counts.total() for a in top_actions]
        for user, counts in active_users.items()
    }

    rows = estimates.user_segments(spark, data_dir).collect()
    assert {row[:2] for row in rows} == {
        (user, counts.total()) for user, counts in active_users.items()
    }
    clusters = [
        [profiles[row.user_id] for row in rows if row.segment == n] for n in range(4)
    ]
    assert all(clusters)
    centroids = [
        [fmean(axis) for axis in zip(*cluster, strict=True)] for cluster in clusters
    ]
    for row in rows:
        distances = [
            math.dist(profiles[row.user_id], centroid) for centroid in centroids
        ]
        assert row.distance == pytest.approx(distances[row.segment], abs=0.005)
        assert distances[row.segment] <= min(distances) + 0.005


@pytest.mark.parametrize(
    ("views", "segments"), [([], 0), ([5, 5, 9], 2), ([0] * 60 + [1, 2, 3], 4)]
)
def test_segment_count_is_capped_by_distinct_profiles(spark, views, segments):
    rows = [
        Log(user_id=f"u{user}", action="view" if n < count else "login").stored()
        for user, count in enumerate(views)
        for n in range(20)
    ]
    users_df, centroids_df = segment_users(make_df(spark, rows, "stored_logs"))
    assert {row.segment for row in users_df.collect()} == set(range(segments))
    assert centroids_df.count() == 2 * segments


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, logs):
    hourly_counts = Counter(
        (log["region"], log["timestamp"].replace(minute=0, second=0)) for log in logs
    )
    rows = estimates.log_volume_forecast(spark, data_dir).collect()
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        == 168 * len({key[0] for key in hourly_counts})
    )
    actual = [hourly_counts[row[:2]] for row in rows]
    assert [row.actual_logs for row in rows] == actual
    last_week = [
        hourly_counts[row.region, row.hour_start - timedelta(weeks=1)] for row in rows
    ]
    forecast = [row.forecast_logs for row in rows]
    assert math.dist(actual, forecast) < 0.8 * math.dist(actual, last_week)


def test_forecast_recovers_weekly_seasonality_despite_outliers_and_post_cutoff_rows(
    spark,
):
    cutoff = datetime(2024, 4, 8)
    weekly_pattern = {3: 2, 40: 5, 167: 1}
    history = [
        make_stored_row_at(cutoff + timedelta(weeks=-week, hours=hour), region=None)
        for week in (1, 2, 3)
        for hour, count in weekly_pattern.items()
        for _ in range(count)
    ]
    outliers = [
        make_stored_row_at(datetime(1970, 1, 2), region=region)
        for region in (None, "AU")
    ]
    holdout = [make_stored_row_at(cutoff, region=None)] * 99 + [
        make_stored_row_at(cutoff, region="EU")
    ]
    forecast_df = forecast_hourly_volume(
        make_df(spark, history + outliers + holdout, "stored_logs"), cutoff
    )
    forecasts = {
        (r.region, (r.hour_start - cutoff) // timedelta(hours=1)): r
        for r in forecast_df.collect()
    }
    assert set(forecasts) == {
        (region, hour) for region in (None, "AU") for hour in range(168)
    }
    assert forecasts[None, 0].actual_logs == 99
    for (region, hour), row in forecasts.items():
        assert row.forecast_logs == pytest.approx(
            0 if region else weekly_pattern.get(hour, 0), abs=1e-6
        )


CUTOFF = datetime(2024, 4, 8)
# Per case and region: log volume as a function of the hour offset from the cutoff, before noise.
VOLUMES = {
    "a weekly peak": {"IN": lambda hour: 500 if hour % 168 == 50 else 10},
    "a new region": {"IN": lambda hour: 20, "US": lambda hour: 20 * (hour >= -168)},
    "a region that starts midweek": {"US": lambda hour: 20 * (hour >= -100)},
    "an old one-off burst": {"IN": lambda hour: 5_000 if hour == -200 else 10},
}


@pytest.mark.parametrize("case", VOLUMES)
def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, case):
    rng = random.Random(3)
    counts = {
        (region, CUTOFF + timedelta(hours=hour)): volume_at(hour)
        and volume_at(hour) + rng.randrange(3)
        for region, volume_at in VOLUMES[case].items()
        for hour in range(-5 * 168, 168)
    }
    schema = "region string, timestamp timestamp_ntz, n int"
    hourly_df = make_df(spark, [(*key, count) for key, count in counts.items()], schema)
    logs_df = hourly_df.withColumn("copy", F.explode(F.array_repeat(F.lit(1), "n")))
    rows = forecast_hourly_volume(logs_df, CUTOFF).collect()
    actual = [counts[row[:2]] for row in rows]
    last_week = [
        counts[row.region, row.hour_start - timedelta(weeks=1)] for row in rows
    ]
    assert math.dist(actual, [row.forecast_logs for row in rows]) <= math.dist(
        actual, last_week
    )


def test_detects_each_anomaly_type_without_flagging_high_volume_account(spark):
    def make_day_rows(
        day: int, user: str, count: int = 6, hour: int = 9, **fields: str
    ) -> list[tuple]:
        return [
            make_stored_row_at(datetime(2024, 4, day, hour), user, **fields)
        ] * count

    anomalies = {
        "volume": {"count": 200},
        "hours": {"hour": 2},
        "addresses": {"ip_address": "203.0.113.7"},
        "regions": {"region": "AU"},
        "failures": {"status": "failed"},
    }
    rows = make_day_rows(1, "newcomer", count=500)
    for day in range(1, 11):
        rows += make_day_rows(day, "service", count=300 + day)
        for user, overrides in anomalies.items():
            rows += make_day_rows(day, user, **(overrides if day == 4 else {}))

    ranked_df = rank_user_days(make_df(spark, rows, "stored_logs"))
    assert "SinglePartition" not in get_physical_plan(ranked_df)
    ranked_rows = ranked_df.collect()
    *detected, runner_up = ranked_rows[:6]
    expected = {(reason, date(2024, 4, 4), reason) for reason in anomalies}
    assert {(row.user_id, row.date, row.main_reason) for row in detected} == expected
    assert runner_up.score < 1 and detected[-1].score > 3
    assert len(ranked_rows) == 61
    short_history_rows = [
        (row.user_id, row.score, row.main_reason)
        for row in ranked_rows
        if row.short_history
    ]
    assert short_history_rows == [("newcomer", 0, None)]
