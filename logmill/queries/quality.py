"""Data quality queries that validate, clean and profile the raw snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.clock import parse_clock, unix_time
from logmill.jobs import quality as jobs
from logmill.operators import profile
from logmill.operators.groups import sample_per_group
from logmill.operators.layout import (
    cluster_by,
    repartition_with_salt,
    union_with_source_name,
)
from logmill.operators.rules import build_rules_from_config
from logmill.operators.validation import explode_violations
from logmill.plans import cleaning
from logmill.plans.monitoring import profile_address_formats, compute_rejection_rates
from logmill.queries.dataset import Dataset
from logmill.record import LOG_ZONE, build_log_rules, build_row_rules
from logmill.sources.scratch import new_scratch_path

ORDER_RULES = [
    {"name": "null_customer", "kind": "not_null", "column": "o_custkey"},
    {
        "name": "invalid_status",
        "kind": "one_of",
        "column": "o_orderstatus",
        "values": ["F", "O"],
    },
    {"name": "blank_priority", "kind": "not_blank", "column": "o_orderpriority"},
    {
        "name": "invalid_priority",
        "kind": "matches",
        "column": "o_orderpriority",
        "pattern": "^[1-5]-[A-Z]+$",
    },
    {
        "name": "future_date",
        "kind": "not_after",
        "column": "o_orderdate",
        "limit": "2001-01-01",
    },
    {
        "name": "duplicate_order",
        "kind": "unique",
        "columns": ["o_custkey", "o_orderdate"],
    },
]


def quality_run_clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality job on the raw snapshot and read back its region-partitioned clean rows."""
    dataset = Dataset(spark, data_dir)
    return jobs.run_quality(
        dataset.raw, new_scratch_path(spark, "quality"), dataset.run_time
    ).clean


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows of the raw snapshot without writing any output."""
    return Dataset(spark, data_dir).clean_raw


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw record and violated rule, labelled with the rule name."""
    dataset = Dataset(spark, data_dir)
    return cleaning.find_log_violations(dataset.raw, dataset.run_time)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw snapshot's labelled violations with nulls replaced by defaults."""
    return cleaning.fill_defaults(rule_violations(spark, data_dir))


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five control counts for the raw snapshot."""
    dataset = Dataset(spark, data_dir)
    return cleaning.compute_control_counts(dataset.raw, dataset.run_time)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each timestamp string to local time and to Unix time using the log time zone."""
    return (
        Dataset(spark, data_dir)
        .raw.select("log_id", F.col("timestamp").alias("timestamp_text"))
        .withColumn("parsed_time", parse_clock(F.col("timestamp_text")))
        .withColumn("epoch_seconds", unix_time(F.col("parsed_time"), LOG_ZONE))
    )


def drop_null_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows with a null user_id, as a lenient alternative to full cleaning."""
    return cleaning.drop_null_users(
        cleaning.parse_timestamp(Dataset(spark, data_dir).raw)
    )


def dedupe_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the raw snapshot, keeping the latest valid row per log_id."""
    dataset = Dataset(spark, data_dir)
    return cleaning.keep_latest(dataset.raw, dataset.run_time)


def quarantine_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined rows that pass validation after minor formatting errors are repaired."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "replay")
    return jobs.replay_quarantine(dataset.raw, output_dir, dataset.run_time).accepted


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 50 distinct violating rows per rule."""
    return sample_per_group(
        rule_violations(spark, data_dir), ["rule"], size=50, seed=42
    )


def salted_user_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean row one of 10 salt values and repartition by user_id and salt."""
    return repartition_with_salt(clean(spark, data_dir), "user_id", salts=10)


def cluster_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-partition the clean rows by user_id and sort within partitions."""
    return cluster_by(clean(spark, data_dir), ["user_id"])


def rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each rule, and those that fail only that rule, in both snapshots."""
    dataset = Dataset(spark, data_dir)
    rules = build_log_rules(dataset.run_time)
    scorecards = {
        snapshot: profile.build_rule_scorecard(dataset.table(f"{snapshot}_logs"), rules)
        for snapshot in ("raw", "modified")
    }
    return union_with_source_name(scorecards, "snapshot")


def quality_by_day_and_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rejection rates by event date and client version."""
    dataset = Dataset(spark, data_dir)
    return compute_rejection_rates(dataset.raw, dataset.run_time)


def quality_gate_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's daily loads that are at most 20% invalid and reconcile row counts."""
    dataset = Dataset(spark, data_dir)
    feed = dataset.feed
    return jobs.gate_daily_loads(
        feed, new_scratch_path(spark, "gate"), dataset.run_time
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: nulls, blanks, distinct values, lengths and most frequent value."""
    return profile.profile_columns(Dataset(spark, data_dir).raw)


def top_offending_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent invalid statuses, timestamps, regions and versions."""
    dataset = Dataset(spark, data_dir)
    rules = [
        rule
        for rule in build_row_rules(dataset.run_time)
        if rule.name.startswith("invalid_")
    ]
    return profile.get_top_invalid_values(dataset.raw, rules, size=10)


def duplicate_id_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether rows sharing a log_id are exact duplicates, or which columns differ."""
    return profile.profile_duplicate_keys(Dataset(spark, data_dir).raw, "log_id")


def address_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by IP address type to reveal malformed addresses that pass validation."""
    dataset = Dataset(spark, data_dir)
    return profile_address_formats(dataset.raw, dataset.run_time)


def value_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift from the log table to the valid feed, which rules can't detect."""
    dataset = Dataset(spark, data_dir)
    baseline = dataset.stored
    valid_feed = cleaning.filter_valid_logs(dataset.feed, dataset.run_time)
    return profile.compute_distribution_drift(
        baseline, valid_feed, ["action", "status", "region", "version"]
    )


def orders_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ``orders``, a table with a different schema, using config-driven rules."""
    orders = Dataset(spark, data_dir).table("orders")
    rules = build_rules_from_config(ORDER_RULES)
    rejected = jobs.check_table(
        orders, rules, new_scratch_path(spark, "orders")
    ).rejected
    return explode_violations(rejected).select("o_orderkey", "rule")
