"""Streaming monitors over time windows.

Counts are additive, so each batch merges its counts into a small stored table. There is no
watermark: late and out-of-order records are still counted in their windows.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.clock import HOUR, parse_clock, period_start
from logmill.functions.logic import is_true
from logmill.operators.groups import merge_totals
from logmill.operators.validation import build_violation_conditions
from logmill.plans.monitoring import is_on_time
from logmill.record import STATUSES, log_totals, build_row_rules
from logmill.sources.table import Table
from logmill.streaming.job import StreamJob

_SLIDE = timedelta(minutes=15)


class RuleViolationCounts(StreamJob):
    """Count the violations of each row-level rule per hour of arrival."""

    def __init__(self, spark: SparkSession, folder: str, run_time: datetime | None):
        super().__init__(spark, folder)
        self.rules = build_row_rules(run_time)
        schema = "hour_start timestamp_ntz, rule string, total_rows bigint, violations bigint"
        self.counts = Table(spark, f"{folder}/counts", empty_schema=schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        violation_cols = [
            condition.alias(name)
            for name, condition in build_violation_conditions(
                stream, self.rules
            ).items()
        ]
        return stream.select(
            period_start(F.col("received_at"), HOUR).alias("hour_start"),
            *violation_cols,
        )

    def store(self, batch: DataFrame, label: str) -> None:
        rule_names = [rule.name for rule in self.rules]
        counts = (
            batch.groupBy("hour_start")
            .agg(
                F.count("*").alias("total_rows"),
                *[F.count_if(n).alias(n) for n in rule_names],
            )
            .unpivot(["hour_start", "total_rows"], rule_names, "rule", "violations")
        )
        self.counts.overwrite(
            merge_totals(self.counts.read(), counts, ["hour_start", "rule"]), label
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class RegionFailureAlerts(StreamJob):
    """Monitor each region's failure rate in one-hour windows that slide every 15 minutes.

    ``alert`` is set when a window has at least ``min_logs`` records and a failure rate of at least
    ``min_failed_percent``. A record is counted if its status is valid and its timestamp is within
    ``tolerance`` of its arrival time; other records go to ``set_aside``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance: timedelta = 2 * HOUR,
        min_logs: int = 10,
        min_failed_percent: float = 40,
    ):
        super().__init__(spark, folder)
        self.tolerance = tolerance
        self.min_logs = min_logs
        self.min_failed_percent = min_failed_percent
        schema = (
            "region string, window_start timestamp_ntz, total_logs bigint, failed_logs bigint, "
            "alert boolean"
        )
        self.windows = Table(spark, f"{folder}/windows", empty_schema=schema)
        self.set_aside = Table(spark, f"{folder}/set_aside")

    def transform(self, stream: DataFrame) -> DataFrame:
        is_eligible = is_true(F.col("status").isin(*STATUSES)) & is_on_time(
            self.tolerance
        )
        return stream.withColumn("_counts", is_eligible)

    def store(self, batch: DataFrame, label: str) -> None:
        self.set_aside.append(batch.filter(~F.col("_counts")).drop("_counts"), label)
        latest_start = period_start(parse_clock(F.col("timestamp")), _SLIDE)
        window_starts = F.array(
            *[latest_start - F.lit(step * _SLIDE) for step in range(HOUR // _SLIDE)]
        )
        group_cols = ["region", "window_start"]
        windowed = batch.filter("_counts").withColumn(
            "window_start", F.explode(window_starts)
        )
        windows = merge_totals(
            self.windows.read(),
            windowed.groupBy(*group_cols).agg(*log_totals()),
            group_cols,
        )

        total = F.col("total_logs")
        failures = F.col("failed_logs")
        alert = (total >= self.min_logs) & (
            failures * 100 >= total * self.min_failed_percent
        )
        self.windows.overwrite(windows.withColumn("alert", alert), label)

    def result(self) -> DataFrame:
        return self.windows.read()
