"""Running totals that accept arbitrarily late data.

Counts are additive, so each batch adds its counts to the stored totals and overwrites the small
summary table. There is no streaming state to grow and no watermark to drop late records.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.clock import HOUR
from logmill.operators.groups import merge_totals
from logmill.plans.cleaning import filter_valid_logs
from logmill.record import SNAPSHOT_FILE_SCHEMA, log_date, log_totals
from logmill.sources.streams import read_json_stream
from logmill.sources.table import Table
from logmill.streaming.job import StreamJob


def watch_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream records from JSON files arriving in the ``path/snapshot=<name>`` partitions."""
    # Spark reads an empty partition value as null.
    return read_json_stream(spark, path, SNAPSHOT_FILE_SCHEMA).fillna({"snapshot": ""})


class FileSummary(StreamJob):
    """Count valid records in incoming files, and failures among them, per snapshot and region."""

    def __init__(self, spark: SparkSession, folder: str, run_time: datetime | None):
        super().__init__(spark, folder)
        self.run_time = run_time
        schema = "snapshot string, region string, total_logs bigint, failed_logs bigint"
        self.summary = Table(spark, f"{folder}/summary", empty_schema=schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_logs(stream, self.run_time).select(
            "snapshot", "region", "status"
        )

    def store(self, batch: DataFrame, label: str) -> None:
        group_cols = ["snapshot", "region"]
        counts = batch.groupBy(*group_cols).agg(*log_totals())
        self.summary.overwrite(
            merge_totals(self.summary.read(), counts, group_cols), label
        )

    def result(self) -> DataFrame:
        return self.summary.read()


class DailyActionSummary(StreamJob):
    """Count valid records per event date and action, and those delayed beyond ``late_after``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_time: datetime | None,
        late_after: timedelta = HOUR,
    ):
        super().__init__(spark, folder)
        self.run_time = run_time
        self.late_after = late_after
        schema = "date date, action string, action_count bigint, late_count bigint"
        self.summary = Table(spark, f"{folder}/summary", empty_schema=schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        is_late = F.col("received_at") - F.col("timestamp") > F.lit(self.late_after)
        return filter_valid_logs(stream, self.run_time).select(
            log_date(), "action", is_late.alias("late")
        )

    def store(self, batch: DataFrame, label: str) -> None:
        group_cols = ["date", "action"]
        counts = batch.groupBy(*group_cols).agg(
            F.count("*").alias("action_count"), F.count_if("late").alias("late_count")
        )
        self.summary.overwrite(
            merge_totals(self.summary.read(), counts, group_cols), label
        )

    def result(self) -> DataFrame:
        return self.summary.read()
