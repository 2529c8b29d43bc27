"""Upsert a feed's new and corrected records into the log table as they arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.jobs.loads import upsert_logs
from logmill.operators.merge import last_per_key
from logmill.operators.validation import filter_invalid_rows, filter_valid_rows, tag
from logmill.plans.cleaning import parse_timestamp, add_audit_columns
from logmill.record import (
    DELIVERY_ORDER,
    LOG_FIELDS,
    LOG_KEY,
    STORED_SCHEMA,
    build_row_rules,
)
from logmill.sources.dated_table import DatePartitionedTable
from logmill.sources.table import Table
from logmill.streaming.job import StreamJob

_DELIVERY_COLUMN = "delivery"


class UpsertStream(StreamJob):
    """Upsert valid records into the table at ``table_path``, keeping the latest arrival per key.

    An added ``delivery`` column stores each row's arrival order, so a stale record in a later
    batch can't overwrite a newer one. Invalid records go to ``quarantine``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_path: str,
        run_time: datetime | None,
    ):
        super().__init__(spark, folder)
        self.run_time = run_time
        self.table = DatePartitionedTable(spark, table_path, STORED_SCHEMA)
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def transform(self, stream: DataFrame) -> DataFrame:
        return tag(
            stream.select(*DELIVERY_ORDER, *LOG_FIELDS), build_row_rules(self.run_time)
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.quarantine.append(filter_invalid_rows(batch), label)
        valid_logs = add_audit_columns(
            parse_timestamp(filter_valid_rows(batch)), "updated", F.col("received_at")
        )
        changes = valid_logs.withColumn(
            _DELIVERY_COLUMN, F.struct(*DELIVERY_ORDER)
        ).drop(*DELIVERY_ORDER)
        latest_changes = last_per_key(changes, LOG_KEY, [_DELIVERY_COLUMN])
        upsert_logs(self.table, latest_changes, label, newer_by=_DELIVERY_COLUMN)

    def result(self) -> DataFrame:
        return self.table.read().drop(_DELIVERY_COLUMN)
