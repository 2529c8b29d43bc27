"""Incrementally maintain the clean table from a stream, enforcing all ten validation rules."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.clock import format_timestamp
from logmill.functions.logic import true_condition_names
from logmill.operators.skew import KEY_ROW_COUNT, salted_join
from logmill.operators.validation import (
    FAILED_RULES,
    filter_invalid_rows,
    filter_valid_rows,
    tag,
)
from logmill.plans.cleaning import parse_timestamp
from logmill.record import (
    CLEAN_SCHEMA,
    LOG_FIELDS,
    LOG_KEY,
    UNIQUE_LOG_ID,
    build_row_rules,
)
from logmill.session import cached
from logmill.sources.dated_table import DatePartitionedTable
from logmill.sources.table import Table
from logmill.streaming.job import (
    ROCKSDB_STATE_CONF,
    StreamJob,
    get_batch_key_counts,
    count_key_occurrences,
    demultiplex_batch,
)


class CleanLogStream(StreamJob):
    """Keep ``clean`` equal to the result of batch-cleaning all records received so far.

    The state store holds a record count per log_id, which determines the rows each batch accepts
    or retracts. Only the affected date partitions are rewritten. Each rejected or retracted record
    is written to ``quarantine`` once, with the rules it failed at the time.
    """

    preferred_settings = ROCKSDB_STATE_CONF

    def __init__(self, spark: SparkSession, folder: str, run_time: datetime | None):
        super().__init__(spark, folder)
        self.run_time = run_time
        self.clean = DatePartitionedTable(spark, f"{folder}/clean", CLEAN_SCHEMA)
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def transform(self, stream: DataFrame) -> DataFrame:
        tagged = tag(stream.select(*LOG_FIELDS), build_row_rules(self.run_time))
        return count_key_occurrences(tagged, _dedup_key())

    def store(self, batch: DataFrame, label: str) -> None:
        prior_count = F.col("earlier")
        batch_count = F.col("in_batch")
        is_duplicate = F.isnotnull("row.log_id") & (prior_count + batch_count > 1)
        with cached(get_batch_key_counts(batch, _dedup_key())) as key_counts:
            accepted = filter_valid_rows(
                key_counts.filter((prior_count == 0) & ~is_duplicate).select("row.*")
            )
            ids_to_retract = key_counts.filter(
                is_duplicate & (prior_count == 1)
            ).select("row.log_id")
            duplicate_counts = key_counts.filter(is_duplicate).select(
                "row.log_id", batch_count.alias(KEY_ROW_COUNT)
            )
            with cached(
                self.clean.read().join(ids_to_retract, "log_id", "left_semi")
            ) as retracted:
                rejected = _get_rejected_records(
                    demultiplex_batch(batch, "rows"), duplicate_counts, retracted
                )
                self.quarantine.append(rejected, label)
                self.clean.exchange(
                    retracted, parse_timestamp(accepted), LOG_KEY, label
                )

    def result(self) -> DataFrame:
        return self.clean.read()


def _dedup_key() -> Column:
    """Return the deduplication key: log_id, or all log fields when log_id is null."""
    return F.struct(
        "log_id", F.when(F.isnull("log_id"), F.struct(*LOG_FIELDS)).alias("fields")
    )


def _get_rejected_records(
    records: DataFrame, duplicate_counts: DataFrame, retracted: DataFrame
) -> DataFrame:
    """Return the batch's invalid records plus the retracted rows, restored to their raw format."""
    tagged = salted_join(
        records, duplicate_counts, LOG_KEY, "left", counts=duplicate_counts
    ).withColumn(
        FAILED_RULES,
        F.concat(FAILED_RULES, _flag_duplicate_if(F.isnotnull(KEY_ROW_COUNT))),
    )
    retracted_raw = retracted.withColumns(
        {
            "timestamp": format_timestamp(F.col("timestamp")),
            FAILED_RULES: _flag_duplicate_if(F.lit(True)),
        }
    )
    return filter_invalid_rows(tagged.drop(KEY_ROW_COUNT)).unionByName(retracted_raw)


def _flag_duplicate_if(condition: Column) -> Column:
    return true_condition_names({UNIQUE_LOG_ID.name: condition})
