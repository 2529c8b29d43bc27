"""Streaming ingestion jobs that parse and route JSON lines and deduplicate records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logmill.functions.clock import format_timestamp
from logmill.functions.json_text import whole_object
from logmill.operators.layout import union_with_source_name
from logmill.operators.validation import (
    FAILED_RULES,
    filter_invalid_rows,
    filter_valid_rows,
    tag,
)
from logmill.plans.cleaning import parse_timestamp
from logmill.record import CLEAN_SCHEMA, LOG_FIELDS, RAW_SCHEMA, build_row_rules
from logmill.sources.table import Table
from logmill.streaming.job import (
    ROCKSDB_STATE_CONF,
    StreamJob,
    get_batch_key_counts,
    count_key_occurrences,
    demultiplex_batch,
)

_LINE_SCHEMA = "line_id bigint, received_at timestamp_ntz"


class JsonIngest(StreamJob):
    """Route each line (line_id, received_at, payload) to one of three tables.

    ``accepted`` holds parsed valid records, partitioned by region. ``rejected`` holds invalid
    records with their failed rules. ``malformed`` holds raw lines that are not JSON objects.
    """

    def __init__(self, spark: SparkSession, folder: str, run_time: datetime | None):
        super().__init__(spark, folder)
        self.run_time = run_time
        rejected_ddl = f"{RAW_SCHEMA.toDDL()}, {FAILED_RULES} array<string>"
        self.accepted = self._table("accepted", CLEAN_SCHEMA.toDDL(), "region")
        self.rejected = self._table("rejected", rejected_ddl)
        self.malformed = self._table("malformed", "payload string")

    def transform(self, stream: DataFrame) -> DataFrame:
        metadata_cols = ["line_id", "received_at"]
        parsed = stream.withColumn(
            "_record", whole_object(F.col("payload"), RAW_SCHEMA)
        )
        malformed = F.when(
            F.isnull("_record"), F.struct(*metadata_cols, "payload")
        ).alias("_malformed")
        return tag(
            parsed.select(*metadata_cols, "_record.*", malformed),
            build_row_rules(self.run_time),
        )

    def store(self, batch: DataFrame, label: str) -> None:
        records = batch.filter(F.isnull("_malformed")).drop("_malformed")
        self.accepted.append(parse_timestamp(filter_valid_rows(records)), label)
        self.rejected.append(filter_invalid_rows(records), label)
        self.malformed.append(demultiplex_batch(batch, "_malformed"), label)

    def result(self) -> DataFrame:
        """Return every line with its ``route`` and its log fields as strings."""
        formatted_timestamp = format_timestamp(F.col("timestamp"))
        routes = {
            "accepted": self.accepted.read().withColumn(
                "timestamp", formatted_timestamp
            ),
            "rejected": self.rejected.read(),
            "malformed": self.malformed.read(),
        }
        return union_with_source_name(routes, "route").select(
            "line_id", "route", *LOG_FIELDS
        )

    def _table(self, name: str, columns_ddl: str, *partition_by: str) -> Table:
        schema = StructType.fromDDL(f"{_LINE_SCHEMA}, {columns_ddl}")
        return Table(self.spark, f"{self.folder}/{name}", partition_by, schema)


class DeduplicationStream(StreamJob):
    """Append each distinct record to ``records`` on first arrival, dropping all later duplicates.

    ``dropDuplicates`` would shuffle every duplicate of a record to one task. An aggregation
    combines duplicates before the shuffle and keeps their running count in the state store.
    """

    preferred_settings = ROCKSDB_STATE_CONF

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = Table(spark, f"{folder}/records", empty_schema=RAW_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return count_key_occurrences(stream.select(*LOG_FIELDS), F.struct(*LOG_FIELDS))

    def store(self, batch: DataFrame, label: str) -> None:
        key_counts = get_batch_key_counts(batch, F.struct(*LOG_FIELDS))
        self.records.append(
            key_counts.filter(F.col("earlier") == 0).select("row.*"), label
        )

    def result(self) -> DataFrame:
        return self.records.read()
