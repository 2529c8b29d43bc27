"""Access to a dataset directory of ``<name>.parquet`` tables and to the run configuration."""

import hashlib
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logmill import record
from logmill.plans.cleaning import clean_logs
from logmill.sources.database import Database, create_embedded_database
from logmill.sources.dated_table import DatePartitionedTable
from logmill.sources.folder import Folder
from logmill.sources.json_files import unpack_files
from logmill.sources.scratch import new_scratch_path
from logmill.sources.table import Table

# Followed by "url", or by the name of a JDBC option such as "user", "password" or "driver".
JDBC_CONFIG_PREFIX = "spark.logmill.jdbc."
RUN_TIME_CONFIG_KEY = "spark.logmill.runTime"
# Fixed so that results don't depend on the current date.
DEFAULT_RUN_TIME = "2024-06-01T00:00:00"

SCHEMAS = {
    "raw_logs": record.RAW_SCHEMA,
    "modified_logs": record.RAW_SCHEMA,
    "stored_logs": record.STORED_SCHEMA,
    "log_feed": record.FEED_SCHEMA,
    "log_lines": record.LINE_SCHEMA,
    "log_files": record.ARCHIVED_FILE_SCHEMA,
    "erasure_requests": record.ERASURE_REQUEST_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Inputs for the built-in queries. ``folder`` is treated as read-only."""

    spark: SparkSession
    folder: str

    @property
    def run_time(self) -> datetime:
        """The timestamp used as the current time, from ``spark.logmill.runTime``."""
        return datetime.fromisoformat(
            self.spark.conf.get(RUN_TIME_CONFIG_KEY, DEFAULT_RUN_TIME)
        )

    @property
    def raw(self) -> DataFrame:
        """The initial log snapshot, before validation."""
        return self.table("raw_logs")

    @property
    def clean_raw(self) -> DataFrame:
        """The clean rows of the initial snapshot."""
        return clean_logs(self.raw, self.run_time)

    @property
    def modified(self) -> DataFrame:
        """A later snapshot of the same period, before validation."""
        return self.table("modified_logs")

    @property
    def stored(self) -> DataFrame:
        """The log table populated by previous loads, including audit columns."""
        return self.table("stored_logs")

    @property
    def logs(self) -> DataFrame:
        """The stored log table, projected to the eight log fields."""
        return self.stored.select(*record.LOG_FIELDS)

    @property
    def feed(self) -> DataFrame:
        """Records as received by a collector, one row per delivery."""
        return self.table("log_feed")

    @property
    def lines(self) -> DataFrame:
        """Unparsed JSON lines from a collector."""
        return self.table("log_lines")

    @property
    def files(self) -> DataFrame:
        """Archived JSON snapshot files, one row per file."""
        return self.table("log_files")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table using its schema in ``SCHEMAS``, or infer one if none is declared."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def size(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return Folder(self.spark, self.path(name)).size()

    def restore_files(self) -> str:
        """Restore the archived JSON files to a scratch directory and return its path."""
        output_dir = new_scratch_path(self.spark, "files")
        unpack_files(self.files, output_dir)
        return output_dir

    def database(self, namespace: str) -> Database:
        """Return the database at ``spark.logmill.jdbc.url``, falling back to an embedded one.

        Other ``spark.logmill.jdbc.*`` settings are passed as connection options. Each dataset
        and namespace has its own embedded database, whose state persists across reruns.
        """
        options = {
            key.removeprefix(JDBC_CONFIG_PREFIX): value
            for key, value in self.spark.conf.getAll.items()
            if key.startswith(JDBC_CONFIG_PREFIX)
        }
        if url := options.pop("url", None):
            return Database(url, options)
        dataset_id = hashlib.sha256(str(self.folder).encode()).hexdigest()[:16]
        return create_embedded_database(
            self.spark, f"{namespace}-{dataset_id}", options
        )


def create_scratch_table(df: DataFrame) -> Table:
    """Create a table in scratch space, populated with ``df``."""
    table = Table(df.sparkSession, new_scratch_path(df.sparkSession, "table"))
    table.overwrite(df)
    return table


def create_partitioned_scratch_table(logs: DataFrame) -> DatePartitionedTable:
    """Create a date-partitioned table in scratch space, populated with ``logs``."""
    table = DatePartitionedTable(
        logs.sparkSession, new_scratch_path(logs.sparkSession, "dated-table")
    )
    table.overwrite(logs)
    return table
