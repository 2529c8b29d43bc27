"""Build small inputs. All records, users and addresses here are made up for the tests."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logmill.queries.dataset import SCHEMAS
from logmill.sources.folder import Folder

RUN_TIME = datetime(2024, 6, 1)


class Log(NamedTuple):
    """A raw log record whose default values pass validation."""

    log_id: str | None = "a"
    timestamp: str | None = "2024-05-05T10:00:00Z"
    user_id: str | None = "u1"
    action: str | None = "login"
    status: str | None = "success"
    ip_address: str | None = "10.0.0.1"
    region: str | None = "IN"
    version: str | None = "v1.0"

    def parsed(self) -> tuple:
        """Return the record as a cleaned row, with its timestamp parsed."""
        return (
            self.log_id,
            datetime.fromisoformat(self.timestamp.rstrip("Z")),
            *self[2:],
        )

    def stored(
        self, event_time: datetime | None = None, flag: str | None = None
    ) -> tuple:
        """Return the record as a row of the stored log table."""
        return (*self.parsed(), event_time, flag)

    def delivered(
        self, feed_id: int, received_at: str, device: str | None = None
    ) -> tuple:
        """Return the record as a feed row."""
        return (feed_id, datetime.fromisoformat(received_at), *self, device)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "raw_logs"
) -> DataFrame:
    """Create a DataFrame; ``schema`` is either a log table name or a DDL string."""
    resolved_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(
        make_arrow_table(rows, resolved_schema), resolved_schema
    )


def add_parquet_file(data_dir: Path, table: str, rows: Iterable[tuple]) -> None:
    """Add one Parquet file to a log table in a dataset directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, SCHEMAS[table]), table_dir / filename)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_table_write(number: int) -> Iterator[None]:
    """Simulate a crash just before the job writes its ``number``-th table marker file.

    A ``Table`` writes a marker after writing its rows. A ``DatePartitionedTable`` writes one after
    staging the rows and another after committing them.
    """
    original_write_text = Folder.write_text
    call_counter = iter(range(1, 1_000))

    def write_or_crash(folder: Folder, name: str, text: str) -> None:
        if next(call_counter) >= number:
            raise SimulatedCrash("stopped for the test")
        original_write_text(folder, name, text)

    with mock.patch.object(Folder, "write_text", write_or_crash):
        yield


def get_data_file_mtimes(path: str, pattern: str = "date=*") -> dict[Path, int]:
    """Map each Parquet file in a table's matching directories to its modification time."""
    files = Path(path.removeprefix("file:")).glob(f"{pattern}/*.parquet")
    return {file: file.stat().st_mtime_ns for file in files}


def read_values_on_disk(path: str, column: str) -> list:
    """Read a column from all Parquet files under ``path`` recursively, including hidden ones."""
    files = get_data_file_mtimes(path, "**")
    return [
        value
        for file in files
        for value in pq.ParquetFile(file).read()[column].to_pylist()
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
