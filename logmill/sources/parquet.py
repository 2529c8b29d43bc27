"""Read and write plain Parquet datasets, for outputs that a rerun can rebuild.

Overwrites are not atomic. Use a ``Table`` for data that must survive a failed write.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logmill.operators.layout import rebalance
from logmill.session import run_concurrently
from logmill.sources.folder import Folder, normalize_uri

_log = logging.getLogger(__name__)

# Relative to the table root. The leading underscore hides it from Parquet readers.
STAGING_PATH = "_staged/rows"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read with an explicit schema, preserving the type and position of partition columns."""
    quoted_columns = [f"`{name.replace('`', '``')}`" for name in schema.names]
    return spark.read.schema(schema).parquet(path).select(*quoted_columns)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with ``rows`` and return a DataFrame that reads the written files."""
    return _overwrite(rows, path, partition_by, "static")


def overwrite_partitions(rows: DataFrame, path: str, column: str) -> DataFrame:
    """Overwrite only the ``column`` partitions present in ``rows``, and return the whole table.

    Uses dynamic partition overwrite, so other partitions are untouched.
    """
    return _overwrite(rebalance(rows, column), path, [column], "dynamic")


def empty_partitions(
    table_df: DataFrame, path: str, column: str, values: Iterable[object]
) -> None:
    """Truncate the partitions for ``values``, which ``overwrite_partitions`` can't do.

    ``table_df`` provides the schema. Values must be path-safe without escaping, as dates are.
    """
    existing_names = set(Folder(table_df.sparkSession, path).names())
    partition_names = existing_names.intersection(
        f"{column}={value}" for value in values
    )
    empty_df = table_df.drop(column).limit(0)
    writes = [
        partial(empty_df.write.parquet, f"{path}/{name}", "overwrite")
        for name in partition_names
    ]
    run_concurrently(table_df.sparkSession, *writes)


@contextmanager
def staged_parquet(rows: DataFrame, table_path: str, column: str) -> Iterator[None]:
    """Stage ``rows`` under the table's ``STAGING_PATH``, partitioned by ``column``.

    Cleanup runs only if the block succeeds, and deletes only the directory written by this call.
    """
    staging_path = f"{table_path}/{STAGING_PATH}"
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(staging_path, partitionBy=column)
    yield
    Folder(rows.sparkSession, staging_path).remove()


def require_not_input_path(rows: DataFrame, path: str) -> None:
    """Raise if ``rows`` has input files under ``path``: an overwrite would delete them unread."""
    target = Folder(rows.sparkSession, path)
    if not target.exists():
        return
    target_prefix = normalize_uri(target.uri())
    if any(
        normalize_uri(file_uri).startswith(target_prefix)
        for file_uri in rows.inputFiles()
    ):
        raise ValueError(f"{path} holds input of the rows that would replace it")


def _overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> DataFrame:
    require_not_input_path(rows, path)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", mode)
    writer.parquet(path, partitionBy=list(partition_by) or None)
    _log.info("Wrote %s", path)
    return read_parquet(rows.sparkSession, path, rows.schema)
