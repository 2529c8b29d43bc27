"""Temporary views that expose the current contents of stored tables to Spark SQL."""

import json
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from logmill.sources.folder import Folder, normalize_uri

# Maps view names to table URIs. Stored in the session config so it shares the views' lifetime.
_TRACKED_TABLES_CONF = "spark.logmill.followedTables"


class StoredTable(Protocol):
    """A file-backed table."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the table's current contents."""


def register_temp_view(source: DataFrame | StoredTable, name: str) -> None:
    """Create or replace a temporary view. Table views refresh after each write in this session."""
    is_dataframe = isinstance(source, DataFrame)
    df = source if is_dataframe else source.read()
    df.createOrReplaceTempView(name)
    tracked_tables = _get_tracked_tables(df.sparkSession) | {
        name: None if is_dataframe else _get_table_uri(source)
    }
    df.sparkSession.conf.set(_TRACKED_TABLES_CONF, json.dumps(tracked_tables))


def refresh_views(table: StoredTable) -> None:
    """Refresh the temporary views registered for ``table`` so they read its current files."""
    for name, uri in _get_tracked_tables(table.spark).items():
        if uri and uri == _get_table_uri(table):
            table.read().createOrReplaceTempView(name)


def _get_tracked_tables(spark: SparkSession) -> dict[str, str | None]:
    return json.loads(spark.conf.get(_TRACKED_TABLES_CONF, "{}"))


def _get_table_uri(table: StoredTable) -> str:
    return normalize_uri(Folder(table.spark, table.path).uri())
