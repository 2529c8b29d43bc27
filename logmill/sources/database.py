"""Read and write SQL database tables over JDBC."""

import logging
import os
import re
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logmill.session import is_local_mode
from logmill.sources.table import create_empty_df

_log = logging.getLogger(__name__)

_MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """Connection settings: JDBC URL, Spark JDBC options and maximum concurrent connections."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    @property
    def is_derby(self) -> bool:
        """Whether this is Derby, which lacks CLOB comparisons and ``CREATE OR REPLACE VIEW``."""
        return self.url.startswith("jdbc:derby:")


def create_embedded_database(
    spark: SparkSession, name: str, options: Mapping[str, str] | None = None
) -> Database:
    """Configure an in-memory Derby database for local testing. Derby ships with Spark.

    It opens no port and is only visible to the current process, so it can't be used on a cluster.
    """
    if not is_local_mode(spark):
        raise ValueError("Executors cannot reach an embedded database; give a JDBC URL")
    spark._jvm.System.getProperties().putIfAbsent("derby.stream.error.file", os.devnull)
    # Disable predicate pushdown: Derby stores Spark strings as CLOBs, which it can't compare.
    options = {"pushDownPredicate": "false", **(options or {})}
    return Database(f"jdbc:derby:memory:{name};create=true", options, connections=2)


def build_equality_predicate(column: str, value: str) -> str:
    """Build a SQL predicate that matches a string column exactly to an alphanumeric ``value``."""
    if not value.isalnum():
        raise ValueError(f"{value!r} is not a plain word")
    # Unlike =, LIKE works on long text types and never ignores trailing spaces.
    return f"\"{column}\" LIKE '{value}'"


@dataclass(frozen=True)
class DatabaseTable:
    """A database table accessed over JDBC.

    Reads are partitioned across connections by range predicates on ``time_column``, which can use
    an index on it. The column must hold timestamps, or strings that mostly start with a date.
    """

    spark: SparkSession
    database: Database
    name: str
    time_column: str | None = None

    def exists(self) -> bool:
        """Return whether a table or view with this name exists."""
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name
            )
            return metadata.getTables(None, connection.getSchema(), name, None).next()

    def create(self, schema: StructType) -> None:
        """Create the table if it doesn't exist."""
        self._write(create_empty_df(self.spark, schema), "ignore")

    def read(self) -> DataFrame:
        """Read the table lazily. Each action sees the table's contents at execution time."""
        return self.spark.read.jdbc(
            self.database.url,
            self.name,
            predicates=self._ranges(),
            properties=self._options(),
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table if it doesn't exist."""
        self._write(df, "append")

    def overwrite(self, df: DataFrame) -> None:
        """Truncate the table and load ``df``, preserving the table definition and dependent views.

        Tasks commit independently, so retrying one that was lost just after its commit inserts
        duplicates. The row count is therefore verified, and the load is retried on a mismatch.
        ``df`` is counted before the table is modified, so it should be materialized or cached.
        """
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._write(df, "overwrite")
            if (loaded_count := self.count()) == expected_count:
                _log.info("Loaded %d rows into %s", loaded_count, self.name)
                return
            _log.warning(
                "%s holds %d rows, not %d", self.name, loaded_count, expected_count
            )
        raise RuntimeError(
            f"{self.name} holds {loaded_count} rows after a load of {expected_count}"
        )

    def count(self) -> int:
        """Return the row count, computed in the database."""
        return self.counts(row_count="1 = 1").first()[0]

    def counts(self, **conditions: str) -> DataFrame:
        """Return a single row with the match count per SQL condition, computed in the database."""
        count_exprs = [
            f'COUNT(CASE WHEN {condition} THEN 1 END) AS "{name}"'
            for name, condition in conditions.items()
        ]
        counts_df = self._query(f"SELECT {', '.join(count_exprs)} FROM {self.name}")
        return counts_df.select(*[F.col(name).cast("long") for name in conditions])

    def replace_view(self, name: str, column: str, value: str) -> None:
        """Create or replace a database view where ``column`` equals the alphanumeric ``value``."""
        definition = f"VIEW {name} AS SELECT * FROM {self.name} WHERE {build_equality_predicate(column, value)}"
        if self.database.is_derby:
            self._execute(*self._derby_replacement(name, f"CREATE {definition}"))
        else:
            self._execute(f"CREATE OR REPLACE {definition}")

    def drop_view(self, name: str) -> None:
        """Drop a database view if it exists."""
        if DatabaseTable(self.spark, self.database, name).exists():
            self._execute(f"DROP VIEW {name}")

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _derby_replacement(self, name: str, create_sql: str) -> list[str]:
        """Return the statements needed to create or replace a Derby view.

        The view is only dropped if its definition changed, as DROP fails if it has dependent views.
        """
        existing_view = self._query(
            "SELECT viewdefinition FROM sys.sysviews JOIN sys.systables USING (tableid) "
            "JOIN sys.sysschemas USING (schemaid) "
            f"WHERE tablename = '{name.upper()}' AND schemaname = CURRENT SCHEMA"
        ).first()
        if existing_view is None:
            return [create_sql]
        return (
            [] if existing_view[0] == create_sql else [f"DROP VIEW {name}", create_sql]
        )

    def _query(self, sql: str) -> DataFrame:
        subquery = f"({sql}) answer"
        return self.spark.read.jdbc(
            self.database.url, subquery, properties=self._options()
        )

    def _connect(self):
        jvm, url = self.spark._jvm, self.database.url
        properties = jvm.java.util.Properties()
        properties.putAll(self._options())
        if class_name := self.database.options.get("driver"):
            # Classes added with --jars are only visible to the thread's context class loader.
            loader = jvm.Thread.currentThread().getContextClassLoader()
            return loader.loadClass(class_name).newInstance().connect(url, properties)
        return jvm.java.sql.DriverManager.getConnection(url, properties)

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.write.options(
            truncate=True, numPartitions=self.database.connections
        )
        writer.jdbc(self.database.url, self.name, mode, self._options())

    def _options(self) -> dict[str, str]:
        defaults = {
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
        }
        return {**defaults, **self.database.options}

    def _ranges(self) -> list[str] | None:
        """Build JDBC partition predicates, split at day boundaries to balance row counts.

        Every row matches exactly one predicate. Returns None if the read can't be partitioned.
        """
        if not self.time_column or self.database.connections < 2:
            return None
        daily_counts = self._rows_per_day()
        total_rows = sum(daily_counts.values())
        bucket_ids = [
            running_total * self.database.connections // total_rows
            for running_total in accumulate(daily_counts.values())
        ]
        transitions = zip(list(daily_counts)[1:], pairwise([0, *bucket_ids]))
        bounds = [
            f"'{day} 00:00:00'"
            for day, (prev_bucket, bucket) in transitions
            if bucket > prev_bucket
        ]
        if not bounds:
            return None
        time_expr = f'"{self.time_column}"'
        time_expr = (
            f"CAST({time_expr} AS VARCHAR(40))" if self.database.is_derby else time_expr
        )
        inner_predicates = [
            f"{time_expr} >= {low} AND {time_expr} < {high}"
            for low, high in pairwise(bounds)
        ]
        return [
            f"{time_expr} < {bounds[0]} OR {time_expr} IS NULL",
            *inner_predicates,
            f"{time_expr} >= {bounds[-1]}",
        ]

    def _rows_per_day(self) -> dict[str, int]:
        date_expr = f'SUBSTR(CAST("{self.time_column}" AS CHAR(40)), 1, 10)'
        counts_df = self._query(
            f"SELECT written, COUNT(*) AS n FROM (SELECT {date_expr} AS written FROM {self.name}) dated "
            "WHERE written LIKE '____-__-__' GROUP BY written"
        )
        return dict(
            sorted(
                row for row in counts_df.collect() if re.fullmatch("[0-9-]+", row[0])
            )
        )
