"""A date-partitioned Parquet table, updated by overwriting only the affected partitions.

Any Parquet reader can read it, and replaced rows are physically deleted. Overwriting multiple
partitions is not atomic, and the new rows are usually derived from the old ones, so each write is
first staged in ``_staged`` and committed with a marker file. A job that fails before the commit
leaves the table unchanged. If it fails afterwards, the write is recovered from the staged data the
next time the table is accessed.
"""

import json
import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logmill.operators.layout import rebalance, union_tables
from logmill.operators.skew import salted_join
from logmill.sources.folder import Folder
from logmill.sources.parquet import (
    STAGING_PATH,
    empty_partitions,
    read_parquet,
    staged_parquet,
)
from logmill.sources.table import (
    parse_schema,
    validate_label,
    conform_to_schema,
    create_empty_df,
)
from logmill.sources.views import refresh_views

_log = logging.getLogger(__name__)

DATE = "date"
# The value Spark uses for null in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DatePartitionedTable:
    """A single-writer table partitioned by the date of ``time_column``.

    Dates are passed as strings, as they appear in partition paths. Labels and ``empty_schema`` work
    as in ``Table``. Partitions written by other tools are adopted with their schemas merged.
    """

    spark: SparkSession
    path: str
    empty_schema: StructType | str | None = None
    time_column: str = "timestamp"

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read all partitions, or only ``dates``. The DataFrame is valid until the next write."""
        schema = self._settled_schema()
        if schema is None:
            raise FileNotFoundError(f"No table at {self.path}")
        selected_dates = [
            day
            for day in _list_partition_dates(self._folder)
            if dates is None or day in dates
        ]
        if not selected_dates:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *map(self.folder_of, selected_dates)
        )

    def dates(self) -> list[str]:
        """List the dates of the existing partitions."""
        self._settled_schema()
        return _list_partition_dates(self._folder)

    def dates_of(self, *dfs: DataFrame) -> set[str]:
        """Return the distinct partition dates in ``dfs``, collecting one row per date."""
        dates_df = union_tables(
            df.select(F.coalesce(self.date(), F.lit(_NULL_PARTITION))) for df in dfs
        )
        return {day for [day] in dates_df.distinct().collect()}

    def date(self) -> Column:
        """Return each row's partition date as a string column."""
        return F.col(self.time_column).cast("date").cast("string")

    def folder_of(self, day: str) -> str:
        """Return the partition path for ``day``."""
        return f"{self.path}/{DATE}={day}"

    def labels(self) -> list[str]:
        """List the labels of committed writes, oldest first."""
        self._settled_schema()
        return [
            label for name in self._marks.names() if (label := name.partition("-")[2])
        ]

    def overwrite(
        self, rows: DataFrame, label: str = "", *, add_columns: bool = False
    ) -> None:
        """Overwrite the whole table. The schema is enforced by ``conform_to_schema``."""
        rows = conform_to_schema(rows, self._settled_schema(), add_columns)
        self.replace(self.dates(), rows, label)

    def append(
        self, rows: DataFrame, label: str = "", *, add_columns: bool = False
    ) -> None:
        """Append ``rows`` by rewriting the affected partitions. ``rows`` is evaluated twice."""
        rows = conform_to_schema(rows, self._settled_schema(), add_columns)
        dates = self.dates_of(rows)
        self.replace(dates, union_tables([self.read(dates), rows]), label)

    def exchange(
        self, old: DataFrame, new: DataFrame, key: Sequence[str], label: str = ""
    ) -> None:
        """Delete the existing rows in ``old``, matched on ``key``, and insert ``new``."""
        dates = self.dates_of(old, new)
        retained_df = salted_join(
            self.read(dates), old.select(*key), key, "left_anti", counts=None
        )
        self.replace(dates, union_tables([retained_df, new]), label)

    def replace(
        self,
        dates: Collection[str],
        rows: DataFrame,
        label: str = "",
        *,
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others listed in ``dates``.

        All other partitions are untouched, and new columns are added to the table schema. ``rows``
        is rebalanced into evenly sized files unless ``arranged`` is set to keep its partitioning.
        """
        rows = conform_to_schema(rows, self._settled_schema(), add_columns=True)
        if validate_label(label) in self.labels():
            _log.info("%s has had %s already", self.path, label)
            return
        name = f"{len(self._marks.names()) + 1:010d}-{label}"
        output_df = rows.withColumn(DATE, self.date())
        with staged_parquet(
            output_df if arranged else rebalance(output_df, DATE), self.path, DATE
        ):
            dates_to_truncate = sorted(set(dates).difference(self._staged_dates()))
            commit = {"schema": rows.schema.jsonValue(), "emptied": dates_to_truncate}
            self._marks.write_text(name, json.dumps(commit))
            self._publish(name, commit)

    def _settled_schema(self) -> StructType | None:
        """Recover the last commit if it wasn't fully published, and return the table schema."""
        for name in self._marks.names()[-1:]:
            commit = json.loads(self._marks.read_text(name))
            if not self._published.exists(name):
                self._publish(name, commit)
            return StructType.fromJson(commit["schema"])
        if _list_partition_dates(self._folder):
            return (
                self.spark.read.parquet(self.path, mergeSchema=True).drop(DATE).schema
            )
        return parse_schema(self.empty_schema)

    def _publish(self, name: str, commit: dict) -> None:
        """Publish staged data idempotently: move in new partitions and overwrite existing ones."""
        for day in set(self._staged_dates()).difference(
            _list_partition_dates(self._folder)
        ):
            self._folder.move(f"{STAGING_PATH}/{DATE}={day}", f"{DATE}={day}")
        schema = StructType.fromJson(commit["schema"]).add(DATE, "string")
        staged_df = read_parquet(self.spark, self._staged, schema)
        if self._staged_dates():
            writer = staged_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.path, partitionBy=DATE)
        empty_partitions(staged_df, self.path, DATE, commit["emptied"])
        self._published.write_text(name, "")
        _log.info("Completed write %s to %s", name, self.path)
        refresh_views(self)

    def _staged_dates(self) -> list[str]:
        return _list_partition_dates(Folder(self.spark, self._staged))

    @property
    def _staged(self) -> str:
        return f"{self.path}/{STAGING_PATH}"

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _marks(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_complete")

    @cached_property
    def _published(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_published")


def _list_partition_dates(folder: Folder) -> list[str]:
    return [
        name.partition("=")[2] for name in folder.names() if name.startswith(f"{DATE}=")
    ]
