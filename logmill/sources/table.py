"""A path-based Parquet table with atomic writes.

Each write goes to a new versioned directory and becomes visible once its commit marker exists. The
table consists of the last committed overwrite plus all later committed appends. A failed write
therefore leaves existing data readable, and a job can overwrite a table that it also reads from.

Use this for tables that are append-only or fully overwritten. For row-level updates and deletes,
use a ``DatePartitionedTable``.
"""

import json
import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logmill.sources.folder import Folder
from logmill.sources.views import refresh_views

_log = logging.getLogger(__name__)

_LABEL_PATTERN = re.compile(r"[\w.-]*", re.ASCII)
_WRITE_NAME_PATTERN = re.compile(
    rf"_write=(\d+)-(overwrite|append)-({_LABEL_PATTERN.pattern})", re.ASCII
)


class SchemaMismatchError(ValueError):
    """Raised when the schema of a write is incompatible with the table schema."""


class _Write(NamedTuple):
    name: str
    number: str
    kind: str
    label: str


@dataclass(frozen=True)
class Table:
    """A Parquet table that supports one writer at a time.

    A write's optional ``label`` is an idempotency key: the write is skipped if that label is
    already committed, which gives loads and micro-batches exactly-once semantics.
    ``empty_schema`` is the table's schema before the first write.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    empty_schema: StructType | str | None = None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        writes = self._current_writes()
        schema = self._schema(writes)
        if schema is None:
            raise FileNotFoundError(f"No table at {self.path}")
        if not writes:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = [f"{self.path}/{write.name}" for write in writes]
        return reader.parquet(*paths).select(*schema.names)

    def overwrite(
        self, df: DataFrame, label: str = "", *, add_columns: bool = False
    ) -> None:
        """Overwrite the whole table. The schema is enforced by ``conform_to_schema``."""
        self._write("overwrite", df, label, add_columns)

    def append(
        self, df: DataFrame, label: str = "", *, add_columns: bool = False
    ) -> None:
        """Append ``df`` without rewriting files. The schema is enforced as in ``overwrite``."""
        self._write("append", df, label, add_columns)

    def labels(self) -> list[str]:
        """List the labels of committed writes, oldest first."""
        return [write.label for write in _list_writes(self._receipts) if write.label]

    def unused_folders(self) -> list[str]:
        """List superseded and failed write paths, safe to delete while no job uses the table."""
        unused_writes = set(_list_writes(self._folder)) - set(self._current_writes())
        return [f"{self.path}/{write.name}" for write in sorted(unused_writes)]

    def _write(self, mode: str, df: DataFrame, label: str, add_columns: bool) -> None:
        if validate_label(label) in self.labels():
            _log.info("%s has had %s already", self.path, label)
            return
        version = (
            max((int(write.number) for write in _list_writes(self._folder)), default=0)
            + 1
        )
        name = f"_write={version:010d}-{mode}-{label}"
        df = conform_to_schema(df, self._schema(self._current_writes()), add_columns)
        df.write.parquet(
            f"{self.path}/{name}", partitionBy=list(self.partition_by) or None
        )
        self._receipts.write_text(name, json.dumps({"schema": df.schema.jsonValue()}))
        _log.info("Completed %s/%s", self.path, name)
        refresh_views(self)

    def _schema(self, writes: list[_Write]) -> StructType | None:
        if not writes:
            return parse_schema(self.empty_schema)
        return StructType.fromJson(
            json.loads(self._receipts.read_text(writes[-1].name))["schema"]
        )

    def _current_writes(self) -> list[_Write]:
        writes = _list_writes(self._receipts)
        overwrite_indices = [
            i for i, write in enumerate(writes) if write.kind == "overwrite"
        ]
        return writes[max(overwrite_indices, default=0) :]

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _receipts(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_complete")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def parse_schema(schema: StructType | str | None) -> StructType | None:
    """Parse a DDL string into a schema. A ``StructType`` or None is returned unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def validate_label(label: str) -> str:
    """Return ``label``, or raise if it is not safe to use in a file name."""
    if not _LABEL_PATTERN.fullmatch(label):
        raise ValueError(
            f"A label may hold only letters, digits and _.- but is {label!r}"
        )
    return label


def conform_to_schema(
    df: DataFrame, schema: StructType | None, add_columns: bool
) -> DataFrame:
    """Order columns as in ``schema``, filling missing ones with nulls and placing new ones last.

    New columns are rejected unless ``add_columns`` is set. Type changes are always rejected.
    """
    if schema is None:
        return df
    input_types = dict(df.dtypes)
    for field in schema:
        expected_type = field.dataType.simpleString()
        if input_types.get(field.name, expected_type) != expected_type:
            raise SchemaMismatchError(
                f"{field.name} is {expected_type} in the table, not {input_types[field.name]}"
            )
    new_columns = [name for name in df.columns if name not in schema.names]
    if new_columns and not add_columns:
        raise SchemaMismatchError(
            f"The table lacks the columns {', '.join(new_columns)}"
        )
    table_columns = [
        (
            field.name
            if field.name in input_types
            else F.lit(None).cast(field.dataType).alias(field.name)
        )
        for field in schema
    ]
    return df.select(*table_columns, *new_columns)


def _list_writes(folder: Folder) -> list[_Write]:
    matches = map(_WRITE_NAME_PATTERN.fullmatch, folder.names())
    return [_Write(match[0], *match.groups()) for match in matches if match]
