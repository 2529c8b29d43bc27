"""Data quality rule types.

Rules reference columns by name and require only the columns they check. A row violates a rule
only when the violation condition is true, so nulls pass unless the rule states otherwise.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logmill.functions.clock import (
    timestamp_ntz_literal,
    is_timestamp_after,
    parse_clock,
)
from logmill.functions.text import is_blank


@dataclass(frozen=True)
class RowRule(ABC):
    """Base class for row-level rules that validate a single column."""

    name: str
    column: str

    @abstractmethod
    def broken(self, df: DataFrame) -> Column:
        """Return a condition that is true for the rows of ``df`` that violate this rule."""


@dataclass(frozen=True)
class NotNull(RowRule):
    """The value must not be null. Empty strings pass."""

    def broken(self, df: DataFrame) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class NotBlank(RowRule):
    """The string must be non-null and contain a character other than a space (U+0020)."""

    def broken(self, df: DataFrame) -> Column:
        return F.isnull(self.column) | is_blank(F.col(self.column))


@dataclass(frozen=True)
class OneOf(RowRule):
    """The value must exactly match one of ``values``."""

    values: Sequence[Any]

    def broken(self, df: DataFrame) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Matches(RowRule):
    """The string must match a Java regular expression."""

    pattern: str

    def broken(self, df: DataFrame) -> Column:
        return ~F.col(self.column).rlike(self.pattern)


@dataclass(frozen=True)
class ValidTimestamp(RowRule):
    """The value must be a non-null timestamp, or a string in the log timestamp format."""

    def broken(self, df: DataFrame) -> Column:
        return F.isnull(_as_timestamp(df, self.column))


@dataclass(frozen=True)
class NotAfter(RowRule):
    """The timestamp must not be later than ``limit``. Unparseable strings pass."""

    limit: datetime | Column

    def broken(self, df: DataFrame) -> Column:
        if isinstance(self.limit, Column):
            return _as_timestamp(df, self.column) > self.limit
        if _is_string_column(df, self.column):
            return is_timestamp_after(F.col(self.column), self.limit)
        return F.col(self.column) > timestamp_ntz_literal(self.limit)


@dataclass(frozen=True)
class Unique:
    """The key must be unique. All rows with a duplicate key fail; keys containing a null pass."""

    name: str
    columns: Sequence[str]


Rule = RowRule | Unique

RULE_KINDS = {
    "not_null": NotNull,
    "not_blank": NotBlank,
    "one_of": OneOf,
    "matches": Matches,
    "real_time": ValidTimestamp,
    "not_after": NotAfter,
    "unique": Unique,
}


def build_rules_from_config(rule_configs: Iterable[Mapping[str, Any]]) -> list[Rule]:
    """Build rules from config mappings, such as those loaded from a JSON file.

    Each entry has a ``kind`` from ``RULE_KINDS`` and that kind's fields, with ISO timestamps:
    ``{"kind": "one_of", "name": "bad_state", "column": "state", "values": ["on", "off"]}``.
    """
    return [_build_rule(**config) for config in rule_configs]


def _build_rule(kind: str, **fields: Any) -> Rule:
    if kind not in RULE_KINDS:
        raise ValueError(
            f"Unknown rule kind {kind!r}; use one of {', '.join(RULE_KINDS)}"
        )
    for name in ("values", "columns"):
        if isinstance(fields.get(name), str):
            raise ValueError(f"{name} of rule {fields.get('name')!r} must be a list")
    if isinstance(fields.get("limit"), str):
        fields["limit"] = datetime.fromisoformat(fields["limit"])
    return RULE_KINDS[kind](**fields)


def _as_timestamp(df: DataFrame, column: str) -> Column:
    return (
        parse_clock(F.col(column)) if _is_string_column(df, column) else F.col(column)
    )


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)
