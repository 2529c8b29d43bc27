"""Combinators for boolean columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Convert a nullable boolean to a non-null one, treating null as false."""
    return condition.eqNullSafe(True)


def any_true(conditions: Iterable[Column]) -> Column:
    """OR the conditions together; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Return true where at least one of the named columns is null."""
    return any_true(F.isnull(name) for name in columns)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true.

    Concatenation keeps the expression inside whole-stage code generation, which filtering an
    array would not.
    """
    empty_array = F.array().cast("array<string>")
    name_arrays = [
        F.when(condition, F.lit([name])).otherwise(empty_array)
        for name, condition in conditions.items()
    ]
    return F.concat(empty_array, *name_arrays)
