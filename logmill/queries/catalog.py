"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logmill.queries import (
    behaviour,
    estimates,
    json_input,
    privacy,
    publishing,
    quality,
    reliability,
    reports,
    security,
    single_rules,
    snapshots,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    *(
        json_input,
        single_rules,
        quality,
        reports,
        publishing,
        snapshots,
        upkeep,
        privacy,
    ),
    *(behaviour, security, reliability, streams, estimates),
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by function name, in module order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
