"""Compare two tables by whole rows, matching columns by name and using null-safe equality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_row_occurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row of either table, with counts in ``left_copies`` and ``right_copies``.

    Uses an aggregation rather than a join, so duplicate rows are combined before the shuffle.
    """
    in_left = F.col("_in_left")
    return (
        left.withColumn("_in_left", F.lit(True))
        .unionByName(right.withColumn("_in_left", F.lit(False)))
        .groupBy(*left.columns)
        .agg(
            F.count_if(in_left).alias("left_copies"),
            F.count_if(~in_left).alias("right_copies"),
        )
    )


def subtract_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of ``left`` that are not in ``right``."""
    return (
        count_row_occurrences(left, right)
        .filter(F.col("right_copies") == 0)
        .select(*left.columns)
    )
