"""Utilities for word-offset intervals within documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals within each group.

    ``aggregates`` are computed over the rows of each merged interval. Each group is sorted by a
    single task, so it should be no larger than one document.
    """
    window = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        df.withColumn("_opens", F.col("start") > prev_max_end)
        .withColumn("_interval", F.count_if("_opens").over(window))
        .groupBy(*group_cols, "_interval")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
        .drop("_interval")
    )
