"""Data profiling for designing quality rules and analysing their violations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.logic import true_condition_names
from logmill.functions.text import is_blank
from logmill.operators.groups import top_n_per_group
from logmill.operators.layout import union_with_source_name
from logmill.operators.rules import RowRule, Rule, Unique
from logmill.operators.validation import (
    FAILED_RULES,
    find_rule_violations,
    build_violation_conditions,
    tag,
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, blank and distinct counts, length range and most frequent value.

    Columns are cast to string and profiled in a single scan. Ties for the most frequent value
    are broken by code point order.
    """
    value, row_count = F.col("value"), F.col("copies")
    value_counts = (
        _unpivot_columns(df, df.columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("copies"))
        .unionByName(
            _create_zero_counts(df.sparkSession, df.columns), allowMissingColumns=True
        )
    )
    mode = F.min(
        F.when(
            value.isNotNull(), F.struct((-row_count).alias("rank"), value, row_count)
        )
    )
    return value_counts.groupBy("column_name").agg(
        F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_rows"),
        F.sum(F.when(is_blank(value), row_count).otherwise(0)).alias("blank_rows"),
        F.count(value).alias("distinct_values"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        mode["value"].alias("top_value"),
        F.coalesce(mode["copies"], F.lit(0)).alias("top_value_rows"),
    )


def compute_distribution_drift(
    before_df: DataFrame, after_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure each column's distribution drift between two tables, treating null as a value.

    ``moved_share`` is the total variation distance: the fraction of rows that would have to change
    for the distributions to match. ``top_value`` is the value whose share changed most.
    """
    tables = {"before": before_df, "after": after_df}
    shares = {
        side: F.try_divide(side, df.agg(F.count("*")).scalar())
        for side, df in tables.items()
    }
    share_diff = F.abs(F.col("after") - F.col("before"))
    largest_change = F.min(F.struct((-share_diff).alias("rank"), "value", *tables))
    return (
        union_with_source_name(
            {side: _unpivot_columns(df, columns) for side, df in tables.items()}, "side"
        )
        .groupBy("column_name", "value")
        .agg(*[F.count_if(F.col("side") == side).alias(side) for side in tables])
        .withColumns(shares)
        .groupBy("column_name")
        .agg(
            (F.sum(share_diff) / 2).alias("moved_share"),
            F.count_if(F.col("before") == 0).alias("new_values"),
            F.count_if(F.col("after") == 0).alias("lost_values"),
            largest_change["value"].alias("top_value"),
            *[largest_change[side].alias(f"share_{side}") for side in tables],
        )
    )


def build_rule_scorecard(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each rule's violation count and rate, and how many rows fail only that rule.

    Rows are pre-aggregated by their set of failed rules, so the per-rule metrics are computed
    over only a few groups.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    def build_metrics(rule: Rule) -> Column:
        is_violated = F.array_contains(FAILED_RULES, rule.name)
        return F.struct(
            F.lit(rule.name).alias("rule"),
            count_rows_where(is_violated).alias("violations"),
            count_rows_where(is_violated & (F.size(FAILED_RULES) == 1)).alias(
                "sole_cause"
            ),
            F.try_divide(count_rows_where(is_violated), F.sum("count")).alias(
                "violation_share"
            ),
        )

    failure_counts = tag(df, rules).groupBy(FAILED_RULES).count()
    return failure_counts.agg(
        F.array(*map(build_metrics, rules)).alias("scores")
    ).select(F.inline("scores"))


def get_top_invalid_values(
    df: DataFrame, rules: Sequence[RowRule], size: int
) -> DataFrame:
    """Return the ``size`` most frequent non-null values that violate each rule."""
    rule_values = [
        F.when(F.col("rule") == r.name, F.col(r.column).cast("string")) for r in rules
    ]
    value_counts = (
        df.withColumn(
            "rule",
            F.explode(true_condition_names(build_violation_conditions(df, rules))),
        )
        .select("rule", F.coalesce(*rule_values).alias("value"))
        .dropna()
        .groupBy("rule", "value")
        .agg(F.count("*").alias("row_count"))
    )
    top_values = top_n_per_group(
        value_counts, ["rule"], [F.desc("row_count"), "value"], size
    )
    return top_values.select("rule", "position", "value", "row_count")


def profile_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its row count, distinct row count and differing columns."""
    diff_conditions = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in df.columns
        if name != key
    }
    return (
        find_rule_violations(df, Unique("repeated", [key]))
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(key)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.array_join(true_condition_names(diff_conditions), ",").alias(
                "differing_columns"
            ),
        )
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to string and unpivot them into (column_name, value) rows."""
    string_df = df.select(*[F.col(name).cast("string") for name in columns])
    return string_df.unpivot([], list(columns), "column_name", "value")


def _create_zero_counts(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Create a zero-count row per column, so an empty table's columns are still reported."""
    column_names = F.explode(F.lit(list(columns))).alias("column_name")
    return spark.range(0, 1, numPartitions=1).select(
        column_names, F.lit(0).alias("copies")
    )
