"""Apply data quality rules to a DataFrame.

``clean_rows`` returns only the valid rows, in one scan and one shuffle, and ``clean_and_align``
does the same for two tables at once. If rejected rows are also needed, use ``tag`` to record each
row's failed rules, then pass the result to ``filter_valid_rows``, ``filter_invalid_rows`` or
``explode_violations``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.functions.logic import any_null, any_true, is_true, true_condition_names
from logmill.operators.layout import union_tables
from logmill.operators.rules import RowRule, Rule, Unique
from logmill.operators.skew import KEY_ROW_COUNT, count_rows_by_key, salted_join

FAILED_RULES = "failed_rules"


def build_violation_conditions(
    df: DataFrame, rules: Sequence[RowRule]
) -> dict[str, Column]:
    """Map each rule name to a non-null condition that is true when a row violates the rule."""
    _require_distinct_names(rules)
    return {rule.name: is_true(rule.broken(df)) for rule in rules}


def is_valid(df: DataFrame, rules: Sequence[RowRule]) -> Column:
    """Return a non-null condition that is true for rows that pass every row-level rule."""
    return ~any_true(build_violation_conditions(df, rules).values())


def find_rule_violations(df: DataFrame, rule: Rule) -> DataFrame:
    """Return the rows that violate a single rule, with all their columns."""
    if isinstance(rule, Unique):
        duplicate_keys = _find_duplicate_keys(df, rule)
        return salted_join(
            df, duplicate_keys, rule.columns, "left_semi", counts=duplicate_keys
        )
    return df.filter(rule.broken(df))


def tag(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``failed_rules`` column listing the rules that each row violates.

    Row-level rules need no shuffle, so streaming input is supported if all rules are row-level.
    """
    row_rules, unique_rules = _split_rules_by_type(rules)
    # Tag before the join so columns used only by the rules can be pruned from the shuffle.
    tagged_df = df.withColumn(
        FAILED_RULES, true_condition_names(build_violation_conditions(df, row_rules))
    )
    for rule in unique_rules:
        duplicate_keys = _find_duplicate_keys(df, rule)
        unique_violation = true_condition_names({rule.name: F.isnotnull(KEY_ROW_COUNT)})
        tagged_df = (
            salted_join(
                tagged_df, duplicate_keys, rule.columns, "left", counts=duplicate_keys
            )
            .withColumn(FAILED_RULES, F.concat(FAILED_RULES, unique_violation))
            .drop(KEY_ROW_COUNT)
        )
    return tagged_df


def filter_invalid_rows(tagged_df: DataFrame) -> DataFrame:
    """Return each tagged row that violates any rule once, keeping ``failed_rules``."""
    return tagged_df.filter(F.size(FAILED_RULES) > 0)


def filter_valid_rows(tagged_df: DataFrame) -> DataFrame:
    """Return the tagged rows that pass every rule, without deduplicating."""
    return tagged_df.filter(F.size(FAILED_RULES) == 0).drop(FAILED_RULES)


def get_distinct_valid_rows(tagged_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct valid rows of a DataFrame tagged with a uniqueness rule on ``key``.

    Only rows with a null key can still have duplicates, so only those are shuffled.
    """
    valid_df = filter_valid_rows(tagged_df)
    has_null_key = any_null(key)
    return valid_df.filter(~has_null_key).unionByName(
        valid_df.filter(has_null_key).distinct()
    )


def explode_violations(tagged_df: DataFrame) -> DataFrame:
    """Return one row per tagged row and violated rule, with the rule name in ``rule``."""
    columns = [name for name in tagged_df.columns if name != FAILED_RULES]
    return tagged_df.select(F.explode(FAILED_RULES).alias("rule"), *columns)


def clean_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the distinct rows that pass every rule.

    With one uniqueness rule, a single aggregation counts each key and deduplicates null-key
    rows. Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    row_rules, unique_rules = _split_rules_by_type(rules)
    if len(unique_rules) != 1:
        return filter_valid_rows(tag(df, rules)).distinct()
    key = unique_rules[0].columns
    struct_df = _clean_into_structs({"_row": df}, key, row_rules)
    return struct_df.select(
        *[name if name in key else f"_row.{name}" for name in df.columns]
    )


def clean_and_align(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str], rules: Sequence[RowRule]
) -> DataFrame:
    """Clean two tables, enforcing a unique ``key`` in each, and align their rows on that key.

    Non-key columns are returned in the ``old`` and ``new`` structs, which are null if that table
    has no valid row for the key. Null keys never match. Requires one shuffle and no join.
    """
    return _clean_into_structs(
        {"old": old_df, "new": new_df.select(*old_df.columns)}, key, rules
    )


def _clean_into_structs(
    tables: Mapping[str, DataFrame], key: Sequence[str], rules: Sequence[RowRule]
) -> DataFrame:
    """Return each key with its valid row from each table, as a struct named after the table."""
    has_null_key = any_null(key)
    struct_dfs, aggregations = [], []
    for table_index, (name, df) in enumerate(tables.items()):
        value_struct = F.struct(*[column for column in df.columns if column not in key])
        # Invalid rows still count towards duplicates, but only their keys are shuffled.
        valid_row = F.when(is_valid(df, rules), value_struct)
        struct_dfs.append(
            df.select(*key, F.lit(table_index).alias("_table"), valid_row.alias(name))
        )
        passes_uniqueness = has_null_key | (
            F.count_if(F.col("_table") == table_index) == 1
        )
        aggregations.append(
            F.when(passes_uniqueness, F.first(name, ignorenulls=True)).alias(name)
        )
    return (
        union_tables(struct_dfs)
        .groupBy(*key, F.when(has_null_key, F.struct(*tables)))
        .agg(*aggregations)
        .filter(any_true(map(F.isnotnull, tables)))
        .select(*key, *tables)
    )


def _find_duplicate_keys(df: DataFrame, rule: Unique) -> DataFrame:
    return count_rows_by_key(df, rule.columns).filter(F.col(KEY_ROW_COUNT) > 1)


def _split_rules_by_type(rules: Sequence[Rule]) -> tuple[list[RowRule], list[Unique]]:
    _require_distinct_names(rules)
    row_rules = [rule for rule in rules if isinstance(rule, RowRule)]
    return row_rules, [rule for rule in rules if isinstance(rule, Unique)]


def _require_distinct_names(rules: Sequence[Rule]) -> None:
    names = [rule.name for rule in rules]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"Rule names are used twice: {', '.join(duplicates)}")
