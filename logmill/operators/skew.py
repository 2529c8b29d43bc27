"""Salted equi-join for data skewed by hot keys or null keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.functions.logic import any_null

KEY_ROW_COUNT = "_key_rows"

# Target rows per salt. A key with more rows than this is hot and is split across several salts.
ROWS_PER_SALT = 10_000
MAX_SALTS = 65_536
# Caps the broadcast size. Any key beyond this limit has under 1/10,000 of the rows and is joined
# without salting.
MAX_HOT_KEYS = 10_000

_SALT = "_salt"
_NUM_SALTS = "_salts"
_IN_LEFT = "_in_left"


def count_rows_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row count for each non-null key in ``KEY_ROW_COUNT``."""
    return (
        rows.filter(~any_null(key)).groupBy(*key).agg(F.count("*").alias(KEY_ROW_COUNT))
    )


def find_hot_keys(counts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the hottest keys in ``counts``, capped so the result can be broadcast."""
    hot_keys = counts.filter(F.col(KEY_ROW_COUNT) > ROWS_PER_SALT)
    return (
        hot_keys.orderBy(F.desc(KEY_ROW_COUNT), *key)
        .limit(MAX_HOT_KEYS)
        .select(*key, KEY_ROW_COUNT)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti", "full"],
    *,
    counts: DataFrame | None,
    count_right: str | None = None,
) -> DataFrame:
    """Compute ``left.join(right, key, how)`` with salting, returning the left columns first.

    ``counts`` holds the key and ``KEY_ROW_COUNT``, its left row count or an upper bound. It may
    omit rare keys, but must contain only keys present in ``left``. Pass None if no key can be hot.
    ``count_right`` names an optional output column with the right row count for each matched key.
    Computing it reuses the join's shuffle.

    For a hot key, left rows are distributed across its salts and right rows are replicated to
    every salt. Other keys are not replicated. Null keys never match, so they are distributed
    without replication. The salt is derived from the input partition ID: unlike a row hash it
    spreads identical rows, and unlike a random number it is deterministic across task retries.
    """
    output_cols = [*left.columns, *(name for name in right.columns if name not in key)]
    if how in ("left_semi", "left_anti"):
        output_cols = left.columns
    salt_counts = None if counts is None else _compute_salt_counts(counts, key)
    has_null_key = any_null(key)
    partition_id = F.spark_partition_id()
    num_salts = F.coalesce(_NUM_SALTS, F.lit(1))

    def add_salt_count(rows: DataFrame) -> DataFrame:
        if salt_counts is None:
            return rows.withColumn(_NUM_SALTS, F.lit(None).cast("int"))
        return rows.join(F.broadcast(salt_counts), list(key), "left")

    salted_left = add_salt_count(left).select(
        *left.columns,
        F.when(has_null_key, partition_id)
        .otherwise(partition_id % num_salts)
        .alias(_SALT),
        F.lit(True).alias(_IN_LEFT),
    )
    salted_right = add_salt_count(right).withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if how == "full":
        salted_right = salted_right.withColumn(
            _SALT, F.when(has_null_key, partition_id).otherwise(F.col(_SALT))
        )
    if count_right:
        salted_right = salted_right.withColumn(
            count_right, F.count("*").over(Window.partitionBy(*key, _SALT))
        )
        output_cols = [*output_cols, count_right]
    joined_df = salted_left.join(salted_right, [*key, _SALT], how)
    if how == "full":
        # Hot keys always exist on the left, so drop right replicas whose salt had no left rows.
        joined_df = joined_df.filter(F.isnotnull(_IN_LEFT) | F.isnull(_NUM_SALTS))
    return joined_df.select(*output_cols)


def _compute_salt_counts(counts: DataFrame, key: Sequence[str]) -> DataFrame:
    num_salts = F.least(
        F.ceil(F.col(KEY_ROW_COUNT) / ROWS_PER_SALT), F.lit(MAX_SALTS)
    ).cast("int")
    return find_hot_keys(counts, key).select(*key, num_salts.alias(_NUM_SALTS))
