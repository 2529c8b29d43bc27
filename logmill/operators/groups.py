"""Select or aggregate rows within groups. Each task reduces its own rows before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def keep_first(df: DataFrame, key: Sequence[str], order: SortOrder) -> DataFrame:
    """Keep the first row per key by ``order``. Null is a valid key, and nulls sort first."""
    return _deduplicate_by_key(df, key, order, F.min_by)


def keep_last(df: DataFrame, key: Sequence[str], order: SortOrder) -> DataFrame:
    """Keep the last row per key by ``order``. Null is a valid key, and nulls sort first."""
    return _deduplicate_by_key(df, key, order, F.max_by)


def merge_totals(
    totals: DataFrame, increments: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``increments`` to ``totals`` per key, keeping only the columns of ``increments``."""
    sums = [F.sum(name).alias(name) for name in increments.columns if name not in key]
    return totals.select(*increments.columns).union(increments).groupBy(*key).agg(*sums)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, size: int
) -> DataFrame:
    """Return the first ``size`` rows of each group by ``order``, numbered from 1 in ``position``.

    Spark applies the limit in every task before the shuffle, for sizes up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), which avoids shuffling entire groups.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= size)


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` distinct rows uniformly from each group.

    Rows are ranked by a hash of the seed and their values, so row order and partitioning don't
    affect the sample. Hashing the JSON form distinguishes rows that differ only in which column is null.
    """
    row_hash = F.xxhash64(F.lit(seed), F.to_json(F.struct(*df.columns)))
    return top_n_per_group(
        df.distinct(), group_cols, [row_hash, *df.columns], size
    ).drop("position")


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: SortOrder,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in key])
    deduplicated_df = df.groupBy(*key).agg(
        agg_func(values, F.struct(*order)).alias("_row")
    )
    return deduplicated_df.select(
        *[name if name in key else f"_row.{name}" for name in df.columns]
    )
