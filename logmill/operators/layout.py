"""Union and repartition DataFrames for downstream processing or writing."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def union_with_source_name(
    tables: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Union the tables, prepending a ``source_col`` column with each row's table name."""
    return union_tables(
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    )


def repartition_with_salt(
    df: DataFrame, key: str, salts: int = 10, num_partitions: int | None = None
) -> DataFrame:
    """Add a ``salt`` column, from 0 to ``salts`` - 1, and repartition by key and salt.

    The salt is a hash of the row, so partitioning is deterministic across task retries.
    Identical rows share a salt; deduplicate or aggregate them first.
    """
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(*df.columns), F.lit(salts)).cast("int")
    )
    if num_partitions is None:
        return salted_df.repartition(key, "salt")
    return salted_df.repartition(num_partitions, key, "salt")


def cluster_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition by ``columns`` and sort within each partition.

    Files written from the result have narrow value ranges, which enables data skipping. A row hash
    is appended to the range key, so a hot value is split across adjacent partitions.
    """
    partitioned_df = df.repartitionByRange(*columns, F.xxhash64(*df.columns))
    return partitioned_df.sortWithinPartitions(*columns)


def rebalance(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` into evenly sized partitions, splitting skewed ones."""
    return df.hint("rebalance", *columns)
