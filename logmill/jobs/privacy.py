"""Data privacy jobs: user erasure requests and pseudonymized exports."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.functions.addresses import network_prefix
from logmill.functions.hashing import hmac_sha256
from logmill.operators.layout import union_tables
from logmill.operators.skew import KEY_ROW_COUNT, count_rows_by_key, salted_join
from logmill.plans.cleaning import clean_logs
from logmill.session import run_concurrently
from logmill.sources.dated_table import DatePartitionedTable
from logmill.sources.parquet import write_parquet
from logmill.sources.scratch import materialize

_USER_KEY = ["user_id"]


def erase_users(
    tables: Mapping[str, DatePartitionedTable], requests_df: DataFrame
) -> DataFrame:
    """Delete all rows for the users in ``requests_df`` from the tables and their data files.

    Only affected date partitions are rewritten, and rerunning completes an interrupted erasure.
    Returns one row per user in any table or request, with ``first_requested_at`` and per-table
    counts of rows deleted by this run (``<name>_removed``) and rows remaining (``<name>_rows``).
    """
    first_requests_df = (
        requests_df.dropna(subset=_USER_KEY)
        .groupBy(*_USER_KEY)
        .agg(F.min("requested_at").alias("first_requested_at"))
    )
    tasks = [
        partial(_erase_from_table, table, first_requests_df.select(*_USER_KEY))
        for table in tables.values()
    ]
    removed_counts = run_concurrently(requests_df.sparkSession, *tasks)
    counts = {
        f"{name}_removed": df for name, df in zip(tables, removed_counts, strict=True)
    }
    counts |= {
        f"{name}_rows": count_rows_by_key(table.read(), _USER_KEY)
        for name, table in tables.items()
    }
    return (
        union_tables(
            [
                first_requests_df,
                *(
                    df.withColumnRenamed(KEY_ROW_COUNT, name)
                    for name, df in counts.items()
                ),
            ]
        )
        .groupBy(*_USER_KEY)
        .agg(
            F.min("first_requested_at").alias("first_requested_at"),
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts],
        )
    )


def export_pseudonymized(
    snapshot_df: DataFrame, path: str, key: bytes, run_time: datetime
) -> DataFrame:
    """Overwrite ``path`` with the snapshot's clean, pseudonymized rows, and read them back.

    User ids become ``user_hash``, which is deterministic for a given ``key`` but can't be traced
    without it. IP addresses are masked to their ``network`` prefix. The key is not exported.
    """
    if not key:
        raise ValueError("An empty key would let anyone recompute the hashes")
    pseudonymized_df = (
        clean_logs(snapshot_df, run_time)
        .withColumn("user_id", hmac_sha256(key, F.col("user_id")))
        .withColumn("ip_address", network_prefix(F.col("ip_address")))
        .withColumnsRenamed({"user_id": "user_hash", "ip_address": "network"})
    )
    return write_parquet(pseudonymized_df, path)


def _erase_from_table(table: DatePartitionedTable, users: DataFrame) -> DataFrame:
    """Delete the users' rows from one table and return the deleted row count per user."""
    day = F.col("timestamp").cast("date").alias("timestamp")
    daily_counts_df = (
        table.read().groupBy(*_USER_KEY, day).agg(F.count("*").alias(KEY_ROW_COUNT))
    )
    matched_counts_df = materialize(
        daily_counts_df.join(users, _USER_KEY, "left_semi"), "erased-days"
    )
    user_counts_df = matched_counts_df.groupBy(*_USER_KEY).agg(
        F.sum(KEY_ROW_COUNT).alias(KEY_ROW_COUNT)
    )
    affected_dates = table.dates_of(matched_counts_df)
    table.replace(
        affected_dates,
        salted_join(
            table.read(affected_dates),
            users,
            _USER_KEY,
            "left_anti",
            counts=user_counts_df,
        ),
    )
    return user_counts_df
