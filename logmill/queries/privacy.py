"""Process user erasure requests and export pseudonymized logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.clock import timestamp_ntz_literal
from logmill.jobs import privacy as jobs
from logmill.queries.dataset import Dataset, create_partitioned_scratch_table
from logmill.queries.upkeep import RETENTION
from logmill.sources.scratch import new_scratch_path

EXPORT_SECRET_CONFIG_KEY = "spark.logmill.export.secret"
# This key is public, so it is only suitable for demos.
DEMO_EXPORT_SECRET = "export-2024"


def erase_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to the live and archive tables and return row counts per user."""
    dataset = Dataset(spark, data_dir)
    is_expired = F.col("timestamp") < timestamp_ntz_literal(
        dataset.run_time - RETENTION
    )
    live = create_partitioned_scratch_table(dataset.stored.filter(~is_expired))
    archive = create_partitioned_scratch_table(dataset.stored.filter(is_expired))
    return jobs.erase_users(
        {"live": live, "archive": archive}, dataset.table("erasure_requests")
    )


def pseudonymous_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export clean logs, replacing user IDs with keyed hashes and IPs with network prefixes."""
    dataset = Dataset(spark, data_dir)
    secret = spark.conf.get(EXPORT_SECRET_CONFIG_KEY, DEMO_EXPORT_SECRET).encode()
    return jobs.export_pseudonymized(
        dataset.raw, new_scratch_path(spark, "export"), secret, dataset.run_time
    )
