"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Each application works below ``logmill-<application id>``. Results read from there lazily, so that
folder must stay until the application has ended.
"""

import atexit
import shutil
import tempfile
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from logmill.sources.parquet import write_parquet

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors, without creating it."""
    root = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        root = _get_local_temp_dir()
    return f"{root.rstrip('/')}/logmill-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size stats.
    """
    return write_parquet(df, new_scratch_path(df.sparkSession, prefix))


@cache
def _get_local_temp_dir() -> str:
    """Return a temporary directory for local sessions, which is deleted on process exit."""
    temp_dir = tempfile.mkdtemp(prefix="logmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{Path(temp_dir).as_posix()}"
