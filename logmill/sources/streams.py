"""File-based Structured Streaming sources."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logmill.functions.json_text import STRICT_JSON
from logmill.sources.folder import Folder
from logmill.sources.scratch import new_scratch_path

_MEGABYTE = 1024**2
# Approximate micro-batch size when processing a backlog.
BATCH_BYTES = 64 * 1024**3
# Approximate maximum input size per task for a full batch of JSON files.
_TASK_BYTES = 1024**3


def estimate_shuffle_partitions(spark: SparkSession, backlog_bytes: int) -> int:
    """Estimate shuffle partitions for a backlog's micro-batches, which Spark won't tune adaptively.

    Uses the larger of one partition per 64 MB of a batch, and one per core up to one per megabyte.
    """
    batch_mb = min(backlog_bytes, BATCH_BYTES) / _MEGABYTE
    usable_cores = min(math.ceil(batch_mb), spark.sparkContext.defaultParallelism)
    return max(1, usable_cores, math.ceil(batch_mb / 64))


def watch_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream existing and newly arriving Parquet files at ``path``, reading each file once."""
    parent, _, name = path.rstrip("/").rpartition("/")
    # Use a glob pattern so that the path can also be a single file.
    glob_pattern = f"{parent or '.'}/{{{name}}}"
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(glob_pattern)


def read_json_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream multiline JSON files under ``path``. A malformed file produces a row of nulls.

    Partition directories named ``column=value`` populate the matching schema column.
    """
    options = {"multiLine": True, "maxBytesPerTrigger": batch_bytes, **STRICT_JSON}
    # Spark assumes a 4 MB open cost per file, so coalesce to avoid a task per few small files.
    num_partitions = max(
        4 * spark.sparkContext.defaultParallelism, math.ceil(batch_bytes / _TASK_BYTES)
    )
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .json(path)
        .coalesce(num_partitions)
    )


def replay_in_order(
    df: DataFrame, order_by: Sequence[str], files: int, batches: int
) -> Iterator[DataFrame]:
    """Replay ``df`` as a stream of ``batches`` ordered batches, totaling about ``files`` files.

    The rows are range-partitioned on ``order_by`` and written to scratch space. The files are then
    moved into the stream's source directory one batch at a time. After each batch, the streaming
    DataFrame is yielded so that a job can process the new files.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "replay")
    files_per_batch = math.ceil(files / batches)
    df.repartitionByRange(files_per_batch * batches, *order_by).write.parquet(
        f"{path}/waiting"
    )
    part_files = [
        name
        for name in Folder(spark, f"{path}/waiting").names()
        if name.startswith("part-")
    ]
    part_files.sort(key=lambda name: int(name.split("-")[1]))
    Folder(spark, f"{path}/inbox").create()
    for start in range(0, len(part_files), files_per_batch):
        for name in part_files[start : start + files_per_batch]:
            Folder(spark, path).move(f"waiting/{name}", f"inbox/{name}")
        yield watch_parquet(spark, f"{path}/inbox", df.schema)
