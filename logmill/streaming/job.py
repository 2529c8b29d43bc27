"""Base class and helpers for streaming jobs with checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmill.operators.layout import union_tables
from logmill.session import cached, session_settings

# Use RocksDB for state that grows with the input and must live on executor disks, not the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_PARTITION_DISCOVERY_PARALLELISM_CONF = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint under ``folder``.

    On restart, Spark replays the unfinished micro-batch with the same rows. Every table write
    uses the batch label as an idempotency key, so completed writes are skipped.

    Jobs that validate take a ``run_time``. Pass None for long-running jobs to use the current time.
    """

    # Default Spark settings for the job; values set by the caller take precedence.
    preferred_settings: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan, which runs in update output mode."""

    @abstractmethod
    def store(self, batch: DataFrame, label: str) -> None:
        """Write one output micro-batch to the tables, using ``label`` as the idempotency key."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, stream: DataFrame, partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start or resume the job, passing ``trigger`` to ``DataStreamWriter.trigger``.

        ``partitions`` overrides the session's shuffle partition count. For a stateful job, the
        count cannot change after the first run.
        """
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
        )
        with session_settings(self.spark, self._settings(partitions)):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        # Cap file listing parallelism, or Spark would launch one task per file in the backlog.
        max_tasks = str(4 * self.spark.sparkContext.defaultParallelism)
        listing_conf = {
            _PARTITION_DISCOVERY_PARALLELISM_CONF: self.spark.conf.get(
                _PARTITION_DISCOVERY_PARALLELISM_CONF, max_tasks
            )
        }
        with session_settings(self.spark, listing_conf):
            query = self.start(stream, partitions, availableNow=True)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return self.result()

    def _settings(self, partitions: int | None) -> dict[str, str]:
        defaults = {
            # Update mode emits results immediately, so no-data batches have nothing to write.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            **self.preferred_settings,
        }
        settings = {
            name: self.spark.conf.get(name, value) for name, value in defaults.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        return settings

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The query ID persists in the checkpoint and keeps batch labels unique across queries.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with cached(batch):
            # The batch must be materialized to update state, even if all its writes are skipped.
            if batch.count():
                self.store(batch, f"batch-{query_id}-{batch_id}")


def count_key_occurrences(stream: DataFrame, key: Column) -> DataFrame:
    """Multiplex a stream's ``rows`` with running counts per ``key`` for ``get_batch_key_counts``."""
    return multiplex_streams(
        rows=stream, totals=stream.groupBy(key.alias("key")).count()
    )


def get_batch_key_counts(batch: DataFrame, key: Column) -> DataFrame:
    """Return one ``row`` per key with its current (``in_batch``) and prior (``earlier``) counts.

    A key is new when ``earlier`` is zero, regardless of event time or processing time.
    """
    rows = demultiplex_batch(batch, "rows").select(
        key.alias("key"), F.struct("*").alias("row")
    )
    return (
        union_tables([rows, demultiplex_batch(batch, "totals")])
        .groupBy("key")
        .agg(
            F.first("row", ignorenulls=True).alias("row"),
            F.count("row").alias("in_batch"),
            (F.max("count") - F.count("row")).alias("earlier"),
        )
        .drop("key")
    )


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Combine streams from one source into a single query; ``demultiplex_batch`` splits them."""
    return union_tables(
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )


def demultiplex_batch(batch: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a multiplexed batch."""
    return batch.filter(F.isnotnull(name)).select(f"{name}.*")
