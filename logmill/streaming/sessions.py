"""Incrementally sessionize user activity from a streaming feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.clock import HOUR
from logmill.operators.timeline import build_activity_spans, merge_spans
from logmill.plans.behaviour import SESSION_GAP
from logmill.plans.cleaning import parse_timestamp
from logmill.plans.monitoring import is_on_time
from logmill.record import log_totals
from logmill.session import cached
from logmill.sources.dated_table import DatePartitionedTable
from logmill.sources.table import Table
from logmill.streaming.job import StreamJob

_SESSION_SCHEMA = (
    "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
    "total_logs bigint, failed_logs bigint"
)


class SessionStream(StreamJob):
    """Maintain open and closed ``sessions``, merging two when a late record bridges their gap.

    A record is counted if it has a user_id and its timestamp is within ``tolerance`` of its
    arrival time; other records go to ``set_aside``.

    Spark's ``session_window`` emits a session only after it closes, and sends all of a user's rows
    to one task. This job instead aggregates each batch into spans and merges them with stored
    sessions recent enough to be affected. Sessions are partitioned by end date, so older
    partitions are neither read nor rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = SESSION_GAP,
        tolerance: timedelta = 24 * HOUR,
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.tolerance = tolerance
        self.sessions = DatePartitionedTable(
            spark, f"{folder}/sessions", _SESSION_SCHEMA, "session_end"
        )
        self.set_aside = Table(spark, f"{folder}/set_aside")

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(
            "_counts", F.isnotnull("user_id") & is_on_time(self.tolerance)
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.set_aside.append(batch.filter(~F.col("_counts")).drop("_counts"), label)
        logs = parse_timestamp(batch.filter("_counts"))
        with cached(
            build_activity_spans(logs, "user_id", "timestamp", self.gap, log_totals())
        ) as spans:
            if earliest_start := spans.agg(F.min("session_start")).first()[0]:
                min_date = (earliest_start - self.gap).date().isoformat()
                recent_sessions = self.sessions.read(
                    [day for day in self.sessions.dates() if day >= min_date]
                )
                self._merge(recent_sessions, spans, label)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _merge(self, recent_sessions: DataFrame, spans: DataFrame, label: str) -> None:
        """Merge the spans with the stored sessions they may affect, and replace those sessions."""
        user_cutoffs = spans.groupBy("user_id").agg(
            (F.min("session_start") - F.lit(self.gap)).alias("_reach")
        )
        is_candidate = F.col("session_end") >= F.col("_reach")
        candidates = (
            recent_sessions.join(user_cutoffs, "user_id")
            .filter(is_candidate)
            .drop("_reach")
        )
        merged = merge_spans(spans.unionByName(candidates), "user_id", self.gap).drop(
            "session_no"
        )
        self.sessions.exchange(candidates, merged, ["user_id", "session_start"], label)
