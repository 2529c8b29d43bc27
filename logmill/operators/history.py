"""Build a slowly changing dimension (SCD) type 2 history from a log of record updates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.functions.logic import is_true
from logmill.sources.scratch import materialize

_RANGE = "_range"
_STATE = "_state"


def build_change_history(
    updates: DataFrame,
    key: str,
    time_col: str,
    sequence_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row for each update whose values differ from the key's previous update.

    Updates are ordered by ``time_col`` and then by the unique ``sequence_col``; all other columns
    are the record's values. ``revision`` starts at 1, and a revision is valid from ``valid_from``
    until ``valid_to``, which is null for the latest. Keys must not be null.

    Updates are range-partitioned by (key, time, sequence), so a hot key spans many partitions.
    Revisions are computed per partition, then corrected where a key crosses a partition boundary.
    Spark picks the boundaries by sampling, so the rows are materialized once to keep them stable.
    """
    sort_cols = [key, time_col, sequence_col]
    value_cols = [name for name in updates.columns if name not in sort_cols]
    partitioned_df = updates.repartitionByRange(
        *([num_partitions] if num_partitions else []), *sort_cols
    )
    local_window = Window.partitionBy(key, _RANGE).orderBy(time_col, sequence_col)
    local_revisions = materialize(
        partitioned_df.select(
            *sort_cols,
            F.struct(*value_cols).alias(_STATE),
            F.spark_partition_id().alias(_RANGE),
        )
        .withColumn("_same", F.col(_STATE).eqNullSafe(F.lag(_STATE).over(local_window)))
        .filter(~F.col("_same"))
        .select(
            key,
            _RANGE,
            _STATE,
            F.row_number().over(local_window).alias("revision"),
            F.col(time_col).alias("valid_from"),
            F.lead(time_col).over(local_window).alias("valid_to"),
        ),
        "revisions",
    )
    return (
        local_revisions.join(
            F.broadcast(_compute_boundary_corrections(local_revisions, key)),
            [key, _RANGE],
            "left",
        )
        .filter(~is_true(F.col("_continues") & (F.col("revision") == 1)))
        .select(
            key,
            f"{_STATE}.*",
            (F.col("revision") + F.coalesce("_offset", F.lit(0)))
            .cast("int")
            .alias("revision"),
            "valid_from",
            F.coalesce("valid_to", "_next_start").alias("valid_to"),
        )
    )


def _compute_boundary_corrections(local_revisions: DataFrame, key: str) -> DataFrame:
    """Compute corrections for each partition's first and last key: at most two rows per partition.

    ``_continues`` is true when a key's first revision in a partition duplicates its previous revision.
    """
    boundary_keys = (
        local_revisions.groupBy(_RANGE)
        .agg(F.array(F.min(key), F.max(key)).alias(key))
        .withColumn(key, F.explode(key))
    )
    boundary_summaries = (
        local_revisions.join(F.broadcast(boundary_keys), [key, _RANGE], "left_semi")
        .groupBy(key, _RANGE)
        .agg(
            F.count("*").alias("_revisions"),
            F.min_by(F.struct(_STATE, "valid_from", "valid_to"), "revision").alias(
                "_first"
            ),
            F.max_by(_STATE, "revision").alias("_last_state"),
        )
    )
    asc_window = Window.partitionBy(key).orderBy(_RANGE)
    desc_window = Window.partitionBy(key).orderBy(F.desc(_RANGE))
    later_partitions_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    first_revision = F.col("_first")
    is_continuation = F.col("_continues")
    cumulative_revisions = F.sum(
        F.col("_revisions") - is_continuation.cast("int")
    ).over(asc_window)
    first_change_time = F.when(is_continuation, first_revision["valid_to"]).otherwise(
        first_revision["valid_from"]
    )
    return boundary_summaries.withColumn(
        "_continues",
        first_revision[_STATE].eqNullSafe(F.lag("_last_state").over(asc_window)),
    ).select(
        key,
        _RANGE,
        is_continuation,
        (cumulative_revisions - F.col("_revisions")).alias("_offset"),
        F.last(first_change_time, ignorenulls=True)
        .over(later_partitions_window)
        .alias("_next_start"),
    )
