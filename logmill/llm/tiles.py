"""Co-locate unresolved windows with the earlier sources of their hashes, without a row per pair.

Target spans, which contain the unresolved windows, are partitioned into blocks by origin. A source
is sent once to each block that needs it, however many of the block's windows match it. A block's
sources are partitioned into shards of bounded size, and each (block, shard) pair is a *tile*. Any
target span and source that share a hash are therefore compared in exactly one tile.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.documents import DOC_KEY
from logmill.llm.passage_search import MARGIN, PassageSearchConfig
from logmill.operators.skew import count_rows_by_key, salted_join
from logmill.sources.scratch import materialize

# Approximate words per block, and words and window collisions per shard. These affect only the
# execution plan, not the results.
BLOCK_WORDS = 1 << 18
SHARD_WORDS = 1 << 20
SHARD_MEETINGS = 1 << 20


def open_stretches(
    windows: DataFrame, passages: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return the target spans that the windows' candidates can cover, each with its ``windows``.

    ``known`` records the maximum end of the ``passages`` that begin at or before each ``start``.
    ``origin`` is the minimum of the windows' origins.
    """
    join_keys = F.transform("origins", _origin_join_key).alias("links")
    window_spans = windows.filter(F.size("origins") > 0).select(
        DOC_KEY,
        "rank",
        F.greatest(F.col("first") - MARGIN, F.lit(0)).alias("start"),
        (F.col("last") + config.reach).alias("end"),
        F.array_min("origins").alias("origin"),
        F.struct("first", "centre", "last", join_keys).alias("window"),
    )
    passage_spans = passages.select(DOC_KEY, "start", F.col("end").alias("known"))
    window_spec = Window.partitionBy("text_hash", DOC_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    known_range = F.when(
        F.col("known") > F.col("start"), F.struct("start", F.col("known").alias("end"))
    )
    target_spans = (
        window_spans.unionByName(passage_spans, allowMissingColumns=True)
        .withColumn("text_hash", F.col(f"{DOC_KEY}.text_hash"))
        .withColumn(
            "opens",
            F.isnotnull("end") & (F.col("start") > F.coalesce(prev_max_end, F.lit(-1))),
        )
        .withColumn("known", F.max("known").over(window_spec))
        .withColumn("stretch", F.count_if("opens").over(window_spec))
        .filter(F.col("stretch") > 0)
        .groupBy("text_hash", DOC_KEY, "stretch")
        .agg(
            *[F.min(name).alias(name) for name in ("rank", "start", "origin")],
            F.max("end").alias("end"),
            F.collect_list("window").alias("windows"),
            F.collect_list(known_range).alias("known"),
        )
    )
    return materialize(target_spans.drop("text_hash", "stretch"), "open-stretches")


def assign_spans_to_tiles(
    target_spans: DataFrame, sources: DataFrame, hot_hashes: DataFrame
) -> DataFrame:
    """Return the target spans and the source spans they need, with ``block`` and ``shards`` added.

    A source span has ``holdings`` instead of ``windows`` and belongs to a single shard.
    ``hot_hashes`` lists the hashes that are frequent enough to need salting.
    """
    target_spans = _assign_blocks(target_spans)
    source_spans = materialize(
        _compute_source_spans(target_spans, sources, hot_hashes), "wanted-spans"
    )
    required_shards = F.greatest(
        F.sum(_span_length()) / SHARD_WORDS, F.sum("meetings") / SHARD_MEETINGS
    )
    shard_counts = source_spans.groupBy("block").agg(
        F.ceil(required_shards).alias("shards")
    )
    source_shard = F.pmod(F.xxhash64(DOC_KEY), "shards")
    all_shards = F.sequence(F.lit(0), F.col("shards") - 1)
    return (
        target_spans.unionByName(
            source_spans.drop("meetings"), allowMissingColumns=True
        )
        .join(materialize(shard_counts, "shard-counts"), "block")
        .withColumn(
            "shards",
            F.when(F.isnull("windows"), F.array(source_shard)).otherwise(all_shards),
        )
    )


def _assign_blocks(target_spans: DataFrame) -> DataFrame:
    """Assign each span a ``block`` by origin, salting origins that are too large for one block."""
    num_blocks = ceil(
        (target_spans.agg(F.sum(_span_length())).first()[0] or 1) / BLOCK_WORDS
    )
    blocks_per_origin = target_spans.groupBy("origin").agg(
        F.ceil(F.sum(_span_length()) / BLOCK_WORDS).alias("parts")
    )
    large_origins = materialize(
        blocks_per_origin.filter(F.col("parts") > 1), "large-origins"
    )
    salt = F.pmod(F.xxhash64(DOC_KEY, "start"), F.coalesce("parts", F.lit(1)))
    block = F.pmod(F.hash("origin") + salt, F.lit(num_blocks)).alias("block")
    return (
        target_spans.join(large_origins, "origin", "left")
        .select("*", block)
        .drop("origin", "parts")
    )


def _compute_source_spans(
    target_spans: DataFrame, sources: DataFrame, hot_hashes: DataFrame
) -> DataFrame:
    """Return one span per block and source, covering the source ranges of all its candidates."""
    block_keys = (
        target_spans.select("block", "start", "end", F.inline("windows"))
        .withColumn("link", F.explode("links"))
        .groupBy("block", "link")
        .agg(
            F.max(F.col("centre") - F.col("start")).alias("before"),
            F.max(F.col("end") - F.col("centre")).alias("after"),
            F.count("*").alias("meetings"),
        )
    )
    keyed_sources = sources.withColumn("origin", F.explode("source_origins"))
    keyed_sources = keyed_sources.withColumn("link", _origin_join_key(F.col("origin")))
    key_counts = count_rows_by_key(
        keyed_sources.join(F.broadcast(hot_hashes), "hash", "left_semi"), ["link"]
    )
    return (
        salted_join(keyed_sources, block_keys, ["link"], "inner", counts=key_counts)
        .groupBy("rank", "block", F.col("source_key").alias(DOC_KEY))
        .agg(
            F.greatest(F.min(F.col("low") - F.col("before")), F.lit(0)).alias("start"),
            F.max(F.col("high") + F.col("after")).alias("end"),
            F.collect_list(F.struct("link", "low", "high")).alias("holdings"),
            F.sum("meetings").alias("meetings"),
        )
    )


def _origin_join_key(origin: Column) -> Column:
    """Combine the min-hash and an origin into the key (``link``) that joins windows to sources.

    A match also shares a shingle at least half the minimum passage length from the centre, and
    therefore that shingle's origin. Including the origin in the key avoids joining documents that
    have only a short line in common.
    """
    return F.xxhash64("hash", origin)


def _span_length() -> Column:
    return F.col("end") - F.col("start")
