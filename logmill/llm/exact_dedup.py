"""Exact text deduplication using only built-in Spark functions.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space; null is treated as empty. A digest that occurs once proves a text unique, so most texts are
never compared. The rest are aggregated in three steps, each grouping by digest *and* full text:

1. Each task partially aggregates its own duplicates.
2. The partial results of adjacent partitions that share a salt are merged.
3. The representatives of the salted groups are merged across all salts.

As a result, a text with billions of copies is shuffled once per task, no task holds more than one
salt's share of its rows, and a digest collision cannot merge different texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.llm.documents import (
    DOC_KEY,
    DocumentSet,
    document_key,
    select_kept_documents,
    doc_id_from_key,
    text_or_empty,
)
from logmill.operators.skew import KEY_ROW_COUNT, count_rows_by_key, salted_join
from logmill.sources.scratch import materialize

_DIGEST_COLUMN = "text_sha256"


def group_exact_duplicates(docs: DataFrame, partitions_per_salt: int = 16) -> DataFrame:
    """Assign each row to a group of exact duplicates and mark the row to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``doc_key``.
    Exactly one row per group is kept, even if that row is duplicated: the one with the smallest id,
    nulls last. ``text_sha256`` is the digest of the normalised text. Empty input produces no rows.
    ``partitions_per_salt`` affects only the query plan.
    """
    digests = materialize(_normalise_texts(docs).drop("content"), "digests")
    duplicate_digests = materialize(
        count_rows_by_key(digests, [_DIGEST_COLUMN]).filter(F.col(KEY_ROW_COUNT) > 1),
        "repeats",
    )

    def join_on_digest(how: str) -> DataFrame:
        return salted_join(
            digests, duplicate_digests, [_DIGEST_COLUMN], how, counts=duplicate_digests
        )

    unique_rows = join_on_digest("left_anti").withColumns(
        {
            "keep_id": doc_id_from_key(),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    candidates = _normalise_texts(
        DocumentSet(join_on_digest("left_semi")).select_from(docs)
    )
    duplicate_rows = _merge_salted_groups(
        _aggregate_salted_groups(candidates, partitions_per_salt)
    )
    columns = (
        doc_id_from_key(),
        "keep_id",
        "group_size",
        "kept",
        _DIGEST_COLUMN,
        DOC_KEY,
    )
    return unique_rows.unionByName(duplicate_rows).select(*columns)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``group_exact_duplicates``, preserving all columns."""
    return select_kept_documents(docs, group_exact_duplicates(docs))


def _normalise_texts(docs: DataFrame) -> DataFrame:
    # The pattern skips single spaces, since replacing them would be a no-op.
    content = F.regexp_replace(text_or_empty(), r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " ")
    texts = docs.select(document_key().alias(DOC_KEY), content.alias("content"))
    return texts.withColumn(_DIGEST_COLUMN, _digest(F.col("content")))


def _digest(content: Column) -> Column:
    return F.sha2(content, 256)


def _aggregate_salted_groups(texts: DataFrame, partitions_per_salt: int) -> DataFrame:
    """Run steps 1 and 2 as a partial and final aggregation. ``members[0]`` is the representative."""
    member = F.struct(F.isnull(doc_id_from_key()).alias("has_no_id"), DOC_KEY)
    salted_groups = (
        texts.withColumn("salt", F.floor(F.spark_partition_id() / partitions_per_salt))
        .groupBy(_DIGEST_COLUMN, "salt", "content")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
    )
    return materialize(
        salted_groups.withColumn("group", F.monotonically_increasing_id()),
        "salt-groups",
    )


def _merge_salted_groups(salted_groups: DataFrame) -> DataFrame:
    """Run step 3 on representatives and group sizes only, then join the result to all members."""
    merged_groups = (
        salted_groups.groupBy(_DIGEST_COLUMN, "content")
        .agg(
            F.min(F.struct(F.col("members")[0].alias("member"), "group")).alias(
                "winner"
            ),
            F.sum(F.size("members")).alias("group_size"),
            F.collect_list("group").alias("groups"),
        )
        .select("winner", "group_size", F.explode("groups").alias("group"))
    )
    return (
        salted_groups.select("group", _DIGEST_COLUMN, "members")
        .join(merged_groups, "group")
        .select("*", F.posexplode("members").alias("place", "member"))
        .select(
            F.col(f"member.{DOC_KEY}"),
            _DIGEST_COLUMN,
            F.col(f"winner.member.{DOC_KEY}.doc_id").alias("keep_id"),
            "group_size",
            ((F.col("group") == F.col("winner.group")) & (F.col("place") == 0)).alias(
                "kept"
            ),
        )
    )
