"""Document keys and helpers for filtering a table by an operator's results.

A document table has an integer ``doc_id`` and a ``text``. Other columns are passed through, and
null text is treated as empty. Ids should be unique and non-null, but this is not required: results
carry ``doc_key``, a composite of the id and a text hash, and rows with the same key are treated as
one document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.llm.key_screen import MAX_SCREENED_KEYS, KeyBitmapFilter
from logmill.sources.scratch import materialize

DOC_KEY = "doc_key"
DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

# Broadcast up to this many keys (about 50 MB) to avoid shuffling the texts.
MAX_BROADCAST_KEYS = 500_000


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(column, F.lit(""))


def document_key() -> Column:
    """Build a row's ``doc_key``. Using a struct keeps joins null-safe when the id is null."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_key`` and a non-null ``text`` for each row."""
    return docs.select(document_key().alias(DOC_KEY), text_or_empty().alias("text"))


def doc_id_from_key(key: str = DOC_KEY) -> Column:
    """Extract ``doc_id`` from a document key column."""
    return F.col(key)["doc_id"].alias("doc_id")


class DocumentSet:
    """A set of documents for filtering tables, built from the ``doc_key`` column of ``rows``.

    The keys are materialized and counted once; the count affects only the query plan. Small sets
    are broadcast. Larger sets use a shuffle join, with a ``KeyBitmapFilter`` keeping most
    non-matching texts out of the shuffle, unless the set would saturate the bitmap.
    """

    def __init__(self, rows: DataFrame):
        keys = materialize(rows.select(DOC_KEY).distinct(), "document-keys")
        key_count = keys.count()
        self._is_small = key_count <= MAX_BROADCAST_KEYS
        self._keys = keys.hint("broadcast" if self._is_small else "shuffle_hash")
        use_bitmap_filter = MAX_BROADCAST_KEYS < key_count <= MAX_SCREENED_KEYS
        self._screen = (
            KeyBitmapFilter(keys, DOC_KEY, key_count) if use_bitmap_filter else None
        )

    def select_from(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that are in the set."""
        return (
            self._suspects(docs).join(self._keys, DOC_KEY, "left_semi").select("row.*")
        )

    def thin_out(self, docs: DataFrame) -> DataFrame:
        """Pre-filter ``docs`` ahead of a join, without a shuffle. Rows outside the set may remain."""
        return (
            self.select_from(docs)
            if self._is_small
            else self._suspects(docs).select("row.*")
        )

    def remove_from(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that are not in the set."""
        unmatched = self._suspects(docs).join(self._keys, DOC_KEY, "left_anti")
        if self._screen:
            unmatched = self._screen.stopped(_nest_columns(docs)).unionByName(unmatched)
        return unmatched.select("row.*")

    def _suspects(self, docs: DataFrame) -> DataFrame:
        return (
            self._screen.passed(_nest_columns(docs))
            if self._screen
            else _nest_columns(docs)
        )


def select_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return one row per document marked ``kept``. ``dedup_results`` has a row per input row.

    If several rows share a document key, keep the one whose JSON representation sorts first.
    """
    dropped_or_duplicate_keys = materialize(
        dedup_results.groupBy(DOC_KEY)
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1)),
        "contested",
    )
    unique_rows = DocumentSet(dropped_or_duplicate_keys).remove_from(docs)
    kept_duplicate_keys = dropped_or_duplicate_keys.filter("kept")
    if kept_duplicate_keys.isEmpty():
        return unique_rows
    deduplicated_rows = (
        _nest_columns(DocumentSet(kept_duplicate_keys).select_from(docs))
        .groupBy(DOC_KEY)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return unique_rows.union(deduplicated_rows.select("row.*"))


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Add ``doc_key`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key().alias(DOC_KEY), F.struct("*").alias("row"))
