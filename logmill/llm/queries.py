"""Corpus queries that each take (spark, data_dir) and apply one operator to a full table.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
Large outputs are returned as digests, which makes runs easy to compare.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm import bpe
from logmill.llm.decontamination import build_contamination_report
from logmill.llm.documents import DOC_KEY, doc_id_from_key, select_keyed_texts
from logmill.llm.exact_dedup import group_exact_duplicates
from logmill.llm.html_extraction import main_text
from logmill.llm.language_id import fit_language_model
from logmill.llm.pieces import resolve_tokenizer_path
from logmill.llm.quality import QualityModel, fit_quality_model
from logmill.llm.secret_scan import DETECTORS, find_secrets
from logmill.llm.simhash import group_near_duplicates
from logmill.llm.substring_dedup import remove_repeated_passages
from logmill.llm.token_files import read_token_files, write_token_files
from logmill.queries.dataset import Dataset
from logmill.sources.scratch import new_scratch_path

# Reject a document only when a clear majority of the weighted k-NN vote is negative.
QUALITY_THRESHOLD = 0.3


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = Dataset(spark, data_dir).table("documents")
    held_out = _assign_fold(3) == 1
    prediction = fit_language_model(docs.filter(~held_out)).predict("text")
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = Dataset(spark, data_dir).table("pages")
    articles = pages.select("page_id", "url", main_text("html").alias("text"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def round_trip_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""

    # Same UDF type as the decoder, so both run in one worker and the ids never return to the JVM.
    @F.arrow_udf("long")
    def checksum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = (id_list.values.to_numpy().astype("<u4") for id_list in batch)
            yield pa.array(np.fromiter(map(zlib.crc32, ids), np.int64))

    docs = Dataset(spark, data_dir).table("documents")
    path = new_scratch_path(spark, "token-files")
    write_token_files(docs, path, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    stored_tokens = read_token_files(spark, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(Dataset(spark, data_dir).table("documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def summarise_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strong findings, plus the spans of all findings.

    A strong finding spans its full match, which for an assignment includes the key name.
    """
    docs = Dataset(spark, data_dir).table("documents")
    kind_order = F.array_position(
        F.lit([detector.kind for detector in DETECTORS]), F.col("kind")
    )
    start = F.when(F.col("strong"), F.col("match_start")).otherwise(F.col("start"))
    span = F.struct(
        "start", kind_order, F.concat_ws(":", "kind", "start", "end").alias("text")
    )
    counts = {
        f"n_{d.kind}": F.count_if(F.col("kind") == d.kind)
        for d in DETECTORS
        if d.strong
    }

    def concat_sorted_spans(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["text"], ",")

    findings_by_doc = (
        find_secrets(docs)
        .withColumn("start", start)
        .groupBy(DOC_KEY)
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            concat_sorted_spans(F.when(F.col("strong"), span)).alias("base"),
            concat_sorted_spans(span).alias("spans"),
        )
    )
    return (
        select_keyed_texts(docs)
        .join(findings_by_doc, DOC_KEY, "left")
        .fillna(dict.fromkeys(counts, 0) | {"base": "", "spans": ""})
        .select(
            doc_id_from_key(),
            *counts,
            F.sha2("base", 256).alias("base_sha256"),
            "spans",
        )
    )


def measure_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the items they match."""
    dataset = Dataset(spark, data_dir)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return build_contamination_report(
        dataset.table("documents"), dataset.table("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def compute_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute digests of each document's BPE token ids and decoded text."""
    return tokenize_documents(Dataset(spark, data_dir).table("documents")).drop("ids")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` fifth of labels from training."""
    dataset = Dataset(spark, data_dir)
    docs = dataset.table("documents")
    score = train_quality_model(dataset).score("text")
    scored = docs.select(
        "doc_id", _is_test_fold().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_repeated_passages(Dataset(spark, data_dir).table("documents"))


def find_exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the group's canonical document."""
    return group_exact_duplicates(Dataset(spark, data_dir).table("documents")).drop(
        DOC_KEY
    )


def train_quality_model(dataset: Dataset) -> QualityModel:
    """Train the quality model on 80% of the labels, holding out the rest for testing."""
    train_labels = dataset.table("labels").filter(~_is_test_fold())
    return fit_quality_model(dataset.table("documents"), train_labels)


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return each row's word-level BPE ``ids``, token count, and id and decoded-text digests."""
    round_trip = bpe.round_trip(
        "text", resolve_tokenizer_path("word_bpe_49k.json")
    ).alias("coded")
    ids = F.col("coded.ids")
    return docs.select("doc_id", round_trip).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        ids,
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign each row a fold by the CRC32 of its id. A null id is hashed as an empty string."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % num_folds


def _is_test_fold() -> Column:
    return _assign_fold(5) == 0
