"""Prepare a corpus for training: filter it, deduplicate it, decontaminate it and tokenize it.

Each stage consumes the full output of the previous one. All but the last preserve their input
schema. Null text is treated as an empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from logmill.llm.decontamination import drop_contaminated
from logmill.llm.exact_dedup import drop_exact_duplicates
from logmill.llm.queries import (
    QUALITY_THRESHOLD,
    train_quality_model,
    tokenize_documents,
)
from logmill.llm.simhash import drop_near_duplicates
from logmill.queries.dataset import Dataset
from logmill.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those rejected by a classifier trained on the labelled data."""
    model = train_quality_model(Dataset(spark, sf_dir))
    return docs.filter(model.score("text") >= QUALITY_THRESHOLD)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences; keep one row with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a ``benchmark`` item, or an entire item."""
    return drop_contaminated(docs, Dataset(spark, sf_dir).table("benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, with digests of the ids and decoded text."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the dataset's ``documents``, storing each result in scratch space."""
    docs = Dataset(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
