import zlib
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from logmill.llm.language_id import fit_language_model
from logmill.llm.queries import predict_document_languages
from tests.comparison import to_multiset
from tests.llm.corpora import write_dataset, documents, read_stored_rows


@pytest.fixture(scope="module")
def docs(spark, datasets):
    return spark.read.parquet(f"{datasets}/sf0.01/documents.parquet")


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs.filter("doc_id % 2 = 0"))


def test_held_out_predictions_are_accurate_despite_corrupted_labels(
    spark, datasets, docs, tmp_path
):
    true_labels = dict(
        read_stored_rows(f"{datasets}/sf0.01", "documents", "doc_id", "lang")
    )
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    corrupted_lang = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    corrupted_df = docs.withColumn("lang", corrupted_lang)
    rows = predict_document_languages(
        spark, write_dataset(tmp_path, documents=corrupted_df)
    ).collect()
    assert len(rows) == len(true_labels)
    assert sorted(row.doc_id for row in rows if row.held_out) == sorted(held_out_ids)
    assert (
        fmean(row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )


def test_single_word_scores_are_calibrated_and_rejection_improves_precision(
    docs, model
):
    held_out_rows = docs.filter("doc_id % 2 = 1").collect()
    examples = [
        (word, row.lang)
        for row in held_out_rows
        for word in row.text.split()[::40]
        if word.isalpha()
    ]
    languages, scores, is_accepted = map(
        np.array, zip(*[model.classify(word) for word, _ in examples])
    )
    is_correct = languages == [lang for _, lang in examples]
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert 0.5 < is_accepted.mean() < 1
    assert is_correct[is_accepted].mean() > max(0.97, is_correct.mean())


def test_predict_handles_edge_case_texts(spark, docs, model):
    english, french = (
        docs.filter(f"lang = '{lang}'").first().text for lang in ("en", "fr")
    )
    long_text = english + f" {french}" * (300_000 // len(french))
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "123 ... \u0301"),
        (3, "漢字かな"),
        (4, long_text),
    ]
    predictions = (
        documents(spark, rows).select("doc_id", model.predict("text")).collect()
    )
    assert to_multiset(predictions[:4]) == to_multiset(
        (doc_id, ("und", 0.0, False)) for doc_id in (None, 1, 1, 2)
    )
    assert (
        predictions[4][1].lang_pred in model.languages
        and not predictions[4][1].accepted
    )
    assert predictions[5][1].lang_pred == "fr"


def test_model_is_invariant_to_row_order_and_duplicates(docs, model):
    train_df = docs.filter("doc_id % 2 = 0")
    refitted_model = fit_language_model(train_df.union(train_df).repartition(5))
    assert np.array_equal(refitted_model.embeddings, model.embeddings)


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("xx", ("xx", 1.0))]
)
def test_training_handles_zero_or_one_language(spark, tmp_path, lang, expected):
    docs = documents(spark, [(None, "word")]).withColumn(
        "lang", F.lit(lang).cast("string")
    )
    [row] = predict_document_languages(
        spark, write_dataset(tmp_path / "one", documents=docs)
    ).collect()
    assert row[:4] == (None, False, *expected)
    assert predict_document_languages(
        spark, write_dataset(tmp_path / "none", documents=docs.limit(0))
    ).isEmpty()
