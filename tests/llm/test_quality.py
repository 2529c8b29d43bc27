import zlib
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logmill.llm.quality import fit_quality_model
from logmill.llm.quality_terms import count_terms
from logmill.llm.queries import score_document_quality
from tests.builders import make_df
from tests.comparison import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_dataset,
    documents,
    make_random_text,
    read_stored_rows,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def tables(spark, datasets):
    table_names = "documents", "labels"
    return [
        spark.read.parquet(f"{datasets}/sf0.01/{name}.parquet") for name in table_names
    ]


@pytest.fixture(scope="module")
def model(tables):
    return fit_quality_model(*tables, max_examples=200)


def test_held_out_predictions_are_accurate_despite_flipped_labels(
    spark, datasets, tables, tmp_path
):
    docs, labels_df = tables
    true_labels = dict(
        read_stored_rows(f"{datasets}/sf0.01", "labels", "doc_id", "quality")
    )
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    flip_mask = F.col("doc_id").isin(held_out_ids).cast("int")
    flipped_df = labels_df.withColumn("quality", F.col("quality").bitwiseXOR(flip_mask))
    scores_df = score_document_quality(
        spark, write_dataset(tmp_path, documents=docs, labels=flipped_df)
    )
    rows_by_id = {row.doc_id: row for row in scores_df.collect()}
    assert len(rows_by_id) == docs.count()
    assert [
        doc_id for doc_id in true_labels if rows_by_id[doc_id].held_out
    ] == held_out_ids
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows_by_id.values()
    )
    for label in (0, 1):
        assert (
            fmean(
                rows_by_id[doc_id].predicted == label
                for doc_id in held_out_ids
                if true_labels[doc_id] == label
            )
            >= 0.9
        )


def test_batched_knn_scores_match_brute_force(model, texts):
    batch = pa.array([text for text in texts.values() if text and text.strip()])
    batch_scores = model.vote(model.space.embed(count_terms(batch)))
    assert len(model.vectors) <= 200
    for index, score in enumerate(batch_scores):
        [vector] = model.space.embed(count_terms(batch[index : index + 1]))
        similarities = model.vectors.astype(float) @ vector
        is_neighbour = similarities >= sorted(similarities)[-model.neighbours]
        expected = np.average(
            model.labels[is_neighbour], weights=similarities[is_neighbour] ** 8
        )
        assert score == pytest.approx(expected)


def test_blank_texts_score_zero_and_duplicate_rows_score_equally(spark, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    scores = [
        score
        for [score] in documents(spark, rows).select(model.score("text")).collect()
    ]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(1, None), (None, 0), (99, 0)], 0.5),
        ([(1, 1), (1, 0), (2, 1)], 0.75),
    ],
)
def test_model_handles_missing_and_conflicting_labels(spark, labels, score):
    docs = documents(
        spark, [(doc_id, make_random_text(1, 30)) for doc_id in (1, 1, 2, None)]
    )
    model = fit_quality_model(docs, make_df(spark, labels, LABEL_SCHEMA))
    assert to_multiset(docs.select(F.round(model.score("text"), 9))) == {(score,): 4}


def test_empty_input_returns_no_scores(spark, tables, tmp_path):
    data_dir = write_dataset(tmp_path, documents=documents(spark, []), labels=tables[1])
    assert score_document_quality(spark, data_dir).isEmpty()
