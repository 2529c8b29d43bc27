import re

from tokenizers import Tokenizer

import corpus_pipeline
from logmill.llm.pieces import resolve_tokenizer_path
from logmill.sources.scratch import materialize
from tests.comparison import to_multiset
from tests.llm import brute_force
from tests.llm.corpora import write_dataset, documents, read_stored_rows


def write_dataset_with_side_tables(spark, datasets, output_dir, docs) -> str:
    table_names = "labels", "benchmark"
    side_tables = {
        name: spark.read.parquet(f"{datasets}/sf0.01/{name}.parquet")
        for name in table_names
    }
    return write_dataset(output_dir, documents=docs, **side_tables)


def test_each_stage_drops_expected_rows_from_previous_output(
    spark, datasets, tmp_path, monkeypatch
):
    data_dir = f"{datasets}/sf0.01"
    texts = dict(read_stored_rows(data_dir, "documents", "doc_id", "text"))
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "quality"))
    benchmark_items = read_stored_rows(data_dir, "benchmark", "item_id", "text")
    longest_id = max(
        (doc_id for doc_id in labels if labels[doc_id]), key=lambda n: len(texts[n])
    )
    injected_rows = [
        (longest_id, texts[longest_id]),
        (None, texts[longest_id]),
        (5_000, f"{texts[longest_id]} the"),
    ]
    docs = documents(
        spark, [*texts.items(), *injected_rows, (5_001, None), (5_002, "")]
    )

    stage_outputs = []

    def materialize_and_record(df, name):
        stage_outputs.append(materialize(df, name))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_record)
    tokens_df = corpus_pipeline.run(
        spark, write_dataset_with_side_tables(spark, datasets, tmp_path, docs)
    )
    assert all(df.dtypes == docs.dtypes for df in stage_outputs[:-1])
    high_quality, exact_deduped, near_deduped, decontaminated = (
        [row[:2] for row in df.collect()] for df in stage_outputs[:-1]
    )

    high_quality_ids = {doc_id for doc_id, _ in high_quality}
    assert (
        sum(
            (doc_id in high_quality_ids) != bool(label)
            for doc_id, label in labels.items()
        )
        <= 2
    )
    assert set(injected_rows) <= set(high_quality) and high_quality_ids.isdisjoint(
        [5_001, 5_002]
    )
    rows_with_ids = sorted(
        (row for row in high_quality if row[0] is not None), reverse=True
    )
    first_by_text = {
        re.sub(r"[ \t-\r]+", " ", text): (doc_id, text)
        for doc_id, text in rows_with_ids
    }
    assert to_multiset(exact_deduped) == to_multiset(first_by_text.values())
    components = brute_force.find_connected_components(
        {n: brute_force.simhash(text) for n, text in exact_deduped}
    )
    assert to_multiset(near_deduped) == to_multiset(
        row for row in exact_deduped if components[row[0]] == row[0]
    )
    contamination = brute_force.measure_contamination(
        [text for _, text in near_deduped], benchmark_items
    )
    assert to_multiset(decontaminated) == to_multiset(
        row for row, (_, n_hit, _) in zip(near_deduped, contamination) if not n_hit
    )
    assert (
        len(high_quality) > len(exact_deduped) > len(near_deduped) > len(decontaminated)
    )

    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("word_bpe_49k.json")
    )
    assert to_multiset(tokens_df.select("doc_id", "ids")) == to_multiset(
        (doc_id, reference_tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in decontaminated
    )


def test_empty_input_returns_no_rows(spark, datasets, tmp_path):
    data_dir = write_dataset_with_side_tables(
        spark, datasets, tmp_path, documents(spark, [])
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
