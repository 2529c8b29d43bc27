import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_dataset,
    documents,
    make_random_text,
    read_stored_rows,
)


@pytest.fixture(scope="session")
def texts(datasets) -> dict[int, str | None]:
    """Return texts by ID: the sf0.001 documents, the edge cases and one longer than a chunk."""
    dataset_texts = dict(
        read_stored_rows(f"{datasets}/sf0.001", "documents", "doc_id", "text")
    )
    return (
        dict(enumerate(EDGE_CASE_TEXTS, -len(EDGE_CASE_TEXTS)))
        | dataset_texts
        | {2**40: make_random_text(0, 170_000)}
    )


@pytest.fixture(scope="session")
def corpus_dir(spark, datasets, texts, tmp_path_factory) -> str:
    """Write a dataset with ``texts`` as its documents and return its directory."""
    benchmark = spark.read.parquet(f"{datasets}/sf0.001/benchmark.parquet")
    data_dir = tmp_path_factory.mktemp("corpus")
    return write_dataset(
        data_dir, documents=documents(spark, texts.items()), benchmark=benchmark
    )
