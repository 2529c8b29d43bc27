"""Small corpora. Every text here is made up for the tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Column names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "doc_key row content fingerprint kept salt hash start end score ids words _salt _key_rows a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "123 ... !!",
    "it's we'LL 'd ''s a'b 'twas",
    "ΟΔΟΣ İstanbul Straße ǅ e\u0301 \u212b",
    "a\u00a0 b\u2003 c\u0085 d\x1c e\u180e f\u3000\n\n  g  ",
    "😀 👩\u200d👩\u200d👧 漢字かな \x00 \ufeff",
    "a  <|endoftext|> b<|startoftext|><|ENDOFTEXT|>",
    "ab" * 5_000,
]


def make_random_text(seed: int, num_words: int) -> str:
    """Generate a random word sequence that another seed is unlikely to reproduce."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(50_000)}" for _ in range(num_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of IDs and texts, with an extra column for each of ``CLASHING_NAMES``."""
    docs = make_df(spark, rows, "doc_id bigint, text string")
    return docs.select("*", *[F.lit("extra").alias(name) for name in CLASHING_NAMES])


def write_dataset(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
