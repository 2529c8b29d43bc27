import zlib

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logmill.llm import stream_vbyte
from logmill.llm.pieces import resolve_tokenizer_path
from logmill.llm.queries import round_trip_token_files
from logmill.llm.token_files import read_token_files, write_token_files
from tests.comparison import to_multiset
from tests.llm.corpora import documents, make_random_text

TOKENIZER = "byte_bpe_50k.json"
MAX_UINT32 = 2**32 - 1
VALUES = st.sampled_from(
    [0, 255, 256, 65_535, 65_536, 2**24, MAX_UINT32]
) | st.integers(0, MAX_UINT32)


def test_pack_matches_reference_stream_vbyte_encoding():
    values = np.array([1, 256, 65_536, 2**24, 7, 300])
    counts = np.array([5, 0, 1])
    control, data = stream_vbyte.pack(values, counts)
    assert control.to_pylist() == [bytes([0b11100100, 0]), b"", bytes([1])]
    assert [encoded.hex() for encoded in data.to_pylist()] == [
        "0100010000010000000107",
        "",
        "2c01",
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(lists=st.lists(st.lists(VALUES), min_size=1))
def test_packed_lists_round_trip_and_decode_independently(lists):
    values = [value for sublist in lists for value in sublist]
    counts = np.array(list(map(len, lists)))
    control, data = stream_vbyte.pack(np.array(values, np.uint32), counts)
    assert stream_vbyte.unpack(control, data, counts).tolist() == values
    assert (
        stream_vbyte.unpack(control[-1:], data[-1:], counts[-1:]).tolist() == lists[-1]
    )


def test_round_trip_matches_tokenizer_ids_in_document_order(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert to_multiset(round_trip_token_files(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_shards_are_contiguous_and_frequent_tokens_use_one_byte(spark, tmp_path):
    rows = [(n * 7 % 500, make_random_text(n % 5, 10)) for n in range(500)]
    docs_df = documents(spark, rows)
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    write_token_files(
        docs_df, str(tmp_path), tokenizer_path, end_id=50_256, shard_tokens=3_000
    )
    shards = [
        pq.read_table(file).to_pylist()
        for file in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    stored_rows = [row for shard in shards for row in shard]
    assert len(shards) > 3
    assert [row["doc_id"] for row in stored_rows] == list(range(500))
    end_offsets = np.cumsum([row["n_tokens"] for row in stored_rows])
    assert [row["start"] for row in stored_rows] == [0, *end_offsets[:-1]]
    assert all(len(row["data"]) == row["n_tokens"] for row in stored_rows)
    counts = pq.read_table(tmp_path / "vocabulary").sort_by("rank")["count"].to_pylist()
    assert counts == sorted(counts, reverse=True)


def test_null_ids_sort_first_and_duplicate_rows_are_preserved(spark, tmp_path):
    rows = [(1, "!"), (1, "!"), (None, "#"), (1, None)]
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER),
        end_id=9,
    )
    assert to_multiset(read_token_files(spark, str(tmp_path))) == to_multiset(
        [(None, 0, 2, [2, 9]), (1, 2, 1, [9]), (1, 3, 2, [0, 9]), (1, 5, 2, [0, 9])]
    )


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(TOKENIZER), end_id=0
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
