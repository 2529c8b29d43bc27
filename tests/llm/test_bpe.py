import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logmill.llm import bpe
from logmill.llm.pieces import read_tokenizer_definition, resolve_tokenizer_path
from logmill.llm.queries import compute_bpe_digests, tokenize_documents
from tests.builders import make_df, get_physical_plan
from tests.comparison import to_multiset
from tests.llm.brute_force import sha256
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 'sStaZ9.!é\u0301Σ",
    "'re",
    "<|endoftext|>",
    "  ",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=[WORD_LEVEL, BYTE_LEVEL])
def codec_and_library(request):
    path = resolve_tokenizer_path(request.param)
    return bpe.BytePairCodec(read_tokenizer_definition(path)), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encode_and_decode_match_reference_tokenizer(codec_and_library, texts):
    codec, reference = codec_and_library
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    [ids] = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids, False) for token_ids in expected
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (1, 23): (2, 123), (7, 7): (3, 77)}
    assert bpe.merge_symbols([1, 2, 3, 1, 2], merges) == [123, 12]
    assert bpe.merge_symbols([7] * 5, merges) == [77, 77, 7]
    assert bpe.merge_symbols([], merges) == []


def test_bpe_digests_match_reference_without_shuffle(spark, corpus_dir, texts):
    reference = Tokenizer.from_file(resolve_tokenizer_path(WORD_LEVEL))
    encodings = reference.encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    encoded = {
        doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings, strict=True)
    }
    result = compute_bpe_digests(spark, corpus_dir)
    assert to_multiset(result) == to_multiset(
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids, False)),
        )
        for doc_id, ids in encoded.items()
    )
    plan = get_physical_plan(result)
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (0, 1)


def test_byte_level_round_trip_is_lossless(spark):
    path = resolve_tokenizer_path(BYTE_LEVEL)
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    decoded = documents(spark, rows).select(bpe.decode(bpe.encode("text", path), path))
    assert to_multiset(decoded) == to_multiset((text or "",) for _, text in rows)


def test_skips_null_and_unknown_ids_and_handles_empty_input(spark):
    token_ids = make_df(
        spark, [(None,), ([],), ([None, -1, 10**6, 0],)], "ids array<int>"
    )
    decoded = token_ids.select(bpe.decode("ids", resolve_tokenizer_path(WORD_LEVEL)))
    assert decoded.collect() == [("",), ("",), ("!",)]
    assert tokenize_documents(documents(spark, [])).isEmpty()


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    definition = json.loads(
        Path(resolve_tokenizer_path(WORD_LEVEL)).read_text(encoding="utf-8")
    )
    definition["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode("text", str(tmp_path / "random.json"))
