"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizers`` JSON file.

This module applies the merges. Normalization and pre-tokenization are delegated to the
``tokenizers`` library, so they use the Unicode tables the vocabulary was trained with. Every
function is a single pass with no shuffle. The file is broadcast, so executors need no access to it.
"""

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logmill.llm.batches import iter_chunk_slices, to_list_array, lengths_to_offsets
from logmill.llm.documents import text_or_empty
from logmill.llm.pieces import (
    BYTE_LEVEL_ALPHABET,
    PieceEncoder,
    read_tokenizer_definition,
)

_UNSUPPORTED_OPTIONS = (
    "dropout continuing_subword_prefix byte_fallback fuse_unk ignore_merges".split()
)
_TOMBSTONE = -1


def encode(text: Column | str, tokenizer_path: str) -> Column:
    """Encode each full text as token ids, adding no special tokens. Null or empty gives no ids."""
    tokenizer_broadcast = _broadcast_tokenizer(tokenizer_path)

    @F.arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BytePairCodec(tokenizer_broadcast.value)
        for texts in batches:
            yield from codec.encode(texts)

    return bpe_encode(text_or_empty(text))


def decode(ids: Column | str, tokenizer_path: str) -> Column:
    """Decode each id array to text, keeping special tokens and skipping nulls and unknown ids."""
    tokenizer_broadcast = _broadcast_tokenizer(tokenizer_path)

    @F.arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(BytePairCodec(tokenizer_broadcast.value).decode, batches)

    return bpe_decode(ids)


def round_trip(text: Column | str, tokenizer_path: str) -> Column:
    """Encode and then decode each text, returning a struct of ``ids`` and ``decoded``."""
    tokenizer_broadcast = _broadcast_tokenizer(tokenizer_path)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BytePairCodec(tokenizer_broadcast.value)
        for texts in batches:
            for ids in codec.encode(texts):
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["ids", "decoded"]
                )

    return bpe_round_trip(text_or_empty(text))


def merge_symbols(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost on ties, in O(n log n) time.

    ``merges`` maps a pair to its rank and merged symbol. The symbols form a doubly linked list,
    and the heap uses lazy deletion: stale entries are skipped when popped.
    """
    symbols = [*symbols, _TOMBSTONE]
    prev_indices = list(range(-1, len(symbols)))
    next_indices = list(range(1, len(symbols) + 1))
    candidates = map(merges.get, zip(symbols, symbols[1:]))
    heap = [(merge[0], left, merge) for left, merge in enumerate(candidates) if merge]
    heapify(heap)
    while heap:
        _, left, merge = heappop(heap)
        right = next_indices[left]
        if merges.get((symbols[left], symbols[right])) is not merge:
            continue
        symbols[left], symbols[right] = merge[1], _TOMBSTONE
        next_indices[left] = successor = next_indices[right]
        prev_indices[successor] = left
        if right_merge := merges.get((merge[1], symbols[successor])):
            heappush(heap, (right_merge[0], left, right_merge))
        if left_merge := merges.get((symbols[prev_indices[left]], merge[1])):
            heappush(heap, (left_merge[0], prev_indices[left], left_merge))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class BytePairCodec:
    """A per-task BPE encoder and decoder, built from a tokenizer's JSON definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        self._ids = vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._word_end = model.get("end_of_word_suffix") or ""
        self._unknown = vocab.get(model.get("unk_token"))

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model = {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._pieces = PieceEncoder(
            tokenizer, self._encode_text, self._encode_word, remembered=400_000
        )

        self._is_byte_level = config["decoder"] is not None
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        strings = (
            _decode_byte_level_tokens(id_to_token)
            if self._is_byte_level
            else id_to_token
        )
        strings |= {token_id: token for token, token_id in self._added.items()}
        self._strings = pa.array(map(strings.get, range(max(strings) + 2)), pa.binary())

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode non-null texts, yielding lists of token ids one chunk of rows at a time."""
        # Workers are reused, and Arrow's pool would retain memory freed by earlier batches and jobs.
        pa.default_memory_pool().release_unused()
        for row_slice in iter_chunk_slices(texts):
            yield to_list_array(*self._pieces(texts[row_slice]))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to text. Tokens are space-separated if no decoder is configured."""
        ids = id_lists.flatten()
        null_index = len(self._strings) - 1
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, null_index))
        strings = self._strings.take(pc.if_else(in_range, ids, null_index))
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if strings.null_count:
            offsets = lengths_to_offsets(
                strings.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            strings = strings.drop_null()
        if not self._is_byte_level:
            return pc.binary_join(to_list_array(strings, offsets), b" ").view(
                pa.string()
            )
        joined = pc.binary_join(to_list_array(strings, offsets), b"")
        return pa.array(
            (text.as_py().decode(errors="replace") for text in joined), pa.string()
        )

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for index, part in enumerate(self._added_pattern.split(text)):
            if index % 2:
                ids.append(self._added[part])
            else:
                for word, _ in self._split(self._normalize(part)):
                    ids += self._encode_word(word)
        return ids

    def _encode_word(self, word: str) -> list[int]:
        symbols = list(map(self._ids.get, [*word[:-1], word[-1] + self._word_end]))
        if None in symbols:
            symbols = [
                self._unknown if symbol is None else symbol for symbol in symbols
            ]
            symbols = [symbol for symbol in symbols if symbol is not None]
        return merge_symbols(symbols, self._merges)


def _decode_byte_level_tokens(id_to_token: dict[int, str]) -> dict[int, bytes]:
    """Convert tokens from the byte-level alphabet back to raw bytes."""
    char_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_LEVEL_ALPHABET)}
    return {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token_id, token in id_to_token.items()
    }


def _broadcast_tokenizer(path: str):
    definition = read_tokenizer_definition(path)
    config = json.loads(definition)
    model = config["model"]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
    unsupported += [
        name for name in token_options if any(t[name] for t in config["added_tokens"])
    ]
    if model["type"] != "BPE" or not config["pre_tokenizer"]:
        unsupported.append("a model that is not BPE over words")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {config['decoder']['type']}")
    if unsupported:
        raise ValueError(f"{path} uses what is not supported: {', '.join(unsupported)}")
    return SparkSession.active().sparkContext.broadcast(definition)
