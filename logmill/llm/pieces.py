"""Tokenize texts with a per-task cache, so that each distinct word is encoded only once."""

import codecs
import json
import os
import re
from array import array
from collections.abc import Callable
from functools import cache
from itertools import islice
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from logmill.llm.batches import (
    ASCII_WHITE_SPACE,
    to_binary_array,
    build_byte_lookup,
    flatten_binary_array,
)

_MAX_CACHED_PIECE_LENGTH = 48

_LETTER = build_byte_lookup(ascii_letters.encode())
_SPACE = build_byte_lookup(ASCII_WHITE_SPACE)
_OTHER_ASCII = build_byte_lookup(range(128)) & ~_LETTER
# Match only Latin-1 letters, which are classified the same way in every Unicode version.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Byte-level alphabet: printable bytes map to themselves, the rest to code points from U+0100 up.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# GPT-2 and CLIP normalizer and pre-tokenizer configs. Their tokens never span a piece boundary.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_BYTE_LEVEL_PIPELINE = None, {**_BYTE_LEVEL, "use_regex": True}
_LOWER_CASE_PIPELINE = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file and return its JSON with truncation and padding disabled."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    return json.dumps(config | {"truncation": None, "padding": None})


class PieceEncoder:
    """Caching encoder that returns the same token ids as calling ``encode_text`` on whole texts.

    Texts are split into pieces between an ASCII letter and a following ASCII non-letter, and
    before each run of whitespace. Only uncached pieces are encoded. Plain words skip
    pre-tokenization and are passed to ``encode_word`` in the byte-level alphabet. A text is not
    split if it contains an added token, or if the tokenizer's tokens might span piece boundaries.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        encode_text: Callable[[str], list[int]],
        encode_word: Callable[[str], list[int]],
        remembered: int,
    ):
        """Cache the token ids of up to ``remembered`` pieces, at about 150 bytes per entry."""
        components = tokenizer.normalizer, tokenizer.pre_tokenizer
        pipeline = tuple(
            None if c is None else json.loads(c.__getstate__()) for c in components
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._may_cut = pipeline in (
            _BYTE_LEVEL_PIPELINE,
            _LOWER_CASE_PIPELINE,
        ) and not any(
            token.normalized or _PLAIN_WORD.fullmatch(token.content)
            for token in added_tokens
        )
        self._lowers = pipeline == _LOWER_CASE_PIPELINE
        self._added_tokens = [token.content for token in added_tokens]
        self._encode_text = encode_text
        self._encode_word = encode_word
        self._known: dict[str, bytes] = {}
        self._remembered = remembered

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. ``texts`` must not contain nulls."""
        data, offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_boundary[1:-1] = _LETTER.take(data[:-1]) & _OTHER_ASCII.take(data[1:])
            spaces = np.flatnonzero(_SPACE.take(data[2:]) & ~is_boundary[2:-1]) + 2
            is_boundary[spaces] = ~_build_space_suffix_table()[
                data[spaces - 2], data[spaces - 1]
            ]
            for row in self._rows_with_added_tokens(texts, data):
                is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)

        pieces = (
            to_binary_array(data, piece_offsets).view(pa.string()).dictionary_encode()
        )
        if len(self._known) > self._remembered:
            # Evict the newest entries, since the earliest pieces tend to be the most frequent.
            self._known = dict(islice(self._known.items(), self._remembered // 2))
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [self._known.get(p) or self._encode(p) for p in distinct], pa.binary()
        )
        id_bytes, byte_offsets = flatten_binary_array(encoded.take(pieces.indices))
        return (
            id_bytes.view(np.int32),
            byte_offsets[np.searchsorted(piece_offsets, offsets)] // 4,
        )

    def _rows_with_added_tokens(self, texts: pa.Array, data: np.ndarray) -> list[int]:
        batch_bytes = data.tobytes()
        present_tokens = [
            token for token in self._added_tokens if token.encode() in batch_bytes
        ]
        match_masks = [pc.match_substring(texts, token) for token in present_tokens]
        return [row for mask in match_masks for row in np.flatnonzero(mask)]

    def _encode(self, piece: str) -> bytes:
        if self._may_cut and _PLAIN_WORD.fullmatch(piece):
            word = piece.lstrip().lower() if self._lowers else piece
            ids = self._encode_word(
                codecs.charmap_decode(word.encode(), None, BYTE_LEVEL_ALPHABET)[0]
            )
        else:
            ids = self._encode_text(piece)
        packed = array("i", ids).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self._known[piece] = packed
        return packed


@cache
def _build_space_suffix_table() -> np.ndarray:
    """Build a lookup of possible whitespace characters, indexed by their last two bytes.

    Includes U+180E, which older Unicode versions classify as whitespace.
    """
    table = np.zeros((256, 256), bool)
    for space in [*filter(str.isspace, map(chr, range(0x3001))), "\u180e"]:
        *leading, last = space.encode()
        table[leading[-1] if leading else slice(None), last] = True
    return table
