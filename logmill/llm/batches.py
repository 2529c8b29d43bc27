"""Process Arrow text batches as flat NumPy arrays, avoiding Python loops over words."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of about this size to bound memory use and fit CPU caches.
CHUNK_BYTES = 1 << 20

ASCII_WHITE_SPACE = b" \t\n\x0b\x0c\r"

# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def build_byte_lookup(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


NOT_WHITE_SPACE = ~build_byte_lookup(ASCII_WHITE_SPACE)


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of up to ``max_bytes``; an oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of the text column."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch[column]):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. The inverse of ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each bit depends on all others."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` consecutive values, indexed by start position."""
    count = max(0, len(hashes) - ngram_size + 1)
    ngram_hashes = hashes[:count].astype(np.uint64)
    for offset in range(1, ngram_size):
        ngram_hashes *= _GOLDEN
        ngram_hashes += hashes[offset : offset + count]
    return mix64(ngram_hashes)


def hash_word_ngrams(
    slices: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the word n-grams within each slice and return the hashes with per-slice offsets."""
    data, offsets = flatten_binary_array(slices)
    counts = np.maximum(np.diff(offsets) // 4 - ngram_size + 1, 0)
    hashes = hash_ngrams(data.view(np.uint32), ngram_size)
    return hashes[concat_ranges(offsets[:-1] // 4, counts)], lengths_to_offsets(counts)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``first[t]`` up to
    ``first[t + 1]``. The text itself is ``data[offsets[t]:offsets[t + 1] - 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_WHITE_SPACE) -> "Words":
        """Split non-null texts into words, defined as maximal runs of ``word_bytes``."""
        texts = texts.cast(pa.binary())
        data, offsets = flatten_binary_array(
            pc.binary_join_element_wise(texts, b"", b" ")
        )
        boundaries = np.flatnonzero(np.diff(word_bytes.take(data), prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes += sizes.astype(np.uint64) * _GOLDEN

        long_words = np.flatnonzero(sizes > 8)
        block_counts = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, block_counts)
        block_offsets = 8 * concat_ranges(np.ones_like(long_words), block_counts)
        tail_blocks = uint64_view[self.starts[word_indices] + block_offsets]
        tail_blocks &= _LOW_BYTE_MASKS[
            np.minimum(sizes[word_indices] - block_offsets, 8)
        ]
        np.add.at(
            hashes,
            word_indices,
            mix64(tail_blocks + block_offsets.astype(np.uint64) * _GOLDEN),
        )
        return mix64(hashes)

    def runs(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the words in each range ``[start, start + length)`` as a list of strings."""
        word_indices = concat_ranges(start_indices, lengths)
        sizes = self.ends[word_indices] - self.starts[word_indices]
        words = to_binary_array(
            self.data[concat_ranges(self.starts[word_indices], sizes)],
            lengths_to_offsets(sizes),
        )
        return to_list_array(words.view(pa.string()), lengths_to_offsets(lengths))
