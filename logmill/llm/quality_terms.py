"""Extract fixed-width term count vectors for text quality scoring.

Low-quality text differs from prose more in word shape and order than in vocabulary, so there are
four feature groups: hashed words, word shapes, repeat distances and line lengths.
"""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from logmill.llm.batches import Words, hash_ngrams, mix64, lengths_to_offsets

_WORD_BITS, _SHAPE_BITS = 9, 9
_NUM_LOG_BUCKETS = 16
_FEATURE_GROUP_WIDTHS = np.array(
    [1 << _WORD_BITS, 1 << _SHAPE_BITS, 2 * _NUM_LOG_BUCKETS, _NUM_LOG_BUCKETS]
)
# The column slice of each feature group, and its weight in the similarity computation.
FEATURE_GROUPS = [
    slice(start, start + width)
    for start, width in zip(
        lengths_to_offsets(_FEATURE_GROUP_WIDTHS), _FEATURE_GROUP_WIDTHS
    )
]
FEATURE_GROUP_WEIGHTS = (0.7, 1.0, 1.0, 0.3)
NUM_TERMS = int(_FEATURE_GROUP_WIDTHS.sum())

# Word shapes map letters and digits to their character class and leave punctuation unchanged.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[list(ascii_lowercase.encode())] = _BYTE_CLASSES[128:] = ord("a")
_BYTE_CLASSES[list(ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[list(digits.encode())] = ord("0")


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return one row of ``NUM_TERMS`` counts per text, all zero if the text has no words."""
    words = Words.of(texts)

    def count_per_row(rows: np.ndarray, terms: np.ndarray, width: int) -> np.ndarray:
        counts = np.bincount(
            rows * width + terms.astype(np.int64), minlength=len(texts) * width
        )
        return counts.reshape(len(texts), width)

    trigrams = hash_ngrams(words.hashes, 3)
    valid_indices = np.flatnonzero(words.rows[: len(trigrams)] == words.rows[2:])
    trigram_rows = words.rows[valid_indices]
    line_rows, words_per_line = _count_words_per_line(words)
    return np.hstack(
        [
            count_per_row(
                words.rows, words.hashes >> (64 - _WORD_BITS), 1 << _WORD_BITS
            ),
            count_per_row(
                words.rows,
                _hash_word_shapes(words) >> (64 - _SHAPE_BITS),
                1 << _SHAPE_BITS,
            ),
            count_per_row(
                words.rows,
                _log2_bucket(_repeat_distances(words.hashes, words.rows)),
                _NUM_LOG_BUCKETS,
            ),
            count_per_row(
                trigram_rows,
                _log2_bucket(_repeat_distances(trigrams[valid_indices], trigram_rows)),
                _NUM_LOG_BUCKETS,
            ),
            count_per_row(line_rows, _log2_bucket(words_per_line), _NUM_LOG_BUCKETS),
        ],
        dtype=np.float32,
        casting="unsafe",
    )


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's length bucket and the classes of its first byte and last two bytes."""
    byte_positions = (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    )
    shapes = _log2_bucket(words.ends - words.starts).astype(np.uint64)
    for positions in byte_positions:
        shapes = shapes << 8 | _BYTE_CLASSES.take(words.data.take(positions))
    return mix64(shapes)


def _repeat_distances(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the distance to each value's previous occurrence in the same text, or 0 if none."""
    sorted_keys = np.sort(hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64))
    positions = (sorted_keys & 0xFFFFFFFF).astype(np.int64)
    repeats = np.flatnonzero(
        (np.diff(sorted_keys >> 32) == 0) & (np.diff(rows.take(positions)) == 0)
    )
    distances = np.zeros(len(hashes), np.int64)
    distances[positions[repeats + 1]] = positions[repeats + 1] - positions[repeats]
    return distances


def _count_words_per_line(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and word count of each line that contains at least one word."""
    after_newline = np.searchsorted(
        words.starts, np.flatnonzero(words.data == ord("\n"))
    )
    line_offsets = np.union1d(after_newline, words.first)
    return words.rows[line_offsets[:-1]], np.diff(line_offsets)


def _log2_bucket(values: np.ndarray) -> np.ndarray:
    """Bucket values by bit length, clamping large values to the last bucket."""
    return np.minimum(np.frexp(values.astype(np.float32))[1], _NUM_LOG_BUCKETS - 1)
