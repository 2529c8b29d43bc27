"""Compute the min-hashes of all passages of a text in linear space.

In the Cartesian tree of a text's shingle hashes, each node is the minimum of its subtree. All
passages within that subtree that contain the node share its min-hash and form one *compact
window*. Subtrees shorter than a passage are pruned, leaving about ``2n / t`` windows for ``n``
shingles and passage length ``t``. See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale
for Large Language Model Memorization Evaluation" (2023).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from logmill.llm.batches import Words, hash_ngrams, mix64

# Break ties between equal hashes by position times this odd constant. Using the raw position
# would make the tree depth linear in the text length for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_LOW_32_MASK = (1 << 32) - 1


class CompactWindows(NamedTuple):
    """The row index, min-hash and positions of each window, relative to the start of its text.

    Minimum-length passages with this min-hash start between ``first`` and ``last``, inclusive.
    ``centre`` is the position of the shingle that produces the min-hash.
    """

    row: np.ndarray
    min_hash: np.ndarray
    first: np.ndarray
    centre: np.ndarray
    last: np.ndarray


def generate_compact_windows(
    words: Words, shingle_size: int, shingles_per_passage: int, num_hashes: int
) -> Iterator[CompactWindows]:
    """Yield the compact windows of all texts, once per hash function."""
    shingles = hash_ngrams(words.hashes, shingle_size)
    positions = (np.arange(len(words.rows)) - words.first[words.rows])[: len(shingles)]
    tie_breakers = (
        positions.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER) & _LOW_32_MASK
    )
    for multiplier in mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) | 1:
        keys = np.append(shingles * multiplier >> 32 << 32 | tie_breakers, np.uint64(0))
        starts, centres, ends = _build_cartesian_trees(
            keys,
            positions,
            words.first[:-1],
            words.first[1:] - shingle_size + 1,
            shingles_per_passage,
        )
        text_starts = centres - positions[centres]
        yield CompactWindows(
            row=words.rows[centres],
            min_hash=mix64(shingles[centres] * multiplier),
            first=np.maximum(starts, centres - shingles_per_passage + 1) - text_starts,
            centre=positions[centres],
            last=np.minimum(centres, ends - shingles_per_passage) - text_starts,
        )


def _build_cartesian_trees(
    keys: np.ndarray,
    positions: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    min_size: int,
) -> np.ndarray:
    """Build the Cartesian trees of all ranges top-down, one level per iteration.

    Returns the start, root and end of every subtree with at least ``min_size`` nodes.
    """
    nodes = [np.empty((3, 0), np.int64)]
    while (large_enough := ends - starts >= min_size).any():
        starts = starts[large_enough]
        ends = ends[large_enough]
        min_keys = np.minimum.reduceat(keys[: ends[-1] + 1], _interleave(starts, ends))[
            0::2
        ]
        min_positions = (
            min_keys * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_MASK
        ).astype(np.int64)
        roots = starts - positions[starts] + min_positions
        nodes.append(np.stack([starts, roots, ends]))
        starts = _interleave(starts, roots + 1)
        ends = _interleave(roots, ends)
    return np.concatenate(nodes, axis=1)


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
