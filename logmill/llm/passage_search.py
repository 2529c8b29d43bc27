"""Configuration for near-duplicate passage search."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc

from logmill.llm.batches import Words
from logmill.llm.compact_windows import CompactWindows, generate_compact_windows

# Pad candidates by this many words, since hash matches are sparser at the ends of a near-duplicate.
MARGIN = 12


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and recall settings for near-duplicate passage search.

    A passage has at least ``min_words`` words, split on ASCII whitespace and with A-Z lowercased.
    Two passages match if the Jaccard similarity of their shingle sets is at least ``similarity``.
    With the defaults, a minimum-length passage exactly at that threshold gets the required number
    of hash matches (``votes``) in 99.8% of cases, and an exact duplicate always does.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hash_functions: int = 6
    votes: int = 2

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.votes <= self.hash_functions
        ):
            raise ValueError(
                "A passage must hold a shingle, and the votes must be attainable"
            )

    @property
    def min_shingles(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def reach(self) -> int:
        """The number of words a candidate extends from the centre of a window."""
        return self.min_words + MARGIN

    def windows(self, texts: pa.Array) -> Iterator[CompactWindows]:
        """Generate the compact windows of ``texts`` for each hash function."""
        words = Words.of(pc.ascii_lower(texts))
        return generate_compact_windows(
            words, self.shingle_words, self.min_shingles, self.hash_functions
        )
