"""Process one tile (see ``tiles``): count votes and align candidates that could add a passage.

Most candidates would only rediscover a known passage. A vectorized upper bound on the similarity
prunes those without introducing false negatives.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logmill.llm.alignment import ROUNDING_TOLERANCE, similar_ranges
from logmill.llm.batches import lengths_to_offsets, concat_ranges, hash_word_ngrams
from logmill.llm.documents import DOC_KEY
from logmill.llm.hash_buckets import find_group_boundaries
from logmill.llm.passage_search import MARGIN, PassageSearchConfig

# Approximate number of window collisions, or candidate shingles, held in memory at a time.
STEP_SIZE = 1 << 16


class _SpanShingles:
    """Flattened shingles of a set of spans. ``base`` is each row's index of document position 0."""

    def __init__(self, rows: pa.Table, shingle_words: int):
        self.rows = pa.concat_batches(rows.sort_by("rank").to_batches())
        self.shingles, self.offsets = hash_word_ngrams(
            self.rows["words"], shingle_words
        )
        self.base = self.offsets[:-1] - self.rows["start"].to_numpy()
        encoded = pa.array(self.shingles).dictionary_encode()
        self.values = encoded.dictionary
        self.ids = encoded.indices.to_numpy()

        # Find each shingle's first and last occurrence in its span. For duplicate ids, the last
        # write wins.
        indices = np.arange(len(self.shingles), dtype=np.int32)
        self.first, self.last, index_by_id = np.empty((3, len(indices)), np.int32)
        for start, end in pairwise(self.offsets.tolist()):
            ids = self.ids[start:end].astype(np.intp)
            span_indices = indices[start:end]
            index_by_id[ids] = span_indices
            self.last[start:end] = index_by_id[ids]
            index_by_id[ids[::-1]] = span_indices[::-1]
            self.first[start:end] = index_by_id[ids]
        self.is_first = self.first == indices
        self.distinct_before = lengths_to_offsets(self.is_first)

    def numbers(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert document positions to flat shingle indices, clipped to each row's span."""
        return np.clip(
            self.base[rows] + positions, self.offsets[rows], self.offsets[rows + 1]
        )

    def items(self, column: str, *fields: str) -> list[np.ndarray]:
        """Flatten a list column, returning each item's row index and the requested fields."""
        items = self.rows[column].flatten()
        return [
            _list_parent_indices(self.rows[column]),
            *(items.field(name).to_numpy() for name in fields),
        ]


def find_tile_matches(tile: pa.Table, config: PassageSearchConfig) -> pa.Table:
    """Return a tile's matches, omitting some that a known passage or an earlier source covers."""
    targets, sources = (
        tile.filter(tile[name].is_valid()) for name in ("windows", "holdings")
    )
    if not len(targets) or not len(sources):
        return pa.table({})
    targets = _SpanShingles(targets, config.shingle_words)
    sources = _SpanShingles(sources, config.shingle_words)
    matches = (
        np.array(list(_align_candidates(targets, sources, config))).reshape(-1, 7).T
    )
    target_rows, source_rows, *positions = matches[:-1].astype(np.int32)
    keys = targets.rows[DOC_KEY].take(target_rows), sources.rows[DOC_KEY].take(
        source_rows
    )
    names = [
        DOC_KEY,
        "source_key",
        "start",
        "end",
        "source_start",
        "source_end",
        "similarity",
    ]
    return pa.table([*keys, *positions, np.ascontiguousarray(matches[-1])], names)


def _align_candidates(
    targets: _SpanShingles, sources: _SpanShingles, config: PassageSearchConfig
) -> Iterator[tuple]:
    """Align the candidates, earliest source first, skipping those that cannot extend coverage."""
    shingle_overlap = config.shingle_words - 1
    rows, starts, ends = targets.items("known", "start", "end")
    covered_ends = np.zeros(len(targets.shingles) + 1, np.int64)
    np.maximum.at(
        covered_ends,
        targets.numbers(rows, starts),
        targets.numbers(rows, ends - shingle_overlap),
    )
    covered_ends = np.maximum.accumulate(covered_ends)

    for candidate, starts, ends in _iter_viable_candidates(
        targets, sources, config, covered_ends
    ):
        if (ends <= covered_ends[starts]).all():
            continue
        target_row, source_row, start, end, source_start, source_end = candidate
        pair = targets.shingles[start:end], sources.shingles[source_start:source_end]
        target_offset = start - targets.base[target_row]
        source_offset = source_start - sources.base[source_row]
        for match in similar_ranges(*pair, config.min_shingles, config.similarity):
            covered_view = covered_ends[start + match.start : start + match.end]
            np.maximum(covered_view, start + match.end, out=covered_view)
            target_range = (
                target_offset + match.start,
                target_offset + match.end + shingle_overlap,
            )
            source_range = (
                source_offset + match.source_start,
                source_offset + match.source_end + shingle_overlap,
            )
            yield target_row, source_row, *target_range, *source_range, match.similarity


def _iter_viable_candidates(
    targets: _SpanShingles,
    sources: _SpanShingles,
    config: PassageSearchConfig,
    covered_ends: np.ndarray,
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield each candidate that may extend past ``covered_ends``, along with its match bounds."""
    shingle_ids = (
        pc.index_in(sources.values, targets.values)
        .fill_null(-1)
        .take(sources.ids)
        .to_numpy()
    )
    # Stale entries from one source fall outside the next source's span, so they are harmless.
    index_by_id = np.full(len(targets.values) + 1, -1)
    for candidate_batch in _generate_candidates(targets, sources, config):
        for batch_slice in _iter_batch_slices(candidate_batch[3] - candidate_batch[2]):
            candidates = candidate_batch[:, batch_slice]
            _, source_rows, starts, ends, *_ = candidates
            target_indices = concat_ranges(starts, ends - starts)
            offsets = lengths_to_offsets(ends - starts)
            source_indices = targets.ids[target_indices].astype(np.intp)
            for first, last in zip(*find_group_boundaries(source_rows)):
                source_slice = slice(
                    *sources.offsets[source_rows[first] : source_rows[first] + 2]
                )
                lookup_slice = slice(offsets[first], offsets[last + 1])
                index_by_id[shingle_ids[source_slice]] = sources.first[source_slice]
                source_indices[lookup_slice] = index_by_id[source_indices[lookup_slice]]
            bounds = _compute_match_bounds(
                targets, sources, candidates, target_indices, source_indices, config
            )
            candidate_indices, starts, ends = bounds[
                :, bounds[2] > covered_ends[bounds[1]]
            ]
            for first, last in zip(*find_group_boundaries(candidate_indices)):
                group_slice = slice(first, last + 1)
                yield candidates[:, candidate_indices[first]].tolist(), starts[
                    group_slice
                ], ends[group_slice]


def _generate_candidates(
    targets: _SpanShingles, sources: _SpanShingles, config: PassageSearchConfig
) -> Iterator[np.ndarray]:
    """Yield the row pairs and shingle ranges that have enough votes, in source order."""
    target_rows, firsts, centres, lasts = targets.items(
        "windows", "first", "centre", "last"
    )
    key_lists = targets.rows["windows"].flatten().field("links")
    join_keys = key_lists.flatten().to_numpy()
    order = join_keys.argsort(kind="stable")
    join_keys = join_keys[order]
    key_windows = _list_parent_indices(key_lists)[order]
    source_rows, source_join_keys, lows, highs = sources.items(
        "holdings", "link", "low", "high"
    )
    key_starts = join_keys.searchsorted(source_join_keys)
    counts = join_keys.searchsorted(source_join_keys, "right") - key_starts
    row_offsets = source_rows.searchsorted(np.arange(len(sources.rows) + 1))
    target_ranks = targets.rows["rank"].to_numpy()
    source_ranks = sources.rows["rank"].to_numpy()
    target_ranks = target_ranks[target_rows]
    source_ranks = source_ranks[source_rows]
    shingle_overlap = config.shingle_words - 1

    for batch_slice in _iter_batch_slices(
        np.diff(lengths_to_offsets(counts)[row_offsets])
    ):
        entries = np.arange(
            row_offsets[batch_slice.start], row_offsets[batch_slice.stop]
        )
        windows = key_windows[concat_ranges(key_starts[entries], counts[entries])]
        entries = entries.repeat(counts[entries])
        [valid_indices] = (source_ranks[entries] < target_ranks[windows]).nonzero()
        unique_indices = valid_indices[
            np.unique(
                source_rows[entries[valid_indices]] << 32 | windows[valid_indices],
                return_index=True,
            )[1]
        ]
        windows = windows[unique_indices]
        entries = entries[unique_indices]
        group_firsts, group_lasts = find_group_boundaries(
            source_rows[entries], target_rows[windows]
        )
        pair_ids = group_firsts.repeat(group_lasts - group_firsts + 1)
        shifts = lows[entries] - centres[windows], highs[entries] - centres[windows]
        pair_id, start, end, low, high = _find_ranges_by_votes(
            pair_ids, firsts[windows], lasts[windows], shifts, config
        )
        target_row = target_rows[windows[pair_id]]
        source_row = source_rows[entries[pair_id]]
        target_range = targets.numbers(
            target_row, np.array([start, end - shingle_overlap])
        )
        source_range = sources.numbers(
            source_row, np.array([start + low, end + high - shingle_overlap])
        )
        yield np.array([target_row, source_row, *target_range, *source_range])


def _find_ranges_by_votes(
    pair_ids: np.ndarray,
    firsts: np.ndarray,
    lasts: np.ndarray,
    shifts: tuple[np.ndarray, np.ndarray],
    config: PassageSearchConfig,
) -> tuple[np.ndarray, ...]:
    """Return the pair id, word range, and min and max shift wherever enough windows overlap."""
    events = np.concatenate([pair_ids << 32 | firsts, pair_ids << 32 | lasts + 1])
    order = events.argsort()
    events = events[order]
    group_firsts, group_lasts = find_group_boundaries(events)
    group_lasts = group_lasts.repeat(group_lasts - group_firsts + 1)
    [valid_indices] = (
        np.where(order < len(pair_ids), 1, -1).cumsum()[group_lasts] >= config.votes
    ).nonzero()
    pair_offsets = events[valid_indices] >> 32 << 32
    starts = np.maximum(events[valid_indices] - MARGIN, pair_offsets)
    ends = events[group_lasts[valid_indices] + 1] + config.reach - 1
    first, last = find_group_boundaries((starts > np.roll(ends, 1)).cumsum())
    lows, highs = (shift.take(order[valid_indices], mode="wrap") for shift in shifts)
    shift_bounds = np.minimum.reduceat(lows, first), np.maximum.reduceat(highs, first)
    return (
        pair_offsets[first] >> 32,
        starts[first] - pair_offsets[first],
        ends[last] - pair_offsets[first],
        *shift_bounds,
    )


def _compute_match_bounds(
    targets: _SpanShingles,
    sources: _SpanShingles,
    candidates: np.ndarray,
    target_indices: np.ndarray,
    source_indices: np.ndarray,
    config: PassageSearchConfig,
) -> np.ndarray:
    """Return the candidate index, start and maximum end of any match ``similar_ranges`` could find.

    ``target_indices`` holds the flat indices of the candidates' shingles, and ``source_indices``
    the first occurrence of each in the source. A shingle that occurs several times in the source
    forms its own run and is assumed to be at the position most favourable to the match.
    """
    _, _, starts, ends, source_starts, source_ends = candidates
    sizes = ends - starts
    last_source_indices = sources.last[source_indices]
    is_shared = (source_indices < source_ends.repeat(sizes)) & (
        last_source_indices >= source_starts.repeat(sizes)
    )
    is_shared &= source_indices >= 0
    is_unique = is_shared & (source_indices == last_source_indices)
    offsets = lengths_to_offsets(sizes)
    continues_run = np.zeros(len(target_indices) + 1, bool)
    continues_run[1:-1] = (
        is_unique[1:] & is_unique[:-1] & (np.diff(source_indices) == 1)
    )
    continues_run[offsets] = False
    firsts = np.flatnonzero(is_shared & ~continues_run[:-1])
    lasts = np.flatnonzero(is_shared & ~continues_run[1:])
    if not len(firsts):
        return np.empty((3, 0), np.int64)

    # The running score is shared - similarity * union, so it has no net drop over a similar range.
    shared_counts = lengths_to_offsets(lasts - firsts + 1)
    target_only_counts = np.flatnonzero(
        targets.is_first[target_indices] & ~is_shared
    ).searchsorted(firsts)
    start_scores = shared_counts[:-1] - config.similarity * (
        target_only_counts + sources.distinct_before[last_source_indices[firsts]]
    )
    end_scores = shared_counts[1:] - config.similarity * (
        target_only_counts + sources.distinct_before[source_indices[lasts] + 1]
    )
    scores = (
        (np.array([start_scores, end_scores]) / ROUNDING_TOLERANCE)
        .round()
        .astype(np.int64)
    )
    # Offset each section's scores below all earlier ones so that no range crosses sections.
    candidate_indices = offsets.searchsorted(firsts, "right") - 1
    is_new_section = (np.diff(candidate_indices) > 0) | (
        firsts[1:] - lasts[:-1] > max(config.min_shingles // 2, 1)
    )
    start_scores, end_scores = scores - lengths_to_offsets(is_new_section) * (
        np.ptp(scores) + 2
    )
    end_runs = (
        len(lasts)
        - 1
        - np.maximum.accumulate(end_scores[::-1]).searchsorted(start_scores - 1)
    )
    is_long_enough = (end_runs >= 0) & (
        lasts[end_runs] + 1 - firsts >= config.min_shingles
    )
    return np.array(
        [
            candidate_indices[is_long_enough],
            target_indices[firsts[is_long_enough]],
            target_indices[lasts[end_runs[is_long_enough]]] + 1,
        ]
    )


def _iter_batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Split the items into consecutive slices whose sizes sum to about ``STEP_SIZE``."""
    batch_starts, _ = find_group_boundaries(lengths_to_offsets(sizes)[:-1] // STEP_SIZE)
    return (slice(*bounds) for bounds in pairwise([*batch_starts.tolist(), len(sizes)]))


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    return np.arange(len(lists)).repeat(lists.value_lengths().to_numpy())
