"""Verify a candidate pair by aligning two shingle sequences and finding their similar passages."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from logmill.llm.batches import lengths_to_offsets, concat_ranges

# Maximum number of runs of shared shingles per match; longer passages yield several matches.
_LOOKAHEAD = 4_096
# Tolerance for floating-point sums, so that a range exactly at the threshold is not pruned.
ROUNDING_TOLERANCE = 1e-3


class Match(NamedTuple):
    """Two half-open shingle ranges and the Jaccard similarity of their shingle sets."""

    start: int
    end: int
    source_start: int
    source_end: int
    similarity: float


def similar_ranges(
    shingles: np.ndarray, source: np.ndarray, min_length: int, threshold: float
) -> Iterator[Match]:
    """Yield the longest ranges whose Jaccard similarity reaches ``threshold``, left to right.

    Each range starts and ends on a shared shingle, and both it and its source range have at least
    ``min_length`` shingles. A range never spans a gap of half that length, so a new paragraph
    inside a long copy is not matched. It may overlap the previous range if it ends later.
    """
    if min(len(shingles), len(source)) < min_length:
        return
    if np.array_equal(shingles, source):
        yield Match(0, len(shingles), 0, len(source), 1.0)
        return
    query_pos, source_pos = _find_shared_positions(shingles, source)
    if not len(query_pos) or len(query_pos) / min_length < threshold:
        return
    [breaks] = (
        (query_pos[1:] != query_pos[:-1] + 1) | (source_pos[1:] != source_pos[:-1] + 1)
    ).nonzero()
    if len(breaks):
        yield from _merge_matching_runs(
            shingles, source, (query_pos, source_pos, breaks), min_length, threshold
        )
    elif len(query_pos) >= min_length:
        yield Match(
            int(query_pos[0]),
            int(query_pos[-1]) + 1,
            int(source_pos[0]),
            int(source_pos[-1]) + 1,
            1.0,
        )


def find_candidate_ranges(
    shingles: np.ndarray,
    shared_positions: np.ndarray,
    min_length: int,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield ranges covering all ``similar_ranges`` for sources matching only ``shared_positions``.

    A range's similarity cannot exceed the fraction of its shingles that are shared. Unshared
    shingles count only at their first occurrence, so the bound also holds for repetitive text.
    """
    weights = -threshold * (_find_previous_occurrences(shingles) < 0).astype(float)
    weights[shared_positions] = 1 - threshold
    prefix_scores = np.concatenate([[0], weights.cumsum()])
    for positions in np.split(
        shared_positions,
        np.flatnonzero(np.diff(shared_positions) > max(min_length // 2, 1)) + 1,
    ):
        if positions[-1] + 1 - positions[0] < min_length:
            continue
        suffix_max = np.maximum.accumulate(prefix_scores[positions + 1][::-1])
        ends = (
            positions[::-1][
                suffix_max.searchsorted(prefix_scores[positions] - ROUNDING_TOLERANCE)
            ]
            + 1
        )
        long_enough = ends - positions >= min_length
        ends, first_indices = np.unique(
            np.maximum.accumulate(ends[long_enough]), return_index=True
        )
        yield from zip(positions[long_enough][first_indices].tolist(), ends.tolist())


def _merge_matching_runs(
    shingles: np.ndarray,
    source: np.ndarray,
    runs: tuple[np.ndarray, np.ndarray, np.ndarray],
    min_length: int,
    threshold: float,
) -> Iterator[Match]:
    """Merge runs of shared shingles across gaps into matches.

    ``runs`` holds the shared positions in each sequence and the indices after which a run breaks.
    """
    query_pos, source_pos, breaks = runs
    first_indices = np.concatenate([[0], breaks + 1])
    last_indices = np.concatenate([breaks, [len(query_pos) - 1]])
    segment_ids = np.concatenate(
        [[False], query_pos[breaks + 1] - query_pos[breaks] > min_length // 2]
    ).cumsum()
    max_source_starts = np.minimum(source_pos[first_indices], len(source) - min_length)
    prev_pos = _find_previous_occurrences(shingles)
    source_prev_pos = _find_previous_occurrences(source)
    unshared = prev_pos < 0
    unshared[query_pos] = False
    cum_unshared = lengths_to_offsets(unshared)
    cum_source_distinct = lengths_to_offsets(source_prev_pos < 0)
    run_ends = query_pos[last_indices] + 1
    source_run_ends = source_pos[last_indices] + 1
    shared_prev_pos = prev_pos[query_pos]

    # Shared shingles raise the score and the union lowers it. A similar range has no net decrease.
    def prefix_score(
        shared_count: np.ndarray, offset: np.ndarray, source_offset: np.ndarray
    ) -> np.ndarray:
        return shared_count - threshold * (
            cum_unshared[offset] + cum_source_distinct[source_offset]
        )

    end_scores = np.append(
        prefix_score(last_indices + 1, run_ends, source_run_ends), -np.inf
    )
    suffix_max = np.maximum.accumulate(end_scores[::-1])[::-1]
    min_end_runs = run_ends.searchsorted(query_pos[first_indices] + min_length)
    stops = np.minimum(
        np.arange(len(first_indices)) + _LOOKAHEAD,
        segment_ids.searchsorted(segment_ids, "right"),
    )
    start_scores = (
        prefix_score(first_indices, query_pos[first_indices], source_pos[first_indices])
        - ROUNDING_TOLERANCE
    )

    last_matched_run = -1
    for run in np.flatnonzero(
        (suffix_max[min_end_runs] >= start_scores) & (min_end_runs < stops)
    ).tolist():
        first_end_run = max(min_end_runs[run], last_matched_run + 1)
        stop = stops[run]
        if first_end_run >= stop or suffix_max[first_end_run] < start_scores[run]:
            continue
        first_index = first_indices[run]
        start = query_pos[first_indices[run]]
        ends = run_ends[first_end_run:stop]
        distinct_counts = _count_distinct_in_prefixes(prev_pos, start, ends)
        is_first = shared_prev_pos[first_index : last_indices[stop - 1] + 1] < start
        intersection = is_first.nonzero()[0].searchsorted(
            last_indices[first_end_run:stop] - first_index, "right"
        )
        source_starts = np.minimum.accumulate(max_source_starts[run:stop])[
            first_end_run - run :
        ]
        source_ends = np.maximum.accumulate(source_run_ends[run:stop])[
            first_end_run - run :
        ]
        source_ends = np.maximum(source_ends, source_starts + min_length)
        # Counting only first occurrences in the source gives an upper bound on the similarity.
        union = np.maximum(
            cum_source_distinct[source_ends]
            - cum_source_distinct[source_starts]
            - intersection,
            0,
        )
        union += distinct_counts
        [candidates] = (intersection / union >= threshold).nonzero()
        if len(candidates) and cum_source_distinct[-1] < len(source):
            source_bounds = source_starts[candidates], source_ends[candidates]
            union[candidates] = (distinct_counts - intersection)[candidates]
            union[candidates] += _count_distinct_in_source_ranges(
                source, source_prev_pos, *source_bounds
            )
            [candidates] = (intersection / union >= threshold).nonzero()
        if len(candidates):
            longest = candidates[-1]
            match_bounds = (
                start,
                ends[longest],
                source_starts[longest],
                source_ends[longest],
            )
            yield Match(
                *map(int, match_bounds), float(intersection[longest] / union[longest])
            )
            last_matched_run = first_end_run + longest


def _count_distinct_in_prefixes(
    prev_pos: np.ndarray, start: int, ends: np.ndarray
) -> np.ndarray:
    """Count distinct values from ``start`` to each end, given ``_find_previous_occurrences``."""
    return (prev_pos[start : ends[-1]] < start).nonzero()[0].searchsorted(ends - start)


def _count_distinct_in_source_ranges(
    source: np.ndarray, prev_pos: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count distinct values in each range of ``source``. ``starts`` must be non-increasing."""
    if starts[0] == starts[-1]:
        return _count_distinct_in_prefixes(prev_pos, starts[0], ends)
    # A source range padded to the minimum length can shift left instead of growing.
    split_points = [0, *(ends[1:] < ends[:-1]).nonzero()[0] + 1, len(ends)]
    nested_groups = (slice(*bounds) for bounds in pairwise(split_points))
    return np.concatenate(
        [
            _count_distinct_in_nested_ranges(source, starts[group], ends[group])
            for group in nested_groups
        ]
    )


def _count_distinct_in_nested_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count distinct values in expanding ranges by finding the first range that contains each."""
    positions = np.arange(starts[-1], ends[-1])
    first_ranges = np.maximum(
        (-starts).searchsorted(-positions), ends.searchsorted(positions, "right")
    )
    order = first_ranges.argsort(kind="stable")
    is_first = _find_previous_occurrences(values[positions[order]]) < 0
    return np.bincount(first_ranges[order][is_first], minlength=len(ends)).cumsum()


def _find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the position of each value's previous occurrence, or -1 if there is none."""
    prev_pos = np.full(len(values), -1)
    sorted_values = np.sort(values)
    [duplicate_indices] = (sorted_values[1:] == sorted_values[:-1]).nonzero()
    if len(duplicate_indices):
        order = values.argsort(kind="stable")
        prev_pos[order[duplicate_indices + 1]] = order[duplicate_indices]
    return prev_pos


def _find_shared_positions(
    shingles: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the shared shingles in ``shingles`` and in ``source``.

    If a shingle repeats in the source, use the occurrence closest to the most common shift.
    """
    source_order = source.argsort()
    query_order = shingles.argsort()
    sorted_source = source[source_order]
    low = np.empty_like(query_order)
    # Binary search is much faster with the lookups in sorted order than in text order.
    low[query_order] = sorted_source.searchsorted(shingles[query_order])
    [query_pos] = (sorted_source.take(low, mode="clip") == shingles).nonzero()
    low = low[query_pos]
    if not np.append(sorted_source[1:] == sorted_source[:-1], False)[low].any():
        return query_pos, source_order[low]

    source_order = source.argsort(kind="stable")
    high = sorted_source.searchsorted(sorted_source, "right")[low]
    counts = high - low
    is_first = _find_previous_occurrences(low) < 0
    all_shifts = source_order[
        concat_ranges(low[is_first], counts[is_first])
    ] - query_pos[is_first].repeat(counts[is_first])
    shifts, shift_counts = np.unique(all_shifts, return_counts=True)
    shift = min(shifts[shift_counts == shift_counts.max()].tolist(), key=abs)
    expected_pos = np.clip(query_pos + shift, 0, len(source) - 1)
    shingle_position_keys = (
        np.searchsorted(sorted_source, sorted_source) * len(source) + source_order
    )
    insertion_points = np.searchsorted(
        shingle_position_keys, low * len(source) + expected_pos
    )
    left_pos = source_order[np.maximum(insertion_points - 1, low)]
    right_pos = source_order[np.minimum(insertion_points, high - 1)]
    return query_pos, np.where(
        expected_pos - left_pos < right_pos - expected_pos, left_pos, right_pos
    )
