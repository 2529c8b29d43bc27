"""Find and remove passages that are exact or near duplicates of a passage in an earlier document.

1. For each hash function, ``generate_compact_windows`` groups a text's passages into windows.
2. Each window is joined to the first window in the corpus with the same min-hash. A passage shared
   by a third of all documents therefore costs one row per document rather than one per pair.
3. A sweep line merges the intervals of the windows that two documents share. A passage becomes a
   candidate where enough hash functions agree.
4. Words are fetched for the candidates only, and their exact similarity is computed.

The first document with a min-hash may share only a phrase with the others, masking the matches
between them. A window therefore stays unresolved while it contains a word that has not been
removed but still could be, based on the shingles seen in earlier documents.

5. Unresolved windows and their sources are grouped by the exact content of their passages, which
   finds all remaining exact duplicates.
6. Windows that are still unresolved are compared with all earlier documents that have their
   min-hash, repeating steps 3 and 4. The comparison runs in ``tiles``, so no row is shuffled or
   materialized per document pair.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.alignment import Match, find_candidate_ranges, similar_ranges
from logmill.llm.batches import (
    Words,
    to_binary_array,
    split_batches,
    iter_chunk_slices,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    hash_word_ngrams,
)
from logmill.llm.bloom import BloomFilter
from logmill.llm.documents import (
    DOC_KEY,
    DOC_KEY_TYPE,
    DocumentSet,
    doc_id_from_key,
    select_keyed_texts,
)
from logmill.llm.hash_buckets import (
    RepeatedNgrams,
    find_group_boundaries,
    find_duplicate_hashes,
    find_repeated_ngrams,
)
from logmill.llm.intervals import merge_intervals
from logmill.llm.passage_search import MARGIN, PassageSearchConfig
from logmill.llm.tile_matches import find_tile_matches
from logmill.llm.tiles import open_stretches, assign_spans_to_tiles
from logmill.operators.skew import (
    KEY_ROW_COUNT,
    find_hot_keys,
    count_rows_by_key,
    salted_join,
)
from logmill.session import session_settings
from logmill.sources.scratch import materialize

_SPAN_SCHEMA = f"{DOC_KEY} {DOC_KEY_TYPE}, start int, end int"
_MATCH_SCHEMA = (
    "start int, end int, source_start int, source_end int, similarity double"
)
_MATCH_TYPE = pa.struct(
    dict.fromkeys(Match._fields, pa.int32()) | {"similarity": pa.float64()}
)
# Range joins within a document are binned into cells of this many words.
_CELL_SIZE = 256
# Unresolved windows are compared with their sources in batches that grow by this factor.
_BATCH_GROWTH = 32
# Low estimate of the bytes per word, including its space, used to size the workload.
_WORD_BYTES = 4
_SEARCH_SETTINGS = {
    # Every step is materialized, so shuffle file cleanup need not wait for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # If all partitions on one side of a join are this small, a shuffled hash join avoids sorting.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}


def find_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return the passages that duplicate one in a document with a smaller id (nulls sort last).

    The columns are ``doc_key``, the word offsets ``start`` and ``end`` (exclusive), their three
    ``source_`` counterparts, and ``similarity``. Outside these passages, no run of ``min_words``
    words occurs in two documents. Repeats within a document and duplicate rows are ignored. Null,
    empty and short texts produce no passages.
    """
    with session_settings(docs.sparkSession, _SEARCH_SETTINGS):
        return _search_passages(docs, config)


def remove_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, removing what ``find_repeated_passages`` finds.

    ``removed`` lists the removed word ranges, ``n_removed_words`` counts their words, and
    ``source_ids`` lists the documents they duplicate. ``has_repeat`` is also true for a source,
    whose own text is kept. Null text becomes an empty string. Empty input returns no rows.
    """
    passages = find_repeated_passages(docs, config)
    spans = merge_intervals(
        passages, [DOC_KEY], F.collect_set("source_key.doc_id").alias("ids")
    )
    removals = spans.groupBy(DOC_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"),
        F.sum(F.col("end") - F.col("start")).alias("n_removed_words"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids")))).alias(
            "source_ids"
        ),
    )
    matched_keys = DocumentSet(
        passages.select(DOC_KEY).union(_select_source_keys(passages))
    )
    matched_docs = (
        select_keyed_texts(matched_keys.select_from(docs))
        .join(removals.hint("shuffle_hash"), DOC_KEY, "left")
        .withColumns(
            {
                "text": _remove_word_ranges(F.col("text"), F.col("removed")),
                "has_repeat": F.lit(True),
            }
        )
    )
    unmatched_docs = select_keyed_texts(matched_keys.remove_from(docs)).withColumn(
        "has_repeat", F.lit(False)
    )
    return matched_docs.unionByName(unmatched_docs, allowMissingColumns=True).select(
        doc_id_from_key(),
        "has_repeat",
        F.coalesce("n_removed_words", F.lit(0)).alias("n_removed_words"),
        F.coalesce("source_ids", F.array()).alias("source_ids"),
        F.coalesce("removed", F.array()).alias("removed"),
        "text",
    )


def _search_passages(docs: DataFrame, config: PassageSearchConfig) -> DataFrame:
    windows = materialize(_find_shared_windows(docs, config), "shared-windows")
    first_sources = _find_first_sources(windows)
    hot_hashes = materialize(find_hot_keys(first_sources, ["hash"]), "hot-hashes")
    later_windows = _join_first_sources(windows, first_sources, hot_hashes)
    collisions = later_windows.withColumns(
        {"low": F.col("shift"), "high": F.col("shift")}
    )
    passages = materialize(
        _find_near_duplicates(docs, collisions, config), "near-passages"
    )

    targets = materialize(
        _filter_uncovered_windows(
            later_windows.select(windows.columns), passages, config
        ),
        "open-windows",
    )
    windows = materialize(
        _filter_by_target_hashes(windows, targets, hot_hashes), "sharing-windows"
    )
    spans = _expand_windows_to_spans(windows, config)
    ranks = _rank_documents(spans)
    seen_cells, candidate_spans = _find_seen_cells_and_candidates(
        docs, spans, ranks, config
    )
    targets = _filter_unresolved_windows(targets, candidate_spans, passages, config)
    if targets.isEmpty():
        return passages
    # One hash function is enough here, since every passage lies in one of its windows.
    first_function_windows = (
        df.filter(F.col("function") == 0) for df in (windows, targets)
    )
    passages = _add_extending_passages(
        passages,
        _find_exact_duplicates(
            docs,
            _filter_by_target_hashes(*first_function_windows, hot_hashes),
            ranks,
            config,
        ),
    )

    targets = _filter_unresolved_windows(targets, candidate_spans, passages, config)
    targets = materialize(
        _with_origins(targets, seen_cells, config.min_shingles // 2, config), "targets"
    )
    sources = _with_origins(
        _filter_by_target_hashes(windows, targets, hot_hashes), seen_cells, 0, config
    )
    for batch_index, source_batch in enumerate(_iter_source_batches(sources)):
        if batch_index:
            targets = _filter_unresolved_windows(
                targets, candidate_spans, passages, config
            )
        if targets.isEmpty():
            break
        spans = assign_spans_to_tiles(
            open_stretches(targets, passages, config), source_batch, hot_hashes
        )
        passages = _add_extending_passages(
            passages, _compare_in_tiles(docs, spans, config)
        )
    return passages


def _find_shared_windows(docs: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return windows whose min-hash occurs in several documents, plus harmless false positives.

    Most min-hashes are unique, so the first pass shuffles only the hashes for counting. The second
    pass recomputes the windows, which is cheaper than materializing them.
    """

    def iter_min_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
        for windows in config.windows(texts):
            _, unique_indices = np.unique(
                windows.min_hash + windows.row.view(np.uint64), return_index=True
            )
            yield windows.min_hash[unique_indices]

    texts = select_keyed_texts(docs)
    hashes_per_byte = 2 * config.hash_functions / config.min_shingles / _WORD_BYTES
    shared_hashes = materialize(
        find_duplicate_hashes(texts, iter_min_hashes, hashes_per_byte), "shared-hashes"
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(shared_hashes, "hash")
    )

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for function_index, windows in enumerate(config.windows(batch["text"])):
                maybe_shared = bloom_filter.value.may_contain(windows.min_hash)
                rows, hashes, *positions = (column[maybe_shared] for column in windows)
                int_columns = np.array(
                    [np.full(len(rows), function_index), *positions], np.int32
                )
                yield pa.record_batch(
                    [batch[DOC_KEY].take(rows), hashes.view(np.int64), *int_columns],
                    [DOC_KEY, "hash", "function", "first", "centre", "last"],
                )

    schema = f"{DOC_KEY} {DOC_KEY_TYPE}, hash long, function int, first int, centre int, last int"
    return texts.mapInArrow(generate_windows, schema)


def _find_first_sources(windows: DataFrame) -> DataFrame:
    """Return each hash shared by several windows, with its count and first source (``holder``)."""
    sort_key = F.struct(F.isnull(doc_id_from_key()), DOC_KEY, "centre")
    first_sources = windows.groupBy("hash").agg(
        F.min(sort_key).alias("holder"), F.count("*").alias(KEY_ROW_COUNT)
    )
    return materialize(first_sources.filter(F.col(KEY_ROW_COUNT) > 1), "first-holders")


def _join_first_sources(
    windows: DataFrame, first_sources: DataFrame, hot_hashes: DataFrame
) -> DataFrame:
    """Add the ``source_key`` and ``shift`` of each hash's first source, dropping self-matches."""
    return (
        salted_join(
            windows,
            first_sources.drop(KEY_ROW_COUNT),
            ["hash"],
            "inner",
            counts=hot_hashes,
        )
        .withColumn("source_key", F.col(f"holder.{DOC_KEY}"))
        .withColumn("shift", F.col("holder.centre") - F.col("centre"))
        .filter(F.col(DOC_KEY) != F.col("source_key"))
        .select(*windows.columns, "source_key", "shift")
    )


def _iter_source_batches(windows: DataFrame) -> Iterator[DataFrame]:
    """Yield the sources of each hash, with their min and max positions, in growing batches.

    A few sources resolve most of a large near-duplicate cluster, which then skips the remaining
    sources. All hashes of a document go in the same batch so that its votes add up. Identical
    texts are deduplicated to the earliest document.
    """
    origins = F.array_union(F.flatten(F.collect_set("origins")), F.array(F.min("rank")))
    sources = windows.groupBy("hash", f"{DOC_KEY}.text_hash").agg(
        F.min(_document_sort_key(DOC_KEY))["key"].alias("source_key"),
        F.min("rank").alias("rank"),
        F.min("centre").alias("low"),
        F.max("centre").alias("high"),
        origins.alias("source_origins"),
    )
    sources = materialize(sources.drop("text_hash"), "holders")
    max_sources = (
        count_rows_by_key(sources, ["hash"]).agg(F.max(KEY_ROW_COUNT)).first()[0] or 0
    )
    bounds = [max_sources]
    while bounds[-1]:
        bounds.append(
            bounds[-1] // _BATCH_GROWTH if bounds[-1] > 4 * _BATCH_GROWTH else 0
        )
    for start, end in pairwise(reversed(bounds)):
        yield sources.filter(
            F.pmod(F.xxhash64("source_key"), F.lit(max_sources)).between(start, end - 1)
        )


def _compare_in_tiles(
    docs: DataFrame, spans: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Run ``find_tile_matches`` on the target and source spans from ``assign_spans_to_tiles``."""

    def match_tile(tile: pa.Table) -> pa.Table:
        return find_tile_matches(tile, config)

    with_words = _fetch_words(docs, spans, DocumentSet(spans))
    tiles = with_words.withColumn("shard", F.explode("shards")).drop("shards")
    schema = f"{DOC_KEY} {DOC_KEY_TYPE}, source_key {DOC_KEY_TYPE}, {_MATCH_SCHEMA}"
    return tiles.groupBy("block", "shard").applyInArrow(match_tile, schema)


def _document_sort_key(key_col: str) -> Column:
    return F.struct(
        F.isnull(doc_id_from_key(key_col)).alias("is_last"), F.col(key_col).alias("key")
    )


def _find_near_duplicates(
    docs: DataFrame, collisions: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    candidates = materialize(_sweep_candidate_ranges(collisions, config), "candidates")
    return _verify_candidates(docs, candidates, config).distinct()


def _sweep_candidate_ranges(
    collisions: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return the target and source word ranges of passages covered by enough shared windows."""
    # A leading numeric sort key avoids most comparisons of the struct keys.
    collisions = collisions.withColumn("pair_hash", F.xxhash64(DOC_KEY, "source_key"))
    pair_cols = ["pair_hash", DOC_KEY, "source_key"]
    events = F.stack(F.lit(2), "first", F.lit(1), F.col("last") + 1, F.lit(-1))
    # Starts and ends both increase with the edge, so vote counting and merging share one sort.
    window_spec = Window.partitionBy(*pair_cols).orderBy("edge")
    cumulative_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged = (
        collisions.repartition(*pair_cols)
        .select(*pair_cols, "low", "high", events.alias("edge", "step"))
        .withColumn("votes", F.sum("step").over(window_spec))
        .withColumn(
            "end", F.lead("edge").over(window_spec) + (config.min_words - 1 + MARGIN)
        )
        .filter(F.col("votes") >= config.votes)
        .withColumn("start", F.greatest(F.col("edge") - MARGIN, F.lit(0)))
        .withColumn("opens", F.col("start") > F.lag("end").over(window_spec))
        .withColumn("interval", F.count_if("opens").over(cumulative_spec))
        .groupBy(*pair_cols, "interval")
        .agg(
            *[F.min(name).alias(name) for name in ("start", "low")],
            *[F.max(name).alias(name) for name in ("end", "high")],
        )
    )
    return merged.select(
        DOC_KEY,
        "source_key",
        "start",
        "end",
        F.greatest(F.col("start") + F.col("low"), F.lit(0)).alias("source_start"),
        (F.col("end") + F.col("high")).alias("source_end"),
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    def iter_shingles(span_words: pa.Array) -> Iterator[np.ndarray]:
        hashes, offsets = hash_word_ngrams(span_words, config.shingle_words)
        return (hashes[start:end] for start, end in pairwise(offsets.tolist()))

    @F.arrow_udf(f"array<struct<{_MATCH_SCHEMA}>>")
    def find_matches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for words, source_words in batches:
            for rows in iter_chunk_slices(
                pc.binary_join_element_wise(words, source_words, b"")
            ):
                pairs = zip(
                    iter_shingles(words[rows]), iter_shingles(source_words[rows])
                )
                matches = (
                    similar_ranges(*pair, config.min_shingles, config.similarity)
                    for pair in pairs
                )
                yield pa.array(map(list, matches), pa.list_(_MATCH_TYPE))

    with_source_words = _fetch_words(
        docs, candidates, DocumentSet(_select_source_keys(candidates)), "source_"
    )
    with_words = _fetch_words(docs, with_source_words, DocumentSet(candidates))
    shingle_overlap = config.shingle_words - 1
    position_cols = [
        (F.col(f"{prefix}start") + F.col(f"match.{prefix}{bound}") + offset).alias(
            prefix + bound
        )
        for prefix in ("", "source_")
        for bound, offset in (("start", 0), ("end", shingle_overlap))
    ]
    matched = with_words.withColumn(
        "match", F.explode(find_matches("words", "source_words"))
    )
    return matched.select(DOC_KEY, "source_key", *position_cols, "match.similarity")


def _filter_uncovered_windows(
    windows: DataFrame, passages: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return the windows whose words are not fully contained in any single passage."""
    is_contained = (F.col("first") >= F.col("start")) & (
        F.col("last") + config.min_words <= F.col("end")
    )
    return _join_spans(windows, passages, is_contained, "left_anti", config)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans. A leading numeric sort key avoids most struct comparisons."""
    keyed_spans = spans.withColumn("text_hash", F.col(f"{DOC_KEY}.text_hash"))
    return materialize(
        merge_intervals(keyed_spans, ["text_hash", DOC_KEY]).drop("text_hash"), "spans"
    )


def _expand_windows_to_spans(
    windows: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Pad each window centre by the minimum passage length plus margin, and merge the spans."""
    centre = F.col("centre")
    bounds = {
        "start": F.greatest(centre - config.reach, F.lit(0)),
        "end": centre + config.reach,
    }
    return _merge_spans(windows.withColumns(bounds))


def _rank_documents(df: DataFrame) -> DataFrame:
    """Assign each document a numeric ``rank``, with lower ranks for earlier documents."""
    sorted_keys = (
        df.select(DOC_KEY)
        .distinct()
        .sort(F.asc_nulls_last(f"{DOC_KEY}.doc_id"), DOC_KEY)
    )
    return materialize(
        sorted_keys.withColumn("rank", F.monotonically_increasing_id()), "ranks"
    )


def _fetch_ranked_words(
    docs: DataFrame, spans: DataFrame, ranks: DataFrame
) -> tuple[DataFrame, int]:
    """Return materialized spans with ``rank`` and ``words``, and an upper bound on total words."""
    total_words = spans.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    with_words = _fetch_words(docs, spans.join(ranks, DOC_KEY), DocumentSet(spans))
    return materialize(with_words, "span-words"), total_words


def _find_seen_cells_and_candidates(
    docs: DataFrame, spans: DataFrame, ranks: DataFrame, config: PassageSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the cells from ``_build_seen_cells`` and the word ranges that could be duplicates.

    A range qualifies if enough nearby shingles occur in an earlier document. This avoids pairwise
    comparison of documents that only share a common line surrounded by unique text.
    """

    def build_cells_and_candidates(
        batch: pa.RecordBatch, repeats: RepeatedNgrams
    ) -> pa.Table:
        tables = _build_seen_cells(batch, repeats, config), _find_candidate_spans(
            batch, repeats, config
        )
        return pa.concat_tables(tables, promote_options="default")

    schema = f"{_SPAN_SCHEMA}, rank long, seen array<struct<start: int, end: int, origin: long>>"
    combined = find_repeated_ngrams(
        *_fetch_ranked_words(docs, spans, ranks),
        config.shingle_words,
        build_cells_and_candidates,
        schema,
    )
    combined = materialize(combined, "seen-shingles")
    return combined.filter(F.isnotnull("rank")), _merge_spans(
        combined.filter(F.isnull("rank"))
    )


def _build_seen_cells(
    spans: pa.RecordBatch, repeats: RepeatedNgrams, config: PassageSearchConfig
) -> pa.Table:
    """Split spans into cells, adding the ``rank`` and nearby ranges from ``_find_seen_ranges``."""
    starts = spans["start"].to_numpy()
    ends = spans["end"].to_numpy()
    cell_counts = (ends - 1) // _CELL_SIZE - starts // _CELL_SIZE + 1
    rows = np.arange(len(spans)).repeat(cell_counts)
    cell_starts = concat_ranges(starts // _CELL_SIZE, cell_counts) * _CELL_SIZE
    bounds = np.array(
        [
            np.maximum(starts[rows], cell_starts),
            np.minimum(ends[rows], cell_starts + _CELL_SIZE),
        ]
    )

    range_rows, *columns = _find_seen_ranges(spans, repeats, config)
    margins = [[-config.reach - config.min_shingles], [config.reach]]
    low, high = ((range_rows << 32) + columns[0]).searchsorted(
        (rows << 32) + bounds + margins
    )
    nearby_ranges = pa.StructArray.from_arrays(columns, ["start", "end", "origin"])
    nearby_ranges = to_list_array(
        nearby_ranges.take(concat_ranges(low, high - low)),
        lengths_to_offsets(high - low),
    )
    ranks = spans["rank"].take(rows)
    return _build_span_table(
        spans, rows, *bounds.astype(np.int32), rank=ranks, seen=nearby_ranges
    )


def _find_seen_ranges(
    spans: pa.RecordBatch, repeats: RepeatedNgrams, config: PassageSearchConfig
) -> tuple[np.ndarray, ...]:
    """Group repeated shingles by span, segment and origin, returning (row, start, end, origin)."""
    segment = (
        repeats.place - spans["start"].to_numpy()[repeats.row]
    ) // config.min_shingles
    group_key = repeats.origin, segment, repeats.row
    firsts, lasts = find_group_boundaries(*group_key)
    order = np.lexsort([column[firsts] for column in group_key])
    group_firsts, group_lasts = find_group_boundaries(
        *(column[firsts[order]] for column in group_key)
    )
    start_order = order[group_firsts].argsort()
    firsts, lasts = (
        firsts[order[group_firsts[start_order]]],
        lasts[order[group_lasts[start_order]]],
    )
    return (
        repeats.row[firsts],
        repeats.place[firsts],
        repeats.place[lasts] + 1,
        repeats.origin[firsts],
    )


def _find_candidate_spans(
    spans: pa.RecordBatch, repeats: RepeatedNgrams, config: PassageSearchConfig
) -> pa.Table:
    """Run ``find_candidate_ranges`` on each span and return the results as word ranges."""
    section_ids = (
        np.diff(repeats.place, prepend=0) > max(config.min_shingles // 2, 1)
    ).cumsum()
    firsts, lasts = find_group_boundaries(repeats.row, section_ids)
    is_long_enough = (
        repeats.place[lasts] + 1 - repeats.place[firsts] >= config.min_shingles
    )
    rows = np.unique(repeats.row[firsts[is_long_enough]])
    hashes, offsets = hash_word_ngrams(spans["words"].take(rows), config.shingle_words)
    row_offsets = repeats.row.searchsorted(np.arange(len(spans) + 1))
    starts = spans["start"].to_pylist()
    shingle_overlap = config.shingle_words - 1
    candidates = []
    for row, shingles in zip(rows.tolist(), np.split(hashes, offsets[1:-1])):
        positions = repeats.place[row_offsets[row] : row_offsets[row + 1]] - starts[row]
        ranges = find_candidate_ranges(
            shingles, positions, config.min_shingles, config.similarity
        )
        candidates += [
            (row, starts[row] + start, starts[row] + end + shingle_overlap)
            for start, end in ranges
        ]
    return _build_span_table(spans, *np.array(candidates, np.int32).reshape(-1, 3).T)


def _build_span_table(
    spans: pa.RecordBatch,
    rows: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    **extra_columns,
) -> pa.Table:
    return pa.table(
        {
            DOC_KEY: spans[DOC_KEY].take(rows),
            "start": start,
            "end": end,
            **extra_columns,
        }
    )


def _with_origins(
    windows: DataFrame, cells: DataFrame, min_distance: int, config: PassageSearchConfig
) -> DataFrame:
    """Add the ``origins`` of nearby shingles at least ``min_distance`` positions from each centre.

    A shingle's origin is the rank of the first document containing it. Also adds the window's own
    ``rank``.
    """
    centre = F.col("centre")

    def is_in_range(seen_range: Column) -> Column:
        overlaps_before = (seen_range["start"] <= centre - min_distance) & (
            seen_range["end"] > centre - config.reach
        )
        overlaps_after = (seen_range["start"] <= centre + config.reach) & (
            seen_range["end"] > centre + min_distance
        )
        return overlaps_before | overlaps_after

    same_cell = F.floor(centre / _CELL_SIZE) == F.floor(F.col("start") / _CELL_SIZE)
    join_condition = (
        _is_owner() & same_cell & (F.col("start") <= centre) & (centre < F.col("end"))
    )
    joined = windows.join(cells.withColumnRenamed(DOC_KEY, "owner"), join_condition)
    origins = F.array_distinct(F.filter("seen", is_in_range)["origin"])
    return joined.select(*windows.columns, "rank", origins.alias("origins"))


def _filter_unresolved_windows(
    windows: DataFrame,
    candidate_spans: DataFrame,
    passages: DataFrame,
    config: PassageSearchConfig,
) -> DataFrame:
    """Return the windows with a word that is in ``candidate_spans`` but not in ``passages``."""

    def to_sweep_events(spans: DataFrame, name: str) -> DataFrame:
        events = F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1))
        return spans.select(DOC_KEY, events.alias("start", name))

    window_spec = Window.partitionBy(DOC_KEY).orderBy("start")
    coverage_counts = {
        name: F.sum(name).over(window_spec) for name in ("possible", "found")
    }
    gaps = (
        to_sweep_events(candidate_spans, "possible")
        .unionByName(to_sweep_events(passages, "found"), allowMissingColumns=True)
        .fillna(0, list(coverage_counts))
        .withColumns(coverage_counts | {"end": F.lead("start").over(window_spec)})
        .filter(
            (F.col("possible") > 0)
            & (F.col("found") == 0)
            & (F.col("start") < F.col("end"))
        )
    )
    overlaps = (F.col("first") < F.col("end")) & (
        F.col("last") + config.min_words > F.col("start")
    )
    return materialize(
        _join_spans(windows, gaps, overlaps, "left_semi", config), "open-windows"
    )


def _join_spans(
    windows: DataFrame,
    spans: DataFrame,
    condition: Column,
    how: str,
    config: PassageSearchConfig,
) -> DataFrame:
    """Range-join windows to their document's spans. ``condition`` must only match nearby spans."""
    padding = 2 * config.min_words + MARGIN
    low = F.greatest(F.col("start") - padding, F.lit(0))
    high = F.col("end") + padding
    cells = F.explode(F.sequence(F.floor(low / _CELL_SIZE), F.floor(high / _CELL_SIZE)))
    spans = spans.withColumnRenamed(DOC_KEY, "owner").withColumn("cell", cells)
    same_cell = _is_owner() & (F.floor(F.col("first") / _CELL_SIZE) == F.col("cell"))
    return windows.join(spans, same_cell & condition, how)


def _is_owner() -> Column:
    """Return a join condition matching the document key to ``owner``, numeric hash first."""
    same_text = F.col(f"{DOC_KEY}.text_hash") == F.col("owner.text_hash")
    return same_text & (F.col(DOC_KEY) == F.col("owner"))


def _filter_by_target_hashes(
    windows: DataFrame, targets: DataFrame, hot_hashes: DataFrame
) -> DataFrame:
    """Return all windows that share a min-hash with a target, even if their words are removed."""
    target_hashes = materialize(targets.select("hash").distinct(), "open-hashes")
    return salted_join(windows, target_hashes, ["hash"], "left_semi", counts=hot_hashes)


def _find_exact_duplicates(
    docs: DataFrame, windows: DataFrame, ranks: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Split the windows into individual passages and match them on a hash of their full content."""

    def build_match_runs(spans: pa.RecordBatch, repeats: RepeatedNgrams) -> pa.Table:
        shift = repeats.origin_place - repeats.place
        firsts, lasts = find_group_boundaries(
            repeats.row, repeats.origin, shift, repeats.place - np.arange(len(shift))
        )
        ranges = (
            repeats.row[firsts],
            repeats.place[firsts],
            repeats.place[lasts] + config.min_words,
        )
        return _build_span_table(
            spans, *ranges, rank=repeats.origin[firsts], shift=shift[firsts]
        )

    start_ranges = windows.withColumns(
        {"start": F.col("first"), "end": F.col("last") + 1}
    )
    passage_end = F.col("end") + (config.min_words - 1)
    spans = _merge_spans(start_ranges).withColumn("end", passage_end)
    ranked_words = _fetch_ranked_words(docs, spans, ranks)
    schema = f"{_SPAN_SCHEMA}, rank long, shift int"
    runs = materialize(
        find_repeated_ngrams(*ranked_words, config.min_words, build_match_runs, schema),
        "exact-runs",
    )
    sources = ranks.withColumnRenamed(DOC_KEY, "source_key")
    duplicates = salted_join(
        runs, sources, ["rank"], "inner", counts=count_rows_by_key(runs, ["rank"])
    )
    return merge_intervals(duplicates, [DOC_KEY, "source_key", "shift"]).select(
        DOC_KEY,
        "source_key",
        "start",
        "end",
        (F.col("start") + F.col("shift")).alias("source_start"),
        (F.col("end") + F.col("shift")).alias("source_end"),
        F.lit(1.0).alias("similarity"),
    )


def _add_extending_passages(passages: DataFrame, new_passages: DataFrame) -> DataFrame:
    """Append each new passage that extends past every passage starting at or before it."""
    sort_cols = (
        "start",
        F.desc("end"),
        "is_new",
        F.isnull("source_key.doc_id"),
        "source_key",
    )
    window_spec = Window.partitionBy(DOC_KEY).orderBy(
        *sort_cols, "source_start", "source_end"
    )
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    extending_passages = (
        passages.withColumn("is_new", F.lit(False))
        .unionByName(new_passages.withColumn("is_new", F.lit(True)))
        .withColumn("reached", F.coalesce(prev_max_end, F.lit(0)))
        .filter(F.col("is_new") & (F.col("end") > F.col("reached")))
    )
    return passages.unionByName(
        materialize(extending_passages.select(passages.columns), "further-passages")
    )


def _select_source_keys(candidates: DataFrame) -> DataFrame:
    return candidates.select(F.col("source_key").alias(DOC_KEY))


def _fetch_words(
    docs: DataFrame, spans: DataFrame, doc_keys: DocumentSet, prefix: str = ""
) -> DataFrame:
    """Add each span's ``words`` as 32-bit hashes. ``prefix`` is prepended to the column names.

    Only a source document can account for a large share of all spans, so only that side is salted.
    """

    @F.arrow_udf("binary")
    def hash_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_chunk_slices(texts):
                words = Words.of(pc.ascii_lower(texts[rows]))
                yield to_binary_array(words.hashes.astype(np.uint32), 4 * words.first)

    join_key = f"{prefix}key" if prefix else DOC_KEY
    hashed_docs = select_keyed_texts(doc_keys.thin_out(docs)).select(
        F.col(DOC_KEY).alias(join_key), hash_words("text").alias("all_words")
    )
    start = F.col(f"{prefix}start")
    end = F.col(f"{prefix}end")
    key_counts = count_rows_by_key(spans, [join_key]) if prefix else None
    return (
        salted_join(spans, hashed_docs, [join_key], "inner", counts=key_counts)
        .withColumn(
            f"{prefix}words", F.substring("all_words", 4 * start + 1, 4 * (end - start))
        )
        .drop("all_words")
    )


def _remove_word_ranges(text: Column, ranges: Column) -> Column:
    """Remove the sorted word ranges from the text, along with their trailing whitespace."""

    @F.arrow_udf("string")
    def remove_words(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for rows in iter_chunk_slices(texts):
                words = Words.of(texts[rows])
                spans_by_row = enumerate(spans[rows].to_pylist())
                yield pa.array(
                    [
                        _remove_spans_from_row(words, row, row_spans or [])
                        for row, row_spans in spans_by_row
                    ],
                    pa.string(),
                )

    return remove_words(text, ranges)


def _remove_spans_from_row(words: Words, row: int, spans: list[dict]) -> bytes:
    text_end = words.offsets[row + 1] - 1
    word_starts = np.append(
        words.starts[words.first[row] : words.first[row + 1]], text_end
    )
    span_offsets = [
        word_starts[span[bound]] for span in spans for bound in ("start", "end")
    ]
    bounds = [words.offsets[row], *span_offsets, text_end]
    return b"".join(
        words.data[start:end].tobytes()
        for start, end in zip(bounds[0::2], bounds[1::2])
    )
