"""Write and read a tokenized corpus in a compact format, ordered by document.

A corpus is a directory of two Parquet tables, so Spark's writer can commit it on any file system:

- ``vocabulary`` has each ``token_id`` that occurs, with its ``count`` and its frequency ``rank``.
- ``tokens`` has one row per document, sharded by ascending ``doc_id``. ``start`` is the document's
  token offset in the corpus. ``control`` and ``data`` hold the ranks of its ``n_tokens`` ids,
  encoded with ``stream_vbyte``, so the 256 most frequent tokens take one data byte each.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logmill.llm import stream_vbyte
from logmill.llm.batches import (
    CHUNK_BYTES,
    split_batches,
    iter_chunk_slices,
    to_list_array,
    lengths_to_offsets,
)
from logmill.llm.documents import text_or_empty
from logmill.llm.pieces import PieceEncoder, read_tokenizer_definition
from logmill.sources.scratch import new_scratch_path

_PACKED_SCHEMA = "doc_id long, n_tokens long, control binary, data binary"
_TOKENS_SCHEMA = f"{_PACKED_SCHEMA}, start long"
_VOCABULARY_SCHEMA = "rank int, token_id int, count long"
# Documents are sampled in proportion to their token count; every Nth sample is a shard boundary.
_SAMPLES_PER_SHARD = 32


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 24,
) -> None:
    """Tokenize each document in full, append ``end_id``, and write the corpus to a new directory.

    Null text is treated as empty and yields only ``end_id``. Every row is written: null ids sort
    first, and duplicate ids are ordered by token count and then by encoded bytes. Empty input gives
    an empty corpus. Shards hold about ``shard_tokens`` tokens each. The driver holds one count per
    vocabulary token and 32 ids per shard, so increase the shard size for a very large corpus.
    """
    spark = docs.sparkSession
    scratch_path = new_scratch_path(spark, "token-ids")
    _tokenize(docs, tokenizer_path, end_id).write.parquet(
        scratch_path, compression="zstd"
    )
    packed_df = spark.read.schema(_PACKED_SCHEMA).parquet(scratch_path)

    bounds = _compute_shard_bounds(packed_df, shard_tokens)
    token_counts, shard_sizes = _count_tokens(packed_df, bounds)
    ids_by_rank = np.argsort(-token_counts, kind="stable")[
        : np.count_nonzero(token_counts)
    ]
    vocabulary = pa.table(
        {
            "rank": np.arange(len(ids_by_rank)),
            "token_id": ids_by_rank,
            "count": token_counts[ids_by_rank],
        }
    )
    spark.createDataFrame(vocabulary, _VOCABULARY_SCHEMA).coalesce(1).write.parquet(
        f"{path}/vocabulary"
    )

    shard_window = Window.partitionBy("shard").orderBy(
        "doc_id", "n_tokens", "data", "control"
    )
    offset_in_shard = F.sum("n_tokens").over(
        shard_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    (
        _rank_tokens(packed_df, ids_by_rank, bounds, lengths_to_offsets(shard_sizes))
        .repartitionById(len(bounds) + 1, "shard")
        .withColumn(
            "start", F.col("shard_start") + F.coalesce(offset_in_shard, F.lit(0))
        )
        .drop("shard", "shard_start")
        .write.parquet(f"{path}/tokens", compression="zstd")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start``, ``n_tokens`` and token ``ids``."""
    vocabulary = (
        spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary").toArrow()
    )
    ids_by_rank = spark.sparkContext.broadcast(
        vocabulary.sort_by("rank")["token_id"].to_numpy()
    )

    @F.arrow_udf("array<int>")
    def decode_token_ids(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for control, data, n_tokens in batches:
            for chunk in iter_chunk_slices(data):
                doc_lengths = n_tokens[chunk].to_numpy()
                ranks = stream_vbyte.unpack(control[chunk], data[chunk], doc_lengths)
                yield to_list_array(
                    ids_by_rank.value.take(ranks), lengths_to_offsets(doc_lengths)
                )

    tokens_df = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
    ids = decode_token_ids("control", "data", "n_tokens").alias("ids")
    return tokens_df.select("doc_id", "start", "n_tokens", ids)


def _tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenize each document and pack its raw token ids, since their ranks aren't known yet."""
    definition = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(definition.value)
        tokenize_word = tokenizer.model.tokenize
        encoder = PieceEncoder(
            tokenizer,
            encode_text=lambda text: tokenizer.encode(
                text, add_special_tokens=False
            ).ids,
            encode_word=lambda word: [token.id for token in tokenize_word(word)],
            remembered=400_000,
        )
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], 2 * CHUNK_BYTES):
                ids, offsets = encoder(batch["text"][chunk])
                doc_lengths = np.diff(offsets) + 1
                control, data = stream_vbyte.pack(
                    np.insert(ids, offsets[1:], end_id), doc_lengths
                )
                columns = [batch["doc_id"][chunk], doc_lengths, control, data]
                yield pa.record_batch(
                    columns, ["doc_id", "n_tokens", "control", "data"]
                )

    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(tokenize_partition, _PACKED_SCHEMA)


def _compute_shard_bounds(packed_df: DataFrame, shard_tokens: int) -> np.ndarray:
    """Return the first ``doc_id`` of every shard after the first."""
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(shard_tokens))
    sampled_df = (
        packed_df.filter(hash_bucket < F.col("n_tokens") * _SAMPLES_PER_SHARD)
        .select("doc_id")
        .dropna()
    )
    doc_ids = np.sort(sampled_df.distinct().toArrow()["doc_id"].to_numpy())
    return doc_ids[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


def _count_tokens(
    packed_df: DataFrame, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus's token counts per token id and per shard."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counts = np.zeros(0, np.int64)
        shard_sizes = np.zeros(len(bounds) + 1, np.int64)
        for batch in split_batches(batches, "data"):
            ids, doc_lengths = _unpack(batch)
            batch_counts = np.bincount(ids, minlength=len(token_counts))
            token_counts = batch_counts + np.pad(
                token_counts, (0, len(batch_counts) - len(token_counts))
            )
            np.add.at(shard_sizes, _assign_shards(batch, bounds), doc_lengths)
        totals = np.concatenate([shard_sizes, token_counts])
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    totals_df = (
        packed_df.mapInArrow(count_partition, "place long, count long")
        .groupBy("place")
        .sum("count")
    )
    indices, counts = (column.to_numpy() for column in totals_df.toArrow().columns)
    totals = np.zeros(indices.max(initial=len(bounds)) + 1, np.int64)
    totals[indices] = counts
    return totals[len(bounds) + 1 :], totals[: len(bounds) + 1]


def _rank_tokens(
    packed_df: DataFrame,
    ids_by_rank: np.ndarray,
    bounds: np.ndarray,
    shard_starts: np.ndarray,
) -> DataFrame:
    """Re-encode each document's token ids as ranks, and add its shard and the shard's offset."""
    ranks = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    ranks[ids_by_rank] = np.arange(len(ids_by_rank))

    def encode_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data"):
            ids, doc_lengths = _unpack(batch)
            shards = _assign_shards(batch, bounds)
            columns = [
                batch["doc_id"],
                doc_lengths,
                *stream_vbyte.pack(ranks.take(ids), doc_lengths),
            ]
            names = [*batch.schema.names, "shard", "shard_start"]
            yield pa.record_batch([*columns, shards, shard_starts[shards]], names)

    return packed_df.mapInArrow(
        encode_ranks, f"{_PACKED_SCHEMA}, shard int, shard_start long"
    )


def _unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    doc_lengths = batch["n_tokens"].to_numpy()
    return (
        stream_vbyte.unpack(batch["control"], batch["data"], doc_lengths),
        doc_lengths,
    )


def _assign_shards(batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    return np.searchsorted(bounds, doc_ids, "right").astype(np.int32)
