"""Score text quality with a weighted k-nearest-neighbours (k-NN) classifier.

Texts are converted to TF-IDF vectors and projected into a latent semantic space by truncated SVD.
The training vectors are capped in number and broadcast. Each block of texts is compared with all
of them, so the search is exact and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.batches import iter_chunk_slices, to_list_array
from logmill.llm.documents import text_or_empty
from logmill.llm.quality_terms import (
    FEATURE_GROUPS,
    FEATURE_GROUP_WEIGHTS,
    NUM_TERMS,
    count_terms,
)

_BLOCK_ROWS = 256
# Embeddings are quantized to multiples of this step. That makes dot products exact in float32,
# so a text's score doesn't depend on which other texts share its block.
_QUANTIZATION_STEP = 2.0**-11
# Neighbours are weighted by cosine similarity raised to this power, so the nearest dominate.
_VOTE_POWER = 8


@dataclass(frozen=True)
class LatentSpace:
    """A latent semantic analysis (LSA) model: per-term IDF weights and the projection axes."""

    idf: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, dimensions: int) -> "LatentSpace":
        """Compute the IDF weights and the top right singular vectors of the TF-IDF matrix."""
        idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
        gram = np.zeros((NUM_TERMS, NUM_TERMS))
        for start in range(0, len(counts), 4 * _BLOCK_ROWS):
            weighted = _tf_idf(counts[start : start + 4 * _BLOCK_ROWS], idf)
            gram += weighted.T @ weighted
        return cls(
            idf,
            np.ascontiguousarray(np.linalg.eigh(gram).eigenvectors[:, -dimensions:]),
        )

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Embed each row of term counts as a quantized unit vector, or zero if it has no words."""
        vectors = _l2_normalise(_tf_idf(counts, self.idf) @ self.axes)
        return (np.round(vectors / _QUANTIZATION_STEP) * _QUANTIZATION_STEP).astype(
            np.float32
        )


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model over latent ``vectors``, each labelled with its fraction of positive examples."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, text: Column | str) -> Column:
        """Score a text from 0 (low quality) to 1 (high quality) by weighted k-NN vote.

        All examples tied with the k-th nearest neighbour are included. Null or blank texts score
        0. Texts with no similar example score 0.5, including when the training set is empty.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = broadcast_model.value
            for texts in batches:
                for counts in _iter_term_count_blocks(texts):
                    yield pa.array(
                        model.vote(model.space.embed(counts)) * counts.any(axis=1)
                    )

        return quality_score(text_or_empty(text))

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of each vector's nearest neighbours."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.vectors.T
        kth = max(0, len(self.labels) - self.neighbours)
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth, None], _QUANTIZATION_STEP**2
        )
        rows, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= thresholds), len(self.labels)
        )
        weights = similarities[rows, neighbour_indices].astype(float) ** _VOTE_POWER
        positive_weight = np.bincount(
            rows, weights * self.labels[neighbour_indices], len(vectors)
        )
        total_weight = np.bincount(rows, weights, len(vectors))
        return np.divide(
            positive_weight,
            total_weight,
            out=np.full(len(vectors), 0.5),
            where=total_weight > 0,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8_192,
    dimensions: int = 64,
    neighbours: int = 15,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the documents listed in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_examples`` documents are sampled, which bounds the data collected to the driver
    (4 KB each) and broadcast. Null labels and ids are ignored. Labels are averaged per document
    and across identical texts, so duplicates count as one example and can't dominate the vote.
    """
    sampled_labels = (
        labels.filter(F.isnotnull("quality"))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
    )

    @F.arrow_udf("array<float>")
    def term_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for counts in _iter_term_count_blocks(texts):
                yield to_list_array(
                    counts.ravel(), NUM_TERMS * np.arange(len(counts) + 1)
                )

    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "quality", term_counts("text").alias("counts"))
        .toArrow()
        .sort_by("doc_id")
    )
    counts = (
        examples["counts"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_TERMS)
    )
    space = LatentSpace.fit(counts, dimensions)
    vectors, inverse = np.unique(space.embed(counts), axis=0, return_inverse=True)
    mean_labels = np.bincount(inverse, examples["quality"].to_numpy()) / np.bincount(
        inverse
    )
    return QualityModel(space, vectors, mean_labels, neighbours)


def _iter_term_count_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    for start in range(0, len(texts), _BLOCK_ROWS):
        block = texts[start : start + _BLOCK_ROWS]
        yield from (count_terms(block[chunk]) for chunk in iter_chunk_slices(block))


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.sqrt(counts) * idf
    for group, weight in zip(FEATURE_GROUPS, FEATURE_GROUP_WEIGHTS, strict=True):
        weighted[:, group] = weight * _l2_normalise(weighted[:, group])
    return weighted


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
