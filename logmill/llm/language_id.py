"""Language identification using averaged hashed-subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is
fitted on a bounded sample and has a fixed size, so prediction is a single pass with no shuffle.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.documents import text_or_empty

UNDETERMINED = "und"
PREDICTION_TYPE = "struct<lang_pred: string, score: double, accepted: boolean>"

_MAX_SUBWORD_CHARS = 4
_BUCKET_BITS = 17
_DIMENSIONS = 16
# Long texts are embedded in chunks of this many characters to bound memory usage.
_CHUNK_CHARS = 1 << 16
# A training example is about 200 characters long and ends on a word boundary where possible.
_EXAMPLE_PATTERN = r"(?s).{1,200}\S{0,40}"
# One in every N sampled documents is held out from training for score calibration.
_CALIBRATION_INTERVAL = 6

_Example = tuple[np.ndarray, int]


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with subword ``embeddings``, softmax ``weights`` and calibration values.

    Logits are scaled by ``sharpness * num_subwords ** growth`` because longer texts provide more
    evidence. A prediction is accepted if its calibrated probability is at least ``threshold``.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    threshold: float = 0.5

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely language ``lang_pred``, its ``score`` and ``accepted``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Subwords not seen in training contribute nothing, so text in an unknown script
        gets near-uniform scores and is not accepted.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        @F.arrow_udf(PREDICTION_TYPE)
        def identify_language(texts: pa.Array) -> pa.Array:
            fields = {
                "lang_pred": pa.string(),
                "score": pa.float64(),
                "accepted": pa.bool_(),
            }
            return pa.array(
                map(broadcast_model.value.classify, texts.to_pylist()),
                pa.struct(fields),
            )

        return identify_language(text_or_empty(text))

    def classify(self, text: str) -> tuple[str, float, bool]:
        """Predict the language of a single text. See ``predict`` for details."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        embedding_sum = np.zeros(_DIMENSIONS)
        num_subwords = 0
        for start in range(0, len(text), _CHUNK_CHARS):
            subwords = _hash_subwords(text[start : start + _CHUNK_CHARS])
            embedding_sum += np.ones(len(subwords), np.float32) @ self.embeddings.take(
                subwords, axis=0
            )
            num_subwords += len(subwords)
        probs = _softmax(
            embedding_sum
            / num_subwords
            @ self.weights
            * self.sharpness
            * num_subwords**self.growth
        )
        best_idx = probs.argmax()
        return (
            self.languages[best_idx],
            probs[best_idx],
            bool(probs[best_idx] >= self.threshold),
        )


def fit_language_model(
    docs: DataFrame,
    *,
    max_documents: int = 5_000,
    max_examples: int = 12_000,
    epochs: int = 3,
    precision: float = 0.995,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on rows with non-null ``text`` and ``lang``.

    Samples up to ``max_documents`` rows, balanced across languages, then up to ``max_examples``
    snippets of at most 240 characters from anywhere in them. Only these snippets are collected to
    the driver. The rejection threshold is the lowest that achieves the target ``precision`` on the
    calibration set. The model does not depend on row order or partitioning.
    """
    sample = _sample_examples(docs, max_documents, max_examples, seed).collect()
    languages = sorted({row.lang for row in sample})
    splits = {False: [], True: []}
    for row in sample:
        splits[row.calibrates].append((row.text, languages.index(row.lang)))
    train_labels = {label for _, label in splits[False]}
    train_set = splits[False] + [
        (text, label) for text, label in splits[True] if label not in train_labels
    ]
    calibration_set = [
        (text, label) for text, label in splits[True] if label in train_labels
    ]

    rng = np.random.default_rng(seed)
    # Small samples get extra epochs, as the zero-initialized embeddings need enough steps to train.
    num_steps = max(epochs * len(train_set), 5_000) if train_set else 0
    model = _train_sgd(
        languages, _generate_cropped_examples(train_set, num_steps, rng), num_steps, rng
    )
    if not calibration_set:
        return model
    return _calibrate(
        model, list(_generate_cropped_examples(calibration_set, 3_000, rng)), precision
    )


def _sample_examples(
    docs: DataFrame, max_documents: int, max_examples: int, seed: int
) -> DataFrame:
    labelled_df = docs.filter(F.isnotnull("lang") & F.isnotnull("text")).select(
        "lang",
        "text",
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 1).alias("lot"),
    )
    hashes_df = labelled_df.select("lang", "lot").distinct()
    lang_counts_df = (
        hashes_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_documents)
    )
    # Scale the sampling hash by each language's document count to equalize expected sample sizes.
    sampled_df = (
        hashes_df.join(F.broadcast(lang_counts_df), "lang")
        .orderBy(F.col("lot").cast("double") * F.col("count"), "lot", "lang")
        .limit(max_documents)
    )
    snippets = F.regexp_extract_all("text", F.lit(_EXAMPLE_PATTERN), 0)
    return (
        labelled_df.join(F.broadcast(sampled_df), ["lang", "lot"], "left_semi")
        .distinct()
        .withColumn("chars", F.length("text"))
        .withColumn("text", F.explode(snippets))
        .filter(F.col("text").rlike(r"\p{L}"))
        .orderBy(
            F.pmod(F.xxhash64("text"), 1 << 30) * F.col("chars"), "lot", "lang", "text"
        )
        .limit(max_examples)
        .select(
            "lang",
            "text",
            (F.col("lot") % _CALIBRATION_INTERVAL == 0).alias("calibrates"),
        )
    )


def _generate_cropped_examples(
    labelled_texts: Sequence[tuple[str, int]],
    num_examples: int,
    rng: np.random.Generator,
) -> Iterator[_Example]:
    """Cycle through the shuffled texts, yielding random 1-32 word crops to cover short inputs."""
    for i in np.resize(rng.permutation(len(labelled_texts)), num_examples):
        text, label = labelled_texts[i]
        words = text.split()
        crop_size = min(len(words), 1 << rng.integers(6))
        start = rng.integers(len(words) - crop_size + 1)
        yield _hash_subwords(" ".join(words[start : start + crop_size])), label


def _train_sgd(
    languages: Sequence[str],
    examples: Iterator[_Example],
    num_steps: int,
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimize log loss with SGD, using one example per step and linear learning rate decay."""
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(0, 0.3, (_DIMENSIONS, len(languages))).astype(np.float32)
    for step, (subwords, label) in enumerate(examples):
        learning_rate = 0.5 * (1 - step / num_steps)
        bucket_ids, counts = np.unique(subwords, return_counts=True)
        frequencies = (counts / len(subwords)).astype(np.float32)
        mean_embedding = frequencies @ embeddings[bucket_ids]
        logit_grad = _softmax(mean_embedding @ weights)
        logit_grad[label] -= 1
        embeddings[bucket_ids] -= np.outer(
            learning_rate * frequencies, weights @ logit_grad
        )
        weights -= np.outer(learning_rate * mean_embedding, logit_grad)
    return LanguageModel(languages, embeddings, weights)


def _calibrate(
    model: LanguageModel, examples: list[_Example], precision: float
) -> LanguageModel:
    """Fit the logit scale and then the rejection threshold on held-out examples."""
    mean_embeddings = np.array(
        [model.embeddings[subwords].mean(axis=0) for subwords, _ in examples]
    )
    logits = (mean_embeddings @ model.weights).astype(float)
    subword_counts = np.array([[len(subwords)] for subwords, _ in examples])
    labels = np.array([label for _, label in examples])
    # Label smoothing keeps the scale finite when every example is classified correctly.
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )

    def compute_probs(scale: tuple[float, float]) -> np.ndarray:
        return _softmax(logits * scale[0] * subword_counts ** scale[1])

    scale_grid = [
        (sharpness, growth)
        for sharpness in np.geomspace(0.02, 8, 25)
        for growth in (0, 0.15, 0.3)
    ]
    best_scale = max(
        scale_grid,
        key=lambda scale: (targets * np.log(compute_probs(scale) + 1e-300)).sum(),
    )

    scores = compute_probs(best_scale).max(axis=1)
    order = np.argsort(-scores, kind="stable")
    precision_at_k = np.cumsum(logits.argmax(axis=1)[order] == labels[order]) / (
        np.arange(len(order)) + 1
    )
    threshold = max(0.5, scores[order][precision_at_k >= precision].min(initial=1.0))
    return replace(
        model, sharpness=best_scale[0], growth=best_scale[1], threshold=threshold
    )


def _hash_subwords(text: str) -> np.ndarray:
    """Hash all lowercased character 1- to 4-grams to buckets, with one separator between words."""
    code_points = _build_letter_table().take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    )
    code_points = code_points[
        np.concatenate([[True], (code_points[1:] | code_points[:-1]) != 0])
    ]
    ngram_hashes = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_SUBWORD_CHARS):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[offset:] + 1
        ) * np.uint32(0x9E3779B1)
        ngram_hashes.append(hashes)
    return np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup that preserves letters and combining marks and maps the rest to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    categories = map(unicodedata.category, map(chr, range(len(code_points))))
    return code_points * np.fromiter(
        (category[0] in "LM" for category in categories), bool, len(code_points)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
