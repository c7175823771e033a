"""A fastText-style quality classifier using subword embeddings (Joulin et al. 2017; Bojanowski et al. 2017).

A document is represented by the mean of the learned embeddings of its hashed words, word bigrams and character
n-grams. A softmax layer maps that vector to class probabilities. Mean pooling cannot detect repetition, so each
word n-gram that already occurred in the document also contributes to a shared repetition feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.arrays import from_matrix, to_matrix
from topicmill.llm.columns import (
    namespace_columns,
    document_key,
    text_bytes,
    restore_columns,
    sanitized_text,
)
from topicmill.llm.words import (
    HashSequences,
    sizes_to_offsets,
    hash_whitespace_words,
    chunk_texts,
)
from topicmill.operators.frames import create_local_df

BUCKET_BITS = 18
DIMENSIONS = 16
CHARACTER_NGRAMS = (2, 3, 4)
REPEAT_WORDS = 5
# Each word yields about 20 other features, so an unweighted repetition feature would barely affect the mean.
REPEAT_WEIGHT = 4

MIN_KEEP_SCORE = 0.3
MAX_EXAMPLES = 6000
MAX_EXAMPLE_BYTES = 24 << 20

EPOCHS = 4
MIN_STEPS = 8000
LEARNING_RATE = 0.5

_REPEAT_FEATURE = 1 << BUCKET_BITS
# The odd 32-bit number nearest to 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier with one embedding per feature, and a weight vector and bias per class."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame, threshold: float = MIN_KEEP_SCORE) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

        Scoring uses only the text, without truncation. Null and empty texts are scored from the bias alone. No
        shuffle is needed, and empty input gives empty output. Existing columns are preserved unless an output
        column of the same name overwrites them.
        """
        scored = self._scored(docs)
        return restore_columns(
            scored,
            score=F.col("score"),
            predicted=(F.col("score") >= threshold).cast("int"),
        )

    def keep(self, docs: DataFrame, threshold: float = MIN_KEEP_SCORE) -> DataFrame:
        """Return the rows for which :meth:`score` predicts 1, with their original columns."""
        return restore_columns(self._scored(docs).filter(F.col("score") >= threshold))

    def _scored(self, docs: DataFrame) -> DataFrame:
        # The output layer is linear, so it can be applied to the embeddings before mean pooling.
        feature_logits = self.embeddings @ (self.weights[1] - self.weights[0])
        intercept = self.bias[1] - self.bias[0]

        def compute_log_odds(texts: pa.Array) -> np.ndarray:
            total = np.zeros(len(texts))
            count = np.zeros(len(texts))
            for group in _extract_features(texts):
                nonempty = group.counts > 0
                total[nonempty] += np.add.reduceat(
                    feature_logits.take(group.values),
                    group.offsets[:-1][nonempty],
                    dtype=float,
                )
                count += group.counts
            return total / np.maximum(count, 1) + intercept

        def predict_proba(texts: pa.Array) -> pa.Array:
            log_odds = np.concatenate(
                [compute_log_odds(texts[chunk]) for chunk in chunk_texts(texts)]
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return namespace_columns(
            docs,
            score=F.explode(
                F.array(F.arrow_udf(predict_proba, "double")(sanitized_text()))
            ),
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model as a Parquet table of vectors, indexed in the order embeddings, class weights, bias."""
        vectors = np.vstack(
            [self.embeddings, self.weights, np.resize(self.bias, DIMENSIONS)]
        )
        table = pa.table(
            {"position": np.arange(len(vectors)), "vector": from_matrix(vectors)}
        )
        spark.createDataFrame(table).write.parquet(location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> QualityModel:
        vectors = to_matrix(
            spark.read.parquet(location).toArrow().sort_by("position")["vector"],
            DIMENSIONS,
        )
        return cls(vectors[:-3], vectors[-3:-1], vectors[-1, :2])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> QualityModel:
    """Train a classifier on the binary column ``label`` of ``labels``, joined to ``docs`` on ``doc_id``.

    Training uses a hash-based sample of whole labeled documents, limited to ``max_examples`` documents and
    ``max_bytes`` of total text. The model is independent of row order. Null ids and labels other than 0 and 1
    are ignored, rows are deduplicated, and a document with conflicting labels gets a target of 0.5. If there
    are no training examples, every score is 0.5.
    """
    texts, targets = _sample_training_data(docs, labels, label, max_examples, max_bytes)
    examples = [
        bag for chunk in chunk_texts(texts) for bag in _iter_feature_bags(texts[chunk])
    ]
    rng = np.random.default_rng(0)
    embeddings = np.zeros((_REPEAT_FEATURE + 1, DIMENSIONS), np.float32)
    bias = np.zeros(2, np.float32)
    weights = rng.standard_normal((2, DIMENSIONS), np.float32)
    if not examples:
        return QualityModel(embeddings, weights, bias)

    epochs = max(EPOCHS, MIN_STEPS // len(examples))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    learning_rates = np.linspace(
        LEARNING_RATE, 0, len(order), endpoint=False, dtype=np.float32
    )
    target_probs = np.stack([1 - targets, targets], axis=1).astype(np.float32)
    for example_idx, learning_rate in zip(order, learning_rates):
        features, frequencies = examples[example_idx]
        vectors = embeddings.take(features, axis=0)
        hidden = frequencies @ vectors
        logits = weights @ hidden + bias
        step = learning_rate * (
            target_probs[example_idx] - np.exp(logits - np.logaddexp(*logits))
        )
        vectors += np.outer(frequencies, step @ weights)
        embeddings[features] = vectors
        weights += np.outer(step, hidden)
        bias += step / DIMENSIONS
    return QualityModel(embeddings, weights, bias)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Return training texts and targets. Sampling runs on ids and sizes so that only sampled texts are shuffled."""
    valid_labels = labels.select("doc_id", F.col(label).alias("label")).filter(
        "label IN (0, 1)"
    )
    targets = valid_labels.groupBy("doc_id").agg(
        ((F.min("label") + F.max("label")) / 2).alias("target")
    )
    sizes = docs.select(
        "doc_id",
        document_key()["tag"].alias("tag"),
        F.length(text_bytes()).alias("bytes"),
    ).distinct()
    candidates = sizes.filter(F.col("bytes") <= max_bytes).join(targets, "doc_id")
    sampled = candidates.orderBy("tag", "doc_id").limit(max_examples).collect()
    sampled = [
        row
        for row, total in zip(sampled, accumulate(row.bytes for row in sampled))
        if total <= max_bytes
    ]

    sample_keys = create_local_df(
        docs.sparkSession, sampled, "doc_id long, tag long, bytes long, target double"
    )
    tagged = docs.select("doc_id", document_key()["tag"].alias("tag"), "text")
    tagged = tagged.join(F.broadcast(sample_keys), ["doc_id", "tag"])
    sample_table = (
        tagged.select("tag", "target", sanitized_text().alias("text"))
        .distinct()
        .toArrow()
        .sort_by("tag")
    )
    return sample_table["text"].combine_chunks(), sample_table["target"].to_numpy()


def _iter_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature ids and their relative frequencies."""
    feature_groups = [
        [group.values[a:b] for a, b in pairwise(group.offsets)]
        for group in _extract_features(texts)
    ]
    for parts in zip(*feature_groups):
        features, counts = np.unique(
            np.concatenate(parts, dtype=np.int32, casting="unsafe"), return_counts=True
        )
        yield features, (counts / max(counts.sum(), 1)).astype(np.float32)


def _extract_features(texts: pa.Array) -> Iterator[HashSequences]:
    """Yield the feature ids for all texts, one feature group at a time."""
    words = hash_whitespace_words(texts)
    for group in words, words.ngrams(2):
        yield HashSequences(
            (group.values >> (64 - BUCKET_BITS)).view(np.int64), group.offsets
        )

    ngrams = words.ngrams(REPEAT_WORDS)
    repeat_offsets = (
        REPEAT_WEIGHT * sizes_to_offsets(ngrams.earlier_copies() > 0)[ngrams.offsets]
    )
    yield HashSequences(np.full(repeat_offsets[-1], _REPEAT_FEATURE), repeat_offsets)

    # Map whitespace and control characters to a word boundary marker, allowed only at either end of an n-gram.
    strings, boundary = texts.to_pylist(), ord(" ")
    code_points = np.maximum(
        np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32),
        boundary,
    )
    text_starts = sizes_to_offsets([len(text) + 1 for text in strings])
    in_word = code_points != boundary
    hashes = code_points * _HASH_MULTIPLIER
    is_valid = np.ones(len(code_points), bool)
    for n in range(2, max(CHARACTER_NGRAMS) + 1):
        hashes = (hashes[:-1] + code_points[n - 1 :]) * _HASH_MULTIPLIER
        is_valid = (
            in_word[:-1] | in_word[1:]
            if n == 2
            else is_valid[:-1] & in_word[n - 2 : -1]
        )
        if n in CHARACTER_NGRAMS:
            starts = np.flatnonzero(is_valid)
            yield HashSequences(
                hashes.take(starts) >> (32 - BUCKET_BITS),
                np.searchsorted(starts, text_starts),
            )
