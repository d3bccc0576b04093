"""A fastText-style quality classifier using supervised subword embeddings.

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document is represented by the
mean of its embeddings, and a softmax layer predicts the label; see Joulin et al., "Bag of Tricks for Efficient Text
Classification" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.llm.batches import (
    Words,
    to_list_array,
    hash_char_ngrams,
    offsets_to_segment_ids,
    mix64,
    segment_sums,
    make_text_udf,
)
from civiclean.llm.columns import text_or_empty
from civiclean.llm.examples import collect_examples

NGRAM_SIZES = (2, 3, 4)
BUCKET_BITS = 17
# Embedding row for the end-of-text feature, after the hash buckets. Its weight in the mean encodes the text length.
END_ROW = 1 << BUCKET_BITS
MIN_QUALITY_SCORE = 0.3


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the embedding row indices and per-text offsets for each feature type."""
    words = Words(texts)
    hashes = words.hashes()
    previous_hashes = np.concatenate([np.zeros(1, np.uint64), hashes])
    previous_hashes[words.bounds] = 0
    # Bigrams hash the difference of their word hashes, so all repeated-word bigrams share a row, even unseen ones.
    for feature_hashes in (hashes, mix64(hashes - previous_hashes[:-1])):
        yield (feature_hashes >> (64 - BUCKET_BITS)).view(np.int64), words.bounds
    yield from hash_char_ngrams(
        texts, NGRAM_SIZES, BUCKET_BITS, lambda code_points: code_points > 0x20
    )
    yield np.full(len(texts), END_ROW), np.arange(len(texts) + 1)


def _build_embedding_bags(texts: pa.Array) -> pa.StructArray:
    """Return each text's distinct embedding row indices and their weights in the mean embedding."""
    flat_indices = [
        offsets_to_segment_ids(offsets) * (END_ROW + 1) + feature_ids
        for feature_ids, offsets in _extract_features(texts)
    ]
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    text_idx, feature_ids = np.divmod(unique_indices, END_ROW + 1)
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    weights = counts / segment_sums(counts, offsets)[text_idx]
    columns = [
        to_list_array(feature_ids.astype(np.int32), offsets),
        to_list_array(weights.astype(np.float32), offsets),
    ]
    return pa.StructArray.from_arrays(columns, ["rows", "shares"])


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    # One row of softmax weights for each label, 0 and 1.
    output: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the predicted probability of label 1."""
        # Mean pooling and the output layer are both linear, so tasks only need each row's log-odds contribution.
        log_odds = self.embeddings @ (self.output[1] - self.output[0])

        def predict_proba(texts: pa.Array) -> pa.Array:
            total, count = 0.0, 0
            for feature_ids, offsets in _extract_features(texts):
                total += segment_sums(log_odds.take(feature_ids), offsets, np.float64)
                count += np.diff(offsets)
            return pa.array((1 + np.tanh(total / count / 2)) / 2)

        return make_text_udf(predict_proba, "double")(text_or_empty(text))


def _train_sgd(
    examples: Sequence[tuple[np.ndarray, np.ndarray, int]],
    embedding_dim: int,
    epochs: int,
    learning_rate: float,
    seed: int,
) -> QualityModel:
    """Train by SGD on one (feature_ids, weights, label) example at a time, decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((END_ROW + 1, embedding_dim), np.float32)
    output = rng.normal(0, embedding_dim**-0.5, (2, embedding_dim)).astype(np.float32)
    example_order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(epochs)]
    )
    for step, example_idx in enumerate(example_order):
        feature_ids, weights, label = examples[example_idx]
        feature_embeddings = embeddings.take(feature_ids, axis=0)
        mean = weights @ feature_embeddings
        logits = output @ mean
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        error *= learning_rate * (1 - step / len(example_order))
        # Normalize each update by its input's squared norm; otherwise long texts, with tiny weights, have no effect.
        embeddings[feature_ids] = feature_embeddings - np.outer(
            weights / (weights @ weights), error @ output
        )
        output -= np.outer(error, mean / (1 + mean @ mean))
    return QualityModel(embeddings, output)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 3000,
    embedding_dim: int = 8,
    epochs: int = 8,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train on the full texts of at most ``max_examples`` documents whose ``quality`` in ``labels`` is 0 or 1.

    Each example uses about 20 KB of driver memory, and at most 1 MB. Other label values, null ids and labels without
    a matching document are ignored; an id with both labels counts as 0. With no examples, every text scores 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    sample = collect_examples(
        docs,
        valid_labels,
        make_text_udf(_build_embedding_bags, "rows array<int>, shares array<float>"),
        max_examples,
    )
    examples = [
        (bag["rows"].values.to_numpy(), bag["shares"].values.to_numpy(), label)
        for bag, label in zip(sample["features"], sample["label"].to_pylist())
    ]
    return _train_sgd(
        [examples[i] for i in np.argsort(sample["doc_id"].to_numpy())],
        embedding_dim,
        epochs,
        learning_rate,
        seed,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1, based only on the full ``text``. Does not shuffle.

    A null text is scored as an empty string. All rows, including duplicates, and all columns are preserved, except
    that an existing ``score`` column is overwritten.
    """
    return docs.withColumn("score", model.score(F.col("text")))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, unchanged."""
    return docs.filter(model.score(F.col("text")) >= min_score)
