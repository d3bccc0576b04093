"""Score documents with a GRU language model trained on the corpus.

Tokens are ASCII-lowercased words plus one end token per document. The most frequent words each have their own network
symbol. Any other word maps to the symbol of its spelling class and gets its smoothed share of that class's corpus
count. The model is therefore a proper distribution over all corpus words plus one unseen word per class.

Word counts stay in a distributed table. Tasks receive a fixed number of the most frequent words; the rest are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclean.llm.averaging import mean_over_partitions
from civiclean.llm.batches import (
    GOLDEN_RATIO_64,
    Words,
    to_list_array,
    iter_chunk_slices,
    segment_sums,
    make_text_udf,
)
from civiclean.llm.columns import text_or_empty, uniform
from civiclean.llm.gru import GRUNetwork, Trainer
from civiclean.operators.joins import lookup_join
from civiclean.workspace import materialize

# Words are never empty, so the empty string can mark the end of a document.
END_TOKEN = ""
# Longer words are excluded from the vocabulary to bound the bytes sent to each task.
MAX_VOCAB_WORD_BYTES = 64
SPELLING_BITS = 9
NUM_CLASSES = 32
# The network needs large batches of documents, so chunks are larger here than elsewhere.
CHUNK_BYTES = 1 << 23
WARM_UP_PASSES = 2

_SCORE_SCHEMA = "n_tokens long, n_known long, log_counts double, score double, unlisted array<string>"


def _tokenize(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    _, offsets, data = words.strings().buffers()
    offsets = np.frombuffer(offsets, np.int64)
    # Repeating an offset inserts an empty string, which is the end token.
    offsets = np.insert(offsets, words.bounds[1:], offsets[words.bounds[1:]])
    tokens = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), data
    )
    return tokens, words.bounds + np.arange(len(words.bounds))


def spelling_classes(words: pa.Array) -> np.ndarray:
    """Hash each word's first two bytes and last byte, which hint at its language, suffix and punctuation."""
    words = words.cast(pa.large_string())
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        words.offset : words.offset + len(words) + 1
    ]
    data = np.frombuffer(data, np.uint8)
    first = offsets[:-1]
    last = offsets[1:] - 1
    first_byte, second_byte, last_byte = data[
        np.stack([first, np.minimum(first + 1, last), last])
    ].astype(np.uint64)
    packed_bytes = first_byte << 16 | second_byte << 8 | last_byte
    return (packed_bytes * GOLDEN_RATIO_64 >> (64 - SPELLING_BITS)).astype(np.int32)


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary sent to each task: the end token, then the most frequent words, with their counts."""

    listed: pa.LargeStringArray
    counts: np.ndarray
    # Number of vocabulary entries with their own network symbol. The spelling class symbols follow them.
    word_symbols: int
    # The sum of count + 1 over the words of each spelling class, plus 1 for an unseen word.
    class_masses: np.ndarray

    def symbol_counts(self) -> np.ndarray:
        return np.concatenate([self.counts[: self.word_symbols], self.class_masses])

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's vocabulary index (``len(listed)`` if out of vocabulary) and its symbol."""
        vocab_idx = (
            pc.index_in(tokens, self.listed).fill_null(len(self.listed)).to_numpy()
        )
        symbols = vocab_idx.copy()
        rare_idx = np.flatnonzero(vocab_idx >= self.word_symbols)
        symbols[rare_idx] = self.word_symbols + spelling_classes(tokens.take(rare_idx))
        return vocab_idx, symbols

    def symbols(self, texts: pa.Array) -> np.ndarray:
        return self.look_up(_tokenize(texts)[0])[1]


@dataclass(frozen=True)
class RecurrentModel:
    vocabulary: Vocabulary
    network: GRUNetwork
    # One row of ``word`` and ``count`` per distinct token in the training documents.
    word_counts: DataFrame
    tokens: int
    distinct_tokens: int


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (texts,) in batches:
        for chunk in iter_chunk_slices(texts, size=CHUNK_BYTES):
            words, counts = pc.value_counts(_tokenize(texts[chunk])[0]).flatten()
            yield pa.record_batch({"word": words.cast(pa.string()), "count": counts})


def _build_vocabulary(
    word_counts: DataFrame, num_docs: int, word_symbols: int, listed_words: int
) -> Vocabulary:
    def classify_spelling(words: pa.Array) -> pa.Array:
        return pa.array(spelling_classes(words))

    words = word_counts.filter(F.col("word") != END_TOKEN)
    magnitude = F.when(
        F.octet_length("word") <= MAX_VOCAB_WORD_BYTES, F.length(F.bin("count"))
    ).otherwise(0)
    binned = words.select(
        F.arrow_udf(classify_spelling, "int")("word").alias("class"),
        magnitude.alias("magnitude"),
        "count",
    )
    summary = (
        binned.groupBy("class", "magnitude").agg(F.sum("count"), F.count("*")).collect()
    )
    masses = np.ones(1 << SPELLING_BITS, np.int64)
    words_by_magnitude = np.zeros(64, np.int64)
    for spelling_class, bit_length, num_tokens, num_distinct in summary:
        masses[spelling_class] += num_tokens + num_distinct
        words_by_magnitude[bit_length] += num_distinct

    # Prefilter by count magnitude; otherwise every task would emit a full vocabulary's worth of candidates.
    vocab_size = max(listed_words, word_symbols)
    candidates = words.filter(
        magnitude
        >= max(int((np.cumsum(words_by_magnitude[::-1]) >= vocab_size).sum()) - 1, 1)
    )
    top_words = materialize(
        candidates.orderBy(F.desc("count"), "word").limit(vocab_size)
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    vocab_words, counts = (column.combine_chunks() for column in top_words.columns)
    symbol_slice = slice(word_symbols - 1)
    np.subtract.at(
        masses,
        spelling_classes(vocab_words[symbol_slice]),
        counts[symbol_slice].to_numpy() + 1,
    )
    vocab_words = pa.concat_arrays(
        [pa.array([END_TOKEN], pa.large_string()), vocab_words.cast(pa.large_string())]
    )
    return Vocabulary(
        vocab_words,
        np.append(num_docs, counts.to_numpy()),
        min(word_symbols, len(vocab_words)),
        masses,
    )


def _train_partition(
    vocabulary: Vocabulary,
    network: GRUNetwork,
    learning_rate: float,
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, int]:
    trainer = Trainer(network, learning_rate)
    for (texts,) in batches:
        for chunk in iter_chunk_slices(texts, size=CHUNK_BYTES):
            trainer.learn(vocabulary.symbols(texts[chunk]))
    return trainer.network.values, trainer.tokens


def fit_recurrent_model(
    docs: DataFrame,
    width: int = 16,
    word_symbols: int = 2048,
    listed_words: int = 1 << 17,
    rounds: int = 2,
    warm_up_tokens: int = 200_000,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> RecurrentModel:
    """Count tokens and train on every ``text``. Null text is treated as empty, and duplicate rows count separately.

    Documents are split across ``rounds``. In each round, every task trains a copy of the network on its partition, and
    the weights are averaged. Averaging requires aligned hidden units, so all copies start from a network warmed up on
    a sample of about ``warm_up_tokens``. The weights depend slightly on how the input is partitioned.
    ``listed_words`` trades task memory against join size and does not affect scores.
    """
    texts = docs.select(
        text_or_empty("text").alias("text"),
        uniform("doc_id", "text", seed=seed).alias("draw"),
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "word string, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    totals = word_counts.agg(
        F.sum("count"),
        F.count("*"),
        F.sum(F.when(F.col("word") == END_TOKEN, F.col("count"))),
    )
    num_tokens, num_distinct, num_docs = (total or 0 for total in totals.first())
    vocabulary = _build_vocabulary(word_counts, num_docs, word_symbols, listed_words)
    network = GRUNetwork.initial(vocabulary.symbol_counts(), NUM_CLASSES, width, seed)

    sample = (
        texts.filter(F.col("draw") * num_tokens < warm_up_tokens)
        .distinct()
        .toArrow()
        .sort_by("draw")
        .select(["text"])
    )
    warm_up_batches = sample.combine_chunks().to_batches() * WARM_UP_PASSES
    network = network.with_values(
        _train_partition(vocabulary, network, learning_rate, warm_up_batches)[0]
    )
    for round_idx in range(rounds):
        round_texts = texts.filter(F.floor(F.col("draw") * rounds) == round_idx).select(
            "text"
        )
        mean_weights = mean_over_partitions(
            round_texts,
            partial(
                _train_partition, vocabulary, network, learning_rate / (round_idx + 2)
            ),
        )
        network = network if mean_weights is None else network.with_values(mean_weights)
    return RecurrentModel(vocabulary, network, word_counts, num_tokens, num_distinct)


def _score_with_vocabulary(
    vocabulary: Vocabulary, network: GRUNetwork, texts: pa.Array
) -> pa.StructArray:
    """Score texts treating out-of-vocabulary words as unseen, and return those words alongside the scores."""
    tokens, bounds = _tokenize(texts)
    vocab_idx, symbols = vocabulary.look_up(tokens)
    log_counts = np.log10(np.append(vocabulary.counts, 0) + 1.0).take(vocab_idx)
    rare_idx = np.flatnonzero(symbols >= vocabulary.word_symbols)
    in_class_log_probs = (
        log_counts[rare_idx]
        - np.log10(vocabulary.class_masses)[symbols[rare_idx] - vocabulary.word_symbols]
    )
    oov_idx = np.flatnonzero(vocab_idx == len(vocabulary.listed))
    columns = {
        "n_tokens": np.diff(bounds),
        "n_known": segment_sums(log_counts > 0, bounds, np.int64),
        "log_counts": segment_sums(log_counts, bounds),
        "score": network.log_likelihoods(symbols, bounds) / math.log(10)
        + segment_sums(in_class_log_probs, rare_idx.searchsorted(bounds)),
        "unlisted": to_list_array(
            tokens.take(oov_idx).cast(pa.string()), oov_idx.searchsorted(bounds)
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def score_likelihood(docs: DataFrame, model: RecurrentModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the full text and its end token. ``base_score`` is a baseline from an
    add-one unigram model on the same counts. Null or empty text is scored as just the end token. Duplicate rows and
    rows with a null id are scored normally, and other columns are ignored.
    """
    score_udf = make_text_udf(
        partial(_score_with_vocabulary, model.vocabulary, model.network),
        _SCORE_SCHEMA,
        CHUNK_BYTES,
    )
    scored = docs.select("doc_id", score_udf(text_or_empty("text")).alias("scored"))
    # Materialize the row ids so that they stay stable if a downstream task is retried.
    scored = materialize(
        scored.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "scored.*"
        )
    )
    oov_words = scored.select("row", F.explode("unlisted").alias("word"))
    oov_stats = (
        lookup_join(oov_words, model.word_counts, ["word"], "inner")
        .groupBy("row")
        .agg(
            F.count("*").alias("more_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("more_log_counts"),
        )
    )
    oov_log_counts = F.coalesce("more_log_counts", F.lit(0.0))
    log_normalizer = math.log10(model.tokens + model.distinct_tokens + 1)
    return scored.join(oov_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (
            F.col("log_counts") + oov_log_counts - F.col("n_tokens") * log_normalizer
        ).alias("base_score"),
        (F.col("score") + oov_log_counts).alias("score"),
    )
