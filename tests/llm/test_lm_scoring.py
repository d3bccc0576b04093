import math
import random
from collections import Counter

import numpy as np
import pytest

from civiclean.llm import gru
from civiclean.llm.averaging import mean_over_partitions
from civiclean.llm.batches import sizes_to_offsets
from civiclean.llm.lm_scoring import fit_recurrent_model, score_likelihood
from civiclean.operators.frames import create_literal_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    lower_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture
def network():
    network = gru.GRUNetwork.initial(np.arange(12, 0, -1), classes=3, width=4, seed=0)
    return network.with_values(
        np.random.default_rng(0).normal(0, 0.5, len(network.values))
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    window = *rng.integers(12, size=(2, 6, 3)), rng.normal(size=(4, 3)).astype(
        np.float32
    )
    gradient = network.backpropagate(*window)[1].values
    for weight_index, perturbation in enumerate(np.eye(len(gradient)) * 0.01):
        perturbed_networks = [
            network.with_values(network.values + sign * perturbation)
            for sign in (1, -1)
        ]
        loss_plus, loss_minus = (
            perturbed.backpropagate(*window)[0] for perturbed in perturbed_networks
        )
        assert (loss_plus - loss_minus) / 0.02 == pytest.approx(
            gradient[weight_index], abs=0.01
        )


def test_factored_output_probabilities_sum_to_one(network):
    log_probabilities, _ = network.output(np.full((4, 12), 0.3), np.arange(12))
    assert np.exp(log_probabilities).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    network, monkeypatch
):
    rng = np.random.default_rng(2)
    docs = [
        np.append(rng.integers(1, 12, length), gru.END_SYMBOL)
        for length in (5, 0, 90, 5, 31)
    ]
    monkeypatch.setattr(gru, "SCORED_AT_ONCE", 7)
    batched_scores = network.log_likelihoods(
        np.concatenate(docs), sizes_to_offsets([len(doc) for doc in docs])
    )
    per_doc_scores = [
        -network.backpropagate(np.roll(doc, 1)[:, None], doc[:, None], np.ones((4, 1)))[
            0
        ]
        for doc in docs
    ]
    assert batched_scores == pytest.approx(per_doc_scores, rel=1e-5)


def test_mean_over_partitions_is_weighted(spark, as_if_large):
    def fit_partition(batches):
        values = [value for batch in batches for value in batch["id"].to_pylist()]
        return np.arange(100) * (sum(values) / max(len(values), 1)), len(values)

    df = spark.range(0, 100, numPartitions=20).filter("id < 43")
    assert mean_over_partitions(df, fit_partition) == pytest.approx(np.arange(100) * 21)


def counting(seed: int, step: int = 1) -> str:
    start = random.Random(seed).randrange(20)
    return " ".join(f"w{(start + step * n) % 20}" for n in range(60))


def test_model_learns_word_order(spark):
    model = fit_recurrent_model(documents(spark, map(counting, range(150))))
    test_df = documents(spark, [counting(999), counting(999, -1)])
    forward, backward = score_likelihood(test_df, model).sort("doc_id").collect()
    assert forward.base_score == pytest.approx(backward.base_score)
    assert backward.score < forward.base_score < 4 * forward.score < 0


def test_counts_match_brute_force_regardless_of_word_list_size(spark):
    train_texts = [*[generate_text(n, 40) for n in range(60)], *EDGE_CASE_TEXTS[:8]] * 2
    counts = Counter(
        token for text in train_texts for token in [*lower_words(text), None]
    )
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(0, 40).upper(), generate_text(99, 300)]
        ),
        (None, "one"),
        (3, "one"),
    ]
    docs_df = with_conflicting_columns(
        create_literal_df(
            spark, [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
        ),
        ["score", "word"],
    )

    def compute_expected_row(doc_id, text):
        token_counts = [counts[token] for token in [*lower_words(text), None]]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        return doc_id, len(token_counts), sum(map(bool, token_counts)), base_score

    train_df = with_conflicting_columns(documents(spark, train_texts), ["draw"])
    small_model, large_model = (
        fit_recurrent_model(train_df, word_symbols=20, listed_words=size)
        for size in (30, 10_000)
    )
    assert (small_model.tokens, small_model.distinct_tokens) == (
        counts.total(),
        len(counts),
    )
    smoothed_rare_counts = [count + 1 for _, count in counts.most_common()[20:]]
    assert small_model.vocabulary.class_masses.sum() == sum(smoothed_rare_counts) + len(
        small_model.vocabulary.class_masses
    )
    assert_same_rows(
        score_likelihood(docs_df, small_model).drop("score"),
        [compute_expected_row(*row) for row in rows],
    )
    assert_same_rows(
        score_likelihood(docs_df, small_model), score_likelihood(docs_df, large_model)
    )


def test_handles_empty_corpus(spark):
    docs_df = documents(spark, ["some words", None])
    model = fit_recurrent_model(docs_df.limit(0))
    scored_df = score_likelihood(docs_df, model).selectExpr(
        "n_tokens", "n_known", "base_score", "score BETWEEN -20 AND 0"
    )
    assert_same_rows(scored_df, [(3, 0, 0.0, True), (1, 0, 0.0, True)])
    assert score_likelihood(docs_df.limit(0), model).isEmpty()
