"""Tests for the GRU language model against a reference implementation and on held-out texts."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace
from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, SYLLABLES, generate_text
from tillcards.llm import gru
from tillcards.llm.gru import END, Gru
from tillcards.llm.language_model import score_texts, train_language_model
from tillcards.llm.queries import document_likelihoods


@pytest.fixture
def network():
    """Return a GRU with a nine-token vocabulary and random double-precision weights."""
    untrained = Gru.from_counts(np.ones(9), classes=3, hidden=4, seed=0)
    return replace(
        untrained, flat=np.random.default_rng(1).normal(size=len(untrained.flat))
    )


def log_likelihood(network: Gru, tokens: list[int]) -> float:
    """Compute the log-likelihood token by token from the full distribution over the vocabulary."""
    weights = network.weights()
    state = np.zeros(network.hidden)
    total = 0.0
    for prev_token, token in zip([END, *tokens], tokens):
        input_proj = (
            weights.from_input @ weights.embedding[:, prev_token]
            + weights.gate_bias[:, 0]
        )
        input_proj = input_proj.reshape(3, -1)
        state_proj = (weights.from_state @ state).reshape(3, -1)
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_exp = np.exp(weights.to_class @ [*state, 1])
        member_exp = np.exp(weights.to_member @ [*state, 1]).T
        total += math.log(
            (class_exp / class_exp.sum() * member_exp / member_exp.sum(axis=0)).ravel()[
                token
            ]
        )
    return total


def test_hidden_state_carries_across_windows_and_resets_between_texts(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "WINDOW", 3)
    monkeypatch.setattr(gru, "MAX_COLUMNS", 4)
    rng = Random(1)
    sequences = [
        [*rng.choices(range(1, 9), k=size), END]
        for size in (5, 0, 200, 1, 13, 13, 2, 40)
    ]
    expected = [log_likelihood(network, tokens) for tokens in sequences]
    assert network.log_likelihoods(np.concatenate(sequences)) == pytest.approx(expected)


def test_gradient_matches_finite_differences(network):
    targets = np.array([[3, 8, END, 5, 5, END], [1, 2, 7, 7, 4, END]])

    def loss(params: np.ndarray) -> float:
        return (
            -replace(network, flat=params).log_likelihoods(targets.ravel()).sum()
            / targets.size
        )

    steps = 1e-6 * np.eye(len(network.flat))
    expected = [
        (loss(network.flat + step) - loss(network.flat - step)) / 2e-6 for step in steps
    ]
    gradient, _ = network.gradient(np.roll(targets, 1).T, targets.T, np.ones((4, 2)))
    assert gradient == pytest.approx(expected, abs=1e-7)


def test_counts_and_base_scores_are_exact(spark, corpus, long_text):
    rng = Random(2)
    docs = [
        *((n, generate_text(rng, n, "east")) for n in range(60)),
        (99, long_text),
        *EDGE_CASE_DOCUMENTS,
    ]
    tokenized = [
        (doc[0], doc[0] is not None and crc32(b"%d" % doc[0]) % 7 == 2, [*words, None])
        for doc in docs
        for words in [(doc[1] or "").encode().lower().split()]
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    total = counts.total() + len(counts) + 1
    expected = [
        (
            *(doc_id, held_out, len(tokens), sum(token in counts for token in tokens)),
            *(
                counts.total(),
                sum(math.log10((counts[token] + 1) / total) for token in tokens),
            ),
        )
        for doc_id, held_out, tokens in tokenized
    ]
    actual = document_likelihoods(spark, corpus(documents=docs)).collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(-math.inf < row.score < 0 for row in actual)


def test_context_improves_held_out_scores_regardless_of_in_memory_word_limit(table):
    rng = Random(3)

    def make_text(language: str) -> str:
        return " ".join(f"one two {generate_text(rng, 4, language)}" for _ in range(20))

    texts = [make_text(language) for language in [*SYLLABLES] * 110]
    model = train_language_model(table(enumerate(texts[30:])).repartition(2))
    swapped = [text.replace("one two", "two one") for text in texts[:30]]
    held_out_df = table(enumerate(texts[:30] + swapped))
    scores = rows(score_texts(held_out_df, model))
    for (*_, base_score, score), (*_, swapped_score) in zip(scores[:30], scores[30:]):
        assert score > 0.85 * base_score and score > swapped_score + 10
    assert_same_rows(rows(score_texts(held_out_df, model, held_words=3)), scores)
