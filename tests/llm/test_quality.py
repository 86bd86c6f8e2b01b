"""Test the attention model's gradient and its accuracy on held-out documents."""

from __future__ import annotations

from dataclasses import replace
from random import Random

import numpy as np
import pytest

from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text
from tillcards.llm.attention import GatedAttention
from tillcards.llm.quality import fit_quality_model, score_quality
from tillcards.llm.queries import document_quality

# Short synthetic spam suffix appended to low-quality documents.
SPAM_TEXT = " BUY!! NOW!! $$$" * 25


@pytest.fixture(scope="module")
def docs():
    rng = Random(1)
    return [
        (n, generate_text(rng, rng.randint(50, 900)) + SPAM_TEXT * (n % 3 == 0))
        for n in range(240)
    ]


@pytest.fixture(scope="module")
def labels(docs):
    return [(doc_id, int(SPAM_TEXT not in text)) for doc_id, text in docs]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    instances = rng.normal(size=(9, 4))
    offsets = np.array([0, 1, 5, 9])
    labels = np.eye(3)[1]
    model = GatedAttention.fit(instances, offsets, labels, steps=3, seed=0)
    model = replace(model, flat=model.flat.astype(np.float64))

    def loss(params: np.ndarray) -> float:
        probabilities, _ = replace(model, flat=params).predict(instances, offsets)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    steps = 1e-6 * np.eye(len(model.flat))
    numerical_gradient = [
        (loss(model.flat + step) - loss(model.flat - step)) / 2e-6 for step in steps
    ]
    assert model.gradient(instances, offsets, labels) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, corpus, docs, labels
):
    predictions = rows(document_quality(spark, corpus(documents=docs, labels=labels)))
    held_out_ids = {doc_id for doc_id, held_out, *_ in predictions if held_out}
    assert (
        len(held_out_ids) > 40 and [(row[0], row[3]) for row in predictions] == labels
    )
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out_ids)) for doc_id, label in labels
    ]
    assert (
        rows(document_quality(spark, corpus(documents=docs, labels=flipped_labels)))
        == predictions
    )


def test_attention_locates_spam_at_end_of_long_text(table, docs, labels, long_text):
    model = fit_quality_model(table(docs), table(labels, "labels"), max_documents=150)
    (prediction,) = score_quality(table([(1, long_text + SPAM_TEXT)]), model).collect()
    assert (
        prediction.n_passages > 4000
        and prediction.key_passage >= prediction.n_passages - 2
    )


def test_handles_conflicting_invalid_and_missing_labels(table):
    docs_df = table(EDGE_CASE_DOCUMENTS)
    labels_df = table(
        [(None, 1), (-4, None), (-5, 0), (-5, 1), (-1, 0), (99, 1)], "labels"
    )
    scores = dict(
        rows(
            score_quality(docs_df, fit_quality_model(docs_df, labels_df)),
            "doc_id",
            "score",
        )
    )
    assert (
        scores[-1] == pytest.approx(scores[-2])
        and scores[-1] < 0.05
        and 0.4 < scores[-5] < 0.6
    )
    untrained_model = fit_quality_model(docs_df, table([], "labels"))
    assert rows(score_quality(docs_df, untrained_model), "score") == [(0.5,)] * len(
        EDGE_CASE_DOCUMENTS
    )
