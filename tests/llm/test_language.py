"""Tests for language identification against a Python reference and on held-out texts."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, SYLLABLES, generate_text
from tillcards.llm.language import identify_language, filter_by_language, learn_profiles
from tillcards.llm.queries import document_languages


def make_labelled_docs(docs_per_language: int) -> list[tuple]:
    rng = Random(1)
    languages = [*SYLLABLES] * docs_per_language
    return [
        (n, generate_text(rng, 5 + n % 40, lang), lang)
        for n, lang in enumerate(languages)
    ]


def top_ngrams(texts: list[str | None], size: int) -> list[str]:
    counts = Counter()
    for text in texts:
        words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
        padded = f" {' '.join(words)} " if words else ""
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_predictions_match_reference_out_of_place_distance(table, long_text):
    docs = [
        *make_labelled_docs(8),
        *EDGE_CASE_DOCUMENTS,
        (900, f"{long_text} {'ß' * 99_000}", "east"),
    ]
    profiles = {
        lang: top_ngrams([doc[1] for doc in docs if doc[2] == lang], 150)
        for lang in SYLLABLES
    }

    def predict_language(text: str | None) -> tuple[str, float]:
        if not (doc_ngrams := top_ngrams([text], 60)):
            return "und", 0.0
        distance, lang = min(
            (
                sum(
                    abs(n - profile.index(g)) if g in profile else 150
                    for n, g in enumerate(doc_ngrams)
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        return lang, 1 - distance / (150 * len(doc_ngrams))

    input_df = table(docs).repartition(3)
    predictions_df = identify_language(
        input_df, learn_profiles(input_df, size=150), document_size=60
    )
    expected = [(doc[0], *predict_language(doc[1])) for doc in docs]
    assert_same_rows(rows(predictions_df, "doc_id", "lang_pred", "score"), expected)


def test_held_out_texts_are_classified_without_label_leakage(spark, corpus):
    docs = make_labelled_docs(60)
    predictions = rows(document_languages(spark, corpus(documents=docs)))
    held_out_ids = {doc_id for doc_id, held_out, *_ in predictions if held_out}
    assert len(held_out_ids) > 30 and [row[2] for row in predictions] == [
        doc[2] for doc in docs
    ]
    mislabelled = [
        (n, text, "wrong" if n in held_out_ids else lang) for n, text, lang in docs
    ]
    assert rows(document_languages(spark, corpus(documents=mislabelled))) == predictions


def test_ties_break_alphabetically_and_empty_profiles_give_undetermined(table):
    docs = table([(1, "same words", "b"), (2, "same words", "a")])
    assert (
        rows(identify_language(docs, learn_profiles(docs)), "lang_pred") == [("a",)] * 2
    )
    assert rows(identify_language(docs, {}), "lang_pred", "score") == [("und", 0)] * 2
    with pytest.raises(ValueError, match="more than 1 languages"):
        learn_profiles(docs, max_languages=1)


def test_filter_drops_unknown_scripts_and_preserves_valid_rows(table):
    valid_docs = make_labelled_docs(20)
    docs = table([*valid_docs, (-1, None), (-2, "1 + 2"), (-3, "ни одной")])
    profiles = learn_profiles(docs)
    assert rows(filter_by_language(docs, profiles)) == rows(table(valid_docs))
    assert set(rows(filter_by_language(docs, profiles, ["east"]), "lang")) == {
        ("east",)
    }
