"""Tests for license detection on injected notices and against brute-force template matching."""

from __future__ import annotations

from random import Random

import pytest

from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, apply_random_edits, generate_text
from tillcards.llm.license_templates import TEMPLATES
from tillcards.llm.licenses import BandingConfig, scan_licenses
from tillcards.llm.queries import document_licenses


def containment(template: str, text: str) -> float:
    width = min(len(template.split()), 5)
    template_shingles, text_shingles = (
        {*zip(*(t.split()[n:] for n in range(width)))} for t in (template, text)
    )
    return len(template_shingles & text_shingles) / len(template_shingles)


def test_each_template_matches_only_its_own_license(spark, corpus):
    rng = Random(1)
    docs = [
        (
            doc_id,
            f"é {generate_text(rng, doc_id)} {text.upper()}\n{generate_text(rng, doc_id % 9)}",
        )
        for doc_id, (_, text) in enumerate(TEMPLATES)
    ]
    actual = rows(document_licenses(spark, corpus(documents=docs)))
    assert [row[2:5] for row in actual] == [(name, name, 1) for name, _ in TEMPLATES]
    spans = [text[start:stop] for (_, text), (*_, start, stop) in zip(docs, actual)]
    assert spans == [text.upper().rstrip(".") for _, text in TEMPLATES]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_banding_finds_all_edited_copies_meeting_containment_threshold(
    table, threshold
):
    rng = Random(2)
    sizes = [1, 3, 5, 6, 9, 14, 24, 45, 200]
    templates = [
        (f"L{size}", " ".join(f"w{size}x{n}" for n in range(size))) for size in sizes
    ]
    copies = [
        apply_random_edits(rng, f"a b {text}", n % 3)
        for n in range(40)
        for _, text in templates
    ]
    texts = [f"{generate_text(rng, n % 7)} {copy}" for n, copy in enumerate(copies)]
    expected = [
        (doc_id, name, score)
        for doc_id, text in enumerate(texts)
        for name, template in templates
        if (score := containment(template, text)) >= threshold
    ]
    scanned_df = scan_licenses(
        table(enumerate(texts)), [*templates, ("none", "")], threshold
    )
    matches_df = scanned_df.selectExpr("doc_id", "inline(licenses)")
    assert rows(matches_df, "doc_id", "license", "containment") == expected
    assert len(expected) < len(texts) and sum(score < 1 for *_, score in expected) > 30


def test_notices_match_anywhere_within_but_not_across_documents(
    spark, corpus, long_text
):
    dual_notice_text = (
        f"All rights reserved. {long_text} # Released under\n# the MIT License"
    )
    docs = [
        (1, dual_notice_text),
        (2, "Released under the"),
        (3, "MIT License"),
        *EDGE_CASE_DOCUMENTS,
    ]
    licenses_df = document_licenses(spark, corpus(documents=docs))
    assert licenses_df.count() == len(docs)
    assert rows(licenses_df.dropna(), "doc_id", "licenses") == [
        (1, "All-Rights-Reserved,MIT")
    ]


def test_lower_false_negative_rate_requires_more_bands():
    baseline, strict = (
        BandingConfig.of(5, 100, 0.8, miss_rate) for miss_rate in (1e-3, 1e-9)
    )
    assert (baseline.window, baseline.stride, baseline.bands, strict.bands) == (
        8,
        4,
        16,
        47,
    )
