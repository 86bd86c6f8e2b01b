"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from fractions import Fraction
from random import Random

import pytest

from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    apply_random_edits,
    generate_text,
)
from tillcards.llm import cells, shingle_sets
from tillcards.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from tillcards.llm.jaccard import (
    choose_size_boundary,
    drop_near_duplicates,
    find_similarity_groups,
)
from tillcards.llm.queries import near_duplicate_groups


@pytest.fixture(scope="module")
def docs():
    """Build clusters and chains of near duplicates of varying length, some sharing a passage."""
    rng = Random(1)
    shared_passage, texts = generate_text(rng, 30), []
    for size in (4, 5, 6, 8, 12, 20, 40, 80, 160, 400):
        original = variant = generate_text(rng, size)
        texts += [apply_random_edits(rng, original, n % 3) for n in range(12)]
        texts += [
            variant := apply_random_edits(rng, f"{variant} {generate_text(rng, 1)}", 1)
            for _ in range(8)
        ]
        texts += [f"{original} number{n}" for n in range(3)]
        texts += [
            f"{shared_passage} {original}",
            original.upper(),
            generate_text(rng, size),
        ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(60)]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCUMENTS]


def brute_force_similarity_groups(
    docs: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    doc_shingles = []
    for _, text, *_ in docs:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        doc_shingles.append({tuple(words[start : start + width]) for start in starts})
    neighbors = [
        {
            n
            for n, b in enumerate(doc_shingles)
            if a and len(a & b) >= threshold * len(a | b)
        }
        for a in doc_shingles
    ]
    expected = []
    for index, (doc_id, *_) in enumerate(docs):
        component, frontier = set(), {index}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbors[member] for member in frontier)) - component
            )
        min_id = min({docs[member][0] for member in component} - {None}, default=None)
        expected.append(
            (doc_id, len(doc_shingles[index]), min_id, len(neighbors[index] - {index}))
        )
    return expected


def test_query_matches_reference_sql(spark, corpus, docs):
    corpus_dir = corpus(documents=docs)
    assert_matches_sql(
        near_duplicate_groups(spark, corpus_dir), corpus_dir, NEAR_DUPLICATE_GROUPS_SQL
    )


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"),
    [(5, "0.8", 0), (5, "0.8", 10**9), (2, "0.5", 20)],
)
def test_all_candidate_strategies_match_brute_force(
    table, docs, monkeypatch, width, threshold, boundary
):
    monkeypatch.setattr(cells, "CELL_SETS", 2)
    monkeypatch.setattr(shingle_sets, "MAX_COMMON", 50)
    # Simulate inputs that are too large to broadcast.
    monkeypatch.setattr("tillcards.operators.joins.BROADCAST_BYTES", -1)
    groups_df = find_similarity_groups(
        table(docs).repartition(3), width, float(threshold), boundary
    )
    assert_same_rows(
        groups_df.collect(),
        brute_force_similarity_groups(docs, width, Fraction(threshold)),
    )


def test_long_text_is_compared_in_full_and_threshold_is_inclusive(table, long_text):
    short_texts = [
        " ".join(f"w{n}" for n in range(num_words)) for num_words in (24, 20, 16)
    ]
    different_ending = long_text[: len(long_text) * 4 // 5] + generate_text(
        Random(5), 50_000, "east"
    )
    texts = [long_text, f"{long_text} more", different_ending, *short_texts]
    actual = rows(
        find_similarity_groups(table(enumerate(texts))), "doc_id", "component_id"
    )
    assert actual == [(0, 0), (1, 0), (2, 2), (3, 3), (4, 3), (5, 5)]


class TestLargeFamilies:
    """Thousands of variants of one text should not require any cell-to-cell comparison."""

    @pytest.fixture(autouse=True)
    def nothing_is_compared(self, monkeypatch):
        def assert_no_candidates(candidates, *args):
            assert candidates.isEmpty()
            return cells.verified_links(candidates, *args)

        monkeypatch.setattr(cells, "CELL_SETS", 30)
        monkeypatch.setattr(
            "tillcards.llm.jaccard.verified_links", assert_no_candidates
        )

    def copies(self, num_edits: int) -> list[tuple]:
        rng = Random(6)
        original = generate_text(rng, 300)
        return [
            *enumerate(
                [
                    original,
                    *(
                        apply_random_edits(rng, original, num_edits)
                        for _ in range(3000)
                    ),
                ]
            )
        ]

    def test_lightly_edited_copies_are_fully_connected(self, table):
        groups_df = find_similarity_groups(table(self.copies(2)))
        assert rows(groups_df, "component_id", "n_links") == [(0, 3000)] * 3001

    def test_less_similar_copies_are_grouped_transitively_via_original(self, table):
        assert rows(drop_near_duplicates(table(self.copies(5))), "doc_id") == [(0,)]

    def test_templated_pages_below_threshold_are_not_linked(self, table):
        rng = Random(7)
        template = generate_text(rng, 300)
        pages = [f"{template} {generate_text(rng, 45 + n % 25)}" for n in range(3000)]
        assert (
            rows(find_similarity_groups(table(enumerate(pages))), "n_links")
            == [(0,)] * 3000
        )


def test_deduplication_keeps_one_unchanged_row_per_group(table, docs, monkeypatch):
    monkeypatch.setattr(cells, "CELL_SETS", 5)
    groups = brute_force_similarity_groups(docs, 5, Fraction("0.8"))
    expected = {
        doc for doc, (doc_id, _, min_id, _) in zip(docs, groups) if doc_id == min_id
    }
    assert_same_rows(
        drop_near_duplicates(table(docs)).collect(), table(expected).collect()
    )


def test_size_boundary_minimizes_total_cost():
    assert (
        choose_size_boundary([(64, 900, 10), (4, 1, 9), (8, 7, 5), (16, 10, 30)]) == 16
    )
    assert choose_size_boundary([(4, 9, 1)]) == choose_size_boundary([]) == 0
