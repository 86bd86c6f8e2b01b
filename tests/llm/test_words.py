"""Test the array helpers against plain Python reference implementations."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import get_physical_plan, rows
from tillcards.llm import corpus
from tillcards.llm.words import NOT_ALPHANUMERIC, HashIndex, TokenizedTexts, iter_chunks

TEXTS = st.lists(
    st.none() | st.text("aAbZ9 \t\n\0,éÉ\xa0\U0001f600", max_size=40), max_size=8
)


@settings(deadline=None)
@given(TEXTS)
def test_tokens_match_regex_and_never_span_texts(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    tokens_by_pattern = {
        rb"\S+": TokenizedTexts.of(sliced),
        rb"[a-z0-9\x80-\xff]+": TokenizedTexts.of(sliced, NOT_ALPHANUMERIC),
    }
    for pattern, tokens in tokens_by_pattern.items():
        matches_by_text = [
            re.findall(pattern, (text or "").encode().lower()) for text in texts
        ]
        expected = [
            (index, token)
            for index, matches in enumerate(matches_by_text)
            for token in matches
        ]
        assert [*zip(tokens.owners().tolist(), tokens.values().to_pylist())] == expected


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_iff_tokens_are_equal(texts):
    similar_texts = "a" * 8 + "b" * 8, "b" * 8 + "a" * 8, "a\0", "\0a", "a"
    tokens = TokenizedTexts.of(pa.array([*texts, *similar_texts], pa.string()))
    values = tokens.values().to_pylist()
    hashes = tokens.hashes().tolist()
    assert len({*values}) == len({*hashes}) == len({*zip(values, hashes)})


@settings(deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_chunking_never_splits_a_text(texts, byte_limit):
    chunks = [
        chunk.to_pylist()
        for chunk in iter_chunks(pa.array(texts, pa.string()), byte_limit)
    ]
    assert sum(chunks, []) == texts
    assert all(
        sum(len((text or "").encode()) for text in chunk[:-1]) < byte_limit
        for chunk in chunks
    )


@settings(deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_hash_index_matches_only_indexed_hashes(indexed_hashes, other_hashes):
    sorted_hashes = np.array(sorted(indexed_hashes), np.uint64)
    probes = np.array([*other_hashes, *indexed_hashes], np.uint64)
    probe_positions, index_positions = HashIndex(sorted_hashes).matches(probes)
    assert probe_positions.tolist() == [
        n for n, value in enumerate(probes.tolist()) if value in indexed_hashes
    ]
    assert (sorted_hashes[index_positions] == probes[probe_positions]).all()


def test_broadcast_hint_applies_only_within_size_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for row_bytes, expect_broadcast in [
        (0, True),
        (corpus.BROADCAST_BYTES // 10, False),
    ]:
        right_df = corpus.broadcast_if_small(session.range(10), row_bytes)
        assert (
            "Broadcast" in get_physical_plan(session.range(5).join(right_df, "id"))
        ) == expect_broadcast


def test_top_k_by_count_never_exceeds_limit(spark):
    counts_df = spark.createDataFrame([(1,)] * 5 + [(9,), (90,)], "count long")
    result_sizes = [
        len(rows(corpus.top_k_by_count(counts_df, limit))) for limit in (0, 1, 6, 7)
    ]
    assert result_sizes == [0, 1, 2, 7]
