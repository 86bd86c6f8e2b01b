"""Test shard assignment, row positions and shard map versioning."""

from __future__ import annotations

from collections import Counter
from random import Random
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text
from tillcards.llm.queries import document_shards
from tillcards.llm.sharding import (
    load_shard_map,
    rebalance,
    shard_documents,
    write_shards,
)


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    return [generate_text(rng, rng.randint(3, 60)) for _ in range(3000)]


def shard_skew_ratio(sharded_df) -> float:
    sizes = [size for _, size in sharded_df.groupBy("shard").sum("size").collect()]
    return max(sizes) / min(sizes)


def test_assigns_unique_slots_and_colocates_identical_texts(spark, corpus, texts):
    docs = [*enumerate(texts + texts[:50]), *EDGE_CASE_DOCUMENTS]
    sharded_df = document_shards(spark, corpus(documents=docs))
    encoded = [(doc[0], (doc[1] or "").encode()) for doc in docs]
    expected = [(doc_id, len(data) + 8, crc32(data)) for doc_id, data in encoded]
    assert_same_rows(rows(sharded_df, "doc_id", "size", "text_crc32"), expected)
    assignments = rows(sharded_df, "shard", "slot")
    counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(24) for slot in range(counts[shard])
    ]
    assert len(set(rows(sharded_df, "text_crc32", "shard"))) == len(
        {row[2] for row in expected}
    )
    assert shard_skew_ratio(sharded_df) < 1.01


def test_redistributes_duplicates_exceeding_shard_size(table, texts, output):
    docs_df = table(enumerate(texts + [texts[0]] * 1500))
    assert shard_skew_ratio(shard_documents(docs_df, 24, output)) < 1.01


def test_redistributes_duplicates_exceeding_task_size(
    table, texts, output, monkeypatch
):
    monkeypatch.setattr("tillcards.llm.sharding.TASK_BYTES", 5000)
    sharded_df = shard_documents(table(enumerate(texts + ["copy"] * 500)), 2, output)
    assert len(set(rows(sharded_df.filter("text = 'copy'"), "virtual_slot"))) > 400


@pytest.mark.parametrize("doc_id", [7, None])
def test_handles_skew_when_one_third_of_rows_are_identical(
    spark, table, texts, output, doc_id
):
    input_rows = [*enumerate(texts), *[(doc_id, texts[7])] * 1500]
    docs_df = table(input_rows).selectExpr(
        "*", "'own' AS repeat", "'own' AS task", "-1 AS virtual_slot"
    )
    sharded_df = shard_documents(docs_df.repartition(5), 24, output)
    assert shard_skew_ratio(sharded_df) < 1.01
    assignments = rows(
        sharded_df, "shard", "position", "doc_id", "text", "repeat", "task"
    )
    assert Counter(row[2:] for row in assignments) == Counter(
        (*row, "own", "own") for row in input_rows
    )
    counts = Counter(row[0] for row in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, pos) for shard in range(24) for pos in range(counts[shard])
    ]

    rerun_df = shard_documents(docs_df.repartition(3), 24, output)
    assert (
        rows(rerun_df, "shard", "position", "doc_id", "text", "repeat", "task")
        == assignments
    )
    assert load_shard_map(spark, output).version == 1


def test_adding_shard_moves_few_rows_and_increments_map_version(
    spark, table, texts, output
):
    docs_df = table(enumerate(texts))
    before = rows(shard_documents(docs_df, 10, output), "doc_id", "shard", "position")
    rerun_df = shard_documents(docs_df.repartition(3), 10, output)
    assert rows(rerun_df, "doc_id", "shard", "position") == before
    assert load_shard_map(spark, output).version == 1

    resharded_df = shard_documents(docs_df, 11, output)
    moved_count = sum(
        old[1] != new[1]
        for old, new in zip(before, rows(resharded_df, "doc_id", "shard"))
    )
    assert 0 < moved_count < len(texts) / 10 and shard_skew_ratio(resharded_df) < 1.01
    assert [
        load_shard_map(spark, output, version).shards for version in (1, 2, None)
    ] == [10, 11, 11]


def test_writes_shards_sorted_by_position(spark, table, texts, output):
    write_shards(
        shard_documents(table(enumerate(texts)), 3, f"{output}/map"), f"{output}/shards"
    )
    stored_df = spark.read.parquet(f"{output}/shards")
    assert rows(stored_df, "doc_id", "text") == [*enumerate(texts)]
    positions = (
        spark.read.parquet(stored_df.inputFiles()[0]).select("position").collect()
    )
    assert positions == sorted(positions)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(-1, 6), st.integers(0, 99)), min_size=1),
    st.integers(1, 5),
)
def test_rebalanced_load_exceeds_mean_by_at_most_one_slot(slots, num_shards):
    assignments, sizes = zip(*slots)
    loads = [0] * num_shards
    for shard, size in zip(rebalance(assignments, sizes, num_shards), sizes):
        assert 0 <= shard < num_shards
        loads[shard] += size
    assert max(loads) <= sum(sizes) / num_shards + max(sizes)
