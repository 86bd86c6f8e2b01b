"""Test the pipeline on injected test cases, and every query on empty tables."""

from __future__ import annotations

import re
from random import Random

import pytest

import corpus_pipeline
from tests.compare import get_physical_plan, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    apply_random_edits,
    generate_text,
)
from tillcards.llm import queries
from tillcards.llm.chat import compute_chat_digests, format_chats
from tillcards.llm.corpus import read_table
from tillcards.llm.fingerprints import fingerprint
from tillcards.session import materialize_temp_table


def digests(spark, folder):
    return compute_chat_digests(
        format_chats(read_table(spark, folder, "conversations"))
    )


def fingerprints(spark, folder):
    return read_table(spark, folder, "documents").select(fingerprint("text"))


NATIVE_QUERIES = [
    queries.source_mix,
    queries.benchmark_overlap,
    queries.document_shards,
    digests,
]
NON_NATIVE_QUERIES = [
    queries.document_languages,
    queries.document_licenses,
    queries.near_duplicate_groups,
    queries.document_quality,
    queries.document_likelihoods,
    fingerprints,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", NATIVE_QUERIES + NON_NATIVE_QUERIES)
def test_empty_tables_return_empty_result(spark, corpus, query):
    result = query(spark, corpus())
    assert query in NON_NATIVE_QUERIES or not re.search(
        "Python|Arrow|Pandas", get_physical_plan(result)
    )
    assert result.collect() == []


def test_each_stage_filters_expected_documents(spark, corpus):
    rng = Random(1)
    question = generate_text(rng, 25)
    languages = enumerate([*SYLLABLES] * 40)
    clean_docs = [
        (n, generate_text(rng, 200, lang), lang, f"source {n % 7 // 5}")
        for n, lang in languages
    ]
    injected_docs = [
        (201, clean_docs[0][1], "north"),
        (202, apply_random_edits(rng, clean_docs[3][1], 2), "north"),
        (203, f"{generate_text(rng, 90)} {question} {generate_text(rng, 90)}", "north"),
    ]
    folder = corpus(
        documents=clean_docs + injected_docs + EDGE_CASE_DOCUMENTS,
        benchmark=[(1, question)],
    )

    docs_df, ids_by_stage = read_table(spark, folder, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = materialize_temp_table(stage(spark, docs_df, folder))
        assert stage_df.dtypes == docs_df.dtypes
        docs_df = stage_df
        ids_by_stage.append([doc_id for (doc_id,) in rows(docs_df, "doc_id")])
    assert ids_by_stage[0] == [None, -6, -6, -5, -5, *range(120), 201, 202, 203]
    assert ids_by_stage[1] == [None, -6, -6, -5, *range(120), 203]
    assert ids_by_stage[2] == ids_by_stage[1][:-1]
    assert set(ids_by_stage[3]) < set(ids_by_stage[2]) and len(ids_by_stage[3]) > len(
        set(ids_by_stage[3])
    )

    sharded_df = corpus_pipeline.run(spark, folder)
    assert rows(sharded_df, "doc_id", "text") == rows(docs_df, "doc_id", "text")
    assert len(set(rows(sharded_df, "shard", "position"))) == len(ids_by_stage[3])


def test_cli_partitions_output_by_shard(spark, corpus, output):
    rng = Random(2)
    docs = [(doc_id, generate_text(rng, 50), "north") for doc_id in range(200)]
    corpus_pipeline.main([corpus(documents=docs), output])
    assert set(rows(spark.read.parquet(output), "shard")) == {
        (n,) for n in range(queries.NUM_SHARDS)
    }
