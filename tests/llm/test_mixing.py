"""Tests for source mixing against the Poisson distribution and the target weights."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS
from tillcards.llm.mixing import compute_source_rates, poisson_quantile, source_rates

SOURCES = ["web"] * 9000 + ["books"] * 900 + [None] * 100


@pytest.fixture(scope="module")
def docs(table):
    return table(
        [(doc_id, "text", "north", source) for doc_id, source in enumerate(SOURCES)]
    )


def test_poisson_quantile_inverts_cdf_including_large_means(spark):
    def quantile(probability: float, mean: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(9000)
        )
        return sum(cdf < probability for cdf in accumulate(pmf))

    cases = [
        (p, mean)
        for p in (1e-9, 0.3, 0.5, 0.999999)
        for mean in (0.01, 1.0, 7.5, 5000.0)
    ]
    input_df = spark.createDataFrame([*cases, (0.9, 0.0)], "p double, mean double")
    result_df = input_df.withColumn("count", poisson_quantile(col("p"), col("mean")))
    assert rows(result_df) == sorted(
        [*((*case, quantile(*case)) for case in cases), (0.9, 0, 0)]
    )


def test_source_proportions_match_weights_throughout_output(docs):
    mixed = compute_source_rates(
        docs, {"web": 2, "books": 1, None: 1, "absent": 9}, epochs=2
    ).collect()
    assert len(mixed) == pytest.approx(20_000, rel=0.02)
    for segment in (mixed[:4000], mixed[-4000:]):
        counts = Counter(row.source for row in segment)
        assert counts == pytest.approx(
            {"web": 2000, "books": 1000, None: 1000}, rel=0.1
        )
    expected_copies = {
        (row.doc_id, copy) for row in mixed for copy in range(row.copies)
    }
    assert sorted((row.doc_id, row.copy) for row in mixed) == sorted(expected_copies)


def test_mix_depends_on_seed_but_not_partitioning(docs):
    def collect_mix(df, seed):
        return compute_source_rates(df, seed=seed).select("doc_id", "copy").collect()

    assert (
        collect_mix(docs, 1)
        == collect_mix(docs.repartition(5), 1)
        != collect_mix(docs, 2)
    )


def test_default_weights_upsample_small_sources_and_skip_empty_ones(table):
    input_df = table(
        [(1, "x" * 81, None, "a"), (2, "x" * 9, None, "b"), (3, None, None, "c")]
    )
    assert rows(source_rates(input_df, exponent=0.5)) == [
        ("a", 81, 0.75, pytest.approx(5 / 6)),
        ("b", 9, 0.25, 2.5),
        ("c", 0, 0, 0),
    ]
    with pytest.raises(ValueError, match="not negative"):
        source_rates(input_df, {"a": -1})


def test_single_document_can_be_upsampled_to_full_epoch(docs, table):
    input_df = docs.union(table([(-1, "text", None, "tiny")]))
    copies = rows(compute_source_rates(input_df, {"tiny": 1}), "doc_id", "copy")
    assert len(copies) == pytest.approx(10_001, rel=0.04)
    assert copies == [(-1, copy) for copy in range(len(copies))]


def test_edge_case_rows_pass_through_unchanged(table):
    input_df = table(EDGE_CASE_DOCUMENTS)
    mixed_df = compute_source_rates(input_df, epochs=40, size=lit(1), show_draws=False)
    assert mixed_df.dtypes == input_df.dtypes and set(mixed_df.collect()) == set(
        input_df.collect()
    )


def test_duplicate_rows_are_sampled_independently_to_meet_target_weight(table):
    web_rows = [(doc_id, "some text", "en", "web") for doc_id in range(4000)]
    docs = table(web_rows + [(None, "same text", "en", "copies")] * 2000)
    weights = {"web": 0.5, "copies": 0.5}
    mixed = compute_source_rates(docs.repartition(5), weights).collect()
    assert sum(row.source == "copies" for row in mixed) / len(mixed) == pytest.approx(
        0.5, abs=0.03
    )
    assert len({row.shuffle_key for row in mixed}) == len(mixed)
    assert compute_source_rates(docs.repartition(2), weights).collect() == mixed
