"""Pipeline that cleans, deduplicates, mixes and shards a `documents` table into training data.

Each stage consumes the full output of the previous one. Stage output is materialized to shared
storage and read back, so recovery from a lost executor never recomputes earlier stages.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcards.llm.corpus import read_table
from tillcards.llm.decontamination import drop_contaminated
from tillcards.llm.jaccard import drop_near_duplicates
from tillcards.llm.language import filter_by_language, learn_profiles
from tillcards.llm.mixing import compute_source_rates
from tillcards.llm.queries import NUM_SHARDS
from tillcards.llm.sharding import shard_documents, write_shards
from tillcards.session import (
    build_session,
    drop_temp_tables,
    resolve_output_dir,
    materialize_temp_table,
)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text matches none of the languages labelled in the corpus."""
    return filter_by_language(docs, learn_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, with replacement, at the target source weights."""
    return compute_source_rates(docs, show_draws=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a position within that shard."""
    return shard_documents(docs, NUM_SHARDS, resolve_output_dir(spark))


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `<sf_dir>/documents.parquet`.

    The first stage drops null and empty texts, and the second drops duplicate rows. Null ids,
    languages and sources are kept. Extra columns are passed through, but the last stage overwrites
    any that collide with its output columns. Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_temp_table(stage(spark, docs, sf_dir))
        drop_temp_tables(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the output shards."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, mix and shard a corpus."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="a new folder for the result")
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.corpus), args.shards)


if __name__ == "__main__":
    main()
