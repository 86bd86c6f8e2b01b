"""Queries that run each text operator with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `conversations` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
)

from tillcards.llm.corpus import held_out, read_table, text_or_empty
from tillcards.llm.decontamination import measure_contamination
from tillcards.llm.jaccard import find_similarity_groups
from tillcards.llm.language import identify_language, learn_profiles
from tillcards.llm.language_model import score_texts, train_language_model
from tillcards.llm.licenses import scan_licenses
from tillcards.llm.mixing import compute_source_rates
from tillcards.llm.quality import fit_quality_model, score_quality
from tillcards.llm.sharding import shard_documents
from tillcards.session import resolve_output_dir

CLASSIFIER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
QUALITY_THRESHOLD = 0.7
NUM_SHARDS = 24


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles learned from the training split."""
    docs = read_table(spark, folder, "documents")
    is_held_out = held_out(CLASSIFIER_FOLDS)
    predictions = identify_language(docs, learn_profiles(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licenses and the span of its best match (null if none)."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    best_match = get("licenses", 0)
    return scanned.select(
        "doc_id",
        size("licenses").alias("n_licenses"),
        array_join(sort_array("licenses.license"), ",").alias("licenses"),
        *(
            best_match[name].alias(name)
            for name in ("license", "containment", "start", "stop")
        ),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Build one shuffled epoch of the documents, upweighting small sources."""
    return compute_source_rates(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    docs = read_table(spark, folder, "documents")
    return find_similarity_groups(docs, shingle_words=4, threshold=0.85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality using a model fitted on the training split's labels."""
    docs = read_table(spark, folder, "documents")
    is_held_out = held_out(CLASSIFIER_FOLDS)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "n_passages",
        "key_passage",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, its position in the shard (`slot`) and a text checksum.

    `law` names the balancing strategy: shards are roughly equal in bytes. `grown_shard` is null
    because the assignment after adding a shard depends on the shard map, not just the document.
    """
    docs = read_table(spark, folder, "documents")
    checksummed = docs.withColumn("text_crc32", crc32(text_or_empty().cast("binary")))
    return shard_documents(checksummed, NUM_SHARDS, resolve_output_dir(spark)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a language model fitted on the training split."""
    docs = read_table(spark, folder, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item IDs."""
    docs = read_table(spark, folder, "documents")
    items = read_table(spark, folder, "benchmark")
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return measure_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
