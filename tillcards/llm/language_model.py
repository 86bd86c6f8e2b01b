"""Document scoring with a recurrent language model trained on the corpus.

A token is a word (split on ASCII whitespace, with A-Z lowercased) or the end-of-text marker. The
network predicts symbols: each of the most frequent words has its own, and the rest are hashed into
shared buckets by word shape. Within a symbol, probability is distributed by exact corpus counts
with add-one smoothing, which also covers unseen words. The probabilities sum to 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from tillcards.llm.corpus import top_k_by_count
from tillcards.llm.gru import END, Gru
from tillcards.llm.words import (
    TokenizedTexts,
    iter_chunks,
    splitmix64,
    lengths_to_offsets,
)
from tillcards.session import materialize_temp_table

# Bytes of text a task processes per hash table when counting or looking up words.
CHUNK_BYTES = 12 << 20

# Limits on the per-task word count cache (entries, bytes per word). Cache misses use a join.
MAX_CACHED_WORDS = 1 << 20
MAX_CACHED_WORD_LENGTH = 64

# (exclusive end of the document hash bucket range, learning rate) for each training phase.
TRAINING_PHASES = ((1, 0.03), (3, 0.02), (8, 0.015), (16, 0.01))
TOKENS_PER_TASK = 2_000_000

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to symbol IDs: `END`, then `shapes` shared buckets, then the `shortlist`."""

    shapes: int
    shortlist: pa.Array

    def encode(self, words: TokenizedTexts) -> np.ndarray:
        """Return the symbol ID of each word."""
        indices = pc.index_in(words.values(), self.shortlist).fill_null(-1).to_numpy()
        symbols = (
            np.where(
                indices < 0,
                _hash_word_shapes(words, self.shapes),
                self.shapes + indices,
            )
            + 1
        )
        return symbols.astype(np.min_scalar_type(self.shapes + len(self.shortlist)))


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the materialized `counts` (`word, count`) of all training words.

    `masses` holds the sum of the add-one smoothed word counts for each symbol.
    """

    network: Gru
    vocabulary: Vocabulary
    masses: np.ndarray
    counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame, hidden_size: int = 16, n_classes: int = 32, seed: int = 0
) -> LanguageModel:
    """Count the words in `text` and train the network for one epoch.

    Training runs in phases over disjoint subsets of the documents. In each phase, every task
    trains a replica on its partition and the replicas are averaged, weighted by token count, so a
    failed task only recomputes its own partition. Null texts are treated as empty, duplicate rows
    are counted each time, and an empty input leaves the network untrained.
    """
    shapes = n_classes * n_classes // 2
    counts = materialize_temp_table(
        docs.select("text")
        .mapInArrow(
            partial(_count_words, shapes), "word binary, shape long, count long"
        )
        # Tasks have already pre-aggregated their counts, so skip the map-side combine.
        .repartition("word")
        .groupBy("word", "shape")
        .agg(F.sum("count").alias("count"))
    )
    shape_stats = counts.groupBy("shape").agg(F.sum("count"), F.count("*")).collect()
    short_words_df = counts.filter(length("word") <= MAX_CACHED_WORD_LENGTH)
    shortlist = short_words_df.orderBy(desc("count"), "word").take(
        n_classes * n_classes - shapes - 1
    )
    n_texts = docs.count()
    n_tokens = n_texts + sum(occurrences for _, occurrences, _ in shape_stats)
    n_distinct = min(n_texts, 1) + sum(n_words for _, _, n_words in shape_stats)

    masses = np.ones(n_classes * n_classes)
    masses[END] += n_texts
    for shape, occurrences, n_words in shape_stats:
        masses[1 + shape] += occurrences + n_words
    for symbol, (_, shape, count) in enumerate(shortlist, 1 + shapes):
        masses[symbol] += count
        masses[1 + shape] -= count + 1

    vocabulary = Vocabulary(
        shapes, pa.array([row.word for row in shortlist], pa.large_binary())
    )
    network = Gru.from_counts(masses, n_classes, hidden_size, seed)
    n_buckets, start = TRAINING_PHASES[-1][0], 0
    bucket = pmod(xxhash64(lit(seed), "text"), lit(n_buckets))
    for stop, learning_rate in TRAINING_PHASES:
        n_tasks = n_tokens * (stop - start) // (n_buckets * TOKENS_PER_TASK) + 1
        phase_df = (
            docs.filter(bucket.between(start, stop - 1))
            .select("text")
            .coalesce(n_tasks)
        )
        network = _train_phase(phase_df, vocabulary, network, learning_rate)
        start = stop
    return LanguageModel(
        network, vocabulary, masses, counts, n_texts, n_tokens, n_distinct
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, held_words: int = MAX_CACHED_WORDS
) -> DataFrame:
    """Compute the log-likelihood of each full text in `docs` (`doc_id, text`).

    Returns one row per input row: `doc_id`, `n_tokens`, `n_known` (tokens seen in training),
    `score` (the model's log10 probability of the text) and `base_score` (an add-one smoothed
    unigram baseline). `held_words` limits the per-task word count cache and does not affect the
    result. A null text is treated as empty and has only the end-of-text token. IDs may be null or
    duplicated, and other columns are ignored.
    """
    short_words_df = model.counts.filter(length("word") <= MAX_CACHED_WORD_LENGTH)
    cached_counts = (
        top_k_by_count(short_words_df, held_words).select("word", "count").toArrow()
    )
    scorer = _Scorer(model, cached_counts)
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long,"
        " log_counts double, log_symbols double, other_words array<binary>"
    )
    scored_df = materialize_temp_table(
        docs.select("doc_id", "text")
        .mapInArrow(scorer.score, schema)
        .withColumn("row", monotonically_increasing_id())
    )
    uncached_df = (
        scored_df.select("row", explode("other_words").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("more_known"),
            expr("sum(log10(count + 1)) AS more_log_counts"),
        )
    )
    log_counts = col("log_counts") + zeroifnull("more_log_counts")
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    return scored_df.join(uncached_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("more_known")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_symbols")).alias("score"),
    )


class _Scorer:
    """Computes partial scores within a task, using the cached word counts."""

    def __init__(self, model: LanguageModel, cached_counts: pa.Table) -> None:
        self.network = model.network
        self.vocabulary = model.vocabulary
        self.texts = model.texts
        self.log_masses = np.log10(model.masses)
        self.words = cached_counts["word"].combine_chunks().cast(pa.large_binary())
        # Append two sentinel entries: one for uncached words and one for end-of-text.
        self.symbols = np.pad(
            self.vocabulary.encode(TokenizedTexts.of(self.words)), (0, 2)
        )
        self.log_counts = np.log10(
            np.append(cached_counts["count"].to_numpy(), [0, model.texts]) + 1
        )

    def score(self, batches: Batches) -> Batches:
        """Yield the partial scores and the uncached words of each text."""
        for batch in batches:
            streams, sums, uncached = zip(
                *map(self._read, iter_chunks(batch["text"], CHUNK_BYTES))
            )
            n_tokens, n_uncached, log_counts, log_masses = map(
                np.concatenate, zip(*sums)
            )
            log_probs = self.network.log_likelihoods(
                np.concatenate(streams)
            ) / math.log(10)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": n_tokens,
                    "n_known": n_tokens - n_uncached - (self.texts == 0),
                    "log_counts": log_counts,
                    "log_symbols": log_probs - log_masses,
                    "other_words": pa.concat_arrays(uncached),
                }
            )

    def _read(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], pa.Array]:
        values, lengths = _word_values(texts)
        uncached_idx = len(self.words)
        word_offsets = lengths_to_offsets(lengths)
        offsets = lengths_to_offsets(lengths + 1)
        cache_indices = pc.index_in(values, self.words)
        uncached = values.filter(cache_indices.is_null()).combine_chunks()
        indices = np.insert(
            cache_indices.fill_null(uncached_idx).to_numpy(),
            word_offsets[1:],
            uncached_idx + 1,
        )
        stream = self.symbols[indices]
        is_uncached = indices == uncached_idx
        stream[is_uncached] = self.vocabulary.encode(TokenizedTexts.of(uncached))
        sums = [
            np.add.reduceat(is_uncached, offsets[:-1]),
            np.add.reduceat(self.log_counts[indices], offsets[:-1]),
            np.add.reduceat(self.log_masses[stream], offsets[:-1]),
        ]
        uncached_by_text = pa.LargeListArray.from_arrays(
            lengths_to_offsets(sums[0]), uncached
        )
        return (
            stream,
            [np.diff(offsets), *sums],
            uncached_by_text.cast(pa.list_(pa.binary())),
        )


def _train_phase(
    docs: DataFrame, vocabulary: Vocabulary, network: Gru, learning_rate: float
) -> Gru:
    def train_partition(batches: Batches) -> Batches:
        replica, n_tokens = network, 0
        for batch in batches:
            chunks = map(TokenizedTexts.of, iter_chunks(batch["text"]))
            streams = [
                np.insert(vocabulary.encode(chunk), chunk.offsets[1:], END)
                for chunk in chunks
            ]
            replica = replica.trained(np.concatenate(streams), learning_rate)
            n_tokens += sum(map(len, streams))
        if n_tokens:
            size = len(replica.flat)
            columns = [
                np.arange(size),
                replica.flat.astype(np.float64),
                np.full(size, n_tokens),
            ]
            yield pa.record_batch(columns, names=["place", "value", "tokens"])

    avg_params = (
        docs.mapInArrow(train_partition, "place long, value double, tokens long")
        .groupBy("place")
        .agg(expr("CAST(sum(value * tokens) / sum(tokens) AS float) AS value"))
        .toArrow()
        .sort_by("place")
    )
    return (
        replace(network, flat=avg_params["value"].to_numpy())
        if len(avg_params)
        else network
    )


def _count_words(shapes: int, batches: Batches) -> Batches:
    for batch in batches:
        for texts in iter_chunks(batch["text"], CHUNK_BYTES):
            values, _ = _word_values(texts)
            words, counts = values.value_counts().flatten()
            columns = [
                words.cast(pa.binary()),
                _hash_word_shapes(TokenizedTexts.of(words), shapes),
                counts,
            ]
            yield pa.record_batch(columns, names=["word", "shape", "count"])


def _hash_word_shapes(words: TokenizedTexts, shapes: int) -> np.ndarray:
    """Hash each word into a bucket by its first two bytes and whether it ends a sentence."""
    first_byte = words.data[words.starts].astype(np.uint64)
    second_byte = words.data[np.minimum(words.starts + 1, words.ends - 1)]
    ends_sentence = np.isin(words.data[words.ends - 1], list(b".!?"))
    return (
        splitmix64((first_byte * 256 + second_byte) * 2 + ends_sentence) % shapes
    ).astype(np.int64)


def _word_values(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Tokenize `texts` and return the flattened words and the word count per text."""
    chunks = [
        (words.values(), np.diff(words.offsets))
        for words in map(TokenizedTexts.of, iter_chunks(texts))
    ]
    values, lengths = zip(*chunks)
    return pa.chunked_array(values), np.concatenate(lengths)
