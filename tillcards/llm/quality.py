"""Document quality scoring with attention pooling over passages.

Labels are document-level and do not identify which passages are low quality. Each passage is
therefore encoded, weighted by learned attention, and pooled to score the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from tillcards.llm.attention import GatedAttention
from tillcards.llm.corpus import text_bytes
from tillcards.llm.words import (
    CHUNK_BYTES,
    TokenizedTexts,
    iter_chunks,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_offsets,
    shingle_hashes,
    to_utf8_buffer,
)
from tillcards.operators.joins import join_summary

PASSAGE_BYTES = 384
MAX_WORD_LENGTH = 16
WORD_BUCKETS = 32
PHRASE_WORDS = 3

# Byte classes used as passage features. All remaining bytes form one additional class.
BYTE_CLASSES = (
    *map(
        str.encode, (ascii_lowercase, ascii_uppercase, digits, " ", "\n", *punctuation)
    ),
    bytes(range(128, 256)),
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 32 << 20,
    steps: int = 1000,
    seed: int = 0,
) -> GatedAttention:
    """Fit a classifier on `docs` (`doc_id, text`) and binary `labels` (`doc_id, quality`, 0 or 1).

    Trains on the full texts of a random sample of labelled documents, capped at `max_documents`
    documents and `max_bytes` of text. Null IDs and labels are skipped, multiple labels for an ID
    are averaged, and documents are deduplicated. Other columns are ignored. With no labelled
    documents, the model always predicts 0.5.
    """
    labels_df = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("label")
    )
    hashed_df = docs.select(
        "doc_id", "text", xxhash64(lit(seed), "doc_id", "text").alias("draw")
    )
    sizes_df = hashed_df.select("doc_id", "draw", text_bytes().alias("size")).distinct()
    sample, remaining_bytes = {}, max_bytes
    for row in (
        join_summary(sizes_df, labels_df.dropna(), ["doc_id"])
        .orderBy("draw")
        .take(max_documents)
    ):
        if row.size <= remaining_bytes:
            sample[row.draw], remaining_bytes = row.label, remaining_bytes - row.size

    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array([*sample], pa.int64())})
    )
    sample_table = (
        hashed_df.join(broadcast(keys_df), "draw")
        .select("draw", "text")
        .distinct()
        .toArrow()
    )
    texts = sample_table.sort_by("draw")["text"].combine_chunks()
    encoded = [*map(encode_passages, iter_chunks(texts))] or [encode_passages(texts)]
    features, counts = map(np.concatenate, zip(*encoded))
    targets = np.array([*sample.values()], np.float32)
    return GatedAttention.fit(
        features, lengths_to_offsets(counts), targets, steps, seed
    )


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Add `score`, the probability that the full `text` is high quality, and passage metadata.

    `n_passages` is the passage count, and `key_passage` is the zero-based index of the passage
    with the highest attention weight (the first on ties). Existing columns with these names are
    replaced. A null or empty text is scored as a single empty passage. All rows are preserved.
    """
    output_cols = ["score", "n_passages", "key_passage"]

    def score_chunk(texts: pa.Array) -> tuple[np.ndarray, ...]:
        features, counts = encode_passages(texts)
        offsets = lengths_to_offsets(counts)
        probs, attention = model.predict(features, offsets)
        key_passages = (
            np.lexsort((-attention, lengths_to_segment_ids(counts)))[offsets[:-1]]
            - offsets[:-1]
        )
        return probs.astype(np.float64), counts, key_passages

    @arrow_udf("score double, n_passages long, key_passage long")
    def predict(texts: pa.Array) -> pa.Array:
        columns = [*map(np.concatenate, zip(*map(score_chunk, iter_chunks(texts))))]
        return pa.StructArray.from_arrays(columns, output_cols)

    prediction = predict("text")
    return docs.withColumns({name: prediction[name] for name in output_cols})


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into equal-length passages; return their feature rows and the count per text.

    Features cover byte classes, word lengths, hashed words and three types of repetition:
    consecutive words, words repeated within the passage, and phrases seen earlier in the text.
    """
    buffer, byte_offsets = to_utf8_buffer(texts)
    text_lengths = np.diff(byte_offsets)
    counts = np.maximum(-(-text_lengths // PASSAGE_BYTES), 1)
    text_ids = lengths_to_segment_ids(counts)
    positions = np.arange(len(text_ids)) - lengths_to_offsets(counts)[text_ids]
    lengths = (text_lengths[text_ids] + positions) // counts[text_ids]
    offsets = lengths_to_offsets(lengths)

    words = TokenizedTexts.of(texts)
    hashes = words.hashes()
    passage_ids = lengths_to_segment_ids(
        np.diff(np.searchsorted(words.starts, offsets))
    )
    salted_hashes = hashes + splitmix64(words.owners().astype(np.uint64))
    repeat_masks = (
        salted_hashes == np.pad(salted_hashes, (1, 0))[:-1],
        _is_duplicate(hashes + splitmix64(passage_ids.astype(np.uint64))),
        _is_duplicate(
            shingle_hashes(np.pad(salted_hashes, (PHRASE_WORDS - 1, 0)), PHRASE_WORDS)
        ),
    )
    word_frequencies = partial(_sqrt_frequencies, len(lengths), passage_ids)
    features = [
        np.vstack([*_byte_class_frequencies(buffer, offsets)]),
        word_frequencies(
            np.minimum(words.ends - words.starts, MAX_WORD_LENGTH) - 1, MAX_WORD_LENGTH
        ),
        word_frequencies((hashes % WORD_BUCKETS).astype(np.int64), WORD_BUCKETS),
        *(word_frequencies(mask, 2) for mask in repeat_masks),
        lengths[:, None] / PASSAGE_BYTES,
    ]
    return np.hstack(features, dtype=np.float32), counts


def _byte_class_frequencies(buffer: bytes, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield square-root byte class frequencies per passage, one chunk of passages at a time."""
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, byte_class in enumerate(BYTE_CLASSES, 1):
        byte_to_class[list(byte_class)] = class_id
    chunk_size = CHUNK_BYTES // PASSAGE_BYTES
    for start in range(0, len(offsets), chunk_size):
        bounds = offsets[start : start + chunk_size + 1]
        class_ids = np.frombuffer(
            buffer[bounds[0] : bounds[-1]].translate(byte_to_class.tobytes()), np.uint8
        )
        yield _sqrt_frequencies(
            len(bounds) - 1,
            lengths_to_segment_ids(np.diff(bounds)),
            class_ids,
            len(BYTE_CLASSES) + 1,
        )


def _sqrt_frequencies(
    rows: int, passages: np.ndarray, kinds: np.ndarray, width: int
) -> np.ndarray:
    """Return relative category frequencies per passage, square-rooted to emphasize rare ones."""
    counts = np.bincount(passages * width + kinds, minlength=rows * width)
    counts = counts.reshape(rows, width).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking every occurrence of a value after the first."""
    order = np.argsort(values)
    mask = np.ones(len(values), bool)
    mask[np.minimum.reduceat(order, run_offsets(values[order])[:-1])] = False
    return mask
