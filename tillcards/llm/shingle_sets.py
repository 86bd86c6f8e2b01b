"""Build word shingle sets from texts, keeping only the shingles shared with other sets.

Most shingles in a corpus occur in a single text. They cannot be part of any intersection, so the
similarity join needs only their count, and a set with too many of them cannot match at all.
Finding them requires an exact count of every shingle. Shingles are therefore packed into one row
per text chunk and hash bucket, which is much cheaper to shuffle than one row per shingle.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.pandas.types import from_arrow_schema

from tillcards.llm.corpus import top_k_by_count, row_key
from tillcards.llm.words import (
    HashIndex,
    TokenizedTexts,
    iter_chunks,
    unique_counts,
    run_offsets,
    shingle_hashes,
    to_utf8_buffer,
)
from tillcards.session import materialize_temp_table, get_shuffle_partitions

CHUNK_BYTES = 2 << 20
SHINGLES_PER_BUCKET = 4_000_000

# A shingle is common if it occurs in at least this many sets in one chunk. Up to MAX_COMMON of the
# most frequent are sent to every task and skip the exact count, which avoids skewed buckets.
COMMON_SHINGLE_THRESHOLD = 4
MAX_COMMON = 1 << 19

# A token encodes a shared shingle. Its top byte is log2 of the number of sets containing it, so
# tokens sort from rare to common. The lower bits hold a bucket ID and an index within the bucket.
RARITY_SHIFT = 56
BUCKET_SHIFT = 32
TYPICAL_TOKENS = 6

# Six hash bytes are enough to identify a shingle within its bucket.
HASH_BYTES = 6

SHUFFLE_SCHEMA = "bucket int, are_tokens boolean, set_ids binary, values binary"
SHARED_SETS_SCHEMA = pa.schema(
    {
        "set_id": pa.int64(),
        "size": pa.int64(),
        "shape": pa.int64(),
        "leads": pa.bool_(),
        "typical": pa.list_(pa.int64()),
        "prefix": pa.list_(pa.int64()),
        "tokens": pa.binary(),
    }
)

Batches = Iterable[pa.RecordBatch]


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping and the shared shingles of each candidate set.

    The first DataFrame has `key, set_id, n_shingles` for every input row. Identical sets share an
    ID, and the empty set's ID is null. The second has one row per set whose fraction of shared
    shingles is at least `threshold`:

    - `tokens`: its shared shingles, packed from rare to common;
    - `size`: its total number of shingles;
    - `prefix`: the leading tokens; any match contains two of them, or one if the last is excluded;
    - `shape`: a fingerprint, equal for sets that differ only in unshared shingles and therefore
      join identically;
    - `leads`: whether it shares enough to be the smaller set of a matching pair, which must hold
      for one set in every pair;
    - `typical`: the first few tokens at its median rarity, which near duplicates usually share.
    """
    keyed = docs.select(row_key().alias("key"), "text")
    key_type = keyed.schema["key"].dataType.simpleString()
    stats_schema = (
        f"key {key_type}, set_id long, n_shingles long, shingle long, count long"
    )
    stats = materialize_temp_table(
        keyed.mapInArrow(partial(_collect_shingle_stats, shingle_words), stats_schema)
    )
    members = stats.where(isnull("shingle")).select("key", "set_id", "n_shingles")

    by_shingle = stats.where(isnotnull("shingle")).groupBy("shingle")
    common = top_k_by_count(
        by_shingle.agg(F.sum("count").alias("count")), MAX_COMMON
    ).toArrow()
    hashes = common["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)

    (total_shingles,) = members.agg(F.sum("n_shingles")).first()
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    buckets = max(
        num_partitions, math.ceil((total_shingles or 0) / SHINGLES_PER_BUCKET)
    )
    common_tokens = _encode_tokens(common["count"].to_numpy()[order], buckets)
    partition_fn = partial(
        _partition_shingles, shingle_words, buckets, hashes[order], common_tokens
    )
    shared_sets = (
        docs.select("text")
        .mapInArrow(partition_fn, SHUFFLE_SCHEMA)
        .repartitionById(buckets, "bucket")
        .mapInArrow(partial(_emit_shared_tokens, buckets), SHUFFLE_SCHEMA)
        .repartitionById(buckets, "bucket")
        .mapInArrow(
            partial(_assemble_sets, threshold), from_arrow_schema(SHARED_SETS_SCHEMA)
        )
    )
    return members, materialize_temp_table(shared_sets)


def _iter_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each text's set ID and distinct shingle hashes. Short texts are zero-padded."""
    words = TokenizedTexts.of(texts)
    padded = np.zeros(len(words.starts) + shingle_words * len(texts), np.uint64)
    padded[np.arange(len(words.starts)) + shingle_words * words.owners()] = (
        words.hashes()
    )
    shingles = shingle_hashes(padded, shingle_words)
    for text_index, (first, stop) in enumerate(
        zip(words.offsets.tolist(), words.offsets[1:].tolist())
    ):
        start = first + shingle_words * text_index
        count = max(stop - first - shingle_words + 1, 1) if stop > first else 0
        hashes, _ = unique_counts(shingles[start : start + count])
        yield int(hashes.view(np.int64).sum()) if count else None, hashes


def _collect_shingle_stats(shingle_words: int, batches: Batches) -> Batches:
    """Emit one row per document and one per common shingle in each chunk."""
    for batch in batches:
        numeric_fields = dict.fromkeys(
            ["set_id", "n_shingles", "shingle", "count"], pa.int64()
        )
        schema = pa.schema({"key": batch["key"].type, **numeric_fields})
        set_ids, sizes = [], []
        for texts in iter_chunks(batch["text"], CHUNK_BYTES):
            sets = list(_iter_shingle_sets(texts, shingle_words))
            set_ids += [set_id for set_id, _ in sets]
            sizes += [len(hashes) for _, hashes in sets]
            hashes, counts = unique_counts(np.concatenate([*dict(sets).values()]))
            is_common = counts >= COMMON_SHINGLE_THRESHOLD
            yield _build_null_padded_batch(
                schema,
                shingle=hashes[is_common].view(np.int64),
                count=counts[is_common],
            )
        yield _build_null_padded_batch(
            schema, key=batch["key"], set_id=set_ids, n_shingles=sizes
        )


def _partition_shingles(
    shingle_words: int,
    buckets: int,
    common: np.ndarray,
    tokens: np.ndarray,
    batches: Batches,
) -> Batches:
    """Bucket shingles by hash. Common shingles and set sizes are bucketed by set ID instead."""
    index, seen_ids = HashIndex(common), {None}
    for batch in batches:
        for texts in iter_chunks(batch["text"], CHUNK_BYTES):
            sets = {
                set_id: shingles
                for set_id, shingles in _iter_shingle_sets(texts, shingle_words)
                if set_id not in seen_ids
            }
            if not sets:
                continue
            seen_ids.update(sets)
            set_ids = np.array([*sets], np.int64).view(np.uint64)
            sizes = np.array([*map(len, sets.values())])
            owner_ids = np.repeat(set_ids, sizes)
            hashes = np.concatenate([*sets.values()])
            common_positions, token_indices = index.matches(hashes)
            yield _pack_by_bucket(
                buckets,
                np.delete(owner_ids, common_positions),
                np.delete(hashes, common_positions),
                False,
            )
            values = np.concatenate([sizes.astype(np.uint64), tokens[token_indices]])
            yield _pack_by_bucket(
                buckets,
                np.concatenate([set_ids, owner_ids[common_positions]]),
                values,
                True,
            )


def _emit_shared_tokens(buckets: int, batches: Batches) -> Batches:
    """Count a bucket's shingles and emit each shared shingle's token to the sets containing it."""
    owner_ids, hashes = bytearray(), bytearray()
    for batch in batches:
        yield batch.filter(batch["are_tokens"])
        if len(hash_rows := batch.filter(pc.invert(batch["are_tokens"]))):
            bucket = hash_rows["bucket"][0].as_py()
            for set_ids in iter_chunks(hash_rows["set_ids"]):
                owner_ids += to_utf8_buffer(set_ids)[0]
            for values in iter_chunks(hash_rows["values"]):
                hashes += _pad_hashes(to_utf8_buffer(values)[0])
    if not hashes:
        return
    owner_ids = np.frombuffer(owner_ids, np.uint64)
    hashes = np.frombuffer(hashes, np.uint64)
    duplicate_positions, _ = HashIndex(_find_duplicates(hashes)).matches(hashes)
    hashes, owner_ids = _distinct_pairs(
        hashes[duplicate_positions], owner_ids[duplicate_positions]
    )
    counts = np.diff(run_offsets(hashes))
    is_shared = counts > 1
    tokens = np.repeat(_encode_tokens(counts[is_shared], bucket), counts[is_shared])
    owner_ids = owner_ids[np.repeat(is_shared, counts)]
    # Sort by set ID, since runs of the same ID compress well.
    order = np.argsort(owner_ids, kind="stable")
    yield _pack_by_bucket(buckets, owner_ids[order], tokens[order], True)


def _assemble_sets(threshold: Fraction, batches: Batches) -> Batches:
    """Assemble one bucket's sets. A set's size is smaller than any token, so it sorts first."""
    columns = {"set_ids": bytearray(), "values": bytearray()}
    for batch in batches:
        for name, column in columns.items():
            column += to_utf8_buffer(batch[name])[0]
    set_ids, values = _distinct_pairs(
        *(np.frombuffer(data, np.int64) for data in columns.values())
    )
    offsets, rows = run_offsets(set_ids).tolist(), []
    for start, stop in zip(offsets, offsets[1:]):
        size = int(values[start])
        tokens = values[start + 1 : stop]
        overlap_slack = len(tokens) - math.ceil(threshold * size)
        if overlap_slack < 0:
            continue
        digest = hashlib.blake2b(values[start:stop], digest_size=8).digest()
        median_rarity = tokens[len(tokens) // 2] >> RARITY_SHIFT << RARITY_SHIFT
        median_start = np.searchsorted(tokens, median_rarity)
        rows.append(
            {
                "set_id": set_ids[start],
                "size": size,
                "shape": int.from_bytes(digest, signed=True),
                "leads": len(tokens) >= threshold * (2 * size - len(tokens)),
                "typical": tokens[median_start : median_start + TYPICAL_TOKENS],
                "prefix": tokens[: overlap_slack + 2],
                "tokens": tokens.tobytes(),
            }
        )
    yield pa.RecordBatch.from_pylist(rows, SHARED_SETS_SCHEMA)


def _encode_tokens(frequencies: np.ndarray, bucket: int) -> np.ndarray:
    rarity = np.ceil(np.log2(frequencies)).astype(np.int64)
    indices = np.arange(len(frequencies))
    return (rarity << RARITY_SHIFT | bucket << BUCKET_SHIFT | indices).view(np.uint64)


def _pack_by_bucket(
    buckets: int, set_ids: np.ndarray, values: np.ndarray, are_tokens: bool
) -> pa.RecordBatch:
    """Pack pairs into one row per bucket, bucketing tokens by set ID and shingles by hash."""
    bucket = ((set_ids if are_tokens else values) % buckets).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket, kind="stable")
    offsets = run_offsets(bucket[order])

    def pack_column(column: np.ndarray, width: int) -> pa.Array:
        data = column[order].view(np.uint8).reshape(-1, 8)[:, -width:].ravel()
        buffers = [
            None,
            pa.py_buffer((offsets * width).astype(np.int32)),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    return pa.record_batch(
        {
            "bucket": bucket[order[offsets[:-1]]].astype(np.int32),
            "are_tokens": np.full(len(offsets) - 1, are_tokens),
            "set_ids": pack_column(set_ids, 8),
            "values": pack_column(values, 8 if are_tokens else HASH_BYTES),
        }
    )


def _pad_hashes(packed: bytes) -> bytes:
    """Zero-pad truncated hashes back to eight bytes each."""
    truncated = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
    return np.hstack(
        [np.zeros((len(truncated), 8 - HASH_BYTES), np.uint8), truncated]
    ).tobytes()


def _find_duplicates(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return unique_counts(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])[0]


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((second, first))
    unique_indices = order[run_offsets(first[order], second[order])[:-1]]
    return first[unique_indices], second[unique_indices]


def _build_null_padded_batch(schema: pa.Schema, **columns: Iterable) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
