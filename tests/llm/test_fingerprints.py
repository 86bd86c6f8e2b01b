"""Tests for fingerprint digests and distances against a Python reference and under edits."""

from __future__ import annotations

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.compare import rows
from tests.llm.corpora import apply_random_edits, generate_text
from tillcards.llm import fingerprints
from tillcards.llm.fingerprints import (
    TRIPLETS,
    fingerprint_distance,
    digest,
    fingerprint,
    fingerprint_similarity,
)


def decode_bucket_codes(text_digest: str) -> list[int]:
    return [code for digit in text_digest[4:] for code in divmod(int(digit, 16), 4)]


@settings(deadline=None)
@given(st.binary(max_size=400))
def test_buckets_are_encoded_by_quartile(data):
    counts, padded = [0] * 256, data + bytes(4)
    for pos in range(len(data)):
        for second, third, multiplier in TRIPLETS:
            triplet = int.from_bytes(
                [padded[pos], padded[pos + second], padded[pos + third]]
            )
            counts[triplet * multiplier % 2**32 >> 24] += 1
    quartiles = [sorted(counts)[rank] for rank in (63, 127, 191)]
    assert decode_bucket_codes(digest(data)) == [
        sum(count > q for q in quartiles) for count in counts
    ]


def test_digest_covers_full_text_regardless_of_chunk_size(long_text, monkeypatch):
    full_digest = digest(long_text.encode())
    assert full_digest != digest(f"{long_text[:-100_000]}{'?' * 100_000}".encode())
    monkeypatch.setattr(fingerprints, "CHUNK_BYTES", 1001)
    assert digest(long_text.encode()) == full_digest


def test_distance_is_capped_sum_of_header_and_bucket_distances(spark):
    def reference_distance(left: str, right: str) -> int:
        fields = {(0, 2): 6, (2, 3): 2, (3, 4): 2}.items()
        header_dist = sum(
            cost * abs(int(left[a:b], 16) - int(right[a:b], 16))
            for (a, b), cost in fields
        )
        bucket_dist = sum(
            [0, 1, 2, 6][abs(a - b)]
            for a, b in zip(decode_bucket_codes(left), decode_bucket_codes(right))
        )
        return min(header_dist + bucket_dist, 512)

    rng = Random(1)
    digests = [
        digest(generate_text(rng, size).encode()) for size in (0, 1, 3, 50, 50, 60, 900)
    ]
    pairs = [(left, right) for left in digests for right in digests]
    pairs_df = spark.createDataFrame(
        [*pairs, (None, digests[0])], "one string, other string"
    )
    distances_df = pairs_df.withColumn(
        "apart", fingerprint_distance(col("one"), col("other"))
    )
    expected = sorted((*pair, reference_distance(*pair)) for pair in pairs)
    assert rows(distances_df) == [(None, digests[0], None), *expected]


def test_similarity_decreases_with_edits_and_null_is_treated_as_empty(table):
    rng = Random(2)
    text = generate_text(rng, 400)
    variants = [
        *(apply_random_edits(rng, text, num_edits) for num_edits in (0, 4, 300)),
        generate_text(rng, 400, "east"),
    ]
    docs = table(enumerate([*variants, "", None])).withColumn(
        "digest", fingerprint("text")
    )
    scored_df = docs.withColumn(
        "alike", fingerprint_similarity(col("digest"), lit(digest(text.encode())))
    )
    _, digests, (identical, near, far, unrelated, *_) = zip(
        *rows(scored_df, "doc_id", "digest", "alike")
    )
    assert (
        1 == identical > near > 0.9 > far > unrelated >= 0
        and digests[-2] == digests[-1]
    )
