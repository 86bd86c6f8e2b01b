"""Locality-sensitive text fingerprints: similar texts produce similar digests.

Based on Oliver, Cheng and Chen, "TLSH - A Locality Sensitive Hash" (2013), but the digests are not
compatible with TLSH. Triplets of nearby bytes are hashed into buckets, and the quartile of each
bucket's count is encoded in two bits. A hex digest consists of one byte for the log-scaled text
length, one digit each for the quartile ratios Q1/Q3 and Q2/Q3, and then the bucket codes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    conv,
    lit,
    sequence,
    shiftright,
    substring,
    when,
)

from tillcards.functions import ColumnOrName
from tillcards.llm.words import CHUNK_BYTES, iter_utf8

BUCKETS = 256
HEADER_DIGITS = 4
LENGTH_STEP = 1.5

# Triplets sampled at each byte: (second byte offset, third byte offset, odd hash multiplier).
TRIPLETS = (
    (1, 2, 0x9E3779B1),
    (1, 3, 0x85EBCA77),
    (1, 4, 0xC2B2AE3D),
    (2, 3, 0x27D4EB2F),
    (2, 4, 0x165667B1),
    (3, 4, 0xCC9E2D51),
)
MAX_TRIPLET_OFFSET = 4

# Distance added per unit of difference in length code and quartile ratio, and the distance cap.
LENGTH_COST = 6
SHARE_COST = 2
MAX_DISTANCE = 2 * BUCKETS


def fingerprint(text: ColumnOrName) -> Column:
    """Compute the digest of the full text as 132 hex digits.

    Texts of any length are supported, and null is treated as the empty string. The digest depends
    only on the text, so duplicate rows, other columns and empty tables need no special handling.
    """

    @arrow_udf("string")
    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array(map(digest, iter_utf8(texts)), pa.string())

    return compute_digests(text)


def fingerprint_distance(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 to `MAX_DISTANCE`, or null if either is null.

    Each bucket contributes the difference between its quartile codes, or 6 for opposite extremes.
    """

    def field_distance(start: int, num_digits: int) -> Column:
        return F.abs(
            _parse_hex(left, start, num_digits) - _parse_hex(right, start, num_digits)
        )

    def add_bucket_distance(acc: Column, start: Column) -> Column:
        return acc + _bucket_distance(
            _parse_hex(left, start, 8), _parse_hex(right, start, 8)
        )

    header_distance = LENGTH_COST * field_distance(0, 2) + SHARE_COST * (
        field_distance(2, 1) + field_distance(3, 1)
    )
    offsets = sequence(
        lit(HEADER_DIGITS), lit(HEADER_DIGITS + BUCKETS // 2 - 1), lit(8)
    )
    return aggregate(
        offsets,
        header_distance,
        add_bucket_distance,
        lambda total: when(total > MAX_DISTANCE, MAX_DISTANCE).otherwise(total),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Convert `fingerprint_distance` to a similarity from 0 to 1, where equal digests score 1."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def digest(data: bytes) -> str:
    """Compute the hex digest of a single text's bytes."""
    counts = _bucket_counts(data)
    quartiles = np.sort(counts)[BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)
    q1, q2, q3 = quartiles.tolist()
    length_code = math.ceil(math.log(len(data) + 1, LENGTH_STEP))
    quartile_ratios = 15 * q1 // max(q3, 1) << 4 | 15 * q2 // max(q3, 1)
    return bytes([length_code, quartile_ratios, *codes.tolist()]).hex()


def _bucket_counts(data: bytes) -> np.ndarray:
    """Count triplets per bucket. The input is zero-padded, so even one byte yields triplets."""
    counts = np.zeros(BUCKETS, np.int64)
    padded = np.frombuffer(data + bytes(MAX_TRIPLET_OFFSET), np.uint8)
    for start in range(0, len(data), CHUNK_BYTES):
        chunk = padded[start : start + CHUNK_BYTES + MAX_TRIPLET_OFFSET].astype(
            np.uint32
        )
        size = len(chunk) - MAX_TRIPLET_OFFSET
        high, middle = chunk[:size] << 16, chunk << 8
        for second, third, multiplier in TRIPLETS:
            triplets = (
                high | middle[second : second + size] | chunk[third : third + size]
            )
            counts += np.bincount(
                triplets * np.uint32(multiplier) >> 24, minlength=BUCKETS
            )
    return counts


def _parse_hex(hex_string: Column, start: Column | int, count: int) -> Column:
    return conv(substring(hex_string, start + 1, count), 16, 10).cast("long")


def _bucket_distance(left: Column, right: Column) -> Column:
    """Sum the distances of 16 buckets, given two integers of packed two-bit codes."""

    def low_bits(codes: Column) -> Column:
        return codes.bitwiseAND(0x55555555)

    diff_bits = left.bitwiseXOR(right)
    low = low_bits(diff_bits)
    high = low_bits(shiftright(diff_bits, 1))
    both = low.bitwiseAND(high)
    # Codes that differ in both bits are 1 and 2 if each code's own bits differ, otherwise 0 and 3.
    adjacent = both.bitwiseAND(left.bitwiseXOR(shiftright(left, 1)))
    return (
        bit_count(low)
        + 2 * bit_count(high)
        + 3 * bit_count(both)
        - 5 * bit_count(adjacent)
    )
