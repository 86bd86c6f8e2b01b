"""Bytes, words and word hashes of a batch of texts, as numpy arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
SPACE = 0x20

# The bytes that separate words: ASCII white space, or all ASCII but letters and digits.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, with A-Z in lower case. A null text has none.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` has the words from `offsets[t]` to
    `offsets[t + 1]`, and the bytes from `byte_offsets[t]` to `byte_offsets[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    byte_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
        """Split texts at runs of `separators`."""
        raw, byte_offsets = to_utf8_buffer(texts)
        folding = bytes(
            SPACE if code in separators else code for code in range(256)
        ).lower()
        data = np.frombuffer(raw.translate(folding), np.uint8)
        inside = data != SPACE
        continued = np.zeros(len(data) + 1, bool)
        continued[1:-1] = inside[1:] & inside[:-1]
        continued[byte_offsets] = False
        starts = np.flatnonzero(inside & ~continued[:-1])
        ends = np.flatnonzero(inside & ~continued[1:]) + 1
        return cls(
            data, starts, ends, np.searchsorted(starts, byte_offsets), byte_offsets
        )

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return lengths_to_segment_ids(np.diff(self.offsets))

    def values(self) -> pa.Array:
        """The words themselves."""
        parts = (
            lengths_to_offsets(self.ends - self.starts),
            self.data[self.data != SPACE],
        )
        buffers = [None, *map(pa.py_buffer, parts)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, which is read eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        blocks = (self.ends - self.starts + 7) >> 3
        first = lengths_to_offsets(blocks)
        at = np.repeat(self.starts - 8 * first[:-1], blocks) + 8 * np.arange(first[-1])
        left = (np.repeat(self.ends, blocks) - at).astype(np.uint64)
        own_bytes = eights[at] << (64 - 8 * np.minimum(left, 8))
        return np.add.reduceat(splitmix64(splitmix64(own_bytes) + left), first[:-1])


def iter_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Cut a batch between texts, into parts of about `limit` bytes, to bound working memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    edges = run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    for start, stop in zip(edges, edges[1:]):
        yield texts.slice(start, stop - start)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts in a row, and the offsets between them. Null is empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = filled.buffers()
    offsets = np.frombuffer(ends, np.int64, len(filled) + 1, 8 * filled.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def iter_utf8(texts: pa.Array) -> Iterator[bytes]:
    """The bytes of each text. Null is empty."""
    for chunk in iter_chunks(texts):
        raw, offsets = to_utf8_buffer(chunk)
        yield from (raw[start:stop] for start, stop in zip(offsets, offsets[1:]))


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` words."""
    count = max(len(word_hashes) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for step in range(size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[step : step + count]
    return splitmix64(hashes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several pieces starts when they are laid in a row, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of several pieces in a row, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Several ranges of integers in a row."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last ends."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        edges[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(edges)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    edges = run_offsets(ordered)
    return ordered[edges[:-1]], edges[1:] - edges[:-1]


def find_in_sorted(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """The place of each value in an ascending array, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    places = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[places] == values, places, -1)


class HashIndex:
    """Looks hashes up in an ascending array of them, quickly where most are absent."""

    def __init__(self, ordered: np.ndarray) -> None:
        bits = min(len(ordered).bit_length() + 6, 24)
        self.ordered = ordered
        self.shift = ordered.dtype.type(8 * ordered.itemsize - bits)
        self.possible = np.zeros(1 << bits, bool)
        self.possible[ordered >> self.shift] = True

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the hashes that are in the index, and their places there."""
        positions = np.flatnonzero(
            self.possible.take((hashes >> self.shift).astype(np.intp))
        )
        places = find_in_sorted(hashes[positions], self.ordered)
        return positions[places >= 0], places[places >= 0]
