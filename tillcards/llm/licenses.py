"""Detection of license notices anywhere in a text.

Candidate templates are retrieved with MinHash LSH over sliding windows of the text, then verified
by exact word shingle containment. Words are runs of digits, letters and non-ASCII characters, with
A-Z lowercased, so punctuation, line breaks and comment markers are ignored.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tillcards.llm.license_templates import TEMPLATES
from tillcards.llm.words import (
    NOT_ALPHANUMERIC,
    HashIndex,
    TokenizedTexts,
    iter_chunks,
    find_in_sorted,
    splitmix64,
    shingle_hashes,
)

SHINGLE_WORDS = 5
MAX_WINDOW_SIZE = 8
ROWS_PER_BAND = 2

# The template index is sent to every task, so the total template length is capped.
MAX_TEMPLATE_WORDS = 200_000

MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "containment": pa.float64(),
            "start": pa.int64(),
            "stop": pa.int64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Add a `licenses` column of matches in the full `text` with containment >= `threshold`.

    Each match has a `license`, its highest template `containment`, and the `[start, stop)` code
    point span of the matched words. Matches are sorted by descending containment and length, then
    by name. A match is dropped if higher-ranked matches cover all its words, e.g. a version 2
    match inside a version 3 notice. An edited copy of a template is missed with probability at
    most `false_negative_rate`.

    Null and empty texts get an empty list, and templates with no words never match. All rows are
    preserved, and an existing `licenses` column is replaced.
    """
    if not (0 < threshold <= 1 and 0 < false_negative_rate < 1):
        raise ValueError(
            "The threshold and the chance of a miss must lie between 0 and 1"
        )
    parsed = [
        template
        for template in (_Template(*pair) for pair in templates)
        if template.width
    ]
    if sum(len(template.hashes) for template in parsed) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_WORDS} words of templates at a time"
        )
    groups = defaultdict(list)
    for template in parsed:
        banding = BandingConfig.of(
            template.width, len(template.hashes), threshold, false_negative_rate
        )
        groups[banding].append(template)
    indexes = [_BandIndex(banding, group) for banding, group in groups.items()]

    @arrow_udf(from_arrow_type(MATCHES_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        matches = (
            row
            for chunk in iter_chunks(texts)
            for row in _scan_texts(chunk, indexes, threshold)
        )
        return pa.array(matches, MATCHES_TYPE)

    return docs.withColumn("licenses", scan("text"))


@dataclass(frozen=True)
class BandingConfig:
    """LSH settings: shingle `width` in words, `window` and `stride` in shingles, and `bands`."""

    width: int
    window: int
    stride: int
    bands: int

    @classmethod
    def of(
        cls, width: int, n_shingles: int, threshold: float, false_negative_rate: float
    ) -> BandingConfig:
        """Derive settings that retrieve a copy containing `threshold` of a template's shingles.

        Each edit inside the copy removes at least `width - 1` shingles, which bounds the number of
        edits and guarantees an unedited run of a minimum length. At least one window mostly
        overlaps that run, giving a lower bound on its Jaccard similarity to a template window.
        The number of bands is derived from that bound.
        """
        min_matches = math.ceil(round(threshold * n_shingles, 9))
        min_run_length = math.ceil(
            min_matches / ((n_shingles - min_matches) // max(width - 1, 1) + 1)
        )
        window = min(1 << min_run_length.bit_length() - 1, MAX_WINDOW_SIZE)
        stride = max(window // 2, 1)
        overlap = window - stride // 2
        collision_prob = (overlap / (2 * window - overlap)) ** ROWS_PER_BAND
        bands = (
            1
            if collision_prob == 1
            else math.ceil(math.log(false_negative_rate, 1 - collision_prob))
        )
        return cls(width, window, stride, bands)

    def keys(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the window keys for each band, padding trailing windows with the last shingle."""
        padded = np.pad(
            shingles, (0, self.stride + -len(shingles) % self.stride), "edge"
        )
        strides = padded.astype(np.uint32).reshape(-1, self.stride).T.copy()
        seeds = np.arange(self.bands * ROWS_PER_BAND, dtype=np.uint64) + 1
        for multipliers in (splitmix64(seeds).astype(np.uint32) | 1).reshape(
            -1, ROWS_PER_BAND
        ):
            keys = np.zeros(strides.shape[1] - 1, np.uint64)
            for multiplier in multipliers:
                minhash = (strides * multiplier).min(axis=0)
                keys += (
                    np.minimum(minhash[:-1], minhash[1:])
                    if self.window > 1
                    else minhash[:-1]
                )
                keys *= np.uint64(0x9E3779B97F4A7C15)
            yield keys


class _Template:
    """A template's word shingles and their hashes. Short templates form a single shingle."""

    def __init__(self, license_id: str, text: str | None) -> None:
        words = TokenizedTexts.of(pa.array([text], pa.string()), NOT_ALPHANUMERIC)
        self.license = license_id
        self.width = min(len(words.starts), SHINGLE_WORDS)
        self.hashes = shingle_hashes(words.hashes(), self.width)
        self.shingles = {
            _shingle(words, start, self.width) for start in range(len(self.hashes))
        }

    def verify(
        self, words: TokenizedTexts, shingles: np.ndarray, text: int
    ) -> tuple[float, set[int]]:
        """Return the template's exact containment in a text and the matched word positions."""
        text_start, text_stop = words.offsets[text : text + 2]
        text_hashes = shingles[text_start : max(text_stop - self.width + 1, text_start)]
        matched_shingles, positions = set(), set()
        for start in text_start + np.flatnonzero(
            find_in_sorted(text_hashes, np.sort(self.hashes)) >= 0
        ):
            if (shingle := _shingle(words, start, self.width)) in self.shingles:
                matched_shingles.add(shingle)
                positions.update(range(start, start + self.width))
        return len(matched_shingles) / len(self.shingles), positions


class _BandIndex:
    """LSH index over all windows, at every offset, of templates sharing a `BandingConfig`."""

    def __init__(self, banding: BandingConfig, templates: list[_Template]) -> None:
        entries = [
            (keys, np.full(len(keys), template_id, np.int32))
            for template_id, template in enumerate(templates)
            for offset in range(banding.stride)
            for keys in banding.keys(template.hashes[offset:])
        ]
        keys, template_ids = map(np.concatenate, zip(*entries))
        order = np.argsort(keys)
        self.banding, self.templates = banding, templates
        self.keys = HashIndex(keys[order])
        self.numbers = template_ids[order]

    def retrieve(
        self, words: TokenizedTexts, shingles: np.ndarray
    ) -> Iterator[tuple[int, _Template]]:
        """Return candidate (text index, template) pairs that share a band key.

        Each window is assigned to the text containing its midpoint.
        """
        hits = set()
        for keys in self.banding.keys(shingles) if len(shingles) else ():
            windows, key_positions = self.keys.matches(keys)
            midpoints = windows * self.banding.stride + (self.banding.window - 1) // 2
            text_ids = np.searchsorted(words.offsets, midpoints, "right") - 1
            hits.update(zip(text_ids.tolist(), key_positions.tolist()))
        candidates = set()
        for text_id, start in hits:
            stop = np.searchsorted(self.keys.ordered, self.keys.ordered[start], "right")
            candidates.update(
                (text_id, template_id)
                for template_id in self.numbers[start:stop].tolist()
            )
        return (
            (text_id, self.templates[template_id])
            for text_id, template_id in candidates
        )


def _scan_texts(
    texts: pa.Array, indexes: list[_BandIndex], threshold: float
) -> Iterator[list[tuple]]:
    words = TokenizedTexts.of(texts, NOT_ALPHANUMERIC)
    hashes = words.hashes()
    widths = {index.banding.width for index in indexes}
    shingles = {width: shingle_hashes(hashes, width) for width in widths}
    matches = defaultdict(list)
    for index in indexes:
        for text_id, template in index.retrieve(words, shingles[index.banding.width]):
            containment, positions = template.verify(
                words, shingles[template.width], text_id
            )
            if containment >= threshold:
                matches[text_id].append((template.license, containment, positions))
    return (
        _best_matches(matches[text_id], words, text_id) for text_id in range(len(texts))
    )


def _best_matches(
    matches: list[tuple], words: TokenizedTexts, text: int
) -> list[tuple]:
    def to_code_point_offset(stop: int) -> int:
        return np.count_nonzero(
            words.data[words.byte_offsets[text] : stop] & 0xC0 != 0x80
        )

    best_by_license, covered_positions = {}, set()
    for license_id, containment, positions in sorted(
        matches, key=lambda match: (-match[1], -len(match[2]), match[0], min(match[2]))
    ):
        if license_id not in best_by_license and not positions <= covered_positions:
            span = words.starts[min(positions)], words.ends[max(positions)]
            best_by_license[license_id] = (
                license_id,
                containment,
                *map(to_code_point_offset, span),
            )
        covered_positions |= positions
    return list(best_by_license.values())


def _shingle(words: TokenizedTexts, start: int, width: int) -> tuple[bytes, ...]:
    spans = zip(words.starts[start : start + width], words.ends[start : start + width])
    return tuple(
        words.data[byte_start:byte_stop].tobytes() for byte_start, byte_stop in spans
    )
