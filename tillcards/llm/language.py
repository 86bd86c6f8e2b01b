"""Language identification based on ranked character n-gram frequencies.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). N-grams of one to three
characters are extracted after lowercasing the text and collapsing each run of non-letter
characters into a single space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    isnotnull,
    row_number,
    sort_array,
    struct,
)

from tillcards.llm.corpus import with_temp_column_names
from tillcards.llm.words import (
    SPACE,
    unique_counts,
    iter_utf8,
    find_in_sorted,
    run_offsets,
)

UNDETERMINED = "und"
CODE_POINT_BITS = 21
SORT_CHUNK_SIZE = 1 << 20

# N-grams per language, most frequent first. Each n-gram's code points are packed into one integer.
Profiles = Mapping[str, Sequence[int]]
NgramCounts = tuple[np.ndarray, np.ndarray]


def learn_profiles(
    docs: DataFrame, size: int = 2000, max_languages: int = 500
) -> Profiles:
    """Return the `size` most frequent n-grams per `lang`, counted over each row's full `text`.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Ties are broken by n-gram length, then by code points. Profiles are collected into memory, so
    more than `max_languages` languages raises a `ValueError`.
    """
    counts = (
        docs.filter(isnotnull("lang"))
        .select(col("lang").cast("string"), "text")
        .mapInArrow(_count_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    profiles = (
        counts.withColumn("rank", rank)
        .filter(col("rank") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "gram")))["gram"])
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"The documents name more than {max_languages} languages")
    return dict(profiles)


def identify_language(
    docs: DataFrame, profiles: Profiles, document_size: int = 400
) -> DataFrame:
    """Add or replace the `lang_pred` and `score` columns, using only the full `text`.

    The out-of-place distance sums the rank differences between a text's `document_size` most
    frequent n-grams and a profile. N-grams missing from the profile cost the longest profile's
    length (at least `document_size`). The closest language is predicted, with ties broken by name.
    `score` ranges from 1 (identical ranking) to 0 (no shared n-grams). The result is `und` with
    score 0 if the text is null, has no letters, or `profiles` is empty. All rows are preserved.
    """
    languages = sorted(profiles)
    vocab = np.array(
        sorted({ngram for ngrams in profiles.values() for ngram in ngrams}), np.int64
    )
    penalty = max([document_size, *map(len, profiles.values())])
    # The last column is reserved for out-of-vocabulary n-grams.
    ranks = np.full((len(languages), len(vocab) + 1), penalty + document_size, np.int32)
    for row, language in enumerate(languages):
        ranks[row, np.searchsorted(vocab, profiles[language])] = range(
            len(profiles[language])
        )

    def classify_text(data: bytes) -> tuple[str, float]:
        ngrams, counts = _count_ngrams([data])
        if not len(ngrams) or not languages:
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[:document_size]]
        rank_diffs = np.abs(
            ranks[:, find_in_sorted(top_ngrams, vocab)] - np.arange(len(top_ngrams))
        )
        distances = np.minimum(rank_diffs, penalty).sum(axis=1)
        return languages[distances.argmin()], 1 - distances.min() / (
            penalty * len(top_ngrams)
        )

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        return pa.array(map(classify_text, iter_utf8(texts)), result_type)

    prediction = predict("text")
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language(
    docs: DataFrame,
    profiles: Profiles,
    languages: Sequence[str] | None = None,
    min_score: float = 0.25,
) -> DataFrame:
    """Return the rows predicted to be in `languages` (default: all profiled languages), unchanged.

    Texts with no letters or a score below `min_score` are dropped.
    """
    renamed_df, doc_cols = with_temp_column_names(docs, text=col("text"))
    is_allowed = col("lang_pred").isin(*(profiles if languages is None else languages))
    filtered_df = identify_language(renamed_df, profiles).filter(
        is_allowed & (col("score") >= min_score)
    )
    return filtered_df.select(doc_cols).toDF(*docs.columns)


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngrams, counts = _count_ngrams(iter_utf8(texts))
            columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
            yield pa.record_batch(columns, names=["lang", "gram", "count"])


def _count_ngrams(texts: Iterable[bytes]) -> NgramCounts:
    """Return the distinct n-grams in `texts` and their counts, sorting in bounded chunks."""
    partials = []
    buffer = [np.zeros(0, np.int64)]
    buffer_size = 0
    for code_points in map(_extract_code_points, texts):
        for start in range(0, len(code_points), SORT_CHUNK_SIZE):
            if buffer_size >= SORT_CHUNK_SIZE:
                partials = [*partials, unique_counts(np.concatenate(buffer))]
                buffer = []
                buffer_size = 0
            buffer.append(_extract_ngrams(code_points[start:], SORT_CHUNK_SIZE))
            buffer_size += len(code_points) - start
    last_partial = unique_counts(np.concatenate(buffer))
    return _merge_counts([*partials, last_partial]) if partials else last_partial


def _extract_code_points(data: bytes) -> np.ndarray:
    """Return lowercased code points with one space around each word (empty if no letters)."""
    text = f" {data.decode(errors='replace').lower()} "
    code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[0] = is_letter.any()
    return np.where(is_letter, code_points, SPACE)[keep_mask]


def _extract_ngrams(code_points: np.ndarray, chunk_size: int) -> np.ndarray:
    """Return the n-grams starting in the first `chunk_size` positions, except space unigrams."""
    chunk = code_points[: chunk_size + 2].astype(np.int64)
    bigrams = chunk[:-1] << CODE_POINT_BITS | chunk[1:]
    trigrams = bigrams[:-1] << CODE_POINT_BITS | chunk[2:]
    unigrams = chunk[:chunk_size]
    return np.concatenate([unigrams[unigrams != SPACE], bigrams[:chunk_size], trigrams])


def _merge_counts(partials: Iterable[NgramCounts]) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(ngrams)
    starts = run_offsets(ngrams[order])[:-1]
    return ngrams[order][starts], np.add.reduceat(counts[order], starts)
