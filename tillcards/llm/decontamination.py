"""Detect benchmark contamination with a prefix-filtered set join, using only Spark expressions.

Each window of a benchmark item is a set of shingles at fixed offsets, and a document contains the
window only if it contains all of them. With shingles ordered by corpus frequency, the prefix that
every match must share is just the rarest shingle, so only that one is used as a join key. Its
offset and the window length give the bounds of a candidate match. Candidates that fit inside the
document are verified word by word, so shingle hash collisions cannot cause false positives.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillcards.llm.corpus import (
    broadcast_if_small,
    filter_by_row_keys,
    row_key,
    text_or_empty,
)
from tillcards.operators.joins import join_summary
from tillcards.session import materialize_temp_table

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
SHINGLE_WORDS = 5

# Maximum number of 64-bit rows in the bitmap of benchmark shingles, regardless of benchmark size.
# The bitmap is the only table that must be broadcast.
BITMAP_ROWS = 1 << 20


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Measure the overlap of each document (`doc_id, text`) with the benchmark (`item_id, text`).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    Returns one row per row of `docs`: `doc_id`, `n_words`, `n_hit` (the number of words covered by
    a matching window), `hit_spans` (zero-based word ranges `[start, stop)`) and the sorted,
    distinct `item_ids` that matched.

    Null and empty texts have no words and never match. Items with a null id count towards hits but
    are omitted from `item_ids`. Duplicate documents each get a row, duplicate items count once,
    and other columns are ignored. An empty benchmark produces no hits.
    """
    windows = _build_item_windows(benchmark, window_words)
    shingles = _extract_candidate_shingles(docs, windows, window_words)
    matches = materialize_temp_table(_find_window_matches(shingles, windows))

    window_items = windows.select("window_id", "item_id")
    matched_items = (
        matches.join(
            broadcast_if_small(window_items, octet_length("item_id")), "window_id"
        )
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    doc_lengths = shingles.filter("opens_row").select("key", "n_words")
    hits = join_summary(
        doc_lengths,
        _merge_match_spans(matches).join(matched_items, "key"),
        ["key"],
        "left",
    )
    return hits.select(
        "key.doc_id",
        col("n_words").cast("long"),
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("hit_spans", array()).alias("hit_spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents in which `measure_contamination` finds any hit, preserving all columns."""
    windows = _build_item_windows(benchmark, window_words)
    matches = _find_window_matches(
        _extract_candidate_shingles(docs, windows, window_words), windows
    )
    return filter_by_row_keys(
        docs, materialize_temp_table(matches.select("key").distinct()), "anti"
    )


def _tokenize() -> Column:
    lowercased = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _shingle_hash(words_col: str, start: Column, width: Column) -> Column:
    """Hash `width` words from index `start`. Unused positions are null, which `xxhash64` skips."""
    offsets = range(SHINGLE_WORDS)
    return xxhash64(*(when(width > i, get(words_col, start + i)) for i in offsets))


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Build the distinct `item_id, window` pairs, each with a `window_id` and shingle `width`."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    last_start = greatest(size("words") - window_words, lit(0))
    windows = (
        benchmark.select("item_id", _tokenize().alias("words"))
        .filter(size("words") > 0)
        .withColumn("start", explode(sequence(lit(0), last_start)))
        .select(
            "item_id", F.slice("words", col("start") + 1, window_words).alias("window")
        )
        .distinct()
    )
    window_id = unhex(sha2(array_join("window", " "), 256))
    width = least(size("window"), lit(SHINGLE_WORDS))
    return materialize_temp_table(
        windows.withColumns({"window_id": window_id, "width": width})
    )


def _explode_window_shingles(windows: DataFrame) -> DataFrame:
    offsets = sequence(lit(0), size("window") - col("width"))
    return windows.withColumn("offset", explode(offsets)).withColumn(
        "shingle", _shingle_hash("window", col("offset"), col("width"))
    )


def _extract_candidate_shingles(
    docs: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Scan the documents once and materialize the shingles that may also be in the benchmark.

    Each shingle has its position (`place`) and the surrounding words a window could cover
    (`context`, starting at `context_start`). A sentinel row per document, flagged by `opens_row`,
    records its word count.
    """
    bitmap_row = pmod(shiftright("shingle", 6), lit(BITMAP_ROWS))
    bit_mask = expr("shiftleft(1L, CAST(shingle & 63 AS int))")
    bitmap = (
        _explode_window_shingles(windows)
        .groupBy(bitmap_row.alias("bitmap_row"))
        .agg(bit_or(bit_mask).alias("bits"))
    )
    widths = sorted(width for (width,) in windows.select("width").distinct().collect())

    pos, width = col("place"), col("width")
    is_sentinel = width == 0
    last_pos = when(is_sentinel, 0).otherwise(size("words") - width)
    context_radius = when(
        width == SHINGLE_WORDS, window_words - SHINGLE_WORDS
    ).otherwise(0)
    context_start = greatest(pos - context_radius, lit(0))
    context = F.slice(
        "words", context_start + 1, pos + width + context_radius - context_start
    )
    return materialize_temp_table(
        docs.select(row_key().alias("key"), _tokenize().alias("words"))
        .withColumn("width", explode(lit([0, *widths])))
        .withColumn("place", explode(when(last_pos >= 0, sequence(lit(0), last_pos))))
        .withColumn("shingle", _shingle_hash("words", pos, width))
        .join(broadcast(bitmap), bitmap_row == col("bitmap_row"), "left")
        .filter(is_sentinel | (col("bits").bitwiseAND(bit_mask) != 0))
        .select(
            "key",
            size("words").alias("n_words"),
            is_sentinel.alias("opens_row"),
            "shingle",
            "place",
            context_start.alias("context_start"),
            context.alias("context"),
        )
    )


def _find_window_matches(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Return `key, window_id, start, stop` for every exact match of a window in a document."""
    candidates = shingles.filter("NOT opens_row")
    frequencies = candidates.groupBy("shingle").agg(count("*").alias("frequency"))
    frequency_order = struct(coalesce("frequency", lit(0)), "offset")
    prefixes = materialize_temp_table(
        join_summary(
            _explode_window_shingles(windows), frequencies, ["shingle"], "left"
        )
        .groupBy("window_id")
        .agg(
            min_by(struct("shingle", "offset", "window"), frequency_order).alias(
                "rarest"
            )
        )
        .select("window_id", "rarest.*")
    )
    window_bytes = octet_length(array_join("window", "")) + 16 * size("window")
    start = col("place") - col("offset")
    stop = start + size("window")
    in_bounds = (start >= col("context_start")) & (stop <= col("n_words"))
    candidate_words = F.slice(
        "context", start - col("context_start") + 1, size("window")
    )
    return (
        candidates.join(broadcast_if_small(prefixes, window_bytes), "shingle")
        .filter(when(in_bounds, candidate_words == col("window")))
        .select("key", "window_id", start.alias("start"), stop.alias("stop"))
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into spans."""
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy("key", "start")
        .agg(F.max("stop").alias("stop"))
        .withColumn("opens_span", col("start") > prev_max_stop)
        .withColumn("span", count_if("opens_span").over(window_spec))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("key")
        .agg(
            expr("sum(stop - start) AS n_hit"),
            sort_array(collect_list(struct("start", "stop"))).alias("hit_spans"),
        )
    )
