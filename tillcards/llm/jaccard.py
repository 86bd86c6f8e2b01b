"""An exact self-join of texts on the Jaccard similarity of their word shingles.

Candidate generation follows the size-aware algorithm of Deng, Tao and Li, "Overlap Set Similarity
Joins with Theoretical Guarantees" (2018). Small sets are joined on the two-token subsets of their
prefixes. Large sets scan the inverted lists of their prefix tokens. The size boundary between the
two is chosen to minimize total cost.

Document pairs are never enumerated. Identical sets are joined only once, as are sets with the same
shape (see `shingle_sets`). The remaining near-duplicates are packed into `cells`, which the
inverted lists and subsets refer to. Cost is superlinear only for members of a large family that
are so far from its centre that their links can only be determined by direct comparison.

Shingles and sets are compared by hashes of at least 48 bits, so the result is exact barring a
collision. Words are separated by ASCII whitespace, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    min_by,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillcards.llm.cells import BYTES_PER_SET, pack_cells, verified_links
from tillcards.llm.corpus import filter_by_row_keys, row_key, with_temp_column_names
from tillcards.llm.shingle_sets import build_shingle_sets
from tillcards.operators.joins import make_broadcast_hint, join_summary
from tillcards.operators.links import find_connected_components
from tillcards.session import drop_temp_tables, materialize_temp_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8

CELLS_PER_POSTING = 4096
SIZE_CLASSES_PER_DOUBLING = 4

# Approximate cost of scanning a posting, relative to one subset. A posting matches on one shared
# token rather than two, so it is more likely to produce a false-positive candidate.
SUBSETS_PER_POSTING = 4


def find_similarity_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    size_boundary: int | None = None,
) -> DataFrame:
    """Link documents (`doc_id, text`) with similarity >= `threshold` into connected components.

    Returns one row per row of `docs`: `doc_id`, `n_shingles`, `component_id` (the lowest id in its
    component) and `n_links` (the number of other rows directly linked to it). Sets with at most
    `size_boundary` shingles are treated as small. The boundary defaults to a cost-based estimate
    and does not affect the result.

    A text with fewer than `shingle_words` words is a single shingle. Null texts and texts without
    words have no shingles or links. Duplicate rows link to each other, rows that share only an id
    are compared by their own text, and null ids are skipped when choosing a `component_id`. Other
    columns are ignored.
    """
    assignments = _assign_groups(
        docs, shingle_words, threshold, size_boundary, count_links=True
    )
    return assignments.select(
        "key.doc_id",
        "n_shingles",
        coalesce("first.doc_id", "key.doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the lowest id in each group from `find_similarity_groups`.

    All columns are preserved. Rows without links are always kept, including those without words.
    """
    assignments = _assign_groups(
        docs, shingle_words, threshold, None, count_links=False
    )
    linked_keys = materialize_temp_table(
        assignments.filter("n_links > 0").select("key", "first")
    )
    canonical_docs = filter_by_row_keys(docs, linked_keys.filter("key = first"), "semi")
    keyed_docs, temp_names = with_temp_column_names(canonical_docs, key=row_key())
    return filter_by_row_keys(docs, linked_keys, "anti").union(
        keyed_docs.dropDuplicates(["key"]).select(temp_names)
    )


def choose_size_boundary(costs: Iterable[tuple[int, int, int]]) -> int:
    """Return the cheapest size limit for small sets, given `(size, small_cost, large_cost)` rows."""
    sorted_costs = sorted(costs)
    cumulative_deltas = accumulate(
        (small - large for _, small, large in sorted_costs), initial=0
    )
    return min(zip(cumulative_deltas, [0, *(size for size, _, _ in sorted_costs)]))[1]


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    size_boundary: int | None,
    count_links: bool,
) -> DataFrame:
    """Return `key` and `n_shingles` per row, plus `n_links` and the group's `first` key if linked.

    If `count_links` is false, `n_links` only indicates whether the row has any links.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    members, shared_sets = build_shingle_sets(docs, shingle_words, min_similarity)
    sets = materialize_temp_table(
        members.filter("n_shingles > 0")
        .groupBy("set_id")
        .agg(count("*").alias("copies"), _min_row_key("key").alias("first"))
        .join(
            shared_sets.select("set_id", "shape", "size", "leads", "typical"),
            "set_id",
            "left",
        )
        .filter("copies > 1 OR shape IS NOT NULL")
    )
    cells = materialize_temp_table(
        pack_cells(sets, shared_sets, min_similarity, count_links)
    )
    links = materialize_temp_table(
        verified_links(
            _find_candidate_pairs(cells, min_similarity, size_boundary),
            cells,
            min_similarity,
        )
    )

    maybe_broadcast = make_broadcast_hint(sets, BYTES_PER_SET)
    components = find_connected_components(
        links.selectExpr("shape AS node", "root AS link")
    )
    shape_stats = (
        links.groupBy("shape")
        .agg(
            F.sum("reached").alias("reached"),
            bool_or("reaches_own").alias("reaches_own"),
        )
        .join(
            maybe_broadcast(components.selectExpr("node AS shape", "group_id")), "shape"
        )
    )
    sets_with_shape = sets.withColumn("shape", coalesce("shape", "set_id"))
    set_groups = materialize_temp_table(
        join_summary(sets_with_shape, maybe_broadcast(shape_stats), ["shape"], "left")
        .withColumn("group_id", coalesce("group_id", "set_id"))
        .withColumn(
            "n_links", expr("coalesce(reached, 0) + if(reaches_own, 0, copies) - 1")
        )
        .select("set_id", "group_id", "n_links", "first")
    )
    drop_temp_tables(shared_sets, sets, cells, links)
    canonical_keys = set_groups.groupBy("group_id").agg(
        _min_row_key("first").alias("first")
    )
    assignments = join_summary(
        set_groups.drop("first"), maybe_broadcast(canonical_keys), ["group_id"]
    )
    return members.join(maybe_broadcast(assignments), "set_id", "left")


def _min_row_key(key_col: str) -> Column:
    """Aggregate to the row key with the lowest id, ordering null ids last."""
    return min_by(key_col, struct(isnull(f"{key_col}.doc_id"), key_col))


def _find_candidate_pairs(
    cells: DataFrame, threshold: Fraction, size_boundary: int | None
) -> DataFrame:
    """Return distinct `cell, other` pairs that may hold an unverified link, including self-pairs."""
    prefixes = cells.select("*", inline("prefixes")).drop("prefixes", "sets")
    # Sets that can match on a single shared token cannot use token pairs, so they always scan.
    max_single_token_size = int(1 / threshold)
    index_length = F.size("prefix") - (col("size") > max_single_token_size).cast("int")
    tokens = explode(F.slice("prefix", 1, index_length))
    token_postings = materialize_temp_table(
        _build_postings(prefixes.withColumn("signature", tokens))
    )
    if size_boundary is None:
        size_boundary = choose_size_boundary(_estimate_costs(prefixes, token_postings))
    is_small = (col("largest") <= size_boundary) & (
        col("smallest") > max_single_token_size
    )

    later_tokens = F.slice("prefix", col("place") + 2, F.size("prefix"))
    subset_postings = _build_postings(
        prefixes.filter(is_small)
        .select("*", posexplode("prefix").alias("place", "token"))
        .withColumn("later", explode(later_tokens))
        .withColumn("signature", xxhash64("token", "later"))
    )
    return (
        _join_postings(subset_postings, subset_postings, threshold)
        .union(
            _join_postings(token_postings.filter(~is_small), token_postings, threshold)
        )
        .distinct()
        .withColumn("cell", explode("cells"))
        .withColumn("other", explode("others"))
        .selectExpr("least(cell, other) AS cell", "greatest(cell, other) AS other")
        .distinct()
    )


def _build_postings(signatures: DataFrame) -> DataFrame:
    """Build an inverted index of `cells` by signature and `owner` (a cell or a family centre)."""
    owner = when(col("central"), col("family")).otherwise(col("cell")).alias("owner")
    page = when(col("central"), floor(col("part") / CELLS_PER_POSTING)).alias("page")
    metadata_cols = ["central", "leads", "smallest", "largest"]
    return signatures.groupBy("signature", owner, page, *metadata_cols).agg(
        F.sum("weight").alias("holders"), sort_array(collect_set("cell")).alias("cells")
    )


def _estimate_costs(
    prefixes: DataFrame, postings: DataFrame
) -> list[tuple[int, int, int]]:
    """Return the maximum size, subset enumeration cost and list scan cost for each size class."""
    length = F.size("prefix").cast("long")
    subset_costs = prefixes.select(
        "largest", shiftright(length * (length - 1), 1), lit(0)
    )
    list_lengths = postings.groupBy("signature").count()
    scan_costs = join_summary(postings, list_lengths, ["signature"]).select(
        "largest", lit(0), "count"
    )
    costs_by_size = (
        subset_costs.union(scan_costs)
        .toDF("size", "small", "large")
        .groupBy(floor(log2("size") * SIZE_CLASSES_PER_DOUBLING))
        .agg(F.max("size"), F.sum("small"), SUBSETS_PER_POSTING * F.sum("large"))
    )
    return [tuple(row[1:]) for row in costs_by_size.collect()]


def _join_postings(
    probes: DataFrame, postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join on signature and return the `cells, others` pairs whose sizes can meet `threshold`."""
    other = struct("owner", "cells", "leads", "smallest", "largest").alias("other")
    scaled_min_size = greatest("smallest", "other.smallest") * threshold.numerator
    sizes_compatible = (
        least("largest", "other.largest") * threshold.denominator >= scaled_min_size
    )
    return (
        probes.join(postings.select("signature", other), "signature")
        .filter(sizes_compatible & expr("leads OR other.leads"))
        .filter("owner != other.owner OR holders > 1 AND NOT central")
        .selectExpr("cells", "other.cells AS others")
    )
