"""Source mixing to target weights via Poisson resampling, using only native Spark expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    exp,
    explode,
    expr,
    isnull,
    least,
    lit,
    log,
    map_from_arrays,
    nullifzero,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillcards.llm.corpus import (
    broadcast_if_small,
    add_duplicate_index,
    text_bytes,
    with_temp_column_names,
)
from tillcards.session import materialize_temp_table

# Replicate each document in batches of this size so that no single task generates all its copies.
COPIES_PER_RUN = 256

DRAW_COLUMNS = ("target_weight", "rate", "copies", "copy", "shuffle_key")


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.7,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    show_draws: bool = True,
) -> DataFrame:
    """Upsample or downsample documents to each source's target weight, then shuffle them.

    Each document's copy count is Poisson distributed, with its source's rate from `source_rates`
    as the mean. The output rows and their order depend on the input and `seed`, but not on
    partitioning. With `show_draws`, the columns `target_weight`, `rate`, `copies`, `copy`
    (zero-based) and `shuffle_key` (ascending) are appended, replacing any with the same names.

    Null IDs and texts are sampled like any other value. Rows with the same ID, source and text are
    sampled and shuffled independently; which row gets which draw is nondeterministic. An empty
    input gives an empty result.
    """
    rates = source_rates(docs, weights, exponent=exponent, epochs=epochs, size=size)
    (max_rate,) = rates.agg(F.max("rate")).first()
    rates = broadcast_if_small(rates, octet_length("source"))
    sampling_cols = DRAW_COLUMNS if show_draws else ()
    docs = docs.drop(*sampling_cols)

    row_hash = xxhash64(lit(seed), "doc_id", "source", "text")
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / float(1 << 52)
    hashed_df, doc_cols = with_temp_column_names(
        docs, draw=row_hash, origin=col("source")
    )
    salted_hash = when(col("repeat") > 0, xxhash64("repeat", "draw")).otherwise(
        col("draw")
    )
    hashed_df = add_duplicate_index(hashed_df, "draw").withColumn("draw", salted_hash)
    joined_df = hashed_df.join(rates, expr("origin <=> source"))
    sampled_df = joined_df.withColumn("copies", poisson_quantile(uniform, col("rate")))
    last_copy = col("copies") - 1
    batch_starts = when(
        last_copy >= 0, sequence(lit(0), last_copy, lit(COPIES_PER_RUN))
    )
    batches_df = sampled_df.withColumn("start", explode(batch_starts))
    if (max_rate or 0) > COPIES_PER_RUN:
        batches_df = batches_df.repartition("draw", "start")
    copy_indices = sequence(
        "start", least(col("start") + COPIES_PER_RUN - 1, last_copy)
    )
    shuffled_df = (
        batches_df.withColumn("copy", explode(copy_indices))
        .withColumn("shuffle_key", xxhash64("draw", "copy"))
        .orderBy("shuffle_key")
    )
    return shuffled_df.select(*doc_cols, *sampling_cols).toDF(
        *docs.columns, *sampling_cols
    )


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.7,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the `size`, `target_weight` and required sampling `rate` for each `source`.

    Weights are fractions of total `size` (default: text bytes), and the mixture is `epochs` times
    the input size. A null source is treated as its own group. Without `weights`, each source is
    weighted by its size raised to `exponent`, which upsamples small sources. Sources missing from
    `weights` or with no size get weight 0, and the remaining weights are normalized to sum to 1.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("Weights and epochs must be finite and not negative")
    source_size = F.sum(text_bytes() if size is None else size).alias("size")
    sizes_df = materialize_temp_table(docs.groupBy("source").agg(source_size))
    weight = (
        F.pow("size", lit(exponent)) if weights is None else _configured_weight(weights)
    )
    weighted_df = sizes_df.withColumn(
        "weight", when((col("size") > 0) & (weight > 0), weight)
    )
    total_size, total_weight = weighted_df.agg(F.sum("size"), F.sum("weight")).first()
    target_weight = col("weight") / (total_weight or 1.0)
    rate = target_weight * float(epochs * (total_size or 0)) / nullifzero("size")
    rates = weighted_df.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )
    return rates.fillna(0.0, ["target_weight", "rate"])


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF with this `mean` reaches `probability`.

    Terms are computed in log space to avoid underflow for large means. The truncated tail has
    probability below 2^-53.
    """

    def add_term(state: Column, count: Column) -> Column:
        cdf = state["reached"] + exp(state["log_term"])
        return struct(
            (state["log_term"] + log(mean / count)).alias("log_term"),
            cdf.alias("reached"),
            state["goal"].alias("goal"),
            when(cdf < state["goal"], count).otherwise(state["count"]).alias("count"),
        )

    counts = sequence(lit(1), ceil(mean + 9 * sqrt(mean) + 12).cast("int"))
    initial_state = struct(
        (-mean).alias("log_term"),
        lit(0.0).alias("reached"),
        probability.alias("goal"),
        lit(0).alias("count"),
    )
    return aggregate(counts, initial_state, add_term, lambda state: state["count"])


def _configured_weight(weights: Mapping[str | None, float]) -> Column:
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(by_source)).cast("array<string>"),
        lit(list(by_source.values())).cast("array<double>"),
    )
    null_source_weight = float(weights.get(None, 0))
    return when(isnull("source"), null_source_weight).otherwise(
        try_element_at(weight_map, "source")
    )
