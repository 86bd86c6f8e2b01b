"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

A record's slot is a hash of its text, so it is stable and duplicate texts are co-located. Only the
map refers to shards. Rebalancing or changing the shard count updates a few map entries and saves
a new version, and only the records in those slots move.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from tillcards.functions.numbers import bigint_array_literal
from tillcards.llm.corpus import (
    add_duplicate_index,
    text_bytes,
    text_or_empty,
    with_temp_column_names,
)
from tillcards.sinks.versioned import get_latest_version, version_path, write_version

VIRTUAL_SLOTS = 4096
RECORD_OVERHEAD = 8
TASK_BYTES = 256 << 20


@dataclass(frozen=True)
class ShardMap:
    """One version of the shard map. `owners` holds each slot's shard, or -1 if unassigned.

    `spread_texts` holds the hashes of skewed texts, whose duplicates alone would exceed a shard,
    or both the task size limit and two average slots. Their records are salted by ID, and records
    that also share an ID go round-robin to subsequent slots. Each version adds fewer skewed texts
    than there are slots.
    """

    version: int
    shards: int
    owners: tuple[int, ...]
    spread_texts: tuple[int, ...] = ()

    def with_slots(self, docs: DataFrame) -> DataFrame:
        """Add or replace `virtual_slot` on a DataFrame with `doc_id` and `text` columns."""
        docs = docs.drop("virtual_slot")
        text_hash = _text_hash()
        unsalted = docs.withColumn("virtual_slot", self._slot(text_hash))
        if not self.spread_texts:
            return unsalted
        is_skewed = text_hash.isin(*self.spread_texts)
        skewed, input_cols = with_temp_column_names(
            docs.filter(is_skewed), record=xxhash64(text_hash, "doc_id")
        )
        slot = self._slot(self._slot(col("record")) + col("repeat"))
        return unsalted.filter(~is_skewed).union(
            add_duplicate_index(skewed, "record").select(*input_cols, slot)
        )

    def _slot(self, value: Column) -> Column:
        return pmod(value, lit(len(self.owners))).cast("int")


def record_size() -> Column:
    """Return a record's size in bytes: its UTF-8 text length (0 if null) plus a fixed overhead."""
    return text_bytes() + RECORD_OVERHEAD


def shard_documents(
    docs: DataFrame, num_shards: int, map_dir: str, num_slots: int = VIRTUAL_SLOTS
) -> DataFrame:
    """Assign each document to a shard and save the shard map in `map_dir`.

    An existing map is rebalanced and keeps its slot count; an unchanged map is not saved again.
    Adds or replaces `size`, `virtual_slot`, `shard`, `position` (contiguous from 0 within a shard)
    and `map_version`. Positions are computed per slot, so no task has to hold a whole shard. Use
    at least 100 slots per shard.

    Null text is treated as empty, and a null ID as an ordinary ID. Duplicate rows are kept and
    shuffled among the other rows in their slot, or spread across slots if they would overfill it.
    Empty input produces an empty result and an evenly distributed map.
    """
    spark = docs.sparkSession
    stored_map = load_shard_map(spark, map_dir)
    shard_map = stored_map or ShardMap(0, num_shards, (-1,) * num_slots)
    if not 1 <= num_shards <= len(shard_map.owners):
        raise ValueError(
            f"The number of shards must be from 1 to {len(shard_map.owners)}"
        )

    docs = docs.withColumn("size", record_size())
    slotted = shard_map.with_slots(docs)
    sizes, counts = _compute_slot_loads(slotted, len(shard_map.owners))
    skew_threshold = min(
        sum(sizes) / num_shards, max(2 * sum(sizes) / len(sizes), TASK_BYTES)
    )
    if max(sizes) > skew_threshold:
        skewed_hashes = {
            *shard_map.spread_texts,
            *_find_oversized_text_hashes(docs, skew_threshold),
        }
        shard_map = replace(shard_map, spread_texts=tuple(sorted(skewed_hashes)))
        slotted = shard_map.with_slots(docs)
        sizes, counts = _compute_slot_loads(slotted, len(shard_map.owners))
    owners = rebalance(shard_map.owners, sizes, num_shards)
    shard_map = replace(shard_map, shards=num_shards, owners=owners)
    if shard_map != stored_map:
        shard_map = _save_shard_map(spark, shard_map, map_dir)

    shard_counts, slot_offsets = Counter(), []
    for owner, count in zip(owners, counts):
        slot_offsets.append(shard_counts[owner])
        shard_counts[owner] += count
    # Until rows are numbered, `position` holds a hash used as a pseudorandom sort key per slot.
    slot = col("virtual_slot")
    duplicate_index = row_number().over(
        Window.partitionBy(slot, "position").orderBy("doc_id")
    )
    slot_row_number = row_number().over(Window.partitionBy(slot).orderBy("position"))
    return (
        slotted.withColumn("shard", bigint_array_literal(owners)[slot].cast("int"))
        .withColumn("position", xxhash64("doc_id", "text"))
        .repartition(slot)
        .withColumn("position", xxhash64("position", duplicate_index))
        .withColumn(
            "position", bigint_array_literal(slot_offsets)[slot] + slot_row_number - 1
        )
        .withColumn("map_version", lit(shard_map.version))
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of `shard_documents` to a new directory as Parquet partitioned by shard."""
    sharded.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def rebalance(
    owners: Sequence[int], sizes: Sequence[int], num_shards: int
) -> tuple[int, ...]:
    """Reassign slots to balance bytes across `num_shards` shards while moving few slots.

    Each shard releases as many slots as it can without dropping below the mean size, and a removed
    shard releases all of them. Released slots go, largest first, to the least-loaded shard. No
    shard exceeds the mean by more than one slot. Empty slots are assigned round-robin for future
    records.
    """
    new_owners = list(owners)
    loads = [0] * num_shards
    unassigned = []
    for owner, size in zip(owners, sizes):
        if 0 <= owner < num_shards:
            loads[owner] += size
    target_size = sum(sizes) / num_shards
    for slot in sorted(range(len(owners)), key=lambda slot: -sizes[slot]):
        owner = owners[slot]
        if not sizes[slot]:
            new_owners[slot] = slot % num_shards
        elif not 0 <= owner < num_shards:
            unassigned.append(slot)
        elif loads[owner] - sizes[slot] >= target_size:
            loads[owner] -= sizes[slot]
            unassigned.append(slot)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned:
        load, new_owners[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[slot], new_owners[slot]))
    return tuple(new_owners)


def load_shard_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> ShardMap | None:
    """Load a shard map version (default: the latest complete one), or None if there is no map."""
    if not (version := version or get_latest_version(spark, map_dir)):
        return None
    row = spark.read.parquet(version_path(map_dir, version)).first()
    return ShardMap(version, row.shards, tuple(row.owners), tuple(row.spread_texts))


def _save_shard_map(spark: SparkSession, shard_map: ShardMap, map_dir: str) -> ShardMap:
    map_df = spark.range(1, numPartitions=1).select(
        lit(shard_map.shards).alias("shards"),
        bigint_array_literal(shard_map.owners).alias("owners"),
        bigint_array_literal(shard_map.spread_texts).alias("spread_texts"),
    )
    return replace(shard_map, version=write_version(map_df, map_dir))


def _compute_slot_loads(
    slotted: DataFrame, num_slots: int
) -> tuple[list[int], list[int]]:
    """Return the total bytes and record count of each slot."""
    sizes, counts = [0] * num_slots, [0] * num_slots
    loads = slotted.groupBy("virtual_slot").agg(F.sum("size"), F.count("*"))
    for slot, size, count in loads.collect():
        sizes[slot], counts[slot] = size, count
    return sizes, counts


def _find_oversized_text_hashes(docs: DataFrame, max_bytes: float) -> list[int]:
    groups = docs.groupBy(_text_hash().alias("hash")).agg(F.sum("size").alias("size"))
    return [row.hash for row in groups.filter(col("size") > max_bytes).collect()]


def _text_hash() -> Column:
    return xxhash64(text_or_empty())
