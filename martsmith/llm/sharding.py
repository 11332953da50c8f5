"""Assign records to size-balanced shards using a fixed set of virtual hash slots.

Each key always hashes to the same one of a few thousand slots, and a small persisted map assigns
slots to shards. Rebalancing writes a new version of that map, so only records in reassigned slots
change shards. Records are processed entirely with built-in Spark functions; only the per-slot totals
are collected to the driver.

Each record has an ``id``, a ``size`` and a ``key``, passed as columns. Records with the same key are
colocated in one shard, unless their slot alone exceeds the target shard size. The map marks such a
slot as scattered, and its records are rehashed by id across all slots. Null keys and ids are treated
as regular values, a null size counts as 0, and duplicate rows are counted individually.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, pmod, struct, when, xxhash64

from martsmith.llm.corpus import prefix_sum_bucket, with_exclusive_prefix_sum
from martsmith.sources import files


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards."""

    version: int
    shards: int
    shard_of_slot: list[int]
    scattered_slots: list[int]

    def slot(self, key: Column | str, record_id: Column | str) -> Column:
        """Return the virtual slot of each record."""
        key_slot, id_slot = (
            pmod(xxhash64(column), lit(len(self.shard_of_slot)))
            for column in (key, record_id)
        )
        return (
            when(key_slot.isin(self.scattered_slots), id_slot)
            .otherwise(key_slot)
            .cast("int")
        )

    def shard(self, key: Column | str, record_id: Column | str) -> Column:
        """Return the shard of each record. The map is embedded in the query plan as a literal to avoid a join."""
        return from_json(lit(json.dumps(self.shard_of_slot)), "array<int>")[
            self.slot(key, record_id)
        ]


def read_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Read a slot map version from ``folder`` (the latest by default), or return None if it does not exist."""
    file_name = files.get_last_matching_name(
        spark,
        f"{folder}/{'*.json' if version is None else _version_file_name(version)}",
    )
    return (
        SlotMap(**json.loads(files.read_text(spark, f"{folder}/{file_name}")))
        if file_name
        else None
    )


def rebalance(
    records: DataFrame,
    folder: str,
    num_shards: int,
    key: Column | str,
    record_id: Column | str,
    size: Column | str,
    slots: int = 4096,
    tolerance: float = 0.01,
) -> SlotMap:
    """Rebalance the slot map in ``folder`` across ``num_shards`` shards, writing a new version if it changes.

    Slots are moved off a shard only if it was removed or exceeds the target size by more than ``tolerance``.
    The number of ``slots`` is fixed by the first version and should be much larger than the number of shards.
    """
    spark = records.sparkSession
    current_map = read_slot_map(spark, folder) or SlotMap(0, 0, [-1] * slots, [])
    if not 0 < num_shards <= len(current_map.shard_of_slot):
        raise ValueError(
            f"{len(current_map.shard_of_slot)} slots cannot fill {num_shards} shards"
        )

    def compute_slot_sizes(slot_map: SlotMap) -> list[int]:
        totals = dict(
            records.groupBy(slot_map.slot(key, record_id)).agg(F.sum(size)).collect()
        )
        return [totals.get(slot) or 0 for slot in range(len(slot_map.shard_of_slot))]

    new_map, slot_sizes = current_map, compute_slot_sizes(current_map)
    target_size = sum(slot_sizes) / num_shards
    if oversized := {
        slot for slot, slot_size in enumerate(slot_sizes) if slot_size > target_size
    }:
        new_map = replace(
            current_map,
            scattered_slots=sorted(oversized.union(current_map.scattered_slots)),
        )
        slot_sizes = compute_slot_sizes(new_map)
    new_map = replace(
        new_map,
        shards=num_shards,
        shard_of_slot=_balance_slots(
            current_map.shard_of_slot, slot_sizes, num_shards, tolerance
        ),
    )
    if new_map == current_map:
        return current_map
    new_map = replace(new_map, version=current_map.version + 1)
    files.publish_text(
        spark,
        f"{folder}/{_version_file_name(new_map.version)}",
        json.dumps(asdict(new_map)),
    )
    return new_map


def with_shard_positions(
    records: DataFrame, slot_map: SlotMap, key: Column | str, record_id: str
) -> DataFrame:
    """Return each ``record`` as a struct, with its ``virtual_slot``, ``shard`` and ``position`` in the shard.

    Positions are contiguous from 0, in a deterministic pseudorandom order based on the hash of the id.
    No single task sorts an entire shard.
    """
    sharded_df = records.select(
        struct("*").alias("record"),
        slot_map.slot(key, record_id).alias("virtual_slot"),
        slot_map.shard(key, record_id).alias("shard"),
    )
    id_cols = [col("record")[record_id], col("virtual_slot")]
    indexed_df = with_exclusive_prefix_sum(
        sharded_df, "position", lit(1), ["shard"], prefix_sum_bucket(*id_cols), id_cols
    )
    return indexed_df.select("record", "virtual_slot", "shard", "position")


def write_shards(
    records: DataFrame,
    slot_map: SlotMap,
    key: Column | str,
    record_id: Column | str,
    path: str,
) -> None:
    """Write the records to a new Parquet folder partitioned by ``shard``, replacing any column of that name.

    This takes a single shuffle, and Spark splits large shards across multiple tasks and files.
    """
    sharded_df = records.withColumn("shard", slot_map.shard(key, record_id))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _balance_slots(
    shard_of_slot: list[int], slot_sizes: list[int], num_shards: int, tolerance: float
) -> list[int]:
    """Evict slots from overloaded shards, then greedily place unassigned slots, largest first, on the smallest shard."""
    target_size = sum(slot_sizes) / num_shards
    shard_sizes = [0] * num_shards
    slot_counts = [0] * num_shards
    for slot, shard in enumerate(shard_of_slot):
        if 0 <= shard < num_shards:
            shard_sizes[shard] += slot_sizes[slot]
            slot_counts[shard] += 1
    is_overloaded = [size > target_size * (1 + tolerance) for size in shard_sizes]

    unassigned_slots = []
    for slot in sorted(range(len(slot_sizes)), key=lambda slot: -slot_sizes[slot]):
        shard = shard_of_slot[slot]
        if not 0 <= shard < num_shards:
            unassigned_slots.append(slot)
        elif is_overloaded[shard] and 0 < slot_sizes[slot] < 2 * (
            shard_sizes[shard] - target_size
        ):
            unassigned_slots.append(slot)
            shard_sizes[shard] -= slot_sizes[slot]
            slot_counts[shard] -= 1

    assignment = list(shard_of_slot)
    shard_heap = sorted(zip(shard_sizes, range(num_shards)))
    for slot in unassigned_slots:
        if slot_sizes[slot]:
            size, shard = shard_heap[0]
            heapq.heapreplace(shard_heap, (size + slot_sizes[slot], shard))
        else:
            # Balance empty slots by count, since they will fill at the same rate.
            shard = slot_counts.index(min(slot_counts))
        assignment[slot] = shard
        slot_counts[shard] += 1
    return assignment
