"""Sharding by fixed virtual slots.

Records are hashed into a fixed, large number of virtual slots.  Bytes and
rows are summed per slot, and a small versioned table says which shard holds
which slot.  Growing, shrinking or rebalancing the shards only edits that
table, so only the rows of edited slots move.

Everything that touches records is a DataFrame expression.  The driver sees
one row per slot, never more than ``slots`` rows.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192


def virtual_slot(keys: list[Column], slots: int = SLOTS) -> Column:
    """The slot of a record: a hash of its key columns (nulls allowed)."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def place_slots(sizes: dict[int, int], shards: int, slots: int = SLOTS,
                placed: list[int] | None = None, slack: float = 0.0005) -> list[int]:
    """The shard of every slot, with byte totals as equal as whole slots allow.

    ``placed`` is the map to edit: slots stay where they are unless their shard
    is closed or too full.  Without it the heaviest slots are dealt first, each
    to the lightest shard.  Then single slots move from the fullest shard to the
    emptiest until the two differ by at most ``slack`` of the mean, or no move
    brings them closer.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    home = [s if s is not None and s < shards else None for s in (placed or [None] * slots)]
    load, held = [0] * shards, [set() for _ in range(shards)]
    for slot, shard in enumerate(home):
        if shard is not None:
            load[shard] += sizes.get(slot, 0)
            held[shard].add(slot)
    lightest = [(total, shard) for shard, total in enumerate(load)]
    heapq.heapify(lightest)
    for slot in sorted((s for s in range(slots) if home[s] is None), key=lambda s: (-sizes.get(s, 0), s)):
        total, shard = heapq.heappop(lightest)
        home[slot] = shard
        held[shard].add(slot)
        load[shard] = total + sizes.get(slot, 0)
        heapq.heappush(lightest, (load[shard], shard))
    allowed = slack * sum(load) / shards
    while True:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        movable = [s for s in held[full] if 0 < sizes.get(s, 0) < gap]
        if gap <= allowed or not movable:
            return home
        slot = min(movable, key=lambda s: (abs(2 * sizes[s] - gap), s))
        held[full].remove(slot)
        held[empty].add(slot)
        home[slot] = empty
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]


def save_map(spark: SparkSession, path: str, placed: list[int], version: int) -> None:
    """Store a slot map as a new version; an existing version is never replaced."""
    listed = F.split(F.lit(",".join(map(str, placed))), ",").cast("array<int>")
    (spark.range(1, numPartitions=1).select(F.posexplode(listed).alias("virtual_slot", "shard"))
     .write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={version}"))


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """A stored slot map: virtual_slot, shard."""
    return spark.read.parquet(f"{path.rstrip('/')}/version={version}")


def assign_shards(records: DataFrame, keys: list[str], size: str, shards: int, map_path: str,
                  version: int = 0, slots: int = SLOTS) -> DataFrame:
    """Give every record its shard and its position there.

    Adds virtual_slot, shard and slot, the record's position within its shard,
    gapless from 0.  ``keys`` should tell records apart: rows with equal keys
    share a virtual slot.  Null sizes count as 0.  ``version`` is the number
    under which the new map is stored below ``map_path``; when it is above 0,
    the version before it is edited.  An empty table gives no rows.  Columns of
    the records that are named like an added one are replaced.
    """
    spark = records.sparkSession
    slotted = records.select(F.struct("*").alias("record"), virtual_slot([F.col(k) for k in keys], slots).alias("virtual_slot"))
    # At most one row per slot reaches the driver.
    totals = slotted.groupBy("virtual_slot").agg(F.sum(F.coalesce(F.col("record")[size], F.lit(0))), F.count("*")).collect()
    before = None
    if version:
        before = [None] * slots
        for slot, shard in load_map(spark, map_path, version - 1).collect():
            before[slot] = shard
    placed = place_slots({slot: int(total) for slot, total, _ in totals}, shards, slots, before)
    save_map(spark, map_path, placed, version)
    rows = {slot: n for slot, _, n in totals}
    filled, first = [0] * shards, []
    for slot, shard in enumerate(placed):
        first.append(filled[shard])
        filled[shard] += rows.get(slot, 0)
    starts = F.split(F.lit(",".join(map(str, first))), ",").cast("array<bigint>")
    slot_map = load_map(spark, map_path, version).withColumn("first", F.element_at(starts, F.col("virtual_slot") + 1))
    within = Window.partitionBy("virtual_slot").orderBy(*[F.col("record")[k] for k in keys])
    # The map has exactly ``slots`` rows, so it can be broadcast at any input size.
    placed_rows = slotted.withColumn("nth", F.row_number().over(within)).join(F.broadcast(slot_map), "virtual_slot")
    kept = [F.col("record")[c].alias(c) for c in records.columns if c not in ("virtual_slot", "shard", "slot")]
    return placed_rows.select(*kept, "virtual_slot", "shard", (F.col("first") + F.col("nth") - 1).alias("slot"))
