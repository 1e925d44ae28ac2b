"""Sharding by fixed virtual slots.

Every record is hashed to one of `SLOTS` virtual slots for good. Bytes are
summed per slot, and a small map from slot to shard, stored under a version
number, says where each slot lives. Rebalancing edits the map; records never
change their slot, so only the slots whose entry changed move.

The map is made largest slot first, each to the shard with the fewest bytes so
far, which leaves shards within about one small slot of each other. It has
`SLOTS` rows however large the input is, so the driver may hold it.

Defined results: a null text has size 1 and is placed like any other; a null
or repeated id is hashed together with the text, so copies of a row share a
slot; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.llm.tables import read_table, stored
from ordersight.session import fresh_folder

SLOTS = 4096
SHARDS = 8
MAP_SCHEMA = "virtual_slot bigint, shard int, bytes bigint, version int"


def slotted(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """`doc_id, size, text_crc32, virtual_slot` for every record; size is the text's UTF-8 bytes plus one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).alias("virtual_slot"),
    )


def slot_sizes(records: DataFrame) -> dict[int, int]:
    """Bytes per virtual slot: at most `SLOTS` entries."""
    return {r[0]: r[1] for r in records.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def place_slots(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A first map: the largest slot goes to the emptiest shard, and so on."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        load, placed[slot] = heapq.heappop(loads)
        heapq.heappush(loads, (load + sizes[slot], placed[slot]))
    return placed


def rebalance(placed: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The map edited for new sizes or more shards, moving few slots.

    Slots leave the fullest shard for the emptiest one as long as that narrows
    the gap between the two. Slots that the old map doesn't know are placed first.
    """
    loads = {shard: 0 for shard in range(shards)}
    held: dict[int, list[tuple[int, int]]] = {shard: [] for shard in loads}
    new = dict(placed)
    for slot in sorted(sizes, key=lambda s: (s not in placed, -sizes[s], s)):
        new.setdefault(slot, min(loads, key=lambda s: (loads[s], s)))
        loads[new[slot]] += sizes[slot]
        held[new[slot]].append((sizes[slot], slot))
    while True:
        full, free = max(loads, key=lambda s: (loads[s], s)), min(loads, key=lambda s: (loads[s], s))
        fitting = [x for x in held[full] if 0 < x[0] < loads[full] - loads[free]]
        if not fitting:
            return new
        size, slot = moved = min(fitting, key=lambda x: (abs(2 * x[0] - loads[full] + loads[free]), x[1]))
        held[full].remove(moved)
        held[free].append(moved)
        loads[full] -= size
        loads[free] += size
        new[slot] = free


def write_map(spark: SparkSession, folder: str, version: int, placed: dict[int, int], sizes: dict[int, int]) -> None:
    """Stores one version of the map; earlier versions stay readable."""
    rows = [(slot, shard, sizes.get(slot, 0), version) for slot, shard in sorted(placed.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"version-{version:06d}"))


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(os.path.join(folder, f"version-{version:06d}"))


def assign_shards(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Adds `shard`, and `slot`: the record's place in its shard, without gaps from 0.

    A shard's places are numbered virtual slot by virtual slot. Only the map's
    rows are numbered in one go; records are numbered within their own slot.
    """
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("n")).join(F.broadcast(slot_map), "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    placed = records.withColumn("place", place).join(F.broadcast(starts), "virtual_slot")
    return placed.withColumn("slot", F.col("start") + F.col("place") - 1).drop("start", "place")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among eight of nearly equal bytes, and its place there."""
    records = stored(slotted(read_table(spark, folder, "documents")), "slotted-documents")
    sizes = slot_sizes(records)
    maps = fresh_folder(spark, "slot-map")
    write_map(spark, maps, 1, place_slots(sizes, SHARDS), sizes)
    return assign_shards(records, read_map(spark, maps, 1)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
