"""Documents dealt into shards of near-equal size through fixed virtual slots.

A document's slot is a hash of its doc_id and never changes.  The bytes of each
slot are added up, and a small map from slots to shards, stored with a version,
decides where slots go.  Rebalancing edits the map: it moves as few slots as it
takes, and every other document stays in its shard.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from credence.llm.texts import documents
from credence.session import run_folder, stored

SLOTS = 4096
SHARDS = 8


@dataclass(frozen=True)
class SlotMap:
    """Version of a map, and the shard of each slot."""

    version: int
    shard: tuple[int, ...]


def initial_map(slot_bytes: list[int], shards: int) -> SlotMap:
    """Give each slot, the largest first, to the lightest shard so far."""
    load = [(0, shard) for shard in range(shards)]
    shard_of = [0] * len(slot_bytes)
    for slot in sorted(range(len(slot_bytes)), key=lambda s: (-slot_bytes[s], s)):
        size, shard = heapq.heappop(load)
        shard_of[slot] = shard
        heapq.heappush(load, (size + slot_bytes[slot], shard))
    return SlotMap(1, tuple(shard_of))


def rebalanced(old: SlotMap, slot_bytes: list[int], shards: int, tolerance: float = 0.05) -> SlotMap:
    """The next version, for new sizes or another number of shards.

    Slots leave shards that no longer exist, then move from the heaviest to the
    lightest shard while their sizes differ by more than ``tolerance`` of the
    mean and a slot fits between them.
    """
    shard_of = list(old.shard)
    load = [0] * shards
    for slot, shard in enumerate(shard_of):
        if shard < shards:
            load[shard] += slot_bytes[slot]
    for slot in sorted(range(len(shard_of)), key=lambda s: (-slot_bytes[s], s)):
        if shard_of[slot] >= shards:
            shard_of[slot] = load.index(min(load))
            load[shard_of[slot]] += slot_bytes[slot]
    while True:
        heavy, light = load.index(max(load)), load.index(min(load))
        gap = load[heavy] - load[light]
        if gap <= tolerance * sum(load) / shards:
            break
        fitting = [(slot_bytes[s], -s) for s, shard in enumerate(shard_of)
                   if shard == heavy and 0 < slot_bytes[s] <= gap / 2]
        if not fitting:
            break
        size, slot = max(fitting)
        shard_of[-slot] = light
        load[heavy] -= size
        load[light] += size
    return SlotMap(old.version + 1, tuple(shard_of))


def save_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> None:
    """Store a version of the map beside the earlier ones."""
    spark.createDataFrame(list(enumerate(slot_map.shard)), "virtual_slot int, shard int") \
         .coalesce(1).write.parquet(f"{folder}/version={slot_map.version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> SlotMap:
    """A stored version of the map, by default the latest."""
    table = spark.read.parquet(folder)
    version = version or table.agg(F.max("version")).first()[0]
    rows = table.where(F.col("version") == version).orderBy("virtual_slot").collect()
    return SlotMap(version, tuple(row["shard"] for row in rows))


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and virtual_slot of each document.

    The size is that of the UTF-8 text plus one; a missing text counts as empty.
    Rows without a doc_id share one slot.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_totals(sized: DataFrame, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and rows of each slot; as many numbers as there are slots."""
    size, rows = [0] * slots, [0] * slots
    for row in sized.groupBy("virtual_slot").agg(F.sum("size").alias("size"),
                                                 F.count("*").alias("rows")).collect():
        size[row["virtual_slot"]], rows[row["virtual_slot"]] = row["size"], row["rows"]
    return size, rows


def place_documents(sized: DataFrame, slot_map: SlotMap, slot_rows: list[int]) -> DataFrame:
    """Add each document's shard and its place in it, numbered without gaps."""
    filled = [0] * (max(slot_map.shard) + 1)
    places = []
    for slot, shard in enumerate(slot_map.shard):
        places.append((slot, shard, filled[shard]))
        filled[shard] += slot_rows[slot]
    table = sized.sparkSession.createDataFrame(places, "virtual_slot int, shard int, first long")
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    # The map has one row for each slot, so it is small whatever the corpus.
    return (sized.withColumn("place", F.row_number().over(order) - 1)
            .join(F.broadcast(table), "virtual_slot")
            .withColumn("slot", F.col("first") + F.col("place"))
            .drop("first", "place"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and place of every document, for eight shards of near-equal bytes."""
    sized = stored(with_slots(documents(spark, base_dir)), "sized-documents")
    size, rows = slot_totals(sized)
    folder = run_folder(spark, "slot-map")
    save_map(spark, initial_map(size, SHARDS), folder)
    placed = place_documents(sized, load_map(spark, folder), rows)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
