"""Sharding over fixed virtual slots.

Rows are hashed into thousands of slots whose number never changes.  The bytes
of each slot are summed, and a small map from slot to shard is kept in numbered
versions.  Rebalancing edits the map, so only the rows of moved slots move.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.llm.staging import stage

SLOTS = 8192
#: Bytes that a row takes besides its text.
ROW_BYTES = 16
_MAP = "version int, virtual_slot int, shard int, first long"


def slotted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """id, size, text_crc32 and virtual slot of each row; null texts count as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(slots)).cast("int"))


def rebalance(shard: dict[int, int], size: dict[int, int], shards: int) -> dict[int, int]:
    """The map with slots moved from the fullest shard to the emptiest, until no move makes them more equal.

    Slots on shards that no longer exist are dealt out first, largest first.
    """
    shard = dict(shard)
    held: list[set[int]] = [set() for _ in range(shards)]
    total = [0] * shards
    homeless = []
    for slot, own in shard.items():
        if own < shards:
            held[own].add(slot)
            total[own] += size.get(slot, 0)
        else:
            homeless.append(slot)
    for slot in sorted(homeless, key=lambda s: (-size.get(s, 0), s)):
        to = total.index(min(total))
        held[to].add(slot)
        total[to] += size.get(slot, 0)
        shard[slot] = to
    while True:
        full, low = total.index(max(total)), total.index(min(total))
        gap = total[full] - total[low]
        slot = min((s for s in held[full] if 0 < size.get(s, 0) < gap), key=lambda s: (abs(2 * size[s] - gap), s), default=None)
        if slot is None:
            return shard
        held[full].remove(slot)
        held[low].add(slot)
        total[full] -= size[slot]
        total[low] += size[slot]
        shard[slot] = low


def latest_map(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """Number of the newest slot map stored under ``path``, and its shard of each slot; 0 and none without a map."""
    try:
        maps = spark.read.schema(_MAP).parquet(path)
    except AnalysisException:
        return 0, {}
    version = maps.agg(F.max("version")).first()[0] or 0
    return version, {r["virtual_slot"]: r["shard"] for r in maps.filter(F.col("version") == version).collect()}


def shard_rows(docs: DataFrame, shards: int, map_path: str, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Rows with their shard, their place in it and the version of the slot map that put them there.

    The newest map stored under ``map_path`` is rebalanced for the bytes of
    ``docs`` and stored as the next version, so a later run moves few slots.
    The first map starts from slot modulo ``shards``.  Only the slots' totals,
    at most ``slots`` rows, reach the driver.  Equal rows share a slot.
    """
    rows = stage(slotted(docs, id_col, text_col, slots))
    totals = rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()
    size, count = {r[0]: r[1] for r in totals}, {r[0]: r[2] for r in totals}
    version, current = latest_map(docs.sparkSession, map_path)
    own = rebalance({s: current.get(s, s % shards) for s in range(slots)}, size, shards)
    first: dict[int, int] = {}
    table = []
    for slot in range(slots):
        table.append((version + 1, slot, own[slot], first.get(own[slot], 0)))
        first[own[slot]] = first.get(own[slot], 0) + count.get(slot, 0)
    new = docs.sparkSession.createDataFrame(table, _MAP).coalesce(1)
    new.write.mode("append").parquet(map_path)
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("id", "text_crc32")) - 1
    placed = rows.withColumn("place", place).join(F.broadcast(new), "virtual_slot")
    return placed.select("id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("place"), "virtual_slot", "version")
