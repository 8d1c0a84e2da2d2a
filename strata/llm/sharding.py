"""Balanced output shards by best-fit-decreasing bin packing.

Equal texts form a group that stays together. Groups sorted by size, largest first, go to
the shard with the least room that still holds them, found by bisecting the sorted room
left. The capacity starts at an equal share of all bytes and grows only until the given
number of shards suffices.

The table may hold more groups than one machine can list. So each task first packs its
small groups into blocks the same way, and only blocks are dealt to shards: their number
depends on the number of shards, not on the number of rows.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.stored import stored

# Blocks that one shard's share of the bytes is cut into. More blocks balance better.
BLOCKS_PER_SHARD = 64

# Rows of a shard are numbered in so many parts side by side.
NUMBERING_PARTS = 1024


class Bins:
    """Bins of one capacity; each size takes the tightest room that holds it."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = 0
        self._room: list[tuple[int, int]] = []  # (room left, bin), sorted

    def put(self, size: int) -> int:
        """The bin for ``size``; one over the capacity gets a bin of its own."""
        at = bisect_left(self._room, (size, -1))
        if at < len(self._room):
            left, number = self._room.pop(at)
        else:
            left, number = self.capacity, self.count
            self.count += 1
        insort(self._room, (left - size, number))
        return number


def fill_shards(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each size, with the smallest capacity found for which ``shards`` suffice."""

    def deal(capacity: int) -> tuple[int, list[int]]:
        bins = Bins(capacity)
        dealt = [0] * len(sizes)
        for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            dealt[i] = bins.put(sizes[i])
        return bins.count, dealt

    largest = max(sizes, default=1)
    low = max(-(-sum(sizes) // shards), largest)
    high = low + largest  # a new bin opens only when every other is filled past ``low``
    while low < high:
        middle = (low + high) // 2
        if deal(middle)[0] <= shards:
            high = middle
        else:
            low = middle + 1
    return deal(high)[1]


def assign_shards(docs: DataFrame, shards: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``size`` (bytes to store), ``shard`` and ``slot``, its place in the shard.

    Sizes of the shards come out near equal. A row's size is the UTF-8 length of its text
    plus 8; a null text counts as none. Equal texts, and all null texts, share a shard;
    only a group larger than an equal share of all bytes is cut, into runs of rows by
    id, because no shard could hold it and stay equal to the others. Slots run from 0
    without gaps. An empty table gives no rows. Existing columns of those three names
    are replaced.
    """
    spark = docs.sparkSession
    rows = docs.drop("size", "shard", "slot").withColumns(
        {
            "size": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 8,
            "__text": F.xxhash64(F.col(text_col).isNull(), text_col),
        }
    )
    total = rows.agg(F.sum("size")).first()[0] or 1
    share = -(-total // shards)
    capacity = -(-share // BLOCKS_PER_SHARD)

    runs = (
        rows.groupBy("__text")
        .agg(F.sum("size").alias("bytes"))
        .withColumn("__runs", F.ceil(F.col("bytes") / share).cast("int"))
        .withColumn("bytes", (F.col("bytes") / F.col("__runs")).cast("long"))
        .withColumn("__run", F.explode(F.sequence(F.lit(0), F.col("__runs") - 1)))
    )

    def to_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, bins = TaskContext.get().partitionId() << 33, Bins(capacity)
        for frame in frames:
            yield frame.assign(block=[first + bins.put(size) for size in frame["bytes"]])

    blocks = stored(
        runs.sortWithinPartitions(F.desc("bytes"), "__text", "__run")
        .mapInPandas(to_blocks, "__text long, bytes long, __runs int, __run int, block long")
    )
    sizes = blocks.groupBy("block").agg(F.sum("bytes").alias("bytes")).orderBy("block").collect()
    dealt = fill_shards([r["bytes"] for r in sizes], shards)
    shard_of = spark.createDataFrame(
        [(r["block"], s) for r, s in zip(sizes, dealt, strict=True)], "block long, shard int"
    )
    places = blocks.join(shard_of, "block").groupBy("__text").agg(
        F.array_sort(F.collect_list(F.struct("__run", "shard"))).alias("__shards")
    )
    run = F.pmod(F.xxhash64(F.lit("run"), id_col), F.size("__shards")).cast("int")
    placed = rows.join(places, "__text").withColumn("shard", F.get("__shards", run)["shard"]).drop("__shards")
    return number_slots(placed, id_col).drop("__text")


def number_slots(placed: DataFrame, id_col: str) -> DataFrame:
    """``placed`` with ``slot``, numbering each shard's rows from 0 without gaps.

    A shard's rows are numbered in parts by a hash of the id, each part starting where
    the ones before it end, so a shard never passes through one task.
    """
    parts = placed.withColumn("__part", F.pmod(F.xxhash64(id_col), F.lit(NUMBERING_PARTS)).cast("int"))
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parts.groupBy("shard", "__part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "__part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"))
    )
    own = F.row_number().over(Window.partitionBy("shard", "__part").orderBy(id_col, "__text"))
    return (
        parts.withColumn("__own", own)
        .join(starts, ["shard", "__part"])
        .withColumn("slot", F.col("__start") + F.col("__own") - 1)
        .drop("__part", "__start", "__own")
    )
