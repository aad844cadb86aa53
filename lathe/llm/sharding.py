"""Shards of near-equal bytes that never split a group of equal texts.

Texts are dealt by hash into an ordered row of atomic groups, so equal texts
always share a group.  The row is cut into contiguous shards at the smallest
capacity that suffices.  Only the groups' sizes, at most ``GROUPS`` numbers,
leave the executors; the texts are never shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lathe.workspace import cut_lineage

GROUPS = 1 << 16
SLOT_RANGES = 1024
ROW_BYTES = 16


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (NULL has none) plus a fixed cost per row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def text_group(text: Column) -> Column:
    """The atomic group of a text; NULL texts count as equal."""
    return F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int")


def _fits(sums: list[int], shards: int, capacity: int) -> bool:
    """Whether filling each shard as far as it goes needs no more than ``shards``."""
    at = 0
    for _ in range(shards):
        at = bisect_right(sums, sums[at] + capacity) - 1
        if at == len(sums) - 1:
            return True
    return False


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity at which ``shards`` contiguous runs hold all groups."""
    sums = [0, *accumulate(sizes)]
    low, high = max(max(sizes), -(-sums[-1] // shards)), sums[-1]
    while low < high:
        middle = (low + high) // 2
        if _fits(sums, shards, middle):
            high = middle
        else:
            low = middle + 1
    return low


def cut_evenly(sizes: list[int], shards: int) -> list[int]:
    """Where each shard ends, as a count of groups, within the smallest capacity.

    Of the cuts that the capacity allows, the one nearest to an equal share of
    what remains is taken, so that the last shards aren't left short.
    """
    if not sizes:
        return [0] * shards
    capacity = smallest_capacity(sizes, shards)
    sums = [0, *accumulate(sizes)]
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(bisect_left(sums, sums[earliest[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards, 0, -1):
        share = sums[at] + (sums[-1] - sums[at]) / left
        near = bisect_left(sums, share)
        if near > at + 1 and share - sums[near - 1] < sums[near] - share:
            near -= 1
        latest = bisect_right(sums, sums[at] + capacity) - 1
        at = min(max(near, earliest[left - 1]), latest)
        cuts.append(at)
    return cuts


def plan_shards(docs: DataFrame, shards: int, group: Column, size: Column) -> Column:
    """An expression for the shard of a row, from 0, given its group and size columns.

    A group larger than an equal share of what remains gets a shard of its own;
    the others are cut as one row in the order of their numbers.
    """
    totals = dict(docs.groupBy(group.alias("g")).agg(F.sum(size)).collect())
    own = []
    rest = sum(totals.values())
    for g in sorted(totals, key=lambda g: (-totals[g], g))[: shards - 1]:
        if totals[g] * (shards - len(own)) <= rest:
            break
        own.append(g)
        rest -= totals[g]
    row = sorted(totals.keys() - set(own))
    cuts = cut_evenly([totals[g] for g in row], shards - len(own))
    firsts = [row[c] for c in cuts[:-1] if c < len(row)]
    shard = F.lit(len(own))
    for first in firsts:
        shard = shard + (group >= first).cast("int")
    for i, g in enumerate(own):
        shard = F.when(group == g, i).otherwise(shard)
    return shard


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    ``slot`` numbers the rows of a shard from 0 without gaps.  Repeated rows and
    NULL ids each take a slot of their own; an empty table gives no rows.
    """
    text = F.col("text").cast("string")
    rows = cut_lineage(
        docs.select(
            "doc_id",
            text_size(text).alias("size"),
            F.crc32(text).alias("text_crc32"),
            text_group(text).alias("group"),
        )
    )
    placed = rows.select(
        "doc_id",
        "size",
        "text_crc32",
        plan_shards(rows, shards, F.col("group"), F.col("size")).alias("shard"),
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_RANGES)).cast("int").alias("part"),
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "part")
        .count()
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    # At most shards * SLOT_RANGES starts, so they can be broadcast at any size of corpus.
    return (
        placed.withColumn("rank", F.row_number().over(within))
        .join(F.broadcast(starts), ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("rank") - 1).alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, shards: int = 40) -> None:
    """Write all columns of the documents under ``path``, one ``shard=N`` folder per shard."""
    text = F.col("text").cast("string")
    shard = plan_shards(docs, shards, text_group(text), text_size(text))
    docs.withColumn("shard", shard).write.partitionBy("shard").parquet(path)
