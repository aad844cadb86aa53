"""Documents packed into training sequences of a fixed length, with little padding.

Pieces are packed longest first, each into the tightest bin that still holds it
(best fit).  A bin takes at most one piece of a source and one of a cluster of
duplicates, so that a sequence never shows a model the same text twice.  Bins
are kept in order of the room left, with bitmaps of what they hold; the search
starts at the tightest bin and goes on to the next until one is compatible.

Pieces are first dealt into groups of bounded size, and each group is packed by
itself.  With thousands of pieces a group, what this costs in padding is small.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.workspace import cut_lineage

CAPACITY = 8192
GROUP_PIECES = 4096
_GROUP_BINS = 1 << 20


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin of each piece, the longest placed first; pieces of a bin never conflict.

    A NULL source or cluster conflicts with nothing.
    """
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    twice = [c for c, n in Counter(clusters).items() if n > 1 and c is not None]
    cluster_bit = {c: 1 << i for i, c in enumerate(twice)}
    room: list[tuple[int, int]] = []
    held_sources: list[int] = []
    held_clusters: list[int] = []
    placed = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        source, cluster = source_bit.get(sources[i], 0), cluster_bit.get(clusters[i], 0)
        at = bisect_left(room, (sizes[i], -1))
        while at < len(room) and (held_sources[room[at][1]] & source or held_clusters[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_sources[number] |= source
        held_clusters[number] |= cluster
        placed[i] = number
        insort(room, (left - sizes[i], number))
    return placed


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    source: Column | None = None,
    cluster: Column | None = None,
    length: Column | None = None,
) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``bin`` of every piece of every text.

    Lengths are in characters, so ``substring(text, start + 1, length)`` is the
    piece; each also takes one place for the mark that ends it.  A text too long
    for a sequence is cut into full pieces and a rest.  NULL and empty texts make
    one piece of length 0.  ``source`` defaults to the column of that name and
    ``cluster`` to a hash of the text, so that exact copies conflict.  With both
    ``cluster`` and ``length`` given, the texts themselves are not needed.

    Equal rows are packed as separate documents.
    """
    source = F.col("source").cast("string") if source is None else source
    cluster = F.xxhash64("text") if cluster is None else cluster
    longest = capacity - 1
    length = F.coalesce(F.char_length(F.col("text").cast("string")) if length is None else length, F.lit(0))
    documents = docs.select(
        F.col("doc_id").cast("long"), length.alias("_length"), source.alias("_source"), cluster.alias("_cluster")
    )
    pieces = cut_lineage(
        documents.select(
            "*",
            F.explode(
                F.sequence(F.lit(0), F.greatest(F.ceil(F.col("_length") / longest) - 1, F.lit(0)).cast("int"))
            ).alias("piece"),
        ).select(
            "doc_id",
            "piece",
            (F.col("piece") * longest).alias("start"),
            F.least(F.col("_length") - F.col("piece") * longest, F.lit(longest)).alias("length"),
            F.when(F.col("_source").isNotNull(), F.xxhash64("_source")).alias("_source"),
            F.when(F.col("_cluster").isNotNull(), F.xxhash64("_cluster")).alias("_cluster"),
        )
    )
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("length", "ascending")])
        sizes = [n + 1 for n in group["length"].to_pylist()]
        bins = best_fit(sizes, group["_source"].to_pylist(), group["_cluster"].to_pylist(), capacity)
        numbers = pa.array([key[0].as_py() * _GROUP_BINS + b for b in bins], pa.int64())
        return group.select(["doc_id", "piece", "start", "length"]).append_column("bin", numbers)

    # The pieces are read back from files, so a row has the same id if its task runs again.
    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    return pieces.withColumn("_group", dealt).groupBy("_group").applyInArrow(
        pack, "doc_id long, piece int, start int, length int, bin long"
    )


def packed_texts(docs: DataFrame, packed: DataFrame, end_mark: str = "\x00") -> DataFrame:
    """``bin`` and ``text``: every sequence, its pieces longest first, each followed by ``end_mark``.

    ``docs`` needs one row per ``doc_id``, the one that was packed.
    """
    texts = docs.select(F.col("doc_id").alias("_id"), "text")
    pieces = packed.join(texts, packed["doc_id"] == F.col("_id")).select(
        "bin",
        F.struct(
            (-F.col("length")).alias("order"),
            "doc_id",
            "piece",
            F.coalesce(F.substring("text", F.col("start") + 1, F.col("length")), F.lit("")).alias("text"),
        ).alias("p"),
    )
    joined = F.transform(F.array_sort(F.collect_list("p")), lambda p: F.concat(p["text"], F.lit(end_mark)))
    return pieces.groupBy("bin").agg(F.array_join(joined, "").alias("text"))
