"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has one bit for each bit of a shingle's hash: the majority over
all shingles of the text.  Documents link when their fingerprints differ in at
most ``max_distance`` bits.  Links are found without comparing all pairs: the
fingerprint is cut into segments, and a pair within the distance must nearly
agree in one of them.  So every fingerprint looks up, per segment, the small
Hamming ball around its own value, and each match is checked on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.llm import text
from lathe.llm.components import connected_components
from lathe.workspace import cut_lineage

BITS = 64
HASH_SEED = 42


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of whole texts.

    A-Z are lower-cased, words are runs without white space, and repeated
    shingles count each time.  A text shorter than a shingle is one shingle; a
    NULL text or one without words has fingerprint 0.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(simhash(batch["text"], shingle_words).view(np.int64))],
                ["doc_id", "fingerprint"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        compute, "doc_id long, fingerprint long"
    )


def simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The fingerprint of each text as an unsigned 64-bit integer."""
    result = np.zeros(len(texts), np.uint64)
    for row, data, offsets in text.slices(texts):
        codes = text.plain_words()[data]
        starts, ends = text.find_words(codes, offsets)
        sizes = ends - starts
        # The words again, one space after each, so that a shingle is one stretch of bytes.
        at = np.concatenate([[0], np.cumsum(sizes + 1)])
        joined = np.full(at[-1], ord(" "), np.uint8)
        joined[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = codes[codes != 0]
        joined[joined == text.NUL_CODE] = 0
        raw = joined.tobytes()
        word_at = np.searchsorted(starts, offsets)
        for i, (first, last) in enumerate(zip(word_at[:-1].tolist(), word_at[1:].tolist())):
            if first == last:
                continue
            count = max(last - first - shingle_words + 1, 1)
            begins = at[first : first + count].tolist()
            closes = (at[min(first + shingle_words, last) : last + 1] - 1).tolist()
            digests = b"".join(
                [xxhash.xxh64_digest(raw[a:b], HASH_SEED) for a, b in zip(begins, closes)]
            )
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(count, BITS)
            majority = 2 * bits.sum(axis=0, dtype=np.int64) > count
            result[row + i] = int.from_bytes(np.packbits(majority).tobytes(), "big")
    return result


def lookups(max_distance: int, segments: int) -> tuple[list[int], list[tuple[int, int]]]:
    """Segment masks, and the (segment, flipped bits) pairs that a fingerprint looks up.

    With ``max_distance = segments * r + rest``, two fingerprints within the
    distance differ by at most ``r`` bits in one of the first ``rest + 1``
    segments or by at most ``r - 1`` in one of the others.
    """
    cuts = [BITS * i // segments for i in range(segments + 1)]
    radius, rest = divmod(max_distance, segments)
    balls = []
    for s in range(segments):
        bits = range(cuts[s], cuts[s + 1])
        for flipped in range((radius if s <= rest else radius - 1) + 1):
            balls += [(s, sum(1 << b for b in chosen)) for chosen in combinations(bits, flipped)]
    return [sum(1 << b for b in range(*cut)) for cut in zip(cuts, cuts[1:])], balls


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def link_fingerprints(prints: DataFrame, max_distance: int = 4, segments: int = 3) -> DataFrame:
    """Pairs ``a``-``b`` of different values of ``fingerprint`` within the distance.

    A pair may come once per segment that finds it.  More segments mean fewer
    lookups and more values to check per lookup; a segment should have about as
    many bits as the logarithm of the number of fingerprints, so take 2 segments
    beyond some hundred million.
    """
    masks, balls = lookups(max_distance, segments)
    own = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(_signed(m)).alias("mask")) for s, m in enumerate(masks)])
    near = F.array(
        *[
            F.struct(F.lit(s).alias("s"), F.lit(_signed(masks[s])).alias("mask"), F.lit(_signed(f)).alias("flip"))
            for s, f in balls
        ]
    )
    table = prints.select(F.col("fingerprint").alias("b"), F.explode(own).alias("x")).select(
        "b", F.col("x.s").alias("segment"), F.col("b").bitwiseAND(F.col("x.mask")).alias("value")
    )
    queries = prints.select(F.col("fingerprint").alias("a"), F.explode(near).alias("x")).select(
        "a",
        F.col("x.s").alias("segment"),
        F.col("a").bitwiseAND(F.col("x.mask")).bitwiseXOR(F.col("x.flip")).alias("value"),
    )
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    # Inside the join's condition, so that only true links ever leave the join.
    same = (queries["segment"] == table["segment"]) & (queries["value"] == table["value"])
    # The table grows with the corpus; its compressed size on disk must not get it broadcast from the driver.
    return queries.join(table.hint("merge"), same & close & (F.col("a") != F.col("b"))).select("a", "b")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, segments: int = 3
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included.  Texts without words share fingerprint 0 and link
    like any other.  Rows with a repeated ``doc_id`` each get a row, and a NULL
    ``doc_id`` never names a component that has another.  Equal fingerprints
    are merged before the search, so copies cost one lookup together.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    groups = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(link_fingerprints(groups, max_distance, segments))
    members = groups.join(linked.hint("merge"), groups["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, **options) -> DataFrame:
    """The documents without those that have a near duplicate of smaller ``doc_id``.

    ``options`` are those of :func:`near_duplicates`.  Rows that share a
    ``doc_id`` stay or go together, and rows with a NULL ``doc_id`` stay.
    """
    groups = near_duplicates(docs, **options)
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_gone")).distinct()
    # Neither side has a bounded size: the texts must not be broadcast.
    return docs.join(gone.hint("merge"), docs["doc_id"] == gone["_gone"], "left_anti")
