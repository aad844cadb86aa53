"""Documents linked by the share of word runs (shingles) that they have in common.

Shingles are put in one order for all documents, frequent ones last.  Two sets that
share enough must then share one of their first few shingles, their prefixes; with
prefixes one longer they must share two, and so on.  Longer prefixes meet more sets
but leave fewer to compare in full.  So each document estimates from its shingles'
frequencies what either costs, and takes the cheapest length.

Equal sets are merged before the search.  Near copies are first compared with the
most typical set that they meet, and only sets that this hasn't joined yet are
compared with each other.  A large group of near copies thus takes a comparison
per member, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.llm import text
from lathe.llm.bitmap import broadcast_keys, contains, may_be_in
from lathe.llm.components import connected_components
from lathe.workspace import cut_lineage, release

SHINGLE_WORDS = 3
PERCENT = 90
MOST_MATCHES = 4
#: Shingles known as frequent; the limit only changes the order in which shingles are looked up.
FREQUENT = 1 << 17
_OFTEN = 4  # documents in a slice of texts
#: Sets are made from shorter slices: sorting them takes many times the memory of their texts.
_SET_BYTES = text.SLICE_BYTES // 4


def _shingles(batch: pa.RecordBatch, width: int, most: int = _SET_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice: its first row, its number of rows, and the distinct shingles with their rows in the slice."""
    for base, data, offsets in text.slices(batch["text"], most):
        codes = text.plain_words()[data]
        starts, _ = text.find_words(codes, offsets)
        words, first = text.hash_spans(codes, starts), np.searchsorted(starts, offsets)
        row = np.searchsorted(offsets, starts, "right") - 1
        full = text.combine(words, width)
        inside = row[: len(full)] == row[len(starts) - len(full) :]
        hashes, rows = [full[inside]], [row[: len(full)][inside]]
        for fewer in range(1, width):  # the whole text is one shingle
            short = np.flatnonzero(np.diff(first) == fewer)
            hashes.append(text.combine(words, fewer)[first[short]] if len(short) else np.zeros(0, np.uint64))
            rows.append(short)
        hashes, rows = np.concatenate(hashes), np.concatenate(rows)
        _, once = np.unique(text.mix(hashes + text.mix(rows.astype(np.uint64))), return_index=True)
        yield base, len(offsets) - 1, hashes[once], rows[once]


def _frequent_shingles(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent shingles, ascending, and about how many documents have each."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, hashes, _ in _shingles(batch, width, text.SLICE_BYTES):
                hashes, n = np.unique(hashes, return_counts=True)
                often = n >= _OFTEN
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"]
                )

    counted = texts.mapInArrow(emit, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counted.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    hashes = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found["n"].to_numpy()[order]


def _needed(n: np.ndarray, percent: int) -> np.ndarray:
    """The fewest shingles that a set of ``n`` shares with any that it links to."""
    return -(-percent * n // 100)


def _prefixes(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's ``doc_id``, set (named by a hash), its size ``n`` and its first shingles."""
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent_shingles(texts, width))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often = frequent.value
        for batch in batches:
            for base, size, hashes, rows in _shingles(batch, width):
                count = np.zeros(len(hashes), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    count = np.where(known[at] == hashes, often[at], 0)
                order = np.lexsort((hashes, count, rows))
                hashes, rows = hashes[order], rows[order]
                n = np.bincount(rows, minlength=size)
                first = np.cumsum(n) - n
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text.mix(hashes), dtype=np.uint64)])
                names = text.mix(sums[first + n] - sums[first] + n.astype(np.uint64))
                length = np.minimum(n - _needed(n, percent) + MOST_MATCHES, n)
                _, at = text.spread(first, length)
                lists = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(base, size),
                        pa.array(names.view(np.int64)),
                        pa.array(n),
                        pa.ListArray.from_arrays(lists, pa.array(hashes[at].view(np.int64))),
                    ],
                    ["doc_id", "set", "n", "prefix"],
                )

    return texts.mapInArrow(emit, "doc_id long, set long, n long, prefix array<long>")


def _postings(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle``, ``set``, ``n``, ``level``, ``matches``, ``own`` and ``met`` for the shared shingles of prefixes.

    ``matches`` is how many shingles the set must share in its prefix, and
    ``level`` the least number of matches for which the shingle belongs to it.
    ``own`` counts the longest prefix's shingles that no other set has there, ``met`` the others.
    """
    needed = F.ceil(F.col("n") * percent / 100)
    listed = cut_lineage(
        sets.select("set", "n", needed.alias("needed"), F.posexplode("prefix").alias("place", "shingle")).select(
            "set", "n", "needed", "shingle", F.greatest(F.lit(1), F.col("place") - F.col("n") + F.col("needed") + 1).alias("level")
        )
    )
    known = cut_lineage(listed.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1"))
    may_be_shared = may_be_in(broadcast_keys(known, F.col("shingle")), F.col("shingle"))
    shared = cut_lineage(listed.where(may_be_shared).join(known, "shingle"))
    release(listed)

    def up_to(level: int, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("level") <= level, value)), F.lit(0))

    # Of the sets met in a prefix, at most one in ``matches`` is met that often; comparing takes a look at n shingles.
    costs = [
        F.when(F.lit(m) <= F.col("needed"), F.struct((up_to(m, F.col("sets")) * (1 + F.col("n") / (8 * m))).alias("cost"), F.lit(m).alias("matches")))
        for m in range(1, MOST_MATCHES + 1)
    ]
    enough = [(F.lit(m) > F.col("needed")) | (up_to(m, F.lit(1)) >= m) for m in range(1, MOST_MATCHES + 1)]
    possible = enough[0]
    for more in enough[1:]:
        possible = possible & more
    chosen = (
        shared.groupBy("set", "n", "needed")
        .agg(
            F.least(*costs)["matches"].alias("matches"),
            possible.alias("possible"),
            (F.least("n", F.col("n") - F.col("needed") + MOST_MATCHES) - F.count("*")).alias("own"),
            F.count("*").alias("met"),
        )
        .where("possible")
    )
    postings = cut_lineage(
        shared.join(chosen.select("set", "matches", "own", "met"), "set")
        .where("level <= matches")
        .select("shingle", "set", "n", "level", "matches", "own", "met")
    )
    release(shared)
    return postings


def _holder(names: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """A key of a set and one document that has it."""
    return text.mix(names + text.mix(ids.view(np.uint64)))


def _whole_sets(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``set`` and ``shingles`` (sorted, as bytes) of the wanted sets and perhaps some more.

    ``wanted`` has ``set`` and ``first_id``, the document to take it from: a set that
    thousands of copies have is not sent thousands of times.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _holder(batch["set"].to_numpy().view(np.uint64), batch["first_id"].fill_null(0).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])

    bitmap = broadcast_keys(wanted.select("set", "first_id").mapInArrow(name, "key long"), F.col("key"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].fill_null(0).to_numpy()
            for base, size, hashes, rows in _shingles(batch, width):
                order = np.lexsort((hashes, rows))
                hashes, n = hashes[order], np.bincount(rows, minlength=size)
                ends = np.cumsum(n)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text.mix(hashes), dtype=np.uint64)])
                names = text.mix(sums[ends] - sums[ends - n] + n.astype(np.uint64))
                found = np.flatnonzero(contains(bitmap.value, _holder(names, ids[base : base + size])) & (n > 0))
                _, once = np.unique(names[found], return_index=True)
                found = found[once]
                sets = [hashes[ends[i] - n[i] : ends[i]].tobytes() for i in found.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[found].view(np.int64)), pa.array(sets, pa.binary())], ["set", "shingles"]
                )

    found = texts.mapInArrow(emit, "set long, shingles binary")
    return cut_lineage(found.groupBy("set").agg(F.any_value("shingles").alias("shingles")))


def _linked(pairs: DataFrame, sets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``-``b`` that share at least ``percent`` of their shingles."""
    pairs = cut_lineage(pairs)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    whole = _whole_sets(texts, sets.select("set", "first_id").join(wanted, "set"), width)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for one, other in zip(batch["one"], batch["other"]):
                one, other = (np.frombuffer(side.as_buffer(), np.uint64) for side in (one, other))
                both = len(np.intersect1d(one, other, assume_unique=True))
                near.append(100 * both >= percent * (len(one) + len(other) - both))
            yield pa.RecordBatch.from_arrays(
                [batch[c].filter(pa.array(near, pa.bool_())) for c in ("a", "b")], ["a", "b"]
            )

    one = whole.select(F.col("set").alias("a"), F.col("shingles").alias("one"))
    other = whole.select(F.col("set").alias("b"), F.col("shingles").alias("other"))
    return cut_lineage(pairs.join(one, "a").join(other, "b").mapInArrow(compare, "a long, b long"))


def _sizes_fit(n: Column, m: Column, percent: int) -> Column:
    return (100 * F.least(n, m) >= percent * F.greatest(n, m))


def _shared_in_prefixes(n: Column, m: Column, matches: Column, percent: int) -> Column:
    """The fewest shingles that linked sets of ``n`` and ``m`` share in the prefixes for ``matches``.

    Behind its prefix a set has ``matches`` fewer shingles than it needs to share with any
    other.  What the pair has in common beyond those must lie in both prefixes.
    """
    together = F.ceil(percent * (n + m) / (100 + percent))
    return matches + together - F.ceil(F.greatest(n, m) * percent / 100)


def _typical_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Each set with the set that it meets most, of those with the fewest shingles of their own."""
    hubs = postings.groupBy("shingle").agg(F.min(F.struct("own", "set", "n")).alias("hub"))
    met = postings.join(hubs, "shingle").where(
        (F.col("set") != F.col("hub.set")) & _sizes_fit(F.col("n"), F.col("hub.n"), percent)
    )
    counted = met.groupBy("set", F.col("hub.set").alias("b"), "matches").count().where("count >= matches")
    return counted.groupBy(F.col("set").alias("a")).agg(F.max_by("b", F.struct("count", "b")).alias("b"))


def _open_pairs(postings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different groups that share as many shingles as their prefixes ask for."""
    placed = cut_lineage(
        postings.join(groups, postings["set"] == groups["node"], "left").select(
            "shingle", "set", "n", "level", "matches", "met", F.coalesce("component", "set").alias("group")
        )
    )
    # Where most sets of a shingle are in one group, only the others look for partners.
    largest = (
        placed.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1")
    )
    split = placed.join(largest.select("shingle", "main"), "shingle").withColumn("main", F.col("group") == F.col("main"))
    one, other = split.where(~F.col("main")).alias("one"), split.alias("other")
    matches = F.least("one.matches", "other.matches")
    least = _shared_in_prefixes(F.col("one.n"), F.col("other.n"), matches, percent)
    meet = (
        (F.col("one.shingle") == F.col("other.shingle"))
        & (F.col("one.group") != F.col("other.group"))
        & (F.col("other.main") | (F.col("one.set") < F.col("other.set")))
        & _sizes_fit(F.col("one.n"), F.col("other.n"), percent)
        & (F.greatest("one.level", "other.level") <= matches)
        & (F.least("one.met", "other.met") >= least)
    )
    return (
        one.join(other, meet)
        .select(
            F.least("one.set", "other.set").alias("a"), F.greatest("one.set", "other.set").alias("b"), least.alias("least")
        )
        .groupBy("a", "b", "least")
        .count()
        .where("count >= least")
        .select("a", "b")
    )


def link_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Words are runs without white space, A-Z lower-cased.  A document's set has its
    distinct runs of ``shingle_words`` words, or all its words as one run if there are
    fewer.  Documents link if their sets share at least ``percent`` % of what they
    have together; ``component_id`` is the smallest ``doc_id`` reachable over links.

    NULL texts and texts without words have empty sets and link with nothing.  Rows
    with a repeated ``doc_id`` each get a row.  Rows without one link too, but never
    name a component that has another; alone, their component is NULL.  An empty
    table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    prints = cut_lineage(_prefixes(texts, shingle_words, percent))
    sets = cut_lineage(
        prints.where("n > 0")
        .groupBy("set")
        .agg(F.min("doc_id").alias("first_id"), F.any_value("n").alias("n"), F.any_value("prefix").alias("prefix"))
    )
    postings = _postings(sets, percent)
    links = _linked(_typical_pairs(postings, percent), sets, texts, shingle_words, percent)
    rest = _open_pairs(postings, connected_components(links), percent)
    links = links.union(_linked(rest, sets, texts, shingle_words, percent))

    linked = connected_components(links)
    members = sets.join(linked, sets["set"] == linked["node"], "left").select(
        "set", "first_id", F.coalesce("component", "set").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("set", "component_id")
    return prints.join(named, "set", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
