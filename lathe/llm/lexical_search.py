"""The documents that best match each item of a benchmark by their terms, ranked exactly.

Documents and items are sparse vectors over the items' terms; a document's score
for an item is their inner product, like BM25 with integer arithmetic.  Each task
puts its documents into ball trees, a few thousand at a time.  No document within
a ball scores more than the ball's centre does plus its radius times the length
of the item's vector.  So an item visits the most promising balls first and stops
when no other can hold a better document than those it has.  The documents in the
smallest balls are scored with integers; the bounds, in floating point, are
raised by more than their rounding error.

Items are taken in blocks, which bounds what is broadcast.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.llm import text
from lathe.workspace import cut_lineage

TOP = 50
ITEMS_PER_BLOCK = 256
_TREE_ROWS = 4096
_LEAF_ROWS = 64
_NO_ID = np.iinfo(np.int64).max  # sorts behind all ids


def _item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and the hash of each of its terms, once."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, data, offsets in text.slices(batch["text"]):
                codes = text.bare_words()[data]
                starts, _ = text.find_words(codes, offsets)
                row = base + np.searchsorted(offsets, starts, "right") - 1
                terms = pa.array(text.hash_spans(codes, starts).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(row)), terms], ["item_id", "term"])

    texts = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(emit, "item_id long, term long").distinct()


def _vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and the numbers and counts of those in ``terms`` (sorted hashes)."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for base, data, offsets in text.slices(batch["text"]):
                codes = text.bare_words()[data]
                starts, _ = text.find_words(codes, offsets)
                n = np.diff(np.searchsorted(starts, offsets))
                hashes = text.hash_spans(codes, starts)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes
                row = np.repeat(np.arange(len(n)), n)[hit]
                pairs, counts = np.unique(row * len(known) + at[hit], return_counts=True)
                row, number = np.divmod(pairs, len(known))
                lists = np.searchsorted(row, np.arange(len(n) + 1)).astype(np.int32)
                found = pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(base, len(n)),
                        pa.array(n),
                        pa.ListArray.from_arrays(lists, pa.array(number.astype(np.int32))),
                        pa.ListArray.from_arrays(lists, pa.array(counts.astype(np.int32))),
                    ],
                    ["doc_id", "n", "terms", "counts"],
                )
                yield found.filter(pa.array(n > 0))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(emit, "doc_id long, n long, terms array<int>, counts array<int>")


class BallTree:
    """Sparse rows in nested balls; rows are numbered anew so that each ball holds a stretch of them."""

    def __init__(self, offsets: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int) -> None:
        self._offsets, self._columns, self._values, self._width = offsets, columns, values, width
        self._squares = np.add.reduceat(values * values, offsets[:-1])
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, ...]] = []
        centres, radii, order = [], [], np.arange(len(offsets) - 1)
        waiting = [(0, len(order), None)]
        while waiting:
            begin, end, parent = waiting.pop()
            rows, node = order[begin:end], len(self.spans)
            centre = self._sum(rows) / len(rows)
            far = self._distances(rows, centre)
            self.spans.append((begin, end))
            self.children.append(())
            centres.append(centre)
            radii.append(math.sqrt(max(far.max(), 0)))
            if parent is not None:
                self.children[parent] += (node,)
            if len(rows) > _LEAF_ROWS:
                one = self._distances(rows, self._sum(rows[[far.argmax()]]))
                other = self._distances(rows, self._sum(rows[[one.argmax()]]))
                order[begin:end] = rows[np.argsort(one - other, kind="stable")]
                middle = (begin + end) // 2
                waiting += [(begin, middle, node), (middle, end, node)]
        self.centres, self.radii, self.order = np.array(centres), np.array(radii), order

    def _sum(self, rows: np.ndarray) -> np.ndarray:
        _, at = text.spread(self._offsets[rows], np.diff(self._offsets)[rows])
        return np.bincount(self._columns[at], self._values[at], self._width)

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Squared distances from a point."""
        sizes = np.diff(self._offsets)[rows]
        _, at = text.spread(self._offsets[rows], sizes)
        products = np.add.reduceat(self._values[at] * point[self._columns[at]], np.cumsum(sizes) - sizes)
        return self._squares[rows] - 2 * products + point @ point

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each node and query (a column each), a number that no inner product in the ball exceeds."""
        lengths = np.sqrt((queries * queries).sum(axis=0))
        reach = self.centres @ queries + self.radii[:, None] * lengths
        # Sums of n products are off by less than n * 2**-52 of their terms' sizes.
        size = np.sqrt((self.centres**2).sum(axis=1)) + self.radii + np.sqrt(self._squares.max())
        return reach + 1 + (self._width + 64) * 2.0**-50 * size[:, None] * lengths


class _Best:
    """The highest-scoring documents of an item so far, equal scores by ascending id."""

    def __init__(self, top: int) -> None:
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The lowest score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        high = scores >= self.least
        if high.any():
            scores, ids = np.append(self.scores, scores[high]), np.append(self.ids, ids[high])
            order = np.lexsort((ids, -scores))[: self.top]
            self.scores, self.ids = scores[order], ids[order]


def _search(table: pa.Table, norms: np.ndarray, weights: np.ndarray, items: list[np.ndarray], best: list[_Best]) -> None:
    """Let every item look through the documents of a table."""
    lists = table["terms"].combine_chunks()
    columns = lists.flatten().to_numpy()
    counts = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
    sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    values = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(norms, sizes))

    # The root of a term's weight goes to either side, which keeps common terms from widening the balls.
    roots = np.sqrt(weights.astype(np.float64))
    tree = BallTree(offsets, columns, values * roots[columns], len(weights))
    queries = np.zeros((len(weights), len(items)))
    for i, terms in enumerate(items):
        queries[terms, i] = roots[terms]
    bounds = tree.bounds(queries)

    _, at = text.spread(offsets[tree.order], sizes[tree.order])
    columns, values = columns[at], values[at]
    offsets = np.concatenate([[0], np.cumsum(sizes[tree.order])])
    ids = table["doc_id"].fill_null(_NO_ID).to_numpy()[tree.order]
    for i, terms in enumerate(items):
        own = np.zeros(len(weights), np.int64)
        own[terms] = weights[terms]
        waiting = [(-bounds[0, i], 0)]
        while waiting and -waiting[0][0] >= best[i].least:
            node = heapq.heappop(waiting)[1]
            for child in tree.children[node]:
                heapq.heappush(waiting, (-bounds[child, i], child))
            if not tree.children[node]:
                begin, end = tree.spans[node]
                inside = slice(offsets[begin], offsets[end])
                products = own[columns[inside]] * values[inside]
                best[i].add(np.add.reduceat(products, offsets[begin:end] - offsets[begin]), ids[begin:end])


def _rank_block(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of each item's best documents in each task."""
    rows = items.toArrow()
    terms, number = np.unique(rows["term"].to_numpy().view(np.uint64), return_inverse=True)
    names = rows["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    owners = names.indices.to_numpy()
    own = [number[owners == i] for i in range(len(names.dictionary))]

    vectors = cut_lineage(_vectors(docs, terms))
    total, length = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(terms), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((weights, own, names.dictionary))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, own, names = shared.value
        best = [_Best(top) for _ in own]
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for begin in range(0, len(table), _TREE_ROWS):
                part = table.slice(begin, _TREE_ROWS).combine_chunks()
                norms = 50 + 50 * part["n"].to_numpy() * total // length
                _search(part, norms, weights, own, best)
        item = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        columns = [names.take(pa.array(item)), np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item_id", "doc_id", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(emit, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents for each item.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, A-Z lower-cased.  A term in few documents weighs more, and each further
    occurrence counts less, as it does in long documents.  Documents without a
    common term are not returned; equal scores rank by ascending ``doc_id``.

    NULL and empty texts have no terms and don't count.  Repeated documents rank
    one by one, those without an id last among equals.  Rows that share an
    ``item_id``, NULL included, are one item with the terms of all.  An empty
    table on either side gives an empty result.
    """
    terms = cut_lineage(_item_terms(items))
    blocks = -(-terms.select("item_id").distinct().count() // block)
    found = terms.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(blocks):
        own = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number)
        if not own.isEmpty():
            found = found.union(_rank_block(docs, own, top))
    order = [F.desc("score"), F.asc("doc_id")]
    # Many tasks have found documents for the same item: merge some of them at a time first.
    some = Window.partitionBy("item_id", "part").orderBy(*order)
    merged = found.withColumn("part", F.spark_partition_id() % 64).withColumn("rank", F.row_number().over(some))
    ranked = merged.where(F.col("rank") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))
    )
    return ranked.where(F.col("rank") <= top).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"
    )
