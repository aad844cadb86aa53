"""Removal of lines that repeat an earlier line, exactly or but for one word.

Two lines are one edit apart if they become equal when at most one word is
left out of each, at the same place.  So every line is put under the hashes of
all its variants with one word left out, equal variants meet, and each line is
checked against the earliest line that it met.

Short lines are compared as a whole only: one word is too much of them.

Few lines have a neighbour at all, and those that have one agree with it outside
one quarter of their words.  A first pass finds the lines for which that is so
of some other line, and only those are expanded into variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.llm import text
from lathe.llm.bitmap import broadcast_keys, contains, may_be_in
from lathe.workspace import cut_lineage, release

MIN_WORDS = 5
PARTS = 4
#: ``position`` of rows that stand for a line itself rather than for a variant.
OCCURRENCE, WHOLE = -2, -1
_PLACE = ["doc_id", "row_id", "line"]


def _lines(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Per slice: the bytes, word starts and ends, line table and hashes of its lines with words.

    The line table has doc_id, row_id, line number, first word and end, in that
    order of precedence, so the first of equal lines is also the earliest.
    """
    ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    rows = batch["row_id"].to_numpy()
    for base, data, offsets in text.slices(batch["text"]):
        codes = text.plain_words()[data]
        starts, ends = text.find_words(codes, offsets)
        row, line, first, last = text.segments(starts, offsets, np.flatnonzero(data == ord("\n")))
        table = np.stack([ids[base + row], rows[base + row], line, first, last])
        table = table[:, np.lexsort(table[2::-1])]
        yield data, starts, ends, table, text.Runs(text.hash_spans(codes, starts))


def _outlines(runs: text.Runs, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Eight keys per line; lines one edit apart share at least one.

    The shorter of two such lines has n words, the other n or n + 1.  Cut n words
    into ``PARTS`` parts: the edit spares all but one.  So each line is hashed
    without each part, for its own length and for one word less.
    """
    keys = []
    for less in (0, 1):
        n = last - first - less
        for part in range(PARTS):
            head, tail = n * part // PARTS, n - n * (part + 1) // PARTS
            rest = runs.of(first, first + head) * np.uint64(3) + runs.of(last - tail, last)
            keys.append(text.mix(rest + n.astype(np.uint64) * np.uint64(PARTS) + np.uint64(part)))
    return np.stack(keys)


def _with_row_id(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), _row_id().alias("row_id"), F.col("text").cast("string"))


def _row_id() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _shared_outlines(docs: DataFrame, min_words: int) -> DataFrame:
    """Keys that two or more different lines have."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, table, runs in _lines(batch):
                table = table[:, table[4] - table[3] >= min_words]
                hashes, at = np.unique(runs.of(table[3], table[4]), return_index=True)
                keys = _outlines(runs, table[3, at], table[4, at])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), pa.array(np.tile(hashes, len(keys)).view(np.int64))],
                    ["key", "hash"],
                )

    outlines = _with_row_id(docs).mapInArrow(emit, "key long, hash long")
    return (
        outlines.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low != high")
    )


def _expand(docs: DataFrame, min_words: int) -> DataFrame:
    """A row per line, and for lines that may have a neighbour a row per variant.

    A line that comes several times in a slice is expanded once, at its
    earliest place.
    """
    shared = broadcast_keys(_shared_outlines(docs, min_words), F.col("key"))

    def rows(table, hashes, keys, position, words) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [
                pa.array(keys.view(np.int64)),
                pa.array(position.astype(np.int32)),
                pa.array(hashes.view(np.int64)),
                pa.array(table[0]),
                pa.array(table[1]),
                pa.array(table[2].astype(np.int32)),
                pa.array(words, pa.string()) if words else pa.nulls(len(keys), pa.string()),
            ],
            ["key", "position", "hash", *_PLACE, "words"],
        )

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, starts, ends, table, runs in _lines(batch):
                hashes = runs.of(table[3], table[4])
                yield rows(table, hashes, hashes, np.full(len(hashes), OCCURRENCE), None)
                _, at = np.unique(hashes, return_index=True)
                at = at[table[4, at] - table[3, at] >= min_words]
                at = at[contains(shared.value, _outlines(runs, table[3, at], table[4, at])).any(axis=0)]
                table, hashes = table[:, at], hashes[at]
                raw = data.tobytes()
                words = [
                    raw[a:b].decode() for a, b in zip(starts[table[3]].tolist(), ends[table[4] - 1].tolist())
                ]
                yield rows(table, hashes, hashes, np.full(len(hashes), WHOLE), words)
                # A slice of variants at a time, since a long line has many.
                owner, left_out = text.spread(table[3], table[4] - table[3])
                for i in range(0, len(owner), 1 << 17):
                    own, out = owner[i : i + (1 << 17)], left_out[i : i + (1 << 17)]
                    keys = runs.without(table[3, own], table[4, own], out)
                    yield rows(table[:, own], hashes[own], keys, out - table[3, own], None)

    schema = "key long, position int, hash long, doc_id long, row_id long, line int, words string"
    return _with_row_id(docs).mapInArrow(emit, schema)


def _one_edit(a: Column, b: Column) -> Column:
    """Whether word arrays differ by at most one word changed, added or left out."""

    def agreeing(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda v, w: v.eqNullSafe(w)), False)
        return F.when(differs == 0, F.least(F.size(x), F.size(y))).otherwise(differs - 1)

    longest = F.greatest(F.size(a), F.size(b))
    return agreeing(a, b) + agreeing(F.reverse(a), F.reverse(b)) >= longest - 1


def _near_lines(expanded: DataFrame) -> DataFrame:
    """``hash`` of lines that are one edit from an earlier line."""
    place = F.struct(*_PLACE)
    variants = cut_lineage(
        expanded.where(F.col("position") >= WHOLE)
        .groupBy("key", "position", "hash")
        .agg(F.min(place).alias("place"), F.max("words").alias("words"))
    )
    left_out = variants.where(F.col("position") >= 0).select("key", "position", "hash", "place")
    whole = variants.where(F.col("position") == WHOLE)

    earliest = left_out.groupBy("key", "position").agg(F.min(F.struct("place", "hash")).alias("first"))
    changed = left_out.join(earliest, ["key", "position"]).select("hash", F.col("first.hash").alias("earlier"))
    shorter = whole.select("key", F.col("place").alias("short_place"))
    in_order = F.col("short_place") < F.col("place")
    added = left_out.join(shorter, "key").select(
        F.when(in_order, F.col("hash")).otherwise(F.col("key")).alias("hash"),
        F.when(in_order, F.col("key")).otherwise(F.col("hash")).alias("earlier"),
    )
    pairs = changed.union(added).where("hash != earlier").distinct()

    def words(name: str) -> DataFrame:
        return whole.select(F.col("hash").alias(name), F.split(F.lower("words"), r"[\x20\x09-\x0D]+").alias(f"{name}_words"))

    checked = pairs.join(words("hash"), "hash").join(words("earlier"), "earlier")
    near = cut_lineage(
        checked.where(_one_edit(F.col("hash_words"), F.col("earlier_words"))).select("hash").distinct()
    )
    release(variants)
    return near


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents, all rows and columns, without the lines that repeat an earlier one.

    Lines end at ``\\n``.  They are compared by their words, A-Z lower-cased.  A
    line goes if an earlier line, by ``doc_id`` (NULL first) and then by place in
    the text, has the same words or is one word edit away.  Lines under
    ``min_words`` words go only for the same words, and lines without words stay.  A text that loses every line is empty; NULL
    stays NULL.  Rows equal in ``doc_id`` and text count as one document, so
    neither loses its lines to the other.
    """
    expanded = cut_lineage(_expand(docs, min_words))
    lines = expanded.where(F.col("position") == OCCURRENCE).select("hash", F.struct(*_PLACE).alias("place"))
    near = _near_lines(expanded).withColumn("near", F.lit(True))
    decisions = (
        lines.groupBy("hash")
        .agg(F.min("place").alias("kept"), F.max("place").alias("last"))
        .join(near, "hash", "left")
        .where(F.col("near") | (F.col("kept") != F.col("last")))
    )
    gone = cut_lineage(
        lines.join(decisions, "hash")
        .where(F.col("near").isNotNull() | (F.col("place") != F.col("kept")))
        .groupBy("place.row_id")
        .agg(F.collect_set("place.line").alias("gone"))
    )
    release(expanded)
    may_change = may_be_in(broadcast_keys(gone, F.col("row_id")), F.col("row_id"))

    # Other columns travel in a struct, where no name clashes.  Only texts that lose a line
    # meet the list of lines in a join, and neither side has a bounded size to broadcast.
    whole = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), _row_id().alias("row_id")
    )
    left = F.filter(F.split("doc.text", "\n", -1), lambda _, i: ~F.array_contains(F.col("gone"), i))
    cleaned = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(left, "\n"))
    edited = whole.where(may_change).join(gone.hint("merge"), "row_id", "left")
    return (
        whole.where(~may_change)
        .select("doc")
        .union(edited.select(F.col("doc").withField("text", cleaned).alias("doc")))
        .select("doc.*")
    )
