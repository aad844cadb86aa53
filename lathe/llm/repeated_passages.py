"""Passages that several documents share, found by runs of consecutive sentences.

Every run of sentences that reaches ``span_words`` words is hashed, one run from
each sentence.  Where a run comes more than once in the corpus, its earliest
place stays and its sentences go everywhere else.

Long sentences are divided at places that depend only on the words nearby, so
copies are divided alike, whatever stands around them.  Any ``PIECE_WORDS``
words in a row hold a division or an end, hence any 50 words whole runs.

A first pass learns which runs repeat at all; the second writes out only those,
so what is joined grows with the repeated text rather than with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.llm import text
from lathe.llm.bitmap import broadcast_keys, contains
from lathe.workspace import cut_lineage

#: A sentence ends at these; clauses count as sentences, so that a passage that
#: was pasted into the middle of a sentence still holds whole ones.
SENTENCE_ENDS = np.frombuffer(b".!?;:,\n", np.uint8)
SPAN_WORDS = 20
MIN_SENTENCES = 2
PIECE_WORDS = 10


def _divisions(hashes: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """The words after which long sentences are divided.

    It is the word of least hash in every ``PIECE_WORDS`` words of one sentence.
    """
    if len(hashes) < PIECE_WORDS:
        return np.zeros(0, np.int64)
    whole = np.flatnonzero(sentence[PIECE_WORDS - 1 :] == sentence[: 1 - PIECE_WORDS])
    windows = np.lib.stride_tricks.sliding_window_view(hashes, PIECE_WORDS)
    return np.unique(whole + windows[whole].argmin(axis=1))


def _runs(texts: pa.Array, span_words: int) -> Iterator[tuple]:
    """Per slice: rows, hashes, and first and last character of every run of sentences."""
    for base, data, offsets in text.slices(texts):
        codes = text.bare_words()[data]
        starts, ends = text.find_words(codes, offsets)
        words = text.hash_spans(codes, starts)
        breaks = np.flatnonzero(np.isin(data, SENTENCE_ENDS))
        # Texts end sentences too, so they count as breaks here.
        sentence = np.searchsorted(breaks, starts) + np.searchsorted(offsets, starts, "right")
        breaks = np.union1d(breaks, ends[_divisions(words, sentence)])
        row, _, first, last = text.segments(starts, offsets, breaks)
        if not len(row):
            continue
        count = np.arange(len(row))
        final = np.maximum(np.searchsorted(last, first + span_words), count + MIN_SENTENCES - 1)
        inside = final < len(row)
        inside[inside] = row[final[inside]] == row[inside]
        begin, final = first[inside], last[final[inside]]
        hashes = text.Runs(words).of(begin, final)
        # Characters, not bytes: bytes that continue a character don't count.
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        origin = characters[offsets[row[inside]]]
        yield base + row[inside], hashes, characters[starts[begin]] - origin, characters[ends[final - 1]] - origin


def _identified(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), _row_id().alias("row_id"), F.col("text").cast("string"))


def _row_id() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def repeated_spans(docs: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """``doc_id``, ``row_id``, ``start``, ``end`` and ``first_doc_id`` of every run that repeats an earlier one.

    ``start`` and ``end`` are character positions in the text, ``end`` not
    included; runs overlap.  The earliest place has the smallest ``doc_id`` (NULL
    first) and then the smallest position, and may lie in the same text.  A text
    shorter than ``span_words`` has no runs.  Rows equal in ``doc_id`` and text
    count as one document.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, _, _ in _runs(batch["text"], span_words):
                found, counts = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["key", "n"])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, start, end in _runs(batch["text"], span_words):
                hit = contains(repeated.value, hashes)
                at = pa.array(row[hit])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[hit].view(np.int64)),
                        batch["doc_id"].take(at),
                        batch["row_id"].take(at),
                        pa.array(start[hit].astype(np.int32)),
                        pa.array(end[hit].astype(np.int32)),
                    ],
                    ["key", "doc_id", "row_id", "start", "end"],
                )

    counted = docs.select(F.col("text").cast("string")).mapInArrow(keys, "key long, n long")
    repeated = broadcast_keys(counted.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1"), F.col("key"))
    found = cut_lineage(
        _identified(docs).mapInArrow(spans, "key long, doc_id long, row_id long, start int, end int")
    )
    place = F.struct("doc_id", "row_id", "start")
    firsts = found.groupBy("key").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept != last")
    return (
        found.join(firsts, "key")
        .where(place != F.col("kept"))
        .select("doc_id", "row_id", "start", "end", F.col("kept.doc_id").alias("first_doc_id"))
    )


def repeated_passages(docs: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """One row per document that repeats earlier passages.

    ``passages`` lists what goes, as ``start`` and ``end`` without overlaps, in
    order; ``first_doc_ids`` lists the documents that keep the text.
    """
    spans = F.array_sort(F.collect_set(F.struct("start", "end")))
    merged = F.aggregate(
        "spans",
        F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (span["start"] <= F.get(done, F.size(done) - 1)["end"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(
                    F.struct(
                        F.get(done, F.size(done) - 1)["start"].alias("start"),
                        F.greatest(F.get(done, F.size(done) - 1)["end"], span["end"]).alias("end"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(span))),
    )
    return (
        repeated_spans(docs, span_words)
        .groupBy("doc_id", "row_id")
        .agg(spans.alias("spans"), F.array_sort(F.collect_set("first_doc_id")).alias("first_doc_ids"))
        .select("doc_id", "row_id", merged.alias("passages"), "first_doc_ids")
    )


def drop_repeated_passages(docs: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """The documents, all rows and columns, without the passages that repeat earlier ones.

    What stood before and after a passage is kept as it was; a text may end up
    empty, and NULL stays NULL.
    """
    found = repeated_passages(docs, span_words).select("row_id", "passages").dropDuplicates(["row_id"])
    last = F.size("passages") - 1
    pieces = F.transform(
        F.sequence(F.lit(0), last + 1),
        lambda i: F.substring(
            F.col("doc.text"),
            F.coalesce(F.get("passages", i - 1)["end"], F.lit(0)) + 1,
            F.coalesce(F.get("passages", i)["start"], F.char_length("doc.text"))
            - F.coalesce(F.get("passages", i - 1)["end"], F.lit(0)),
        ),
    )
    cleaned = F.when(F.col("passages").isNull(), F.col("doc.text")).otherwise(F.array_join(pieces, ""))
    # The documents' columns travel in a struct, where no name clashes.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), _row_id().alias("row_id"))
    return whole.join(found, "row_id", "left").select(F.col("doc").withField("text", cleaned).alias("doc")).select("doc.*")
