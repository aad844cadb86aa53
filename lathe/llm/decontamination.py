"""Benchmark items found in documents, whole or with a few words changed.

Edit distance is hard to look up, Hamming distance is easy.  So a window of
words is rewritten by a random walk (the CGK embedding): each step writes the
current word and a hash of step and word says whether to move on to the next.
Walks over texts that differ by a few edits soon fall back into step, hence
agree at most places.  A few sampled places of a walk make a lookup key;
``REPETITIONS`` independent walks make it very likely that a leaked item shares
a key with its benchmark item.  Pairs that do are verified by edit distance.

Windows have the size of the items sought: items are sorted into length
classes, each a quarter longer than the last.  A window is only walked if enough
of its neighbouring word pairs occur in items of that class, which every passage
within the allowed edits fulfils.  All such windows are walked, since the walks
fall into step best from the item's true start, and that may be any of them.

Short items are looked up as they are, among whole lines and sentences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.llm import text
from lathe.llm.bitmap import broadcast_keys, contains
from lathe.workspace import cut_lineage

EDIT_SHARE = 0.2
MIN_WORDS = 8
REPETITIONS = 28
SAMPLES = 3
#: Places are sampled among a walk's first steps, about half as many words: walks drift apart with every edit.
SAMPLED_STEPS = 40
_GROWTH = 1.25
#: The class of items under ``MIN_WORDS`` words.
_SHORT = -1


def length_class(words: int) -> int:
    """The length class of an item; 0 is that of the shortest."""
    return int(np.log(words / MIN_WORDS) / np.log(_GROWTH) + 1e-9)


def class_size(number: int) -> int:
    """The length of the shortest items of a class, which is that of its windows."""
    return int(np.ceil(MIN_WORDS * _GROWTH**number - 1e-6))


def walk_keys(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Lookup keys of the windows of ``size`` words at ``starts``: a row per repetition."""
    keys = np.zeros((REPETITIONS, len(starts)), np.uint64)
    steps = min(2 * size, SAMPLED_STEPS)
    for r in range(REPETITIONS):
        sampled = set(np.random.default_rng([r, size]).choice(steps, SAMPLES, replace=False).tolist())
        at = np.zeros(len(starts), np.int64)
        key = np.full(len(starts), r + 1, np.uint64)
        for step in range(max(sampled) + 1):
            # Past the window's end every walk reads the same padding.
            word = np.where(at < size, words[np.minimum(starts + at, len(words) - 1)], np.uint64(0))
            if step in sampled:
                key = text.mix(key + word)
            at += (text.mix(word + np.uint64((r << 32) + step + 1)) & np.uint64(1)).astype(np.int64)
        keys[r] = text.mix(key + np.uint64(size))
    return keys


def _pair_keys(words: np.ndarray, number: int) -> np.ndarray:
    """Hashes of neighbouring words, different for each length class."""
    return text.mix(text.combine(words, 2) + np.uint64(number))


def _benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Item texts as hashed words, with their class, lookup keys and word pairs."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for base, data, offsets in text.slices(batch["text"]):
                codes = text.bare_words()[data]
                starts, _ = text.find_words(codes, offsets)
                words, where = text.hash_spans(codes, starts), np.searchsorted(starts, offsets)
                for i, (a, b) in enumerate(zip(where, where[1:])):
                    if 0 < b - a < MIN_WORDS:
                        key = text.Runs(words[a:b]).of(np.array([0]), np.array([b - a]))
                        found.append(
                            {
                                "item_id": batch["item_id"][base + i].as_py(),
                                "class": _SHORT,
                                "item": words[a:b].tobytes(),
                                "keys": key.view(np.int64),
                                "pairs": [],
                            }
                        )
                    elif b > a:
                        number = length_class(b - a)
                        found.append(
                            {
                                "item_id": batch["item_id"][base + i].as_py(),
                                "class": number,
                                "item": words[a:b].tobytes(),
                                "keys": walk_keys(words[a:b], np.zeros(1, np.int64), class_size(number))[:, 0].view(np.int64),
                                "pairs": _pair_keys(words[a:b], number).view(np.int64),
                            }
                        )
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema(
        [
            ("item_id", pa.int64()),
            ("class", pa.int32()),
            ("item", pa.binary()),
            ("keys", pa.list_(pa.int64())),
            ("pairs", pa.list_(pa.int64())),
        ]
    )
    return benchmark.select(F.col("item_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text")).mapInArrow(
        hash_items, "item_id long, class int, item binary, keys array<long>, pairs array<long>"
    )


def _likely_windows(words: np.ndarray, hits: np.ndarray, size: int) -> np.ndarray:
    """Starts of all windows with enough known word pairs."""
    longest = int(size * _GROWTH)
    needed = max(1, size - 1 - 2 * int(EDIT_SHARE * longest))
    sums = np.concatenate([[0], np.cumsum(hits)])
    # A window may hang over the end of its text, as after lost words.
    ends = np.minimum(np.arange(len(words)) + size - 1, len(hits))
    counts = sums[ends] - sums[np.minimum(np.arange(len(words)), len(hits))]
    return np.flatnonzero(counts >= needed)


def _short_sentences(data: np.ndarray, codes: np.ndarray, starts: np.ndarray, offsets: np.ndarray) -> tuple:
    """First word and the word after the last of all runs of whole sentences under ``MIN_WORDS`` words."""
    stops = np.isin(data, np.frombuffer(b".!?", np.uint8))
    stops[:-1] &= codes[1:] == 0  # not the points within numbers and addresses
    row, _, first, last = text.segments(starts, offsets, np.flatnonzero(stops | (data == ord("\n"))))
    begins, ends = [], []
    for more in range(min(MIN_WORDS - 1, len(row))):
        begin, end = first[: len(row) - more], last[more:]
        short = (row[: len(row) - more] == row[more:]) & (end - begin < MIN_WORDS)
        begins.append(begin[short])
        ends.append(end[short])
    return np.concatenate(begins), np.concatenate(ends)


def _windows(docs: DataFrame, pairs, known, classes: list[int]) -> DataFrame:
    """Places of all texts where likely windows share ``known`` lookup keys, and the words around.

    The windows that start in the same half window make one place together.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, data, offsets in text.slices(batch["text"]):
                codes = text.bare_words()[data]
                starts, _ = text.find_words(codes, offsets)
                if not len(starts):
                    continue
                words = text.hash_spans(codes, starts)
                row = np.searchsorted(offsets, starts, "right") - 1
                ends = np.searchsorted(starts, offsets)[row + 1]
                within = row[1:] == row[:-1]
                if _SHORT in classes:
                    begin, end = _short_sentences(data, codes, starts, offsets)
                    keys = text.Runs(words).of(begin, end)
                    hit = contains(known.value, keys)
                    begin, end, keys = begin[hit], end[hit], keys[hit].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch["doc_id"].take(pa.array(base + row[begin])),
                            pa.array(begin - np.searchsorted(starts, offsets)[row[begin]]),
                            pa.array([words[a:b].tobytes() for a, b in zip(begin, end)], pa.binary()),
                            pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32), pa.array(keys)),
                        ],
                        ["doc_id", "word", "around", "keys"],
                    )
                for number in (c for c in classes if c != _SHORT):
                    size = class_size(number)
                    hits = contains(pairs.value, _pair_keys(words, number)) & within
                    at = _likely_windows(words, hits, size)
                    if not len(at):
                        continue
                    keys = walk_keys(words, at, size)
                    shared = contains(known.value, keys.ravel()).reshape(keys.shape)
                    if not shared.any():
                        continue
                    half = size // 2
                    first = np.searchsorted(starts, offsets)[row]
                    block = first + (np.arange(len(words)) - first) // half * half
                    # The keys by place, and of each place the window with most of them.
                    own = np.nonzero(shared.T)[0]
                    keys = keys.T[shared.T].view(np.int64)
                    places, begins = np.unique(block[at[own]], return_index=True)
                    order = np.lexsort((-shared.sum(axis=0), block[at]))
                    order = order[shared.any(axis=0)[order]]
                    at = at[order[np.unique(block[at[order]], return_index=True)[1]]]
                    first = first[at]
                    margin = half + int(size * _GROWTH * (1 + EDIT_SHARE)) + 2
                    around = [
                        words[max(a - half, f) : min(a + margin, b)].tobytes()
                        for a, f, b in zip(places, first, ends[at])
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch["doc_id"].take(pa.array(base + row[at])),
                            pa.array(at - first),
                            pa.array(around, pa.binary()),
                            pa.ListArray.from_arrays(np.append(begins, len(keys)).astype(np.int32), pa.array(keys)),
                        ],
                        ["doc_id", "word", "around", "keys"],
                    )

    lowered = F.lower(F.col("text").cast("string")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), lowered).mapInArrow(
        emit, "doc_id long, word long, around binary, keys array<long>"
    )


def least_edits(item: np.ndarray, passage: np.ndarray) -> int:
    """Fewest word edits that turn the item into some stretch of the passage."""
    row = np.zeros(len(passage) + 1, np.int64)
    ramp = np.arange(len(passage) + 1)
    for i, word in enumerate(item, 1):
        better = np.minimum(row[1:] + 1, row[:-1] + (passage != word))
        # Left-out passage words cost one each: a running minimum along the ramp.
        row = np.minimum.accumulate(np.concatenate([[i], better]) - ramp) + ramp
    return int(row.min())


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[tuple[bytes, bytes], int] = {}
    for batch in batches:
        edits = []
        for pair in zip(batch["item"].to_pylist(), batch["around"].to_pylist()):
            if pair not in known:
                if len(known) >= 10_000:
                    known.clear()
                known[pair] = least_edits(*(np.frombuffer(side, np.uint64) for side in pair))
            edits.append(known[pair])
        size = np.array([len(item) // 8 for item in batch["item"].to_pylist()], np.int64)
        edits = np.array(edits, np.int64)
        near = pa.array(edits <= EDIT_SHARE * size)
        columns = [batch["doc_id"], batch["item_id"], pa.array(edits), batch["word"]]
        yield pa.RecordBatch.from_arrays([c.filter(near) for c in columns], ["doc_id", "item_id", "edits", "word"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits`` and ``word`` for every item that a document holds.

    Words are compared without case and punctuation.  A document holds an item if
    some stretch of its words becomes the item by edits to at most a fifth of the
    item's words; ``edits`` is their number and ``word`` is about where it starts.
    Items under 8 words are often part of clean texts, so they only match unedited
    and as whole lines or sentences.  NULL and empty texts never match.  Equal items are each reported; equal documents too.
    """
    items = cut_lineage(_benchmark_items(benchmark))
    classes = sorted(r[0] for r in items.select("class").distinct().collect())
    pairs = broadcast_keys(items.select(F.explode("pairs").alias("key")), F.col("key"))
    known = broadcast_keys(items.select(F.explode("keys").alias("key")), F.col("key"))
    windows = cut_lineage(_windows(docs, pairs, known, classes))
    # Equal stretches are looked up and verified once, however many documents share them.
    stretches = windows.groupBy("around", "keys").agg(F.min("doc_id").alias("_any")).select("around", F.explode("keys").alias("key"))
    candidates = (
        items.select("item_id", "item", F.explode("keys").alias("key"))
        .join(stretches, "key")
        .select("item_id", "item", "around")
        .distinct()
    )
    leaks = windows.select("doc_id", "word", "around").join(candidates, "around").mapInArrow(
        _verify, "doc_id long, item_id long, edits long, word long"
    )
    best = F.min(F.struct("edits", "word"))
    return leaks.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no benchmark item.

    Rows that share a ``doc_id`` go together; those with a NULL one stay.
    """
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked.hint("merge"), docs["doc_id"] == leaked["_leaked"], "left_anti")
