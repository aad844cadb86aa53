"""Collocations: phrases whose words stand together more often than their parts would suggest.

Candidates are found level by level, by the Apriori rule that a phrase is at most
as frequent as any phrase within it.  Hash buckets are counted over the whole
corpus; a phrase can only be frequent if its bucket is, and a longer one only if
its shorter ones are.  What is left is put into tries and counted exactly: a trie
is a double array, so all places of a text advance through it at once, a word at
a time, with a few numpy operations.

A trie holds at most ``trie_phrases`` phrases, which bounds what is broadcast.
More candidates are dealt into more tries, each with its own pass over the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.llm import text
from lathe.llm.bitmap import broadcast_keys, contains
from lathe.workspace import cut_lineage

MIN_COUNT = 10
LONGEST = 3
TRIE_PHRASES = 1 << 20
_WORD_BREAKS = b" \t"
_PIECE_BREAKS = b".,;:!?\n\x0b\x0c\r"


@dataclass
class _Words:
    """The words of some texts; ``room`` counts the words from each to the end of its piece."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    room: np.ndarray
    row: np.ndarray
    seeds: np.ndarray

    def keys(self, size: int) -> np.ndarray:
        """A key of language and phrase for the phrase of ``size`` words at each place that may have one."""
        return text.mix(text.combine(self.hashes, size) + self.seeds[self.row[: max(len(self.hashes) - size + 1, 0)]])

    def places(self, size: int) -> np.ndarray:
        """Whether each place but the last ``size - 1`` has ``size`` words in its piece."""
        return self.room[: max(len(self.hashes) - size + 1, 0)] >= size


def _words(batch: pa.RecordBatch) -> Iterator[_Words]:
    seeds = batch["seed"].to_numpy().view(np.uint64)
    codes_of = text.word_codes(_WORD_BREAKS + _PIECE_BREAKS)
    for base, data, offsets in text.slices(batch["text"]):
        codes = codes_of[data]
        starts, ends = text.find_words(codes, offsets)
        if not len(starts):
            continue
        breaks = np.flatnonzero(np.isin(data, np.frombuffer(_PIECE_BREAKS, np.uint8)))
        row, _, first, last = text.segments(starts, offsets, breaks)
        sizes = last - first
        room = np.repeat(last, sizes) - np.arange(len(starts))
        hashes = text.hash_spans(codes, starts)
        yield _Words(codes, starts, ends, hashes, room, base + np.repeat(row, sizes), seeds)


def _scan(docs: DataFrame, emit: Callable[[_Words, pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """One pass over all texts; ``emit`` makes rows from a few megabytes of them at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _words(batch):
                yield emit(words, batch)

    return docs.mapInArrow(run, schema)


def _count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` (of one word) and ``n`` for every word."""

    def emit(words: _Words, batch: pa.RecordBatch) -> pa.RecordBatch:
        _, at, n = np.unique(words.keys(1), return_index=True, return_counts=True)
        spelled = text.join_words(words.codes, words.starts, words.ends, at, np.ones(len(at), np.int64))
        return pa.RecordBatch.from_arrays(
            [batch["lang"].take(pa.array(words.row[at])), spelled, pa.array(n)], ["lang", "phrase", "n"]
        )

    counted = _scan(docs, emit, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _heavy_buckets(docs: DataFrame, size: int, min_count: int, shorter) -> DataFrame:
    """``key`` of the buckets that hold phrases of ``size`` words ``min_count`` times or more.

    ``shorter`` has the heavy buckets of the phrases that are a word shorter.
    """

    def emit(words: _Words, batch: pa.RecordBatch) -> pa.RecordBatch:
        fits = words.places(size)
        keys = words.keys(size)
        if shorter and len(keys):
            within = contains(shorter.value, words.keys(size - 1))
            fits = fits & within[:-1] & within[1:]
        keys, n = np.unique(keys[fits], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return (
        _scan(docs, emit, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    ).select("key")


def _candidates(docs: DataFrame, min_count: int) -> DataFrame:
    """``key``, ``lang`` and ``phrase`` of all phrases that may come ``min_count`` times."""
    heavy, bitmaps = [], {}
    for size in range(2, LONGEST + 1):
        heavy.append(cut_lineage(_heavy_buckets(docs, size, min_count, bitmaps.get(size - 1))))
        bitmaps[size] = broadcast_keys(heavy[-1], F.col("key"))

    def emit(words: _Words, batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, first, count = [], [], []
        for size, bitmap in bitmaps.items():
            own = words.keys(size)
            at = np.flatnonzero(words.places(size) & contains(bitmap.value, own))
            own, once = np.unique(own[at], return_index=True)
            keys.append(own)
            first.append(at[once])
            count.append(np.full(len(own), size))
        first = np.concatenate(first)
        spelled = text.join_words(words.codes, words.starts, words.ends, first, np.concatenate(count))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate(keys).view(np.int64)),
                batch["lang"].take(pa.array(words.row[first])),
                spelled,
            ],
            ["key", "lang", "phrase"],
        )

    named = _scan(docs, emit, "key long, lang string, phrase string").distinct()
    buckets = heavy[0]
    for more in heavy[1:]:
        buckets = buckets.union(more)
    return cut_lineage(named.join(buckets.distinct(), "key", "left_semi"))


@dataclass
class Trie:
    """Phrases by language as a double array over words.

    From ``state``, the word with number ``c`` leads to ``base[state] + c`` if
    ``check`` has ``state`` there.  ``phrase`` numbers the phrase that ends in a state,
    from 1; it is 0 where none does.
    """

    vocabulary: np.ndarray
    roots: dict[str, int]
    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of words by their hashes, from 1; 0 for unknown ones."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def advance(self, states: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The states that the words lead to, -1 where they lead nowhere."""
        to = self.base[states] + numbers
        return np.where((numbers > 0) & (self.check[to] == states), to, -1)


def build_trie(langs: pa.Array, phrases: pa.Array) -> Trie:
    """A trie of distinct phrases, words in them separated by one space."""
    hashes, sizes = [], []
    for _, data, offsets in text.slices(phrases):
        codes = text.word_codes(_WORD_BREAKS)[data]
        starts, _ = text.find_words(codes, offsets)
        hashes.append(text.hash_spans(codes, starts))
        sizes.append(np.diff(np.searchsorted(starts, offsets)))
    vocabulary, words = np.unique(np.concatenate(hashes), return_inverse=True)
    sizes = np.concatenate(sizes)
    first = np.cumsum(sizes) - sizes
    names = langs.dictionary_encode()
    parents = names.indices.to_numpy().astype(np.int64)  # for now the numbers of the roots

    width, roots = len(vocabulary) + 1, len(names.dictionary)
    base, check = (np.full(roots + 3 * width + 2 * len(words), v, np.int32) for v in (0, -1))
    check[:roots] = -2  # the roots' own places
    rng = np.random.default_rng(0)
    for level in range(int(sizes.max())):
        own = np.flatnonzero(sizes > level)
        branches, branch = np.unique(parents[own] * width + words[first[own] + level] + 1, return_inverse=True)
        state, number = np.divmod(branches, width)
        begins = np.flatnonzero(np.diff(state, prepend=-1))
        counts = np.diff(np.append(begins, len(state)))
        places = np.zeros(len(state), np.int64)
        for i in np.argsort(-counts, kind="stable")[: int((counts > 1).sum())]:
            children = number[begins[i] : begins[i] + counts[i]]
            for _ in range(8):
                tried = rng.integers(0, len(check) - width, 16)
                free = (check[tried[:, None] + children] == -1).all(axis=1)
                if free.any():
                    at = tried[free.argmax()]
                    break
            else:  # too many children to fit in between
                at = len(check) - children[0]
                base, check = (np.append(t, np.full(width - children[0], v, np.int32)) for t, v in ((base, 0), (check, -1)))
            base[state[begins[i]]] = at
            check[at + children] = state[begins[i]]
            places[begins[i] : begins[i] + counts[i]] = at + children
        single = begins[counts == 1]
        free = width + np.flatnonzero(check[width:-width] == -1)[: len(single)]
        base[state[single]] = free - number[single]
        check[free] = state[single]
        places[single] = free
        parents[own] = places[branch]
    phrase = np.zeros(len(check), np.int32)
    phrase[parents] = np.arange(1, len(phrases) + 1)
    return Trie(vocabulary, {name: i for i, name in enumerate(names.dictionary.to_pylist())}, base, check, phrase)


def _count_in_trie(docs: DataFrame, trie: Trie, keys: np.ndarray) -> DataFrame:
    """``key`` and ``n`` for the phrases of a trie, from every text."""
    shared = docs.sparkSession.sparkContext.broadcast((trie, keys))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, keys = shared.value
        totals = np.zeros(len(keys) + 1, np.int64)
        for batch in batches:
            names = batch["lang"].dictionary_encode()
            roots = np.array([trie.roots.get(name, -1) for name in names.dictionary.to_pylist()], np.int64)
            roots = roots[names.indices.to_numpy()]
            for words in _words(batch):
                numbers = trie.numbers(words.hashes)
                states, at = roots[words.row], np.arange(len(numbers))
                for level in range(LONGEST):
                    go = (states >= 0) & (words.room[at] > level)
                    at = at[go]
                    states = trie.advance(states[go], numbers[at + level])
                    totals += np.bincount(trie.phrase[states[states >= 0]], minlength=len(totals))
        found = np.flatnonzero(totals[1:])
        yield pa.RecordBatch.from_arrays([pa.array(keys[found]), pa.array(totals[found + 1])], ["key", "n"])

    return docs.mapInArrow(run, "key long, n long")


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of 2 to 3 words that come ``min_count`` times.

    ``docs`` has ``lang``, ``text`` and ``seed``, a number for each language.
    """
    candidates = _candidates(docs, min_count)
    tries = -(-candidates.count() // trie_phrases)
    counted = None
    for number in range(tries):
        own = candidates.where(F.pmod(F.xxhash64("key"), F.lit(tries)) == number).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        trie = build_trie(own["lang"].chunk(0), own["phrase"].chunk(0))
        part = _count_in_trie(docs, trie, own["key"].to_numpy())
        counted = part if counted is None else counted.union(part)
    if counted is None:
        return candidates.select("lang", "phrase", F.lit(0).cast("long").alias("n"))
    totals = counted.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return cut_lineage(candidates.join(totals, "key").select("lang", "phrase", "n"))


def _scored(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """Each phrase's lowest-scoring cut: ``a``, ``l``, ``r`` and ``score``."""
    head = F.expr("substring_index(phrase, ' ', k)")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(F.split("phrase", " ")) - 1))).select(
        "lang",
        "phrase",
        F.col("n").alias("a"),
        "k",
        head.alias("head"),
        F.col("phrase").substr(F.char_length(head) + 2, F.char_length("phrase")).alias("tail"),
    )
    left = parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    # Counts below 10**15 leave room for every product in 38 digits.
    score = F.expr(
        "1000000BD * cast(a as decimal(15)) * cast(a as decimal(15)) div (cast(l as decimal(15)) * cast(r as decimal(15)))"
    )
    return (
        cuts.join(left, ["lang", "head"])
        .join(right, ["lang", "tail"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def _within_longer(phrases: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``longest``: the count of the most frequent phrase with a word more on either side."""
    longer = phrases.where(F.size(F.split("phrase", " ")) > 2)
    inner = F.array(
        F.substring_index("phrase", " ", LONGEST - 1),
        F.substring_index("phrase", " ", 1 - LONGEST),
    )
    return longer.select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longest"))


def mine_collocations(
    docs: DataFrame, top: int = 2000, min_count: int = MIN_COUNT, trie_phrases: int = TRIE_PHRASES
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to 3 words, the most cohesive first.

    Words are runs without space or tab, A-Z lower-cased; phrases don't cross
    ``.,;:!?`` or line ends.  A phrase that comes ``a >= min_count`` times is cut
    into two parts with counts ``l`` and ``r``, and scores ``1000000*a*a/(l*r)``,
    rounded down, at its lowest-scoring cut.  It is left out if a longer phrase
    around it has at least half its count.  Ties go to the larger ``a``, then to the
    phrase.  ``n`` counts the language's words.

    A NULL language is ``und``.  NULL and empty texts have no words, repeated rows
    count each time, and other columns are ignored.  Without frequent phrases, an
    empty table too, the result is empty.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.col("text").cast("string"), F.xxhash64(lang).alias("seed"))
    words = cut_lineage(_count_words(texts))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = count_phrases(texts, min_count, trie_phrases)

    scored = _scored(phrases, words.where(F.col("n") >= min_count).unionByName(phrases))
    alone = scored.join(_within_longer(phrases), ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < 50 * F.col("a"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )
