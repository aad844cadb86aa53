"""Phrases, lexical search and the Jaccard join against brute force, on made-up documents."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lathe.llm import jaccard_join, lexical_search, phrases, simhash

#: Columns that documents may have besides, named like the operators' own.
CLASHING = "set string, n string, rank string, key string, seed string, score string, item_id string"


def lowered(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up (doc_id, lang, text): few words, so that phrases repeat, with copies, edits and odd texts."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 4))) for _ in range(40)] + ["New", "York"]
    texts = []
    for _ in range(60):
        drawn = rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.choice([1, 2, 3, 30, 200]))
        base = [w + rng.choice(["", "", "", "", ".", ",", "\n", "\t"]) for w in drawn]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 8])):  # copies with up to two words changed
            near = list(base)
            for at in rng.choices(range(len(near)), k=rng.randint(0, 2)):
                near[at] = f"w{rng.randrange(9)}"
            texts.append(" ".join(near))
    texts += [None, "", " \t\n", "a\0b c", "a b c", "x y " * 20_000, texts[3].upper(), texts[3], texts[3]]
    made = [(i, rng.choice(["en", "fr", None]), t) for i, t in enumerate(texts)]
    return made + [(None, "en", texts[5]), (None, "", "no one has this text"), made[7], made[7]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    extra = ", ".join(f"'x' {c.split()[0]}" for c in CLASHING.split(", "))
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(4)
    return frame.select("*", *[F.expr(e) for e in extra.split(", ")])


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], f"doc_id long, lang string, text string, {CLASHING}")


def collocations(rows, top: int, least: int) -> set[tuple]:
    count, total = Counter(), Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered(text)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                count.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    found = {key: a for key, a in count.items() if len(key[1]) > 1 and a >= least}
    ranked = defaultdict(list)
    for (lang, phrase), a in found.items():
        longer = [b for (other, p), b in found.items() if other == lang and len(p) == 3 and phrase in (p[:2], p[1:])]
        if any(100 * b >= 50 * a for b in longer):
            continue
        parts = [(count[lang, phrase[:k]], count[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, cut = min((1000000 * a * a // (l * r), k) for k, (l, r) in enumerate(parts))
        ranked[lang].append((-score, -a, " ".join(phrase).encode(), *parts[cut]))
    return {
        (lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, listed in ranked.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(listed)[:top], 1)
    }


@pytest.mark.parametrize("top, trie_phrases", [(2000, 1 << 20), (20, 40)])
def test_collocations_match_brute_force(docs, rows, top, trie_phrases):
    found = phrases.mine_collocations(docs, top=top, min_count=4, trie_phrases=trie_phrases)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in found.collect()} == collocations(rows, top, 4)


def test_scores_beyond_64_bits_are_exact(spark):
    counts = [("en", "a b", 9_000_000_000_007), ("en", "a", 9_100_000_000_001), ("en", "b", 9_000_000_000_009)]
    frame = spark.createDataFrame(counts, "lang string, phrase string, n long")
    scored = phrases._scored(frame.where("phrase = 'a b'"), frame).first()
    assert scored.score == 1000000 * counts[0][2] ** 2 // (counts[1][2] * counts[2][2])


def rankings(rows, items, top: int) -> set[tuple]:
    term = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    texts = [(i, counts) for i, _, t in rows if (counts := Counter(term.findall(lowered(t))))]
    total, length = len(texts), sum(c.total() for _, c in texts)
    frequency = Counter(t for _, c in texts for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(term.findall(lowered(text)))
    weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[t] + 1))) for s in wanted.values() for t in s}
    found = set()
    for item, terms in wanted.items():
        scores = []
        for doc, counts in texts:
            m = 50 + 50 * counts.total() * total // length
            score = sum(weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in terms if t in counts)
            scores.append((-score, math.inf if doc is None else doc))
        ranked = sorted(s for s in scores if s[0])[:top]
        found |= {(item, rank, None if doc == math.inf else doc, -score) for rank, (score, doc) in enumerate(ranked, 1)}
    return found


def test_search_ranks_as_brute_force_does(spark, docs, rows, nothing):
    items = [(i, " ".join((rows[7 * i][2] or "").split()[:30])) for i in range(20)]
    items += [(3, "New words"), (None, "york"), (50, None), (51, "nowhere"), (52, "!?")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.rank_documents(docs, table, top=15, block=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(tuple(r) for r in found.collect()) == Counter(rankings(rows, items, 15))
    assert lexical_search.rank_documents(nothing, table).count() == 0
    assert lexical_search.rank_documents(docs, table.limit(0)).count() == 0


def test_ball_tree_bounds_hold():
    rng = np.random.default_rng(4)
    dense = rng.integers(1, 10**6, (500, 30)) * (rng.random((500, 30)) < 0.2)
    dense[:, 0] += 1  # no empty row
    rows, columns = np.nonzero(dense)
    offsets = np.searchsorted(rows, np.arange(501))
    tree = lexical_search.BallTree(offsets, columns, dense[rows, columns].astype(float), 30)
    queries = rng.integers(0, 90, (30, 8)).astype(float)
    bounds, products = tree.bounds(queries), dense[tree.order] @ queries
    for (begin, end), bound in zip(tree.spans, bounds):
        assert (products[begin:end].max(axis=0) <= bound).all()
    assert sorted(tree.order) == list(range(500))


def components(rows, percent: int) -> Counter:
    word, sets = re.compile(r"[^\x20\x09-\x0D]+"), []
    for doc, _, text in rows:
        words = word.findall(lowered(text))
        sets.append((doc, frozenset(tuple(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1))))))
    group = list(range(len(sets)))
    for a, (_, one) in enumerate(sets):
        for b, (_, other) in enumerate(sets[:a]):
            if one and 100 * len(one & other) >= percent * len(one | other) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    first = {g: min((d for (d, _), h in zip(sets, group) if h == g and d is not None), default=None) for g in group}
    return Counter((doc, len(own), first[g]) for (doc, own), g in zip(sets, group))


@pytest.mark.parametrize("percent", [90, 60])
def test_jaccard_groups_match_brute_force(docs, rows, percent):
    found = jaccard_join.link_documents(docs, percent=percent)
    assert Counter(tuple(r) for r in found.collect()) == components(rows, percent)


def test_jaccard_join_of_nothing(nothing):
    assert jaccard_join.link_documents(nothing).count() == 0
    assert phrases.mine_collocations(nothing).count() == 0


def test_nul_is_part_of_a_word(docs):
    prints = {r.doc_id: r.fingerprint for r in simhash.near_duplicates(docs.where("text in ('a b c', 'a\\0b c')")).collect()}
    assert len(set(prints.values())) == 2


def test_sets_are_made_in_little_memory():
    words = " ".join(str(i) for i in range(300))
    batch = pa.RecordBatch.from_pydict({"text": [f"{i} {words}" for i in range(4000)]})
    tracemalloc.start()
    for _ in jaccard_join._shingles(batch, 3):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20
