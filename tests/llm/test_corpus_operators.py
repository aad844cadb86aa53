"""Corpus operators against brute force, round trips and held-out rows, on made-up documents."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lathe.llm import (
    components,
    decontamination,
    jobs,
    licences,
    line_dedup,
    packing,
    quality_rules,
    repeated_passages,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from lathe.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, row_id string, hash string, words string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, words: int) -> str:
    """Invented sentences of lower-case words."""
    text = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words)]
    return " ".join(w + rng.choice(["", "", "", ".", ","]) for w in text)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with NULLs, copies, near copies, junk and a long text."""
    rng = random.Random(7)
    texts = [prose(rng, rng.randint(30, 200)) for _ in range(40)]
    header = "all pages of this site begin with the same line"
    near = texts[0].split(" ")
    near[9] = "changed"
    texts += [texts[0], texts[0], " ".join(near), f"{header}\n{texts[1]}", f"{header}\n{texts[2]}"]
    texts += [header.replace("same", "very") + "\nend", "x " * 3000, None, None, "", " \n\t ", "One", "é ß", texts[3].upper()]
    texts += ["\n".join(["a line that comes again and again"] * 5), prose(rng, 5000)]
    return [(i, t, None if i % 9 == 0 else f"s{i % 3}", "r", "h", "w", "s") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    odd = [(None, "a text without an id, which is long enough to count", None, None, None, None, None)]
    return spark.createDataFrame(rows + odd, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_groups_match_brute_force(docs, nothing):
    def fingerprint(text):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = WORD.findall(lowered)
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r.doc_id: fingerprint(r.text) for r in docs.collect()}
    ids = sorted(i for i in prints if i is not None)
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            group[a] = min(group[b] for b in ids if (prints[a] ^ prints[b]).bit_count() <= 4)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    assert {i: found[i].component_id for i in ids} == group
    kept = {r.doc_id for r in simhash.keep_one_per_group(docs).collect()}
    assert kept == {i for i in ids if group[i] == i} | {None}
    assert simhash.near_duplicates(nothing).count() == 0


def test_lookups_find_every_pair_within_the_distance():
    rng = random.Random(1)
    for segments in (2, 3, 4, 6):
        masks, balls = simhash.lookups(4, segments)
        for _ in range(300):
            a = rng.getrandbits(64)
            b = a ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 4)))
            assert any((a ^ flip) & masks[s] == b & masks[s] for s, flip in balls)


def test_components_of_a_long_path(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}


def _joins(df) -> set[str]:
    return set(re.findall(r"\w+Join\b", df._jdf.queryExecution().executedPlan().toString()))


def test_links_and_components_are_joined_without_broadcasts(spark):
    links = spark.range(5).selectExpr("id AS u", "id - 1 AS v")
    assert _joins(components._large_star(links)) == _joins(components._small_star(links)) == {"SortMergeJoin"}
    assert _joins(simhash.link_fingerprints(spark.range(5).withColumnRenamed("id", "fingerprint"))) == {"SortMergeJoin"}


def test_shards_hold_every_row_and_keep_equal_texts_together(docs, nothing):
    placed = sharding.assign_shards(docs, shards=4).toPandas()
    assert len(placed) == docs.count()
    assert placed.groupby("text_crc32", dropna=False).shard.nunique().max() == 1
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert sharding.assign_shards(nothing).count() == 0


def test_smallest_capacity_matches_trying_all_cuts():
    rng = random.Random(3)
    for _ in range(50):
        sizes = [rng.randint(1, 30) for _ in range(8)]
        best = min(
            max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, 8)))
            for cuts in combinations(range(1, 8), 2)
        )
        assert sharding.smallest_capacity(sizes, 3) == best
        ends = sharding.cut_evenly(sizes, 3)
        assert ends[-1] == 8 and max(sum(sizes[a:b]) for a, b in zip([0, *ends], ends)) == best


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_tokens_add_up_to_the_whole_text(docs, rule):
    found = token_counts.count_section_tokens(docs, rule).groupBy("doc_id").agg(F.sum("n_tokens"), F.sum("n_bytes"))
    encoding, _ = token_counts._encoding(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS_FILE))
    expected = {
        r.doc_id: (len(encoding.encode_ordinary(r.text or "")), len((r.text or "").encode())) for r in docs.collect()
    }
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == expected


def test_token_across_a_boundary_follows_the_rule():
    ends, sections = np.array([2, 6, 8]), np.array([3, 8])
    assert [token_counts.attribute(ends, sections, rule).tolist() for rule in token_counts.RULES] == [
        [0, 0, 1],
        [0, 1, 1],
        [0, 1, 1],
    ]


def test_quality_measurements_match_brute_force(docs, nothing):
    for r in quality_rules.measure(docs).collect():
        text = r.text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words),
            sum(map(len, words)),
            len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len(covered),
        )
    judged = quality_rules.ledger(docs)
    kept = quality_rules.keep_passing(docs)
    assert kept.columns == docs.columns and kept.count() == judged.where(quality_rules.passes()).count()
    failed = {r.rule: r.failed for r in quality_rules.ablation(judged).collect()}
    assert failed["few_words"] == judged.where("n_words < 20").count()
    assert quality_rules.keep_passing(nothing).count() == 0


def test_repeated_passages_go_from_all_but_the_first_document(spark, nothing):
    rng = random.Random(5)
    passage = prose(rng, 60)
    hosts = [prose(rng, 100).split(" ") for _ in range(6)]
    texts = [" ".join([*h[:40], passage, *h[40:]]) if i % 2 else " ".join(h) for i, h in enumerate(hosts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(docs).collect()}
    assert found.keys() == {3, 5} and found[3].first_doc_ids == [1]
    left = {r.doc_id: r.text for r in repeated_passages.drop_repeated_passages(docs).collect()}
    for i, text in enumerate(texts):
        for start, end in reversed(found[i].passages if i in found else []):
            assert text[start:end] in passage
            text = text[:start] + text[end:]
        assert left[i] == text
    assert repeated_passages.drop_repeated_passages(nothing).count() == 0


def test_passages_without_punctuation_are_found_inside_other_text(spark):
    rng = random.Random(9)
    plain = lambda n: re.sub("[.,]", "", prose(rng, n))
    passages = [plain(51) for _ in range(20)]
    texts = [f"{plain(30)} {p} {plain(30)}" for p in passages * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(docs).collect()}
    assert found.keys() == set(range(20, 40))
    for i, r in found.items():
        parts = [texts[i][start:end] for start, end in r.passages]
        assert all(part in passages[i - 20] for part in parts)
        assert sum(map(len, parts)) > len(passages[i - 20]) / 2


def test_lines_go_that_repeat_an_earlier_one_or_nearly_do(docs, nothing):
    def near(a, b):
        same = lambda x, y: next((i for i, (v, w) in enumerate(zip(x, y)) if v != w), min(len(x), len(y)))
        return abs(len(a) - len(b)) <= 1 and same(a, b) + same(a[::-1], b[::-1]) >= max(len(a), len(b)) - 1

    rows = sorted((r for r in docs.collect()), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    earlier, expected = [], {}
    for r in rows:
        lines = []
        for line in (r.text or "").split("\n"):
            words = WORD.findall(line.lower() if line.isascii() else line)
            alike = near if len(words) >= 5 else lambda a, b: a == b
            if not words or not any(alike(words, e) for e in earlier if (len(e) >= 5) == (len(words) >= 5)):
                lines.append(line)
            earlier.append(words)
        expected[r.doc_id] = None if r.text is None else "\n".join(lines)
    cleaned = line_dedup.drop_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: r.text for r in cleaned.collect()} == expected
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_short_lines_go_only_if_they_repeat_exactly(spark):
    texts = ["All rights reserved.\none\n\ntwo words", "all rights reserved.\nAll rights granted.\n\nOne", "two words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert left == {0: texts[0], 1: "All rights granted.\n", 2: ""}


def test_leaked_items_are_found_with_a_few_words_edited(spark, nothing):
    rng = random.Random(11)
    items = [prose(rng, rng.randint(15, 70)) for _ in range(30)]
    rows, leaks = [], set()
    for i in range(200):
        host, words = prose(rng, 150).split(" "), items[i % 30].split(" ")
        for _ in range(len(words) // 12):
            words[rng.randrange(len(words))] = "changed"
        if i % 2:
            host[70:70] = words
            leaks.add((i, i % 30))
        rows.append((i, " ".join(host)))
    benchmark = spark.createDataFrame([*enumerate(items), (30, None), (31, ""), (32, "too short")], "item_id long, text string")
    docs = spark.createDataFrame([*rows, (None, None), (900, "")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found <= leaks and len(found) >= 0.9 * len(leaks)
    assert decontamination.drop_leaked(docs, benchmark).count() == 202 - len({d for d, _ in found})
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(nothing, benchmark).count() == 0


def test_items_with_an_edit_near_their_start_are_found(spark):
    rng = random.Random(12)
    items = [re.sub("[.,]", "", prose(rng, 59)) for _ in range(60)]
    texts = []
    for item in items:
        words = item.split(" ")
        words[10] = "changed"
        texts.append(" ".join([prose(rng, 50), *words, prose(rng, 50)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, i, 1) for i in range(60)}


def test_short_items_are_found_as_whole_lines_or_sentences(spark):
    items = ["Who wrote it?", "True or false? Cats bark.", "Yes"]
    texts = ["Some text. Who wrote it? More.", "a\ntrue or false\ncats bark\nb", "Ask who wrote it today.", "yes", "Yes it is. www.yes.org"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {tuple(r) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 0, 0, 2), (1, 1, 0, 1), (3, 2, 0, 0)}


def test_licence_notices_are_named(spark):
    rng = random.Random(2)
    notices = {
        1: ("Licensed under the Apache License, Version 2.0.", "Apache"),
        2: ("Released under the MIT License.", "MIT"),
        3: ("Licensed under CC BY-NC 4.0.", "CC BY-NC"),
        4: ("This work is licensed under the GNU General Public License, version 3.", "GPL"),
    }
    rows = [(i, f"{prose(rng, 40)}\n{notices[i][0]}" if i in notices else prose(rng, 40)) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "He renewed his driving license.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.find_licences(docs, licences.train(docs)).where("family != 'unknown'").collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(i, 1, f) for i, (_, f) in notices.items()}


def test_licence_words_are_counted_in_every_document(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'Apache, apache\n\nsome apache' AS text")
    assert licences._frequency(docs) == {"apache": 10_000}


def test_reserved_rights_and_unlisted_licences_are_reported(spark):
    rng = random.Random(2)
    notices = {
        1: ("All rights reserved.", "Reserved"),
        2: ("Copyright (c) 2020 Example Press. All rights reserved.", "Reserved"),
        3: ("Tous droits réservés.", "Reserved"),
        4: ("Released under the Artistic License.", "unknown"),
        5: ("Distributed under the Open Software Licence 3.0.", "unknown"),
        6: ("Licensed under the Example Company Licence.", "unknown"),
    }
    rows = [(i, f"{prose(rng, 40)}\n{notices[i][0]}" if i in notices else prose(rng, 40)) for i in range(60)]
    rows += [(100, "He lost his driving license."), (101, "All rooms were reserved.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.find_licences(docs, licences.train(docs)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(i, 1, f) for i, (_, f) in notices.items()}


def test_packed_pieces_rebuild_every_text_and_never_conflict(docs, nothing):
    packed = packing.pack_documents(docs, capacity=500).toPandas()
    texts = {r.doc_id: r for r in docs.collect()}
    for doc_id, pieces in packed.groupby("doc_id"):
        pieces = pieces.sort_values("piece")
        text = texts[doc_id].text or ""
        assert "".join(text[a : a + n] for a, n in zip(pieces.start, pieces.length)) == text
    assert packed.doc_id.nunique() == len(texts) - 1
    for _, held in packed.groupby("bin"):
        assert (held.length + 1).sum() <= 500
        sources = [texts[i].source for i in held.doc_id.dropna() if texts[i].source]
        assert len(sources) == len(set(sources))
    assert packing.pack_documents(nothing).count() == 0


def test_near_copies_are_packed_apart(spark, tmp_path):
    text = prose(random.Random(6), 400)
    rows = [(0, text, "a"), (1, f"{text} more", "b"), (None, "no id", "c")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    packed = jobs.packed_documents(spark, str(tmp_path)).collect()
    assert len(packed) == 3 and len({r.bin for r in packed if r.doc_id is not None}) == 2


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.best_fit([6, 5, 4, 3], [1, 2, 1, 3], [None] * 4, 10) == [0, 1, 1, 0]


def test_toxicity_is_learnt_from_the_training_rows_alone(spark):
    rng = random.Random(4)
    insults = ["zork", "blarg", "snig"]  # made up for the test
    rows = []
    for i in range(600):
        words = prose(rng, 60).split(" ")
        if i % 4 == 0:
            words[5:5] = rng.choices(insults, k=3)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    train = labelled.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0).select("doc_id", "toxic")
    docs = labelled.drop("toxic").union(spark.createDataFrame([(1000, None), (1001, "")], "doc_id long, text string"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, train)).collect()}
    held_out = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in held_out]) > 0.95
    assert len(scores) == 602 and scores[1000] == scores[1001] < 0.5


def test_documents_may_have_columns_named_like_the_operators_own(spark, rows):
    names = ["_gone", "gone", "doc", "_row_id", "row_id", "passages", "toxic", "_id", "_group_id", "length"]
    frame = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, source string")
    docs = frame.select("*", *[F.lit("x").alias(n) for n in names])
    for operator in (line_dedup.drop_repeated_lines, repeated_passages.drop_repeated_passages):
        cleaned = operator(docs)
        assert cleaned.columns == docs.columns
        assert cleaned.where(" and ".join(f"{n} = 'x'" for n in names)).count() == len(rows)
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.train(docs, labels)).count() == len(rows)
    assert packing.pack_documents(docs).select("doc_id").distinct().count() == len(rows)


def test_pipeline_of_made_up_documents(spark, rows, tmp_path):
    frame = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, source string")
    items = spark.createDataFrame([(1, rows[5][1])], "item_id long, text string")
    for name, kept in (("some", frame), ("none", frame.limit(0))):
        kept.selectExpr("*", "'en' as lang", "length(text) as n_chars").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        items.write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/some").collect()}
    assert 4 in packed and 5 not in packed  # the leaked item
    assert 0 in packed and 41 not in packed  # copies
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_heavily_edited_items_are_found_at_any_length(spark):
    """Made-up items of 8 to 150 words, each with a fifth of its words changed, added or lost."""
    rng = random.Random(3)
    known = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(5000)]
    items, docs, groups = [], [], {}
    for size in (8, 12, 20, 30, 45, 60, 80, 100, 150):
        for change in ("replace", "add", "lose"):
            for _ in range(50):
                words = rng.choices(known, k=size)
                edited = list(words)
                for at in sorted(rng.sample(range(size), size // 5), reverse=True):
                    new = [] if change == "lose" else [rng.choice(known)]
                    edited[at : at + (change != "add")] = new
                number = len(items)
                items.append((number, " ".join(words)))
                docs.append((number, " ".join(rng.choices(known, k=50) + edited + rng.choices(known, k=50))))
                groups[number] = (size, change)
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    hits = Counter(groups[r.doc_id] for r in found.where("doc_id = item_id").collect())
    recall = {group: hits[group] / 50 for group in groups.values()}
    assert min(recall.values()) >= 0.86, recall
    assert sum(recall.values()) / len(recall) >= 0.95, recall


def test_similar_licences_are_told_apart_and_denied_ones_left_out(spark):
    """Made-up notices in words that the model wasn't trained on."""
    rng = random.Random(5)
    notices = [
        ("Our library may be used under the GNU Lesser General Public License 2.1.", "LGPL"),
        ("All modules here are published under the GNU LGPL.", "LGPL"),
        ("The server is open source under the GNU Affero General Public License.", "AGPL"),
        ("This tool is free software under the GNU General Public License, version 2.", "GPL"),
        ("We publish our code under the MIT license.", "MIT"),
        ("Everything in this folder is under the Apache License, Version 2.0 (January 2004).", "Apache"),
        ("Unless noted, files are offered under the Mozilla Public License 2.0.", "MPL"),
        ("You may use these scripts under the new BSD license.", "BSD"),
        ("Photos: published under CC BY 4.0.", "CC BY"),
        ("Photos: published under CC BY-SA 4.0.", "CC BY-SA"),
        ("Photos: published under CC BY-ND 4.0.", "CC BY-ND"),
        ("The text is under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", "CC BY-NC-SA"),
        ("This project is not licensed under the MIT license.", None),
        ("Since May the library is no longer released under the GNU General Public License.", None),
        ("Our data was never available under CC BY 4.0.", None),
    ]
    rows = [(i, text) for i, (text, _) in enumerate(notices)] + [(i, prose(rng, 40)) for i in range(100, 160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.family for r in licences.find_licences(docs, licences.train(docs.where("doc_id >= 100"))).collect()}
    wrong = {text: found.get(i) for i, (text, family) in enumerate(notices) if found.get(i) != family}
    assert not wrong and len(found) == sum(family is not None for _, family in notices)
