"""Licence notices in documents, by family.

A logistic regression over word n-grams, trained on notices, on sentences that
deny a licence and on paragraphs of the corpus itself, names the family of a
paragraph.  The template that fits the paragraph best must then be of that family; a notice that isn't, or
that the model is less sure of than its calibration asks, is ``unknown``.  So is
a notice of a licence outside the families, for which the model has a class too.

A template confirms a paragraph that has ``COVERAGE`` of its words.  Such a
paragraph has at least one of the template's rarest words.  Only paragraphs with
one of those, or with a general word for licences, go to the model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.workspace import cut_lineage

#: What notices call the licences of each family, lower case, without punctuation.
NAMES = {
    "AGPL": ["gnu affero general public license", "gnu agpl", "agpl v3"],
    "Apache": ["apache license", "apache license version 2 0", "apache 2 0 license"],
    "BSD": ["bsd license", "3 clause bsd license", "new bsd license"],
    "CC0": ["cc0 1 0", "creative commons zero license"],
    "GPL": ["gnu general public license", "gnu gpl", "gpl v3"],
    "LGPL": ["gnu lesser general public license", "gnu library general public license", "gnu lgpl", "lgpl v3"],
    "MIT": ["mit license", "mit licence", "expat license"],
    "MPL": ["mozilla public license", "mozilla public license version 2 0", "mpl 2 0"],
}
#: What each Creative Commons licence allows; the families are named by these codes.
CC_TERMS = {"BY": "attribution", "NC": "noncommercial", "ND": "noderivatives", "SA": "sharealike"}
for _codes in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"):
    _terms_of = " ".join(CC_TERMS[c] for c in _codes.split("-"))
    NAMES[f"CC {_codes}"] = [
        f"cc {_codes.lower().replace('-', ' ')} 4 0",
        f"creative commons {_terms_of} license",
        f"creative commons {_terms_of} 4 0 international license",
    ]
#: Notices that don't name their licence, and identifiers.
TEXTS = {
    "AGPL": ["spdx license identifier agpl 3 0 or later"],
    "Apache": [
        "you may not use this file except in compliance with the license",
        "spdx license identifier apache 2 0",
    ],
    "BSD": [
        "redistribution and use in source and binary forms with or without modification are permitted",
        "spdx license identifier bsd 3 clause",
    ],
    "GPL": ["spdx license identifier gpl 3 0 or later"],
    "LGPL": ["spdx license identifier lgpl 2 1 or later"],
    "MIT": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "spdx license identifier mit",
    ],
    "MPL": ["spdx license identifier mpl 2 0"],
    "Reserved": [
        "all rights reserved",
        "copyright c",
        "copyright by the authors all rights reserved",
        "no part of this publication may be reproduced without the prior written permission of the publisher",
        "tous droits réservés",
        "todos los derechos reservados",
        "alle rechte vorbehalten",
    ],
}
TEMPLATES = {
    family: [f"under {name}" for name in NAMES.get(family, [])] + TEXTS.get(family, [])
    for family in sorted({*NAMES, *TEXTS})
}
#: Sentences that put a text under a licence.
GRANTS = [
    "licensed under the {}",
    "licensed under {}",
    "released under the {}",
    "this work is licensed under a {}",
    "this work is licensed under the {} version 3",
    "this project is distributed under the terms of the {}",
    "the source code is available under the {} version 2 or later see the license file",
    "you can redistribute it and or modify it under the terms of the {} as published by its authors",
]
#: Sentences that say that a text is not under a licence.
DENIALS = [
    "not licensed under the {}",
    "this project is not licensed under the {}",
    "this work is not released under the {}",
    "this file is no longer available under the {}",
    "later versions are no longer licensed under the {}",
    "the code was never released under the {}",
    "this software isn t distributed under the {}",
    "it is not available under the terms of the {}",
    "it cannot be distributed under the {}",
]
#: Licences outside the families.
OTHER_NAMES = [
    "isc license",
    "zlib licence",
    "eclipse public license version 2 0",
    "european union public licence",
    "boost software license",
    "open font license",
    "academic free license",
    "company license",
    "source available license",
]
#: Notices of licences outside the families, and of none by name.
OTHER_NOTICES = [
    "released under the license",
    "licensed under the license",
    "licensed under the public license version 2 0",
    "distributed under the terms of the license",
    "released under the isc license",
    "licensed under the isc license",
    "released under the zlib licence",
    "licensed under the eclipse public license version 2 0",
    "licensed under the european union public licence version 1 2",
    "distributed under the boost software license version 1 0",
    "this is free and unencumbered software released into the public domain",
    "made available under the open database license",
    "use of this software is governed by the license agreement",
    "spdx license identifier isc",
    "spdx license identifier",
]
#: A paragraph with one of these may be a notice of any licence.
LICENCE_WORDS = (
    "copyleft copyright copyrighted licence licenced licences license licensed licenses licensing spdx "
    "licencia lizenz lizenziert"
).split()
#: Sentences about licences and permissions that aren't notices.
OTHER_TEXTS = [
    "he lost his driving license last year",
    "she is licensed to practise law in this state",
    "the license plate of the car was covered",
    "a version of the song was released under another name",
    "the general public is free to use the software",
    "permission to enter is granted to any person with a ticket",
    "he renewed his driving license",
    "the restaurant has no licence to sell wine",
    "copyright law is taught in the second year",
    "all seats are reserved for members",
]
UNKNOWN = "unknown"
NOTICES = TEMPLATES | {UNKNOWN: OTHER_NOTICES}
FAMILIES = ["none", *NOTICES]
COVERAGE = 0.8
#: What all paragraphs of a corpus weigh together, as a number of notices.
PLAIN_WEIGHT = 10_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits, in order."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+", -1), "")


def _terms(words: Column) -> Column:
    """Words and pairs of neighbouring words."""
    fewer = F.greatest(F.size(words) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(words, 1, fewer), F.slice(words, 2, fewer), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, pairs)


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` (its number, from 0) and ``words`` of every line with a word."""
    lines = docs.select(F.col("doc_id"), F.posexplode(F.split(F.col("text").cast("string"), "\n", -1)).alias("paragraph", "line"))
    return lines.select("doc_id", "paragraph", words_of(F.col("line")).alias("words")).where(F.size("words") > 0)


def _literal_rows(spark: SparkSession, rows: list[tuple[int, str]]) -> DataFrame:
    # One literal for all rows keeps the plan small.
    lines = F.split(F.lit("\n".join(f"{label}:{text}" for label, text in rows)), "\n")
    parts = spark.range(1).select(F.explode(lines).alias("line")).select(F.split("line", ":").alias("part"))
    return parts.select(F.col("part")[0].cast("double").alias("label"), words_of(F.col("part")[1]).alias("words"))


@dataclass(frozen=True)
class Classifier:
    """The fitted model, the least probability that it must give, and the words to look for."""

    model: PipelineModel
    least_probability: float
    rare_words: list[str]


def rare_words(templates: dict[str, list[str]], frequency: dict[str, int]) -> list[str]:
    """Words of which a paragraph must have one to cover any template."""
    found = set()
    for text in (t for family in templates.values() for t in family):
        words = sorted(set(text.split()), key=lambda w: (frequency.get(w, 0), -len(w), w))
        found.update(words[: int((1 - COVERAGE) * len(words) + 1e-9) + 1])
    return sorted(found)


def train(docs: DataFrame) -> Classifier:
    """Fit the model on the notices above and on every paragraph of the documents.

    Paragraphs that cover a template are left out, the others are examples of no
    licence.  Half of them calibrate: what the model must be sure of is more than it
    gives to 99.9 % of those, and at least one half.  Only the words of the notices
    count, so paragraphs that have the same of these are one example with their number.
    """
    spark = docs.sparkSession
    rows = [(FAMILIES.index(f), t) for f, texts in (TEXTS | {UNKNOWN: OTHER_NOTICES}).items() for t in texts]
    rows += [(FAMILIES.index(f), grant.format(n)) for f, names in NAMES.items() for n in names for grant in GRANTS]
    rows += [(FAMILIES.index(UNKNOWN), grant.format(n)) for n in OTHER_NAMES for grant in GRANTS]
    rows += [(0, denial.format(n)) for names in [*NAMES.values(), OTHER_NAMES] for n in names for denial in DENIALS]
    known = _literal_rows(spark, rows + [(0, t) for t in OTHER_TEXTS]).withColumn("terms", _terms(F.col("words")))
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", binary=True).fit(known)

    telling = rare_words(NOTICES, _frequency(docs))
    covered = F.when(
        F.arrays_overlap("words", F.array(*map(F.lit, telling))),
        F.coalesce(_best_template(F.col("words"), NOTICES)["coverage"], F.lit(0.0)) >= COVERAGE,
    ).otherwise(False)
    plain = paragraphs(docs).where(~covered).withColumn("terms", _terms(F.col("words")))
    part = F.pmod(F.xxhash64("words"), F.lit(2)).alias("part")
    merged = cut_lineage(vocabulary.transform(plain).groupBy(part, "features").agg(F.count("*").alias("n")))

    learnt, held_out = merged.where("part = 0"), merged.where("part = 1")
    total = learnt.agg(F.sum("n")).first()[0] or 0
    # However large the corpus, it must not outweigh the notices.
    weight = F.col("n") * min(1.0, PLAIN_WEIGHT / max(total, 1))
    examples = vocabulary.transform(known).select("label", "features", F.lit(1.0).alias("weight"))
    examples = examples.union(learnt.select(F.lit(0.0), "features", weight))
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, elasticNetParam=1.0, maxIter=60, weightCol="weight"
    ).fit(examples)
    return Classifier(
        PipelineModel([vocabulary, regression]), max(0.5, _nearly_all(regression.transform(held_out))), telling
    )


def _frequency(docs: DataFrame) -> dict[str, int]:
    """How many paragraphs of the documents have each word of a template."""
    words = F.array(*[F.lit(w) for w in sorted({w for texts in NOTICES.values() for t in texts for w in t.split()})])
    found = paragraphs(docs).select(F.explode(F.array_intersect("words", words)).alias("word"))
    return dict(found.groupBy("word").count().collect())


def _nearly_all(judged: DataFrame) -> float:
    """What the model gives to a licence in at most 99.9 % of the ``n`` paragraphs of each row, to four digits."""
    given = F.round(1 - vector_to_array("probability")[0], 4).alias("given")
    counts = sorted(judged.groupBy(given).agg(F.sum("n")).collect())
    left = 0.999 * sum(n for _, n in counts)
    for value, n in counts:
        left -= n
        if left <= 0:
            return value
    return 0.0


def _best_template(words: Column, templates: dict[str, list[str]]) -> Column:
    """``coverage``, ``matched`` and ``family`` of the template that a paragraph has most of.

    ``coverage`` is the share of the template's different words.  Of several that are
    covered equally the one with most words counts, so "lesser" tells LGPL from GPL.
    """
    known = F.array(
        *[
            F.struct(F.lit(family).alias("family"), F.array(*map(F.lit, sorted(set(text.split())))).alias("words"))
            for family, texts in templates.items()
            for text in texts
        ]
    )

    def compare(template: Column) -> Column:
        matched = F.size(F.array_intersect(words, template["words"]))
        share = matched / F.size(template["words"])
        return F.struct(share.alias("coverage"), matched.alias("matched"), template["family"].alias("family"))

    return F.array_max(F.transform(known, compare))


def find_licences(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id``, ``paragraph``, ``family``, ``probability`` and ``coverage`` of every licence notice.

    ``family`` is one of ``TEMPLATES`` or ``unknown``.  ``probability`` is that of
    the family that the model names, ``coverage`` how much the paragraph has of the
    template that fits it best.  Sentences that deny a licence aren't notices.  NULL and empty texts have no notices; equal rows
    each report theirs.
    """
    telling = F.array(*map(F.lit, sorted({*classifier.rare_words, *LICENCE_WORDS})))
    likely = paragraphs(docs).where(F.arrays_overlap("words", telling)).withColumn("terms", _terms(F.col("words")))
    judged = classifier.model.transform(likely).where("prediction != 0")
    named = F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int") + 1)
    found = judged.select(
        "doc_id",
        "paragraph",
        named.alias("named"),
        F.get(vector_to_array("probability"), F.col("prediction").cast("int")).alias("probability"),
        _best_template(F.col("words"), TEMPLATES).alias("best"),
    )
    confirmed = (F.col("best.coverage") >= COVERAGE) & (F.col("best.family") == F.col("named"))
    sure = (F.col("probability") >= classifier.least_probability) & confirmed
    return found.select(
        "doc_id",
        "paragraph",
        F.when(sure, F.col("named")).otherwise(UNKNOWN).alias("family"),
        "probability",
        F.col("best.coverage").alias("coverage"),
    )
