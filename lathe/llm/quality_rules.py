"""Quality rules as a ledger: every rule is judged once, policies choose later.

The ledger holds each document's measurements and one failure bit per rule.
A policy is a versioned set of rules, so applying another policy, or finding
what a rule costs, reads a few integers and never the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

#: What a document fails by, in the order of the failure bits; new rules go to the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "stuttering": "5 * n_stutters > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

#: Rules that a version rejects by.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "web-1": ("few_words", "repeated_windows", "symbols", "stuttering"),
    "web-2": tuple(RULES),
}
CURRENT_POLICY = "web-2"


def _indexes(array: Column) -> Column:
    """Positions of an array, from 0; none for an empty one."""
    return F.when(F.size(array) > 0, F.sequence(F.lit(0), F.size(array) - 1)).otherwise(
        F.array().cast("array<int>")
    )


def measure(docs: DataFrame) -> DataFrame:
    """All columns of the documents, and the measurements that the rules read.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (with a word),
    ``n_dup_lines`` (equal to an earlier line), ``n_stutters`` (words equal to
    the one before) and ``n_repeat_words`` (words in windows of 8 words that
    come twice or more in the text).  A NULL text has none of them.  Columns of
    these names in the input are replaced.

    Windows are compared by 64-bit hashes.  Each step is a column of its own,
    because Spark would otherwise compute an array anew for every use.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stutters", "n_repeat_words")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE, -1), "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    kept = [c for c in docs.columns if c.lower() not in names]

    split = docs.select(*kept, words.alias("_words"), lines.alias("_lines"), text.alias("_text"))
    hashed = split.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    hashes = F.col("_hashes")
    windowed = hashed.select(
        "*",
        F.size(F.filter(hashes, lambda h, i: h == F.get(hashes, i - 1))).cast("long").alias("n_stutters"),
        F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
            lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]),
        ).alias("_windows"),
    )
    # Most texts repeat no window, and stop here.
    windows = F.col("_windows")
    ordered = windowed.withColumn(
        "_ordered",
        F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    pairs = F.col("_ordered")
    repeated = ordered.withColumn(
        "_repeated",
        F.array_sort(
            F.transform(
                F.filter(
                    _indexes(pairs),
                    lambda i: (F.get(pairs, i)["h"] == F.get(pairs, i - 1)["h"])
                    | (F.get(pairs, i)["h"] == F.get(pairs, i + 1)["h"]),
                ),
                lambda i: F.get(pairs, i)["i"],
            )
        ),
    )
    starts = F.col("_repeated")
    covered = F.aggregate(
        _indexes(starts),
        F.lit(0),
        lambda total, i: total
        + F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - F.get(starts, i), F.lit(WINDOW))),
    )
    found = repeated.withColumn("n_repeat_words", F.when(pairs.isNull(), 0).otherwise(covered).cast("long"))
    # One struct, taken apart by a generator: a filter on a measurement then stays above
    # it.  Below, Spark would compute the arrays anew for every element that it looks at.
    return found.select(*kept, F.inline(F.array(F.struct(*names))))


def failure_bits() -> Column:
    """The bits of all rules that a measured document fails."""
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("long"))
    return bits


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements, and ``failures``, one bit per rule of ``RULES``."""
    return measure(docs.select("doc_id", "text")).drop("text").withColumn("failures", failure_bits())


def passes(policy: str = CURRENT_POLICY) -> Column:
    """Whether a row of the ledger fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(judged: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that fail nothing else.

    The second number is what dropping the rule would bring back.  The ledger is
    first counted by its failure bits, so at most 2 ** rules rows are compared.
    """
    mask = policy_mask(policy)
    counts = judged.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failures")).count()
    rules = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
            for i, name in enumerate(RULES)
            if mask >> i & 1
        ]
    )
    return (
        counts.select("failures", "count", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("failures").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failures") == F.col("bit"), F.col("count")).otherwise(0)).alias("failed_only"),
        )
    )


def keep_passing(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """The documents, all columns, that fail no rule of the policy.

    The verdict is an expression on each row, so repeated and NULL ids are safe.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("text"))
    return measure(whole).withColumn("failures", failure_bits()).where(passes(policy)).select("doc.*")
