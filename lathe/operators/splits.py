"""Exact, reproducible train / validation / test splits.

Sizes are exact: for ``n`` keys and ratios ``train, val, test``,
``held = ceil(n (val + test))``, ``n_test = ceil(held test / (val + test))``,
``n_val = held - n_test`` and ``n_train = n - held``, computed with exact
fractions.  The val and test shares are honoured as given.

Keys are ranked by the hex MD5 of ``'{seed}:{key}'`` (ties by key), or by
explicit columns for an ordered split.  A global ``row_number`` would put
every key in one task, so ranking is done by buckets instead: keys are
bucketed by the first hex digits of their hash (or by ranges of order column
and key), bucket sizes become offsets, and only the at most two buckets that
hold a cut are sorted.  Every other bucket falls wholly in one split.  The
result is identical to a global rank for any partitioning or input order.
"""

from __future__ import annotations

import math
import warnings
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.functions.columns import hash_unit, seeded_md5
from lathe.workspace import cut_lineage

SPLITS = ("train", "val", "test")


def parse_ratios(ratios: str | Sequence[float], validate: bool = True) -> tuple[Fraction, ...]:
    """Check split ratios and return them as exact fractions.

    Two or three positive numbers summing to 1 within 1e-6.  With validation
    off, three ratios become 0.8 / 0.2 with a warning.
    """
    if isinstance(ratios, str):
        parts = [p.strip() for p in ratios.split(",") if p.strip()]
    else:
        parts = [str(r) for r in ratios]
    try:
        values = tuple(Fraction(p) for p in parts)
    except (ValueError, ZeroDivisionError) as exc:
        raise ValueError(f"split ratios must be numbers, got {ratios!r}") from exc
    if len(values) not in (2, 3):
        raise ValueError(f"expected 2 or 3 split ratios, got {len(values)}: {ratios!r}")
    if any(v <= 0 for v in values):
        raise ValueError(f"split ratios must be positive, got {ratios!r}")
    if abs(sum(values) - 1) > Fraction(1, 10**6):
        raise ValueError(f"split ratios must sum to 1, got {float(sum(values))}")
    if len(values) == 3 and not validate:
        warnings.warn(
            "three split ratios given with validation off; using 0.8 / 0.2 instead",
            stacklevel=2,
        )
        return (Fraction(4, 5), Fraction(1, 5))
    return values


def split_sizes(n: int, ratios: Sequence[Fraction]) -> dict[str, int]:
    """Exact split sizes for ``n`` keys."""
    if len(ratios) == 2:
        n_test = math.ceil(n * ratios[1])
        return {"train": n - n_test, "test": n_test}
    _, val, test = ratios
    held = math.ceil(n * (val + test))
    n_test = math.ceil(held * test / (val + test))
    return {"train": n - held, "val": held - n_test, "test": n_test}


# Hex digits of the hash used as bucket: 65,536 buckets, so even 10^12 keys
# leave about 15 million in the one or two buckets that must be sorted, while
# the table of bucket counts stays small enough to collect.
HASH_DIGITS = 4


def _bucket_counts(keyed: DataFrame) -> list[tuple]:
    return sorted((r["_bucket"], r["count"]) for r in keyed.groupBy("_bucket").count().collect())


def _ranked_assignment(
    keyed: DataFrame,
    key: str,
    sort_cols: Sequence[str],
    sizes: dict[str, int],
    counts: list[tuple] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Assign splits to ``keyed`` (key, sort columns, ``_bucket``) by exact rank.

    Columns in ``keep`` are carried through to the result.
    """
    counts = counts if counts is not None else _bucket_counts(keyed)
    names = list(sizes)
    cuts = list(accumulate(sizes.values()))
    ends = list(accumulate(count for _, count in counts))
    # Each cut lies in one bucket.  Those before and after it fall wholly on one side.
    whole, ranked, offset = F.lit(names[-1]), F.lit(names[-1]), F.lit(0)
    holding = []
    for name, cut in reversed(list(zip(names, cuts))):
        ranked = F.when(F.col("_rank") < cut, F.lit(name)).otherwise(ranked)
        at = bisect_right(ends, cut)
        if at == len(counts):
            whole = F.lit(name)
            continue
        bucket, count = counts[at]
        whole = F.when(F.col("_bucket") < bucket, F.lit(name)).otherwise(whole)
        offset = F.when(F.col("_bucket") == bucket, ends[at] - count).otherwise(offset)
        holding.append(bucket)
    rank = offset + F.row_number().over(Window.partitionBy("_bucket").orderBy(*sort_cols, key)) - 1
    held = F.col("_bucket").isin(holding)
    return (
        keyed.where(~held)
        .select(key, *keep, whole.alias("split"))
        .unionByName(keyed.where(held).withColumn("_rank", rank).select(key, *keep, ranked.alias("split")))
    )


def assign_splits(
    keys: DataFrame,
    key: str,
    ratios: str | Sequence[float] = "0.75,0.125,0.125",
    seed: int = 42,
    validate: bool = True,
) -> DataFrame:
    """One row per distinct key: ``key, split`` for a shuffled exact split."""
    parsed = parse_ratios(ratios, validate)
    keyed = (
        keys.select(key)
        .distinct()
        .select(key, seeded_md5(seed, key).alias("_h"))
        .withColumn("_bucket", F.substring("_h", 1, HASH_DIGITS))
    )
    counts = _bucket_counts(keyed)
    sizes = split_sizes(sum(c for _, c in counts), parsed)
    return _ranked_assignment(keyed, key, ["_h"], sizes, counts)


def assign_ordered_splits(
    rows: DataFrame,
    key: str,
    order_col: str,
    ratios: str | Sequence[float] = "0.75,0.125,0.125",
    validate: bool = True,
    rows_per_range: int = 1_000_000,
) -> DataFrame:
    """One row per distinct key: ``key, order_col, split``, cut in ``order_col`` order.

    Keys are dealt into ranges of ``order_col`` and key together, so keys that all
    have the same time are divided too and no task sorts many more than
    ``rows_per_range``.
    """
    parsed = parse_ratios(ratios, validate)
    ranges = max(1, math.ceil(rows.count() / rows_per_range))
    # Range bounds come from a sample, so the ranges are written once and then kept.
    keyed = cut_lineage(
        rows.select(key, order_col)
        .dropDuplicates([key])
        .repartitionByRange(ranges, order_col, key)
        .withColumn("_bucket", F.spark_partition_id())
    )
    counts = _bucket_counts(keyed)
    sizes = split_sizes(sum(c for _, c in counts), parsed)
    return _ranked_assignment(keyed, key, [order_col], sizes, counts, keep=[order_col])


def assign_hash_splits(
    keys: DataFrame,
    key: str,
    ratios: str | Sequence[float] = "0.75,0.125,0.125",
    seed: int = 42,
) -> DataFrame:
    """One row per distinct key: ``key, split`` by the key's own hash.

    ``u`` is the first 8 hex digits of the seeded MD5 over ``2**32``; a key's
    side depends on nothing else, so it never moves as the table grows.
    Needs no shuffle beyond removing repeated keys.
    """
    parsed = parse_ratios(ratios)
    bounds = []
    total = Fraction(0)
    for r in parsed[:-1]:
        total += r
        bounds.append(float(total))
    names = list(SPLITS) if len(parsed) == 3 else ["train", "test"]
    u = hash_unit(seed, key)
    expr = F.lit(names[-1])
    for name, bound in reversed(list(zip(names, bounds))):
        expr = F.when(u < bound, F.lit(name)).otherwise(expr)
    return keys.select(key).distinct().select(key, expr.alias("split"))
