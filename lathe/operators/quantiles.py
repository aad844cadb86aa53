"""Exact percentiles per group, without holding a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which fails for a hot group.  Here equal values are counted first, so a
repeated value is one row whatever its share.  The counts are then dealt into
ranges of (group, value).  The size of each range tells which ranks it holds,
and running totals are taken only inside the ranges that hold a wanted rank.

Percentile ``p`` of ``k`` sorted values sits at position ``p * (k - 1)``,
interpolated linearly, as in ``quantile_cont``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lathe.functions.columns import nan_to_null
from lathe.workspace import cut_lineage


def exact_percentiles(
    df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """One row per group with ``n`` (non-missing values) and one column per name.

    NULL and NaN values are ignored; a group whose values are all missing
    gets ``n = 0`` and NULL percentiles.  A NULL group is a group.
    """
    if len(probs) != len(names):
        raise ValueError("probs and names must have the same length")
    groups = list(group_cols)
    counts = cut_lineage(
        df.select(*groups, nan_to_null(F.col(value).cast("double")).alias("_v"))
        .groupBy(*groups, "_v")
        .agg(F.count("_v").alias("_c"))
        .repartitionByRange(*groups, "_v")
        .withColumn("_range", F.spark_partition_id())
    )

    # One row per group and range: the ranks it holds are _start to _start + _held - 1.
    group = Window.partitionBy(*groups)
    ranges = (
        counts.groupBy(*groups, "_range")
        .agg(F.sum("_c").alias("_held"))
        .withColumn("n", F.sum("_held").over(group))
        .withColumn("_start", F.sum("_held").over(group.orderBy("_range")) - F.col("_held"))
    )
    positions = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    ranks = F.array(*[f(p).cast("bigint") for p in positions for f in (F.floor, F.ceil)])
    in_range = F.exists(ranks, lambda r: (r >= F.col("_start")) & (r < F.col("_start") + F.col("_held")))
    wanted = ranges.where(in_range | (F.col("n") == 0)).drop("_held")

    running = Window.partitionBy(*groups, "_range").orderBy("_v")
    ranked = join_null_safe(counts, wanted, [*groups, "_range"]).withColumn(
        "_end", F.col("_start") + F.sum("_c").over(running)
    )

    def value_at(rank: Column) -> Column:
        held = (rank >= F.col("_end") - F.col("_c")) & (rank < F.col("_end"))
        return F.max(F.when(held, F.col("_v")))

    found = ranked.groupBy(*groups, "n").agg(
        *[value_at(F.floor(p)).alias(f"_low{i}") for i, p in enumerate(positions)],
        *[value_at(F.ceil(p)).alias(f"_high{i}") for i, p in enumerate(positions)],
    )
    between = [
        (F.col(f"_low{i}") + (p - F.floor(p)) * (F.col(f"_high{i}") - F.col(f"_low{i}"))).alias(name)
        for i, (p, name) in enumerate(zip(positions, names))
    ]
    return found.select(*groups, "n", *between)


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other (a NULL group is a group)."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def exact_median(df: DataFrame, value: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact median per group (even counts average the middle two)."""
    return exact_percentiles(df, value, [0.5], ["median"], group_cols)
