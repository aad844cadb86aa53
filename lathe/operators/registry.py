"""The model registry as tables: versions, alias moves and promotion decisions.

``model_versions`` holds ``model_name, version, run_id, created_at,
test_metric, test_score, status``.  ``alias_log`` holds every alias move
``model_name, alias, version, action, set_at, set_by``; the alias in force is
the latest move (ties: larger version, NULL lowest), and a latest ``delete``
means the alias is unset.  A decision compares the newest READY version (the
challenger) with the version the champion alias points to.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lathe.functions.metrics import METRICS

# Lowest possible version, so a NULL version loses every tie.
_NULL_VERSION = -(2**62)

DEFAULT_THRESHOLDS = {"rmse": 5000.0, "accuracy": 0.8}


def _version_key(version: Column) -> Column:
    return F.coalesce(version.cast("bigint"), F.lit(_NULL_VERSION))


def aliases_in_force(alias_log: DataFrame) -> DataFrame:
    """Per model and alias: the version in force (NULL if deleted) and when it was set."""
    latest = alias_log.groupBy("model_name", "alias").agg(
        F.max(F.struct("set_at", _version_key(F.col("version")).alias("_vk"), "version", "action")).alias("_m")
    )
    is_set = F.col("_m.action") == "set"
    return latest.select(
        "model_name",
        "alias",
        F.when(is_set, F.col("_m.version")).alias("version"),
        F.when(is_set, F.col("_m.set_at")).alias("set_at"),
    )


def current_aliases(versions: DataFrame, alias_log: DataFrame) -> DataFrame:
    """Per model: latest version, champion and challenger versions, champion score."""
    models = versions.select("model_name").union(alias_log.select("model_name")).distinct()
    latest = versions.groupBy("model_name").agg(F.max("version").alias("latest_version"))
    forced = aliases_in_force(alias_log)
    champ = forced.where(F.col("alias") == "champion").select(
        "model_name", F.col("version").alias("champion_version"), F.col("set_at").alias("champion_set_at")
    )
    chall = forced.where(F.col("alias") == "challenger").select(
        "model_name", F.col("version").alias("challenger_version")
    )
    scores = versions.select(
        "model_name", F.col("version").alias("champion_version"), F.col("test_score").alias("champion_score")
    )
    return (
        models.join(latest, "model_name", "left")
        .join(champ, "model_name", "left")
        .join(chall, "model_name", "left")
        .join(scores, ["model_name", "champion_version"], "left")
        .select(
            "model_name",
            "latest_version",
            "champion_version",
            "champion_set_at",
            "challenger_version",
            "champion_score",
        )
    )


def alias_intervals(alias_log: DataFrame) -> DataFrame:
    """Each alias move as a validity interval ``[valid_from, valid_to)``."""
    w = Window.partitionBy("model_name", "alias").orderBy(
        "set_at", F.col("version").asc_nulls_first()
    )
    return alias_log.select(
        "model_name",
        "alias",
        F.when(F.col("action") != "delete", F.col("version")).alias("version"),
        F.col("set_at").alias("valid_from"),
        F.lead("set_at").over(w).alias("valid_to"),
        "set_by",
    )


def _passes(metric: Column, score: Column, thresholds: Mapping[str, float]) -> Column:
    ok = score.isNotNull() & ~F.isnan(score)
    expr = F.lit(False)
    for name, bound in thresholds.items():
        higher = METRICS[name].higher_is_better
        cmp = score >= F.lit(bound) if higher else score <= F.lit(bound)
        expr = F.when(metric == name, ok & cmp).otherwise(expr)
    return expr


def threshold_gate(
    versions: DataFrame, thresholds: Mapping[str, float] = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Whether each version's holdout score reaches its metric's absolute bound."""
    return versions.select(
        "model_name",
        "version",
        "test_metric",
        "test_score",
        _passes(F.col("test_metric"), F.col("test_score"), thresholds).alias("passes"),
    )


def _better(metric: Column, cand: Column, inc: Column) -> Column:
    """Challenger strictly better than champion in the metric's direction."""
    higher = F.lit(False)
    for name, m in METRICS.items():
        if m.higher_is_better:
            higher = F.when(metric == name, F.lit(True)).otherwise(higher)
    return F.when(higher, cand > inc).otherwise(cand < inc)


def promotion_decisions(versions: DataFrame, alias_log: DataFrame) -> DataFrame:
    """Per model: does the newest READY version replace the current champion?

    Promoted when the challenger has a numeric score and there is no
    champion, the champion has no numeric score, or the challenger is
    strictly better.  A tie keeps the champion; a challenger that already is
    the champion is not promoted.
    """
    ready = versions.where(F.col("status") == "READY")
    challenger = ready.groupBy("model_name").agg(
        F.max(F.struct("version", "test_metric", "test_score")).alias("_c")
    ).select(
        "model_name",
        F.col("_c.version").alias("challenger_version"),
        F.col("_c.test_metric").alias("metric"),
        F.col("_c.test_score").alias("challenger_score"),
    )
    champ = aliases_in_force(alias_log).where(F.col("alias") == "champion").select(
        "model_name", F.col("version").alias("champion_version")
    )
    scores = versions.select(
        "model_name",
        F.col("version").alias("champion_version"),
        F.col("test_score").alias("champion_score"),
    )
    joined = challenger.join(champ, "model_name", "left").join(
        scores, ["model_name", "champion_version"], "left"
    )
    cand = F.col("challenger_score")
    inc = F.col("champion_score")
    cand_ok = cand.isNotNull() & ~F.isnan(cand)
    inc_missing = inc.isNull() | F.isnan(inc)
    no_champ = F.col("champion_version").isNull()
    same = F.col("champion_version") == F.col("challenger_version")
    promoted = cand_ok & (no_champ | (~same & (inc_missing | _better(F.col("metric"), cand, inc))))
    return joined.select(
        "model_name",
        "challenger_version",
        "champion_version",
        "metric",
        "challenger_score",
        F.when(no_champ, F.lit(None).cast("double")).otherwise(inc).alias("champion_score"),
        F.coalesce(promoted, F.lit(False)).alias("promoted"),
    )
