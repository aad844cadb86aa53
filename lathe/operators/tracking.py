"""Queries over an experiment-tracking runs table.

A run row has ``run_id, parent_run_id, experiment_id, run_name, status,
start_time, end_time, tags, params, metrics, artifact_uri``.  A *study* is a
run without a parent; its tags name the ``batch_id`` and ``model_family``.
A *trial* points to its study and carries the ``trial_number`` tag.  Rows
logged twice are identical, so each run counts once.

Top-1 per group is a ``min`` over a struct whose first field orders the
candidates, so it is a plain aggregation with map-side partial results; no
group is ever sorted whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lathe.functions.columns import seconds_between


def unique_runs(runs: DataFrame) -> DataFrame:
    return runs.dropDuplicates(["run_id"])


def studies(runs: DataFrame) -> DataFrame:
    """``study_run_id, experiment_id, batch_id, model_family, status, start_time, end_time``."""
    return unique_runs(runs.where(F.col("parent_run_id").isNull())).select(
        F.col("run_id").alias("study_run_id"),
        "experiment_id",
        F.col("tags")["batch_id"].alias("batch_id"),
        F.col("tags")["model_family"].alias("model_family"),
        "status",
        "start_time",
        "end_time",
    )


def _int_param(text: Column) -> Column:
    """A parameter written as text, as an int; ``'None'`` (unlimited) and junk give NULL."""
    return F.when(text != "None", text.try_cast("int"))


def trials(runs: DataFrame) -> DataFrame:
    """Every trial with its study's batch and family (NULL when the study is missing)."""
    t = unique_runs(runs.where(F.col("parent_run_id").isNotNull()))
    s = studies(runs).select("study_run_id", "batch_id", "model_family")
    return t.join(s, t["parent_run_id"] == s["study_run_id"], "left").select(
        "run_id",
        "parent_run_id",
        "experiment_id",
        "batch_id",
        "model_family",
        F.col("tags")["trial_number"].try_cast("int").alias("trial_number"),
        "status",
        "params",
        "metrics",
    )


def primary_metric(trial_rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group: ``accuracy`` if any trial logs it (higher is better), else ``rmse``."""
    return trial_rows.groupBy(*group_cols).agg(
        F.when(F.bool_or(F.map_contains_key("metrics", "accuracy")), F.lit("accuracy"))
        .otherwise(F.lit("rmse"))
        .alias("metric")
    )


def scored_trials(trial_rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Trials with ``metric``, ``value`` and ``order_key`` (smaller is better)."""
    metric = primary_metric(trial_rows, group_cols)
    with_metric = trial_rows.join(metric, list(group_cols), "left")
    value = F.element_at(F.col("metrics"), F.col("metric"))
    return with_metric.withColumn("value", value).withColumn(
        "scored", F.col("value").isNotNull() & ~F.isnan("value")
    ).withColumn(
        "order_key", F.when(F.col("metric") == "accuracy", -F.col("value")).otherwise(F.col("value"))
    )


def flatten(runs: DataFrame) -> DataFrame:
    """One row per trial with params and metrics as typed columns."""
    t = trials(runs)
    return t.select(
        "run_id",
        "experiment_id",
        "batch_id",
        "model_family",
        "trial_number",
        "status",
        _int_param(F.col("params")["n_estimators"]).alias("n_estimators"),
        _int_param(F.col("params")["max_depth"]).alias("max_depth"),
        *[F.col("metrics")[m].alias(m) for m in ("rmse", "mae", "r2", "accuracy", "f1")],
    )


def best_trial_per_study(runs: DataFrame) -> DataFrame:
    """Best scored trial of every study, ties by trial number then run id."""
    s = studies(runs)
    t = scored_trials(trials(runs), ["parent_run_id"])
    per_study = t.groupBy("parent_run_id").agg(
        F.first("metric").alias("metric"),
        F.count(F.lit(1)).alias("n_trials"),
        F.count_if("scored").alias("n_scored"),
        F.min(
            F.when(
                F.col("scored"),
                F.struct(
                    "order_key",
                    "trial_number",
                    "run_id",
                    "value",
                    F.col("params")["n_estimators"].alias("n_estimators"),
                    F.col("params")["max_depth"].alias("max_depth"),
                ),
            )
        ).alias("_best"),
    )
    return s.join(per_study, s["study_run_id"] == per_study["parent_run_id"], "left").select(
        "batch_id",
        "model_family",
        F.coalesce("metric", F.lit("rmse")).alias("metric"),
        F.coalesce("n_trials", F.lit(0)).cast("bigint").alias("n_trials"),
        F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        F.col("_best.run_id").alias("best_run_id"),
        F.col("_best.trial_number").alias("best_trial_number"),
        F.col("_best.value").alias("best_value"),
        F.col("_best.n_estimators").alias("n_estimators"),
        F.col("_best.max_depth").alias("max_depth"),
    )


def best_run_per_batch(runs: DataFrame) -> DataFrame:
    """Best trial of every batch across its families, ties by family, trial, run id."""
    s = studies(runs)
    batches = s.groupBy("batch_id").agg(
        F.min("experiment_id").alias("experiment_id"),
        F.count(F.lit(1)).alias("n_families"),
    )
    t = scored_trials(trials(runs).where(F.col("batch_id").isNotNull()), ["batch_id"])
    best = t.where("scored").groupBy("batch_id").agg(
        F.first("metric").alias("_m"),
        F.min(F.struct("order_key", "model_family", "trial_number", "run_id", "value")).alias("_b"),
    )
    metric = primary_metric(trials(runs).where(F.col("batch_id").isNotNull()), ["batch_id"])
    return (
        batches.join(metric, "batch_id", "left")
        .join(best, "batch_id", "left")
        .select(
            "batch_id",
            "experiment_id",
            F.coalesce("metric", F.lit("rmse")).alias("metric"),
            F.col("_b.run_id").alias("best_run_id"),
            F.col("_b.model_family").alias("model_family"),
            F.col("_b.value").alias("best_value"),
            "n_families",
        )
    )


def top_trials_per_experiment(runs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best scored trials of each experiment (a leaderboard).

    ``row_number() <= k`` over a window lets Spark keep only the top ``k`` of
    each experiment per partition before the shuffle.
    """
    t = scored_trials(trials(runs), ["experiment_id"]).where("scored")
    w = Window.partitionBy("experiment_id").orderBy("order_key", "run_id")
    ranked = t.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "experiment_id", "rank", "run_id", "batch_id", "model_family", "metric", "value"
    )


def study_summary(runs: DataFrame) -> DataFrame:
    """Trial counts by status and duration of every study."""
    s = studies(runs)
    t = unique_runs(runs.where(F.col("parent_run_id").isNotNull()))
    counts = t.groupBy("parent_run_id").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.count_if(F.col("status") == "FINISHED").alias("n_finished"),
        F.count_if(F.col("status") == "FAILED").alias("n_failed"),
        F.count_if(F.col("status") == "KILLED").alias("n_killed"),
    )
    joined = s.join(counts, s["study_run_id"] == counts["parent_run_id"], "left")
    return joined.select(
        "study_run_id",
        "experiment_id",
        "batch_id",
        "model_family",
        "status",
        *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("n_trials", "n_finished", "n_failed", "n_killed")
        ],
        F.when(F.col("end_time").isNotNull(), seconds_between("end_time", "start_time")).alias(
            "duration_seconds"
        ),
    )


def depth_effect(runs: DataFrame) -> DataFrame:
    """Mean and best validation rmse per experiment and forest depth (NULL = unlimited)."""
    t = unique_runs(runs.where(F.col("parent_run_id").isNotNull()))
    rmse = F.col("metrics")["rmse"]
    kept = t.where(
        F.map_contains_key("params", "max_depth") & rmse.isNotNull() & ~F.isnan(rmse)
    ).select("experiment_id", _int_param(F.col("params")["max_depth"]).alias("max_depth"), rmse.alias("rmse"))
    return kept.groupBy("experiment_id", "max_depth").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.avg("rmse").alias("mean_rmse"),
        F.min("rmse").alias("min_rmse"),
    )


def lineage(entities: DataFrame, versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Served entity → registered version → trial run → study batch; gaps give NULL."""
    v = versions.select(
        F.col("model_name").alias("_vname"),
        F.col("version").alias("_vnum"),
        "run_id",
        "test_metric",
        "test_score",
    )
    e = entities.select(
        "served_entity_id",
        "endpoint_name",
        "entity_name",
        "entity_version",
        F.col("entity_version").try_cast("int").alias("_ver"),
    )
    r = unique_runs(runs).select(
        F.col("run_id").alias("_rid"), "experiment_id", F.col("parent_run_id").alias("_parent")
    )
    s = studies(runs).select(F.col("study_run_id").alias("_sid"), "batch_id")
    joined = (
        e.join(v, (e["entity_name"] == v["_vname"]) & (e["_ver"] == v["_vnum"]), "left")
        .join(r, F.col("run_id") == F.col("_rid"), "left")
        .join(s, F.col("_parent") == F.col("_sid"), "left")
    )
    return joined.select(
        "served_entity_id",
        "endpoint_name",
        "entity_name",
        "entity_version",
        "run_id",
        "experiment_id",
        "batch_id",
        "test_metric",
        "test_score",
    )
