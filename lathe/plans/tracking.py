"""Jobs over the tracking runs and the model registry.

Each job takes a session and the folder holding ``runs``,
``model_versions``, ``alias_log`` and ``served_entities`` and returns a
DataFrame.  The SQL constants give the same results in DuckDB over those
tables and are used to check the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lathe.operators import registry as reg
from lathe.operators import tracking as trk
from lathe.plans.registry_store import RegistryStore
from lathe.sources.ingest import load
from lathe.workspace import Workspace


def best_trial_per_family(spark: SparkSession, tables: str) -> DataFrame:
    return trk.best_trial_per_study(load(spark, tables, "runs"))


def best_run_in_batch(spark: SparkSession, tables: str) -> DataFrame:
    return trk.best_run_per_batch(load(spark, tables, "runs"))


def top_trials_per_experiment(spark: SparkSession, tables: str) -> DataFrame:
    return trk.top_trials_per_experiment(load(spark, tables, "runs"), k=3)


def study_summary(spark: SparkSession, tables: str) -> DataFrame:
    return trk.study_summary(load(spark, tables, "runs"))


def flatten_trials(spark: SparkSession, tables: str) -> DataFrame:
    return trk.flatten(load(spark, tables, "runs"))


def depth_effect_by_experiment(spark: SparkSession, tables: str) -> DataFrame:
    return trk.depth_effect(load(spark, tables, "runs"))


def model_lineage(spark: SparkSession, tables: str) -> DataFrame:
    return trk.lineage(
        load(spark, tables, "served_entities"),
        load(spark, tables, "model_versions"),
        load(spark, tables, "runs"),
    )


def threshold_gate(spark: SparkSession, tables: str) -> DataFrame:
    return reg.threshold_gate(load(spark, tables, "model_versions"))


def current_champion(spark: SparkSession, tables: str) -> DataFrame:
    return reg.current_aliases(load(spark, tables, "model_versions"), load(spark, tables, "alias_log"))


def alias_history(spark: SparkSession, tables: str) -> DataFrame:
    return reg.alias_intervals(load(spark, tables, "alias_log"))


def promote_champion(spark: SparkSession, tables: str) -> DataFrame:
    """Decide promotions over a registry seeded with the given tables.

    The decisions are appended to the registry's ``decisions`` table and the
    champion alias moves for every promoted model.
    """
    store = RegistryStore(spark, Workspace.create(spark, "promote"))
    store.seed(
        {
            "model_versions": load(spark, tables, "model_versions"),
            "alias_log": load(spark, tables, "alias_log"),
        }
    )
    return store.decide()


# DuckDB SQL over the same tables, for checking the jobs above.

_RUNS = "(SELECT DISTINCT ON (run_id) * FROM runs)"

_STUDIES_SQL = f"""
SELECT run_id AS study_run_id, experiment_id, tags['batch_id'] AS batch_id,
       tags['model_family'] AS model_family, status, start_time, end_time
FROM {_RUNS} WHERE parent_run_id IS NULL
"""

_TRIALS_SQL = f"""
SELECT t.run_id, t.parent_run_id, t.experiment_id, s.batch_id, s.model_family,
       TRY_CAST(t.tags['trial_number'] AS INTEGER) AS trial_number, t.status, t.params, t.metrics
FROM {_RUNS} t LEFT JOIN ({_STUDIES_SQL}) s ON t.parent_run_id = s.study_run_id
WHERE t.parent_run_id IS NOT NULL
"""

BEST_TRIAL_PER_STUDY_SQL = f"""
WITH t AS ({_TRIALS_SQL}),
m AS (
  SELECT parent_run_id,
         CASE WHEN bool_or(map_contains(metrics, 'accuracy')) THEN 'accuracy' ELSE 'rmse' END AS metric
  FROM t GROUP BY parent_run_id
),
v AS (
  SELECT t.*, m.metric, t.metrics[m.metric] AS value,
         (t.metrics[m.metric] IS NOT NULL AND NOT isnan(t.metrics[m.metric])) AS scored
  FROM t JOIN m USING (parent_run_id)
),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY parent_run_id
    ORDER BY scored DESC, CASE WHEN metric = 'accuracy' THEN -value ELSE value END, trial_number, run_id
  ) AS rn
  FROM v
),
agg AS (
  SELECT parent_run_id, any_value(metric) AS metric, count(*) AS n_trials,
         count(*) FILTER (WHERE scored) AS n_scored
  FROM v GROUP BY parent_run_id
)
SELECT s.batch_id, s.model_family, coalesce(agg.metric, 'rmse') AS metric,
       CAST(coalesce(agg.n_trials, 0) AS BIGINT) AS n_trials,
       CAST(coalesce(agg.n_scored, 0) AS BIGINT) AS n_scored,
       CASE WHEN r.scored THEN r.run_id END AS best_run_id,
       CASE WHEN r.scored THEN r.trial_number END AS best_trial_number,
       CASE WHEN r.scored THEN r.value END AS best_value,
       CASE WHEN r.scored THEN r.params['n_estimators'] END AS n_estimators,
       CASE WHEN r.scored THEN r.params['max_depth'] END AS max_depth
FROM ({_STUDIES_SQL}) s
LEFT JOIN agg ON agg.parent_run_id = s.study_run_id
LEFT JOIN r ON r.parent_run_id = s.study_run_id AND r.rn = 1
"""

BEST_RUN_PER_BATCH_SQL = f"""
WITH s AS ({_STUDIES_SQL}),
b AS (SELECT batch_id, min(experiment_id) AS experiment_id, count(*) AS n_families FROM s GROUP BY batch_id),
t AS (SELECT * FROM ({_TRIALS_SQL}) WHERE batch_id IS NOT NULL),
m AS (
  SELECT batch_id,
         CASE WHEN bool_or(map_contains(metrics, 'accuracy')) THEN 'accuracy' ELSE 'rmse' END AS metric
  FROM t GROUP BY batch_id
),
v AS (
  SELECT t.*, m.metric, t.metrics[m.metric] AS value FROM t JOIN m USING (batch_id)
  WHERE t.metrics[m.metric] IS NOT NULL AND NOT isnan(t.metrics[m.metric])
),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY batch_id
    ORDER BY CASE WHEN metric = 'accuracy' THEN -value ELSE value END, model_family, trial_number, run_id
  ) AS rn FROM v
)
SELECT b.batch_id, b.experiment_id, coalesce(m.metric, 'rmse') AS metric, r.run_id AS best_run_id,
       r.model_family, r.value AS best_value, b.n_families
FROM b LEFT JOIN m ON b.batch_id IS NOT DISTINCT FROM m.batch_id
LEFT JOIN r ON b.batch_id IS NOT DISTINCT FROM r.batch_id AND r.rn = 1
"""

TOP_TRIALS_SQL = f"""
WITH t AS ({_TRIALS_SQL}),
m AS (
  SELECT experiment_id,
         CASE WHEN bool_or(map_contains(metrics, 'accuracy')) THEN 'accuracy' ELSE 'rmse' END AS metric
  FROM t GROUP BY experiment_id
),
v AS (
  SELECT t.*, m.metric, t.metrics[m.metric] AS value FROM t JOIN m USING (experiment_id)
  WHERE t.metrics[m.metric] IS NOT NULL AND NOT isnan(t.metrics[m.metric])
),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY experiment_id ORDER BY CASE WHEN metric = 'accuracy' THEN -value ELSE value END, run_id
  ) AS rank FROM v
)
SELECT experiment_id, CAST(rank AS INTEGER) AS rank, run_id, batch_id, model_family, metric, value
FROM r WHERE rank <= 3
"""

STUDY_SUMMARY_SQL = f"""
WITH s AS ({_STUDIES_SQL}),
t AS (SELECT * FROM {_RUNS} WHERE parent_run_id IS NOT NULL),
c AS (
  SELECT parent_run_id, count(*) AS n_trials,
         count(*) FILTER (WHERE status = 'FINISHED') AS n_finished,
         count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
         count(*) FILTER (WHERE status = 'KILLED') AS n_killed
  FROM t GROUP BY parent_run_id
)
SELECT s.study_run_id, s.experiment_id, s.batch_id, s.model_family, s.status,
       CAST(coalesce(n_trials, 0) AS BIGINT) AS n_trials, CAST(coalesce(n_finished, 0) AS BIGINT) AS n_finished,
       CAST(coalesce(n_failed, 0) AS BIGINT) AS n_failed, CAST(coalesce(n_killed, 0) AS BIGINT) AS n_killed,
       (epoch_us(s.end_time) - epoch_us(s.start_time)) / 1e6 AS duration_seconds
FROM s LEFT JOIN c ON c.parent_run_id = s.study_run_id
"""

FLAT_TRIALS_SQL = f"""
SELECT run_id, experiment_id, batch_id, model_family, trial_number, status,
       CASE WHEN params['n_estimators'] <> 'None' THEN TRY_CAST(params['n_estimators'] AS INTEGER) END AS n_estimators,
       CASE WHEN params['max_depth'] <> 'None' THEN TRY_CAST(params['max_depth'] AS INTEGER) END AS max_depth,
       metrics['rmse'] AS rmse, metrics['mae'] AS mae, metrics['r2'] AS r2,
       metrics['accuracy'] AS accuracy, metrics['f1'] AS f1
FROM ({_TRIALS_SQL})
"""

DEPTH_EFFECT_SQL = f"""
SELECT experiment_id,
       CASE WHEN params['max_depth'] <> 'None' THEN TRY_CAST(params['max_depth'] AS INTEGER) END AS max_depth,
       count(*) AS n_trials, avg(metrics['rmse']) AS mean_rmse, min(metrics['rmse']) AS min_rmse
FROM {_RUNS}
WHERE parent_run_id IS NOT NULL AND map_contains(params, 'max_depth')
  AND metrics['rmse'] IS NOT NULL AND NOT isnan(metrics['rmse'])
GROUP BY ALL
"""

LINEAGE_SQL = f"""
SELECT e.served_entity_id, e.endpoint_name, e.entity_name, e.entity_version, v.run_id,
       r.experiment_id, s.batch_id, v.test_metric, v.test_score
FROM served_entities e
LEFT JOIN model_versions v ON e.entity_name = v.model_name AND TRY_CAST(e.entity_version AS INTEGER) = v.version
LEFT JOIN {_RUNS} r ON v.run_id = r.run_id
LEFT JOIN ({_STUDIES_SQL}) s ON r.parent_run_id = s.study_run_id
"""

THRESHOLD_GATE_SQL = """
SELECT model_name, version, test_metric, test_score,
       coalesce(CASE WHEN test_score IS NULL OR isnan(test_score) THEN false
            WHEN test_metric = 'rmse' THEN test_score <= 5000
            WHEN test_metric = 'accuracy' THEN test_score >= 0.8
            ELSE false END, false) AS passes
FROM model_versions
"""

_IN_FORCE_SQL = """
SELECT model_name, alias,
       CASE WHEN action = 'set' THEN version END AS version,
       CASE WHEN action = 'set' THEN set_at END AS set_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY model_name, alias ORDER BY set_at DESC, version DESC NULLS LAST) AS rn
  FROM alias_log
) WHERE rn = 1
"""

CURRENT_ALIASES_SQL = f"""
WITH f AS ({_IN_FORCE_SQL}),
m AS (SELECT model_name FROM model_versions UNION SELECT model_name FROM alias_log)
SELECT m.model_name,
       (SELECT max(version) FROM model_versions v WHERE v.model_name = m.model_name) AS latest_version,
       c.version AS champion_version, c.set_at AS champion_set_at, h.version AS challenger_version,
       v.test_score AS champion_score
FROM m
LEFT JOIN f c ON c.model_name = m.model_name AND c.alias = 'champion'
LEFT JOIN f h ON h.model_name = m.model_name AND h.alias = 'challenger'
LEFT JOIN model_versions v ON v.model_name = m.model_name AND v.version = c.version
"""

ALIAS_INTERVALS_SQL = """
SELECT model_name, alias, CASE WHEN action <> 'delete' THEN version END AS version,
       set_at AS valid_from,
       lead(set_at) OVER (PARTITION BY model_name, alias ORDER BY set_at, version NULLS FIRST) AS valid_to,
       set_by
FROM alias_log
"""

PROMOTION_DECISIONS_SQL = f"""
WITH c AS (
  SELECT model_name, version AS challenger_version, test_metric AS metric, test_score AS challenger_score
  FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version DESC) AS rn
        FROM model_versions WHERE status = 'READY') WHERE rn = 1
),
f AS (SELECT * FROM ({_IN_FORCE_SQL}) WHERE alias = 'champion'),
j AS (
  SELECT c.*, f.version AS champion_version, v.test_score AS champion_score
  FROM c LEFT JOIN f USING (model_name)
  LEFT JOIN model_versions v ON v.model_name = c.model_name AND v.version = f.version
)
SELECT model_name, challenger_version, champion_version, metric, challenger_score,
       CASE WHEN champion_version IS NULL THEN NULL ELSE champion_score END AS champion_score,
       coalesce(
         challenger_score IS NOT NULL AND NOT isnan(challenger_score) AND (
           champion_version IS NULL OR (
             champion_version <> challenger_version AND (
               champion_score IS NULL OR isnan(champion_score)
               OR (CASE WHEN metric IN ('accuracy', 'r2', 'f1') THEN challenger_score > champion_score
                        ELSE challenger_score < champion_score END)))),
         false) AS promoted
FROM j
"""
