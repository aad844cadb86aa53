"""Monitoring jobs over the inference log and the serving configuration.

Each job takes a session and the folder holding the ``payload`` and
``served_entities`` tables, and returns a DataFrame.  The SQL constants are
the same results written for DuckDB over those tables, used to check the
jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.functions.columns import utc_day
from lathe.operators import inference_log as log_ops
from lathe.operators import rollups
from lathe.sources.ingest import load
from lathe.workspace import Workspace

PARSED_VIEW = "payload_parsed"


def parse_inference_log(spark: SparkSession, tables: str) -> DataFrame:
    """One row per request with model id and first prediction, from a lasting catalog view."""
    view = Workspace.create(spark, "parsed_log").table(PARSED_VIEW)
    return log_ops.publish_parsed(spark, f"parquet.`{tables.rstrip('/')}/payload.parquet`", view)


def parse_all_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Every prediction of every request, with its 0-based position."""
    return log_ops.parse_all(load(spark, tables, "payload"))


def successful_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Requests answered with status 200, once each, all columns unchanged."""
    payload = load(spark, tables, "payload")
    return log_ops.once_per_request(payload.where(F.col("status_code") == 200))


def _successful_parsed(spark: SparkSession, tables: str) -> DataFrame:
    payload = load(spark, tables, "payload").where(F.col("status_code") == 200)
    return log_ops.parse_log(payload)


def attach_model_version(spark: SparkSession, tables: str) -> DataFrame:
    """Successful parsed requests with the served model's name and version."""
    joined = log_ops.attach_versions(
        _successful_parsed(spark, tables), load(spark, tables, "served_entities")
    )
    return joined.select(
        "request_id", "timestamp", "model_id", "model_name", "model_version", "prediction"
    )


def version_daily_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Daily prediction profile per served model name and version."""
    rows = attach_model_version(spark, tables).withColumn("day", utc_day("timestamp"))
    return log_ops.prediction_profile(
        rows, ["day", "model_name", "model_version"], quantiles=[("median", 0.5)]
    )


def monitor_inference_log(spark: SparkSession, tables: str) -> DataFrame:
    """Create the parsed view and write the daily per-model profile to an output schema.

    Up to 10 sampled validation accounts, label dropped, are logged as one
    baseline request in the output schema's ``baseline_requests`` table, so a
    new endpoint's first traffic is known; the monitored log is left as given.
    """
    from lathe.operators.serving import log_rows, pack_requests
    from lathe.plans.preparation import KEY, RAW_FEATURES, sample_baseline_requests

    ws = Workspace.create(spark, "monitor")
    seed = pack_requests(sample_baseline_requests(spark, tables), KEY, [KEY, *RAW_FEATURES])
    log_rows(seed, "baseline").write.mode("overwrite").format("parquet").saveAsTable(
        ws.table("baseline_requests")
    )
    parsed = parse_inference_log(spark, tables)
    profile = log_ops.daily_profile(parsed)
    table = ws.table("payload_profile_daily")
    profile.write.mode("overwrite").format("parquet").saveAsTable(table)
    return spark.table(table)


def prediction_drift_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Stability index and KS distance of each model's day against its previous day."""
    return log_ops.drift_vs_previous_day(log_ops.parse_log(load(spark, tables, "payload")))


def prediction_drift_vs_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Each served version's daily predictions against its own validation predictions.

    Versions without validation predictions, such as external models, have no rows.
    """
    return log_ops.drift_vs_validation(
        log_ops.parse_log(load(spark, tables, "payload")),
        load(spark, tables, "served_entities"),
        load(spark, tables, "baseline_predictions").dropDuplicates(["entity_name", "entity_version", "account_id"]),
    )


def weekly_monitoring_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly requests, prediction quartiles and callers per model, merged from daily summaries."""
    path = Workspace.create(spark, "rollup").path("daily_summaries")
    rollups.add_deliveries(load(spark, tables, "payload"), path)
    return rollups.weekly_figures(rollups.stored_summaries(spark, path))


SERVED_FEATURES = ("monthly_spend", "tenure_months", "n_orders")


def feature_drift_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Drift of each served numeric feature per model and day against the train split.

    Requests carry the features a model was asked to score; comparing them
    with what the model was trained on shows input drift before any label
    arrives.  Bin edges are the train split's exact deciles of each feature.
    """
    from lathe.operators.splits import assign_splits

    accounts = load(spark, tables, "accounts").dropDuplicates(["account_id"])
    train = accounts.join(assign_splits(accounts, "account_id"), "account_id").where(
        F.col("split") == "train"
    )
    baseline = train.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                    for f in SERVED_FEATURES
                ]
            )
        ).alias("_f")
    ).select("_f.feature", "_f.value").where(F.col("value").isNotNull() & ~F.isnan("value"))
    served = log_ops.request_features(load(spark, tables, "payload"), SERVED_FEATURES)
    return log_ops.binned_drift(served, baseline, ["model_id", "day"])


def usage_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Use and failures per served entity and day."""
    return log_ops.usage(load(spark, tables, "payload"))


def dedupe_inference_log(spark: SparkSession, tables: str) -> DataFrame:
    """Each request once with its replay count; written as the de-duplicated log table."""
    ws = Workspace.create(spark, "dedupe")
    table = ws.table("payload_deduped")
    log_ops.with_copies(load(spark, tables, "payload")).write.mode("overwrite").format(
        "parquet"
    ).partitionBy("request_date").saveAsTable(table)
    stored = spark.table(table)
    return stored.select(*load(spark, tables, "payload").columns, "copies")


def champion_traffic_share(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each model's daily traffic the champion of that moment answered."""
    return log_ops.champion_share(
        load(spark, tables, "payload"), load(spark, tables, "served_entities"), load(spark, tables, "alias_log")
    )


def live_accuracy_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Error of served spend predictions against the accounts' actual spend, per model and day."""
    accounts = load(spark, tables, "accounts").select("account_id", "target").dropDuplicates(["account_id"])
    return log_ops.live_accuracy(load(spark, tables, "payload"), accounts, "account_id", "target")


def replay_log_with_challenger(spark: SparkSession, tables: str) -> DataFrame:
    """Every logged record scored again by a newly trained forest, beside the served prediction."""
    from lathe.operators import training as tr
    from lathe.plans.training import train_and_save_forest

    path = Workspace.create(spark, "replay").path("models", "challenger")
    train_and_save_forest(spark, tables, path)
    fields = {"monthly_spend": "double", "plan_type": "string", "tenure_months": "int", "n_orders": "bigint"}
    records = log_ops.logged_records(load(spark, tables, "payload"), fields).where("sent")
    served = records.withColumnRenamed("prediction", "served_prediction")
    return tr.load_model(path).transform(served).select(
        "request_id", "position", "model_id", "served_prediction", F.col("prediction").alias("challenger_prediction")
    )


def late_arrivals_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per day by how late they reached the log."""
    return log_ops.lateness_by_day(load(spark, tables, "payload"))


def latency_profile_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Serving-time percentiles per served entity and day."""
    return log_ops.latency_profile(load(spark, tables, "payload"))


def hourly_error_rate_by_endpoint(spark: SparkSession, tables: str) -> DataFrame:
    """Failure rate per serving endpoint and hour."""
    return log_ops.hourly_errors(
        load(spark, tables, "payload"), load(spark, tables, "served_entities")
    )


def approx_daily_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quartiles of each model's daily predictions."""
    return log_ops.approx_daily_quartiles(log_ops.parse_log(load(spark, tables, "payload")))


def approx_distinct_requesters(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct callers per served entity and day."""
    return log_ops.approx_requesters(load(spark, tables, "payload"))


# DuckDB SQL over the same tables, for checking the jobs above.

_FIRST_PREDICTION_SQL = """
CASE WHEN json_valid(response)
      AND json_type(response, '$.predictions[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
     THEN CAST(json_extract(response, '$.predictions[0]') AS DOUBLE) END
"""

PARSED_LOG_SQL = f"""
SELECT DISTINCT request_id, request_time AS timestamp, served_entity_id AS model_id,
       {_FIRST_PREDICTION_SQL} AS prediction
FROM payload
"""

ALL_PREDICTIONS_SQL = """
WITH req AS (
  SELECT DISTINCT request_id, request_time, served_entity_id, response FROM payload
  WHERE json_valid(response) AND json_type(response, '$.predictions') = 'ARRAY'
), elems AS (
  SELECT request_id, request_time, served_entity_id,
         unnest(range(CAST(json_array_length(response, '$.predictions') AS BIGINT))) AS position,
         response
  FROM req
)
SELECT request_id, request_time AS timestamp, served_entity_id AS model_id,
       CAST(position AS INTEGER) AS position,
       CASE WHEN json_type(response, '$.predictions[' || position || ']')
                 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN CAST(json_extract(response, '$.predictions[' || position || ']') AS DOUBLE) END
         AS prediction
FROM elems
"""

SUCCESSFUL_REQUESTS_SQL = "SELECT DISTINCT * FROM payload WHERE status_code = 200"

ATTACHED_VERSIONS_SQL = f"""
SELECT DISTINCT p.request_id, p.request_time AS timestamp, p.served_entity_id AS model_id,
       s.entity_name AS model_name, s.entity_version AS model_version,
       {_FIRST_PREDICTION_SQL.replace('response', 'p.response')} AS prediction
FROM payload p JOIN served_entities s ON p.served_entity_id = s.served_entity_id
WHERE p.status_code = 200
"""

VERSION_DAILY_PROFILE_SQL = f"""
WITH a AS ({ATTACHED_VERSIONS_SQL})
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, model_name, model_version,
       count(*) AS n_requests, count(*) - count(prediction) AS n_null,
       avg(prediction) AS mean, stddev_samp(prediction) AS stddev, min(prediction) AS min,
       quantile_cont(prediction, 0.5) AS median, max(prediction) AS max
FROM a GROUP BY ALL
"""

DAILY_PROFILE_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT date_trunc('day', timezone('UTC', timestamp)) AS window_start,
       date_trunc('day', timezone('UTC', timestamp)) + INTERVAL 1 DAY AS window_end,
       model_id, count(*) AS n_requests, count(*) - count(prediction) AS n_null,
       avg(prediction) AS mean, stddev_samp(prediction) AS stddev, min(prediction) AS min,
       quantile_cont(prediction, 0.25) AS q25, quantile_cont(prediction, 0.5) AS median,
       quantile_cont(prediction, 0.75) AS q75, max(prediction) AS max
FROM p GROUP BY ALL
"""

DRIFT_VS_PREVIOUS_DAY_SQL = f"""
WITH p AS (
  SELECT model_id, CAST(timezone('UTC', timestamp) AS DATE) AS day, prediction
  FROM ({PARSED_LOG_SQL}) WHERE prediction IS NOT NULL
), e AS (
  SELECT model_id, quantile_cont(prediction, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]) AS edges
  FROM p GROUP BY model_id
), b AS (
  SELECT p.model_id, day, len(list_filter(edges, lambda x: prediction >= x)) AS bin
  FROM p JOIN e USING (model_id)
), c AS (SELECT model_id, day, bin, count(*) AS c FROM b GROUP BY ALL),
t AS (SELECT model_id, day, sum(c) AS n FROM c GROUP BY ALL),
g AS (SELECT model_id, day, n, unnest(range(10)) AS bin FROM t),
s AS (
  SELECT g.model_id, g.day, g.bin, g.n, coalesce(c.c, 0) / g.n AS share
  FROM g LEFT JOIN c USING (model_id, day, bin)
), pr AS (
  SELECT a.model_id, a.day, a.bin, a.n, b.n AS n_prev, a.share AS sa, b.share AS sb
  FROM s a JOIN s b ON a.model_id = b.model_id AND a.bin = b.bin AND a.day = b.day + 1
), w AS (
  SELECT *, greatest(sa, 1e-6) AS fa, greatest(sb, 1e-6) AS fb,
         abs(sum(sa) OVER (PARTITION BY model_id, day ORDER BY bin)
             - sum(sb) OVER (PARTITION BY model_id, day ORDER BY bin)) AS gap
  FROM pr
)
SELECT model_id, day, CAST(any_value(n) AS BIGINT) AS n_day, CAST(any_value(n_prev) AS BIGINT) AS n_prev,
       sum((fa - fb) * ln(fa / fb)) AS psi, max(gap) AS ks
FROM w GROUP BY ALL
"""

USAGE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM payload)
SELECT served_entity_id, request_date, count(*) AS n_requests,
       count(*) FILTER (WHERE status_code <> 200) AS n_failed,
       CAST(sum(CASE WHEN json_valid(request)
                      AND json_type(request, '$.dataframe_records') = 'ARRAY'
                     THEN json_array_length(request, '$.dataframe_records') ELSE 0 END) AS BIGINT)
         AS n_records,
       CAST(sum(execution_ms) AS BIGINT) AS total_execution_ms,
       count(DISTINCT requester) AS n_requesters
FROM d GROUP BY ALL
"""

CHAMPION_SHARE_SQL = """
WITH d AS (SELECT DISTINCT request_id, request_time, served_entity_id FROM payload),
r AS (
  SELECT d.request_id, d.request_time, s.entity_name AS model_name,
         TRY_CAST(s.entity_version AS INTEGER) AS served,
         max({'set_at': a.set_at, 'rank': coalesce(a.version, -1),
              'champion': CASE WHEN a.action <> 'delete' THEN a.version END}).champion AS champion
  FROM d JOIN served_entities s USING (served_entity_id)
  LEFT JOIN alias_log a ON a.alias = 'champion' AND a.model_name = s.entity_name AND a.set_at <= d.request_time
  GROUP BY ALL
)
SELECT model_name, CAST(timezone('UTC', request_time) AS DATE) AS day, count(*) AS n_requests,
       count(*) FILTER (WHERE served = champion) AS n_champion,
       count(*) FILTER (WHERE champion IS NOT NULL AND served IS DISTINCT FROM champion) AS n_other,
       count(*) FILTER (WHERE champion IS NULL) AS n_no_champion,
       count(*) FILTER (WHERE served = champion) / count(*) AS champion_share
FROM r GROUP BY ALL
"""

LIVE_ACCURACY_SQL = f"""
WITH p AS (
  SELECT a.model_id, CAST(timezone('UTC', a.timestamp) AS DATE) AS day, a.prediction,
         CASE WHEN json_valid(q.request)
              THEN TRY_CAST(json_extract(q.request, '$.dataframe_records[' || a.position || '].account_id') AS BIGINT)
         END AS account_id
  FROM ({ALL_PREDICTIONS_SQL}) a JOIN (SELECT DISTINCT request_id, request FROM payload) q USING (request_id)
  WHERE a.prediction IS NOT NULL
), t AS (SELECT DISTINCT account_id, target FROM accounts)
SELECT model_id, day, count(*) AS n_predictions, count(target) AS n_matched,
       avg(abs(prediction - target)) AS mae, sqrt(avg((prediction - target) * (prediction - target))) AS rmse,
       avg(prediction - target) AS bias
FROM p LEFT JOIN t USING (account_id) GROUP BY ALL
"""

DEDUPED_LOG_SQL = "SELECT *, count(*) AS copies FROM payload GROUP BY ALL"

LATENESS_BY_DAY_SQL = """
WITH d AS (
  SELECT DISTINCT request_id, request_date,
         (epoch_us(logged_at) - epoch_us(request_time)) / 1e6 AS delay
  FROM payload
)
SELECT request_date, count(*) AS n_requests,
       count(*) FILTER (WHERE delay > 3600) AS n_over_1h,
       count(*) FILTER (WHERE delay > 21600) AS n_over_6h,
       count(*) FILTER (WHERE delay > 86400) AS n_over_1d,
       max(delay) AS max_delay_seconds
FROM d GROUP BY ALL
"""

LATENCY_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT request_id, served_entity_id, request_date, execution_ms FROM payload)
SELECT served_entity_id, request_date, count(*) AS n_requests,
       quantile_cont(execution_ms, 0.5) AS p50, quantile_cont(execution_ms, 0.95) AS p95,
       quantile_cont(execution_ms, 0.99) AS p99, max(execution_ms) AS max
FROM d GROUP BY ALL
"""

HOURLY_ERRORS_SQL = """
WITH d AS (SELECT DISTINCT request_id, served_entity_id, request_time, status_code FROM payload)
SELECT s.endpoint_name, date_trunc('hour', timezone('UTC', d.request_time)) AS hour_start,
       count(*) AS n_requests, count(*) FILTER (WHERE status_code <> 200) AS n_failed,
       count(*) FILTER (WHERE status_code = 429) AS n_throttled,
       (count(*) FILTER (WHERE status_code <> 200)) / count(*) AS error_rate
FROM d JOIN served_entities s USING (served_entity_id)
GROUP BY ALL
"""
