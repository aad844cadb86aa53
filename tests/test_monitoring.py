"""Inference-log jobs against DuckDB over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lathe.plans import monitoring as mon
from tests.helpers import assert_same

CASES = [
    (mon.parse_inference_log, mon.PARSED_LOG_SQL),
    (mon.parse_all_predictions, mon.ALL_PREDICTIONS_SQL),
    (mon.successful_requests, mon.SUCCESSFUL_REQUESTS_SQL),
    (mon.attach_model_version, mon.ATTACHED_VERSIONS_SQL),
    (mon.version_daily_profile, mon.VERSION_DAILY_PROFILE_SQL),
    (mon.monitor_inference_log, mon.DAILY_PROFILE_SQL),
    (mon.prediction_drift_daily, mon.DRIFT_VS_PREVIOUS_DAY_SQL),
    (mon.champion_traffic_share, mon.CHAMPION_SHARE_SQL),
    (mon.live_accuracy_daily, mon.LIVE_ACCURACY_SQL),
    (mon.usage_summary, mon.USAGE_SUMMARY_SQL),
    (mon.dedupe_inference_log, mon.DEDUPED_LOG_SQL),
    (mon.late_arrivals_by_day, mon.LATENESS_BY_DAY_SQL),
    (mon.latency_profile_daily, mon.LATENCY_PROFILE_SQL),
    (mon.hourly_error_rate_by_endpoint, mon.HOURLY_ERRORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, duck, tables, job, sql):
    assert_same(job(spark, tables), duck, sql)


def test_first_prediction_cases(spark):
    from lathe.functions.columns import first_prediction

    # Made-up responses covering each parsing rule.
    rows = [
        ('{"predictions":[1.5,2]}', 1.5),
        ('{"predictions":[1382]}', 1382.0),
        ('{ "predictions" : [ 7 , "n/a" ] }', 7.0),
        ('{"predictions":[]}', None),
        ('{"predictions":["123"]}', None),
        ('{"predictions":[true]}', None),
        ('{"error":"x"}', None),
        ("{bad", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "response string, want double")
    got = [(r["p"], r["want"]) for r in df.select(first_prediction("response").alias("p"), "want").collect()]
    assert all(a == b for a, b in got), got


def test_approx_quantiles_within_bound(spark, tables):
    parsed = mon.parse_inference_log(spark, tables)
    approx = mon.approx_daily_quantiles(spark, tables)
    from lathe.functions.columns import utc_day

    vals = parsed.where(F.col("prediction").isNotNull()).withColumn("day", utc_day("timestamp"))
    joined = vals.join(approx, ["model_id", "day"])
    ranks = joined.groupBy("model_id", "day", "n", "q25", "median", "q75").agg(
        *[F.count_if(F.col("prediction") < F.col(q)).alias(f"lt_{q}") for q in ("q25", "median", "q75")],
        *[F.count_if(F.col("prediction") <= F.col(q)).alias(f"le_{q}") for q in ("q25", "median", "q75")],
        *[F.count_if(F.col("prediction") == F.col(q)).alias(f"eq_{q}") for q in ("q25", "median", "q75")],
    ).collect()
    assert ranks
    for r in ranks:
        k = r["n"]
        assert r["q25"] <= r["median"] <= r["q75"]
        for q, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            assert r[f"eq_{q}"] >= 1
            target = p * k
            assert r[f"lt_{q}"] - 0.01 * k - 1 <= target <= r[f"le_{q}"] + 0.01 * k + 1


def test_approx_requesters_within_bound(spark, duck, tables):
    got = {
        (r["served_entity_id"], r["request_date"]): r["approx_requesters"]
        for r in mon.approx_distinct_requesters(spark, tables).collect()
    }
    exact = duck.sql(
        "SELECT served_entity_id, request_date, count(DISTINCT requester) FROM "
        "(SELECT DISTINCT * FROM payload) GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for ent, day, n in exact:
        a = got[(ent, day)]
        assert (a == 0) == (n == 0)
        assert abs(a - n) <= round(0.05 * n) + 0.5
