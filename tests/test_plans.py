"""Physical plans: no Python UDFs, no global sort for splits, pushdown and pruning."""

from __future__ import annotations

import pytest

from lathe.operators import splits as spl
from lathe.plans import monitoring as mon
from lathe.plans import preparation as prep
from lathe.plans import tracking as trk

JOBS = [
    prep.split_stage_tables, prep.split_ordered, prep.flag_above_median, prep.one_hot_encode,
    mon.parse_inference_log, mon.version_daily_profile, mon.prediction_drift_daily,
    mon.usage_summary, mon.latency_profile_daily, mon.hourly_error_rate_by_endpoint,
    trk.best_trial_per_family, trk.top_trials_per_experiment, trk.current_champion,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, tables, job):
    plan = plan_of(job(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_split_rank_is_partitioned_by_bucket(spark, tables):
    accounts = spark.read.parquet(f"{tables}/accounts.parquet")
    plan = plan_of(spl.assign_splits(accounts, "account_id"))
    assert "hashpartitioning(_bucket" in plan
    assert "SinglePartition" not in plan


def test_split_needs_no_table_of_buckets(spark, tables):
    accounts = spark.read.parquet(f"{tables}/accounts.parquet")
    assert "Join" not in plan_of(spl.assign_splits(accounts, "account_id"))


def test_filters_and_columns_reach_the_scan(spark, tables):
    plan = plan_of(mon.successful_requests(spark, tables))
    assert "EqualTo(status_code,200)" in plan
    parsed = plan_of(mon.parse_inference_log(spark, tables))
    assert "ReadSchema: struct<request_id:string,request_time:timestamp,served_entity_id:string,response:string>" in parsed
