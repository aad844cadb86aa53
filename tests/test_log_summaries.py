"""Weekly summaries, drift against validation and training rows taken from the inference log."""

from __future__ import annotations

import json
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lathe.operators import rollups
from lathe.plans import monitoring, preparation
from lathe.plans.monitoring import parse_inference_log

def exact_weeks(spark, tables):
    week = F.date_sub(F.to_date("timestamp"), F.weekday(F.to_date("timestamp"))).alias("week_start")
    callers = spark.read.parquet(f"{tables}/payload.parquet").select("request_id", "requester").dropDuplicates(["request_id"])
    rows = parse_inference_log(spark, tables).join(callers, "request_id").select("model_id", week, "prediction", "requester")
    weeks = defaultdict(lambda: ([], set(), []))
    for r in rows.collect():
        values, names, all_rows = weeks[r.model_id, r.week_start]
        all_rows.append(1)
        if r.prediction is not None:
            values.append(r.prediction)
        if r.requester is not None:
            names.add(r.requester)
    return weeks


def test_weeks_merge_from_days_within_the_stated_error(spark, tables, tmp_path):
    log = spark.read.parquet(f"{tables}/payload.parquet")
    path, late = str(tmp_path / "days"), F.to_date("logged_at") >= "2026-03-15"
    for part in (log.where(~late), log.where(late), log.where(late)):  # the last comes twice
        rollups.add_deliveries(part, path)
    stored = rollups.stored_summaries(spark, path)
    assert stored.count() == stored.select("model_id", "day").distinct().count()
    found = {(r.model_id, r.week_start): r for r in rollups.weekly_figures(stored).collect()}
    expected = exact_weeks(spark, tables)
    assert found.keys() == expected.keys()
    for key, (values, names, rows) in expected.items():
        row = found[key]
        assert (row.n_requests, row.n_predictions) == (len(rows), len(values))
        assert abs(row.approx_requesters - len(names)) <= max(0.05 * len(names), len(names) > 0)
        for p, quantile in ((0.25, row.q25), (0.5, row.median), (0.75, row.q75)):
            if not values:
                assert quantile is None
                continue
            below, upto = sum(v < quantile for v in values), sum(v <= quantile for v in values)
            assert upto > below  # one of the predictions
            assert below - 0.01 * len(values) - 1 <= p * len(values) <= upto + 0.01 * len(values) + 1


def test_drift_is_measured_against_the_versions_own_validation(spark, tables):
    found = monitoring.prediction_drift_vs_validation(spark, tables).toPandas()
    log = parse_inference_log(spark, tables).withColumn("day", F.to_date("timestamp")).toPandas()
    validation = spark.read.parquet(f"{tables}/baseline_predictions.parquet").distinct().toPandas()
    assert len(found) > 100
    for row in found.sample(25, random_state=1).itertuples():
        own = (validation.entity_name == row.model_name) & (validation.entity_version == row.model_version)
        base = validation[own].prediction.dropna().to_numpy()
        served = log[(log.model_id == row.model_id) & (log.day == row.day)].prediction.dropna().to_numpy()
        edges = np.quantile(base, np.arange(1, 10) / 10)
        a, b = (np.bincount(np.searchsorted(edges, v, "right"), minlength=10) / len(v) for v in (served, base))
        assert (row.n_day, row.n_baseline) == (len(served), len(base))
        assert row.ks == pytest.approx(abs(np.cumsum(a) - np.cumsum(b)).max(), abs=2 / len(base))
        a, b = np.maximum(a, 1e-6), np.maximum(b, 1e-6)
        assert row.psi == pytest.approx(((a - b) * np.log(a / b)).sum(), rel=0.05, abs=0.05)


def test_training_rows_hold_what_was_served_in_time(spark, tables):
    accounts = {r.account_id: r for r in spark.read.parquet(f"{tables}/accounts.parquet").drop("notes").collect()}
    log = spark.read.parquet(f"{tables}/payload.parquet").select("request_id", "request_time", "request").distinct()
    last = {}
    for r in log.collect():
        try:
            records = json.loads(r.request)["dataframe_records"]
        except (ValueError, KeyError, TypeError):
            continue
        for position, record in enumerate(records if isinstance(records, list) else []):
            account = accounts.get(record.get("account_id"))
            place = (r.request_time, r.request_id, position)
            if account and r.request_time <= account.updated_at:
                if account.account_id not in last or place > last[account.account_id][0]:
                    last[account.account_id] = (place, record)
    found = preparation.training_source_from_log(spark, tables).collect()
    assert {r.account_id: (r.request_id, r.position) for r in found} == {k: v[0][1:] for k, v in last.items()}
    for r in found:
        record = last[r.account_id][1]
        for name in ("monthly_spend", "tenure_months", "n_orders"):
            value = record.get(name)
            assert r[name] == (value if isinstance(value, (int, float)) else None)
        assert r.plan_type == (record.get("plan_type") if isinstance(record.get("plan_type"), str) else None)
        assert r.target == accounts[r.account_id].target
