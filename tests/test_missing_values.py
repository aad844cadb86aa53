"""Missing and extreme values in labels, features and groups (made-up rows)."""

from __future__ import annotations

import datetime as dt

from lathe.operators import inference_log
from lathe.operators import training as tr
from lathe.operators.features import fit_state


def test_null_group_keeps_its_quartiles(spark):
    rows = [(None, float(v)) for v in range(5)] + [("m", 7.0)]
    parsed = spark.createDataFrame(rows, "model_id string, prediction double")
    found = {r["model_id"]: r["median"] for r in inference_log.prediction_profile(parsed, ["model_id"]).collect()}
    assert found == {None: 2.0, "m": 7.0}


def test_large_whole_labels_are_not_fractional(spark):
    labels = spark.createDataFrame([(1e300,), (2.0,), (float("nan"),)], "label double")
    assert tr.infer_task(labels, "label") == "classification"
    assert tr.infer_task(labels.limit(0).union(spark.createDataFrame([(0.5,)], "label double")), "label") == "regression"


def test_every_account_is_vectorised_when_features_are_missing(spark):
    day = dt.datetime(2026, 2, 1)
    rows = [(i, day, "basic", 10.0 * i, i, i + 1, 5.0) for i in range(1, 6)]
    rows += [(6, day, None, float("nan"), None, None, 5.0)]
    schema = "account_id long, updated_at timestamp, plan_type string, monthly_spend double, tenure_months int, n_orders long, target double"
    data = tr.prepare_accounts({"train": spark.createDataFrame(rows, schema)}, "target")
    vectors = data.splits["train"].collect()
    assert len(vectors) == 6 and all(v == v for r in vectors for v in r["features"].toArray())


def test_state_fitted_before_gives_the_same_vectors(spark):
    rows = [(i, "basic" if i % 2 else None, 10.0 * i, i if i % 3 else None, i + 1, 5.0) for i in range(1, 8)]
    schema = "account_id long, plan_type string, monthly_spend double, tenure_months int, n_orders long, target double"
    splits = {"train": spark.createDataFrame(rows, schema)}
    state = fit_state(splits["train"], fill_cols=tr.FILLED)
    fitted, given = (tr.prepare_accounts(splits, "target", state=s).splits["train"].collect() for s in (None, state))
    assert {r["account_id"]: r for r in given} == {r["account_id"]: r for r in fitted}


def test_draw_never_returns_fewer_trials_than_asked():
    points = tr.draw(tr.LINEAR_GRID, 10, 1)
    assert len(points) == 10 and {p["reg_param"] for p in points} == {0.0, 0.01, 0.1, 1.0}
