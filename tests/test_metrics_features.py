"""Metric, feature and promotion edge cases on small made-up frames."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lathe.functions import metrics as m
from lathe.operators import features as feat
from lathe.operators import registry as reg
from lathe.operators.quantiles import exact_percentiles


def _frame(spark, ys, ps, types="y double, p double"):
    return spark.createDataFrame(list(zip(ys, ps)), types)


def test_regression_metrics(spark):
    r = m.regression_metrics(_frame(spark, [1.0, 2.0, 3.0], [2.0, 4.0, 6.0]), "y", "p").first()
    assert r["mae"] == pytest.approx(2.0)
    assert r["mse"] == pytest.approx(4.666667, rel=1e-6)
    assert r["rmse"] == pytest.approx(2.160247, rel=1e-6)
    assert r["r2"] == pytest.approx(-6.0)


@pytest.mark.parametrize("ps,want", [([1.0, 1.0], 1.0), ([1.0, 2.0], 0.0)])
def test_r2_constant_label(spark, ps, want):
    assert m.regression_metrics(_frame(spark, [1.0, 1.0], ps), "y", "p").first()["r2"] == want


def test_r2_needs_two_rows(spark):
    assert m.regression_metrics(_frame(spark, [1.0], [2.0]), "y", "p").first()["r2"] is None


def test_empty_input_gives_null(spark):
    r = m.regression_metrics(spark.createDataFrame([], "y double, p double"), "y", "p").first()
    assert r["n"] == 0 and r["mae"] is None and r["rmse"] is None


@pytest.mark.parametrize(
    "ys,ps,acc,f1",
    [([1, 1, 0, 0], [1, 0, 1, 0], 0.5, 0.5), ([0, 0], [0, 0], 1.0, 0.0)],
)
def test_binary(spark, ys, ps, acc, f1):
    r = m.binary_classification_metrics(_frame(spark, ys, ps, "y int, p int"), "y", "p").first()
    assert r["accuracy"] == pytest.approx(acc) and r["f1"] == pytest.approx(f1)


@pytest.mark.parametrize(
    "ys,ps,want",
    [([0, 0, 0, 0, 1, 1, 2], [0, 0, 0, 1, 1, 2, 2], 0.674603), ([0, 1, 2], [0, 1, 1], 0.555556)],
)
def test_macro_f1(spark, ys, ps, want):
    r = m.macro_f1(_frame(spark, ys, ps, "y int, p int"), "y", "p").first()
    assert r["macro_f1"] == pytest.approx(want, rel=1e-5)


def test_metric_names():
    assert m.get_metric("f1_score").name == "f1"
    with pytest.raises(ValueError, match="unknown metric"):
        m.get_metric("auc")
    assert m.is_better("rmse", 9, 10) and not m.is_better("rmse", 11, 10)
    assert not m.is_better("rmse", 10, 10) and m.is_better("r2", 0.8, 0.7)
    assert not m.is_better("r2", math.nan, 0.7) and m.is_better("rmse", 10, None)


def test_exact_percentiles_match_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    vals = rng.normal(size=3001).round(3)
    groups = rng.integers(0, 3, size=3001)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g int, v double")
    got = {r["g"]: r for r in exact_percentiles(df, "v", [0.25, 0.5, 0.99], ["a", "b", "c"], ["g"]).collect()}
    for g in range(3):
        x = vals[groups == g]
        for name, p in (("a", 0.25), ("b", 0.5), ("c", 0.99)):
            assert got[g][name] == pytest.approx(float(np.quantile(x, p)), abs=1e-9)


def test_exact_percentiles_over_many_ranges(spark):
    import numpy as np

    # Half of all rows hold one value, the rest are all different.
    df = spark.range(0, 200_001).select(F.when(F.col("id") % 2 == 0, 50_000.0).otherwise(F.col("id")).alias("v"))
    got = exact_percentiles(df, "v", [0.0, 0.5, 0.9, 1.0], ["low", "m", "q", "high"]).first()
    x = np.where(np.arange(200_001) % 2 == 0, 50_000.0, np.arange(200_001))
    want = np.quantile(x, [0.0, 0.5, 0.9, 1.0])
    assert [got["n"], got["low"], got["m"], got["q"], got["high"]] == pytest.approx([200_001, *want])


def test_ten_thousand_plans_fit_train_and_score(spark):
    from lathe.operators import training as tr

    rows = spark.range(10_001).select(
        F.col("id").alias("account_id"), F.concat(F.lit("plan "), "id").alias("plan_type"),
        F.col("id").cast("double").alias("monthly_spend"), F.lit(1).alias("tenure_months"),
        F.lit(2).alias("n_orders"), (F.col("id") * 2.5).alias("target"),
    )
    data = tr.prepare_accounts({"train": rows}, "target")
    model = tr.linear_regressor({"reg_param": 1.0}).setMaxIter(2).fit(data.splits["train"])
    scored = data.pipeline(model).transform(rows.withColumn("plan_type", F.lit("unseen")))
    assert data.splits["train"].first()["features"].size == 10_005
    assert scored.where(F.col("prediction").isNotNull()).count() == 10_001


def test_feature_state_and_transform(spark):
    # Made-up rows covering median, vocabulary and unseen or missing plans.
    rows = [
        ("train", 1.0, "basic"), ("train", 2.0, "pro"), ("train", 3.0, "basic"),
        ("train", 10.0, None), ("train", None, "pro"), ("val", 5.0, "gold"),
        ("test", float("nan"), "basic"),
    ]
    df = spark.createDataFrame(rows, "split string, monthly_spend double, plan_type string")
    state = feat.fit_state(df.where("split = 'train'"))
    assert state.spend_median == 2.5 and state.vocabulary == ("basic", "pro")
    out = feat.transform_wide(df, state).collect()
    got = [(r["monthly_spend"], r["plan_type_basic"], r["plan_type_pro"], r["spend_is_high"]) for r in out]
    assert got == [
        (1.0, 1, 0, 0), (2.0, 0, 1, 0), (3.0, 1, 0, 0), (10.0, 0, 0, 1),
        (2.5, 0, 1, 0), (5.0, 0, 0, 0), (2.5, 1, 0, 0),
    ]


def test_state_ignores_val_and_test(spark):
    base = [("train", 1.0, "a"), ("train", 3.0, "b")]
    extra = [("val", 100.0, "z"), ("test", -5.0, "y")]
    schema = "split string, monthly_spend double, plan_type string"
    a = feat.fit_state(spark.createDataFrame(base, schema).where("split = 'train'"))
    b = feat.fit_state(spark.createDataFrame(base + extra, schema).where("split = 'train'"))
    assert a == b


def test_featurizer_save_load(spark, tmp_path):
    # Made-up accounts; the plan name holds a dot and a space on purpose.
    df = spark.createDataFrame(
        [(1.0, "a.b c", 3), (None, "x", None), (4.0, None, 7)],
        "monthly_spend double, plan_type string, tenure_months int",
    )
    model = feat.AccountFeaturizer(fillCols=["tenure_months"]).fit(df)
    path = str(tmp_path / "featurizer")
    model.write().overwrite().save(path)
    again = feat.AccountFeaturizerModel.load(path)
    assert again.transform(df).collect() == model.transform(df).collect()


PROMOTION = [
    ("rmse", None, 10.0, True),
    ("rmse", 10.0, 9.0, True),
    ("rmse", 10.0, 11.0, False),
    ("rmse", 10.0, 10.0, False),
    ("accuracy", 0.7, 0.8, True),
    ("accuracy", 0.7, math.nan, False),
]


@pytest.mark.parametrize("metric,champ,chall,want", PROMOTION)
def test_promotion_cases(spark, metric, champ, chall, want):
    # Made-up registry rows: one challenger, and a champion when given.
    versions = [("m", 2, "r2", None, metric, chall, "READY")]
    aliases = []
    if champ is not None:
        versions.append(("m", 1, "r1", None, metric, champ, "READY"))
        aliases.append(("m", "champion", 1, "set", None, "me"))
    vs = spark.createDataFrame(
        versions,
        "model_name string, version int, run_id string, created_at timestamp, test_metric string, "
        "test_score double, status string",
    )
    al = spark.createDataFrame(
        aliases or [], "model_name string, alias string, version int, action string, set_at timestamp, set_by string"
    ).withColumn("set_at", F.current_timestamp())
    assert reg.promotion_decisions(vs, al).first()["promoted"] is want


def test_threshold_gate_equality_and_zero(spark):
    # Made-up registered versions at and around the bounds.
    vs = spark.createDataFrame(
        [("m", 1, "rmse", 10.0), ("m", 2, "rmse", 10.5), ("n", 1, "accuracy", 0.0), ("n", 2, "accuracy", None)],
        "model_name string, version int, test_metric string, test_score double",
    )
    got = {(r[0], r[1]): r["passes"] for r in reg.threshold_gate(vs, {"rmse": 10.0, "accuracy": 0.0}).collect()}
    assert got == {("m", 1): True, ("m", 2): False, ("n", 1): True, ("n", 2): False}


def test_exact_percentiles_keep_null_group(spark):
    df = spark.createDataFrame(
        [(None, 1.0), (None, 3.0), ("a", 5.0), ("a", None), ("b", None)], "g string, v double"
    )
    got = {r["g"]: (r["n"], r["m"]) for r in exact_percentiles(df, "v", [0.5], ["m"], ["g"]).collect()}
    assert got == {None: (2, 2.0), "a": (1, 5.0), "b": (0, None)}


def test_binned_drift_matches_numpy(spark):
    import datetime as dt

    import numpy as np

    from lathe.operators.inference_log import binned_drift

    rng = np.random.default_rng(5)
    base = rng.normal(0, 1, 400).round(2)
    cur = rng.normal(0.5, 1.2, 150).round(2)
    day = dt.date(2026, 2, 1)
    b = spark.createDataFrame([("x", float(v)) for v in base], "feature string, value double")
    c = spark.createDataFrame([("m", day, "x", float(v)) for v in cur],
                              "model_id string, day date, feature string, value double")
    got = binned_drift(c, b, ["model_id", "day"]).first()
    edges = np.quantile(base, [i / 10 for i in range(1, 10)])
    bins_b = np.array([(v >= edges).sum() for v in base])
    bins_c = np.array([(v >= edges).sum() for v in cur])
    sb = np.bincount(bins_b, minlength=10) / len(base)
    sc = np.bincount(bins_c, minlength=10) / len(cur)
    fa, fb = np.maximum(sc, 1e-6), np.maximum(sb, 1e-6)
    assert got["psi"] == pytest.approx(float(((fa - fb) * np.log(fa / fb)).sum()))
    assert got["ks"] == pytest.approx(float(np.abs(np.cumsum(sc) - np.cumsum(sb)).max()))
    assert (got["n"], got["n_baseline"]) == (150, 400)
