"""Training properties: forests beat the mean, stay in range and reload the same."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lathe.functions.metrics import macro_f1, regression_metrics
from lathe.operators import training as tr
from lathe.plans import training as trn
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def prepared(spark, tables):
    splits = trn.account_splits(spark, tables)
    return splits, tr.prepare_accounts(splits, "target")


def test_forest_properties(spark, prepared, tmp_path):
    splits, data = prepared
    model = tr.forest_regressor({"n_estimators": 20, "max_depth": 5}).fit(data.splits["train"])
    pred = model.transform(data.splits["test"])
    rmse = regression_metrics(pred, "label", "prediction").first()["rmse"]
    mean = data.splits["train"].agg(F.avg("label")).first()[0]
    baseline = regression_metrics(pred.withColumn("m", F.lit(mean)), "label", "m").first()["rmse"]
    assert rmse < baseline
    lo, hi = data.splits["train"].agg(F.min("label"), F.max("label")).first()
    p_lo, p_hi = pred.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p_lo and p_hi <= hi
    assert pred.count() == data.splits["test"].count()
    path = str(tmp_path / "m")
    tr.save_model(data, model, path, raw_train=splits["train"])
    again = tr.load_model(path).transform(splits["test"]).select("account_id", "prediction")
    first = PipelineModel(stages=[*data.stages(), model]).transform(splits["test"]).select(
        "account_id", "prediction"
    )
    assert sorted(again.collect()) == sorted(first.collect())
    schema = tr.load_signature(spark, path)
    assert [f.name for f in schema.fields] == data.input_columns


def test_signature_check(spark, prepared, tmp_path):
    splits, data = prepared
    path = str(tmp_path / "sig")
    tr.save_signature(splits["train"].select("account_id", *data.input_columns), path)
    expected = tr.load_signature(spark, path)
    tr.check_signature(splits["test"], expected)
    with pytest.raises(ValueError, match="lacks column"):
        tr.check_signature(splits["test"].drop("n_orders"), expected)
    with pytest.raises(ValueError, match="has type"):
        tr.check_signature(splits["test"].withColumn("plan_type", F.lit(1)), expected)


def test_trials_and_best(prepared):
    _, data = prepared
    points = tr.draw(tr.FOREST_GRID, 3, 42)
    assert points == tr.draw(tr.FOREST_GRID, 3, 42)
    assert len({tuple(sorted(p.items(), key=str)) for p in tr.draw(tr.FOREST_GRID, 10, 7)}) == 10
    small = [{"n_estimators": 10, "max_depth": 3}, {"n_estimators": 10, "max_depth": 5}]
    results = tr.run_trials(data, tr.RANDOM_FOREST, small)
    for r in results:
        assert r.metrics["mae"] <= r.metrics["rmse"]
    best = tr.best_trial(results)
    assert best.metrics["rmse"] == min(r.metrics["rmse"] for r in results)


def test_search_refuses_without_validation(prepared):
    _, data = prepared
    no_val = tr.PreparedData(data.key, data.label, data.featurizer, data.assembler,
                             {"train": data.splits["train"]}, data.input_columns)
    with pytest.raises(ValueError, match="validation split"):
        tr.run_trials(no_val, tr.RANDOM_FOREST, [{"n_estimators": 5, "max_depth": 2}])


def test_task_types(spark):
    df = spark.createDataFrame(
        [(0, "a", 1.0, 1.5), (1, "b", 2.0, 2.0), (1, "c", 3.0, 2.0)],
        "b int, s string, w double, f double",
    )
    got = {r["label"]: (r["kind"], r["task_type"]) for r in tr.task_profile(df, ["b", "s", "w", "f"]).collect()}
    assert got == {
        "b": ("binary", "classification"),
        "s": ("multiclass", "classification"),
        "w": ("multiclass", "classification"),
        "f": ("continuous", "regression"),
    }
    with pytest.raises(ValueError, match="NULL"):
        tr.task_profile(spark.createDataFrame([(None,), (1,)], "y int"), ["y"])


def test_multiclass_beats_majority(spark, tables):
    pred = trn.train_multiclass_classifier(spark, tables)
    f1 = macro_f1(pred, "label", "prediction").first()["macro_f1"]
    majority = pred.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    base = macro_f1(pred.withColumn("m", F.lit(majority)), "label", "m").first()["macro_f1"]
    assert f1 > base


def test_shorter_ensembles_are_the_first_trees_of_a_longer_one(spark, tmp_path):
    from pyspark.ml.linalg import Vectors

    # Made-up numbers with a curved relation.
    rows = [(float(i % 17 * i % 23), Vectors.dense(float(i % 17), float(i % 23))) for i in range(200)]
    train = spark.createDataFrame(rows, ["label", "features"]).coalesce(1).cache()
    long = tr.gbt_regressor({"n_iterations": 5, "max_depth": 3}).fit(train)
    short = tr.gbt_regressor({"n_iterations": 3, "max_depth": 3}).fit(train)

    def predicted(model):
        return [r["prediction"] for r in model.transform(train).collect()]

    tr.first_trees(long, 3).write().save(str(tmp_path / "boosted"))
    assert predicted(tr.GBTRegressionModel.load(str(tmp_path / "boosted"))) == pytest.approx(predicted(short))
    forest = tr.forest_regressor({"n_estimators": 6, "max_depth": 3}).fit(train)
    part = tr.first_trees(forest, 2)
    path = str(tmp_path / "forest")
    part.write().save(path)
    mean = [sum(t.predict(r["features"]) for t in forest.trees[:2]) / 2 for r in train.collect()]
    assert predicted(tr.RandomForestRegressionModel.load(path)) == pytest.approx(mean)


def test_trials_sharing_a_fit_reload_with_their_own_scores(spark, prepared, tmp_path):
    splits, data = prepared
    points = [{"n_estimators": n, "max_depth": 3} for n in (4, 9, 2)]
    results = tr.run_trials(data, tr.RANDOM_FOREST, points, save_root=str(tmp_path))
    assert [r.params for r in results] == points
    for result in results:
        model = tr.load_model(result.path)
        assert model.stages[-1].getNumTrees == result.params["n_estimators"]
        scored = model.transform(splits["val"].withColumn("label", F.col("target")))
        assert tr.regression_scores(scored)["rmse"] == pytest.approx(result.metrics["rmse"])


def test_classifier_search_registers_the_most_accurate(spark):
    rows = trn.classification_training_run(spark, data_dir("sf0.001"), n_trials=2).collect()
    assert sorted((r["model_family"], r["trial_number"]) for r in rows) == [
        ("forest_clf", 0), ("forest_clf", 1), ("logit_clf", 0), ("logit_clf", 1)
    ]
    (winner,) = [r for r in rows if r["is_winner"]]
    assert winner["accuracy"] == max(r["accuracy"] for r in rows)
    assert (winner["version"], winner["promoted"]) == (1, True)
    assert 0 <= winner["test_f1"] <= 1
