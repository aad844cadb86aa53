"""Training with a source, label, transform, model family or metric of one's own."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from lathe.functions import metrics
from lathe.operators import training as tr
from lathe.operators.encoders import FrequencyEncoder, GroupMeanRegressor, MedianFiller
from lathe.operators.splits import assign_hash_splits, assign_splits
from lathe.plans import own_models
from lathe.plans.preparation import validate_transformed
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def small() -> str:
    return data_dir("sf0.001")


def test_customers_train_with_their_own_transform(spark, small):
    found = own_models.custom_source_training_run(spark, small, n_trials=1).toPandas()
    source = own_models.customer_spend(spark, small)
    parts = source.join(assign_splits(source, "c_custkey"), "c_custkey").toPandas()
    train, test = parts[parts.split == "train"], parts[parts.split == "test"].set_index("c_custkey")
    found = found.set_index("c_custkey").sort_index()
    assert sorted(found.index) == sorted(test.index)
    shares = train.c_mktsegment.value_counts(normalize=True, dropna=False)
    assert found.segment_share.tolist() == pytest.approx(test.sort_index().c_mktsegment.map(shares).fillna(0).tolist())
    assert found.acctbal.tolist() == pytest.approx(test.sort_index().c_acctbal.fillna(train.c_acctbal.mean()).tolist())
    error = ((found.total_spend - found.prediction) ** 2).mean()
    assert error < ((found.total_spend - train.total_spend.mean()) ** 2).mean()
    assert found.prediction.between(train.total_spend.min(), train.total_spend.max()).all()


def test_text_labels_come_back_as_they_were(spark, small):
    found = own_models.text_label_training_run(spark, small, n_trials=1).toPandas()
    accounts = spark.read.parquet(f"{small}/accounts.parquet").dropDuplicates(["account_id"])
    labelled = accounts.where("plan_type is not null")
    train = labelled.join(assign_splits(labelled, "account_id").where("split = 'train'"), "account_id")
    plans = [r[0] for r in train.select("plan_type").collect()]
    assert set(found.prediction) <= set(plans)
    assert (found[found.part == "unlabelled"].plan_type.isna()).all()
    assert (found.part == "unlabelled").sum() == accounts.where("plan_type is null").count()
    test = found[found.part == "test"]
    assert (test.plan_type == test.prediction).mean() >= (test.plan_type == max(plans, key=plans.count)).mean()


def test_own_family_and_metric_match_sql(spark, duck, tables):
    found = {r.m: r for r in own_models.own_family_and_metric_run(spark, tables).collect()}
    accounts = spark.read.parquet(f"{tables}/accounts.parquet").dropDuplicates(["account_id"])
    rows = accounts.join(assign_splits(accounts, "account_id"), "account_id").select("split", "plan_type", "target").toPandas()
    train = rows[rows.split == "train"]
    mean, groups = train.target.mean(), train.groupby("plan_type", dropna=False).target.agg(["sum", "count"])

    def wape(split, m):
        part = rows[rows.split == split]
        sums = part[["plan_type"]].merge(groups, "left", left_on="plan_type", right_index=True).fillna({"sum": 0, "count": 0})
        predicted = ((sums["sum"] + m * mean) / (sums["count"] + m)).where(sums["count"] > 0, mean)
        return abs(part.target.to_numpy() - predicted.to_numpy()).sum() / part.target.abs().sum()

    assert {m: r.val_wape for m, r in found.items()} == pytest.approx({m: wape("val", m) for m in (0, 1, 10, 100, 1000)})
    best = min(found, key=lambda m: (found[m].val_wape, m))
    assert [m for m, r in found.items() if r.is_best] == [best]
    test = rows[rows.split == "test"].target
    overall = (test - mean).abs().sum() / test.abs().sum()
    assert (found[best].test_wape, found[best].champion_wape) == pytest.approx((wape("test", best), overall))
    assert found[best].promoted == (found[best].test_wape < found[best].champion_wape)


def test_models_are_compared_on_accounts_new_to_both(spark, small):
    found = own_models.retrain_on_grown_source(spark, small, n_trials=1).toPandas()
    accounts = spark.read.parquet(f"{small}/accounts.parquet")
    test = assign_hash_splits(accounts, "account_id").where("split = 'test'")
    assert sorted(found.account_id) == sorted(r[0] for r in test.collect())
    errors = [((found.target - found[f"{role}_prediction"]) ** 2).mean() for role in ("champion", "challenger")]
    assert set(found.promoted) == {errors[1] < errors[0]}


def test_fitted_tables_are_saved_with_the_pipeline(spark, tmp_path):
    rows = [("a", 1.0, None), ("a", 3.0, 2.0), (None, 8.0, float("nan")), ("b", 4.0, 5.0)]
    train = spark.createDataFrame(rows, "g string, label double, x double")
    stages = [FrequencyEncoder(inputCol="g", outputCol="share"), MedianFiller(columns=["x"]),
              GroupMeanRegressor(inputCol="g", outputCol="prediction", weight=1.0)]
    Pipeline(stages=stages).fit(train).write().save(str(tmp_path / "model"))
    new = spark.createDataFrame([("a", None), (None, 1.0), ("c", 2.0)], "g string, x double")
    found = {r.g: r for r in PipelineModel.load(str(tmp_path / "model")).transform(new).collect()}
    assert {g: (r.share, r.f_x, r.prediction) for g, r in found.items()} == {
        "a": (0.5, 3.5, 8 / 3), None: (0.25, 1.0, 6.0), "c": (0.0, 2.0, 4.0)
    }


def test_labels_other_than_numbers_from_zero_are_restored(spark):
    rows = [(i, 1 + i % 2, float(i % 2)) for i in range(40)]
    frame = spark.createDataFrame(rows, "k long, y int, x double")
    data = tr.prepare({"train": frame}, "y", "k", None, ["x"], "classification", ["x"])
    model = data.pipeline(tr.forest_classifier({"n_estimators": 3, "max_depth": 2}).fit(data.splits["train"]))
    assert {(r.y, r.prediction) for r in model.transform(frame).collect()} == {(1, 1), (2, 2)}


def test_transforms_that_cannot_work_are_rejected(spark):
    with pytest.raises(AttributeError, match="fit"):
        tr.fit_transform(object(), None)
    frame = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError, match="val"):
        validate_transformed({"train": frame, "val": frame.where("a > 1")})


def test_built_in_metrics_cannot_be_replaced():
    with pytest.raises(ValueError, match="rmse"):
        metrics.add_metric(metrics.Metric("rmse", False, "regression", lambda y, p: F.sum(y - p)))
