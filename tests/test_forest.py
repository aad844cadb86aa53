"""Deep forests: the same trees however the rows are dealt, and small forests within large ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lathe.operators import training as tr
from lathe.operators.forest import DeepForest


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up numbers: the label depends on both features and has some noise.
    x, z = F.col("id") * 37 % 101, F.col("id") * 53 % 89
    label = x * 3.0 + F.when(z > 40, 100.0).otherwise(0.0) + F.col("id") % 7
    return spark.range(600).select("id", label.alias("label"), array_to_vector(F.array(x * 1.0, z * 1.0)).alias("features")).cache()


def _predicted(model, rows):
    return np.array([r["prediction"] for r in model.transform(rows).orderBy("id").collect()])


def test_levels_grown_by_all_tasks_give_the_same_trees(rows):
    whole = _predicted(DeepForest(numTrees=4).fit(rows), rows)
    assert np.allclose(_predicted(DeepForest(numTrees=4, localRows=40).fit(rows.repartition(5)), rows), whole)
    label = np.array([r["label"] for r in rows.orderBy("id").collect()])
    assert np.mean((whole - label) ** 2) < 0.05 * label.var()
    assert label.min() <= whole.min() and whole.max() <= label.max()


def test_smaller_forests_equal_their_own_fits(rows, tmp_path):
    large = DeepForest(numTrees=5, localRows=100).fit(rows)
    for depth in (1, 4):
        cut = large.copy({large.numTrees: 3, large.maxDepth: depth})
        own = _predicted(DeepForest(numTrees=3, maxDepth=depth, localRows=100).fit(rows), rows)
        PipelineModel(stages=[cut]).write().save(str(tmp_path / str(depth)))
        assert np.allclose(_predicted(PipelineModel.load(str(tmp_path / str(depth))), rows), own)
    assert len(set(own)) > 8


@pytest.mark.parametrize("classification", [False, True])
def test_forests_of_all_sizes_predict_in_one_pass(rows, classification):
    labelled = rows.withColumn("label", (F.col("label") / 140).cast("int")) if classification else rows
    # Few local rows, so that some of the depths end within the first levels.
    large = DeepForest(numTrees=5, localRows=60, classification=classification).fit(labelled)
    sizes = [(5, 30), (3, 1), (2, 4), (3, 2), (3, 1)]
    together = np.array([r["prediction"] for r in large.predict_sizes(rows, sizes).orderBy("id").collect()])
    for (trees, depth), predicted in zip(sizes, together.T):
        alone = large.copy({large.numTrees: trees, large.maxDepth: depth})
        assert np.allclose(_predicted(alone, rows), predicted)


def test_classes_and_their_shares(rows):
    classes = rows.withColumn("label", (F.col("label") / 140).cast("int"))
    scored = DeepForest(numTrees=9, localRows=50, classification=True).fit(classes).transform(classes).collect()
    assert np.mean([r["prediction"] == r["label"] for r in scored]) > 0.95
    assert all(abs(sum(r["probability"]) - 1) < 1e-9 and r["probability"].argmax() == r["prediction"] for r in scored)


def test_a_search_fits_deep_forests_once(rows, tmp_path):
    data = tr.PreparedData("id", "label", None, None, {"train": rows, "val": rows}, [])
    points = [{"n_estimators": n, "max_depth": d} for n, d in ((3, None), (5, 20), (2, 4))]
    results = tr.run_trials(data, tr.RANDOM_FOREST, points, save_root=str(tmp_path))
    models = [tr.load_model(r.path).stages[-1] for r in results]
    assert len({m.getOrDefault(m.forest) for m in models}) == 1
    for result, model in zip(results, models):
        assert model.getNumTrees == result.params["n_estimators"]
        assert tr.regression_scores(model.transform(rows))["rmse"] == pytest.approx(result.metrics["rmse"])
