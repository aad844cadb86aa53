"""Training, search and scoring with Spark MLlib.

The feature transform is fitted once on train and every split is turned
into ``(key, label, features)`` once, hash-partitioned by key, sorted and
checkpointed to the shared folder.  Trials then read those vectors, so a
search never refits the transform or re-reads the source, and fits are
repeatable because the partitioning does not depend on input order.
Trials run a few at a time from driver threads; each fit is itself a
distributed MLlib job.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark import SparkContext
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from lathe.functions.metrics import (
    binary_classification_metrics,
    get_metric,
    macro_f1,
    metrics_long,
    own_metrics,
    regression_metrics,
)
from lathe.functions.columns import col_of
from lathe.operators.features import AccountFeaturizer, FittedState
from lathe.operators.forest import UNLIMITED, DeepForest, DeepForestModel
from lathe.workspace import cut_lineage, release

# Deeper trees get a leaf for nearly every row, too many for MLlib, which keeps
# a whole forest on the driver.
DEEPEST_IN_MEMORY = 10
SEED = 42
# Small files written at the same time; storage and planning take longer than the rows.
SAVERS = 10
# Account columns whose gaps take the train median.
FILLED = ("tenure_months", "n_orders")


# ---------------------------------------------------------------- task type


def task_profile(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Per candidate label: ``label, kind, task_type, n_distinct``.

    A floating column with any fractional value is continuous (regression);
    otherwise at most 2 distinct values is binary, more is multiclass (both
    classification).  A NULL label is an error.
    """
    schema = "label string, kind string, task_type string, n_distinct bigint"
    return df.sparkSession.createDataFrame(_profiles(df, labels), schema)


def _profiles(df: DataFrame, labels: Sequence[str]) -> list[tuple[str, str, str, int]]:
    types = dict(df.dtypes)
    aggs = []
    for c in labels:
        col = F.col(c)
        aggs += [
            F.count_distinct(col).alias(f"{c}__distinct"),
            F.count_if(col.isNull()).alias(f"{c}__nulls"),
        ]
        if types[c] in ("double", "float") or types[c].startswith("decimal"):
            aggs.append(F.bool_or(_fractional(col.cast("double"))).alias(f"{c}__frac"))
        else:
            aggs.append(F.lit(False).alias(f"{c}__frac"))
    row = df.agg(*aggs).first()
    out = []
    for c in labels:
        if row[f"{c}__nulls"]:
            raise ValueError(f"label column {c!r} has {row[f'{c}__nulls']} NULL values")
        n = row[f"{c}__distinct"]
        if row[f"{c}__frac"]:
            kind, task = "continuous", "regression"
        else:
            kind, task = ("binary" if n <= 2 else "multiclass"), "classification"
        out.append((c, kind, task, n))
    return out


def _fractional(value: Column) -> Column:
    """Whether a double has a fractional part; NaN and infinities have none."""
    finite = ~F.isnan(value) & (F.abs(value) < float("inf"))
    return finite & (F.abs(F.when(finite, value).otherwise(0.0)) % 1 != 0)


def infer_task(df: DataFrame, label: str) -> str:
    return _profiles(df, [label])[0][2]


def classification_metrics(df: DataFrame, label: str, prediction: str) -> tuple[str, DataFrame]:
    """The F1 average that fits the classes seen, and one row with ``n, accuracy, f1``.

    Text labels have no positive class, so their F1 is always macro.
    """
    if dict(df.dtypes)[label] == "string":
        right = F.avg(F.col(label).eqNullSafe(F.col(prediction)).cast("double"))
        f1 = macro_f1(df, label, prediction).first()["macro_f1"]
        return "macro", df.agg(F.count(F.lit(1)).alias("n"), right.alias("accuracy"), F.lit(f1).alias("f1"))
    seen = df.select(F.explode(F.array(F.col(label).cast("double"), F.col(prediction).cast("double"))))
    average = "binary" if seen.distinct().limit(3).count() <= 2 else "macro"
    wide = binary_classification_metrics(df, label, prediction)
    if average == "macro":
        wide = wide.withColumn("f1", F.lit(macro_f1(df, label, prediction).first()["macro_f1"]))
    return average, wide


def metrics_for_task(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """``task_type, metric, average, value, n``: the metrics that fit what the label is.

    F1 is binary (1 is positive) if labels and predictions together have at most two
    values, else macro.
    """
    task, average = infer_task(df, label), None
    if task == "regression":
        wide, names = regression_metrics(df, label, prediction), ["mae", "rmse", "r2"]
    else:
        average, wide = classification_metrics(df, label, prediction)
        names = ["accuracy", "f1"]
    return metrics_long(wide, names).select(
        F.lit(task).alias("task_type"),
        "metric",
        F.when(F.col("metric") == "f1", F.lit(average)).cast("string").alias("average"),
        "value",
        "n",
    )


# ---------------------------------------------------------------- data


@dataclass
class PreparedData:
    """Vectorised splits and the fitted stages that produced them.

    ``classes`` are the label's values where the model learns their numbers instead.
    """

    key: str
    label: str
    featurizer: Transformer | None
    assembler: VectorAssembler | None
    splits: dict[str, DataFrame]
    input_columns: list[str]
    classes: list[str] | None = None
    label_type: str = "double"

    def stages(self) -> list:
        return [s for s in (self.featurizer, self.assembler) if s is not None]

    def pipeline(self, model) -> PipelineModel:
        """Transform and model as one; its ``prediction`` has the label's own values."""
        if self.classes is None:
            return PipelineModel(stages=[*self.stages(), model])
        model = model.copy().setPredictionCol("_class")
        name = IndexToString(inputCol="_class", outputCol="_name", labels=self.classes)
        typed = SQLTransformer(
            statement=f"select * except (_class, _name), cast(_name as {self.label_type}) as prediction from __THIS__"
        )
        return PipelineModel(stages=[*self.stages(), model, name, typed])


def _vectorise(
    df: DataFrame, key: str, label: str | Column, stages: list, fit_rows: bool = False, columns: Sequence[str] = ("features",)
) -> DataFrame:
    """``key, label, features`` for every row; rows to fit on also need a label.

    The number of partitions follows the size of the vectors: a fit makes thousands
    of passes over them, and each pass costs one task per partition.
    """
    out = df
    for s in stages:
        out = s.transform(out)
    out = out.select(key, col_of(label).cast("double").alias("label"), *columns)
    if fit_rows:
        out = out.where(F.col("label").isNotNull())
    return cut_lineage(out.repartition(key).sortWithinPartitions(key))


def _all_splits(splits: dict[str, DataFrame], make: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """What ``make`` gives for each split; the splits are written at the same time."""
    with ThreadPoolExecutor(len(splits)) as pool:
        return dict(zip(splits, pool.map(make, splits, splits.values())))


def prepare_accounts(
    splits: dict[str, DataFrame],
    label: str,
    key: str = "account_id",
    fill_cols: Sequence[str] = FILLED,
    state: FittedState | None = None,
) -> PreparedData:
    """Fit the account features on train and vectorise every split once.

    A ``state`` that was fitted on the same train rows before is used instead.
    """
    estimator = AccountFeaturizer(fillCols=list(fill_cols))
    featurizer = estimator.fit(splits["train"]) if state is None else estimator.fitted(state)
    assembler = VectorAssembler(
        inputCols=featurizer.output_columns, outputCol="features"
    )
    stages = [featurizer, assembler]
    vectors = _all_splits(splits, lambda name, df: _vectorise(df, key, label, stages, fit_rows=name == "train"))
    inputs = ["monthly_spend", "plan_type", *fill_cols]
    return PreparedData(key, label, featurizer, assembler, vectors, inputs)


def fit_transform(transform: Estimator, train: DataFrame) -> Transformer:
    """Fit a transform on train; one that can't be fitted or applied is an error."""
    if not callable(getattr(transform, "fit", None)):
        raise AttributeError(f"{type(transform).__name__} can't be fitted: it has no method fit")
    fitted = transform.fit(train)
    if not callable(getattr(fitted, "transform", None)):
        raise AttributeError(f"what {type(transform).__name__}.fit returned can't be applied: it has no method transform")
    return fitted


def label_classes(train: DataFrame, label: str) -> list[str] | None:
    """The label's distinct values as text, or None if they already are the numbers from 0.

    Classes are part of the model, so they reach the driver.
    """
    values = [r[0] for r in train.select(label).where(F.col(label).isNotNull()).distinct().collect()]
    if all(isinstance(v, (int, float)) for v in values) and sorted(values) == list(range(len(values))):
        return None
    texts = train.select(F.col(label).cast("string").alias("c")).where("c is not null").distinct()
    return [r["c"] for r in texts.orderBy("c").collect()]


def prepare(
    splits: dict[str, DataFrame],
    label: str,
    key: str,
    fitted: Transformer | None,
    features: Sequence[str],
    task: str,
    inputs: Sequence[str],
    vectors: bool = True,
) -> PreparedData:
    """Apply a fitted transform to every split once and gather its features.

    For classification the model learns the classes by their numbers; a class that
    train lacks gets number -1, which no prediction equals.  Without ``vectors`` the
    features stay columns, for models that read those.
    """
    classes = label_classes(splits["train"], label) if task == "classification" else None
    value = F.col(label)
    if classes is not None:
        value = F.coalesce(F.array_position(F.array(*map(F.lit, classes)), value.cast("string")) - 1, F.lit(-1))
        value = F.when(F.col(label).isNotNull(), value)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features") if vectors else None
    stages = [s for s in (fitted, assembler) if s is not None]
    columns = ("features",) if vectors else tuple(features)
    prepared = _all_splits(splits, lambda name, df: _vectorise(df, key, value, stages, name == "train", columns))
    label_type = dict(splits["train"].dtypes)[label]
    return PreparedData(key, label, fitted, assembler, prepared, list(inputs), classes, label_type)


def prepare_arrays(
    splits: dict[str, DataFrame], label: str, array_col: str, key: str
) -> PreparedData:
    """Vectorise a fixed-length numeric array column as the features.

    A missing array, or a missing or NaN element, takes the train mean of
    that position, so every row gets a prediction.
    """
    from pyspark.ml.functions import array_to_vector

    train = splits["train"]
    means = (
        train.select(F.posexplode(F.col(array_col).cast("array<double>")).alias("i", "v"))
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
        .groupBy("i")
        .agg(F.avg("v").alias("m"))
        .orderBy("i")
        .collect()
    )
    fill = F.array(*[F.lit(r["m"]) for r in means])

    class _ArrayToVector:
        def transform(self, df):
            arr = F.coalesce(F.col(array_col).cast("array<double>"), fill)
            filled = F.transform(
                arr, lambda v, i: F.when(v.isNull() | F.isnan(v), fill[i]).otherwise(v)
            )
            return df.withColumn("features", array_to_vector(filled))

    vectors = {
        name: _vectorise(df, key, label, [_ArrayToVector()], fit_rows=name == "train")
        for name, df in splits.items()
    }
    return PreparedData(key, label, None, VectorAssembler(inputCols=[], outputCol="_unused"),
                        vectors, [array_col])


# ---------------------------------------------------------------- families


def _depth(value) -> int:
    return UNLIMITED if value is None else int(value)


@dataclass(frozen=True)
class Family:
    """A model family: its estimator for a parameter set, and its search grid."""

    name: str
    task: str
    make: Callable[[dict], Estimator]
    grid: tuple[dict, ...]
    param_text: Callable[[dict], dict[str, str]] = field(
        default=lambda p: {k: ("None" if v is None else str(v)) for k, v in p.items()}
    )
    # Fits that run at once.  Each holds its model on the driver until it is saved.
    parallelism: int = 4
    # The setting that says how many trees an ensemble has.  Fitting adds trees one
    # after the other, so one fit also gives every shorter ensemble.
    length: str | None = None
    # Whether the estimator reads a feature vector, or the columns themselves.
    vectors: bool = True


# Trees grow level by level, one distributed pass per group of nodes.
# Caching each row's node id (checkpointed every 10 passes) and a larger
# statistics budget per pass make for fewer passes.
TREE_SETTINGS = {"cacheNodeIds": True, "maxMemoryInMB": 1024, "checkpointInterval": 10}


def forest_regressor(params: dict) -> Estimator:
    if _depth(params["max_depth"]) > DEEPEST_IN_MEMORY:
        return DeepForest(numTrees=int(params["n_estimators"]), maxDepth=_depth(params["max_depth"]), seed=SEED)
    return RandomForestRegressor(
        numTrees=int(params["n_estimators"]),
        maxDepth=_depth(params["max_depth"]),
        seed=SEED,
        featureSubsetStrategy="all",
        **TREE_SETTINGS,
        labelCol="label",
        featuresCol="features",
    )


def forest_classifier(params: dict) -> Estimator:
    if _depth(params["max_depth"]) > DEEPEST_IN_MEMORY:
        return DeepForest(
            numTrees=int(params["n_estimators"]), maxDepth=_depth(params["max_depth"]), seed=SEED, classification=True
        )
    return RandomForestClassifier(
        numTrees=int(params["n_estimators"]),
        maxDepth=_depth(params["max_depth"]),
        seed=SEED,
        **TREE_SETTINGS,
        labelCol="label",
        featuresCol="features",
    )


def gbt_regressor(params: dict) -> Estimator:
    return GBTRegressor(
        maxIter=int(params["n_iterations"]),
        maxDepth=int(params["max_depth"]),
        seed=SEED,
        # Shallow trees gain nothing from cached node ids (they cost about a
        # third more time); the periodic checkpoint still bounds the lineage
        # of the running predictions over hundreds of iterations.
        checkpointInterval=10,
        labelCol="label",
        featuresCol="features",
    )


def linear_regressor(params: dict) -> Estimator:
    return LinearRegression(
        regParam=float(params["reg_param"]),
        labelCol="label",
        featuresCol="features",
    )


def logistic_classifier(params: dict) -> Estimator:
    return LogisticRegression(
        regParam=float(params["reg_param"]),
        labelCol="label",
        featuresCol="features",
    )


# Search space of the shipped forest: trees 50 to 300 by 50, depth 5, 10, 20 or unlimited.
FOREST_GRID = tuple(
    {"n_estimators": n, "max_depth": d} for n in range(50, 301, 50) for d in (5, 10, 20, None)
)
GBT_GRID = tuple(
    {"n_iterations": n, "max_depth": d} for n in range(50, 201, 25) for d in (3, 5)
)
LINEAR_GRID = tuple(
    {"reg_param": r} for r in (0.0, 0.01, 0.1, 1.0)
)

RANDOM_FOREST = Family("random_forest", "regression", forest_regressor, FOREST_GRID, length="n_estimators")
GRADIENT_BOOSTED = Family(
    "gradient_boosted_trees", "regression", gbt_regressor, GBT_GRID,
    length="n_iterations",
)
LINEAR = Family(
    "linear_regression", "regression", linear_regressor, LINEAR_GRID
)
FOREST_CLASSIFIER = Family("forest_clf", "classification", forest_classifier, FOREST_GRID, length="n_estimators")
LOGISTIC_CLASSIFIER = Family("logit_clf", "classification", logistic_classifier, LINEAR_GRID)


def draw(grid: Sequence[dict], n_trials: int, seed: int) -> list[dict]:
    """``n_trials`` grid points in a seeded order; points repeat only once all were drawn."""
    order = np.random.default_rng(seed).permutation(len(grid))
    return [dict(grid[order[i % len(grid)]]) for i in range(n_trials)]


# ---------------------------------------------------------------- trials


@dataclass
class TrialResult:
    trial_number: int
    params: dict
    metrics: dict[str, float]
    run_id: str
    start: dt.datetime
    end: dt.datetime
    path: str | None = None


def score(model, data: DataFrame) -> DataFrame:
    """Predictions of a fitted model with the key and label kept."""
    return model.transform(data)


def regression_scores(pred: DataFrame) -> dict[str, float]:
    row = regression_metrics(pred, "label", "prediction").first()
    return {"rmse": row["rmse"], "mae": row["mae"], "r2": row["r2"], "n": row["n"]} | own_metrics(
        pred, "regression", "label", "prediction"
    )


def classification_scores(pred: DataFrame) -> dict[str, float]:
    pred = pred.select("label", "prediction").persist()
    row = classification_metrics(pred, "label", "prediction")[1].first()
    own = own_metrics(pred, "classification", "label", "prediction")
    pred.unpersist()
    return {"accuracy": row["accuracy"], "f1": row["f1"], "n": row["n"]} | own


SCORES = {"regression": regression_scores, "classification": classification_scores}


def holdout_scores(pred: DataFrame, task: str) -> dict[str, float]:
    """All metrics of a task over ``label`` and ``prediction``, added ones too."""
    if task == "regression":
        pred = pred.select("label", "prediction").persist()
        scores = regression_metrics(pred, "label", "prediction").first().asDict() | regression_scores(pred)
        pred.unpersist()
        return scores
    return classification_scores(pred)


def run_trials(
    data: PreparedData,
    family: Family,
    points: Sequence[dict],
    parallelism: int | None = None,
    save_root: str | None = None,
) -> list[TrialResult]:
    """Fit every parameter set on train and score it on val, a few at a time.

    Sets that differ only in the number of trees share one fit: each gets the first
    trees of the longest ensemble.  If some forests are deep, all settings of depth
    share that fit too.  Other fitted forests live on the driver until scored and
    saved, so only ``parallelism`` fits run at once.
    """
    if "val" not in data.splits:
        raise ValueError("a hyperparameter search needs a validation split")
    train, val = data.splits["train"], data.splits["val"]

    workers = parallelism or family.parallelism
    deep = any(isinstance(family.make(params), DeepForest) for params in points)
    sizes = {family.length, "max_depth"} if deep else {family.length}
    together: dict[tuple, list[tuple[int, dict]]] = {}
    for i, params in enumerate(points):
        shared = tuple((k, v) for k, v in sorted(params.items()) if k not in sizes)
        together.setdefault(shared, []).append((i, params))

    def fit_and_score(trials: list[tuple[int, dict]]) -> list[TrialResult]:
        start = dt.datetime.now(dt.timezone.utc)
        largest = dict(max((params for _, params in trials), key=lambda p: p.get(family.length, 0)))
        if deep:
            largest["max_depth"] = max((params["max_depth"] for _, params in trials), key=_depth)
        fitted = family.make(largest).fit(train)
        if deep:
            sizes = [(int(params[family.length]), _depth(params["max_depth"])) for _, params in trials]
            predicted = cut_lineage(fitted.predict_sizes(val.select("label", "features"), sizes).drop("features"))

        def score_trial(trial: tuple[int, dict]) -> TrialResult:
            i, params = trial
            model = first_trees(fitted, params[family.length]) if family.length else fitted
            if deep:
                model = model.copy({model.maxDepth: _depth(params["max_depth"])})
                own = F.col("prediction")[trials.index(trial)]
                scored = predicted.withColumn("prediction", own)
            else:
                scored = score(model, val)
            metrics = SCORES[family.task](scored)
            end = dt.datetime.now(dt.timezone.utc)
            result = TrialResult(i, params, metrics, uuid.uuid4().hex, start, end)
            if save_root:
                result.path = f"{save_root}/{result.run_id}"
                save_model(data, model, result.path)
            return result

        # Deep forests are tables, so saving several at once takes no memory here.
        with ThreadPoolExecutor(max_workers=SAVERS if deep else 1) as scorers:
            results = list(scorers.map(score_trial, trials))
        if deep:
            release(predicted)
        return results

    # The deepest trees take longest, so they start first.
    deepest_first = sorted(together.values(), key=lambda t: -_depth(t[0][1].get("max_depth", 0)))

    with ThreadPoolExecutor(max_workers=workers) as pool:
        done = [r for results in pool.map(fit_and_score, deepest_first) for r in results]
    return sorted(done, key=lambda r: r.trial_number)


def first_trees(model, count: int):
    """The ensemble of a fitted forest's or boosted model's first ``count`` trees."""
    if isinstance(model, DeepForestModel):
        return model.copy({model.numTrees: count})
    java = model._java_obj
    if count == java.getNumTrees():
        return model
    trees = java.trees()[:count]
    ml = SparkContext._active_spark_context._jvm.org.apache.spark.ml
    if isinstance(model, GBTRegressionModel):
        weights = java.treeWeights()[:count]
        return GBTRegressionModel(ml.regression.GBTRegressionModel(java.uid(), trees, weights, java.numFeatures()))
    if isinstance(model, RandomForestClassificationModel):
        made = ml.classification.RandomForestClassificationModel(
            java.uid(), trees, java.numFeatures(), java.numClasses()
        )
    else:
        made = ml.regression.RandomForestRegressionModel(java.uid(), trees, java.numFeatures())
    forest = type(model)(made)
    forest.set(forest.numTrees, count)
    return forest


def best_trial(results: Sequence[TrialResult], metric: str = "rmse") -> TrialResult:
    """Best by the metric's direction; missing and NaN last; ties by trial number."""
    m = get_metric(metric)

    def key(r: TrialResult):
        v = r.metrics.get(metric)
        missing = v is None or v != v
        return (missing, 0.0 if missing else (-v if m.higher_is_better else v), r.trial_number)

    return min(results, key=key)


# ---------------------------------------------------------------- persistence


def save_model(data: PreparedData, model, path: str, raw_train: DataFrame | None = None) -> None:
    """Save transform plus model as one pipeline, with its input schema and example rows."""
    pipeline = data.pipeline(model)
    pipeline.write().overwrite().save(f"{path}/model")
    spark = data.splits["train"].sparkSession
    if raw_train is not None:
        save_signature(raw_train.select(data.key, *data.input_columns), f"{path}")


def save_signature(raw: DataFrame, path: str, key: str = "account_id") -> None:
    """The input schema (JSON) and the first five rows by key, beside a model."""
    spark = raw.sparkSession
    spark.createDataFrame([(raw.drop(key).schema.json(),)], "schema string").coalesce(1).write.mode(
        "overwrite"
    ).json(f"{path}/signature")
    raw.orderBy(key).limit(5).write.mode("overwrite").parquet(f"{path}/input_example")


def load_signature(spark, path: str):
    from pyspark.sql.types import StructType
    import json

    text = spark.read.json(f"{path}/signature").first()["schema"]
    return StructType.fromJson(json.loads(text))


def check_signature(df: DataFrame, expected) -> None:
    """Fail when an expected input column is missing or has an incompatible type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    numeric = (DoubleType, FloatType, DecimalType)
    for f in expected.fields:
        if f.name not in have:
            raise ValueError(f"input lacks column {f.name!r} required by the model")
        got = have[f.name]
        same = type(got) is type(f.dataType)
        both_numeric = got.typeName() in (
            "double", "float", "integer", "long", "short", "byte"
        ) or isinstance(got, numeric)
        want_numeric = f.dataType.typeName() in (
            "double", "float", "integer", "long", "short", "byte"
        ) or isinstance(f.dataType, numeric)
        if not same and not (both_numeric and want_numeric):
            raise ValueError(
                f"column {f.name!r} has type {got.simpleString()}, model expects "
                f"{f.dataType.simpleString()}"
            )


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/model")


def probability_of(col: str = "probability", index: int = 1) -> F.Column:
    return vector_to_array(F.col(col))[index]
