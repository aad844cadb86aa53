"""Training jobs on the accounts (and embeddings) tables.

Each job splits by the exact seeded rank of ``split_stage_tables``, fits the
account feature transform on train only, and trains MLlib models on the
vectorised splits.  Models are saved as one pipeline (transform and model)
with their input schema and example rows, and trials are recorded in a
tracking store kept as tables.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.functions.metrics import regression_metrics
from lathe.operators import splits as spl
from lathe.operators import training as tr
from lathe.plans.preparation import KEY, LABELS, RAW_FEATURES, unique_rows
from lathe.plans.registry_store import RegistryStore
from lathe.sources.ingest import load
from lathe.workspace import Workspace, cut_lineage

SEARCH_SEED = 42


def account_splits(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """Raw account rows of each split (repeated rows once), training columns only.

    Only the key, the raw features and the labels are kept before the rows
    are materialised, so wide free-text columns are never copied.
    """
    accounts = unique_rows(load(spark, tables, "accounts").select(KEY, *RAW_FEATURES, *LABELS))
    assignment = spl.assign_splits(accounts, KEY)
    rows = cut_lineage(accounts.join(assignment, KEY))
    return {s: rows.where(F.col("split") == s).drop("split") for s in spl.SPLITS}


def experiment_id(model_name: str) -> int:
    return zlib.crc32(model_name.encode())


def log_search(
    store: RegistryStore,
    model_name: str,
    family: tr.Family,
    batch_id: str,
    results: list[tr.TrialResult],
) -> str:
    """Append one study run and its trial runs to the tracking store."""
    exp = experiment_id(model_name)
    study_id = uuid.uuid4().hex
    start = min(r.start for r in results)
    end = max(r.end for r in results)
    rows = [
        (study_id, None, exp, f"{family.name}-study", "FINISHED", start, end,
         {"batch_id": batch_id, "model_family": family.name}, {}, {}, store.ws.path("runs", study_id))
    ]
    for r in results:
        metrics = {k: float(v) for k, v in r.metrics.items() if k != "n" and v is not None}
        rows.append(
            (r.run_id, study_id, exp, f"{family.name}-trial-{r.trial_number}", "FINISHED",
             r.start, r.end, {"model_family": family.name, "trial_number": str(r.trial_number)},
             family.param_text(r.params), metrics, r.path)
        )
    store.log_runs(rows)
    return study_id


def _trial_frame(spark: SparkSession, results: list[tr.TrialResult], best: tr.TrialResult) -> DataFrame:
    rows = [
        (r.trial_number, int(r.params["n_estimators"]), r.params["max_depth"],
         r.metrics["rmse"], r.metrics["mae"], r.metrics["r2"], r is best)
        for r in results
    ]
    return spark.createDataFrame(
        rows,
        "trial_number int, n_estimators int, max_depth int, rmse double, mae double, r2 double, is_best boolean",
    )


def train_and_save_forest(
    spark: SparkSession, tables: str, path: str, max_depth: int = 5
) -> tuple[tr.PreparedData, tr.RandomForestRegressionModel]:
    """Fit 50 trees for next-period spend on the train accounts and save them with their transform."""
    splits = account_splits(spark, tables)
    data = tr.prepare_accounts(splits, "target")
    model = tr.forest_regressor({"n_estimators": 50, "max_depth": max_depth}).fit(data.splits["train"])
    tr.save_model(data, model, path, raw_train=splits["train"])
    return data, model


def train_random_forest(spark: SparkSession, tables: str) -> DataFrame:
    """The shipped forest (50 trees, depth 5) on train; predictions for test accounts."""
    ws = Workspace.create(spark, "forest")
    data, model = train_and_save_forest(spark, tables, ws.path("models", "forest"))
    pred = model.transform(data.splits["test"])
    return pred.select(KEY, F.col("label").alias("target"), "prediction")


def train_forest_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """A forest classifier on the churn label; class and probability for test accounts."""
    ws = Workspace.create(spark, "forest_classifier")
    splits = account_splits(spark, tables)
    data = tr.prepare_accounts(splits, "churned")
    model = tr.forest_classifier({"n_estimators": 50, "max_depth": 5}).fit(data.splits["train"])
    tr.save_model(data, model, ws.path("models", "forest_classifier"), raw_train=splits["train"])
    pred = model.transform(data.splits["test"])
    return pred.select(
        KEY,
        F.col("label").cast("int").alias("churned"),
        F.col("prediction").cast("int").alias("prediction"),
        tr.probability_of().alias("probability"),
    )


def run_trial(spark: SparkSession, tables: str) -> DataFrame:
    """One forest setting (100 trees, depth 10): fit, score val, record and save."""
    ws = Workspace.create(spark, "trial")
    store = RegistryStore(spark, ws)
    splits = account_splits(spark, tables)
    data = tr.prepare_accounts(splits, "target")
    params = {"n_estimators": 100, "max_depth": 10}
    (result,) = tr.run_trials(data, tr.RANDOM_FOREST, [params], save_root=ws.path("models"))
    tr.save_signature(splits["train"].select(KEY, *data.input_columns), result.path)
    log_search(store, "account_spend", tr.RANDOM_FOREST, "single-trial", [result])
    m = result.metrics
    return spark.createDataFrame(
        [(result.run_id, 100, 10, m["n"], m["rmse"], m["mae"], m["r2"])],
        "run_id string, n_estimators int, max_depth int, n_val bigint, rmse double, mae double, r2 double",
    )


def _search(spark, tables, ws, store, n_trials=10, seed=SEARCH_SEED):
    splits = account_splits(spark, tables)
    data = tr.prepare_accounts(splits, "target")
    points = tr.draw(tr.RANDOM_FOREST.grid, n_trials, seed)
    results = tr.run_trials(data, tr.RANDOM_FOREST, points, save_root=ws.path("models"))
    best = tr.best_trial(results, "rmse")
    log_search(store, "account_spend", tr.RANDOM_FOREST, "search", results)
    return splits, data, results, best


def hyperparameter_search(spark: SparkSession, tables: str) -> DataFrame:
    """Ten seeded draws from the 24-point forest grid; the lowest val rmse is best."""
    ws = Workspace.create(spark, "search")
    store = RegistryStore(spark, ws)
    _, _, results, best = _search(spark, tables, ws, store)
    return _trial_frame(spark, results, best)


def search_families(
    data: tr.PreparedData, families: Sequence[tr.Family], ws: Workspace, n_trials: int = 10
) -> list[tuple[tr.Family, list[tr.TrialResult]]]:
    """Every family with its trials; the families are searched at the same time."""

    def search(family: tr.Family) -> tuple[tr.Family, list[tr.TrialResult]]:
        points = tr.draw(family.grid, n_trials, SEARCH_SEED)
        return family, tr.run_trials(data, family, points, save_root=ws.path("models", family.name))

    # Boosted trees are long chains of small jobs, which leave room for the forests.
    with ThreadPoolExecutor(len(families)) as pool:
        return list(pool.map(search, families))


def train_model_families(spark: SparkSession, tables: str) -> DataFrame:
    """One ten-trial search per family under a shared batch id; each family's best."""
    ws = Workspace.create(spark, "families")
    store = RegistryStore(spark, ws)
    splits = account_splits(spark, tables)
    data = tr.prepare_accounts(splits, "target")
    batch_id = uuid.uuid4().hex
    rows = []
    for family, results in search_families(data, (tr.RANDOM_FOREST, tr.GRADIENT_BOOSTED, tr.LINEAR), ws):
        best = tr.best_trial(results, "rmse")
        log_search(store, "account_spend", family, batch_id, results)
        rows.append((batch_id, family.name, len(results), best.trial_number, best.metrics["rmse"], best.run_id))
    return spark.createDataFrame(
        rows,
        "batch_id string, model_family string, n_trials int, best_trial_number int, "
        "best_rmse double, best_run_id string",
    )


def holdout_metrics(pred: DataFrame, label: str = "label") -> DataFrame:
    """``metric, value, n_test`` for mae, rmse and r2 over scored test rows."""
    wide = regression_metrics(pred, label, "prediction")
    return wide.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("mae", "rmse", "r2")]
            )
        ).alias("_m"),
        F.col("n").alias("n_test"),
    ).select("_m.metric", "_m.value", "n_test")


def evaluate_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Load the search's best model as saved and score it once on test."""
    ws = Workspace.create(spark, "holdout")
    store = RegistryStore(spark, ws)
    splits, _, _, best = _search(spark, tables, ws, store)
    model = tr.load_model(best.path)
    pred = model.transform(splits["test"]).select(F.col("target").alias("label"), "prediction")
    metrics = holdout_metrics(pred)
    stored = ws.path("holdout", best.run_id)
    metrics.write.mode("overwrite").parquet(stored)
    result = spark.read.parquet(stored)
    rmse = result.where(F.col("metric") == "rmse").first()["value"]
    store.log_metric(best.run_id, "test_rmse", rmse)
    return result


def compare_on_same_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Champion and challenger scored on the same test rows; promotion on those scores."""
    ws = Workspace.create(spark, "compare")
    store = RegistryStore(spark, ws)
    splits = account_splits(spark, tables)
    data = tr.prepare_accounts(splits, "target")
    test = splits["test"]
    rows = []
    for role, params in (("champion", {"n_estimators": 50, "max_depth": 5}),
                         ("challenger", {"n_estimators": 100, "max_depth": 10})):
        (res,) = tr.run_trials(data, tr.RANDOM_FOREST, [params], save_root=ws.path("models", role))
        model = tr.load_model(res.path)
        pred = model.transform(test).select(F.col("target").alias("label"), "prediction")
        m = regression_metrics(pred, "label", "prediction").first()
        version = store.register("account_spend", res.run_id, "rmse", m["rmse"])
        if role == "champion":
            store.decide()
        rows.append((role, version, m["n"], m["rmse"]))
    decision = store.decide().first()
    promoted = bool(decision["promoted"])
    return spark.createDataFrame(
        [(r, v, n, s, promoted) for r, v, n, s in rows],
        "role string, model_version int, n_test bigint, rmse double, promoted boolean",
    )


def train_multiclass_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """A forest classifier on the 10-class embeddings label; test predictions."""
    emb = load(spark, tables, "embeddings").dropDuplicates(["vec_id"])
    assignment = spl.assign_splits(emb, "vec_id")
    rows = emb.join(assignment, "vec_id")
    splits = {s: rows.where(F.col("split") == s).drop("split") for s in spl.SPLITS}
    data = tr.prepare_arrays(splits, "label", "embedding", "vec_id")
    model = tr.forest_classifier({"n_estimators": 50, "max_depth": 5}).fit(data.splits["train"])
    pred = model.transform(data.splits["test"])
    return pred.select(
        "vec_id",
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def classification_training_run(spark: SparkSession, tables: str, n_trials: int = 10) -> DataFrame:
    """Search two classifier families for churn, then test, register and promote the most accurate.

    One row per trial with its validation scores.  The winner's row also has its
    test scores, its registry version and whether it was promoted.
    """
    ws = Workspace.create(spark, "classifiers")
    store = RegistryStore(spark, ws)
    splits = account_splits(spark, tables)
    data = tr.prepare_accounts(splits, "churned")
    batch_id = uuid.uuid4().hex
    searched = search_families(data, (tr.FOREST_CLASSIFIER, tr.LOGISTIC_CLASSIFIER), ws, n_trials)
    for family, results in searched:
        log_search(store, "account_churn", family, batch_id, results)
    trials = [(family.name, r) for family, results in searched for r in results]
    _, winner = min(trials, key=lambda t: (-t[1].metrics["accuracy"], t[0], t[1].trial_number))

    scored = tr.load_model(winner.path).transform(splits["test"])
    test = tr.classification_scores(scored.withColumn("label", F.col("churned").cast("double")))
    for metric in ("accuracy", "f1"):
        store.log_metric(winner.run_id, f"test_{metric}", test[metric])
    version = store.register("account_churn", winner.run_id, "accuracy", test["accuracy"])
    promoted = bool(store.decide().first()["promoted"])
    outcome = (True, test["accuracy"], test["f1"], version, promoted)
    return spark.createDataFrame(
        [
            (batch_id, name, r.trial_number, r.run_id, r.params.get("n_estimators"), r.params.get("max_depth"),
             r.params.get("reg_param"), r.metrics["accuracy"], r.metrics["f1"],
             *(outcome if r is winner else (False, None, None, None, None)))
            for name, r in trials
        ],
        "batch_id string, model_family string, trial_number int, run_id string, n_estimators int, "
        "max_depth int, reg_param double, accuracy double, f1 double, is_winner boolean, "
        "test_accuracy double, test_f1 double, version int, promoted boolean",
    )
