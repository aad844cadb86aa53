"""Training jobs that bring something of their own: a source, a label, a model family or a metric.

Each goes through the same :class:`~lathe.plans.lifecycle.Lifecycle` stages as the
accounts' spend model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.functions.columns import nan_to_null
from lathe.functions.metrics import METRICS, Metric, add_metric
from lathe.operators import training as tr
from lathe.operators.encoders import FrequencyEncoder, GroupMeanRegressor, MedianFiller
from lathe.plans.lifecycle import Lifecycle
from lathe.plans.preparation import KEY, unique_rows
from lathe.sources.ingest import load
from lathe.workspace import Workspace


def _start(life: Lifecycle, source: DataFrame, **split) -> None:
    """Ingest a frame, split it and fit the transform."""
    source.createOrReplaceTempView(view := f"source_{life.ws.schema}")
    life.ingest("table", view)
    life.spark.catalog.dropTempView(view)
    life.split(**split)
    life.transform()


def customer_spend(spark: SparkSession, tables: str) -> DataFrame:
    """One row per customer with its orders counted and their prices summed."""
    price = F.coalesce(nan_to_null(F.col("o_totalprice").cast("double")), F.lit(0.0))
    orders = (
        load(spark, tables, "orders")
        .groupBy(F.col("o_custkey").alias("c_custkey"))
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum(price).alias("total_spend"))
    )
    customers = load(spark, tables, "customer").select("c_custkey", "c_acctbal", "c_mktsegment")
    return customers.join(orders, "c_custkey", "left").fillna({"n_orders": 0, "total_spend": 0.0})


def custom_source_training_run(spark: SparkSession, tables: str, n_trials: int = 10) -> DataFrame:
    """Predict what customers spend in total, with a transform made for that table.

    The balance is filled with its train mean and the market segment becomes its share of
    the train customers.  Returns the test customers with their features and predictions.
    """
    transform = Pipeline(
        stages=[
            Imputer(inputCol="c_acctbal", outputCol="acctbal", strategy="mean"),
            FrequencyEncoder(inputCol="c_mktsegment", outputCol="segment_share"),
        ]
    )
    life = Lifecycle(
        spark, Workspace.create(spark, "customers"), "customer_spend", "total_spend", "regression",
        key="c_custkey", inputs=["c_acctbal", "c_mktsegment", "n_orders"], transform=transform,
        features=["acctbal", "segment_share", "n_orders"],
    )
    _start(life, customer_spend(spark, tables))
    _, path = life.best_of_batch(life.search(n_trials).batch_id)
    test = spark.table(life.split_tables["test"])
    return tr.load_model(path).transform(test).select(
        "c_custkey", "acctbal", "segment_share", "n_orders", "total_spend", "prediction"
    )


def text_label_training_run(spark: SparkSession, tables: str, n_trials: int = 10) -> DataFrame:
    """Learn accounts' plans from their other columns, and name a plan for those that lack one.

    The most accurate of two searched classifier families is tested, registered and
    promoted.  Returns its predictions for the test accounts and the unlabelled ones.
    """
    accounts = unique_rows(
        load(spark, tables, "accounts").select(
            KEY, "plan_type", "monthly_spend", "tenure_months", "support_tickets", "n_orders"
        )
    )
    filler = MedianFiller(columns=["monthly_spend", "tenure_months", "support_tickets"])
    life = Lifecycle(
        spark, Workspace.create(spark, "plans"), "account_plan", "plan_type",
        inputs=["monthly_spend", "tenure_months", "support_tickets", "n_orders"], transform=filler,
        features=[*filler.output_columns, "n_orders"],
    )
    _start(life, accounts.where("plan_type is not null"))
    batch = life.search(n_trials, families=(tr.FOREST_CLASSIFIER, tr.LOGISTIC_CLASSIFIER))
    life.evaluate_and_register(batch.batch_id, "accuracy")
    life.promote()
    _, path = life.champion()
    rows = (
        spark.table(life.split_tables["test"])
        .select(F.lit("test").alias("part"), *accounts.columns)
        .unionByName(accounts.where("plan_type is null").withColumn("part", F.lit("unlabelled")))
    )
    return tr.load_model(path).transform(rows).select(KEY, "part", "plan_type", "prediction")


GROUP_MEANS = tr.Family(
    "plan_means",
    "regression",
    lambda params: GroupMeanRegressor(inputCol="plan_type", outputCol="prediction", weight=float(params["m"])),
    tuple({"m": m} for m in (0, 1, 10, 100, 1000)),
    vectors=False,
)
#: Predicts the mean of all train accounts, whatever the plan.
OVERALL_MEAN = tr.Family(
    "overall_mean",
    "regression",
    lambda params: GroupMeanRegressor(inputCol="plan_type", outputCol="prediction", weight=float("inf")),
    ({"m": None},),
    vectors=False,
)
WAPE = Metric("wape", False, "regression", lambda y, p: F.sum(F.abs(y - p)) / F.sum(F.abs(y)))


def own_family_and_metric_run(spark: SparkSession, tables: str) -> DataFrame:
    """Search smoothed plan means by weighted absolute percentage error, against the overall mean.

    The champion to beat always predicts the train mean.  One row per setting; the best
    one also has both models' test scores and whether it was promoted.
    """
    if WAPE.name not in METRICS:
        add_metric(WAPE)
    life = Lifecycle(
        spark, Workspace.create(spark, "plan_means"), "plan_means", task="regression",
        inputs=["plan_type"], features=["plan_type"],
    )
    _start(life, unique_rows(load(spark, tables, "accounts").select(KEY, "plan_type", "target")))
    for family in (OVERALL_MEAN, GROUP_MEANS):
        batch = life.search(len(family.grid), families=(family,)).batch_id
        best, _ = life.best_of_batch(batch, WAPE.name)
        life.evaluate_and_register(batch, WAPE.name)
        decision = life.promote().first()
    runs = life.store.table("runs").where(F.col("params")["m"].isNotNull() & (F.col("params")["m"] != "None"))
    is_best = F.col("run_id") == best
    return runs.select(
        F.col("params")["m"].cast("int").alias("m"),
        F.col("metrics")[WAPE.name].alias("val_wape"),
        is_best.alias("is_best"),
        F.when(is_best, F.lit(decision["challenger_score"])).alias("test_wape"),
        F.when(is_best, F.lit(decision["champion_score"])).alias("champion_wape"),
        F.when(is_best, F.lit(decision["promoted"])).alias("promoted"),
    )


GREW_AT = "2026-03-18T00:00:00Z"


def retrain_on_grown_source(
    spark: SparkSession, tables: str, grew_at: str = GREW_AT, n_trials: int = 10
) -> DataFrame:
    """Train on the accounts as they were at ``grew_at`` and again on all, then compare both models.

    Accounts are split by their own hash, so the later test accounts are new to both.
    Returns what each model predicts for them and whether the later one was promoted.
    """
    accounts = unique_rows(load(spark, tables, "accounts").drop("notes"))
    life = Lifecycle(spark, Workspace.create(spark, "grown"))
    for source in (accounts.where(F.col("updated_at") < F.lit(grew_at).cast("timestamp")), accounts):
        _start(life, source, stable=True)
        life.evaluate_and_register(life.search(n_trials).batch_id)
        compared = life.challenge()
    return compared
