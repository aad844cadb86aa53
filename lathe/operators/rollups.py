"""Daily summaries of the inference log that merge into longer periods.

A summary keeps counts and two sketches per model and day: the predictions'
distribution (KLL) and the distinct callers (HyperLogLog).  Sketches merge without
the rows behind them, so a request is read once, when it is delivered.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.functions.columns import first_prediction, utc_day
from lathe.workspace import cut_lineage, release

#: Sizes that keep a quantile's rank within 0.3 % and a count of callers within about 2.5 %.
KLL_SIZE, HLL_BITS = 2048, 14
SUMMARY_SCHEMA = (
    "model_id string, n_requests bigint, n_predictions bigint, predictions binary, requesters binary, "
    "deliveries array<date>, day date"
)


def summarise_deliveries(log: DataFrame) -> DataFrame:
    """One summary per model, day and delivery (the UTC date of ``logged_at``); repeated rows count once."""
    rows = log.select(
        "request_id",
        F.col("served_entity_id").alias("model_id"),
        utc_day("request_time").alias("day"),
        utc_day("logged_at").alias("delivery"),
        first_prediction("response").alias("prediction"),
        "requester",
    ).dropDuplicates(["request_id"])
    return rows.groupBy("model_id", "day", "delivery").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count("prediction").alias("n_predictions"),
        F.expr(f"kll_sketch_agg_double(prediction, {KLL_SIZE})").alias("predictions"),
        F.expr(f"hll_sketch_agg(requester, {HLL_BITS})").alias("requesters"),
    )


def merged(summaries: DataFrame, *period: str) -> DataFrame:
    """Summaries added up per ``period`` columns."""
    return summaries.groupBy(*period).agg(
        F.sum("n_requests").alias("n_requests"),
        F.sum("n_predictions").alias("n_predictions"),
        F.expr(f"kll_merge_agg_double(predictions, {KLL_SIZE})").alias("predictions"),
        F.expr("hll_union_agg(requesters)").alias("requesters"),
        F.flatten(F.collect_list("deliveries")).alias("deliveries"),
    )


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summaries kept at ``path``, one per model and day; none before the first delivery."""
    try:
        return spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SUMMARY_SCHEMA)


def add_deliveries(log: DataFrame, path: str) -> None:
    """Fold newly delivered log rows into the summaries at ``path``.

    Only the days that the rows belong to are rewritten.  Each summary knows which
    deliveries it holds, so one that comes again, also after a stop halfway, counts once.
    A delivery must come whole.
    """
    spark = log.sparkSession
    fresh = cut_lineage(summarise_deliveries(log))
    stored = stored_summaries(spark, path).join(fresh.select("day").distinct(), "day", "left_semi")
    known = stored.select("model_id", "day", F.explode("deliveries").alias("delivery"))
    new = fresh.join(known, ["model_id", "day", "delivery"], "left_anti").withColumn(
        "deliveries", F.array("delivery")
    )
    both = cut_lineage(merged(stored.unionByName(new.drop("delivery")), "model_id", "day"))
    both.repartition("day").write.partitionBy("day").mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)
    release(fresh)
    release(both)


def weekly_figures(summaries: DataFrame) -> DataFrame:
    """Requests, predictions, quartiles and callers per model and week, from the days' summaries alone."""
    monday = F.date_sub("day", F.weekday("day"))
    weeks = merged(summaries.withColumn("week_start", monday), "model_id", "week_start")
    quartiles = F.when(
        F.col("n_predictions") > 0,
        F.expr("kll_sketch_get_quantile_double(predictions, array(0.25D, 0.5D, 0.75D))"),
    )
    return weeks.withColumn("q", quartiles).select(
        "model_id",
        "week_start",
        "n_requests",
        "n_predictions",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q75"),
        F.expr("hll_sketch_estimate(requesters)").alias("approx_requesters"),
    )
