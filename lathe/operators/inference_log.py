"""Operators over the inference log (one row per logged request).

Replayed rows repeat a request identically, so every operator first keeps
one row per ``request_id``.  Where possible the columns needed are projected
and parsed first, so the de-duplicating shuffle carries narrow rows rather
than whole request and response texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.functions.columns import (
    NUMERIC_VARIANT,
    first_prediction,
    json_number,
    parsed_json,
    predictions_array,
    record_count,
    seconds_between,
    utc_day,
    utc_day_start,
    utc_hour_start,
)
from lathe.operators.quantiles import exact_percentiles, join_null_safe
from lathe.workspace import cut_lineage


# The first prediction of a response, if it is a number.
FIRST_PREDICTION = f"""
CASE WHEN schema_of_variant(try_variant_get(try_parse_json(response), '$.predictions[0]', 'variant'))
          RLIKE r'{NUMERIC_VARIANT}'
     THEN try_variant_get(try_parse_json(response), '$.predictions[0]', 'double') END
"""


def once_per_request(log: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request; replays are identical, so any copy will do."""
    return log.dropDuplicates([key])


def with_copies(log: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request with every column and ``copies``, the times it was logged."""
    others = [c for c in log.columns if c != key]
    return log.groupBy(key).agg(
        *[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")
    ).select(*log.columns, "copies")


def parse_log(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``request_id, timestamp, model_id, prediction`` (+ ``keep``), once per request.

    ``prediction`` is the first element of the response's ``predictions``
    array when it is a JSON number, else NULL.
    """
    parsed = log.select(
        "request_id",
        F.col("request_time").alias("timestamp"),
        F.col("served_entity_id").alias("model_id"),
        first_prediction("response").alias("prediction"),
        *keep,
    )
    return once_per_request(parsed)


def publish_parsed(spark: SparkSession, source: str, view: str) -> DataFrame:
    """A catalog view that parses a stored log as :func:`parse_log` does.

    ``source`` is a table, or Parquet files as ``parquet.`path` ``.  The view
    outlasts the session and shows whatever the log holds when it is read.
    """
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT request_id, r.timestamp, r.model_id, r.prediction
        FROM (
          SELECT request_id, any_value(struct(timestamp, model_id, prediction)) AS r
          FROM (
            SELECT request_id, request_time AS timestamp, served_entity_id AS model_id,
                   {FIRST_PREDICTION} AS prediction
            FROM {source}
          )
          GROUP BY request_id
        )
        """
    )
    return spark.table(view)


def parse_all(log: DataFrame) -> DataFrame:
    """One row per element of every valid, non-empty predictions array."""
    narrow = once_per_request(
        log.select("request_id", "request_time", "served_entity_id", "response")
    )
    return narrow.select(
        "request_id",
        F.col("request_time").alias("timestamp"),
        F.col("served_entity_id").alias("model_id"),
        F.posexplode(predictions_array("response")).alias("position", "_elem"),
    ).select(
        "request_id",
        "timestamp",
        "model_id",
        F.col("position").cast("int").alias("position"),
        json_number(F.col("_elem")).alias("prediction"),
    )


def attach_versions(parsed: DataFrame, entities: DataFrame) -> DataFrame:
    """Inner join to the serving configuration: adds ``model_name`` and ``model_version``."""
    config = entities.select(
        F.col("served_entity_id").alias("model_id"),
        F.col("entity_name").alias("model_name"),
        F.col("entity_version").alias("model_version"),
    )
    return parsed.join(config, "model_id")


def prediction_profile(
    parsed: DataFrame,
    group_cols: Sequence[str],
    quantiles: Sequence[tuple[str, float]] = (("q25", 0.25), ("median", 0.5), ("q75", 0.75)),
) -> DataFrame:
    """``group..., n_requests, n_null, mean, stddev, min, <quantiles>, max``.

    Moments come from one aggregation; exact quantiles from
    the ranking of :mod:`lathe.operators.quantiles`.  Statistics are NULL for a
    group without any prediction.
    """
    g = list(group_cols)
    # Moments and quantiles read the same rows; materialise the narrow
    # (group, prediction) rows once instead of re-reading the log per pass.
    parsed = cut_lineage(parsed.select(*g, "prediction"))
    moments = parsed.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("prediction").isNull()).alias("n_null"),
        F.avg("prediction").alias("mean"),
        F.stddev_samp("prediction").alias("stddev"),
        F.min("prediction").alias("min"),
        F.max("prediction").alias("max"),
    )
    names = [n for n, _ in quantiles]
    if not names:
        return moments
    qs = exact_percentiles(
        parsed, "prediction", [p for _, p in quantiles], names, g
    ).drop("n")
    return join_null_safe(moments, qs, g, "left").select(
        *g, "n_requests", "n_null", "mean", "stddev", "min", *names, "max"
    )


def daily_profile(parsed: DataFrame) -> DataFrame:
    """Profile per ``model_id`` and UTC day, with ``window_start`` and ``window_end``."""
    daily = parsed.withColumn("window_start", utc_day_start("timestamp"))
    prof = prediction_profile(daily, ["window_start", "model_id"])
    return prof.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
        "model_id",
        *[c for c in prof.columns if c not in ("window_start", "model_id")],
    )


def drift_vs_previous_day(parsed: DataFrame, floor: float = 1e-6) -> DataFrame:
    """Per model and day: stability index and binned KS distance to the day before.

    Bin edges are each model's exact deciles over the whole log; a value falls
    in bin ``i`` when it is at or above ``i`` edges.  Shares are floored at
    ``floor`` for the index, unfloored for KS.
    """
    preds = cut_lineage(
        parsed.where(F.col("prediction").isNotNull()).select(
            "model_id", utc_day("timestamp").alias("day"), "prediction"
        )
    )
    probs = [i / 10 for i in range(1, 10)]
    names = [f"d{i}" for i in range(1, 10)]
    edges = exact_percentiles(
        preds, "prediction", probs, names, ["model_id"]
    ).select(
        "model_id", F.array(*names).alias("_edges")
    )
    # One row of nine edges per model, written first so that its size is known when joining.
    edges = cut_lineage(edges)
    binned = preds.join(edges, "model_id").select(
        "model_id",
        "day",
        F.size(F.filter("_edges", lambda e: F.col("prediction") >= e)).alias("bin"),
    )
    counts = binned.groupBy("model_id", "day", "bin").agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy("model_id", "day").agg(F.sum("c").alias("n"))
    grid = totals.select("model_id", "day", "n", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("bin"))
    shares = grid.join(counts, ["model_id", "day", "bin"], "left").select(
        "model_id", "day", "bin", "n", (F.coalesce("c", F.lit(0)) / F.col("n")).alias("share")
    )
    prev = shares.select(
        "model_id",
        F.date_add("day", 1).alias("day"),
        "bin",
        F.col("n").alias("n_prev"),
        F.col("share").alias("share_prev"),
    )
    pair = shares.join(prev, ["model_id", "day", "bin"])
    cum = Window.partitionBy("model_id", "day").orderBy("bin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    a = F.greatest(F.col("share"), F.lit(floor))
    b = F.greatest(F.col("share_prev"), F.lit(floor))
    scored = pair.select(
        "model_id",
        "day",
        "n",
        "n_prev",
        ((a - b) * F.log(a / b)).alias("_psi"),
        F.abs(F.sum("share").over(cum) - F.sum("share_prev").over(cum)).alias("_gap"),
    )
    return scored.groupBy("model_id", "day").agg(
        F.first("n").cast("bigint").alias("n_day"),
        F.first("n_prev").cast("bigint").alias("n_prev"),
        F.sum("_psi").alias("psi"),
        F.max("_gap").alias("ks"),
    )


def usage(log: DataFrame) -> DataFrame:
    """Per entity and request day: requests, failures, records, time, callers."""
    narrow = once_per_request(
        log.select(
            "request_id",
            "served_entity_id",
            "request_date",
            "status_code",
            "execution_ms",
            "requester",
            record_count("request").alias("_records"),
        )
    )
    return narrow.groupBy("served_entity_id", "request_date").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status_code") != 200).alias("n_failed"),
        F.sum("_records").cast("bigint").alias("n_records"),
        F.sum("execution_ms").cast("bigint").alias("total_execution_ms"),
        F.count_distinct("requester").alias("n_requesters"),
    )


def lateness_by_day(log: DataFrame) -> DataFrame:
    """Per request day: how many requests reached the log over 1 h, 6 h and 1 day late."""
    narrow = once_per_request(log.select("request_id", "request_date", "request_time", "logged_at"))
    delay = seconds_between("logged_at", "request_time")
    return narrow.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(delay > 3600).alias("n_over_1h"),
        F.count_if(delay > 6 * 3600).alias("n_over_6h"),
        F.count_if(delay > 24 * 3600).alias("n_over_1d"),
        F.max(delay).alias("max_delay_seconds"),
    )


def latency_profile(log: DataFrame) -> DataFrame:
    """Exact p50, p95, p99 and max of serving time per entity and request day."""
    narrow = cut_lineage(
        once_per_request(log.select("request_id", "served_entity_id", "request_date", "execution_ms"))
    )
    keys = ["served_entity_id", "request_date"]
    counts = narrow.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_requests"), F.max("execution_ms").alias("max")
    )
    pct = exact_percentiles(
        narrow, "execution_ms", [0.5, 0.95, 0.99], ["p50", "p95", "p99"], keys
    ).drop("n")
    return join_null_safe(counts, pct, keys, "left").select(*keys, "n_requests", "p50", "p95", "p99", "max")


def hourly_errors(log: DataFrame, entities: DataFrame) -> DataFrame:
    """Per endpoint and UTC hour: requests, failures, throttles and error rate."""
    narrow = once_per_request(
        log.select("request_id", "served_entity_id", "request_time", "status_code")
    )
    config = entities.select("served_entity_id", "endpoint_name")
    joined = narrow.join(config, "served_entity_id")
    agg = joined.groupBy("endpoint_name", utc_hour_start("request_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status_code") != 200).alias("n_failed"),
        F.count_if(F.col("status_code") == 429).alias("n_throttled"),
    )
    return agg.withColumn("error_rate", F.col("n_failed") / F.col("n_requests"))


def approx_daily_quartiles(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles per model and day from a mergeable sketch: one pass, bounded memory."""
    preds = parsed.where(F.col("prediction").isNotNull())
    agg = preds.groupBy("model_id", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("prediction", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        "model_id",
        "day",
        "n",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q75"),
    )


def approx_requesters(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct callers per entity and day from a HyperLogLog++ sketch."""
    narrow = once_per_request(
        log.select("request_id", "served_entity_id", "request_date", "requester")
    )
    return narrow.groupBy("served_entity_id", "request_date").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.approx_count_distinct("requester", rsd).alias("approx_requesters"),
    )


def drift_vs_validation(parsed: DataFrame, entities: DataFrame, validation: DataFrame) -> DataFrame:
    """Per served model and day: stability index and binned KS distance to its validation predictions.

    ``validation`` has ``entity_name``, ``entity_version`` and ``prediction``.  Bin edges
    are the exact deciles of what that version predicted when it was validated, so a
    churn model is never held against a spend model.
    """

    def version(name: str, number: str) -> Column:
        return F.to_json(F.array(name, number)).alias("feature")

    value = F.col("prediction").cast("double").alias("value")
    served = attach_versions(parsed.where(F.col("prediction").isNotNull()), entities)
    drift = binned_drift(
        served.select("model_id", "model_name", "model_version", utc_day("timestamp").alias("day"),
                      version("model_name", "model_version"), value),
        validation.select(version("entity_name", "entity_version"), value),
        ["model_id", "model_name", "model_version", "day"],
    )
    return drift.select(
        "model_id", "model_name", "model_version", "day", F.col("n").alias("n_day"), "n_baseline", "psi", "ks"
    )


def champion_share(log: DataFrame, entities: DataFrame, alias_log: DataFrame) -> DataFrame:
    """Per model and UTC day: requests answered by the champion of that moment, by another
    version, and while there was no champion.

    Each served entity carries its model's champion moves in order, so a request
    finds the one in force without a join per move.
    """
    in_force = F.when(F.col("action") != "delete", F.col("version")).alias("champion")
    rank = F.coalesce(F.col("version"), F.lit(-1)).alias("rank")
    moves = (
        alias_log.where(F.col("alias") == "champion")
        .groupBy(F.col("model_name").alias("entity_name"))
        .agg(F.sort_array(F.collect_list(F.struct("set_at", rank, in_force))).alias("moves"))
    )
    config = entities.join(moves, "entity_name", "left").select(
        "served_entity_id",
        F.col("entity_name").alias("model_name"),
        F.col("entity_version").try_cast("int").alias("served"),
        "moves",
    )
    requests = once_per_request(log.select("request_id", "request_time", "served_entity_id"))
    earlier = F.filter("moves", lambda m: m["set_at"] <= F.col("request_time"))
    answered = requests.join(config, "served_entity_id").select(
        "model_name",
        utc_day("request_time").alias("day"),
        "served",
        F.try_element_at(earlier, F.lit(-1))["champion"].alias("champion"),
    )
    same = F.col("served").eqNullSafe(F.col("champion"))
    known = F.col("champion").isNotNull()
    counts = answered.groupBy("model_name", "day").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(known & same).alias("n_champion"),
        F.count_if(known & ~same).alias("n_other"),
        F.count_if(~known).alias("n_no_champion"),
    )
    return counts.withColumn("champion_share", F.col("n_champion") / F.col("n_requests"))


def logged_records(log: DataFrame, fields: dict[str, str]) -> DataFrame:
    """One row per record sent or prediction answered, once per request.

    Columns: ``request_id, timestamp, model_id, position, sent`` (whether there is
    such a record), the ``fields`` of the record (name to type; NULL if missing or of
    another kind) and the ``prediction`` at its place.  Texts are parsed before the
    de-duplicating shuffle.
    """
    sent = F.try_variant_get(parsed_json("request"), "$.dataframe_records", "array<variant>")
    read = F.transform(
        sent, lambda r: F.struct(*[F.try_variant_get(r, f"$.{f}", t).alias(f) for f, t in fields.items()])
    )
    narrow = once_per_request(
        log.select(
            "request_id",
            F.col("request_time").alias("timestamp"),
            F.col("served_entity_id").alias("model_id"),
            read.alias("_records"),
            F.transform(predictions_array("response"), json_number).alias("_answers"),
        )
    )
    rows = narrow.select(
        "request_id",
        "timestamp",
        "model_id",
        F.posexplode(
            F.arrays_zip(
                F.transform(F.coalesce("_records", F.array()), lambda r: F.struct(F.lit(True).alias("sent"), r.alias("r"))).alias("a"),
                F.coalesce("_answers", F.array().cast("array<double>")).alias("p"),
            )
        ).alias("position", "_row"),
    )
    return rows.select(
        "request_id", "timestamp", "model_id", "position",
        F.coalesce("_row.a.sent", F.lit(False)).alias("sent"),
        *[F.col(f"_row.a.r.{f}").alias(f) for f in fields],
        F.col("_row.p").alias("prediction"),
    )


def latest_served_features(log: DataFrame, truth: DataFrame, key: str, fields: dict[str, str]) -> DataFrame:
    """The record last sent for each row of ``truth``, no later than its ``updated_at``.

    ``fields`` names the record's features and their types.  A feature is NULL if it is
    missing, null or of another JSON type: a quoted number is no number.  Of records sent
    at the same time, the larger ``request_id`` and then the later position counts.  Rows
    of which no record was sent in time are left out.
    """

    def read(record: Column, name: str, kind: str) -> Column:
        value = F.try_variant_get(record, f"$.{name}", "variant")
        if kind == "string":
            return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", kind))
        return F.when(json_number(value).isNotNull(), F.try_variant_get(value, "$", kind))

    typed = {key: dict(truth.dtypes)[key]} | fields
    sent = F.try_variant_get(parsed_json("request"), "$.dataframe_records", "array<variant>")
    records = F.transform(sent, lambda r: F.struct(*[read(r, f, t).alias(f) for f, t in typed.items()]))
    narrow = once_per_request(log.select("request_id", "request_time", records.alias("_records")))
    rows = narrow.select("request_id", "request_time", F.posexplode("_records").alias("position", "_r")).select(
        F.struct("request_time", "request_id", "position", *[f"_r.{f}" for f in fields]).alias("_sent"), f"_r.{key}"
    )
    known = truth.select(key, "updated_at")
    last = (
        rows.join(known, key)
        .where(F.col("_sent.request_time") <= F.col("updated_at"))
        .groupBy(key)
        .agg(F.max("_sent").alias("_sent"))
    )
    return last.select(key, "_sent.request_id", "_sent.position", *[f"_sent.{f}" for f in fields])


def live_accuracy(log: DataFrame, truth: DataFrame, key: str, label: str) -> DataFrame:
    """Per model and UTC day: how far served predictions were from what came true.

    ``truth`` has one row per ``key``.  A prediction belongs to the record at its place in
    the request; those without a known key count as unmatched.
    """
    served = logged_records(log, {key: "bigint"}).where(F.col("prediction").isNotNull())
    joined = served.join(truth.select(key, F.col(label).cast("double").alias("truth")), key, "left")
    error = F.col("prediction") - F.col("truth")
    return joined.groupBy("model_id", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.count("truth").alias("n_matched"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"),
    )


def request_features(log: DataFrame, features: Sequence[str]) -> DataFrame:
    """``model_id, day, feature, value``: numeric features of every logged record.

    Each request's ``dataframe_records`` are exploded; a feature that is
    missing, not a JSON number, or NaN gives no row for that record.
    """
    narrow = once_per_request(log.select("request_id", "request_time", "served_entity_id", "request"))
    records = narrow.select(
        F.col("served_entity_id").alias("model_id"),
        utc_day("request_time").alias("day"),
        F.explode(
            F.try_variant_get(F.try_parse_json("request"), "$.dataframe_records", "array<variant>")
        ).alias("_rec"),
    )
    stacked = records.select(
        "model_id",
        "day",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        json_number(F.try_variant_get("_rec", f"$.{f}", "variant")).alias("value"),
                    )
                    for f in features
                ]
            )
        ).alias("_f"),
    )
    return stacked.select("model_id", "day", "_f.feature", "_f.value").where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )


def binned_drift(
    current: DataFrame, baseline: DataFrame, keys: Sequence[str], floor: float = 1e-6
) -> DataFrame:
    """Stability index and binned KS of ``current`` against ``baseline`` per feature.

    ``baseline`` has ``feature, value``; ``current`` has ``keys..., feature,
    value``.  Each feature's exact baseline deciles are its bin edges.  One
    row per key group and feature: ``keys..., feature, n, n_baseline, psi, ks``.
    """
    probs = [i / 10 for i in range(1, 10)]
    names = [f"d{i}" for i in range(1, 10)]
    # Fitted once: one row of nine edges per feature, so it is collected and
    # broadcast as a literal table instead of being recomputed per use.
    fitted = [
        (r["feature"], r["n"], [r[n] for n in names])
        for r in exact_percentiles(baseline, "value", probs, names, ["feature"]).collect()
        if r["n"]
    ]
    edges = F.broadcast(
        current.sparkSession.createDataFrame(
            fitted, "feature string, n_baseline bigint, _edges array<double>"
        )
    )

    def binned(df: DataFrame) -> DataFrame:
        return df.join(edges, "feature").withColumn(
            "bin", F.size(F.filter("_edges", lambda e: F.col("value") >= e))
        )

    base_counts = binned(baseline.where(F.col("value").isNotNull() & ~F.isnan("value"))).groupBy(
        "feature", "n_baseline", "bin"
    ).agg(F.count(F.lit(1)).alias("cb"))
    counts = binned(current).groupBy(*keys, "feature", "bin").agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy(*keys, "feature").agg(F.sum("c").alias("n"))
    grid = totals.select(*keys, "feature", "n", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("bin"))
    base_grid = edges.select(
        "feature", "n_baseline", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("bin")
    ).join(base_counts, ["feature", "n_baseline", "bin"], "left").select(
        "feature", "bin", "n_baseline",
        (F.coalesce("cb", F.lit(0)) / F.col("n_baseline")).alias("share_base"),
    )
    shares = (
        grid.join(counts, [*keys, "feature", "bin"], "left")
        .join(F.broadcast(base_grid), ["feature", "bin"])
        .select(
            *keys, "feature", "bin", "n", "n_baseline", "share_base",
            (F.coalesce("c", F.lit(0)) / F.col("n")).alias("share"),
        )
    )
    cum = Window.partitionBy(*keys, "feature").orderBy("bin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    a = F.greatest(F.col("share"), F.lit(floor))
    b = F.greatest(F.col("share_base"), F.lit(floor))
    scored = shares.select(
        *keys, "feature", "n", "n_baseline",
        ((a - b) * F.log(a / b)).alias("_psi"),
        F.abs(F.sum("share").over(cum) - F.sum("share_base").over(cum)).alias("_gap"),
    )
    return scored.groupBy(*keys, "feature").agg(
        F.first("n").cast("bigint").alias("n"),
        F.first("n_baseline").cast("bigint").alias("n_baseline"),
        F.sum("_psi").alias("psi"),
        F.max("_gap").alias("ks"),
    )
