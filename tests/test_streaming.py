"""Streaming scoring: exactly one row per input row across a stop and restart."""

from __future__ import annotations

from pyspark.sql import functions as F
from lathe.streaming.monitor import current_profile, newest_era, start_monitor_stream
from lathe.workspace import Workspace


def test_monitor_folds_its_updates(spark):
    """Seven micro-batches, folded by twos, with a fold that was cut off before the restart."""
    ws = Workspace.create(spark, "monitor_fold")
    source, sink, view = ws.path("log"), ws.path("profile"), ws.table("profile_daily")
    log = spark.range(70).select(
        F.col("id").cast("string").alias("request_id"),
        F.timestamp_seconds(F.lit(1767225600) + F.col("id") * 3600).alias("request_time"),
        F.timestamp_seconds(F.lit(1767225600) + F.col("id") * 3600 + 60).alias("logged_at"),
        F.lit("m").alias("served_entity_id"),
        F.format_string('{"predictions": [%d]}', "id").alias("response"),
    )

    def run(parts):
        for part in parts:
            log.where(F.col("request_id").cast("int").between(part * 10, part * 10 + 9)).coalesce(1).write.parquet(
                f"{source}/c{part}"
            )
            start_monitor_stream(
                spark, f"{source}/*", log.schema, ws.path("checkpoint"), sink, fold_every=2, view=view
            ).awaitTermination()

    run(range(3))
    era = newest_era(spark, sink)
    assert era > 0
    # A snapshot without its end mark, made up to look like a fold that was stopped.
    unfinished = current_profile(spark, sink).withColumn("n_requests", F.lit(-5).cast("bigint"))
    unfinished.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{sink}/era={era + 1}/batch_id=-1"
    )
    assert newest_era(spark, sink) == era
    run(range(3, 7))

    profile = current_profile(spark, sink)
    want = log.groupBy(F.date_trunc("day", "request_time")).agg(F.count("*"), F.avg(F.col("request_id").cast("double")))
    assert sorted(map(tuple, profile.select("window_start", "n_requests", "mean").collect())) == sorted(
        map(tuple, want.collect())
    )
    assert sorted(map(str, spark.table(view).collect())) == sorted(map(str, profile.collect()))
    assert {path.split("/era=")[1].split("/")[0] for path in profile.inputFiles()} == {str(newest_era(spark, sink))}
