"""The daily prediction profile, kept current as the inference log grows.

The log arrives in ``logged_at`` order.  A row counts only if it reached the
log at most ``lateness`` after its request; that rule is a plain filter, so
it never depends on how rows fall into micro-batches.  Because input comes
in log order, every row that passes the filter has a request time no older
than the watermark (latest request time minus ``lateness``), so the
watermark only frees state and never drops a counted row.

Aggregates are emitted in update mode and written per micro-batch id with
overwrite (idempotent on replay); the current profile is the latest row of
each (day, model).  Every ``fold_every`` micro-batches the profile so far is
written as one snapshot, and later updates go beside it.  Readers open the
newest finished snapshot and its updates, so what they open doesn't grow with
the age of the stream.  A stop during a fold loses nothing: until the snapshot
is finished, the one before it and all of its updates count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lathe.functions.columns import first_prediction, seconds_between
from lathe.workspace import finished_writes

#: Stands for a batch id in a snapshot's folder, so that any update is newer.
SNAPSHOT = -1


def start_monitor_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint: str,
    sink: str,
    lateness_hours: int = 6,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    fold_every: int = 100,
    view: str | None = None,
) -> StreamingQuery:
    """Start the monitor; a ``view`` is kept pointing at the current profile.

    Without ``files_per_batch`` a micro-batch takes all files that have arrived, which
    need not be in log order among themselves.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    log = reader.parquet(source_dir)
    on_time = log.where(seconds_between("logged_at", "request_time") <= lateness_hours * 3600)
    deduped = on_time.withWatermark("request_time", f"{lateness_hours} hours").dropDuplicates(
        ["request_id", "request_time"]
    )
    parsed = deduped.select(
        "request_time",
        F.col("served_entity_id").alias("model_id"),
        first_prediction("response").alias("prediction"),
    )
    daily = parsed.groupBy(F.window("request_time", "1 day").alias("w"), "model_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.avg("prediction").alias("mean"),
        F.stddev_samp("prediction").alias("stddev"),
        F.min("prediction").alias("min"),
        F.max("prediction").alias("max"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        newest = newest_era(spark, sink)
        era = max(newest, batch_id // fold_every)
        if newest < era:
            current_profile(spark, sink).write.mode("overwrite").parquet(f"{sink}/era={era}/batch_id={SNAPSHOT}")
        batch.select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "model_id",
            "n_requests",
            "mean",
            "stddev",
            "min",
            "max",
        ).write.mode("overwrite").parquet(f"{sink}/era={era}/batch_id={batch_id}")
        if view:
            publish_profile(spark, sink, view)

    writer = (
        daily.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def newest_era(spark: SparkSession, sink: str) -> int:
    """The era of the newest finished snapshot; the first era, 0, has none."""
    snapshots = finished_writes(spark, f"{sink}/era=*/batch_id={SNAPSHOT}")
    return max((int(path.split("/era=")[-1].split("/")[0]) for path in snapshots), default=0)


def current_profile(spark: SparkSession, sink: str) -> DataFrame:
    """The latest written row of every (day, model) group."""
    updates = spark.read.parquet(f"{sink}/era={newest_era(spark, sink)}")
    cols = ["window_end", "n_requests", "mean", "stddev", "min", "max"]
    latest = updates.groupBy("window_start", "model_id").agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r")
    )
    return latest.select(
        "window_start",
        F.col("_r.window_end").alias("window_end"),
        "model_id",
        *[F.col(f"_r.{c}").alias(c) for c in cols[1:]],
    )


def publish_profile(spark: SparkSession, sink: str, view: str) -> DataFrame:
    """A catalog view over the stream's output holding the current profile.

    Readers of the view see the latest written row of each (day, model) group,
    whatever micro-batch wrote it, until the next fold.  A stream that was given
    the view publishes it again then.
    """
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT window_start, r.window_end, model_id, r.n_requests, r.mean, r.stddev, r.min, r.max
        FROM (
          SELECT window_start, model_id,
                 max_by(struct(window_end, n_requests, mean, stddev, min, max), batch_id) AS r
          FROM parquet.`{sink}/era={newest_era(spark, sink)}`
          GROUP BY window_start, model_id
        )
        """
    )
    return spark.table(view)
