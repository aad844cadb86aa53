"""A tracking store and model registry kept as catalog tables.

``runs``, ``model_versions`` and ``alias_log`` share the schemas of the
tracking and registry exports, so every query in
:mod:`lathe.operators.tracking` and :mod:`lathe.operators.registry` reads
either.  ``decisions`` records every promotion decision.  All writes are
appends of small rows; plain Parquet has no transactions, so one writer at
a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators.registry import aliases_in_force, promotion_decisions
from lathe.workspace import Workspace

RUNS_SCHEMA = (
    "run_id string, parent_run_id string, experiment_id bigint, run_name string, status string, "
    "start_time timestamp, end_time timestamp, tags map<string,string>, "
    "params map<string,string>, metrics map<string,double>, artifact_uri string"
)
VERSIONS_SCHEMA = (
    "model_name string, version int, run_id string, created_at timestamp, "
    "test_metric string, test_score double, status string"
)
ALIAS_SCHEMA = (
    "model_name string, alias string, version int, action string, set_at timestamp, set_by string"
)
DECISIONS_SCHEMA = (
    "model_name string, challenger_version int, champion_version int, metric string, "
    "challenger_score double, champion_score double, promoted boolean, decided_at timestamp"
)


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class RegistryStore:
    """Tracking and registry tables inside one workspace schema."""

    def __init__(self, spark: SparkSession, ws: Workspace, set_by: str = "lathe") -> None:
        self.spark = spark
        self.ws = ws
        self.set_by = set_by
        for name, schema in (
            ("runs", RUNS_SCHEMA),
            ("model_versions", VERSIONS_SCHEMA),
            ("alias_log", ALIAS_SCHEMA),
            ("decisions", DECISIONS_SCHEMA),
        ):
            spark.sql(f"CREATE TABLE IF NOT EXISTS {ws.table(name)} ({schema}) USING parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.ws.table(name))

    def append(self, name: str, rows: DataFrame) -> None:
        target = self.table(name)
        rows.select(*[F.col(c).cast(t) for c, t in target.dtypes]).write.format("parquet").mode(
            "append"
        ).saveAsTable(self.ws.table(name))

    def append_rows(self, name: str, rows: list[tuple]) -> None:
        schema = {
            "runs": RUNS_SCHEMA,
            "model_versions": VERSIONS_SCHEMA,
            "alias_log": ALIAS_SCHEMA,
            "decisions": DECISIONS_SCHEMA,
        }[name]
        self.append(name, self.spark.createDataFrame(rows, schema))

    def seed(self, tables: Mapping[str, DataFrame]) -> None:
        """Append existing tracking or registry rows (e.g. an export)."""
        for name, df in tables.items():
            self.append(name, df)

    # ---------------------------------------------------------------- runs

    def log_run(
        self,
        *,
        run_id: str | None = None,
        parent_run_id: str | None,
        experiment_id: int,
        run_name: str,
        status: str,
        start_time: dt.datetime,
        end_time: dt.datetime | None,
        tags: Mapping[str, str],
        params: Mapping[str, str],
        metrics: Mapping[str, float],
        artifact_uri: str,
    ) -> str:
        rid = run_id or uuid.uuid4().hex
        self.append_rows(
            "runs",
            [(rid, parent_run_id, experiment_id, run_name, status, start_time, end_time,
              dict(tags), dict(params), {k: float(v) for k, v in metrics.items()}, artifact_uri)],
        )
        return rid

    def log_runs(self, rows: list[tuple]) -> None:
        self.append_rows("runs", rows)

    def log_metric(self, run_id: str, key: str, value: float | None) -> None:
        """Append a metric event to a run's history (e.g. a later test score)."""
        table = self.ws.table("run_metrics")
        rows = self.spark.createDataFrame(
            [(run_id, key, None if value is None else float(value), now())],
            "run_id string, key string, value double, logged_at timestamp",
        )
        mode = "append" if self.spark.catalog.tableExists(table) else "overwrite"
        rows.write.mode(mode).format("parquet").saveAsTable(table)

    # ---------------------------------------------------------------- registry

    def next_version(self, model_name: str) -> int:
        row = self.table("model_versions").where(F.col("model_name") == model_name).agg(
            F.max("version")
        ).first()
        return (row[0] or 0) + 1

    def register(
        self, model_name: str, run_id: str | None, test_metric: str, test_score: float | None
    ) -> int:
        """Add the next version of a model and point its challenger alias at it."""
        version = self.next_version(model_name)
        at = now()
        status = "READY" if test_score is not None else "FAILED_REGISTRATION"
        self.append_rows(
            "model_versions", [(model_name, version, run_id, at, test_metric, test_score, status)]
        )
        self.set_alias(model_name, "challenger", version)
        return version

    def set_alias(self, model_name: str, alias: str, version: int) -> None:
        """Point an alias at a version from now on."""
        self.append_rows("alias_log", [(model_name, alias, version, "set", now(), self.set_by)])

    def alias_version(self, model_name: str, alias: str) -> int | None:
        row = (
            aliases_in_force(self.table("alias_log"))
            .where((F.col("model_name") == model_name) & (F.col("alias") == alias))
            .select("version")
            .first()
        )
        return None if row is None else row[0]

    def version_row(self, model_name: str, version: int):
        return (
            self.table("model_versions")
            .where((F.col("model_name") == model_name) & (F.col("version") == version))
            .first()
        )

    def decide(self, versions: DataFrame | None = None) -> DataFrame:
        """Record a promotion decision for every model and move promoted champions.

        ``versions`` may replace the registered versions, e.g. with newer scores.

        The decisions of this call are written first and read back, so the
        alias moves and the returned rows agree whatever happens later.
        """
        decided_at = now()
        decisions = promotion_decisions(
            self.table("model_versions") if versions is None else versions, self.table("alias_log")
        ).withColumn("decided_at", F.lit(decided_at).cast("timestamp"))
        path = self.ws.path("decisions", uuid.uuid4().hex)
        decisions.write.parquet(path)
        made = self.spark.read.parquet(path)
        self.append("decisions", made)
        moves = made.where("promoted").select(
            "model_name",
            F.lit("champion").alias("alias"),
            F.col("challenger_version").alias("version"),
            F.lit("set").alias("action"),
            F.col("decided_at").alias("set_at"),
            F.lit(self.set_by).alias("set_by"),
        )
        self.append("alias_log", moves)
        return made.drop("decided_at")
