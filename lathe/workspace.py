"""Where the library writes: stage tables, models, checkpoints and stream state.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can read what another wrote and a
lost executor loses nothing.  The setting is read from the session; only a
local-mode session without it gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's output, without a trailing slash."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        folder = tempfile.mkdtemp(prefix="lathe-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_ROOTS[app] = folder
    return _LOCAL_ROOTS[app]


def _safe(label: str) -> str:
    return re.sub(r"[^a-z0-9_]", "_", label.lower())


@dataclass(frozen=True)
class Workspace:
    """A folder and a catalog schema owned by one job run."""

    root: str
    schema: str

    @classmethod
    def create(cls, spark: SparkSession, label: str) -> Workspace:
        """A new, empty workspace under the shared folder, with its own schema."""
        tag = uuid.uuid4().hex[:12]
        root = f"{shared_root(spark)}/lathe/{_safe(label)}-{tag}"
        schema = f"lathe_{_safe(label)}_{tag}"
        ensure_schema(spark, schema, f"{root}/warehouse")
        return cls(root=root, schema=schema)

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create a catalog schema if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`{where}")


#: Folder of each table that this process wrote itself.
_WRITTEN: dict[str, str] = {}


def replace_table(df: DataFrame, table: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new folder and only then have ``table`` read from it.

    A write that fails leaves the old table as it was, and ``df`` may read the
    table that it replaces.  Frames that still read the old files can go on:
    those go when the application ends if it wrote them, and stay otherwise.
    """
    spark = df.sparkSession
    folder = f"{shared_root(spark)}/lathe/tables/{_safe(table)}/{uuid.uuid4().hex}"
    df.write.format(fmt).save(folder)
    point_table(spark, table, folder, fmt)
    replaced, _WRITTEN[table] = _WRITTEN.get(table), folder
    if replaced:
        file_system, target = _located(spark, replaced)
        file_system.deleteOnExit(target)
    return spark.table(table)


def point_table(spark: SparkSession, table: str, folder: str, fmt: str = "parquet") -> None:
    """Have ``table`` read the finished files in ``folder``; a table with the same columns never goes missing."""
    if spark.catalog.tableExists(table):
        if spark.table(table).schema == spark.read.format(fmt).load(folder).schema:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=folder, source=fmt)


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` to which Spark has written all it had to."""
    file_system, target = _located(spark, f"{pattern}/_SUCCESS")
    return [status.getPath().getParent().toString() for status in file_system.globStatus(target) or []]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame reliably under the shared checkpoint folder.

    Used where a plan is read several times and recomputing it would be costly
    or must not change (e.g. fitted data reused across trials).  The rows are
    written once as Parquet to shared storage and read back, so a lost
    executor loses nothing and later passes read compact columnar files.
    (An eager ``Dataset.checkpoint`` would compute the plan twice: once to
    count it and once to write it.)  The files go when the application ends,
    or earlier with :func:`release`.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/lathe/materialised/{uuid.uuid4().hex}"
    df.write.parquet(path)
    file_system, target = _located(spark, path)
    file_system.deleteOnExit(target)
    frame = spark.read.schema(df.schema).parquet(path)
    frame._materialised_at = path
    return frame


def release(df: DataFrame) -> None:
    """Delete the files of a frame that :func:`cut_lineage` returned and nobody reads any more."""
    file_system, target = _located(df.sparkSession, df._materialised_at)
    file_system.delete(target, True)


def _located(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target
