"""Read a training source and store it as the ingested stage table.

Sources: a catalog table, a Parquet path, CSV files or a Delta path.  Rows
pass through unchanged: repeated rows, NULL and NaN stay; names and types
are kept.  CSV defaults to a header row and inferred types; options given by
the caller replace those defaults rather than adding to them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, ShortType, StructType

from lathe.workspace import ensure_schema, replace_table

SOURCE_TYPES = ("table", "parquet", "csv", "delta")
CSV_DEFAULTS = {"header": "true", "inferSchema": "true"}


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    options: Mapping[str, str] | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """CSV with a header and inferred types, or exactly the caller's options.

    Inferred integer columns are widened to bigint: inference looks at the
    values' size, and a schema should not change because a file happens to
    hold only small numbers.
    """
    opts = dict(CSV_DEFAULTS) if options is None else dict(options)
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if schema is None and str(opts.get("inferSchema", "false")).lower() == "true":
        df = df.select(
            *[
                F.col(f"`{f.name}`").cast("bigint").alias(f.name)
                if isinstance(f.dataType, (IntegerType, ShortType, ByteType))
                else F.col(f"`{f.name}`")
                for f in df.schema.fields
            ]
        )
    return df


def read_delta(spark: SparkSession, path: str) -> DataFrame:
    """Current snapshot of a Delta table path (needs the Delta connector)."""
    return spark.read.format("delta").load(path)


def read_source(
    spark: SparkSession,
    source_type: str,
    location: str,
    options: Mapping[str, str] | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Pick the reader by type; an unknown type lists the allowed ones."""
    if source_type == "table":
        return read_table(spark, location)
    if source_type == "parquet":
        return read_parquet(spark, location)
    if source_type == "csv":
        return read_csv(spark, location, options, schema)
    if source_type == "delta":
        return read_delta(spark, location)
    raise ValueError(
        f"unknown source type {source_type!r}; expected one of: {', '.join(SOURCE_TYPES)}"
    )


def write_stage_table(df: DataFrame, table: str, fmt: str = "parquet") -> DataFrame:
    """Create the table's schema if needed and replace the table with ``df``.

    The old table stays readable until the new one is complete.  Delta does that by itself.
    """
    spark = df.sparkSession
    if "." in table:
        ensure_schema(spark, table.rsplit(".", 1)[0])
    if fmt == "delta":
        df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true").saveAsTable(table)
        return spark.table(table)
    return replace_table(df, table, fmt)


def ingest_to_table(
    spark: SparkSession,
    source_type: str,
    location: str,
    table: str,
    options: Mapping[str, str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read the source and overwrite ``table`` with it; returns the stored table."""
    df = read_source(spark, source_type, location, options)
    return write_stage_table(df, table, fmt)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named table from a folder of ``{name}.parquet`` files."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
