"""Splits, fitted state and encodings against DuckDB, plus split laws."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lathe.operators import splits as spl
from lathe.plans import preparation as prep
from lathe.sources.ingest import write_stage_table
from lathe.workspace import Workspace
from tests.helpers import assert_same

CASES = [
    (prep.split_stage_tables, prep.SPLIT_ASSIGNMENT_SQL),
    (prep.split_two_way, prep.TWO_WAY_SPLIT_SQL),
    (prep.split_ordered, prep.ORDERED_SPLIT_SQL),
    (prep.split_hash_stable, prep.HASH_SPLIT_SQL),
    (prep.fitted_transform_state, prep.FITTED_STATE_SQL),
    (prep.flag_above_median, prep.FLAG_ABOVE_MEDIAN_SQL),
    (prep.one_hot_encode, prep.ONE_HOT_SQL),
    (prep.transform_stage_tables, prep.TRANSFORMED_LONG_SQL),
    (prep.input_example, prep.INPUT_EXAMPLE_SQL),
    (prep.ingest_parquet, prep.INGESTED_SQL),
    (prep.ingest_source_table, prep.INGESTED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, duck, tables, job, sql):
    assert_same(job(spark, tables), duck, sql)


@pytest.mark.parametrize(
    "n,ratios,validate,expected",
    [
        (150, "0.75,0.125,0.125", True, {"train": 112, "val": 19, "test": 19}),
        (1500, "0.75,0.125,0.125", True, {"train": 1125, "val": 187, "test": 188}),
        (100, "0.6,0.3,0.1", True, {"train": 60, "val": 30, "test": 10}),
        (100, "0.7,0.1,0.2", True, {"train": 70, "val": 10, "test": 20}),
        (100, "0.6,0.3,0.1", False, {"train": 80, "test": 20}),
        (100, "0.7,0.3", True, {"train": 70, "test": 30}),
    ],
)
def test_split_sizes(n, ratios, validate, expected):
    import warnings

    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        parsed = spl.parse_ratios(ratios, validate)
    assert spl.split_sizes(n, parsed) == expected
    assert bool(caught) == (not validate and ratios.count(",") == 2)


@pytest.mark.parametrize("bad", ["1.0", "0.5,0.4", "1.2,-0.2", "0.5,0.5,0", "a,b"])
def test_bad_ratios(bad):
    with pytest.raises(ValueError):
        spl.parse_ratios(bad)


def test_exact_fraction_arithmetic():
    # In floats ceil(100 * (0.1 + 0.2)) is 31; the split must give 30 held out.
    sizes = spl.split_sizes(100, spl.parse_ratios("0.7,0.1,0.2"))
    assert sizes["val"] + sizes["test"] == 30
    assert spl.parse_ratios("0.7,0.1,0.2")[1] == Fraction(1, 10)


def test_split_independent_of_partitioning(spark, tables):
    accounts = spark.read.parquet(f"{tables}/accounts.parquet")
    a = {r[0]: r[1] for r in spl.assign_splits(accounts, "account_id").collect()}
    shuffled = accounts.repartition(7).orderBy(F.rand(3))
    b = {r[0]: r[1] for r in spl.assign_splits(shuffled, "account_id").collect()}
    assert a == b


def test_split_on_many_buckets(spark):
    # Enough keys to spread over several hash buckets; sizes must stay exact.
    keys = spark.range(0, 5000).withColumnRenamed("id", "k")
    out = spl.assign_splits(keys, "k", "0.6,0.3,0.1")
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 3000, "val": 1500, "test": 500}
    assert out.select("k").distinct().count() == 5000


def test_hash_split_stable_under_growth(spark):
    small = spark.range(0, 1000).withColumnRenamed("id", "k")
    large = spark.range(0, 3000).withColumnRenamed("id", "k")
    a = dict(spl.assign_hash_splits(small, "k").collect())
    b = dict(spl.assign_hash_splits(large, "k").collect())
    assert all(b[k] == v for k, v in a.items())


def test_transform_stats_shape(spark, tables):
    rows = {r["split"]: r for r in prep.transform_stats(spark, tables).collect()}
    assert set(rows) == {"train", "val", "test"}
    state = prep.fitted_transform_state(spark, tables).count()
    for r in rows.values():
        assert r["input_cols"] == 12
        assert r["output_cols"] == 12 - 1 + state + 1
        assert r["input_rows"] == r["output_rows"]


def test_ingest_rejects_unknown_type(spark):
    from lathe.sources.ingest import read_source

    with pytest.raises(ValueError, match="table, parquet, csv, delta"):
        read_source(spark, "excel", "/nowhere")


def test_ingest_overwrites(spark, tables):
    from lathe.sources.ingest import ingest_to_table
    from lathe.workspace import Workspace

    ws = Workspace.create(spark, "ingest_twice")
    path = f"{tables}/accounts.parquet"
    ingest_to_table(spark, "parquet", path, ws.table("ingested"))
    again = ingest_to_table(spark, "parquet", path, ws.table("ingested"))
    assert again.count() == spark.read.parquet(path).count()


def test_ingest_from_catalog_table(spark, tables):
    from lathe.sources.ingest import ingest_to_table
    from lathe.workspace import Workspace

    ws = Workspace.create(spark, "ingest_table")
    source = ws.table("source_accounts")
    spark.read.parquet(f"{tables}/accounts.parquet").write.format("parquet").saveAsTable(source)
    out = ingest_to_table(spark, "table", source, ws.table("ingested"))
    src = spark.table(source)
    assert out.schema == src.schema
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def test_ordered_split_divides_equal_times(spark):
    """Most keys share one time; ranges of the key divide them, and the cuts stay exact."""
    rows = spark.range(4000).select(
        ((F.col("id") * 7919) % 4000).alias("k"), F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(500).alias("at")
    )
    rows = rows.union(rows.limit(300)).union(spark.createDataFrame([(9999, None)], "k bigint, at bigint"))
    got = spl.assign_ordered_splits(rows, "k", "at", rows_per_range=100).collect()
    ordered = sorted(got, key=lambda r: (r["at"] is not None, r["at"], r["k"]))
    sizes = spl.split_sizes(4001, spl.parse_ratios("0.75,0.125,0.125"))
    assert [r["split"] for r in ordered] == [name for name, n in sizes.items() for _ in range(n)]


def test_failed_write_leaves_the_old_table(spark):
    table = Workspace.create(spark, "replace").table("staged")
    write_stage_table(spark.range(5), table)
    with pytest.raises(Exception, match="made to fail"):
        write_stage_table(spark.range(9).withColumn("id", F.expr("if(id > 7, raise_error('made to fail'), id)")), table)
    assert spark.table(table).count() == 5


def test_table_replaced_by_a_query_on_itself(spark):
    table = Workspace.create(spark, "replace").table("staged")
    write_stage_table(spark.range(5), table)
    reader = spark.table(table)
    write_stage_table(spark.table(table).where("id > 2"), table)
    assert sorted(r[0] for r in spark.table(table).collect()) == [3, 4]
    write_stage_table(spark.table(table).selectExpr("id", "id * 2 AS twice"), table)
    assert sorted(map(tuple, spark.table(table).collect())) == [(3, 6), (4, 8)]
    assert reader.count() == 5
