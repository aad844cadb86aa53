"""Preparing the training data: ingest, split and fit the feature transform.

The stage jobs write catalog tables: the ingested table, the train / val /
test split tables, and the transformed splits.  The other jobs expose one
piece of that work as a DataFrame (a split assignment, the fitted state,
an encoding), each over the accounts table of a folder of tables.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from lathe.functions.columns import nan_to_null
from lathe.operators import features as feat
from lathe.operators import splits as spl
from lathe.operators.inference_log import latest_served_features
from lathe.operators.training import fit_transform
from lathe.sources.ingest import ingest_to_table, load
from lathe.workspace import Workspace, cut_lineage, point_table, replace_table

KEY = "account_id"
LABELS = ("target", "churned")
RAW_FEATURES = ("monthly_spend", "plan_type", "tenure_months", "n_orders")


def unique_rows(df: DataFrame, key: str = KEY) -> DataFrame:
    """Repeated rows are identical in every column; keep one per key."""
    return df.dropDuplicates([key])


@dataclass
class SplitResult:
    """A split assignment, the exact sizes and the written tables."""

    assignment: DataFrame
    sizes: dict[str, int]
    tables: dict[str, str]


def split_rows(
    rows: DataFrame,
    ratios: str | Sequence[float] = "0.75,0.125,0.125",
    seed: int = 42,
    shuffle: bool = True,
    validate: bool = True,
    key: str = KEY,
    order_col: str = "updated_at",
) -> DataFrame:
    """``key, split`` for every distinct key (and ``order_col`` when not shuffled)."""
    if shuffle:
        return spl.assign_splits(rows, key, ratios, seed, validate)
    return spl.assign_ordered_splits(rows, key, order_col, ratios, validate)


def write_split_tables(
    rows: DataFrame,
    assignment: DataFrame,
    ws: Workspace,
    key: str = KEY,
    prefix: str = "",
    present: list[str] | None = None,
) -> dict[str, str]:
    """Write every split's full rows in one pass and expose each as a table.

    The rows are written once, partitioned by split; each split table is an
    external table over its partition folder.  Each run writes a folder of its own
    before the tables change over to it.
    """
    spark = rows.sparkSession
    names = [r[0] for r in assignment.select("split").distinct().collect()] if present is None else present
    joined = unique_rows(rows, key).join(assignment.select(key, "split"), key)
    base = ws.path("stage", f"{prefix}splits", uuid.uuid4().hex)
    joined.write.partitionBy("split").parquet(base)
    tables = {}
    for name in spl.SPLITS:
        table = ws.table(f"{prefix}{name}")
        if name not in names:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            continue
        point_table(spark, table, f"{base}/split={name}")
        tables[name] = table
    return tables


def split_stage(
    spark: SparkSession,
    ingested: DataFrame,
    ws: Workspace,
    ratios: str | Sequence[float] = "0.75,0.125,0.125",
    seed: int = 42,
    shuffle: bool = True,
    validate: bool = True,
    key: str = KEY,
    stable: bool = False,
) -> SplitResult:
    """Cut the ingested rows and write the split tables.

    A ``stable`` split goes by each key's own hash: its sizes are not exact, but no
    row changes sides when the source grows.
    """
    parsed = spl.parse_ratios(ratios, validate)
    if stable:
        assignment = spl.assign_hash_splits(ingested, key, parsed, seed)
    else:
        assignment = split_rows(ingested, parsed, seed, shuffle, True, key)
    path = ws.path("stage", "assignment", uuid.uuid4().hex)
    assignment.write.parquet(path)
    stored = spark.read.parquet(path)
    expected = spl.SPLITS if len(parsed) == 3 else ("train", "test")
    sizes = dict.fromkeys(expected, 0) | {r["split"]: r["count"] for r in stored.groupBy("split").count().collect()}
    tables = write_split_tables(ingested, stored, ws, key, present=[k for k, v in sizes.items() if v])
    return SplitResult(stored, sizes, tables)


def fitted_state(train: DataFrame, fill_cols: Sequence[str] = ()) -> feat.FittedState:
    return feat.fit_state(train, "monthly_spend", "plan_type", fill_cols)


def validate_transformed(outputs: dict[str, DataFrame]) -> None:
    """Fail, naming the split, when a transformed split has no rows or no columns."""
    for name, df in outputs.items():
        if df is None:
            raise ValueError(f"transform returned nothing for the {name} split")
        if not df.columns:
            raise ValueError(f"transformed {name} split has no columns")
    tagged = None
    for name, df in outputs.items():
        part = df.select(F.lit(name).alias("split"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = {r["split"]: r["count"] for r in tagged.groupBy("split").count().collect()}
    for name in outputs:
        if counts.get(name, 0) == 0:
            raise ValueError(f"transformed {name} split has no rows")


def transform_stage(
    spark: SparkSession,
    split_tables: dict[str, str],
    ws: Workspace,
    sizes: dict[str, int],
    fill_cols: Sequence[str] = (),
) -> tuple[feat.FittedState, dict[str, str]]:
    """Fit on train only, transform every split, validate, and store the results.

    The state also has the medians of ``fill_cols``, but the stored columns keep their gaps.
    The transformed tables get new names and carry the table properties
    ``data_transformed``, ``transformer`` and ``transformed_at``.
    """
    for name, size in sizes.items():
        if not size:
            raise ValueError(f"the {name} split has no rows to transform")
    train = spark.table(split_tables["train"])
    state = fitted_state(train, fill_cols)
    unfilled = replace(state, fill_medians={})
    outputs = {
        name: feat.transform_wide(spark.table(table), unfilled, naming="position")
        for name, table in split_tables.items()
    }
    validate_transformed(outputs)
    at = dt.datetime.now(dt.timezone.utc).isoformat()
    vocab = json.dumps(list(state.vocabulary)).replace("\\", "\\\\").replace("'", "\\'")

    def store(name: str) -> str:
        table = ws.table(f"{name}_transformed")
        replace_table(outputs[name], table)
        spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('data_transformed' = 'true', "
            f"'transformer' = 'AccountFeaturizer', 'transformed_at' = '{at}', "
            f"'plan_type_vocabulary' = '{vocab}')"
        )
        return table

    with ThreadPoolExecutor(len(outputs)) as pool:
        return state, dict(zip(outputs, pool.map(store, outputs)))


def fit_transform_stage(
    spark: SparkSession, transform: Estimator, split_tables: dict[str, str], ws: Workspace, inputs: Sequence[str]
) -> Transformer:
    """Fit a user's transform on train only, apply it to every split, validate and store the results.

    It sees the ``inputs`` alone: neither key nor label can enter the features.
    """
    fitted = fit_transform(transform, spark.table(split_tables["train"]).select(*inputs))
    outputs = {name: fitted.transform(spark.table(table).select(*inputs)) for name, table in split_tables.items()}
    validate_transformed(outputs)
    at = dt.datetime.now(dt.timezone.utc).isoformat()
    for name, df in outputs.items():
        table = ws.table(f"{name}_transformed")
        replace_table(df, table)
        spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('data_transformed' = 'true', "
            f"'transformer' = '{type(transform).__name__}', 'transformed_at' = '{at}')"
        )
    return fitted


# ---------------------------------------------------------------- jobs


def ingest_source_table(spark: SparkSession, tables: str) -> DataFrame:
    """Store the accounts source as the ingested stage table (overwritten each run)."""
    ws = Workspace.create(spark, "ingest")
    return ingest_to_table(spark, "parquet", f"{tables}/accounts.parquet", ws.table("ingested_data"))


def ingest_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """The accounts Parquet data as stored: every row, names and types kept."""
    from lathe.sources.ingest import read_source

    return read_source(spark, "parquet", f"{tables}/accounts.parquet")


def split_stage_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Exact seeded 0.75/0.125/0.125 split of the accounts, written as stage tables."""
    ws = Workspace.create(spark, "split")
    result = split_stage(spark, load(spark, tables, "accounts"), ws)
    return result.assignment


def split_two_way(spark: SparkSession, tables: str) -> DataFrame:
    """Train and test only: three ratios with validation off become 0.8 / 0.2."""
    ws = Workspace.create(spark, "split2")
    result = split_stage(
        spark, load(spark, tables, "accounts"), ws, "0.75,0.125,0.125", validate=False
    )
    return result.assignment


def split_ordered(spark: SparkSession, tables: str) -> DataFrame:
    """Contiguous splits in snapshot-time order."""
    ws = Workspace.create(spark, "split_ordered")
    result = split_stage(spark, load(spark, tables, "accounts"), ws, shuffle=False)
    return result.assignment.select(KEY, "updated_at", "split")


def split_hash_stable(spark: SparkSession, tables: str) -> DataFrame:
    """Each account's side from its own hash; it never moves as the table grows."""
    return spl.assign_hash_splits(load(spark, tables, "accounts"), KEY)


def _splits(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    accounts = unique_rows(load(spark, tables, "accounts"))
    assignment = spl.assign_splits(accounts, KEY)
    return accounts, accounts.join(assignment, KEY)


def fitted_transform_state(spark: SparkSession, tables: str) -> DataFrame:
    """The train median of spend and the train plan vocabulary, one row per entry."""
    _, rows = _splits(spark, tables)
    state = fitted_state(rows.where(F.col("split") == "train"))
    data = [(i, c, state.spend_median) for i, c in enumerate(state.vocabulary)] or [
        (None, None, state.spend_median)
    ]
    return spark.createDataFrame(data, "position int, category string, median double")


def flag_above_median(spark: SparkSession, tables: str) -> DataFrame:
    """Spend imputed with the train median and flagged above twice that median."""
    _, rows = _splits(spark, tables)
    state = fitted_state(rows.where(F.col("split") == "train"))
    spend = feat.imputed_spend(F.col("monthly_spend"), state)
    return rows.select(
        KEY, "split", spend.alias("monthly_spend"), feat.spend_flag(spend, state).alias("spend_is_high")
    )


def one_hot_encode(spark: SparkSession, tables: str) -> DataFrame:
    """One 0/1 indicator per account and train plan vocabulary entry (long form)."""
    _, rows = _splits(spark, tables)
    state = fitted_state(rows.where(F.col("split") == "train"))
    return feat.encode_long(rows, [KEY, "split"], "plan_type", state)


def transform_stage_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Split, fit on train, transform and store every split; long-form result."""
    ws = Workspace.create(spark, "transform")
    split = split_stage(spark, load(spark, tables, "accounts"), ws)
    state, written = transform_stage(spark, split.tables, ws, split.sizes)
    parts = []
    for name, table in split.tables.items():
        rows = spark.table(table).select(KEY, "monthly_spend", "plan_type")
        spend = feat.imputed_spend(F.col("monthly_spend"), state)
        wide = rows.select(
            KEY,
            F.lit(name).alias("split"),
            spend.alias("monthly_spend"),
            feat.spend_flag(spend, state).alias("spend_is_high"),
            "plan_type",
        )
        parts.append(
            feat.encode_long(wide, [KEY, "split", "monthly_spend", "spend_is_high"], "plan_type", state)
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _missing(df: DataFrame) -> F.Column:
    """Number of NULL or NaN cells in a row."""
    terms = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        miss = c.isNull()
        if isinstance(field.dataType, (DoubleType, FloatType)):
            miss = miss | F.isnan(c)
        terms.append(miss.cast("int"))
    return sum(terms[1:], terms[0]) if terms else F.lit(0)


def transform_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and columns before and after the transform, and missing cells after, per split."""
    accounts, rows = _splits(spark, tables)
    state = fitted_state(rows.where(F.col("split") == "train"))
    inputs = rows.drop(KEY, "target")
    input_cols = len(inputs.columns) - 1
    out = feat.transform_wide(inputs, state, naming="position")
    output_cols = len(out.columns) - 1
    per_row = out.select("split", _missing(out.drop("split")).alias("_miss"))
    agg = per_row.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_miss").cast("bigint").alias("output_missing")
    )
    names = spark.createDataFrame([(s,) for s in spl.SPLITS], "split string")
    return names.join(agg, "split", "left").select(
        "split",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("input_rows"),
        F.lit(input_cols).cast("int").alias("input_cols"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("output_rows"),
        F.lit(output_cols).cast("int").alias("output_cols"),
        F.coalesce("output_missing", F.lit(0)).cast("bigint").alias("output_missing"),
    )


def approx_train_median(spark: SparkSession, tables: str) -> DataFrame:
    """Train median of spend from a sketch with rank error at most k / 10000."""
    _, rows = _splits(spark, tables)
    v = nan_to_null(F.col("monthly_spend"))
    train = rows.where(F.col("split") == "train").select(v.alias("v")).where(F.col("v").isNotNull())
    return train.agg(
        F.count(F.lit(1)).alias("k"), F.percentile_approx("v", 0.5, 10000).alias("approx_median")
    )


def input_example(spark: SparkSession, tables: str) -> DataFrame:
    """The five train accounts with the smallest ids, raw features, label dropped.

    The rows and their schema are saved the way they are kept beside every
    trained model, and the saved rows are returned.
    """
    from lathe.operators.training import save_signature

    _, rows = _splits(spark, tables)
    ws = Workspace.create(spark, "input_example")
    save_signature(rows.where(F.col("split") == "train").select(KEY, *RAW_FEATURES), ws.path("model"))
    return spark.read.parquet(ws.path("model", "input_example"))


def sample_baseline_requests(spark: SparkSession, tables: str, seed: int = 7) -> DataFrame:
    """A seeded sample of up to 10 validation accounts, label dropped."""
    _, rows = _splits(spark, tables)
    return baseline_sample(rows.where(F.col("split") == "val"), seed)


def baseline_sample(accounts: DataFrame, seed: int = 7) -> DataFrame:
    """Up to 10 of the distinct accounts, without labels; a seed always draws the same ones."""
    from lathe.functions.columns import seeded_md5

    return accounts.select(KEY, *RAW_FEATURES).orderBy(seeded_md5(seed, KEY), KEY).limit(10)


def infer_task_type(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each candidate label means classification or regression."""
    from lathe.operators.training import task_profile

    accounts = unique_rows(load(spark, tables, "accounts"))
    return task_profile(accounts, ["target", "churned", "n_orders"])



# DuckDB SQL for the same results over the same tables.  Split sizes use
# integer arithmetic: ceil(n / 4), ceil(held / 2) and ceil(n / 5).

_KEYS = "(SELECT DISTINCT account_id FROM accounts)"
_HASH = "md5('42:' || CAST(account_id AS VARCHAR))"

SPLIT_ASSIGNMENT_SQL = f"""
WITH a AS {_KEYS},
n AS (SELECT count(*) AS n, (count(*) + 3) // 4 AS held FROM a),
z AS (SELECT n - held AS n_train, held - (held + 1) // 2 AS n_val FROM n),
r AS (SELECT account_id, row_number() OVER (ORDER BY {_HASH}, account_id) - 1 AS rk FROM a)
SELECT account_id,
       CASE WHEN rk < n_train THEN 'train' WHEN rk < n_train + n_val THEN 'val' ELSE 'test' END AS split
FROM r, z
"""

TWO_WAY_SPLIT_SQL = f"""
WITH a AS {_KEYS},
n AS (SELECT count(*) - (count(*) + 4) // 5 AS n_train FROM a),
r AS (SELECT account_id, row_number() OVER (ORDER BY {_HASH}, account_id) - 1 AS rk FROM a)
SELECT account_id, CASE WHEN rk < n_train THEN 'train' ELSE 'test' END AS split FROM r, n
"""

ORDERED_SPLIT_SQL = """
WITH a AS (SELECT DISTINCT account_id, updated_at FROM accounts),
n AS (SELECT count(*) AS n, (count(*) + 3) // 4 AS held FROM a),
z AS (SELECT n - held AS n_train, held - (held + 1) // 2 AS n_val FROM n),
r AS (SELECT account_id, updated_at, row_number() OVER (ORDER BY updated_at, account_id) - 1 AS rk FROM a)
SELECT account_id, updated_at,
       CASE WHEN rk < n_train THEN 'train' WHEN rk < n_train + n_val THEN 'val' ELSE 'test' END AS split
FROM r, z
"""

HASH_SPLIT_SQL = f"""
WITH a AS {_KEYS},
u AS (SELECT account_id,
             CAST(('0x' || substr({_HASH}, 1, 8)) AS UBIGINT) / 4294967296.0 AS u FROM a)
SELECT account_id, CASE WHEN u < 0.75 THEN 'train' WHEN u < 0.875 THEN 'val' ELSE 'test' END AS split
FROM u
"""

_SPLIT_ROWS = f"""
(SELECT r.*, s.split FROM (SELECT DISTINCT ON (account_id) * FROM accounts) r
 JOIN ({SPLIT_ASSIGNMENT_SQL}) s USING (account_id))
"""

_STATE = f"""
m AS (SELECT quantile_cont(CASE WHEN isnan(monthly_spend) THEN NULL ELSE monthly_spend END, 0.5) AS median
      FROM {_SPLIT_ROWS} WHERE split = 'train'),
v AS (SELECT DISTINCT plan_type AS category FROM {_SPLIT_ROWS}
      WHERE split = 'train' AND plan_type IS NOT NULL)
"""

FITTED_STATE_SQL = f"""
WITH {_STATE}
SELECT CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS position, category, median
FROM v, m
"""

_IMPUTED = "coalesce(CASE WHEN isnan(r.monthly_spend) THEN NULL ELSE r.monthly_spend END, m.median)"

FLAG_ABOVE_MEDIAN_SQL = f"""
WITH {_STATE}
SELECT r.account_id, r.split, {_IMPUTED} AS monthly_spend,
       CASE WHEN {_IMPUTED} > 2 * m.median THEN 1 ELSE 0 END AS spend_is_high
FROM {_SPLIT_ROWS} r, m
"""

ONE_HOT_SQL = f"""
WITH {_STATE}
SELECT r.account_id, r.split, v.category,
       CASE WHEN r.plan_type = v.category THEN 1 ELSE 0 END AS indicator
FROM {_SPLIT_ROWS} r CROSS JOIN v
"""

TRANSFORMED_LONG_SQL = f"""
WITH {_STATE}
SELECT r.account_id, r.split, {_IMPUTED} AS monthly_spend,
       CASE WHEN {_IMPUTED} > 2 * m.median THEN 1 ELSE 0 END AS spend_is_high, v.category,
       CASE WHEN r.plan_type = v.category THEN 1 ELSE 0 END AS indicator
FROM {_SPLIT_ROWS} r CROSS JOIN v CROSS JOIN m
"""

INPUT_EXAMPLE_SQL = f"""
SELECT account_id, monthly_spend, plan_type, tenure_months, n_orders
FROM {_SPLIT_ROWS} WHERE split = 'train' ORDER BY account_id LIMIT 5
"""

INGESTED_SQL = "SELECT * FROM accounts"


def training_source_from_log(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts with their features as models were last sent them, and the spend that followed.

    Training on these avoids features that were only known later.  The rows are cut by each
    account's own hash and written as the train, val and test tables.
    """
    accounts = unique_rows(load(spark, tables, "accounts").select(KEY, "updated_at", "target"))
    served = latest_served_features(
        load(spark, tables, "payload"),
        accounts,
        KEY,
        {"monthly_spend": "double", "plan_type": "string", "tenure_months": "int", "n_orders": "bigint"},
    )
    rows = cut_lineage(served.join(accounts.drop("updated_at"), KEY))
    split = split_stage(spark, rows, Workspace.create(spark, "from_log"), stable=True)
    return rows.join(split.assignment, KEY)
