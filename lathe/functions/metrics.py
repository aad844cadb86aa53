"""Model metrics as one-pass aggregates, optionally per group.

Each metric knows its direction.  ``f1_score`` is accepted as another name
for ``f1``.  Regression metrics come from one aggregation (count, sums of
absolute and squared errors, population variance of the label), so many
models or groups are scored in a single scan with map-side partial
aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Metric:
    """A metric's name, direction and task.

    A metric of one's own also has ``column``: the aggregate of a label and a
    prediction column that computes it.
    """

    name: str
    higher_is_better: bool
    task: str
    column: Callable[[Column, Column], Column] | None = None


METRICS = {
    "mae": Metric("mae", False, "regression"),
    "mse": Metric("mse", False, "regression"),
    "rmse": Metric("rmse", False, "regression"),
    "r2": Metric("r2", True, "regression"),
    "accuracy": Metric("accuracy", True, "classification"),
    "f1": Metric("f1", True, "classification"),
}
_ALIASES = {"f1_score": "f1"}


def add_metric(metric: Metric) -> None:
    """Make a metric known to searches, thresholds and promotions in this Python process."""
    known = METRICS.get(metric.name)
    if metric.column is None or (known and known.column is None):
        raise ValueError(f"metric {metric.name!r} needs an aggregate and a name that is not built in")
    METRICS[metric.name] = metric


def own_metrics(df: DataFrame, task: str, label: str, prediction: str) -> dict[str, float | None]:
    """The values of all added metrics for a task, in one pass."""
    own = [m for m in METRICS.values() if m.column and m.task == task]
    if not own:
        return {}
    row = df.agg(*[m.column(F.col(label), F.col(prediction)).cast("double").alias(m.name) for m in own]).first()
    return row.asDict()


def get_metric(name: str) -> Metric:
    """The metric of that name; an unknown name is an error listing the known ones."""
    key = _ALIASES.get(name, name)
    if key not in METRICS:
        known = ", ".join(sorted([*METRICS, *_ALIASES]))
        raise ValueError(f"unknown metric {name!r}; known metrics: {known}")
    return METRICS[key]


def is_better(metric: str, candidate: float | None, incumbent: float | None) -> bool:
    """Strictly better in the metric's direction; a missing candidate never is."""
    m = get_metric(metric)
    if candidate is None or candidate != candidate:
        return False
    if incumbent is None or incumbent != incumbent:
        return True
    return candidate > incumbent if m.higher_is_better else candidate < incumbent


def better_column(metric: str, candidate: Column, incumbent: Column) -> Column:
    """Column form of :func:`is_better`."""
    m = get_metric(metric)
    cand_ok = candidate.isNotNull() & ~F.isnan(candidate)
    inc_missing = incumbent.isNull() | F.isnan(incumbent)
    strictly = candidate > incumbent if m.higher_is_better else candidate < incumbent
    return cand_ok & (inc_missing | strictly)


def _r2(n: Column, ss_res: Column, ss_tot: Column) -> Column:
    """1 - SSres/SStot, 1 or 0 for a constant label, NULL under 2 rows."""
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(ss_tot == 0, F.when(ss_res == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - ss_res / ss_tot)
    )


def regression_metrics(
    df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """``group..., n, mae, mse, rmse, r2`` over the rows of each group."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    err = y - p
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.abs(err)).alias("_abs"),
        F.sum(err * err).alias("_sq"),
        F.var_pop(y).alias("_var"),
    )
    n = F.col("n")
    mse = F.try_divide(F.col("_sq"), n)
    return agg.select(
        *group_cols,
        "n",
        F.try_divide(F.col("_abs"), n).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        _r2(n, F.col("_sq"), F.col("_var") * n).alias("r2"),
    )


def binary_classification_metrics(
    df: DataFrame,
    label: str,
    prediction: str,
    group_cols: Sequence[str] = (),
    positive: int = 1,
) -> DataFrame:
    """``group..., n, accuracy, tp, fp, fn, f1`` with ``positive`` as the positive class."""
    y = F.col(label)
    p = F.col(prediction)
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == p).alias("_eq"),
        F.count_if((y == positive) & (p == positive)).alias("tp"),
        F.count_if((y != positive) & (p == positive)).alias("fp"),
        F.count_if((y == positive) & (p != positive)).alias("fn"),
    )
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return agg.select(
        *group_cols,
        "n",
        F.try_divide(F.col("_eq").cast("double"), F.col("n")).alias("accuracy"),
        "tp",
        "fp",
        "fn",
        F.when(denom == 0, F.lit(0.0)).otherwise(2 * F.col("tp") / denom).alias("f1"),
    )


def macro_f1(
    df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """``group..., n_classes, macro_f1`` over every class seen in labels or predictions.

    The rows are first reduced to a confusion table (one row per group,
    label and prediction), so the per-class work is tiny whatever the data
    size.  A class that is never predicted, or never true, scores 0.
    """
    g = list(group_cols)
    cm = df.groupBy(*g, F.col(label).alias("_y"), F.col(prediction).alias("_p")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    by_label = cm.groupBy(*g, F.col("_y").alias("_class")).agg(
        F.sum("_c").alias("_n_true"),
        F.sum(F.when(F.col("_y") == F.col("_p"), F.col("_c")).otherwise(0)).alias("_tp"),
    )
    by_pred = cm.groupBy(*g, F.col("_p").alias("_class")).agg(F.sum("_c").alias("_n_pred"))
    per_class = by_label.join(by_pred, [*g, "_class"], "full_outer").select(
        *g,
        "_class",
        F.coalesce("_tp", F.lit(0)).alias("_tp"),
        (F.coalesce("_n_true", F.lit(0)) + F.coalesce("_n_pred", F.lit(0))).alias("_den"),
    )
    f1 = F.when(F.col("_den") == 0, F.lit(0.0)).otherwise(2 * F.col("_tp") / F.col("_den"))
    return per_class.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n_classes"), F.avg(f1).alias("macro_f1")
    )


def metrics_long(wide: DataFrame, names: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot metric columns to ``group..., metric, value, n``."""
    return wide.unpivot(
        [*group_cols, "n"], list(names), "metric", "value"
    ).select(*group_cols, "metric", F.col("value").cast("double").alias("value"), "n")
