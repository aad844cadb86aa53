"""The account feature transform, fitted on train only.

Fitted state is small: the exact train median of the spend column (NaN
counts as missing), the exact train medians of other numeric columns to
fill, and the sorted vocabulary of the plan column.  Applying it is one
projection of built-in expressions:

* spend = its value, or the train median when NULL or NaN;
* ``spend_is_high`` = 1 when that value is strictly above twice the median;
* one 0/1 indicator per vocabulary entry, compared exactly (NULL and unseen
  plans give all zeros);
* other numeric columns with NULL and NaN filled by their train medians.

:class:`AccountFeaturizer` is a ``pyspark.ml`` Estimator, so the transform
saves and loads inside a ``PipelineModel`` with the model it feeds.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.functions.columns import nan_to_null
from lathe.operators.quantiles import exact_percentiles


@dataclass(frozen=True)
class FittedState:
    """What the transform learns from train."""

    spend_median: float | None
    vocabulary: tuple[str, ...]
    fill_medians: dict[str, float | None] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(
            {
                "spend_median": self.spend_median,
                "vocabulary": list(self.vocabulary),
                "fill_medians": self.fill_medians,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> FittedState:
        d = json.loads(text)
        return cls(d["spend_median"], tuple(d["vocabulary"]), dict(d["fill_medians"]))


def train_medians(train: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact medians of several numeric columns in one distributed pass pair."""
    if not columns:
        return {}
    stacked = train.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        ).alias("_s")
    ).select("_s.column", "_s.value")
    rows = exact_percentiles(stacked, "value", [0.5], ["median"], ["column"]).collect()
    found = {r["column"]: r["median"] for r in rows}
    return {c: found.get(c) for c in columns}


def vocabulary(train: DataFrame, column: str) -> tuple[str, ...]:
    """Distinct non-NULL values in code-point order.

    The vocabulary is part of the model, so it reaches the driver, as the
    model's own weights or trees do.
    """
    values = (
        train.select(F.col(column).cast("string").alias("v"))
        .where(F.col("v").isNotNull())
        .distinct()
        .orderBy("v")
        .collect()
    )
    return tuple(r["v"] for r in values)


def fit_state(
    train: DataFrame,
    spend_col: str = "monthly_spend",
    plan_col: str = "plan_type",
    fill_cols: Sequence[str] = (),
) -> FittedState:
    """Fit the transform's state on the train rows only."""
    with ThreadPoolExecutor(1) as pool:
        plans = pool.submit(vocabulary, train, plan_col)
        medians = train_medians(train, [spend_col, *fill_cols])
    return FittedState(
        spend_median=medians[spend_col],
        vocabulary=plans.result(),
        fill_medians={c: medians[c] for c in fill_cols},
    )


def imputed_spend(spend: Column, state: FittedState) -> Column:
    median = F.lit(state.spend_median).cast("double")
    return F.coalesce(nan_to_null(spend.cast("double")), median)


def spend_flag(imputed: Column, state: FittedState) -> Column:
    median = F.lit(state.spend_median).cast("double")
    return F.when(imputed > 2 * median, F.lit(1)).otherwise(F.lit(0))


def indicator(plan: Column, category: str) -> Column:
    return F.when(plan == F.lit(category), F.lit(1)).otherwise(F.lit(0))


def encode_long(
    df: DataFrame, key_cols: Sequence[str], plan_col: str, state: FittedState
) -> DataFrame:
    """One row per input row and vocabulary entry: keys, ``category``, ``indicator``.

    The vocabulary is one literal, so this is a projection plus a generator
    with no shuffle.
    """
    vocab = F.from_json(F.lit(json.dumps(state.vocabulary)), "array<string>")
    return df.select(*key_cols, F.col(plan_col).alias("_plan"), F.explode(vocab).alias("category")).select(
        *key_cols,
        "category",
        F.when(F.col("_plan") == F.col("category"), F.lit(1)).otherwise(F.lit(0)).alias("indicator"),
    )


def transform_wide(
    df: DataFrame,
    state: FittedState,
    spend_col: str = "monthly_spend",
    plan_col: str = "plan_type",
    flag_col: str = "spend_is_high",
    naming: str = "category",
) -> DataFrame:
    """Spend imputed, the plan column replaced by one indicator column per
    vocabulary entry, and the flag added.

    With ``naming="category"`` indicators are named ``{plan_col}_{category}``
    (names may hold dots or spaces, and two may differ only in case, which a
    case-insensitive catalog cannot store); ``naming="position"`` names them
    ``{plan_col}_{i}`` by vocabulary position instead.
    """
    out = []
    for name in df.columns:
        if name == spend_col:
            out.append(imputed_spend(F.col(name), state).alias(name))
        elif name == plan_col:
            plan = F.col(name)
            out.extend(
                indicator(plan, c).alias(f"{plan_col}_{c if naming == 'category' else i}")
                for i, c in enumerate(state.vocabulary)
            )
        elif name in state.fill_medians:
            out.append(
                F.coalesce(nan_to_null(F.col(name).cast("double")), F.lit(state.fill_medians[name]))
                .alias(name)
            )
        else:
            out.append(F.col(name))
    result = df.select(*out)
    return result.withColumn(flag_col, spend_flag(F.col(spend_col), state))


class _FeaturizerParams(Params):
    spendCol = Param(Params._dummy(), "spendCol", "numeric column imputed and flagged",
                     typeConverter=TypeConverters.toString)
    planCol = Param(Params._dummy(), "planCol", "categorical column encoded",
                    typeConverter=TypeConverters.toString)
    fillCols = Param(Params._dummy(), "fillCols", "numeric columns filled with train medians",
                     typeConverter=TypeConverters.toListString)
    outputPrefix = Param(Params._dummy(), "outputPrefix", "prefix of the output columns",
                         typeConverter=TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(spendCol="monthly_spend", planCol="plan_type", fillCols=[],
                         outputPrefix="f_")

    def feature_columns(self, state: FittedState) -> list[str]:
        prefix = self.getOrDefault(self.outputPrefix)
        return (
            [f"{prefix}spend", f"{prefix}spend_is_high"]
            + ([f"{prefix}plan"] if state.vocabulary else [])
            + [f"{prefix}fill_{i}" for i in range(len(self.getOrDefault(self.fillCols)))]
        )


class AccountFeaturizer(Estimator, _FeaturizerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator: learns :class:`FittedState` from the frame it is fitted on."""

    @keyword_only
    def __init__(self, *, spendCol: str = "monthly_spend", planCol: str = "plan_type",
                 fillCols: Sequence[str] = (), outputPrefix: str = "f_") -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> AccountFeaturizerModel:
        return self.fitted(
            fit_state(
                dataset,
                self.getOrDefault(self.spendCol),
                self.getOrDefault(self.planCol),
                self.getOrDefault(self.fillCols),
            )
        )

    def fitted(self, state: FittedState) -> AccountFeaturizerModel:
        """The transform with what was learnt before; it needs a median for each of ``fillCols``."""
        model = AccountFeaturizerModel(state=state.to_json())
        return self._copyValues(model)


class AccountFeaturizerModel(Model, _FeaturizerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted transform: appends feature columns named ``{prefix}…``.

    All are numbers but ``{prefix}plan``, a sparse vector with one place per
    vocabulary entry, so thousands of plans cost no more columns than two.
    """

    stateJson = Param(Params._dummy(), "stateJson", "fitted state as JSON",
                      typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, state: str | None = None) -> None:
        super().__init__()
        if state is not None:
            self._set(stateJson=state)

    @property
    def state(self) -> FittedState:
        return FittedState.from_json(self.getOrDefault(self.stateJson))

    @property
    def output_columns(self) -> list[str]:
        return self.feature_columns(self.state)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = self.state
        names = self.feature_columns(state)
        spend = imputed_spend(F.col(self.getOrDefault(self.spendCol)), state)
        values = [spend, spend_flag(spend, state).cast("double")]
        if state.vocabulary:
            dataset = self._with_plan_vector(dataset, state)
            values.append(F.col("_plan_vector"))
        for c in self.getOrDefault(self.fillCols):
            median = F.lit(state.fill_medians.get(c)).cast("double")
            values.append(F.coalesce(nan_to_null(F.col(c).cast("double")), median))
        return dataset.select("*", *[v.alias(n) for v, n in zip(values, names)]).drop("_plan_vector")

    def _with_plan_vector(self, dataset: DataFrame, state: FittedState) -> DataFrame:
        """Adds the one-hot vector; NULL and unseen plans are all zeros."""
        positions = StringIndexerModel.from_labels(
            list(state.vocabulary), self.getOrDefault(self.planCol), "_plan_position", handleInvalid="keep"
        ).transform(dataset)
        encoder = OneHotEncoder(inputCols=["_plan_position"], outputCols=["_plan_vector"])
        return encoder.fit(positions).transform(positions).drop("_plan_position")
