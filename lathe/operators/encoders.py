"""Feature stages and a closed-form model whose fitted state is a small table or a constant.

They are ``pyspark.ml`` Estimators, so they run in any ``Pipeline`` and are saved
with it.  State that has a row per category stays a table: it is written beside
the model and joined when scoring, so its size is not bound by the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.functions.columns import nan_to_null
from lathe.operators.features import train_medians
from lathe.workspace import cut_lineage


class _Columns(Params):
    inputCol = Param(Params._dummy(), "inputCol", "column of categories", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "column added", typeConverter=TypeConverters.toString)
    unseen = Param(Params._dummy(), "unseen", "value of categories without a row", typeConverter=TypeConverters.toFloat)


class _TableWriter(MLWriter):
    def __init__(self, instance: TableLookup) -> None:
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.instance.table.write.parquet(f"{path}/table")


class _TableReader(MLReader):
    def load(self, path: str) -> TableLookup:
        spark = SparkSession.active()
        model = TableLookup(spark.read.parquet(f"{path}/table"))
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class TableLookup(Model, _Columns, MLReadable, MLWritable):
    """Adds each category's value from a table of ``category`` and ``value``; NULL is a category too."""

    def __init__(self, table: DataFrame) -> None:
        super().__init__()
        self.table = table

    def _transform(self, dataset: DataFrame) -> DataFrame:
        known = self.table.select(F.col("category").alias("_category"), F.col("value").alias("_value"))
        met = F.col(self.getOrDefault(self.inputCol)).cast("string").eqNullSafe(F.col("_category"))
        value = F.coalesce("_value", F.lit(self.getOrDefault(self.unseen)))
        joined = dataset.join(known, met, "left")
        return joined.withColumn(self.getOrDefault(self.outputCol), value).drop("_category", "_value")

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader()


class FrequencyEncoder(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces a category by its share of the rows fitted on; unseen categories get 0."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None) -> None:
        super().__init__()
        self._setDefault(unseen=0.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> TableLookup:
        counts = dataset.groupBy(F.col(self.getOrDefault(self.inputCol)).cast("string").alias("category")).count()
        total = dataset.count()
        return self._copyValues(TableLookup(cut_lineage(counts.select("category", (F.col("count") / total).alias("value")))))


class GroupMeanRegressor(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts a category's mean label, drawn towards the mean of all rows.

    With ``weight`` m, a category with n rows that sum to s gets ``(s + m * mean) / (n + m)``;
    with an infinite weight, and for unseen categories, that is the overall mean.
    """

    weight = Param(Params._dummy(), "weight", "rows that the overall mean counts for", typeConverter=TypeConverters.toFloat)
    labelCol = Param(Params._dummy(), "labelCol", "label column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(
        self, *, inputCol: str | None = None, weight: float = 0.0, labelCol: str = "label", outputCol: str = "prediction"
    ) -> None:
        super().__init__()
        self._setDefault(weight=0.0, labelCol="label", outputCol="prediction")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> TableLookup:
        label, m = F.col(self.getOrDefault(self.labelCol)), self.getOrDefault(self.weight)
        sums = cut_lineage(
            dataset.where(label.isNotNull())
            .groupBy(F.col(self.getOrDefault(self.inputCol)).cast("string").alias("category"))
            .agg(F.sum(label).alias("s"), F.count(label).alias("n"))
        )
        mean = sums.agg(F.sum("s") / F.sum("n")).first()[0]
        value = F.lit(mean) if m == float("inf") else (F.col("s") + m * mean) / (F.col("n") + m)
        table = sums.select("category", value.alias("value"))
        return self._copyValues(TableLookup(table), {self.unseen: mean})


class MedianFiller(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Copies numeric columns to ``{prefix}{column}`` with NULL and NaN filled by exact medians."""

    columns = Param(Params._dummy(), "columns", "numeric columns", typeConverter=TypeConverters.toListString)
    prefix = Param(Params._dummy(), "prefix", "prefix of the new columns", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, columns: Sequence[str] = (), prefix: str = "f_") -> None:
        super().__init__()
        self._setDefault(columns=[], prefix="f_")
        self._set(**self._input_kwargs)

    @property
    def output_columns(self) -> list[str]:
        return [self.getOrDefault(self.prefix) + c for c in self.getOrDefault(self.columns)]

    def _fit(self, dataset: DataFrame) -> Transformer:
        columns = self.getOrDefault(self.columns)
        numbers = dataset.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
        medians = train_medians(numbers, columns)
        filled = [
            f"coalesce(nullif(cast(`{c}` as double), double('NaN')), {'null' if median is None else f'{median!r}D'}) as `{out}`"
            for (c, median), out in zip(medians.items(), self.output_columns)
        ]
        return SQLTransformer(statement=f"select *, {', '.join(filled)} from __THIS__")
