"""Fitted preprocessing stages that MLlib's built-ins get subtly wrong here.

* ``MedianImputer`` fills numeric gaps with the exact, interpolated training
  median (MLlib's ``Imputer`` returns a lower middle value, rejects strings
  and fails on empty columns).  NaN counts as missing.
* ``ModeImputer`` fills text gaps with the most frequent training value, the
  smallest by code point on ties.
* ``CenteredRobustScaler`` maps x to (x - median) / (q75 - q25) and divides by
  1 when the range is zero, so rare non-zero values keep their distance
  (MLlib's ``RobustScaler`` does not centre by default and zeroes them).

Each statistic is one aggregate over the training table; scoring applies the
stored numbers as column expressions and never refits.  Fitted models save
and load with their pipeline.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.cleaning import nan_to_null
from wearline.operators.quantiles import exact_quantiles, filled_quantiles, quantiles_after_fill


class _HasStats(Params):
    stats = Param(Params._dummy(), "stats", "fitted statistics per input column",
                  typeConverter=TypeConverters.toListFloat)
    labels = Param(Params._dummy(), "labels", "fitted text values per input column",
                   typeConverter=TypeConverters.toListString)
    approx = Param(Params._dummy(), "approx", "use percentile_approx instead of exact quantiles",
                   typeConverter=TypeConverters.toBoolean)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(stats=[], labels=[], approx=False)


def _quantiles(df: DataFrame, cols: list[str], probs: list[float], approx: bool) -> dict[str, list]:
    """Per column, the given quantiles of its non-missing values.

    Exact by default (distributed selection, linear interpolation); with
    ``approx`` one pass of a quantile sketch with relative rank error 1e-4.
    """
    if not cols:
        return {}
    if not approx:
        return exact_quantiles(df, cols, probs)
    aggs = [F.percentile_approx(nan_to_null(c), probs, 10_000).alias(c) for c in cols]
    row = df.agg(*aggs).first()
    return {c: (row[c] if row is not None else None) for c in cols}


class MedianImputer(Estimator, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    """Fill NULL and NaN in numeric columns with the training median."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, approx: bool = False) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        cols = self.getInputCols()
        q = _quantiles(dataset, cols, [0.5], self.getOrDefault("approx"))
        kept = [c for c in cols if q[c] is not None and q[c][0] is not None]
        return MedianImputerModel(inputCols=kept, stats=[float(q[c][0]) for c in kept])


class MedianImputerModel(Model, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, stats: list[float] | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def medians(self) -> dict[str, float]:
        return dict(zip(self.getInputCols(), self.getOrDefault("stats")))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({c: F.coalesce(nan_to_null(c), F.lit(m)) for c, m in self.medians().items()})


def most_frequent(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, mode, count) per column with a value; ties to the smallest value.

    The columns are unpivoted into (column, value) pairs and counted with a
    map-side combined aggregate, so one pass serves every column.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in cols]))
    counts = (df.select(pairs.alias("p")).where(F.col("p.value").isNotNull())
              .groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("count")))
    top = counts.groupBy("column_name").agg(
        F.min_by(F.struct(F.col("value"), F.col("count")),
                 F.struct(-F.col("count"), F.col("value"))).alias("m"))
    return top.select("column_name", F.col("m.value").alias("mode"), F.col("m.count").alias("count"))


class ModeImputer(Estimator, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    """Fill NULL text with the most frequent training value."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ModeImputerModel":
        cols = self.getInputCols()
        modes = {r["column_name"]: r["mode"] for r in most_frequent(dataset, cols).collect()} if cols else {}
        kept = [c for c in cols if c in modes]
        return ModeImputerModel(inputCols=kept, labels=[modes[c] for c in kept])


class ModeImputerModel(Model, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, labels: list[str] | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def modes(self) -> dict[str, str]:
        return dict(zip(self.getInputCols(), self.getOrDefault("labels")))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({c: F.coalesce(F.col(c), F.lit(m)) for c, m in self.modes().items()})


def _scaling(q25: float, median: float, q75: float) -> list[float]:
    """Median, quartiles and divisor of one column."""
    return [median, q25, q75, (q75 - q25) if q75 != q25 else 1.0]


class CenteredRobustScaler(Estimator, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    """(x - median) / (q75 - q25), fitted on already imputed training columns."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, approx: bool = False) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CenteredRobustScalerModel":
        cols = self.getInputCols()
        q = _quantiles(dataset, cols, [0.25, 0.5, 0.75], self.getOrDefault("approx"))
        kept = [c for c in cols if q[c] is not None and q[c][1] is not None]
        return CenteredRobustScalerModel(inputCols=kept, stats=[float(x) for c in kept for x in _scaling(*q[c])])


class CenteredRobustScalerModel(Model, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, stats: list[float] | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def statistics(self) -> dict[str, tuple[float, float, float, float]]:
        s = self.getOrDefault("stats")
        return {c: tuple(s[4 * i: 4 * i + 4]) for i, c in enumerate(self.getInputCols())}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({
            c: (F.col(c).cast("double") - F.lit(med)) / F.lit(scale)
            for c, (med, _q25, _q75, scale) in self.statistics().items()})


class MedianFillAndScale(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Median fill and robust scaling as two fitted stages, from one search over the training table."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        found = filled_quantiles(dataset, self.getInputCols(), [0.25, 0.5, 0.75])
        kept = [c for c in self.getInputCols() if c in found]
        return PipelineModel([
            MedianImputerModel(inputCols=kept, stats=[found[c][0] for c in kept]),
            CenteredRobustScalerModel(inputCols=kept, stats=[x for c in kept for x in _scaling(*found[c][1])])])


class FillAndScale(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fill with the median, mean or most frequent value, then scale by the distance between two percentiles."""

    strategy = Param(Params._dummy(), "strategy", "median, mean or most_frequent", typeConverter=TypeConverters.toString)
    quantileRange = Param(Params._dummy(), "quantileRange", "lower and upper percentile of the scale", typeConverter=TypeConverters.toListFloat)
    scale = Param(Params._dummy(), "scale", "whether to scale after filling", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, strategy: str = "median", quantileRange: list[float] | None = None,
                 scale: bool = True) -> None:
        super().__init__()
        self._setDefault(quantileRange=[25.0, 75.0])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        strategy, (low, high) = self.getOrDefault("strategy"), self.getOrDefault("quantileRange")
        found = quantiles_after_fill(dataset, self.getInputCols(), [strategy], [low / 100, 0.5, high / 100])
        kept = [c for c in self.getInputCols() if (strategy, c) in found]
        stages = [MedianImputerModel(inputCols=kept, stats=[found[strategy, c][0] for c in kept])]
        if self.getOrDefault("scale"):
            stages.append(CenteredRobustScalerModel(inputCols=kept, stats=[x for c in kept for x in _scaling(*found[strategy, c][1])]))
        return PipelineModel(stages)
