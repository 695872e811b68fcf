"""Preprocessing pipeline stages for flight data, saved together with the downstream model.

Spark's built-in equivalents give different results: ``Imputer`` uses an approximate median without interpolation, and
``StandardScaler`` divides by the sample standard deviation.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, stddev_pop, when

from flightlens.columns import OTHER
from flightlens.functions.times import time_features
from flightlens.functions.values import double_literal, nan_to_null
from flightlens.operators.enrichment import fill_tail_numbers, with_defaults
from flightlens.operators.frequencies import code_frequencies, top_codes
from flightlens.operators.quantiles import column_quantiles
from flightlens.sources import files

TOP_AIRPORTS = 45

# A standard deviation this small relative to the mean is floating-point error, e.g. sin(0) versus sin(2 pi).
CONSTANT_TOLERANCE = 1e-14


class StageWriter(DefaultParamsWriter):
    """Saves a stage's params in the standard Spark ML layout, writing directly to avoid a job of Python tasks."""

    def saveImpl(self, path: str) -> None:
        metadata = self._get_metadata_to_save(self.instance, self.sparkSession)
        files.write_text(self.sparkSession, f"{path}/metadata/part-00000", metadata)


class PersistableStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages whose settings and fitted state are all params, passed by keyword and saved as JSON."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def write(self) -> StageWriter:
        return StageWriter(self)


class MedianImputerModel(PersistableStage, Model):
    """Imputes null and NaN values with the fitted medians."""

    medians = Param(
        Params._dummy(),
        "medians",
        "fill value by column; null for a column that had no values",
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: coalesce(
                    nan_to_null(col(name).try_cast("double")), double_literal(median)
                )
                for name, median in self.getOrDefault(self.medians).items()
            }
        )


class MedianImputer(PersistableStage, Estimator, HasInputCols):
    """Computes the exact median of each input column present in the dataset."""

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        names = [name for name in self.getInputCols() if name in dataset.columns]
        numeric_df = dataset.select(
            *[col(name).try_cast("double").alias(name) for name in names]
        )
        return MedianImputerModel(
            medians=column_quantiles(numeric_df, names, 0.5) if names else {}
        )


class DerivedColumns(PersistableStage, Transformer):
    """Stateless transformer that adds time features and defaults for optional inputs."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_tail_numbers(with_defaults(dataset)).withColumns(time_features())


class RareCodePoolerModel(PersistableStage, Model):
    """Replaces codes outside the fitted vocabulary, including null and unseen values, with ``__OTHER__``."""

    kept = Param(Params._dummy(), "kept", "the codes that keep their name, by column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: when(col(name).isin(codes), col(name)).otherwise(OTHER)
                for name, codes in self.getOrDefault(self.kept).items()
            }
        )


class RareCodePooler(PersistableStage, Estimator, HasInputCols):
    """Learns the ``topN`` most frequent non-null codes of each input column."""

    topN = Param(
        Params._dummy(), "topN", "how many codes keep their name in each column"
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(topN=TOP_AIRPORTS)

    def _fit(self, dataset: DataFrame) -> RareCodePoolerModel:
        names = self.getInputCols()
        top_rows = top_codes(
            code_frequencies(dataset, names).dropna(), self.getOrDefault(self.topN)
        ).collect()
        frequent_codes = {
            name: sorted(row.value for row in top_rows if row.column_name == name)
            for name in names
        }
        return RareCodePoolerModel(kept=frequent_codes)


def scaled_names(names: Sequence[str]) -> list[str]:
    """Return the output column names of :class:`Standardizer`."""
    return [f"z_{name}" for name in names]


class StandardizerModel(PersistableStage, Model):
    """Adds ``z_<column>``, the z-score computed from the fitted mean and standard deviation."""

    scales = Param(Params._dummy(), "scales", "mean and deviation by column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scales = self.getOrDefault(self.scales)
        z_scores = [
            (col(name) - double_literal(mean)) / stddev
            for name, (mean, stddev) in scales.items()
        ]
        return dataset.withColumns(dict(zip(scaled_names(scales), z_scores)))


class Standardizer(PersistableStage, Estimator, HasInputCols):
    """Computes column means and population standard deviations in one pass. Constant columns are only centered."""

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        names = self.getInputCols()
        scales = dict(
            zip(
                names,
                dataset.agg(
                    *[array(avg(name), stddev_pop(name)) for name in names]
                ).first(),
            )
        )
        for name, (mean, stddev) in scales.items():
            if mean is None or stddev <= CONSTANT_TOLERANCE * max(1.0, abs(mean)):
                # Center a constant column on an observed value to get exactly 0; the mean may have rounding error.
                first_row = dataset.select(name).dropna().first()
                scales[name] = [first_row[0] if first_row else None, 1.0]
        return StandardizerModel(scales=scales)


def standardize(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a standardized ``z_<column>`` for each named column, using statistics computed from ``df``."""
    return Standardizer(inputCols=list(names)).fit(df).transform(df)
