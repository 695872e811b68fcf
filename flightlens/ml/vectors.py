"""Assemble encoded columns into a Spark ML feature vector: numeric features first, then one-hot indicators.

The indicators are marked as categorical so that trees evaluate every one of them, however rare, whereas split
thresholds for numeric features are estimated from a sample.
"""

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from flightlens.functions.values import named
from flightlens.ml.one_hot import get_slot_count
from flightlens.ml.stages import PersistableStage

FEATURES = "features"


def _as_nominal(index: Column, name: str, cardinality: int) -> Column:
    """Attach nominal metadata so Spark ML does not need an extra pass to determine the cardinality."""
    return index.alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": cardinality}}
    )


def _with_one_hot_vectors(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    # Map null slots to an extra last index, which the encoder drops.
    indexes = [
        _as_nominal(coalesce(name, lit(width)), f"{name}_index", width + 1)
        for name, width in widths.items()
    ]
    input_cols, output_cols = (
        [f"{name}_{suffix}" for name in widths] for suffix in ("index", "block")
    )
    indexed_df = df.select("*", *indexes)
    return (
        OneHotEncoder(inputCols=input_cols, outputCols=output_cols, dropLast=True)
        .fit(indexed_df)
        .transform(indexed_df)
    )


class FeatureVector(PersistableStage, Transformer, HasInputCols):
    """Assembles the input columns into the ``features`` vector, one-hot encoding the categorical ones."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_cols = self.getInputCols()
        widths = {
            name: width
            for name in input_cols
            if (width := get_slot_count(dataset, name))
        }
        feature_cols = [
            f"{name}_block" if name in widths else name for name in input_cols
        ]
        assembler = VectorAssembler(
            inputCols=feature_cols, outputCol=FEATURES, handleInvalid="keep"
        )
        return assembler.transform(_with_one_hot_vectors(dataset, widths)).select(
            *map(named, dataset.columns), FEATURES
        )
