"""Final pipeline stages that convert ``score`` to prediction columns, and scoring of scheduled flights."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from flightlens.functions.delays import predicted_class
from flightlens.ml.stages import PersistableStage
from flightlens.operators.enrichment import enrich
from flightlens.operators.populations import has_predictors


def delay_probability(scored_df: DataFrame) -> Column:
    """Return the probability of class 1 from ``score``, which may be a scalar or a vector of class probabilities."""
    is_vector = isinstance(scored_df.schema["score"].dataType, VectorUDT)
    return vector_to_array(col("score"))[1] if is_vector else col("score")


class DelayClassificationOutput(PersistableStage, Transformer):
    """Adds ``probability`` and ``prediction``. If predictors are missing, both are null and ``is_scored`` is false."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        is_scored = has_predictors()
        output_cols = {
            "is_scored": is_scored,
            "probability": when(is_scored, delay_probability(dataset)),
        }
        return dataset.withColumns(output_cols).withColumn(
            "prediction", predicted_class()
        )


class DelayRegressionOutput(PersistableStage, Transformer):
    """Adds ``prediction`` in minutes. If predictors are missing, it is null and ``is_scored`` is false."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        is_scored = has_predictors()
        return dataset.withColumns(
            {"is_scored": is_scored, "prediction": when(is_scored, col("score"))}
        )


def deduplicate_schedule(schedule: DataFrame) -> DataFrame:
    """Deduplicate flights by ``schedule_id``. Rows with the same ID are identical, so any one can be kept."""
    return schedule.dropDuplicates(["schedule_id"])


def score_scheduled_flights(
    schedule: DataFrame, airports: DataFrame | None, model: PipelineModel
) -> DataFrame:
    """Score a batch or streaming DataFrame of raw scheduled flights with a saved classifier or regressor."""
    scored_df = model.transform(enrich(deduplicate_schedule(schedule), airports))
    output_cols = [
        name for name in ("probability", "prediction") if name in scored_df.columns
    ]
    return scored_df.select("schedule_id", "is_scored", *output_cols)
