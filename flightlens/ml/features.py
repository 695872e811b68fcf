"""Transform enriched flights into model features in two fitted steps.

*Preparation* imputes missing values, derives time features and pools rare airports. It uses no labels and is fitted on
all modeling flights. *Encoding* standardizes numeric features and assigns each category a one-hot slot, and is fitted
on training rows only.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, lit

from flightlens.columns import (
    CATEGORICAL_PREDICTORS,
    FLIGHT_MEASURES,
    IMPUTED_COLUMNS,
    NUMERIC_PREDICTORS,
    PREDICTORS,
    ROUTE_COLUMNS,
    TARGET_RANGE,
)
from flightlens.functions.delays import clipped_delay, delay_label
from flightlens.functions.values import all_not_null
from flightlens.ml.one_hot import CappedOneHot, slot_names
from flightlens.ml.stages import (
    DerivedColumns,
    MedianImputer,
    RareCodePooler,
    Standardizer,
    scaled_names,
)
from flightlens.ml.vectors import FeatureVector
from flightlens.operators.populations import has_predictors, modeling_flights
from flightlens.runtime import map_concurrently

ENCODED_COLUMNS = (
    *scaled_names(NUMERIC_PREDICTORS),
    *slot_names(CATEGORICAL_PREDICTORS),
)


def prepare_modeling_flights(flights: DataFrame) -> DataFrame:
    """Return the modeling flights with all columns, missing values imputed and time features added."""
    modeling_df = modeling_flights(flights)
    return (
        Pipeline(
            stages=[MedianImputer(inputCols=list(IMPUTED_COLUMNS)), DerivedColumns()]
        )
        .fit(modeling_df)
        .transform(modeling_df)
    )


def select_flight_measures(flights: DataFrame) -> DataFrame:
    """Select ``flight_id`` and the six measures for modeling flights with no null measures after imputation."""
    return (
        prepare_modeling_flights(flights)
        .select("flight_id", *FLIGHT_MEASURES)
        .filter(all_not_null(FLIGHT_MEASURES))
    )


def with_targets(flights: DataFrame) -> DataFrame:
    """Add the classification ``label`` and regression ``target`` columns."""
    return flights.withColumns(
        {"label": delay_label(), "target": clipped_delay(TARGET_RANGE)}
    )


def fit_preparation(flights: DataFrame) -> PipelineModel:
    """Fit median imputation and rare-airport pooling on the modeling flights."""
    modeling_df = modeling_flights(flights)
    estimators = [
        MedianImputer(inputCols=list(IMPUTED_COLUMNS)),
        RareCodePooler(inputCols=list(ROUTE_COLUMNS)),
    ]
    imputer, pooler = map_concurrently(
        flights.sparkSession, lambda estimator: estimator.fit(modeling_df), estimators
    )
    return PipelineModel([imputer, DerivedColumns(), pooler])


def build_feature_table(
    enriched_df: DataFrame, preparation: PipelineModel
) -> DataFrame:
    """Return ``flight_id``, the 24 predictors and both targets for modeling flights with all numeric predictors."""
    prepared_df = preparation.transform(modeling_flights(enriched_df)).filter(
        has_predictors()
    )
    return with_targets(prepared_df).select("flight_id", *PREDICTORS, "label", "target")


def fit_encoding(train_df: DataFrame) -> PipelineModel:
    """Fit the standardizer and one-hot encoder that add :data:`ENCODED_COLUMNS` to prepared rows."""
    estimators = [
        Standardizer(inputCols=list(NUMERIC_PREDICTORS)),
        CappedOneHot(inputCols=list(CATEGORICAL_PREDICTORS)),
    ]
    return PipelineModel(
        map_concurrently(
            train_df.sparkSession, lambda estimator: estimator.fit(train_df), estimators
        )
    )


def build_vectorizer() -> FeatureVector:
    """Build the stage that assembles the encoded columns into a Spark ML feature vector."""
    return FeatureVector(inputCols=list(ENCODED_COLUMNS))


def with_vector_parts(prepared_df: DataFrame, encoding: PipelineModel) -> DataFrame:
    """Add the feature vector as plain columns, for consumers outside Spark ML.

    ``scaled`` holds the numeric features, ``hot_slots`` the active one-hot indices and ``width`` the vector length.
    """
    _, one_hot = encoding.stages
    active_indices = []
    width = len(NUMERIC_PREDICTORS)
    for name, n_slots in one_hot.widths.items():
        active_indices.append(col(f"{name}_slot") + width)
        width += n_slots
    return encoding.transform(prepared_df).withColumns(
        {
            "scaled": array(*scaled_names(NUMERIC_PREDICTORS)),
            "hot_slots": array_compact(array(*active_indices)),
            "width": lit(width),
        }
    )
