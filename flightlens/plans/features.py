"""Feature engineering jobs for historical and scheduled flights."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flightlens.columns import FLIGHT_MEASURES, PREDICTORS, ROUTE_COLUMNS
from flightlens.ml.features import (
    build_feature_table,
    fit_encoding,
    fit_preparation,
    select_flight_measures,
    with_vector_parts,
)
from flightlens.ml.one_hot import CappedOneHot
from flightlens.ml.scoring import deduplicate_schedule
from flightlens.ml.stages import TOP_AIRPORTS, scaled_names, standardize
from flightlens.operators.audits import compute_code_drift
from flightlens.operators.enrichment import enrich
from flightlens.operators.frequencies import code_frequencies, top_codes
from flightlens.operators.populations import has_predictors
from flightlens.plans.inputs import read_enriched, read_modeling
from flightlens.runtime import checkpoint
from flightlens.sources.tables import read_master, read_table


def _prepared_schedule(
    spark: SparkSession, data_dir: str, preprocessor: PipelineModel
) -> DataFrame:
    schedule_df = enrich(
        deduplicate_schedule(read_table(spark, data_dir, "flight_schedule")),
        read_master(spark, data_dir),
    )
    return preprocessor.transform(schedule_df).filter(has_predictors())


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 24 pre-departure features, with rare airports grouped, plus the class label and regression target."""
    return build_feature_table(
        read_enriched(spark, data_dir),
        fit_preparation(read_table(spark, data_dir, "flights")),
    )


def schedule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for scheduled flights using the medians and top airports fitted on historical flights."""
    preprocessor = fit_preparation(read_table(spark, data_dir, "flights"))
    return _prepared_schedule(spark, data_dir, preprocessor).select(
        "schedule_id", *PREDICTORS
    )


def schedule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure airline and airport distribution drift between the training data and the schedule as a retraining signal."""
    schedule_df = deduplicate_schedule(read_table(spark, data_dir, "flight_schedule"))
    return compute_code_drift(
        read_modeling(spark, data_dir), schedule_df, ["airline", *ROUTE_COLUMNS]
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent origin and destination codes kept as model categories, with their share of flights."""
    frequencies = checkpoint(
        code_frequencies(read_modeling(spark, data_dir), ROUTE_COLUMNS)
    )
    totals = frequencies.groupBy("column_name").agg(F.sum("n").alias("total"))
    return (
        top_codes(frequencies.dropna(), TOP_AIRPORTS)
        .join(totals, "column_name")
        .select(
            "column_name",
            col("value").alias("code"),
            "n",
            "place",
            (col("n") / col("total")).alias("share"),
        )
    )


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the six flight measures to zero mean and unit population standard deviation."""
    measures = select_flight_measures(read_table(spark, data_dir, "flights"))
    return standardize(measures, FLIGHT_MEASURES).select(
        "flight_id", *scaled_names(FLIGHT_MEASURES)
    )


def one_hot_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hot indices for each scheduled flight's airline and airports, fitted on raw historical codes."""
    encoder = CappedOneHot(inputCols=["airline", *ROUTE_COLUMNS]).fit(
        read_modeling(spark, data_dir)
    )
    return encoder.transform(
        deduplicate_schedule(read_table(spark, data_dir, "flight_schedule"))
    ).select(
        "schedule_id",
        "airline_slot",
        col("origin_airport_slot").alias("origin_slot"),
        col("destination_airport_slot").alias("destination_slot"),
        lit(sum(encoder.widths.values())).alias("width"),
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each scheduled flight's feature vector, with scaling and encoding fitted on historical flights."""
    preprocessor = fit_preparation(read_table(spark, data_dir, "flights"))
    encoder = fit_encoding(
        build_feature_table(read_enriched(spark, data_dir), preprocessor)
    )
    vectors = with_vector_parts(
        _prepared_schedule(spark, data_dir, preprocessor), encoder
    )
    return vectors.select("schedule_id", "scaled", "hot_slots", "width")
