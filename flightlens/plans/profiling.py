"""Jobs that profile the columns of the flights table."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators.column_profile import describe_approximately, missing_rates
from flightlens.operators.enrichment import with_defaults
from flightlens.plans.inputs import read_enriched
from flightlens.sources.reports import OutputFolder
from flightlens.sources.tables import read_table
from flightlens.study.exploration import (
    read_most_missing,
    report_columns,
    write_missing_rates,
)


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write reports with the summary statistics, mode and missing rate of each column of the enriched flights."""
    return report_columns(
        read_enriched(spark, data_dir), OutputFolder.at(spark, output_dir)
    )


def top_missing_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the missing-rate report and read back the 25 columns with the highest rates, as a dashboard would."""
    folder = OutputFolder.at(spark, output_dir)
    # Enrichment columns are never null, so using their defaults gives the same missing rates and avoids the joins.
    enriched_df = with_defaults(read_table(spark, data_dir, "flights"))
    write_missing_rates(missing_rates(enriched_df.drop("flight_id")), folder)
    return read_most_missing(folder)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single-pass profile with approximate distinct counts and quartiles, for tables too large to profile exactly."""
    return describe_approximately(
        read_table(spark, data_dir, "flights").drop("flight_id")
    )
