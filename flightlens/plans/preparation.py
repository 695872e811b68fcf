"""Jobs for flight enrichment, cleaning and data quality audits."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from flightlens.columns import (
    HOLIDAY_FLAGS,
    IMPUTED_COLUMNS,
    STATE_COLUMNS,
    TIME_FEATURES,
)
from flightlens.functions.times import flight_date
from flightlens.functions.values import double_literal, long_literal
from flightlens.operators.audits import (
    count_repairs,
    build_population_funnel,
    find_unmatched_airports,
)
from flightlens.operators.enrichment import airport_positions, with_states
from flightlens.operators.holidays import holidays_for_flight_years
from flightlens.operators.populations import is_modeling, modeling_flights
from flightlens.operators.quantiles import column_quantiles
from flightlens.operators.selection import first_rows
from flightlens.plans.inputs import read_enriched, read_modeling, read_prepared
from flightlens.runtime import map_concurrently
from flightlens.sources.flight_csv import Delivery
from flightlens.sources.tables import read_master, read_table

QUICK_RUN_LIMITS = (2_000, 500_000)


def enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's date, origin and destination states, and US federal holiday flags."""
    enriched_df = read_enriched(spark, data_dir)
    return enriched_df.select(
        "flight_id", flight_date().alias("flight_date"), *STATE_COLUMNS, *HOLIDAY_FLAGS
    )


def modeling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departed, non-diverted flights with their imputed and derived columns."""
    df = read_prepared(spark, data_dir)
    return df.select(
        "flight_id",
        "tail_number",
        *IMPUTED_COLUMNS,
        "departure_delay",
        *STATE_COLUMNS,
        *HOLIDAY_FLAGS,
        *TIME_FEATURES,
    )


def airport_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one coordinate pair per airport in the master table, used to geocode route endpoints."""
    return airport_positions(read_master(spark, data_dir))


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and observed federal holidays for the years spanned by the flights, plus the following year."""
    return holidays_for_flight_years(read_table(spark, data_dir, "flights"))


def first_rows_run(
    spark: SparkSession, data_dir: str, limits: tuple[int, ...] = QUICK_RUN_LIMITS
) -> DataFrame:
    """Report row counts and imputation medians for a quick run on the first N flights, for each N in ``limits``."""
    flights = read_table(spark, data_dir, "flights")

    def summarize_first_rows(limit: int) -> DataFrame:
        limited_df = first_rows(flights, limit)
        medians = column_quantiles(modeling_flights(limited_df), IMPUTED_COLUMNS, 0.5)
        return limited_df.agg(
            long_literal(limit).alias("nrows_limit"),
            count("*").alias("rows_loaded"),
            F.max("flight_id").alias("last_flight_id"),
            count_if(is_modeling(limited_df)).alias("rows_modeling"),
            *[
                double_literal(median).alias(f"median_{name}")
                for name, median in medians.items()
            ],
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, summarize_first_rows, limits)
    )


def population_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights retained and dropped by each cleaning filter applied before modeling."""
    return build_population_funnel(read_table(spark, data_dir, "flights"))


def numeric_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed, missing and unparseable values per source file and numeric column."""
    return Delivery(read_table(spark, data_dir, "flight_lines")).coercion_audit()


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that ingestion would reject, with the reason, for reporting to the data provider."""
    return Delivery(read_table(spark, data_dir, "flight_lines")).rejected()


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count modeling flights with values that preprocessing imputes, clamps or replaces with a default."""
    return count_repairs(
        with_states(read_modeling(spark, data_dir), read_master(spark, data_dir))
    )


def unmatched_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airport codes in the flight data with missing or incomplete lookup records, and the affected flight counts."""
    flights = read_table(spark, data_dir, "flights")
    positions = read_table(spark, data_dir, "airports_geo")
    return find_unmatched_airports(flights, read_master(spark, data_dir), positions)
