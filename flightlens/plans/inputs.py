"""Readers for the flight datasets used as job inputs."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.ml.features import prepare_modeling_flights
from flightlens.operators.enrichment import enrich
from flightlens.operators.populations import departed_flights, modeling_flights
from flightlens.sources.tables import read_master, read_table


def read_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all flights with all columns, enriched with states and holiday flags."""
    return enrich(read_table(spark, data_dir, "flights"), read_master(spark, data_dir))


def read_departed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flights that were not cancelled and have a known delay."""
    return departed_flights(read_table(spark, data_dir, "flights"))


def read_modeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read departed flights that were not diverted."""
    return modeling_flights(read_table(spark, data_dir, "flights"))


def read_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read enriched modeling flights with all columns, imputing missing values and adding time features."""
    return enrich(
        prepare_modeling_flights(read_table(spark, data_dir, "flights")),
        read_master(spark, data_dir),
    )
