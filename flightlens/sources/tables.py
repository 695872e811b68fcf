"""Readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.sources import files
from flightlens.sources.airports import read_airport_master


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a required table from ``data_dir``, such as ``flights`` or ``flight_schedule``."""
    path = get_table_path(data_dir, name)
    files.require_path(spark, path, f"{name} table")
    return spark.read.parquet(path)


def read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the optional airport master. Missing columns are null, and a missing table is treated as empty."""
    return read_airport_master(
        spark, get_table_path(data_dir, "airports"), required=["iata_code"]
    )
