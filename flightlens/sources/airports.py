"""Readers for the airport master and map position lookups, stored as CSV with a header row or as Parquet."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from flightlens.functions.values import nan_to_null
from flightlens.sources import files
from flightlens.sources.reports import CSV_OPTIONS

MASTER_TYPES = {
    "iata_code": StringType(),
    "row_id": LongType(),
    "airport": StringType(),
    "city": StringType(),
    "state": StringType(),
    "country": StringType(),
    "latitude": DoubleType(),
    "longitude": DoubleType(),
}
POSITION_TYPES = {"iata": StringType(), "lat": DoubleType(), "lon": DoubleType()}


def _read_lookup(
    spark: SparkSession, path: str, types: Mapping[str, DataType], **csv_options: str
) -> DataFrame:
    """Read a lookup and lowercase its column names. CSV columns are typed by name, and empty fields are null."""
    if files.is_parquet_path(spark, path):
        df = spark.read.parquet(path)
    else:
        header = spark.read.options(**CSV_OPTIONS).csv(path).columns
        schema = StructType(
            [
                StructField(name, types.get(name.lower(), StringType()))
                for name in header
            ]
        )
        df = spark.read.options(**CSV_OPTIONS, **csv_options).schema(schema).csv(path)
    return df.toDF(*[name.lower() for name in df.columns])


def _conform_to_schema(table: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Select and cast the declared columns, using null for missing columns and NaN values."""
    columns = []
    for name, data_type in types.items():
        value = (col(name) if name in table.columns else lit(None)).try_cast(data_type)
        columns.append(
            (nan_to_null(value) if data_type == DoubleType() else value).alias(name)
        )
    return table.select(*columns)


def read_airport_master(
    spark: SparkSession,
    path: str | None,
    required: Sequence[str] = ("iata_code", "state"),
) -> DataFrame:
    """Read the optional airport master without deduplicating IATA codes.

    Returns an empty DataFrame with the same schema if the file is missing or lacks a ``required`` column.
    ``row_id`` is generated in file order unless the file already has that column.
    """
    if path and files.exists(spark, path):
        master_df = _read_lookup(spark, path, MASTER_TYPES)
        if set(required) <= set(master_df.columns):
            if "row_id" not in master_df.columns:
                master_df = master_df.withColumn(
                    "row_id", monotonically_increasing_id() + 1
                )
            return _conform_to_schema(master_df, MASTER_TYPES)
    return _conform_to_schema(spark.range(0), MASTER_TYPES)


def read_map_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read the airport coordinates for the map. The file must exist and contain ``iata``, ``lat`` and ``lon``."""
    files.require_path(spark, path, "airport positions")
    # Override nullValue so that a quoted empty code stays an empty string and remains a valid join key.
    positions_df = _read_lookup(spark, path, POSITION_TYPES, nullValue="\0")
    if missing_columns := [
        name for name in POSITION_TYPES if name not in positions_df.columns
    ]:
        raise ValueError(
            f"The airport positions at {path} lack the columns {', '.join(missing_columns)}."
        )
    return _conform_to_schema(positions_df, POSITION_TYPES)
