"""Helpers for small inline test DataFrames, built with Arrow so that scanning them needs no Python worker."""

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flightlens.columns import FLIGHT_TYPES

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
}
FLIGHT_SCHEMA = "flight_id bigint, " + ", ".join(
    f"{name} {data_type}" for name, data_type in FLIGHT_TYPES.items()
)
MASTER_SCHEMA = (
    "row_id bigint, iata_code string, state string, latitude double, longitude double"
)

DEFAULT_FLIGHT = {
    "year": 2021,
    "month": 3,
    "day": 10,
    "day_of_week": 3,
    "airline": "0A",
    "flight_number": 100,
    "tail_number": "Q1",
    "origin_airport": "AAA",
    "destination_airport": "BBB",
    "scheduled_departure": 1130,
    "scheduled_time": 90.0,
    "distance": 400.0,
    "departure_delay": 0.0,
    "cancelled": 0,
    "diverted": 0,
}


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples; ``schema`` is a DDL string such as 'name string, n int'."""
    fields = [
        (name, ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row)) for row in rows], pa.schema(fields)
    )


def table(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def make_flight_table(*overrides: dict, first_id: int = 1) -> pa.Table:
    """Build an Arrow table with one flight per dict of overrides to ``DEFAULT_FLIGHT``."""
    rows = [
        {"flight_id": first_id + index} | DEFAULT_FLIGHT | override
        for index, override in enumerate(overrides)
    ]
    return make_arrow_table(FLIGHT_SCHEMA, [row.values() for row in rows])


def flights(spark: SparkSession, *overrides: dict) -> DataFrame:
    return spark.createDataFrame(make_flight_table(*overrides))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by the columns of ``df`` from left to right."""
    return [
        tuple(row) for row in df.orderBy(*df.columns).select(*columns or "*").collect()
    ]
