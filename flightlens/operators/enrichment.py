"""Enrich flights with airport states and holiday flags from lookup tables.

Enrichment uses only joins, so every function here also accepts a streaming DataFrame of flights.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, min_by, struct

from flightlens.columns import (
    DATE_PARTS,
    HOLIDAY_FLAGS,
    ROUTE_COLUMNS,
    STATE_COLUMNS,
    UNKNOWN,
)
from flightlens.functions.values import flag, is_not_null_or_nan
from flightlens.operators.holidays import holidays_and_eves
from flightlens.runtime import broadcast_if_small


def deduplicate_airports(airports: DataFrame) -> DataFrame:
    """Keep the first record (lowest ``row_id``) per airport code, adding the code's record count as ``n_listed``.

    Nulls in the first record are never filled from later duplicates.
    """
    non_key_cols = [name for name in airports.columns if name != "iata_code"]
    return (
        airports.filter(col("iata_code").isNotNull())
        .groupBy("iata_code")
        .agg(
            min_by(struct(*non_key_cols), "row_id").alias("listing"),
            count("*").alias("n_listed"),
        )
        .select("iata_code", "listing.*", "n_listed")
    )


def airport_positions(airports: DataFrame) -> DataFrame:
    """Return ``iata``, ``lat`` and ``lon`` for each airport whose first record has both coordinates."""
    return (
        deduplicate_airports(
            airports.select("iata_code", "row_id", "latitude", "longitude")
        )
        .filter(
            is_not_null_or_nan(col("latitude")) & is_not_null_or_nan(col("longitude"))
        )
        .select(
            col("iata_code").alias("iata"),
            col("latitude").alias("lat"),
            col("longitude").alias("lon"),
        )
    )


def with_states(flights: DataFrame, airports: DataFrame | None) -> DataFrame:
    """Add ``origin_state`` and ``destination_state``, defaulting to 'UNK' if the lookup table or state is missing."""
    if airports is None or not {"iata_code", "state"} <= set(airports.columns):
        return flights.withColumns({name: lit(UNKNOWN) for name in STATE_COLUMNS})
    unique_airports = deduplicate_airports(
        airports.select("iata_code", "row_id", "state")
    )
    state_lookup = broadcast_if_small(
        unique_airports.select(
            col("iata_code").alias("_code"), col("state").alias("_state")
        )
    )
    for airport_col, state_col in zip(ROUTE_COLUMNS, STATE_COLUMNS):
        flights = (
            flights.join(state_lookup, col(airport_col) == col("_code"), "left")
            .withColumn(state_col, coalesce("_state", lit(UNKNOWN)))
            .drop("_code", "_state")
        )
    return flights


def with_holiday_flags(flights: DataFrame) -> DataFrame:
    """Add ``is_us_holiday`` and ``is_day_before_us_holiday``; both are 0 if the flight date is missing or invalid.

    The full holiday calendar has under 4,000 rows, so it is broadcast unfiltered to avoid scanning flights for their years.
    """
    if not set(DATE_PARTS) <= set(flights.columns):
        return flights.withColumns({name: lit(0) for name in HOLIDAY_FLAGS})
    holidays_df = holidays_and_eves(flights.sparkSession)
    holidays_df = holidays_df.toDF(*[f"_{name}" for name in holidays_df.columns])
    return (
        flights.join(
            broadcast(holidays_df),
            [col(part) == col(f"_{part}") for part in DATE_PARTS],
            "left",
        )
        .withColumns({name: flag(col(f"_{name}")) for name in HOLIDAY_FLAGS})
        .drop(*holidays_df.columns)
    )


def enrich(flights: DataFrame, airports: DataFrame | None) -> DataFrame:
    """Add the origin and destination states and both holiday flags, preserving all input rows and columns."""
    return with_holiday_flags(with_states(flights, airports))


def with_defaults(flights: DataFrame) -> DataFrame:
    """Add any missing :func:`enrich` columns with default values: 'UNK' for states and 0 for holiday flags."""
    defaults = dict.fromkeys(STATE_COLUMNS, UNKNOWN) | dict.fromkeys(HOLIDAY_FLAGS, 0)
    return flights.withColumns(
        {
            name: lit(value)
            for name, value in defaults.items()
            if name not in flights.columns
        }
    )


def fill_tail_numbers(flights: DataFrame) -> DataFrame:
    """Replace nulls in the optional ``tail_number`` column with 'UNK', if the column is present."""
    return (
        flights.fillna(UNKNOWN, ["tail_number"])
        if "tail_number" in flights.columns
        else flights
    )
