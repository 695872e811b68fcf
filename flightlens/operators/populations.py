"""Filters that define the flight population for each analysis.

*Departed* flights were not cancelled and have a known delay; the exploratory reports use them. *Modeling* flights
are departed flights that were not diverted; models, profiles and maps use them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from flightlens.columns import IMPUTED_COLUMNS
from flightlens.functions.values import all_not_null, is_not_null_or_nan


def is_departed() -> Column:
    """Return a predicate for flights that were not cancelled and whose delay is neither null nor NaN."""
    return (col("cancelled") == 0) & is_not_null_or_nan(col("departure_delay"))


def is_modeling(flights: DataFrame) -> Column:
    """Return a predicate for departed, non-diverted flights. Assume no diversions if ``diverted`` is absent."""
    return (
        is_departed() & (col("diverted") == 0)
        if "diverted" in flights.columns
        else is_departed()
    )


def has_calendar() -> Column:
    """Return a predicate for rows with non-null calendar columns, which models require and are never imputed."""
    return all_not_null(["month", "day", "day_of_week"])


def has_predictors() -> Column:
    """Return a predicate for prepared flights that have all numeric predictors.

    Derived predictors are computed from the columns checked here, so they need no separate check.
    """
    return has_calendar() & all_not_null(IMPUTED_COLUMNS)


def departed_flights(flights: DataFrame) -> DataFrame:
    """Filter to departed flights, including diverted ones."""
    return flights.filter(is_departed())


def modeling_flights(flights: DataFrame) -> DataFrame:
    """Filter to departed flights that were not diverted."""
    return flights.filter(is_modeling(flights))
