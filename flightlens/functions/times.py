"""Column expressions for parsing times and dates and deriving time features."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    date_add,
    dayofmonth,
    floor,
    greatest,
    last_day,
    least,
    lit,
    make_date,
    pmod,
    sin,
    when,
)

from flightlens.functions.values import flag

# First and last departure hour of each rush period, and the first weekend day (Monday is 1).
MORNING_RUSH = (6, 9)
EVENING_RUSH = (16, 20)
SATURDAY = 6


def _parse_hhmm(hhmm_col: str) -> Column:
    return coalesce(col(hhmm_col).try_cast("double").try_cast("int"), lit(0))


def departure_hour(hhmm_col: str = "scheduled_departure") -> Column:
    """Extract the hour from an HHMM time, clipped to 0..23. A missing time maps to midnight, and 2400 to hour 23."""
    return (least(greatest(_parse_hhmm(hhmm_col), lit(0)), lit(2359)) / 100).cast("int")


def departure_minute(hhmm_col: str = "scheduled_departure") -> Column:
    """Extract the minute from an HHMM time, capped at 59."""
    return least(pmod(_parse_hhmm(hhmm_col), lit(100)), lit(59))


def flight_date() -> Column:
    """Build a date from ``year``, ``month`` and ``day``. Returns null if it is invalid or outside years 1-9999."""
    year = col("year")
    month = col("month")
    day = col("day")
    first_of_month = when(
        year.between(1, 9999) & month.between(1, 12), make_date(year, month, lit(1))
    )
    return when(
        day.between(1, dayofmonth(last_day(first_of_month))),
        date_add(first_of_month, day - 1),
    )


def season(month: Column) -> Column:
    """Map a month to its season: 1 for December to February, 2 for spring, 3 for summer and 4 for any other number."""
    season_number = floor(month % 12 / 3) + 1
    return (
        when(month.between(1, 12), season_number).when(month.isNotNull(), 4).cast("int")
    )


def cyclical_features(name: str, position: Column, period: int) -> dict[str, Column]:
    """Encode a zero-based cyclic position as ``sin_<name>`` and ``cos_<name>``, so the values wrap around smoothly."""
    angle = position * math.tau / period
    return {f"sin_{name}": sin(angle), f"cos_{name}": cos(angle)}


def time_features() -> dict[str, Column]:
    """Return the twelve features derived from ``scheduled_departure``, ``month`` and ``day_of_week``, keyed by name."""
    hour = departure_hour()
    month = col("month")
    weekday = col("day_of_week")
    return {
        "dep_hour": hour,
        "dep_minute": departure_minute(),
        "season": season(month),
        "is_weekend": flag(weekday >= SATURDAY),
        "is_rush_morning": flag(hour.between(*MORNING_RUSH)),
        "is_rush_evening": flag(hour.between(*EVENING_RUSH)),
        **cyclical_features("dow", weekday - 1.0, 7),
        **cyclical_features("month", month - 1.0, 12),
        **cyclical_features("hour", hour, 24),
    }
