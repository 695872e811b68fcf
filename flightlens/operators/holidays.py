"""Generate the US federal holiday calendar as a date table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    lit,
    next_day,
    posexplode,
    when,
)

from flightlens.columns import HOLIDAY_FLAGS

# Inclusive range of years that the rules below apply to.
FIRST_YEAR = 1986
LAST_YEAR = 2100

# Holidays on a fixed date: (month, day, first year).
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1, FIRST_YEAR),
    "Juneteenth": (6, 19, 2021),
    "Independence Day": (7, 4, FIRST_YEAR),
    "Veterans Day": (11, 11, FIRST_YEAR),
    "Christmas Day": (12, 25, FIRST_YEAR),
}

# Holidays on a given weekday: (month, earliest possible day of the month, weekday).
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, 15, "Monday"),
    "Washington's Birthday": (2, 15, "Monday"),
    "Memorial Day": (5, 25, "Monday"),
    "Labor Day": (9, 1, "Monday"),
    "Columbus Day": (10, 8, "Monday"),
    "Thanksgiving Day": (11, 22, "Thursday"),
}

# As numbered by Spark's weekday().
_SATURDAY, _SUNDAY = 5, 6


def _actual_holiday_dates(year: Column) -> Column:
    def make_date(month: int, day: int) -> Column:
        return F.make_date(year, lit(month), lit(day))

    fixed = [
        when(year >= first_year, make_date(month, day))
        for month, day, first_year in FIXED_HOLIDAYS.values()
    ]
    floating = [
        next_day(make_date(month, day) - 1, weekday)
        for month, day, weekday in FLOATING_HOLIDAYS.values()
    ]
    return array(*fixed, *floating)


def federal_holidays(
    spark: SparkSession, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return one row per ``holiday_date`` for the given years (at most 16 per year, under 2,000 in total).

    A Saturday holiday also adds the preceding Friday, which may fall in the previous year, and a Sunday holiday
    adds the following Monday. These extra rows have ``is_observed`` set. The rules never produce duplicate dates.
    """
    years = spark.range(
        max(first_year, FIRST_YEAR), min(last_year, LAST_YEAR) + 1, numPartitions=1
    )
    actual = col("actual")
    observed = when(F.weekday(actual) == _SATURDAY, actual - 1).when(
        F.weekday(actual) == _SUNDAY, actual + 1
    )
    return (
        years.select(
            explode(_actual_holiday_dates(col("id").cast("int"))).alias("actual")
        )
        .select(posexplode(array(actual, observed)).alias("position", "holiday_date"))
        .filter(col("holiday_date").isNotNull())
        .select("holiday_date", (col("position") == 1).alias("is_observed"))
    )


def holidays_and_eves(spark: SparkSession) -> DataFrame:
    """Build a lookup of boolean holiday and day-before-holiday flags, keyed by ``year``, ``month`` and ``day``.

    Using date parts as the join key avoids building a date per flight, and invalid dates simply do not match.
    The groupBy tells the optimizer that the keys are unique, so it can eliminate the join when the flags are unused.
    """
    holiday = col("holiday_date")
    date = col("date")
    return (
        federal_holidays(spark)
        .select(posexplode(array(holiday, holiday - 1)).alias("days_ahead", "date"))
        .groupBy(
            F.year(date).alias("year"),
            F.month(date).alias("month"),
            F.day(date).alias("day"),
        )
        .agg(
            *[
                bool_or(col("days_ahead") == offset).alias(name)
                for offset, name in enumerate(HOLIDAY_FLAGS)
            ]
        )
    )


def holidays_for_flight_years(flights: DataFrame) -> DataFrame:
    """Return the holidays from the earliest flight year through the year after the latest.

    The extra year is needed because December 31 is the day before the next year's New Year's Day.
    """
    min_year, max_year = flights.agg(F.min("year"), F.max("year")).first()
    if min_year is None:
        return federal_holidays(flights.sparkSession).limit(0)
    return federal_holidays(flights.sparkSession, min_year, max_year + 1)
