"""Edge-case tests for column expressions, with hand-computed expected values."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from flightlens.functions import times
from flightlens.functions.delays import clipped_delay, delay_label, predicted_class
from flightlens.functions.values import named
from tests.rows import flights, table, collect_tuples

X = "x"


def evaluate(spark, data_type, values, expression):
    df = table(spark, f"position int, {X} {data_type}", list(enumerate(values)))
    return [
        value
        for (value,) in collect_tuples(df.withColumn("result", expression), "result")
    ]


def test_time_features_derive_clamped_hour_minute_and_rush_hour_flags(spark):
    expected = {
        5: (0, 5, 0, 0),
        559: (5, 59, 0, 0),
        600: (6, 0, 1, 0),
        959: (9, 59, 1, 0),
        1275: (12, 59, 0, 0),
        1600: (16, 0, 0, 1),
        2059: (20, 59, 0, 1),
        2400: (23, 0, 0, 0),
        -5: (0, 59, 0, 0),
        None: (0, 0, 0, 0),
    }
    df = flights(
        spark, *[{"scheduled_departure": hhmm} for hhmm in expected]
    ).withColumns(times.time_features())
    assert collect_tuples(
        df, "dep_hour", "dep_minute", "is_rush_morning", "is_rush_evening"
    ) == list(expected.values())


def test_departure_hour_accepts_strings(spark):
    assert evaluate(
        spark, "string", ["959.9", "abc", "NaN", "0005"], times.departure_hour(X)
    ) == [9, 0, 0, 0]


def test_months_map_to_seasons(spark):
    months = [12, 1, 2, 3, 5, 6, 8, 9, 11, 0, 13, -1, None]
    assert evaluate(spark, "int", months, times.season(col(X))) == [
        1,
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
        4,
        4,
        4,
        None,
    ]


def test_flight_date_is_null_only_for_invalid_dates(spark):
    valid_dates = [(2020, 2, 29), (1, 1, 1), (9999, 12, 31), (1582, 10, 10)]
    invalid_dates = [
        (2021, 2, 29),
        (2021, 13, 1),
        (2021, 4, 31),
        (0, 1, 1),
        (10_000, 1, 1),
        (None, 1, 1),
        (2021, 1, -(2**31)),
    ]
    df = flights(
        spark,
        *[
            dict(zip(("year", "month", "day"), parts))
            for parts in valid_dates + invalid_dates
        ],
    )
    actual = [
        day
        for (day,) in collect_tuples(df.withColumn("date", times.flight_date()), "date")
    ]
    assert actual == [date(*parts) for parts in valid_dates] + [None] * len(
        invalid_dates
    )


def test_delay_label_requires_non_missing_delay_strictly_above_threshold(spark):
    assert evaluate(
        spark, "double", [15.0, 15.01, -3.0, None, math.nan], delay_label(X)
    ) == [0, 1, 0, 0, 0]


def test_clipped_delay_returns_null_for_missing_values(spark):
    clipped = evaluate(
        spark,
        "double",
        [-99.0, 5.5, 999.0, None, math.nan],
        clipped_delay((-50.0, 180.0), X),
    )
    assert clipped == [-50.0, 5.5, 180.0, None, None]


def test_predicted_class_threshold_is_inclusive(spark):
    assert evaluate(
        spark, "double", [0.4999, 0.5, None, math.nan], predicted_class(X)
    ) == [0, 1, None, None]


def test_resolves_column_names_with_dots_and_backticks(spark):
    assert spark.range(1).toDF("a.b`c").select(named("a.b`c")).first()[0] == 0
