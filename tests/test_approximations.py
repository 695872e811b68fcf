"""Tests that the approximate jobs stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, floor, lit, when

from flightlens.columns import ROUTE_COLUMNS
from flightlens.operators.heavy_hitters import estimate_busiest_routes
from flightlens.plans import delays, profiling
from flightlens.plans.inputs import read_modeling


def assert_rank_within(estimate, values, quantile, rank_error):
    values = np.sort(values)
    min_rank = math.floor((quantile - rank_error) * len(values))
    max_rank = math.ceil((quantile + rank_error) * len(values)) + 1
    assert (
        values[max(min_rank, 1) - 1]
        <= estimate
        <= values[min(max_rank, len(values)) - 1]
    )


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_column_profile_is_within_error_bounds(spark, data_dir):
    flights = pd.read_parquet(f"{data_dir}/flights.parquet").drop(columns="flight_id")
    profile = profiling.approx_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(flights.columns)
    for row in profile:
        values = flights[row.column_name].dropna()
        assert row.n == len(values)
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.03, abs=1)
        for quantile, estimate in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            if values.empty or values.dtype == object:
                assert estimate is None
            else:
                assert_rank_within(estimate, values, quantile, 0.001)


def test_approx_airport_medians_are_within_error_bounds(spark, data_dir):
    delays_by_airport = (
        read_modeling(spark, data_dir)
        .toArrow()
        .to_pandas()
        .groupby("origin_airport")["departure_delay"]
    )
    profiles = delays.approx_airport_profile(spark, data_dir).collect()
    assert len(profiles) == delays_by_airport.ngroups
    for row in profiles:
        airport_delays = delays_by_airport.get_group(row.airport)
        expected = (
            len(airport_delays),
            airport_delays.mean(),
            (airport_delays > 15).mean(),
        )
        assert (row.n_rows, row.mean_dep_delay, row.pct_gt15) == pytest.approx(expected)
        assert_rank_within(row.median_dep_delay, airport_delays, 0.5, 0.001)


def assert_routes_within_bounds(estimates, flights):
    counts = (
        flights.dropna(subset=[*ROUTE_COLUMNS, "flight_number"])
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .toArrow()
        .to_pandas()
    )
    merged = counts.merge(estimates.toPandas(), "left").sort_values("place")
    top_routes = merged.dropna()
    max_error = 0.0001 * counts["count"].sum()
    assert top_routes["place"].tolist() == list(range(1, min(120, len(counts)) + 1))
    assert (
        top_routes["n_estimate"].is_monotonic_decreasing
        and (top_routes["n_total"] == counts["count"].sum()).all()
    )
    assert ((top_routes["n_estimate"] - top_routes["count"]).abs() <= max_error).all()
    assert (
        merged["count"][len(top_routes) :] <= top_routes["count"].min() + 2 * max_error
    ).all()


def test_approx_top_routes_are_within_error_bounds(spark, data_dir):
    assert_routes_within_bounds(
        delays.approx_top_routes(spark, data_dir), read_modeling(spark, data_dir)
    )


@pytest.mark.parametrize(
    ("n_flights", "n_busy_routes"), [(300_000, 150), (300_000, 3), (9, 3), (0, 1)]
)
def test_route_sketch_handles_cardinality_above_capacity_or_below_top_k(
    spark, n_flights, n_busy_routes
):
    row_id = col("id")
    origin = (
        when(row_id % 2 == 0, floor(row_id / 2) % n_busy_routes)
        .otherwise(-row_id)
        .cast("string")
    )
    flights = spark.range(n_flights).select(origin, lit("X"), row_id, lit(0.0))
    flights = flights.toDF(*ROUTE_COLUMNS, "flight_number", "departure_delay")
    assert_routes_within_bounds(estimate_busiest_routes(flights), flights)
