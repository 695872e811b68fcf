"""Test delay profiles, minimum support thresholds and report query plans."""

import csv
import json
import math
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from flightlens.operators.delay_profiles import (
    with_airport_key,
    default_min_support,
    delay_profile,
    find_support_threshold,
)
from flightlens.plans import delays
from tests.comparing import get_physical_plan
from tests.rows import flights, table, collect_tuples


def make_flights_with_delays(spark, departure_delays):
    return flights(
        spark, *[{"departure_delay": float(delay)} for delay in departure_delays]
    )


def read_csv_report(output, name):
    part_files = sorted(Path(output.path_of(name)).glob("part-*"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text("utf-8").splitlines(keepends=True))
    ]


def test_delay_profile_excludes_null_flight_numbers_from_count_only(spark):
    numbered_flights = [{"departure_delay": delay} for delay in (-5.0, 15.0, 16.0)]
    df = flights(
        spark,
        *numbered_flights,
        {"departure_delay": 200.0, "flight_number": None},
        {"origin_airport": None},
    )
    assert collect_tuples(delay_profile(with_airport_key(df), ["airport"])) == [
        ("AAA", 3, 56.5, 15.5, 0.5)
    ]


def test_default_min_support_is_clamped():
    assert [default_min_support(n) for n in (0, 1_124, 1_125, 24_999, 10**12)] == [
        8,
        8,
        9,
        199,
        200,
    ]


@given(
    st.lists(st.integers(0, 30), max_size=15), st.integers(1, 40), st.integers(1, 12)
)
@example([50, 40, 9, 7, 5, 3, 3, 1], 8, 6)
def test_finds_highest_support_threshold_that_retains_min_groups(
    spark, counts, max_threshold, min_groups
):
    candidates = [
        cutoff
        for cutoff in range(1, max_threshold + 1)
        if sum(n >= cutoff for n in counts) >= min_groups
    ]
    profiles = table(spark, "n_flights bigint", [(n,) for n in counts])
    assert find_support_threshold(profiles, max_threshold, min_groups) == max(
        candidates, default=1
    )


def test_top_routes_prunes_columns_and_pushes_down_filters(spark, small_dir):
    plan = get_physical_plan(delays.top_routes(spark, small_dir))
    assert "EqualTo(cancelled,0)" in plan and "TakeOrderedAndProject" in plan
    assert "remarks" not in plan and "airline" not in plan
