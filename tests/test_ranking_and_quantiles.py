"""Test running totals, quantiles and top-N selection against sort-based reference results."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, nullif, spark_partition_id

from flightlens.operators.quantiles import (
    bracketed_quantile,
    column_quantiles,
    quantile,
)
from flightlens.operators.ranking import most_frequent, running_totals, top_n_per_group
from flightlens.operators.selection import KeyOrder, first_rows
from flightlens.sources.tables import read_table
from tests.comparing import assert_same_rows, get_physical_plan
from tests.rows import from_pandas, table, collect_tuples


@pytest.fixture(scope="module")
def frequencies():
    """Return a skewed frequency table with most distinct values under one hot key and within a narrow range."""
    rng = np.random.default_rng(1)
    values = np.concatenate([1e9 + rng.random(3_000), rng.normal(size=1_000)])
    groups = rng.choice(["hot", "warm", "cold"], len(values), p=[0.9, 0.099, 0.001])
    pdf = pd.DataFrame(
        {"name": groups, "value": values, "n": rng.integers(1, 5, len(values))}
    )
    return pdf.drop_duplicates(["name", "value"]).sort_values("value")


@pytest.mark.parametrize("rows_per_range", [200, 100_000])
def test_running_totals_match_pandas_cumsum(spark, frequencies, rows_per_range):
    by_name = frequencies.groupby("name")["n"]
    expected = frequencies.assign(
        n_below=by_name.cumsum() - frequencies["n"], n_total=by_name.transform("sum")
    )
    totals = running_totals(
        from_pandas(spark, frequencies), ["name"], "value", ["n"], rows_per_range
    )
    assert_same_rows(totals.select(*expected.columns), from_pandas(spark, expected))


def test_running_totals_distribute_hot_key_across_partitions(spark, frequencies):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals = running_totals(
        from_pandas(session, frequencies), ["name"], "value", ["n"], rows_per_range=100
    )
    partition_ids = totals.withColumn("task", spark_partition_id()).toPandas()["task"]
    assert partition_ids.value_counts(normalize=True).max() < 1 / 3


def test_quantiles_over_ranges_match_numpy(spark, frequencies):
    probs = [0.0, 0.013, 0.25, 0.5, 0.98, 1.0]
    ranked = running_totals(
        from_pandas(spark, frequencies), ["name"], "value", ["n"], rows_per_range=200
    )
    actual = dict(ranked.groupBy("name").agg(array(*map(quantile, probs))).collect())
    for name, group in frequencies.groupby("name"):
        assert actual[name] == pytest.approx(
            np.quantile(np.repeat(group["value"], group["n"]), probs), rel=1e-14
        )


@given(
    st.lists(st.one_of(st.none(), st.just(np.nan), st.floats(-1e6, 1e6)), max_size=30),
    st.floats(0, 1),
)
@example([-0.0, 0.0, 4.0, 4.0], 0.5)
def test_column_quantiles_match_numpy(spark, values, probability):
    valid_values = [value for value in values if pd.notna(value)]
    df = table(spark, "x double", [(value,) for value in values])
    expected = (
        pytest.approx(np.quantile(valid_values, probability), abs=1e-6)
        if valid_values
        else None
    )
    assert column_quantiles(df, ["x"], probability)["x"] == expected
    assert bracketed_quantile(df, "x", probability) == expected


def test_bracketed_quantile_is_exact_despite_sketch_error(spark):
    values = np.random.default_rng(2).lognormal(size=200_000)
    actual = bracketed_quantile(
        from_pandas(spark, pd.DataFrame({"x": values})), "x", 0.98
    )
    assert actual == pytest.approx(np.quantile(values, 0.98), rel=1e-14)


def test_most_frequent_breaks_ties_by_code_point(spark):
    df = table(
        spark,
        "code string",
        [(code,) for code in ["\U0001f6eb", "Ａ", "a", "a", None, None, None, "B"]],
    )
    assert collect_tuples(most_frequent(df, "code", 3)) == [
        ("B", 1, 2),
        ("a", 2, 1),
        ("Ａ", 1, 3),
    ]


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("name", col("id") % 2)
    assert (
        "Partial"
        in get_physical_plan(top_n_per_group(df, ["name"], 3, ["id"])).split(
            "WindowGroupLimit", 1
        )[1]
    )


@given(st.sets(st.integers(-(2**63), 2**63 - 1), max_size=40), st.integers(0, 45))
@example({-(2**63), -1, 0, 1, 2, 2**63 - 1}, 4)
def test_first_rows_returns_lowest_ids(spark, ids, n):
    df = table(spark, "flight_id bigint", [(flight_id,) for flight_id in ids])
    assert [flight_id for (flight_id,) in collect_tuples(first_rows(df, n))] == sorted(
        ids
    )[:n]


def test_first_rows_pushes_id_filter_down_to_scan(spark, small_dir):
    assert "LessThanOrEqual(flight_id" in get_physical_plan(
        first_rows(read_table(spark, small_dir, "flights"), 10)
    )


def test_multi_pass_split_assignment_produces_exact_sizes(spark):
    df = spark.range(60_000).withColumn("stratum", nullif(col("id") % 3, lit(2)))
    split_index = KeyOrder(df, col("id") * 1_000, col("stratum")).deal(
        {0: [0, 7, 12_345], 1: [20_000]}
    )
    actual = df.groupBy("stratum", split_index.alias("part")).agg(
        count("*").alias("n"), F.max("id").alias("last")
    )
    assert collect_tuples(actual) == [
        (None, None, 20_000, 59_999),
        (0, 1, 7, 18),
        (0, 2, 12_345, 37_053),
        (0, 3, 7_648, 59_997),
        (1, 0, 20_000, 59_998),
    ]
