"""Helpers for comparing Spark results with DuckDB results over the same tables."""

import contextlib
import io
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from flightlens.runtime import get_shared_folder


def list_shared_table_paths(spark: SparkSession) -> set[Path]:
    """Return the session's current table directories on shared storage."""
    return set(Path(get_shared_folder(spark).removeprefix("file:")).iterdir())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_no_cross_joins_or_row_udfs(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    plan = get_physical_plan(df)
    found = [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
    assert not found, f"the plan has {found}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_canonically(table: pa.Table) -> pa.Table:
    exact = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    rounded = {
        field.name: pc.round(table[field.name], 6)
        for field in table.schema
        if pa.types.is_floating(field.type)
    }
    sort_keys = pa.table({name: table[name] for name in exact} | rounded)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    if pa.types.is_list(expected.type):
        _assert_same_column(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        actual, expected = pc.list_flatten(actual), pc.list_flatten(expected)
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    if pa.types.is_floating(expected.type):
        assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
        )
    else:
        mismatches = [
            pair
            for pair in zip(actual.to_pylist(), expected.to_pylist())
            if pair[0] != pair[1]
        ]
        assert (
            not mismatches
        ), f"{name}: {len(mismatches)} values differ, such as {mismatches[:3]}"


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order, with a floating-point tolerance of 1e-9."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} are not {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_canonically(actual), _sort_canonically(expected)
    for name in expected.column_names:
        _assert_same_column(name, actual[name], expected[name])
