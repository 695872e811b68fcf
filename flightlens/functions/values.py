"""Column helpers for null handling, clipping and other small numeric expressions."""

import json
from collections.abc import Hashable, Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, from_json, isnan, lit, try_divide, when


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it can contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def nan_to_null(column: Column) -> Column:
    """Replace NaN with null. Spark would otherwise treat NaN as the largest number."""
    return when(~isnan(column), column)


def is_not_null_or_nan(column: Column) -> Column:
    """Return true if ``column`` is neither null nor NaN. The null check is pushed down to the Parquet scan."""
    return column.isNotNull() & ~isnan(column)


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true if all the given columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in column_names), lit(True))


def clip(column: Column, low: Column | float, high: Column | float) -> Column:
    """Clip ``column`` to ``low..high``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return when(column < low, low).when(column > high, high).otherwise(column)


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def lookup_value(
    key: Column, mapping: Mapping[Hashable, float | None], data_type: str
) -> Column:
    """Look up ``key`` in a small ``mapping``, returning null for unmatched keys."""
    return coalesce(
        *[when(key == name, value) for name, value in mapping.items()], lit(None)
    ).cast(data_type)


def constant(value: list, data_type: str) -> Column:
    """Build a nested literal from a single JSON string. ``lit`` would create a column for every element."""
    return from_json(lit(json.dumps(value)), data_type)


def long_literal(value: int | None) -> Column:
    """Return a bigint literal regardless of magnitude, so that the schema never depends on the data."""
    return lit(value).cast("bigint")


def double_literal(value: float | None) -> Column:
    """Return a literal typed as double, even when it is null."""
    return lit(value).cast("double")
