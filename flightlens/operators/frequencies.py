"""Frequency tables: one row per distinct ``value`` with its count ``n``.

Counts are partially aggregated before the shuffle, so even a value shared by a third of all flights causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    posexplode,
    try_divide,
    when,
)

from flightlens.functions.values import nan_to_null, named
from flightlens.operators.ranking import top_n_per_group


def column_frequencies(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Count occurrences (``n``) of each ``value``, including null, for columns of the same type in a single pass."""
    column_names = lit(list(columns))
    return (
        df.select(posexplode(array(*columns.values())).alias("position", "value"))
        .groupBy("position", "value")
        .agg(count("*").alias("n"))
        .select(column_names[col("position")].alias("column_name"), "value", "n")
    )


def number_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute :func:`column_frequencies` for numeric columns, casting to double and treating NaN as null."""
    return column_frequencies(
        df, {name: nan_to_null(named(name).cast("double")) for name in columns}
    )


def code_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each code, including null, in each of the given string columns."""
    return column_frequencies(df, {name: col(name) for name in columns})


def top_codes(frequencies: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most frequent values per column of a frequency table, breaking ties by value with nulls last."""
    return top_n_per_group(
        frequencies, ["column_name"], n, [desc("n"), asc_nulls_last("value")]
    )


def weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean of ``value``, weighted by the frequency table's count ``n``."""
    return try_divide(F.sum(value * col("n")), F.sum(when(value.isNotNull(), col("n"))))
