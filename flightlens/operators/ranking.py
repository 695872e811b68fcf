"""Skew-resistant top-N selection and running totals that never process a large group in a single task."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc

from flightlens.runtime import broadcast_if_small, get_shuffle_partitions

ROWS_PER_RANGE = 100_000
RANGES_PER_SHUFFLE_PARTITION = 4


def top_n(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, ranked from 1 in ``place``. The window only sees those rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``n`` rows per group. Spark applies the group limit in each partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def most_frequent(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the ``n`` most frequent non-null values with their count ``n`` and ``place``, breaking ties by value."""
    counts = (
        df.filter(col(column).isNotNull()).groupBy(column).agg(count("*").alias("n"))
    )
    return top_n(counts, n, [desc("n"), column])


def keep_most_frequent(df: DataFrame, column: str, n: int) -> DataFrame:
    """Keep rows whose ``column`` is one of its ``n`` most frequent values. Only those values are broadcast."""
    return df.join(
        broadcast(most_frequent(df, column, n).select(column)), column, "left_semi"
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add each group's exclusive running sum ``<col>_below`` and total ``<col>_total`` for each of ``sum_cols``.

    ``df`` must have one row per non-null ``keys`` and numeric ``order_col``. It is scanned several times, so it
    should be materialized. A window per group would sort a skewed group in one task, so above ``rows_per_range``
    rows, ``order_col`` is bucketed into ranges of roughly equal size. Each range is summed independently and offset
    by the subtotals of the preceding ranges. Range boundaries only affect load balancing, so the sums are exact.
    """
    max_ranges = RANGES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(df.sparkSession)
    n_ranges = min(math.ceil(df.count() / rows_per_range), max_ranges)
    if n_ranges <= 1:
        return _window_totals(df, keys, order_col, sum_cols)

    bucketed = _with_range(df, order_col, n_ranges)
    range_keys = [*keys, "_range"]
    subtotals = bucketed.groupBy(*range_keys).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    offsets = _window_totals(subtotals, keys, "_range", sum_cols).drop(*sum_cols)
    window = (
        Window.partitionBy(*range_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cum_sums = {
        f"{name}_below": col(f"{name}_below") + F.sum(name).over(window) - col(name)
        for name in sum_cols
    }
    return (
        bucketed.join(broadcast_if_small(offsets), range_keys)
        .withColumns(cum_sums)
        .drop("_range")
    )


def _with_range(df: DataFrame, order_col: str, n_ranges: int) -> DataFrame:
    boundaries = df.approxQuantile(
        order_col, [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
    )
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    return (
        Bucketizer(splits=splits, inputCol=order_col, outputCol="_range")
        .transform(df)
        .withMetadata("_range", {})
    )


def _window_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cum_sums = {
        f"{name}_below": F.sum(name).over(running_window) - col(name)
        for name in sum_cols
    }
    totals = {f"{name}_total": F.sum(name).over(full_window) for name in sum_cols}
    return df.withColumns(cum_sums | totals)
