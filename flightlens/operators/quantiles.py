"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This module first aggregates rows
into a frequency table, which is tiny for integer minutes and miles, and then ranks that table with
:func:`~flightlens.operators.ranking.running_totals`, which stays parallel even when every value is distinct.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from flightlens.functions.values import clip
from flightlens.operators.frequencies import number_frequencies
from flightlens.operators.ranking import running_totals
from flightlens.runtime import checkpoint

BRACKET_RANK_ERROR = 1e-4


def rank_values(frequencies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the cumulative counts that :func:`quantile` needs, dropping null keys and values.

    ``frequencies`` should be a materialized frequency table with columns ``keys``, ``value`` and ``n``.
    """
    return running_totals(
        frequencies.dropna(subset=[*keys, "value"]), keys, "value", ["n"]
    )


def quantile(share: Column | float) -> Column:
    """Return an aggregate expression for a group's quantile at ``share``, over the output of :func:`rank_values`."""
    position = (col("n_total") - 1) * share
    lower = F.max(when(col("n_below") <= position, col("value")))
    upper = F.max(when(col("n_below") - 1 < position, col("value")))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (F.max(position) % 1)
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], share: float
) -> dict[str, float | None]:
    """Compute each column's quantile at ``share``, or ``None`` if all of its values are missing."""
    ranked = rank_values(checkpoint(number_frequencies(df, columns)), ["column_name"])
    quantiles = dict(ranked.groupBy("column_name").agg(quantile(share)).collect())
    return {name: quantiles.get(name) for name in columns}


def bracketed_quantile(df: DataFrame, name: str, share: float) -> float | None:
    """Compute the exact quantile of a high-cardinality column, such as a score, in a materialized DataFrame.

    Approximate quantiles give lower and upper bounds around the target rank. Clipping values to those bounds
    preserves ranks and leaves few distinct values, which keeps the frequency table small.
    """
    values = df.select(name).dropna()
    n_values = values.count()
    if n_values == 0:
        return None
    margin = 2 * BRACKET_RANK_ERROR + 2 / n_values
    low, high = values.approxQuantile(
        name, [max(share - margin, 0.0), min(share + margin, 1.0)], BRACKET_RANK_ERROR
    )
    return column_quantiles(
        values.select(clip(col(name), low, high).alias(name)), [name], share
    )[name]
