"""Flight volume and delay metrics per airport, route and airline.

``n_flights`` counts only flights with a non-null flight number; all other metrics use every flight in the group.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, percentile_approx, when

from flightlens.columns import ROUTE_COLUMNS
from flightlens.functions.delays import delay_label
from flightlens.functions.values import all_not_null
from flightlens.operators.frequencies import weighted_mean
from flightlens.operators.populations import is_departed
from flightlens.operators.quantiles import quantile, rank_values
from flightlens.operators.ranking import top_n
from flightlens.runtime import checkpoint, coalesce_for_sketching

TOP_ROUTES = 120

# The default support threshold is this fraction of all modeling flights, clamped to these limits.
SUPPORT_FRACTION = 0.008
SUPPORT_LIMITS = (8, 200)

# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1_000


def with_airport_key(flights: DataFrame) -> DataFrame:
    """Add the origin airport as ``airport``, the grouping key for all airport profiles."""
    return flights.withColumn("airport", col("origin_airport"))


def delay_frequencies(flights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows (``n``) and non-null flight numbers (``n_flights``) per group and delay ``value``.

    The counts are additive across tables and suffice to compute a profile with an exact median without rereading flights.
    """
    return flights.groupBy(*keys, col("departure_delay").alias("value")).agg(
        F.count("*").alias("n"), F.count("flight_number").alias("n_flights")
    )


def profile_frequencies(frequencies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the four profile metrics per group from materialized :func:`delay_frequencies`, excluding null keys."""
    return (
        rank_values(frequencies, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n_flights").alias("n_flights"),
            weighted_mean(col("value")).alias("mean_dep_delay"),
            quantile(0.5).alias("median_dep_delay"),
            weighted_mean(delay_label("value")).alias("pct_gt15"),
        )
    )


def delay_profile(flights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute volume, mean delay, exact median delay and delay rate for each group of modeling flights."""
    return profile_frequencies(checkpoint(delay_frequencies(flights, keys)), keys)


def delay_totals(
    flights: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the profile counts and means per group, plus ``extra_aggs``. Also supports streaming DataFrames."""
    return (
        flights.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count("flight_number").alias("n_flights"),
            avg("departure_delay").alias("mean_dep_delay"),
            *extra_aggs,
            avg(delay_label()).alias("pct_gt15"),
        )
    )


def approximate_delay_profile(flights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute profiles with a sketch-based median in one pass and one small shuffle, regardless of delay cardinality."""
    median = percentile_approx("departure_delay", 0.5, MEDIAN_ACCURACY)
    return delay_totals(
        coalesce_for_sketching(flights), keys, median.alias("median_dep_delay")
    )


def default_min_support(n_modeling: int) -> int:
    """Return the default minimum flight count for modeling an airport, which is lowered if too few airports qualify."""
    lower_bound, upper_bound = SUPPORT_LIMITS
    return min(max(math.floor(SUPPORT_FRACTION * n_modeling), lower_bound), upper_bound)


def find_support_threshold(
    profiles: DataFrame, max_threshold: int, min_groups: int
) -> int:
    """Return the highest ``n_flights`` threshold in [1, ``max_threshold``] met by ``min_groups`` groups, or 1 if none is."""
    top_groups = (
        profiles.select("n_flights").orderBy(desc("n_flights")).take(min_groups)
    )
    cutoff = top_groups[-1].n_flights if len(top_groups) == min_groups else 0
    return max(1, min(max_threshold, cutoff))


def supported_profiles(
    frequencies: DataFrame,
    keys: Sequence[str],
    min_groups: int,
    min_flights: int | None = None,
) -> DataFrame:
    """Return checkpointed profiles that meet the support threshold, lowering it if fewer than ``min_groups`` qualify."""
    profiles = checkpoint(profile_frequencies(frequencies, keys))
    if min_flights is None:
        min_flights = default_min_support(frequencies.agg(F.sum("n")).first()[0] or 0)
    return profiles.filter(
        col("n_flights") >= find_support_threshold(profiles, min_flights, min_groups)
    )


def route_profile(flights: DataFrame) -> DataFrame:
    """Compute ``n_flights`` and ``mean_delay`` for each directed route."""
    return delay_totals(flights, ROUTE_COLUMNS).select(
        *ROUTE_COLUMNS, "n_flights", col("mean_dep_delay").alias("mean_delay")
    )


def busiest_routes(flights: DataFrame, n: int = TOP_ROUTES) -> DataFrame:
    """Return the top ``n`` route profiles by flight count, with their rank as ``place``. Airport codes break ties."""
    return top_n(route_profile(flights), n, [desc("n_flights"), *ROUTE_COLUMNS])


def score_airlines(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Compute volume, cancellations, diversions and departure delays per airline in one pass over all flights."""
    counts = {
        "n_rows": F.count("*"),
        "n_cancelled": count_if(col("cancelled") != 0),
        "n_diverted": count_if(col("diverted") != 0),
        "n": count_if(is_departed()),
    }
    frequencies = checkpoint(
        flights.filter(col("airline").isNotNull())
        .groupBy("airline", when(is_departed(), col("departure_delay")).alias("value"))
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    volumes = frequencies.groupBy("airline").agg(
        *[F.sum(name).alias(name) for name in counts]
    )
    delays = (
        rank_values(frequencies, ["airline"])
        .groupBy("airline")
        .agg(
            weighted_mean(delay_label("value")).alias("delay_rate"),
            weighted_mean(col("value")).alias("mean_delay"),
            quantile(0.5).alias("median_delay"),
        )
    )
    airline_names = airlines.select(
        col("iata_code").alias("airline"), col("airline").alias("airline_name")
    )
    return (
        airline_names.join(volumes, "airline", "right")
        .join(delays, "airline", "left")
        .withColumnRenamed("n", "n_departed")
    )
