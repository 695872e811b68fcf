"""Approximate top routes using frequent-item sketches, for inputs whose route cardinality is too high to count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    count,
    desc,
    expr,
    from_json,
    inline,
    lit,
    to_json,
)

from flightlens.columns import ROUTE_COLUMNS
from flightlens.functions.values import all_not_null, long_literal
from flightlens.operators.delay_profiles import TOP_ROUTES, busiest_routes
from flightlens.operators.ranking import top_n
from flightlens.runtime import checkpoint, compute_partial_sketches

# Tracking this many routes gives a sketch of 65,536 slots, so the count error is at most 3.5 / 65,536 of all flights.
TRACKED_ROUTES = 49_000


def estimate_busiest_routes(flights: DataFrame, n: int = TOP_ROUTES) -> DataFrame:
    """Estimate the top ``n`` routes by count of flights with a non-null flight number.

    The error in ``n_estimate`` is at most 0.01% of ``n_total``.
    """
    valid_df = flights.filter(all_not_null([*ROUTE_COLUMNS, "flight_number"]))
    sketch_agg = call_function(
        "approx_top_k_accumulate", to_json(array(*ROUTE_COLUMNS)), lit(TRACKED_ROUTES)
    )
    partials = compute_partial_sketches(
        valid_df.select(*ROUTE_COLUMNS),
        sketch_agg.alias("routes"),
        count("*").alias("n"),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(routes, {TRACKED_ROUTES}), {n})"
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail merging zero sketches.
    sketch = checkpoint(
        partials.groupBy(lit("all")).agg(
            top_k.alias("top"), F.sum("n").alias("n_total")
        )
    )
    top_items, n_total = sketch.select("top", "n_total").first() or ([], 0)

    if len(top_items) == n or sum(route["count"] for route in top_items) == n_total:
        endpoints = from_json("item", "array<string>")
        routes = sketch.select(inline("top")).select(
            endpoints[0], endpoints[1], "count"
        )
    else:
        # Fall back to exact counts: the sketch only returns routes above its error bound, and traffic is so
        # uniform that fewer than n qualify.
        routes = busiest_routes(flights, n).select(*ROUTE_COLUMNS, "n_flights")
    estimates = routes.toDF(*ROUTE_COLUMNS, "n_estimate").withColumn(
        "n_total", long_literal(n_total)
    )
    return top_n(estimates, n, [desc("n_estimate"), *ROUTE_COLUMNS])
