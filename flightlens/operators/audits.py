"""Data quality audits for dropped rows, imputed values and failed lookups. Each audit scans the flights once."""

from collections.abc import Sequence
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from flightlens.columns import ROUTE_COLUMNS, UNKNOWN
from flightlens.functions.delays import delay_label
from flightlens.functions.times import flight_date
from flightlens.functions.values import is_not_null_or_nan
from flightlens.operators.enrichment import deduplicate_airports
from flightlens.operators.frequencies import code_frequencies
from flightlens.operators.populations import has_calendar, is_departed, is_modeling
from flightlens.runtime import checkpoint


def build_population_funnel(flights: DataFrame) -> DataFrame:
    """Count the total and delayed flights remaining after each successive filter applied before modeling."""
    filters = {
        "loaded": lit(True),
        "not_cancelled": col("cancelled") == 0,
        "departed": is_departed(),
        "modeling": is_modeling(flights),
        "complete": has_calendar(),
    }
    stages, n_before = [], count("*")
    for stage_no, (name, predicate) in enumerate(
        zip(filters, accumulate(filters.values(), and_)), start=1
    ):
        n_rows = count_if(predicate)
        stages.append(
            struct(
                lit(stage_no).alias("stage_no"),
                lit(name).alias("stage"),
                n_rows.alias("n_rows"),
                (n_before - n_rows).alias("n_dropped"),
                count_if(predicate & (delay_label() == 1)).alias("n_delayed"),
            )
        )
        n_before = n_rows
    return flights.agg(array(*stages).alias("stages")).select(inline("stages"))


def count_repairs(flights: DataFrame) -> DataFrame:
    """Count flights with imputed, clamped or defaulted values by issue. ``flights`` must include the state columns."""
    scheduled_departure = col("scheduled_departure")
    issues = {
        "invalid_date": flight_date().isNull(),
        "missing_scheduled_departure": scheduled_departure.isNull(),
        "clamped_scheduled_departure": ~scheduled_departure.between(0, 2359)
        | (scheduled_departure % 100 > 59),
        "missing_scheduled_time": ~is_not_null_or_nan(col("scheduled_time")),
        "missing_distance": ~is_not_null_or_nan(col("distance")),
        "missing_tail_number": col("tail_number").isNull(),
        "unknown_origin_state": col("origin_state") == UNKNOWN,
        "unknown_destination_state": col("destination_state") == UNKNOWN,
    }
    return (
        flights.agg(
            count("*").alias("total"),
            *[count_if(predicate).alias(name) for name, predicate in issues.items()]
        )
        .unpivot("total", list(issues), "issue", "n")
        .select("issue", "n", try_divide("n", "total").alias("share"))
    )


def find_unmatched_airports(
    flights: DataFrame, airports: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return traffic counts for airports in ``flights`` missing a master record, state, coordinates or map position."""
    traffic_df = (
        flights.select(posexplode(array(*ROUTE_COLUMNS)).alias("end", "airport"))
        .filter(col("airport").isNotNull())
        .groupBy("airport")
        .agg(
            count_if(col("end") == 0).alias("n_departures"),
            count_if(col("end") == 1).alias("n_arrivals"),
        )
    )
    master_df = deduplicate_airports(
        airports.select("iata_code", "row_id", "state", "latitude", "longitude")
    ).select(
        col("iata_code").alias("airport"),
        lit(True).alias("in_master"),
        col("state").isNotNull().alias("has_state"),
        (
            is_not_null_or_nan(col("latitude")) & is_not_null_or_nan(col("longitude"))
        ).alias("has_coordinates"),
    )
    geo_df = positions.select(
        col("iata").alias("airport"), lit(True).alias("in_geo")
    ).distinct()
    check_cols = ["in_master", "has_state", "has_coordinates", "in_geo"]
    return (
        traffic_df.join(master_df, "airport", "left")
        .join(geo_df, "airport", "left")
        .fillna(False, check_cols)
        .filter(~least(*check_cols))
    )


def compute_code_drift(
    past_df: DataFrame, planned_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure drift in each categorical column between historical training flights and planned flights.

    ``unseen_share`` is the fraction of planned flights whose code, including null, is absent from the historical data.
    ``shift`` is the total variation distance: the fraction that would have to change code for the distributions to match.
    """
    counts = checkpoint(
        code_frequencies(past_df, columns)
        .withColumnRenamed("n", "n_past")
        .unionByName(
            code_frequencies(planned_df, columns).withColumnRenamed("n", "n_planned"),
            allowMissingColumns=True,
        )
        .groupBy("column_name", "value")
        .agg(
            *[
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("n_past", "n_planned")
            ]
        )
    )
    n_past = col("n_past")
    n_planned = col("n_planned")
    # One row per audited column, so safe to broadcast.
    totals = counts.groupBy("column_name").agg(
        F.sum(n_past).alias("all_past"), F.sum(n_planned).alias("all_planned")
    )
    planned_share = try_divide(n_planned, "all_planned")
    return (
        counts.join(broadcast(totals), "column_name")
        .groupBy("column_name")
        .agg(
            count_if(n_past == 0).alias("n_unseen_codes"),
            F.sum(when(n_past == 0, planned_share).otherwise(0.0)).alias(
                "unseen_share"
            ),
            (F.sum(F.abs(planned_share - try_divide(n_past, "all_past"))) / 2).alias(
                "shift"
            ),
        )
    )
