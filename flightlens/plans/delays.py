"""Jobs that summarize departure delays by airport, route, airline and calendar feature."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from flightlens.columns import DISPLAY_RANGE, HOLIDAY_FLAGS
from flightlens.functions.delays import clipped_delay, delay_label
from flightlens.functions.times import time_features
from flightlens.functions.values import long_literal
from flightlens.operators import delay_profiles
from flightlens.operators.delay_rates import BUSIEST_SHOWN, tally_delays
from flightlens.operators.distributions import histogram, letter_values
from flightlens.operators.enrichment import with_holiday_flags
from flightlens.operators.heavy_hitters import estimate_busiest_routes
from flightlens.operators.ranking import keep_most_frequent
from flightlens.plans.inputs import read_departed, read_modeling
from flightlens.runtime import checkpoint
from flightlens.sources.reports import OutputFolder
from flightlens.sources.tables import read_master, read_table
from flightlens.study.exploration import report_delays
from flightlens.study.unsupervised import MIN_TO_CLUSTER, MIN_TO_FLAG

CALENDAR_FEATURES = (
    "season",
    "is_weekend",
    "is_rush_morning",
    "is_rush_evening",
    *HOLIDAY_FLAGS,
)
STRICT_MIN_SUPPORT = 10_000_000


def airport_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flight count, mean delay, exact median delay and delay rate per origin airport."""
    return delay_profiles.delay_profile(
        delay_profiles.with_airport_key(read_modeling(spark, data_dir)), ["airport"]
    )


def approx_airport_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the airport delay profile with an approximate median (rank error at most 0.1%)."""
    flights = delay_profiles.with_airport_key(read_modeling(spark, data_dir))
    return delay_profiles.approximate_delay_profile(flights, ["airport"])


def supported_airports(
    spark: SparkSession, data_dir: str, min_flights: int = STRICT_MIN_SUPPORT
) -> DataFrame:
    """Return the airports with enough flights for clustering and anomaly detection.

    Results cover two initial support thresholds: the default and ``min_flights``.
    """
    flight_counts = checkpoint(
        delay_profiles.with_airport_key(read_modeling(spark, data_dir))
        .groupBy("airport")
        .agg(count("*").alias("n_rows"), count("flight_number").alias("n_flights"))
    )
    default_threshold = delay_profiles.default_min_support(
        flight_counts.agg(F.sum("n_rows")).first()[0] or 0
    )
    airports = flight_counts.filter(col("airport").isNotNull())
    threshold_structs = [
        struct(
            lit(min_airports).alias("min_airports"),
            long_literal(threshold).alias("start_bar"),
            long_literal(
                delay_profiles.find_support_threshold(airports, threshold, min_airports)
            ).alias("final_bar"),
        )
        for min_airports, threshold in product(
            (MIN_TO_CLUSTER, MIN_TO_FLAG), {default_threshold, min_flights}
        )
    ]
    return (
        airports.select("airport", "n_flights", inline(array(*threshold_structs)))
        .filter(col("n_flights") >= col("final_bar"))
        .select("min_airports", "start_bar", "airport", "n_flights", "final_bar")
    )


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flight count and mean delay per directed route."""
    return delay_profiles.route_profile(read_modeling(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 120 busiest directed routes, including those without map coordinates."""
    return delay_profiles.busiest_routes(read_modeling(spark, data_dir))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 120 busiest routes with a sketch (count error at most 0.01% of all counted flights)."""
    return estimate_busiest_routes(read_modeling(spark, data_dir))


def delay_breakdowns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write chart tables of delay rates by weekday, month, hour and the busiest airlines, airports and states."""
    flights = read_table(spark, data_dir, "flights")
    return report_delays(
        flights, read_master(spark, data_dir), OutputFolder.at(spark, output_dir)
    )


def calendar_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by season and by the weekend, rush-hour, holiday and day-before-holiday flags."""
    flights = with_holiday_flags(read_modeling(spark, data_dir)).withColumns(
        time_features()
    )
    delay_stats = tally_delays(flights, {name: col(name) for name in CALENDAR_FEATURES})
    return delay_stats.withColumnsRenamed(
        {"dimension": "feature", "group_key": "feature_value"}
    ).drop("n_delayed")


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of clipped departure delays with 80 equal-width bins."""
    return histogram(read_departed(spark, data_dir))


def top_airline_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 busiest airlines' departed flights, with labels and clipped delays for comparing carriers."""
    flights = keep_most_frequent(
        read_departed(spark, data_dir), "airline", BUSIEST_SHOWN["airline"]
    )
    clipped = clipped_delay(DISPLAY_RANGE).alias("delay_clipped")
    return flights.select("flight_id", "airline", delay_label().alias("label"), clipped)


def airline_letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay letter values (nested quantiles extending into the tails) for the 12 busiest airlines."""
    return letter_values(read_departed(spark, data_dir))


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's name, total, cancelled and diverted flight counts, and departure delay statistics."""
    flights = read_table(spark, data_dir, "flights")
    airlines = read_table(spark, data_dir, "airlines")
    return delay_profiles.score_airlines(flights, airlines)
