"""Streaming jobs over actual and scheduled flights.

Records can arrive months late and must still be counted, so no watermark is set. The state has one entry per output
key: per reporting group, per airport and day, or per scheduled flight. The last two grow without bound, so
their state is stored on disk rather than on the heap.
"""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, month, year
from pyspark.sql.streaming import StreamingQuery

from flightlens.functions.times import departure_hour, flight_date
from flightlens.ml.scoring import score_scheduled_flights
from flightlens.operators.delay_profiles import with_airport_key, delay_totals
from flightlens.operators.delay_rates import report_dimensions, tally_delays
from flightlens.operators.enrichment import enrich
from flightlens.operators.populations import (
    departed_flights,
    is_modeling,
    modeling_flights,
)
from flightlens.sources.reports import OutputFolder
from flightlens.streaming.control import start, start_append_stream, state_on_disk
from flightlens.streaming.snapshots import publish_snapshot, read_snapshot
from flightlens.streaming.upsert import upsert

ENRICHED_TABLE = "enriched_flights"
DELAY_RATES_TABLE = "delay_rates"
AIRPORT_DAYS_TABLE = "airport_days"
SCORES_TABLE = "schedule_scores"

_DELAY_RATES_SCHEMA = (
    "dimension string, group_key string, n bigint, n_delayed bigint, delay_rate double"
)
_AIRPORT_DAY_KEYS = ["airport", "flight_date"]
_AIRPORT_DAYS_SCHEMA = "airport string, flight_date date, n_rows bigint, n_flights bigint, mean_dep_delay double, pct_gt15 double"


def start_enrichment_stream(
    flights: DataFrame,
    airports: DataFrame | None,
    output: OutputFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each flight enriched with its date, states, holiday flags, departure hour and ``is_modeling`` flag."""
    enriched_df = enrich(flights, airports).withColumns(
        {
            "flight_date": flight_date(),
            "dep_hour": departure_hour(),
            "is_modeling": coalesce(is_modeling(flights), lit(False)),
        }
    )
    return start_append_stream(enriched_df, output, ENRICHED_TABLE, interval)


def start_delay_rates_stream(
    flights: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Publish the running delay rates by weekday, month, hour, airline and airport after every micro-batch."""
    rates_df = tally_delays(departed_flights(flights), report_dimensions(flights)).drop(
        "mean_delay"
    )
    sink = partial(publish_snapshot, table=output / DELAY_RATES_TABLE)
    return start(
        rates_df.writeStream.outputMode("complete").foreachBatch(sink),
        output,
        DELAY_RATES_TABLE,
        interval,
    )


def read_delay_rates(output: OutputFolder) -> DataFrame:
    """Read the latest snapshot of the running delay rates."""
    return read_snapshot(output / DELAY_RATES_TABLE, _DELAY_RATES_SCHEMA)


def start_airport_days_stream(
    flights: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Upsert delay metrics per airport and day. Each micro-batch rewrites only the affected monthly partitions."""
    keyed_df = with_airport_key(modeling_flights(flights)).withColumn(
        "flight_date", flight_date()
    )
    year_month = year("flight_date") * 100 + month("flight_date")
    daily_df = delay_totals(keyed_df, _AIRPORT_DAY_KEYS).withColumn(
        "year_month", year_month
    )
    sink = partial(
        upsert,
        output=output,
        name=AIRPORT_DAYS_TABLE,
        keys=_AIRPORT_DAY_KEYS,
        partition="year_month",
    )
    with state_on_disk(flights.sparkSession):
        return start(
            daily_df.writeStream.outputMode("update").foreachBatch(sink),
            output,
            AIRPORT_DAYS_TABLE,
            interval,
        )


def read_airport_days(output: OutputFolder) -> DataFrame:
    """Read the current delay metrics per airport and day."""
    return output.read_table(AIRPORT_DAYS_TABLE, _AIRPORT_DAYS_SCHEMA)


def start_scoring_stream(
    schedule: DataFrame,
    airports: DataFrame | None,
    model_path: str,
    output: OutputFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate scheduled flights and score each one with the classifier saved at ``model_path``."""
    scores_df = score_scheduled_flights(
        schedule, airports, PipelineModel.load(model_path)
    )
    with state_on_disk(schedule.sparkSession):
        return start_append_stream(scores_df, output, SCORES_TABLE, interval)
