"""Incrementally refresh the airport profile, including exact medians, after each load.

The state is a frequency table of delays per airport, so a load is merged without rereading earlier flights. Each
load writes its own state and profile partitions, so a failure mid-load cannot corrupt earlier results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.delay_profiles import (
    with_airport_key,
    delay_frequencies,
    profile_frequencies,
)
from flightlens.operators.populations import modeling_flights
from flightlens.runtime import Scratch
from flightlens.sources import files
from flightlens.sources.reports import OutputFolder, create_empty_df

STATE_TABLE = "delay_frequencies"
PROFILE_TABLE = "airport_profiles"

_PARTITION_PREFIX = "load_id="
_PROFILE_SCHEMA = "airport string, n_flights bigint, mean_dep_delay double, median_dep_delay double, pct_gt15 double"


def list_applied_load_ids(output: OutputFolder) -> list[int]:
    """Return the ids of loads whose profile was fully written, in ascending order."""
    profiles = output / PROFILE_TABLE
    names = [
        name
        for name in files.list_child_names(output.spark, profiles.path)
        if name.startswith(_PARTITION_PREFIX)
    ]
    committed_partitions = [
        name
        for name in names
        if files.is_write_complete(output.spark, profiles.path_of(name))
    ]
    return sorted(
        int(name.removeprefix(_PARTITION_PREFIX)) for name in committed_partitions
    )


def apply_load(flights: DataFrame, load_id: int, output: OutputFolder) -> None:
    """Merge a load into the state and publish the profile. Ids must increase; already applied loads are skipped."""
    applied_ids = list_applied_load_ids(output)
    if load_id in applied_ids:
        return
    if applied_ids and load_id < applied_ids[-1]:
        raise ValueError(
            f"Load {load_id} comes too late: load {applied_ids[-1]} has already been applied."
        )

    state_dir = output / STATE_TABLE
    frequencies_df = delay_frequencies(
        with_airport_key(modeling_flights(flights)), ["airport"]
    )
    if applied_ids:
        frequencies_df = (
            frequencies_df.unionByName(
                state_dir.read_table(f"{_PARTITION_PREFIX}{applied_ids[-1]}")
            )
            .groupBy("airport", "value")
            .agg(F.sum("n").alias("n"), F.sum("n_flights").alias("n_flights"))
        )
    state = state_dir.write_table(f"{_PARTITION_PREFIX}{load_id}", frequencies_df)
    with Scratch(output.spark):
        (output / PROFILE_TABLE).write_table(
            f"{_PARTITION_PREFIX}{load_id}", profile_frequencies(state, ["airport"])
        )


def read_profile_history(output: OutputFolder) -> DataFrame:
    """Read all published profiles, each cumulative up to and including its ``load_id``."""
    profiles = output / PROFILE_TABLE
    paths = [
        profiles.path_of(f"{_PARTITION_PREFIX}{load_id}")
        for load_id in list_applied_load_ids(output)
    ]
    schema = f"{_PROFILE_SCHEMA}, load_id bigint"
    if not paths:
        return create_empty_df(output.spark, schema)
    return (
        output.spark.read.schema(schema)
        .option("basePath", profiles.path)
        .parquet(*paths)
    )
