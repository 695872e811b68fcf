"""Ingest flight CSV files as they arrive in a landing directory."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, when
from pyspark.sql.streaming import StreamingQuery

from flightlens.operators.populations import is_modeling
from flightlens.runtime import Scratch, run_concurrently
from flightlens.sources import files
from flightlens.sources.flight_csv import FLIGHTS_TABLE, QUARANTINE_TABLE, Delivery
from flightlens.sources.lines import (
    file_name_of,
    join_wrapped_lines,
    number_lines,
    scan_lines,
)
from flightlens.sources.reports import OutputFolder
from flightlens.streaming.control import (
    list_batch_files,
    create_file_stream_reader,
    get_checkpoint_folder,
    start,
)

LEDGER_TABLE = "ledger"

# Ids are offset by batch_id * IDS_PER_BATCH to keep flight_id unique across batches.
IDS_PER_BATCH = 2**40

_LEDGER_SCHEMA = "file_name string, n_loaded bigint, n_rejected bigint, n_modeling bigint, mean_delay double"


def _build_ledger(
    batch_files_df: DataFrame, flights: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    modeling_delay = when(is_modeling(flights), col("departure_delay")).alias("delay")
    combined_df = (
        batch_files_df.select(file_name_of(col("path")).alias("file_name"))
        .unionByName(
            flights.select("file_name", "flight_id", modeling_delay),
            allowMissingColumns=True,
        )
        .unionByName(
            rejected_df.select("file_name", "reason"), allowMissingColumns=True
        )
    )
    return combined_df.groupBy("file_name").agg(
        count("flight_id").alias("n_loaded"),
        count("reason").alias("n_rejected"),
        count("delay").alias("n_modeling"),
        avg("delay").alias("mean_delay"),
    )


def load_batch(
    scanned: DataFrame, batch_id: int, output: OutputFolder, multi_line: bool = False
) -> None:
    """Load a micro-batch of whole files. It overwrites its own partition of each table, so replays are idempotent."""
    spark = scanned.sparkSession
    partition = f"batch={batch_id}"
    with Scratch(spark):
        lines_df = number_lines(scanned).withColumn(
            "line_id", col("line_id") + batch_id * IDS_PER_BATCH
        )
        delivery = Delivery(join_wrapped_lines(lines_df) if multi_line else lines_df)
        flights, rejected_df = run_concurrently(
            spark,
            lambda: (output / FLIGHTS_TABLE).write_table(partition, delivery.flights()),
            lambda: (output / QUARANTINE_TABLE).write_table(
                partition, delivery.rejected()
            ),
        )
        batch_files_df = list_batch_files(
            get_checkpoint_folder(output, FLIGHTS_TABLE), batch_id
        )
        (output / LEDGER_TABLE).write_table(
            partition, _build_ledger(batch_files_df, flights, rejected_df)
        )


def start_ingest_stream(
    landing_dir: str,
    output: OutputFolder,
    files_per_batch: int | None = None,
    interval: str | None = None,
    multi_line: bool = False,
) -> StreamingQuery:
    """Load each file in ``landing_dir`` exactly once into the ``flights``, ``quarantine`` and ``ledger`` tables.

    Each line is one record by default. Set ``multi_line`` to allow quoted fields to span lines.
    """
    files.require_path(output.spark, landing_dir, "landing folder")
    raw_lines_df = scan_lines(
        create_file_stream_reader(output.spark, files_per_batch), landing_dir
    )
    sink = partial(load_batch, output=output, multi_line=multi_line)
    return start(
        raw_lines_df.writeStream.foreachBatch(sink), output, FLIGHTS_TABLE, interval
    )


def read_loaded_flights(output: OutputFolder) -> DataFrame:
    """Read all ingested flights, merging schemas to include the extra columns of every batch."""
    return output.spark.read.parquet(
        output.path_of(FLIGHTS_TABLE), mergeSchema=True
    ).drop("batch")


def read_ledger(output: OutputFolder) -> DataFrame:
    """Read per-file ingestion metrics: loaded and rejected row counts, and modeling flight count and mean delay."""
    return output.read_table(LEDGER_TABLE, _LEDGER_SCHEMA)
