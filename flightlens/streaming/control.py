"""Structured Streaming helpers for file sources, state stores, checkpoints and starting queries."""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from flightlens.sources import files
from flightlens.sources.reports import OutputFolder

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the off-heap RocksDB state store for queries started in this block, unless a provider is already set."""
    if spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER_KEY)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader, limited to ``files_per_batch`` new files per micro-batch if given."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read existing and newly arriving Parquet files in ``folder`` as a stream."""
    files.require_path(spark, folder, "folder to watch")
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(spark.read.parquet(folder).schema)
        .parquet(folder)
    )


def get_checkpoint_folder(output: OutputFolder, name: str) -> OutputFolder:
    """Return the checkpoint location of the query that writes the table ``name``."""
    return output / "progress" / name


def list_batch_files(checkpoint_dir: OutputFolder, batch_id: int) -> DataFrame:
    """Return the ``path`` of each file in a micro-batch. Uses the file source log, since empty files have no rows."""
    spark = checkpoint_dir.spark

    def read_log_offset(batch: int) -> int:
        offset_log = files.read_text(spark, checkpoint_dir.path_of(f"offsets/{batch}"))
        return (
            json.loads(offset_log.splitlines()[-1])["logOffset"] if offset_log else -1
        )

    first = read_log_offset(batch_id - 1) + 1
    last = read_log_offset(batch_id)
    logs = [
        checkpoint_dir.path_of(f"sources/0/{{{offset},{offset}.compact}}")
        for offset in range(first, last + 1)
    ]
    source_log_df = spark.read.schema("path string, batchId bigint").json(logs)
    return source_log_df.filter(col("batchId").between(first, last)).select("path")


def start(
    writer: DataStreamWriter, output: OutputFolder, name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint if one exists.

    With a trigger ``interval`` such as '1 minute' it keeps running. Otherwise it processes available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", get_checkpoint_folder(output, name).path)
        .trigger(**trigger)
        .start()
    )


def start_append_stream(
    df: DataFrame, output: OutputFolder, name: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to the table ``name``. The sink's metadata log hides uncommitted files from readers."""
    return start(
        df.writeStream.format("parquet").option("path", output.path_of(name)),
        output,
        name,
        interval,
    )
