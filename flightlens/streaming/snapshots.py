"""Rotating snapshots that keep a small table readable while it is replaced after every micro-batch.

Snapshots rotate through a fixed set of directories. Each gets a batch id marker once it is fully written. Readers
use the snapshot with the highest batch id, which will not be overwritten for several more batches.
"""

from pyspark.sql import DataFrame

from flightlens.sources import files
from flightlens.sources.reports import OutputFolder, create_empty_df

N_SNAPSHOTS = 4

_NO_BATCH_ID = -1


def _read_snapshot_batch_ids(table: OutputFolder) -> dict[str, int]:
    names = [f"snapshot-{index}" for index in range(N_SNAPSHOTS)]
    return {
        name: int(
            files.read_text(table.spark, table.path_of(f"{name}/_batch"))
            or _NO_BATCH_ID
        )
        for name in names
    }


def publish_snapshot(rows: DataFrame, batch_id: int, table: OutputFolder) -> None:
    """Overwrite the oldest snapshot with ``rows``, then write its batch id marker to make it visible to readers."""
    ids = _read_snapshot_batch_ids(table)
    oldest = min(ids, key=ids.get)
    table.write_table(oldest, rows)
    files.write_text(table.spark, table.path_of(f"{oldest}/_batch"), str(batch_id))


def read_snapshot(table: OutputFolder, schema: str) -> DataFrame:
    """Read the latest complete snapshot, or return an empty DataFrame if none has been published."""
    ids = _read_snapshot_batch_ids(table)
    latest = max(ids, key=ids.get)
    return (
        create_empty_df(table.spark, schema)
        if ids[latest] == _NO_BATCH_ID
        else table.read_table(latest, schema)
    )
