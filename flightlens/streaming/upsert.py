"""Fault-tolerant, idempotent upserts into a partitioned Parquet table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flightlens.runtime import Scratch, store
from flightlens.sources import files
from flightlens.sources.reports import OutputFolder
from flightlens.streaming.control import get_checkpoint_folder


def _merge_affected_partitions(
    changes: DataFrame, table_path: str, keys: Sequence[str], partition: str
) -> DataFrame:
    """Merge ``changes`` with the existing rows of the affected partitions. Other partitions are not read."""
    spark = changes.sparkSession
    if not files.exists(spark, table_path):
        return changes
    partition_values = [
        row[0] for row in changes.select(partition).distinct().collect()
    ]
    existing_df = (
        spark.read.schema(changes.schema)
        .parquet(table_path)
        .filter(col(partition).isin(partition_values))
    )
    return existing_df.join(changes, list(keys), "left_anti").unionByName(changes)


def upsert(
    changes: DataFrame,
    batch_id: int,
    output: OutputFolder,
    name: str,
    keys: Sequence[str],
    partition: str,
) -> None:
    """Upsert ``changes`` into the table ``name`` by ``keys``, rewriting only the affected partitions.

    Partition overwrite is not atomic, so the merged rows are first staged along with the batch id. A replay of
    that batch publishes the staged copy instead of reading a partially overwritten table.
    """
    spark = changes.sparkSession
    table_path = output.path_of(name)
    staging_dir = get_checkpoint_folder(output, name) / "pending"
    staged_batch_id = int(files.read_text(spark, staging_dir.path_of("batch_id")) or -1)
    with Scratch(spark):
        # A stateful query commits its state only if the batch is consumed, so materialize it even on a replay.
        changes = store(changes)
        if batch_id < staged_batch_id:
            return
        if batch_id > staged_batch_id:
            staging_dir.write_table(
                "rows", _merge_affected_partitions(changes, table_path, keys, partition)
            )
            files.write_text(spark, staging_dir.path_of("batch_id"), str(batch_id))
    writer = (
        staging_dir.read_table("rows")
        .hint("rebalance", partition)
        .write.partitionBy(partition)
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        table_path, mode="overwrite"
    )
