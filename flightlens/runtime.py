"""Spark runtime helpers: shared storage, checkpointing, size-checked broadcasts and concurrent actions."""

import atexit
import math
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Self, TypeVar
from urllib.parse import urlsplit

from pyspark import RDD, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
)

from flightlens.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_CONCURRENT_ACTIONS = 10
MAX_SPLITS_PER_SKETCH = 32

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out. It gets a temporary folder that lasts as long
    as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if posixpath.normpath(urlsplit(configured_dir).path) not in (current_dir or ""):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="flightlens-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path on shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _delete_owned_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory path on shared storage and delete the directory on exit."""
    folder = new_shared_path(spark, "scratch")
    try:
        yield folder
    finally:
        _delete_owned_folder(spark, folder)


_current_scratch: ContextVar["Scratch | None"] = ContextVar("scratch", default=None)


class Scratch:
    """Context manager that deletes the intermediate tables created in its scope on exit.

    It tracks the tables that :func:`checkpoint` and :func:`store` write to generated paths, including in nested
    calls. A table written to a caller-supplied path is never deleted.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        self._outer = _current_scratch.get()
        _current_scratch.set(self)
        return self

    def __exit__(self, *_) -> None:
        _current_scratch.set(self._outer)
        self.release(*self._folders)

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from this scope's cleanup and transfer ownership to the enclosing scope, if any."""
        return _register_with_scratch(self._outer, table, self._folders.pop(table))

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables before the scope exits. They must not be read afterwards."""
        for table in tables:
            _delete_owned_folder(self._spark, self._folders.pop(table))


def _register_with_scratch(
    scratch: Scratch | None, table: DataFrame, folder: str
) -> DataFrame:
    if scratch is not None:
        scratch._folders[table] = folder
    return table


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint that preserves its partitions and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    table = rows.checkpoint()
    folder = table._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    return _register_with_scratch(_current_scratch.get(), table, folder)


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back.

    Use this to truncate the lineage of large tables: Parquet is compressed and lets later reads prune columns.
    """
    spark = rows.sparkSession
    folder = path or new_shared_path(spark, "table")
    rows.write.parquet(folder)
    table = spark.read.schema(rows.schema).parquet(folder)
    return (
        table if path else _register_with_scratch(_current_scratch.get(), table, folder)
    )


def release_rdds(spark: SparkSession, *rdds: RDD) -> None:
    """Unpersist the given RDDs and delete their checkpoint files. They must not be read afterwards."""
    for rdd in rdds:
        rdd.unpersist()
        if folder := rdd.getCheckpointFile():
            _delete_owned_folder(spark, folder)


def checkpoint_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``compute`` and delete the intermediate tables it created."""
    with Scratch(spark) as scratch:
        return scratch.keep(checkpoint(compute()))


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if its estimated size is at most ``max_bytes``.

    A larger table uses a shuffle join. Because it is checkpointed, both sides of that join are plain
    exchanges, which is the plan shape that adaptive query execution needs to split skewed partitions.
    """
    lookup = checkpoint(lookup)
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(lookup) if size_bytes <= max_bytes else lookup


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Ensure at least one partition per core before expensive per-row work, shuffling only if there are fewer."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def coalesce_for_sketching(rows: DataFrame) -> DataFrame:
    """Coalesce input splits without a shuffle, because every task produces a large sketch.

    Targets about one task per core, but caps each at a few dozen splits so that failed tasks are cheap to retry.
    """
    return rows.coalesce(_get_sketch_partition_count(rows))


def compute_partial_sketches(rows: DataFrame, *sketches: Column) -> DataFrame:
    """Compute one row of partial sketches per group of partitions, for the caller to merge.

    With n partitions there are about sqrt(n) groups, so each merge at either level combines about sqrt(n) sketches.
    """
    n_partitions = _get_sketch_partition_count(rows)
    grouped_df = rows.coalesce(n_partitions).withColumn(
        "_group", spark_partition_id() % math.isqrt(n_partitions)
    )
    return grouped_df.groupBy("_group").agg(*sketches).drop("_group")


def _get_sketch_partition_count(rows: DataFrame) -> int:
    spark = rows.sparkSession
    min_partitions = math.ceil(rows.rdd.getNumPartitions() / MAX_SPLITS_PER_SKETCH)
    return max(
        spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark),
        min_partitions,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession,
    fn: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run an independent Spark action per item in a thread pool, overlapping stages to keep the cluster busy."""
    get_shared_folder(spark)
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(fn), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions with :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
