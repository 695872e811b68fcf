"""Run NumPy and Arrow code inside Spark tasks, on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import flightlens
from flightlens.llm.arrays import iter_chunks
from flightlens.runtime import new_shared_path
from flightlens.sources.files import write_bytes

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024
# Small enough that arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 256 * 1024

_applications_with_package: set[str] = set()
_package_upload_lock = Lock()


def prepare_tasks(spark: SparkSession) -> None:
    """Distribute this package to executors, and cap the Arrow batch size unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    with _package_upload_lock:
        if sc.applicationId not in _applications_with_package:
            archive_path = f"{new_shared_path(spark, 'package')}.zip"
            write_bytes(spark, archive_path, _zip_package())
            sc.addPyFile(archive_path)
            _applications_with_package.add(sc.applicationId)


def _zip_package() -> bytes:
    package_dir = Path(flightlens.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers outlive their tasks and would otherwise retain it while idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_values(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a non-null string or binary column in chunks, without splitting individual values."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays(
                [func(chunk) for chunk in iter_chunks(batch, chunk_bytes)]
            )
        release_memory()

    prepare_tasks(spark)
    return arrow_udf(apply_in_chunks, result_type)(values)
