"""Exact deduplication against a persistent digest index, using only DataFrame operations."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from flightlens.functions.values import named
from flightlens.llm.frames import SPACE_PATTERN, text_or_empty
from flightlens.runtime import Scratch, store
from flightlens.sources import files

DEFAULT_BUCKETS = 256


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text`` with ASCII whitespace removed."""
    return unhex(sha2(regexp_replace(text, SPACE_PATTERN, ""), 256))


class DigestIndex:
    """A Parquet table at ``path`` that maps every text digest seen so far to the id of the retained document.

    The table is bucketed and sorted by digest, so joining a batch does not shuffle the index. The bucket count is
    recorded at creation and cannot change; allow one bucket per few million expected texts.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int = DEFAULT_BUCKETS
    ):
        path = files.qualify_path(spark, path)
        saved_n_buckets = files.read_text(spark, f"{path}/_buckets")
        if not saved_n_buckets:
            files.write_text(spark, f"{path}/_buckets", str(n_buckets))
        self.spark = spark
        self.n_buckets = int(saved_n_buckets or n_buckets)
        self.table_name = (
            f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table_name} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS LOCATION {{path}}""",
            path=path,
        )

    def entries(self) -> DataFrame:
        """Refresh the index table and return its current ``digest`` and ``keep_id`` rows."""
        self.spark.catalog.refreshTable(self.table_name)
        return self.spark.table(self.table_name)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is not in the index, using a sort-merge anti-join with one task per bucket."""
        return self._merged(df, "left_anti")

    def _merged(self, df: DataFrame, how: str) -> DataFrame:
        return df.repartition(self.n_buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def compacted(self, path: str, n_buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new ``path`` with one sorted file per bucket, optionally rebucketing to ``n_buckets``.

        Every batch adds a file to each bucket, so switch to a compacted copy periodically. This index is not modified,
        and calling again resumes an interrupted copy.
        """
        compacted_index = DigestIndex(self.spark, path, n_buckets or self.n_buckets)
        compacted_index.unseen(self.entries()).write.insertInto(
            compacted_index.table_name
        )
        return compacted_index

    def add(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Deduplicate a batch internally and against all previous batches, and append its new digests.

        Texts are compared ignoring ASCII whitespace, with null treated as empty. An already indexed text keeps its
        existing document. For a new text, the row with the most code points is retained, with ties broken by smallest
        id (nulls last). Among identical rows, only one is marked ``kept``. This is idempotent: retrying a batch, for
        example after a failure, returns the same result and appends no duplicates.

        Returns one row per row of ``docs``, with only these columns: ``doc_id``, ``keep_id``,
        ``group_size`` (rows in this batch with the same digest), ``kept`` and ``text_sha256``.
        """
        hashed_docs = store(
            docs.select(
                named(id_col).cast("bigint").alias("doc_id"),
                text_digest(text_or_empty(text_col)).alias("digest"),
                length(text_or_empty(text_col)).alias("n_chars"),
                monotonically_increasing_id().alias("row"),
            )
        )
        sort_key = struct(-col("n_chars"), isnull("doc_id"), "doc_id", "row")
        with Scratch(self.spark) as scratch:
            groups = store(
                hashed_docs.groupBy("digest").agg(
                    F.min(sort_key).alias("best"), count("*").alias("group_size")
                )
            )
            self.unseen(groups).select("digest", "best.doc_id").write.insertInto(
                self.table_name
            )
            resolved_groups = scratch.keep(store(self._merged(groups, "inner")))
        # Both sides are plain table scans, so AQE can split skewed partitions caused by large duplicate groups.
        return hashed_docs.join(resolved_groups, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            (
                (col("row") == col("best.row"))
                & col("doc_id").eqNullSafe(col("keep_id"))
            ).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )
