"""Write web pages as WARC archives, make whole-file gzip archives seekable, and read records by their index.

A single-stream gzip archive is not splittable: one task must read it from the start. :func:`normalise_archives`
decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of offsets. This allows
random access to records and lets any number of tasks read the same archive in parallel.
"""

import json
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlens.functions.values import named
from flightlens.llm import warc_files
from flightlens.llm.frames import text_or_empty
from flightlens.llm.tasks import BATCH_BYTES, prepare_tasks
from flightlens.runtime import Scratch, broadcast_if_small, scratch_folder, store
from flightlens.sources import files

MIN_REVISIT_BYTES = 1000
INDEX_SUFFIX = ".index.jsonl"
PAGE_ID_HEADER = "X-Page-ID"
REFERS_TO_PAGE_HEADER = "X-Refers-To-Page-ID"
# The WARC 1.1 profile for revisit records with an unchanged payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, target_uri string"
SUMMARY_SCHEMA = "source string, archive string, n_records bigint, error string"
RECORD_SCHEMA = "archive string, offset bigint, headers map<string,string>, http_head string, payload binary"

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _format_header(name: str, value: Column) -> Column:
    """Format a header line, returning null if ``value`` is null."""
    return concat(lit(f"{name}: "), value.cast("string"))


def _record_id(page: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    name_hash = md5(concat_ws("\n", page["id"].cast("string"), page["uri"], "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_records(pages: DataFrame, date: str) -> DataFrame:
    """Serialise each page as a WARC record, using a revisit record if its ``original`` is another page."""
    page, original = col("page"), col("original")
    is_revisit = original.isNotNull() & ~original["id"].eqNullSafe(page["id"])
    http_head = format_string(_HTTP_HEAD, octet_length("html"))
    body = when(is_revisit, "").otherwise(col("html"))
    revisit_headers = {
        "WARC-Profile": lit(IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": _record_id(original),
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": lit(date),
        REFERS_TO_PAGE_HEADER: original["id"],
    }
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": lit(date),
        "WARC-Target-URI": page["uri"],
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        PAGE_ID_HEADER: page["id"],
        **{name: when(is_revisit, value) for name, value in revisit_headers.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_head) + octet_length(body),
    }
    lines = [_format_header(name, value) for name, value in headers.items()]
    return pages.select(
        concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), concat(http_head, body))
    )


def write_stream_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one record per row to a new ``folder``, as one gzip stream per task at the fastest compression level.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written as a response
    and the others as revisits. Rows tied on that ID are all responses, and null IDs sort lowest. Null HTML becomes an
    empty payload. Null URLs default to ``about:blank``, and whitespace in URLs is escaped.
    """
    uri = regexp_replace(
        coalesce(named(url).cast("string"), lit("about:blank")), r"[\x00-\x20]", "%20"
    )
    hashed = pages.select(
        struct(named(key).alias("id"), uri.alias("uri")).alias("page"),
        text_or_empty(html).alias("html"),
        sha1(text_or_empty(html)).alias("digest"),
    )
    digest_groups = hashed.where(octet_length("html") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = digest_groups.agg(
        F.max("page").alias("original"), count("*").alias("n")
    ).where(col("n") > 1)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    with Scratch(pages.sparkSession):
        writer = _build_records(
            hashed.join(broadcast_if_small(originals), "digest", "left"), date
        ).write
        writer.option("zlib.compress.level", "BEST_SPEED").text(
            folder, compression="gzip", lineSep="\r\n\r\n"
        )


def _list_source_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the archives in ``folder`` with their ``source`` path and output file ``name``."""
    name = regexp_replace(
        substring_index("path", "/", -1), r"(\.warc|\.txt)?\.gz$", ".warc.gz"
    )
    source_files = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.gz")
    sources = source_files.select(col("path").alias("source"), name.alias("name"))
    if collision := sources.groupBy("name").count().where(col("count") > 1).first():
        raise ValueError(
            f"Several archives in {folder} would be rewritten as {collision.name}."
        )
    return sources


def _normalise_archive(folder: str, source: str, name: str) -> dict:
    summary = {"source": source, "archive": name, "n_records": 0, "error": None}
    with (
        warc_files.publishing(f"{folder}/{name}{INDEX_SUFFIX}") as index,
        warc_files.publishing(f"{folder}/{name}") as archive,
    ):
        try:
            for headers, member in warc_files.iter_gzip_members(source):
                entry = {
                    "archive": name,
                    "offset": archive.tell(),
                    "length": len(member),
                    "record_type": headers.get("warc-type"),
                    "record_id": headers.get("warc-record-id"),
                    "target_uri": headers.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                summary["n_records"] += 1
        except warc_files.CORRUPTION_ERRORS as exc:
            summary["error"] = str(exc)
    return summary


def normalise_archives(
    spark: SparkSession, source_folder: str, folder: str
) -> DataFrame:
    """Rewrite each ``*.gz`` archive in ``source_folder`` to ``folder`` with one gzip member per record and an index.

    Record bytes are preserved. Each task buffers one compressed record at a time. Files get their final names only
    when complete, so failed tasks and entire runs are safe to retry. Corrupt archives retain the records before the
    corruption, and output name collisions are rejected before anything is written. Returns ``source``,
    ``archive``, ``n_records`` and ``error`` (null on success) for each file.
    """
    folder, schema = files.qualify_path(spark, folder), to_arrow_schema(
        StructType.fromDDL(SUMMARY_SCHEMA)
    )
    if folder == files.qualify_path(spark, source_folder):
        raise ValueError("Archives cannot be rewritten in place.")

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    _normalise_archive(folder, **archive)
                    for archive in batch.to_pylist()
                ],
                schema,
            )

    sources = _list_source_archives(spark, source_folder)
    prepare_tasks(spark)
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    return store(sources.mapInArrow(normalise_partition, SUMMARY_SCHEMA))


def archive_pages(pages: DataFrame, folder: str, **options) -> None:
    """Write ``pages`` to an empty ``folder`` as indexed archives. See :func:`write_stream_archives` for options."""
    spark = pages.sparkSession
    if files.list_child_names(spark, folder):
        raise FileExistsError(
            f"{folder} is not empty, so its pages could end up archived twice."
        )
    with Scratch(spark), scratch_folder(spark) as staging_folder:
        write_stream_archives(pages, staging_folder, **options)
        if (
            failure := normalise_archives(spark, staging_folder, folder)
            .where(col("error").isNotNull())
            .first()
        ):
            raise OSError(f"{failure.archive} is incomplete: {failure.error}")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the location, type, ID and target URI of each record in the normalised archives in ``folder``."""
    return spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_records(
    spark: SparkSession, folder: str, index: DataFrame | None = None
) -> DataFrame:
    """Read the records listed in ``index``, or all by default. Filter :func:`read_index` output to read a subset.

    Keys in ``headers`` are lowercase. For HTTP records, ``http_head`` holds the start line and headers and ``payload``
    holds the raw body. For other records, ``payload`` is the entire content block.
    """
    index = read_index(spark, folder) if index is None else index
    folder, schema = files.qualify_path(spark, folder), to_arrow_schema(
        StructType.fromDDL(RECORD_SCHEMA)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = warc_files.MemberReader(folder)
        records = []
        n_bytes = 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            headers, http_head, payload = warc_files.split_record(
                reader.inflate(**entry)
            )
            records.append(
                entry
                | {
                    "headers": list(headers.items()),
                    "http_head": http_head,
                    "payload": payload,
                }
            )
            n_bytes += entry["length"] + len(payload)
            if n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    prepare_tasks(spark)
    return index.select("archive", "offset", "length").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type`` and ``refers_to`` per record.

    Size and digest are computed from the payload for responses. Revisits have no payload, so both are read from
    their headers, which describe the original payload.
    """
    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_bytes = regexp_extract(
        "http_head", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("bigint")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return records.select(
        headers[PAGE_ID_HEADER.lower()].try_cast("bigint").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(octet_length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers[REFERS_TO_PAGE_HEADER.lower()].try_cast("bigint").alias("refers_to"),
    )
