"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Every stage takes ``(spark, docs, data_dir)``, and all but the last preserve the input columns. Null text is treated
as empty, rows that share an id are treated as one document, and empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from flightlens.llm.line_dedup import drop_repeated_lines
from flightlens.llm.near_dedup import drop_near_duplicates
from flightlens.llm.packing import pack_pieces
from flightlens.llm.pii.detection import default_detector, redact
from flightlens.llm.quality_classifier import score_quality
from flightlens.llm.queries import train_quality_classifier, token_pieces
from flightlens.runtime import Scratch, repartition_if_small, store
from flightlens.sources import files
from flightlens.sources.tables import read_table


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest all input columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _unwrap_rows(wrapped: DataFrame) -> DataFrame:
    """Restore the original columns with the updated text, refreshing ``n_chars`` if present. Null text stays null."""
    row = col("row")
    text = when(col("row.text").isNotNull(), col("text"))
    if "n_chars" in wrapped.schema["row"].dataType.names:
        row = row.withField(
            "n_chars", when(text != row["text"], length(text)).otherwise(row["n_chars"])
        )
    return wrapped.select(row.withField("text", text).alias("row")).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table in ``data_dir``."""
    docs = repartition_if_small(docs)
    return (
        score_quality(_wrap_rows(docs), train_quality_classifier(docs, data_dir))
        .filter(col("predicted") == 1)
        .select("row.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping each in the last one. No documents are dropped."""
    return _unwrap_rows(drop_repeated_lines(_wrap_rows(docs), keep="last"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, linked by 80% overlap of five-word shingles."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII (addresses, numbers and secrets) with its entity type."""
    return _unwrap_rows(redact(_wrap_rows(docs), default_detector(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece, with its ``token_ids`` and its position in a 1,024-token sequence."""
    return pack_pieces(token_pieces(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output as Parquet and releasing the previous one."""
    docs = read_table(spark, data_dir, "documents")
    previous_outputs = []
    with Scratch(spark) as pipeline_scratch:
        for _, stage in STAGES:
            with Scratch(spark) as stage_scratch:
                docs = stage_scratch.keep(store(stage(spark, docs, data_dir)))
            pipeline_scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return pipeline_scratch.keep(docs)


def _find_completed_attempt(spark: SparkSession, folder: str) -> str | None:
    attempts = (
        f"{folder}/{name}" for name in sorted(files.list_child_names(spark, folder))
    )
    return next(
        (attempt for attempt in attempts if files.is_write_complete(spark, attempt)),
        None,
    )


def run_resumably(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under ``work_dir`` so that reruns skip completed stages.

    Each stage attempt writes to its own directory, so nothing is overwritten. Use a new ``work_dir`` for new input.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        if completed_path := _find_completed_attempt(spark, f"{work_dir}/{name}"):
            docs = spark.read.parquet(completed_path)
        else:
            with Scratch(spark):
                docs = store(
                    stage(spark, docs, data_dir),
                    f"{work_dir}/{name}/attempt-{uuid.uuid4().hex}",
                )
    return docs
