"""Predefined jobs that each apply one operator to a full table in a data directory and report the results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from flightlens.llm import warc
from flightlens.llm.bpe import decode_ids, encode_texts, resolve_tokenizer_path
from flightlens.llm.exact_dedup import DigestIndex
from flightlens.llm.html_extraction import extract_main_text
from flightlens.llm.line_dedup import drop_repeated_lines
from flightlens.llm.merge_transducer import TOKEN_TYPE
from flightlens.llm.minhash import MinHash
from flightlens.llm.near_dedup import near_duplicate_groups
from flightlens.llm.packing import split_documents, pack_pieces
from flightlens.llm.pii.detection import default_detector, find_personal_data
from flightlens.llm.pii.patterns import BASE_KINDS
from flightlens.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from flightlens.llm.quality_rules import BASE_RULES, apply_rules
from flightlens.runtime import (
    Scratch,
    broadcast_if_small,
    new_shared_path,
    get_shuffle_partitions,
    repartition_if_small,
)
from flightlens.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the ``BASE_KINDS`` spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(
        _read_documents(spark, data_dir), default_detector(spark)
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(_format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def is_held_out() -> Column:
    """Return a predicate that selects the third of documents held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the classifier on the ``docs`` that appear in the ``labels`` table, excluding the holdout set."""
    spark = docs.sparkSession
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", "quality")
        .distinct()
    )
    with Scratch(spark):
        return fit_quality_model(
            docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id")
        )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from each document's text the probability that it is high quality, and flag held-out documents."""
    docs = _read_documents(spark, data_dir)
    scored = score_quality(docs, train_quality_classifier(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing site boilerplate, menus, ads and comments."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word-level token count, with digests of the token IDs and the decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return decode_ids(
        encode_texts(_read_documents(spark, data_dir), tokenizer_path), tokenizer_path
    ).select(
        "doc_id",
        (length("token_ids") / TOKEN_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace.

    Digests are added to the index at ``index_dir``, or to a new index if none is given.
    """
    index = DigestIndex(
        spark,
        index_dir or new_shared_path(spark, "digest-index"),
        get_shuffle_partitions(spark),
    )
    return index.add(read_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, with the results of the base and prose rules."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    reasons = array_join("failed_rules", ",").alias("failed_rules")
    return apply_rules(_read_documents(spark, data_dir)).select(
        "doc_id", *metric_cols, base_failed, "kept", reasons
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages as indexed WARC files to ``archive_dir`` or a new directory, then read and summarise them."""
    output_dir = archive_dir or new_shared_path(spark, "archives")
    warc.archive_pages(read_table(spark, data_dir, "pages"), output_dir)
    return warc.describe_pages(warc.read_records(spark, output_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose five-word shingle sets are at least 85% similar."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), MinHash(min_percent=85)
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated lines from all but the last document with them; return counts and a digest of the cleaned text."""
    cleaned = drop_repeated_lines(_read_documents(spark, data_dir), keep="last")
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split the byte-level tokens of ``docs`` into pieces that fit a sequence, each with an ``ids_crc32`` checksum."""
    encoded = encode_texts(docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return split_documents(encoded, END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", crc32("token_ids")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all document pieces into 1,024-token sequences and return the position of each piece."""
    return pack_pieces(
        token_pieces(_read_documents(spark, data_dir), tokenizer_dir).drop("token_ids")
    )
