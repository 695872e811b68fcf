"""Tests for the predefined jobs and the corpus pipeline, run on the sample tables."""

import html
import re

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flightlens.llm import queries, queries_sql
from flightlens.llm.bpe import decode_ids, resolve_tokenizer_path
from flightlens.runtime import MAX_BROADCAST_BYTES, broadcast_if_small, store
from tests.comparing import (
    assert_no_cross_joins_or_row_udfs,
    assert_same_rows,
    run_sql,
    list_shared_table_paths,
)
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint"


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.archive_round_trip, queries_sql.ARCHIVED_PAGES_SQL),
        (queries.repeated_lines, queries_sql.REPEATED_LINES_SQL),
    ],
    ids=["exact_duplicates", "archive_round_trip", "repeated_lines"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, sql):
    assert_same_rows(job(spark, medium_dir), run_sql(sql, medium_dir))


SCHEMAS = {
    queries.personal_data: "n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string",
    queries.token_round_trip: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.rule_verdicts: "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean,failed_rules:string",
    queries.near_duplicates: "n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.packed_pieces: "piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint",
}


@pytest.mark.parametrize("job", SCHEMAS)
def test_job_output_covers_every_document(spark, small_dir, job):
    result_df = job(spark, small_dir)
    assert result_df.schema.simpleString() == f"struct<doc_id:bigint,{SCHEMAS[job]}>"
    doc_ids = pq.read_table(f"{small_dir}/documents.parquet")["doc_id"].to_pylist()
    assert {row.doc_id for row in result_df.collect()} == set(doc_ids)
    assert_no_cross_joins_or_row_udfs(result_df)


def test_quality_predictions_are_accurate_on_held_out_documents(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    held_out = (
        queries.quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert len(held_out) > 100 and sum(
        row.predicted == row.quality for row in held_out
    ) >= 0.97 * len(held_out)


def test_main_text_extracts_article_from_each_sample_page(spark, medium_dir):
    def extract_article_text(page_html):
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = pq.read_table(f"{medium_dir}/pages.parquet").to_pylist()
    texts = {
        row.page_id: row.text for row in queries.main_text(spark, medium_dir).collect()
    }
    assert texts == {
        page["page_id"]: extract_article_text(page["html"]) for page in pages
    }


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a synthetic corpus of labelled clean and low-quality texts, plus one case per downstream stage."""
    notice = "This notice stands under three documents."
    texts = {
        n: (
            generate_prose(n, 80)
            if n % 4
            else generate_prose(n, 80).upper().replace(" ", "?? ")
        )
        for n in range(120)
    }
    texts |= {n: f"{generate_prose(n, 60)}\n{notice}" for n in (201, 202, 203)}
    texts |= {
        301: generate_prose(301, 200),
        302: generate_prose(301, 195),
        401: f"{generate_prose(401, 90)} jo@example.org {generate_prose(402, 9)}",
    }
    data_dir = tmp_path_factory.mktemp("planted")
    docs = spark.createDataFrame(
        [(n, text, None, len(text)) for n, text in texts.items()], DOCUMENT_SCHEMA
    )
    docs.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(120)], "doc_id bigint, quality int"
    )
    labels.coalesce(1).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "broadcast_bytes", [MAX_BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"]
)
def test_pipeline_applies_every_stage(spark, planted_dir, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(broadcast_if_small, "__defaults__", (broadcast_bytes,))
    spark, paths_before = spark.newSession(), list_shared_table_paths(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    packed_df = corpus_pipeline.run(spark, planted_dir)
    assert (
        len(
            [
                path
                for path in list_shared_table_paths(spark) - paths_before
                if path.is_dir()
            ]
        )
        == 1
    )

    decoded = decode_ids(
        packed_df, resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    ).collect()
    expected = {n: generate_prose(n, 80) for n in range(120) if n % 4} | {
        n: generate_prose(n, 60) for n in (201, 202)
    }
    expected |= {
        203: f"{generate_prose(203, 60)}\nThis notice stands under three documents.",
        301: generate_prose(301, 200),
    }
    expected[401] = f"{generate_prose(401, 90)} [EMAIL] {generate_prose(402, 9)}"
    assert {row.doc_id: row.text[:-1] for row in decoded} == expected


def test_pipeline_resumes_from_failed_stage(spark, planted_dir, tmp_path, monkeypatch):
    stage_calls = []

    def make_filter_stage(condition):
        def stage(spark, docs, data_dir):
            stage_calls.append(condition)
            return docs.filter(condition)

        return stage

    even_id_filter = "doc_id % 2 = 0"
    failing_filter = "assert_true(doc_id < 0, 'stopped') IS NULL"
    low_id_filter = "doc_id < 5"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            ("first", make_filter_stage(even_id_filter)),
            ("second", make_filter_stage(failing_filter)),
        ],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_resumably(spark, planted_dir, str(tmp_path))
    corpus_pipeline.STAGES[1] = "second", make_filter_stage(low_id_filter)
    for _ in range(2):
        docs = corpus_pipeline.run_resumably(spark, planted_dir, str(tmp_path))
        assert sorted(row.doc_id for row in docs.collect()) == [0, 2, 4]
    assert stage_calls == [even_id_filter, failing_filter, low_id_filter]


@pytest.mark.parametrize("n_rows", [0, 99])
def test_stages_handle_edge_case_rows_and_preserve_columns(spark, planted_dir, n_rows):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 1_000),
        (None, "mail a@b.co"),
        (1, generate_prose(1, 30_000)),
        (1, generate_prose(1, 30_000)),
    ][:n_rows]
    raw_df = spark.createDataFrame(
        [(n, text, None, text and len(text) or 0) for n, text in rows], DOCUMENT_SCHEMA
    )
    docs = input_df = with_conflicting_columns(
        raw_df.coalesce(2), "score", "predicted", "n_lines", "token_ids", "length"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, planted_dir))
        assert docs.dtypes == input_df.dtypes
    assert [(row.n_chars, row.score) for row in docs.collect()] == [
        (len(r.text or ""), "mine") for r in docs.collect()
    ]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, planted_dir).filter(
        "piece = 0"
    ).count() == len(rows)
