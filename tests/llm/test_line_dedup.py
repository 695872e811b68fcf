"""Tests for corpus-wide line deduplication and the Bloom filters that select duplicate candidates."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count_if

from flightlens.llm.bloom import find_duplicate_candidates
from flightlens.llm.line_dedup import drop_repeated_lines
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def reference_dedup_lines(rows, choose):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 20
            or len(ids := doc_ids_by_line[normalize(line)]) < 3
            or doc_id == choose(ids - {None})
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("keep", "choose", "bits_per_line"), [("last", max, 16), ("first", min, 0.5)]
)
def test_line_dedup_matches_reference_regardless_of_bloom_filter_saturation(
    spark, keep, choose, bits_per_line
):
    rng = random.Random(3)
    line_pool = [generate_prose(seed, 6) for seed in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ]
    formatters = (str, str.upper, " \t{}\r".format, " {}".format)
    rows = [
        (
            n,
            "\n".join(
                rng.choice(formatters)(rng.choice(line_pool)) for _ in range(n % 9)
            ),
        )
        for n in range(120)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 200),
        rows[8],
        rows[8],
        (None, rows[7][1]),
        (7, rows[17][1]),
    ]
    rows += [
        (300, "\n".join(line_pool * 100)),
        (301, "only in one document, but often\n" * 5),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "line", "digest", "n_lines"
    )
    result = drop_repeated_lines(
        docs_df, keep=keep, bits_per_line=bits_per_line
    ).collect()
    actual = [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result]
    assert sorted(actual, key=repr) == sorted(
        reference_dedup_lines(rows, choose), key=repr
    )
    assert {(row.line, row.id, row["_work_0"]) for row in result} == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_bloom_filters_find_all_duplicates_with_few_false_positives(spark):
    same_partition_duplicates_df = spark.range(0, 2_000, numPartitions=1).select(
        (-1 - col("id") % 1_000).alias("id")
    )
    keys_df = (
        spark.range(0, 100_000, numPartitions=3)
        .union(spark.range(0, 1_000, numPartitions=1))
        .union(same_partition_duplicates_df)
    )
    candidates_df = find_duplicate_candidates(keys_df, col("id"))
    n_duplicates, n_false_positives = candidates_df.agg(
        count_if(col("id") < 1_000), count_if(col("id") >= 1_000)
    ).first()
    assert n_duplicates == 4_000 and n_false_positives < 1_000
    assert "Exchange" not in get_physical_plan(candidates_df)


@pytest.mark.parametrize("max_broadcast_words", [1, 333])
def test_bloom_filter_over_broadcast_limit_returns_same_candidates(
    spark, max_broadcast_words
):
    keys_df = spark.range(0, 21_000, numPartitions=3).select(
        (col("id") % 20_000).alias("id")
    )
    candidates_df = find_duplicate_candidates(
        keys_df, col("id"), max_broadcast_words=max_broadcast_words
    )
    assert_same_rows(candidates_df, find_duplicate_candidates(keys_df, col("id")))
