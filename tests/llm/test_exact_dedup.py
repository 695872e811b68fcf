"""Tests for exact deduplication with the persistent digest index."""

import hashlib

import pyarrow.parquet as pq

from flightlens.llm.exact_dedup import DigestIndex
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.texts import documents, with_conflicting_columns


def collect_dedup_results(df):
    return sorted(
        ((row.doc_id, row.keep_id, row.group_size, row.kept) for row in df.collect()),
        key=repr,
    )


def test_keeps_one_row_per_group_by_longest_text_then_lowest_id(spark, tmp_path):
    long_text = "word " * 200_000
    rows = [
        (1, "a b"),
        (2, "a\t\nb"),
        (3, " ab "),
        (4, "a b"),
        (5, None),
        (6, ""),
        (7, long_text),
        (7, long_text),
    ]
    rows += [(8, long_text + "!"), (None, "z"), (9, "z")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "digest", "keep_id", "n_chars"
    )
    result_df = DigestIndex(spark, str(tmp_path / "index"), 4).add(docs_df)
    assert collect_dedup_results(result_df) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 1, True),
        (9, 9, 2, True),
        (None, 9, 2, False),
    ]
    assert (
        result_df.filter("doc_id = 1").first().text_sha256
        == hashlib.sha256(b"ab").hexdigest()
    )
    assert "Python" not in get_physical_plan(result_df)


def test_add_deduplicates_across_batches_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    index = DigestIndex(spark, path, 4)
    assert index.add(documents(spark, [])).collect() == []
    index.add(documents(spark, [(10, "old"), (11, "other")]))
    spark.sql(f"DROP TABLE {index.table_name}")

    reopened = DigestIndex(spark, path, 99)
    batch_df = documents(spark, [(1, "o l d"), (2, "new"), (3, "new")])
    expected = [(1, 10, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
    assert (
        collect_dedup_results(reopened.add(batch_df))
        == collect_dedup_results(reopened.add(batch_df))
        == expected
    )
    assert (reopened.n_buckets, reopened.entries().count()) == (4, 3)


def test_compaction_preserves_entries_and_writes_one_sorted_file_per_bucket(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path / "index"), 2)
    for start_id in (0, 20):
        index.add(
            documents(spark, [(n, f"text {n}") for n in range(start_id, start_id + 30)])
        )
    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path / "copy"), 3)
    assert_same_rows(compacted_index.entries(), index.entries())
    buckets = [
        pq.read_table(file)["digest"].to_pylist()
        for file in (tmp_path / "copy").glob("*.parquet")
    ]
    assert len(buckets) == 3 and all(digests == sorted(digests) for digests in buckets)


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"), 4)
    plan = get_physical_plan(
        index.unseen(spark.range(9).selectExpr("unhex(hex(id)) AS digest"))
    )
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Arguments: hashpartitioning") == 1
