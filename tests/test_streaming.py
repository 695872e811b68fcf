"""Tests that streaming jobs match batch results across restarts, replayed batches and late-arriving rows."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flightlens.functions.times import flight_date
from flightlens.ml.scoring import score_scheduled_flights
from flightlens.operators.delay_profiles import with_airport_key, delay_totals
from flightlens.plans import delays, models
from flightlens.plans.inputs import read_enriched, read_modeling
from flightlens.sources.tables import read_master, read_table
from flightlens.streaming import flights, ingest, profile_refresh
from flightlens.streaming.control import (
    STATE_STORE_PROVIDER_KEY,
    list_batch_files,
    get_checkpoint_folder,
    start,
    read_parquet_stream,
)
from flightlens.streaming.snapshots import N_SNAPSHOTS, publish_snapshot, read_snapshot
from flightlens.streaming.upsert import upsert
from tests.comparing import assert_same_rows, list_shared_table_paths
from tests.rows import make_flight_table, table, collect_tuples


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def simulate_crash_before_commit(output, name):
    """Delete the latest checkpoint commit, as if the job crashed after writing the batch but before committing it."""
    commits_dir = Path(get_checkpoint_folder(output, name).path_of("commits"))
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / file_name).unlink()


def run_with_crash_and_restart(spark, source_path, landing, output, name, start_query):
    """Run the job on half of the source rows, simulate a crash, then add the other half and restart it."""
    source_table = pq.read_table(source_path)
    pq.write_table(source_table[::2], landing / "first.parquet")
    start_query(read_parquet_stream(spark, str(landing))).awaitTermination()
    simulate_crash_before_commit(output, name)
    pq.write_table(source_table[1::2], landing / "second.parquet")
    start_query(read_parquet_stream(spark, str(landing))).awaitTermination()


def test_enriched_flights_are_appended_exactly_once(spark, odd_dir, landing, output):
    def start_query(stream_df):
        return flights.start_enrichment_stream(
            stream_df, read_master(spark, odd_dir), output
        )

    run_with_crash_and_restart(
        spark,
        f"{odd_dir}/flights.parquet",
        landing,
        output,
        flights.ENRICHED_TABLE,
        start_query,
    )
    actual_df = output.read_table(flights.ENRICHED_TABLE)
    expected_df = read_enriched(spark, odd_dir)
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)
    assert (
        actual_df.filter("is_modeling").count() == read_modeling(spark, odd_dir).count()
    )


def test_snapshot_stays_readable_after_later_writes_succeed_or_fail(spark, output):
    assert read_snapshot(output, "id bigint").isEmpty()
    for batch_id in range(N_SNAPSHOTS + 1):
        previous_snapshot_df = read_snapshot(output, "id bigint")
        publish_snapshot(spark.range(batch_id + 1, numPartitions=1), batch_id, output)
        assert previous_snapshot_df.count() == batch_id
    with pytest.raises(Exception, match="stopped midway"):
        publish_snapshot(
            spark.range(1).selectExpr("bigint(raise_error('stopped midway')) AS id"),
            99,
            output,
        )
    assert read_snapshot(output, "id bigint").count() == N_SNAPSHOTS + 1
    assert len(list(Path(output.path).iterdir())) == N_SNAPSHOTS


def test_late_arriving_rows_update_matching_airport_day(
    spark, odd_dir, landing, output
):
    def start_query(stream_df):
        return flights.start_airport_days_stream(stream_df, output)

    run_with_crash_and_restart(
        spark,
        f"{odd_dir}/flights.parquet",
        landing,
        output,
        flights.AIRPORT_DAYS_TABLE,
        start_query,
    )
    dated_flights_df = with_airport_key(read_modeling(spark, odd_dir)).withColumn(
        "flight_date", flight_date()
    )
    assert_same_rows(
        flights.read_airport_days(output),
        delay_totals(dated_flights_df, ["airport", "flight_date"]),
    )


def test_batch_without_modeling_flights_produces_empty_table(spark, landing, output):
    pq.write_table(make_flight_table({"cancelled": 1}), landing / "cancelled.parquet")
    flights.start_airport_days_stream(
        read_parquet_stream(spark, str(landing)), output
    ).awaitTermination()
    assert flights.read_airport_days(output).isEmpty()


def test_scoring_stream_deduplicates_scheduled_flights_and_matches_batch(
    spark, odd_dir, landing, output
):
    model_path = models.save_schedule_model(spark, odd_dir, output)
    airports_df = read_master(spark, odd_dir)

    def start_query(stream_df):
        return flights.start_scoring_stream(stream_df, airports_df, model_path, output)

    run_with_crash_and_restart(
        spark,
        f"{odd_dir}/flight_schedule.parquet",
        landing,
        output,
        flights.SCORES_TABLE,
        start_query,
    )
    batch_scores_df = score_scheduled_flights(
        read_table(spark, odd_dir, "flight_schedule"),
        airports_df,
        output.read_model("model"),
    )
    assert_same_rows(output.read_table(flights.SCORES_TABLE), batch_scores_df)
    assert (
        "RocksDB"
        in Path(
            get_checkpoint_folder(output, flights.SCORES_TABLE).path_of("offsets/1")
        ).read_text()
    )
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_upsert_handles_replayed_batches_and_interrupted_partition_swap(spark, output):
    def upsert_batch(batch_id, rows):
        upsert(
            table(spark, "name string, n int, part int", rows),
            batch_id,
            output,
            "totals",
            ["name"],
            "part",
        )

    first_batch = [("a", 1, 0), ("b", 1, 0), ("c", 1, 1)]
    second_batch = [("a", 2, 0), ("d", 1, 2)]
    upsert_batch(0, first_batch)
    unchanged_partition_files = list(Path(output.path_of("totals/part=1")).iterdir())
    upsert_batch(1, second_batch)
    shutil.rmtree(output.path_of("totals/part=0"))
    upsert_batch(1, second_batch)
    upsert_batch(0, first_batch)
    assert collect_tuples(output.read_table("totals")) == [
        ("a", 2, 0),
        ("b", 1, 0),
        ("c", 1, 1),
        ("d", 1, 2),
    ]
    assert all(path.exists() for path in unchanged_partition_files)


def test_ingest_records_empty_files_parses_multiline_csv_and_cleans_up_shared_tables(
    spark, landing, output
):
    (landing / "empty +1.csv").touch()
    (landing / "wrapped.csv").write_text(
        'NOTE,CANCELLED,DEPARTURE_DELAY\n"two\nlines",0,7\n'
    )
    shared_paths_before = list_shared_table_paths(spark)
    ingest.start_ingest_stream(
        str(landing), output, files_per_batch=1, multi_line=True
    ).awaitTermination()
    ledger = sorted(
        (Path(file_path).stem, *metrics)
        for file_path, *metrics in ingest.read_ledger(output).collect()
    )
    assert ledger == [("empty +1", 0, 0, 0, None), ("wrapped", 1, 0, 1, 7)]
    assert collect_tuples(ingest.read_loaded_flights(output), "note") == [
        ("two\nlines",)
    ]
    assert list_shared_table_paths(spark) == shared_paths_before


def test_each_file_is_listed_in_exactly_one_batch_with_log_compaction(
    spark, landing, output
):
    session, files_by_batch = spark.newSession(), []
    session.conf.set("spark.sql.streaming.fileSource.log.compactInterval", "2")
    for name in "abc":
        pq.write_table(make_flight_table({}), landing / name)

    def record_batch_files(_, batch_id):
        files_by_batch.append(
            [
                Path(row.path).name
                for row in list_batch_files(
                    get_checkpoint_folder(output, "job"), batch_id
                ).collect()
            ]
        )

    writer = read_parquet_stream(
        session, str(landing), files_per_batch=1
    ).writeStream.foreachBatch(record_batch_files)
    start(writer, output, "job", None).awaitTermination()
    assert sorted(files_by_batch) == [["a"], ["b"], ["c"]]


def test_incremental_profile_refresh_matches_full_recompute(spark, odd_dir, output):
    assert profile_refresh.read_profile_history(output).isEmpty()
    first_load_df, second_load_df = read_table(spark, odd_dir, "flights").randomSplit(
        [1.0, 1.0], seed=1
    )
    profile_refresh.apply_load(first_load_df, -1, output)
    profile_refresh.apply_load(second_load_df, 7, output)
    Path(output.path_of(f"{profile_refresh.PROFILE_TABLE}/load_id=7/_SUCCESS")).unlink()
    assert profile_refresh.list_applied_load_ids(output) == [-1]
    for load_df, load_id in [
        (second_load_df, 7),
        (second_load_df, 7),
        (first_load_df, -1),
        (second_load_df.limit(0), 10),
    ]:
        profile_refresh.apply_load(load_df, load_id, output)

    latest_profile_df = (
        profile_refresh.read_profile_history(output)
        .filter("load_id = 10")
        .drop("load_id")
    )
    assert_same_rows(latest_profile_df, delays.airport_delay_profile(spark, odd_dir))
    with pytest.raises(ValueError, match="too late"):
        profile_refresh.apply_load(first_load_df, 8, output)
