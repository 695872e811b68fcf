"""Test shared storage, size-based broadcast joins and concurrent Spark actions."""

from pathlib import Path
from unittest.mock import MagicMock, call

import pytest
from pyspark.sql.functions import col, when

from flightlens import runtime
from tests.comparing import get_physical_plan, list_shared_table_paths


def make_cluster_session(conf, checkpoint_dir=None):
    session = MagicMock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = checkpoint_dir
    session.conf.get.side_effect = conf.get
    return session


@pytest.mark.parametrize(
    ("in_use", "n_changes"),
    [(None, 1), ("file:/elsewhere/1", 1), ("hdfs://node/shared/1", 0)],
)
def test_cluster_uses_configured_checkpoint_dir(in_use, n_changes):
    session = make_cluster_session(
        {runtime.CHECKPOINT_SETTING: "hdfs:///shared/"}, in_use
    )
    runtime.get_shared_folder(session)
    assert (
        session.sparkContext.setCheckpointDir.call_args_list
        == [call("hdfs:///shared/")] * n_changes
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(make_cluster_session({}))


def test_store_writes_to_shared_folder(spark):
    shared_folder = spark.conf.get(runtime.CHECKPOINT_SETTING)
    assert all(
        shared_folder in path for path in runtime.store(spark.range(3)).inputFiles()
    )


def test_scratch_folder_is_removed_on_error(spark):
    with pytest.raises(ZeroDivisionError), runtime.scratch_folder(spark) as folder:
        runtime.store(spark.range(3), folder)
        raise ZeroDivisionError
    assert not Path(folder.removeprefix("file:")).exists()


def test_scratch_context_removes_tables_unless_kept_or_stored_at_explicit_path(
    spark, tmp_path
):
    initial_paths = list_shared_table_paths(spark)
    with runtime.Scratch(spark) as outer:
        with runtime.Scratch(spark) as inner:
            runtime.map_concurrently(
                spark, lambda n: runtime.broadcast_if_small(spark.range(n)), [0, 5]
            )
            explicit_path_df = runtime.store(spark.range(2), str(tmp_path / "named"))
            checkpointed_df, stored_df = (
                inner.keep(materialize(spark.range(3)))
                for materialize in (runtime.checkpoint, runtime.store)
            )
        assert (
            len(list_shared_table_paths(spark) - initial_paths) == 2
            and checkpointed_df.count() == 3
        )
        outer.keep(stored_df)
    assert len(list_shared_table_paths(spark) - initial_paths) == 1
    assert (stored_df.count(), explicit_path_df.count()) == (3, 2)


def test_coalesce_for_sketching_limits_input_splits_per_task(spark):
    coalesced = runtime.coalesce_for_sketching(
        spark.range(0, 10, numPartitions=100 * runtime.MAX_SPLITS_PER_SKETCH)
    )
    assert coalesced.rdd.getNumPartitions() >= 100


def test_small_lookup_uses_broadcast_join_and_large_lookup_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(100_000).withColumn(
        "name", when(col("id") % 10 > 0, 0).otherwise(col("id") % 1_000)
    )
    lookup = df.groupBy("name").count()
    assert "BroadcastHashJoin" in get_physical_plan(
        df.join(runtime.broadcast_if_small(lookup), "name")
    )

    shuffled = df.join(runtime.broadcast_if_small(lookup, max_bytes=100), "name")
    assert len(shuffled.collect()) == 100_000
    assert "skew=true" in get_physical_plan(
        shuffled
    ) and "Broadcast" not in get_physical_plan(shuffled)


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert runtime.map_concurrently(
        spark, lambda n: spark.range(n).count(), range(12)
    ) == list(range(12))
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
