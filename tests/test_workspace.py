"""Tests that intermediate results go to the session's checkpoint directory, never to a cluster node's local disk."""

from types import SimpleNamespace

import pytest

from tillroll import workspace


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in workspace.scratch_folder(spark, "trial")
    assert all(
        checkpoint_dir in path for path in workspace.stage(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(cluster_session)


def test_task_count_scales_with_workload(spark):
    cores = spark.sparkContext.defaultParallelism
    task_counts = [
        workspace.task_count(spark, workload, 10, 1_000)
        for workload in (0, 10, 100 * cores, 10**9)
    ]
    assert task_counts == [1, 1, cores, 10**6]
