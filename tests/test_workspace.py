"""Tests for intermediate data storage and Spark action helpers."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyline import workspace
from tallyline.sources import paths


def test_checkpoints_and_scratch_folders_use_configured_root(spark):
    configured_root = f"file:{spark.conf.get(workspace.CHECKPOINT_SETTING)}/"
    first_dir, second_dir = (workspace.scratch_folder(spark, "label") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(configured_root)
    assert (
        b"ReliableCheckpointRDD"
        in workspace.materialize(spark.range(3)).rdd.toDebugString()
    )
    assert spark.sparkContext.getCheckpointDir().startswith(configured_root)


def test_temporary_folder_deletes_only_its_own_path_on_exit(spark):
    scratch_dir = workspace.scratch_folder(spark, "label")
    with pytest.raises(InterruptedError), workspace.temporary_folder(
        spark, "label"
    ) as temp_dir:
        paths.write_small_file(spark, f"{temp_dir}/part")
        raise InterruptedError
    assert paths.exists(spark, scratch_dir) and not paths.exists(spark, temp_dir)


def test_cluster_does_not_fall_back_to_local_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_metrics_are_collected_in_same_pass_as_action(spark):
    df, metrics = workspace.run_with_metrics(
        spark.range(5), workspace.materialize, total=F.sum("id")
    )
    assert (df.count(), metrics) == (5, {"total": 10})


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    actions = {
        "fails": lambda: 1 / 0,
        "works": lambda: results.append(spark.range(3).count()),
    }
    with pytest.raises(ZeroDivisionError):
        workspace.run_together(spark, actions)
    assert results == [3]
