"""Tests for checkpoints and temporary paths in the cluster's configured shared folder."""

from pathlib import Path

import pytest

from tillwatch import scratch


def test_checkpoints_and_scratch_paths_use_shared_folder(spark):
    shared_folder = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    existing_checkpoints = set(Path(shared_folder).glob("*/rdd-*"))
    checkpointed_df = scratch.checkpoint(spark.range(3))
    assert set(Path(shared_folder).glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert scratch.new_scratch_path(spark, "trial").startswith(
        f"{shared_folder}/trial-"
    )


def test_missing_shared_folder_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.tillwatch.unset")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_shared_folder(spark)


def test_size_estimates_do_not_compound_in_a_loop(spark):
    df = spark.range(3)
    for _ in range(8):
        df = scratch.checkpoint(df.join(df, "id"))
    assert df.count() == 3
    assert df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 2**63


def test_temporary_path_is_deleted_on_exit(spark):
    with scratch.temporary_path(spark, "trial") as path:
        spark.range(1).write.parquet(path)
    assert not Path(path).parent.exists() and Path(path).parents[1].exists()
