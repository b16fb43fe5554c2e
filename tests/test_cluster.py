"""Test the checkpoint and scratch locations used for data that must survive executor loss."""

from pathlib import Path
from threading import Barrier
from unittest import mock

import pytest

from moodtape.cluster import new_scratch_folder, get_checkpoint_root, run_concurrently
from moodtape.errors import StudyError


def mock_session(master: str, checkpoint_dir: str | None) -> mock.Mock:
    """Return a mock SparkSession that has not checkpointed yet."""
    spark = mock.Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_folders_use_configured_checkpoint_dir():
    spark = mock_session("yarn", "hdfs:///scratch/")
    folders = {new_scratch_folder(spark) for _ in range(2)}
    assert len(folders) == 2 and all(
        f.startswith("hdfs:///scratch/moodtape-") for f in folders
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(StudyError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_session(master, None))


def test_local_mode_creates_checkpoint_dir():
    spark = mock_session("local[2]", None)
    root = get_checkpoint_root(spark)
    assert Path(root).is_dir()
    spark.sparkContext.setCheckpointDir.assert_called_once_with(root)


def test_concurrent_calls_overlap_and_inherit_job_group(spark):
    barrier = Barrier(2, timeout=60)
    context = spark.sparkContext

    def get_job_group() -> str:
        barrier.wait()
        return context.getLocalProperty("spark.jobGroup.id")

    original_group = context.getLocalProperty("spark.jobGroup.id")
    context.setLocalProperty("spark.jobGroup.id", "study")
    try:
        assert run_concurrently(spark, get_job_group, lambda: 1, get_job_group) == [
            "study",
            1,
            "study",
        ]
    finally:
        context.setLocalProperty("spark.jobGroup.id", original_group)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0, lambda: {}["absent"])
