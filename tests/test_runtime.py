"""Tests for checkpoint and scratch directory resolution."""

from types import SimpleNamespace

import pytest

from fairband import runtime


class FakeSparkContext:
    """SparkContext stub that starts with no checkpoint directory."""

    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


def make_fake_session(master, **conf):
    return SimpleNamespace(sparkContext=FakeSparkContext(master), conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(make_fake_session("yarn"))


def test_configured_checkpoint_dir_is_used():
    cluster_session = make_fake_session(
        "yarn", **{runtime.CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert runtime.get_shared_dir(cluster_session) == "hdfs:///shared"


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert runtime.get_shared_dir(make_fake_session("local[8]")).startswith(
        str(tmp_path)
    )


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first, second = (runtime.new_scratch_path(spark, "x") for _ in range(2))
    assert first != second
    assert spark.conf.get(runtime.CHECKPOINT_DIR_KEY) in first
