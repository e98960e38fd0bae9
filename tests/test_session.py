"""Where jobs put their outputs: the session's shared checkpoint folder."""

from __future__ import annotations

import pytest

from cellar.session import checkpoint_root, new_work_dir


class _Context:
    def __init__(self, master: str, folder: str | None) -> None:
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Conf:
    def __init__(self, values: dict) -> None:
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    def __init__(self, master: str, folder: str | None = None, conf: dict | None = None) -> None:
        self.sparkContext = _Context(master, folder)
        self.conf = _Conf(conf or {})


# Folder names below are made up for the test.


def test_uses_the_configured_shared_folder():
    s = _Session("yarn", "hdfs:///shared/checkpoints/")
    assert checkpoint_root(s) == "hdfs:///shared/checkpoints"
    assert new_work_dir(s, "examples").startswith("hdfs:///shared/checkpoints/cellar-examples-")


def test_reads_the_setting_and_registers_it_for_checkpoints():
    s = _Session("spark://master:7077", None, {"spark.checkpoint.dir": "file:/mnt/shared/ckpt"})
    assert checkpoint_root(s) == "file:/mnt/shared/ckpt"
    assert s.sparkContext.folder == "file:/mnt/shared/ckpt"


def test_a_cluster_without_a_shared_folder_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))


def test_local_mode_falls_back_to_a_fresh_temporary_folder():
    s = _Session("local[4]")
    root = checkpoint_root(s)
    assert root and s.sparkContext.folder == root
