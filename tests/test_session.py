"""Tests for checkpoint directory selection and concurrent step execution."""

from types import SimpleNamespace
from unittest.mock import Mock, patch

import pytest

from brimline.session import get_checkpoint_dir, computed_once, run_concurrently
from brimline.sources.files import Folder


def make_fake_cluster_session(conf):
    spark_context = Mock(master="yarn", getCheckpointDir=Mock(return_value=None))
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir(spark):
    with patch.object(Folder, "temporary", return_value=Folder(spark, "file:///tmp")):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(make_fake_cluster_session({}))


def test_existing_folder_is_not_marked_for_deletion(folder):
    with pytest.raises(FileExistsError):
        folder.create_until_exit()


def test_concurrent_steps_share_cached_result(spark):
    class Source:
        @computed_once
        def table(self):
            spark.range(10).count()
            return object()

    source = Source()
    first, second = run_concurrently(spark, lambda: source.table, lambda: source.table)
    assert first is second


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
