"""Tests for the storage location and cleanup of intermediate tables."""

from types import SimpleNamespace

import pytest

from varloom.sources import workspace
from varloom.sources.filesystem import Folder


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    df = workspace.materialize(spark.range(10), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert df.count() == 10
    assert all(
        Folder(spark, checkpoint_dir).holds(Folder(spark, path))
        for path in df.inputFiles()
    )


def test_short_lived_scope_cleans_up_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(3), "numbers")
    with workspace.short_lived(spark):
        scoped_df = workspace.materialize(spark.range(5), "numbers")
        assert scoped_df.count() == 5
    assert not any(Folder(spark, path).exists() for path in scoped_df.inputFiles())
    assert outer_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
