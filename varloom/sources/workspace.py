"""Materialize intermediate tables to the cluster's shared storage.

A materialized table survives executor loss, truncates lineage, and gives the planner accurate
size statistics. Those statistics determine the join strategy: a materialized lookup table is
broadcast only if its measured size is below `spark.sql.autoBroadcastJoinThreshold`, and is
otherwise shuffled with skew handling.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from varloom.sources.filesystem import TemporaryFolder

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        TemporaryFolder(spark, f"file:{tempfile.gettempdir()}").location
    )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path, valid until the application or `short_lived` block ends."""
    folder = _scoped_folder.get()
    if folder is None:
        checkpoint_dir = get_checkpoint_folder(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = TemporaryFolder(spark, checkpoint_dir)
        folder = _application_folders[cache_key]
    return f"{folder.location}/{label}-{uuid.uuid4().hex[:16]}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the `with` block on exit.

    Use this when no DataFrame outlives the block, as in a micro-batch of a long-running stream.
    """
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once, write it to shared storage and read it back."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike `materialize`, this preserves partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_folder(df.sparkSession))
    return df.checkpoint()
