"""Giving disk space back as soon as a step of an operator is over."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from varloom.sources.filesystem import TemporaryFolder
from varloom.sources.workspace import (
    new_scratch_path,
    get_checkpoint_folder,
    short_lived,
)

_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def tidy(spark: SparkSession) -> Iterator[None]:
    """Release a block's shuffle files after each action and its written tables when it ends.

    Within the block, Python also gets its rows in small batches.
    """
    with configured(spark, _LOW_FOOTPRINT_SETTINGS), short_lived(spark):
        yield


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Change session settings for a block. No result may depend on them."""
    earlier = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in earlier.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def written_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a step at once and keep only its result, as a table in the shared folder."""

    @wraps(step)
    def run(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_path(spark, step.__name__.strip("_"))
        with tidy(spark):
            result = step(rows, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run


def run_in_stages(
    rows: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Write each stage's result as Parquet for the next to read, and release it afterwards."""
    spark = rows.sparkSession
    previous = None
    for stage in stages:
        folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
        with tidy(spark):
            result = stage(rows)
            result.write.parquet(f"{folder.location}/rows")
        rows = spark.read.schema(result.schema).parquet(f"{folder.location}/rows")
        if previous:
            previous.remove()
        previous = folder
    return rows
