"""Helpers for loading the input tables of the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varloom.operators.partitioning import repartition_if_small
from varloom.sources.sample_store import SampleStore
from varloom.sources.tables import read_table
from varloom.sources.workspace import new_scratch_path


def read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of text lines, repartitioning small inputs so parsing uses all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, table_name), "file_path", "line_no"
    )


def create_initial_store(spark: SparkSession, data_dir: str) -> SampleStore:
    """Create a sample store seeded from the `sample_records` table."""
    store = SampleStore(spark, new_scratch_path(spark, "sample-store"))
    store.put(read_table(spark, data_dir, "sample_records"))
    return store
