"""Readers and writers for collections: plain datasets in any format with a Spark connector."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_BATCH_ROWS = 100_000
"""The default maximum number of rows per output file."""


def read_collection(
    spark: SparkSession,
    location: str,
    format: str = "parquet",
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read a collection, inferring the schema unless one is provided."""
    return spark.read.load(location, format=format, schema=schema, **options)


def append_collection(
    rows: DataFrame,
    location: str,
    format: str = "parquet",
    batch_rows: int = DEFAULT_BATCH_ROWS,
    **options: str,
) -> None:
    """Append rows to a collection without deduplicating, writing at most `batch_rows` per file."""
    rows.write.save(
        location, format=format, mode="append", maxRecordsPerFile=batch_rows, **options
    )


def union_collections(*collections: DataFrame) -> DataFrame:
    """Union collections by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), collections
    )


def write_with_quarantine(
    rows: DataFrame, location: str
) -> tuple[DataFrame, DataFrame]:
    """Write rows partitioned by status in one pass, then read back the valid and quarantined rows.

    Rows with a null `reason` go to `<location>/status=passed`, the rest to `status=quarantined`.
    `location` must not already exist.
    """
    status_df = rows.selectExpr(
        "*", "IF(reason IS NULL, 'passed', 'quarantined') AS status"
    )
    status_df.write.partitionBy("status").parquet(location)
    stored_df = read_collection(rows.sparkSession, location, schema=status_df.schema)
    valid_df = stored_df.filter("status = 'passed'").drop("status", "reason")
    return valid_df, stored_df.filter("status = 'quarantined'").drop("status")
