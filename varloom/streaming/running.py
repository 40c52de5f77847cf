"""Run streaming jobs on available data and replay stored tables through them.

Streaming jobs return writers that are configured but not started, so the caller chooses the
trigger. Each job records its progress in a checkpoint directory and resumes from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from varloom.operators.partitioning import SHUFFLE_PARTITIONS, get_shuffle_partitions
from varloom.sources.collections import append_collection
from varloom.sources.filesystem import Folder
from varloom.sources.workspace import new_scratch_path


def start(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with one state partition per core, unless shuffle partitions are configured.

    Adaptive query execution cannot coalesce state partitions, so Spark's default is rarely right.
    """
    spark = SparkSession.active()
    if spark.conf.get(SHUFFLE_PARTITIONS, None):
        return writer.start()
    spark.conf.set(SHUFFLE_PARTITIONS, get_shuffle_partitions(spark))
    try:
        return writer.start()
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS)


def process_available(*writers: DataStreamWriter) -> None:
    """Start the writers, wait until all available data is processed, then stop the queries."""
    queries = []
    try:
        for writer in writers:
            queries.append(start(writer.trigger(availableNow=True)))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


class ReplaySource:
    """A source that replays a stored table through `stream` in batches, e.g. for a backfill.

    Rows with the same `keys` arrive in the same batch. Batches are not ordered by event time, so
    later ones contain late-arriving rows.
    """

    def __init__(self, table: DataFrame, *keys: str):
        spark = table.sparkSession
        self._table = table
        self._keys = keys
        self._inbox = new_scratch_path(spark, "inbox")
        Folder(spark, self._inbox).create_marker("_OPEN")
        self.stream = spark.readStream.schema(table.schema).parquet(self._inbox)

    def deliver(self, batch_index: int, deliveries: int) -> None:
        """Hash the table into `deliveries` batches and append one to the source directory."""
        bucket = pmod(xxhash64(*self._keys), lit(deliveries))
        append_collection(self._table.filter(bucket == batch_index), self._inbox)


def replay(
    sources: Sequence[ReplaySource], *writers: DataStreamWriter, deliveries: int = 2
) -> None:
    """Replay entire tables through streaming jobs, restarting the queries between batches."""
    for batch_index in range(deliveries):
        for source in sources:
            source.deliver(batch_index, deliveries)
        process_available(*writers)
