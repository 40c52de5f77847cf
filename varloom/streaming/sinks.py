"""Streaming sinks that store an output table and its checkpoint under one location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from varloom.sources.collections import DEFAULT_BATCH_ROWS
from varloom.sources.runs import RunLog


class AppendSink:
    """An append-only Parquet sink with exactly-once semantics. Start `writer` to run it."""

    def __init__(self, rows: DataFrame, location: str):
        self._rows = rows
        self._path = f"{location}/rows"
        self.writer = rows.writeStream.format("parquet").options(
            path=self._path,
            checkpointLocation=f"{location}/checkpoint",
            maxRecordsPerFile=DEFAULT_BATCH_ROWS,
        )

    def read(self) -> DataFrame:
        """Return the rows from all committed micro-batches."""
        return self._rows.sparkSession.read.schema(self._rows.schema).parquet(
            self._path
        )


class UpsertSink:
    """A sink that upserts the results of a streaming aggregation. Start `writer` to run it.

    Each micro-batch writes only the keys it changed. Replays are idempotent: they write the same
    values again, and readers take the latest row per key. To keep reads cheap, the runs are
    compacted into a snapshot whenever there are more than `MAX_RUNS` of them.
    """

    MAX_RUNS = 50

    def __init__(self, aggregated: DataFrame, keys: Sequence[str], location: str):
        self._schema = aggregated.schema
        self._keys = keys
        self._log = RunLog(aggregated.sparkSession, location)
        self.writer = (
            aggregated.writeStream.outputMode("update")
            .option("checkpointLocation", f"{location}/checkpoint")
            .foreachBatch(self._apply)
        )

    def _apply(self, batch_df: DataFrame, _: int) -> None:
        self._log.append({"rows": batch_df})
        if len(self._log.visible()) > self.MAX_RUNS:
            self._log.append({"rows": self.read()}, snapshot=True)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        value_struct = struct(
            *(name for name in self._schema.names if name not in self._keys)
        )
        df = self._log.read("rows", self._schema)
        latest = df.groupBy(*self._keys).agg(
            max_by(value_struct, "run").alias("latest")
        )
        return latest.select(*self._keys, "latest.*")
