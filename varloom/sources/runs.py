"""Append-only Parquet tables written in atomically committed runs.

    <location>/<table>/run=3/part-*.parquet    data files written to a table by run 3
    <location>/runs/3.started                  reserves the run ID
    <location>/runs/3.done                     commit marker, written last; makes the run visible
    <location>/runs/7.snapshot.done            commit marker that also supersedes all earlier runs

Files are never overwritten or deleted, so a failed job can be retried safely: readers ignore
uncommitted output. Each location supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from varloom.sources.collections import DEFAULT_BATCH_ROWS
from varloom.sources.filesystem import Folder


class RunLog:
    """Commit log for a location. Tables are partitioned by any `partition_by` columns they have."""

    def __init__(
        self, spark: SparkSession, location: str, partition_by: Sequence[str] = ()
    ):
        self.location = location.rstrip("/")
        self._partition_by = partition_by
        self._spark = spark
        self._markers = Folder(spark, f"{self.location}/runs")

    def _marked(self, suffix: str) -> list[int]:
        return sorted(
            int(name.split(".")[0]) for name in self._markers.names(f"*.{suffix}")
        )

    def visible(self) -> list[int]:
        """Return the committed run IDs from the latest snapshot onward, in ascending order."""
        committed_runs = self._marked("done")
        latest_snapshot = max(
            set(self._marked("snapshot.done")).intersection(committed_runs), default=0
        )
        return [run_id for run_id in committed_runs if run_id >= latest_snapshot]

    def write(self, tables: Mapping[str, DataFrame]) -> int:
        """Write tables as a new run and return its ID. Call `complete` to make it visible."""
        run_id = max(self._marked("started"), default=0) + 1
        self._markers.create_marker(f"{run_id}.started")
        self.add(run_id, tables)
        return run_id

    def add(self, run_id: int, tables: Mapping[str, DataFrame]) -> None:
        """Write additional tables to an uncommitted run."""
        for table, df in tables.items():
            partition_cols = [name for name in self._partition_by if name in df.columns]
            writer = df.write.partitionBy(partition_cols).option(
                "maxRecordsPerFile", DEFAULT_BATCH_ROWS
            )
            writer.parquet(f"{self.location}/{table}/run={run_id}")

    def complete(self, run_id: int, snapshot: bool = False) -> None:
        """Commit a run, making it visible. A `snapshot` supersedes all earlier runs."""
        self._markers.create_marker(
            f"{run_id}.snapshot.done" if snapshot else f"{run_id}.done"
        )

    def append(self, tables: Mapping[str, DataFrame], snapshot: bool = False) -> None:
        """Write and commit a new run."""
        self.complete(self.write(tables), snapshot)

    def runs_of(self, table: str) -> list[int]:
        """Return the IDs of the visible runs that wrote to a table, in ascending order."""
        visible_runs = self.visible()
        run_dirs = set(Folder(self._spark, f"{self.location}/{table}").names())
        return [run_id for run_id in visible_runs if f"run={run_id}" in run_dirs]

    def read(
        self, table: str, schema: StructType | str, runs: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given runs (default: all visible runs), with the run ID in a `run` column."""
        runs = self.runs_of(table) if runs is None else runs
        schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
        # Declare `run` explicitly: an empty run has no files to infer the partition column from.
        schema = f"{schema_ddl}, run int"
        if not runs:
            # limit(0) lets the optimizer eliminate scans and joins on the empty relation.
            return self._spark.createDataFrame([], schema).limit(0)
        base_path = f"{self.location}/{table}"
        reader = self._spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/run={run_id}" for run_id in runs))
