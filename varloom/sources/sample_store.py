"""The by-sample store, with entries keyed by sample, gene and ordinal."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64

from varloom.operators.partitioning import salted_lookup
from varloom.schemas import ENTRY_KEY, VARIANT_TYPE
from varloom.sources.filesystem import Folder
from varloom.sources.runs import RunLog
from varloom.sources.workspace import materialize

ENTRY_COLUMNS = {
    "sample_id": "string",
    "gene": "string",
    "ordinal": "int",
    "ensg": "string",
    "snv": VARIANT_TYPE,
    "lof_geneid": "string",
    # Provenance of an imported entry: its source line and a hash of that line's position and text.
    "file_path": "string",
    "line_no": "bigint",
    "line_hash": "bigint",
    # The latest update applied to the entry, if any.
    "update_id": "bigint",
    "issued_at": "timestamp",
}
SOURCE_COLUMNS = ("file_path", "line_no", "line_hash")

DEFAULT_SHARDS = (4, 2)
"""Shard counts for a new store: sample shards, then gene shards per sample shard."""

_SHARD_COLUMNS = {"sample_id": "sample_shard", "gene": "gene_shard"}
_SAMPLE_SCHEMA = "sample_id string"
_TABLE_SPECS = {
    "entries": (
        ", ".join(f"{name} {sql_type}" for name, sql_type in ENTRY_COLUMNS.items()),
        ENTRY_KEY,
    ),
    "gene_index": (
        """gene string, sample_id string, entry_count bigint, updated_count bigint,
        min_pos bigint, max_pos bigint""",
        ("gene", "sample_id"),
    ),
}


class SampleStore:
    """Entries, a gene-to-sample index and a sample registry, stored as runs of Parquet files.

    Each write atomically appends a run containing only the changed entries and index rows. Reads
    filter out rows superseded by later runs (merge-on-read). Runs are hash-partitioned by sample
    and gene, so lookups and upserts scan only the relevant partitions. Choose `shards` to keep
    each partition within a few dozen gigabytes; the counts cannot change after the first write.
    A write triggers compaction when the number of runs exceeds `max_runs`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        shards: Sequence[int] = DEFAULT_SHARDS,
        max_runs: int = 16,
    ):
        self.location = location
        self._max_runs = max_runs
        self._log = RunLog(spark, location, partition_by=list(_SHARD_COLUMNS.values()))
        self._layout = Folder(spark, f"{self._log.location}/shards")
        for layout_marker in self._layout.names():
            shards = map(int, layout_marker.split("x"))
        self._shards = dict(zip(_SHARD_COLUMNS, shards, strict=True))

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> SampleStore:
        """Open an existing store. Raise if it has no committed runs, to catch mistyped paths."""
        store = cls(spark, location)
        if not store._log.visible():
            raise FileNotFoundError(f"there is no by-sample store at {location}")
        return store

    def entries(
        self, sample_id: str | None = None, genes: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current entries (`ENTRY_COLUMNS`), optionally filtered by sample and genes."""
        return self._lookup("entries", sample_id, genes)

    def entries_near(self, samples: DataFrame) -> DataFrame:
        """Return all current entries in the shards that contain any `sample_id` in `samples`."""
        return self._current("entries", self._shards_of(samples)).drop("run")

    def gene_index(self, genes: Sequence[str] | None = None) -> DataFrame:
        """Return the total count, updated count and position range of entries by gene and sample."""
        return self._lookup("gene_index", None, genes)

    def samples(self) -> DataFrame:
        """Return every sample ever written or registered, including those without entries."""
        indexed, registered, replaced = (
            self._log.read(table, _SAMPLE_SCHEMA).select("sample_id")
            for table in ("gene_index", "registered_samples", "replaced_samples")
        )
        return indexed.union(registered).union(replaced).distinct()

    def put(self, entries: DataFrame) -> None:
        """Upsert entries, leaving other keys unchanged. The input must have one row per key."""
        self._write(entries, {})

    def upsert_import(self, entries: DataFrame, samples: DataFrame) -> None:
        """Upsert imported entries and register their samples, writing only new or changed rows.

        An entry is skipped if its key is already stored with the same source line, so repeating
        an import is a no-op and never reverts an update.
        """
        samples = samples.select("sample_id").distinct()
        if self._log.visible():
            new_entries = entries.join(
                self.entries_near(samples), [*ENTRY_KEY, "line_hash"], "left_anti"
            )
            entries = materialize(new_entries, "new-entries")
            samples = samples.join(self.samples(), "sample_id", "left_anti")
            if entries.isEmpty() and samples.isEmpty():
                return
        self._write(entries, {"registered_samples": samples})

    def replace_samples(self, entries: DataFrame, samples: DataFrame) -> None:
        """Overwrite all entries of the given samples, clearing those absent from `entries`."""
        self._write(
            entries, {"replaced_samples": samples.select("sample_id").distinct()}
        )

    def compact(self) -> None:
        """Write the current state as a snapshot, after which earlier runs can be safely deleted."""
        self._write(
            self.entries(), {"registered_samples": self.samples()}, snapshot=True
        )

    def _write(
        self,
        entries: DataFrame,
        sample_tables: Mapping[str, DataFrame],
        snapshot: bool = False,
    ) -> None:
        if not self._layout.names():
            self._layout.create_marker("x".join(map(str, self._shards.values())))
        previous_runs = [] if snapshot else self._log.visible()
        sharded = self._sharded(
            _conform_to_entry_schema(entries), ["sample_id", "gene"], "ordinal"
        )
        run_id = self._log.write({"entries": sharded, **sample_tables})

        affected_entries = self._current("entries", runs=[run_id])
        if previous_runs and "replaced_samples" not in sample_tables:
            affected_entries = self._current(
                "entries", self._shards_of(affected_entries), [*previous_runs, run_id]
            )
        index = affected_entries.groupBy("gene", "sample_id").agg(
            count("*").alias("entry_count"),
            count("update_id").alias("updated_count"),
            F.min("snv.pos").alias("min_pos"),
            F.max("snv.pos").alias("max_pos"),
            F.max("run").alias("run"),
        )
        index_updates = index.filter(col("run") == run_id).drop("run")
        self._log.add(
            run_id, {"gene_index": self._sharded(index_updates, ["gene"], "sample_id")}
        )
        self._log.complete(run_id, snapshot)
        if len(previous_runs) >= self._max_runs:
            self.compact()

    def _shard(self, key: str, value: Column) -> Column:
        return pmod(xxhash64(value), lit(self._shards[key]))

    def _sharded(self, df: DataFrame, keys: Sequence[str], then_by: str) -> DataFrame:
        """Add shard columns, rebalance and sort. Spark splits oversized shards across tasks."""
        shard_cols = {_SHARD_COLUMNS[key]: self._shard(key, col(key)) for key in keys}
        rebalanced = df.withColumns(shard_cols).hint("rebalance", *shard_cols)
        return rebalanced.sortWithinPartitions(*shard_cols, *keys, then_by)

    def _shards_of(self, samples: DataFrame) -> Column:
        shards = (
            samples.select(self._shard("sample_id", col("sample_id")))
            .distinct()
            .collect()
        )
        return col("sample_shard").isin([shard for (shard,) in shards])

    def _lookup(
        self, table: str, sample_id: str | None, genes: Sequence[str] | None
    ) -> DataFrame:
        predicate = lit(True)
        for key, values in (("sample_id", sample_id), ("gene", genes)):
            if values is not None:
                values = [values] if isinstance(values, str) else list(values)
                shards = [self._shard(key, lit(value)) for value in values]
                predicate &= col(key).isin(values) & col(_SHARD_COLUMNS[key]).isin(
                    shards
                )
        return self._current(table, predicate).drop("run")

    def _current(
        self,
        table: str,
        predicate: Column | str = "true",
        runs: Sequence[int] | None = None,
    ) -> DataFrame:
        """Return rows matching `predicate` that no later run supersedes, with their `run`."""
        schema, keys = _TABLE_SPECS[table]
        schema += ", sample_shard bigint, gene_shard bigint"
        runs = self._log.visible() if runs is None else runs
        replacement_runs = self._log.runs_of("replaced_samples")

        def read_runs(run_ids: Sequence[int]) -> DataFrame:
            df = self._log.read(table, schema, run_ids)
            return df.filter(predicate).drop(*_SHARD_COLUMNS.values())

        df = read_runs(runs)
        # The first run has nothing to supersede.
        if later_runs := [run_id for run_id in runs[1:] if run_id in replacement_runs]:
            replaced_samples = self._log.read(
                "replaced_samples", _SAMPLE_SCHEMA, later_runs
            )
            latest_replacements = replaced_samples.groupBy("sample_id").agg(
                F.max("run").alias("replaced")
            )
            joined = salted_lookup(
                df, latest_replacements, ["sample_id"], by=keys, how="left"
            )
            df = joined.filter("run >= nvl(replaced, 0)").select(df.columns)
        if later_runs := [
            run_id for run_id in runs[1:] if run_id not in replacement_runs
        ]:
            same_key = " AND ".join(f"stored.{key} = newer.{key}" for key in keys)
            is_superseded = expr(f"{same_key} AND stored.run < newer.run")
            df = df.alias("stored").join(
                read_runs(later_runs).alias("newer"), is_superseded, "left_anti"
            )
        return df


def _conform_to_entry_schema(entries: DataFrame) -> DataFrame:
    """Select the columns in `ENTRY_COLUMNS`, filling missing ones with typed nulls."""
    input_cols = set(entries.columns)
    return entries.selectExpr(
        *(
            name if name in input_cols else f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in ENTRY_COLUMNS.items()
        )
    )
