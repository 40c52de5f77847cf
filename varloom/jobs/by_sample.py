"""Jobs that load and update the by-sample store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from varloom.functions.variants import MIN_CALLERS
from varloom.operators import entries, flat_tables, vcf
from varloom.schemas import VARIANT_LAYOUT
from varloom.sources.collections import append_collection, read_collection
from varloom.sources.filesystem import Folder, validate_target_outside_source
from varloom.sources.sample_store import DEFAULT_SHARDS, SOURCE_COLUMNS, SampleStore
from varloom.sources.text_files import read_vcf_folder
from varloom.sources.workspace import materialize


def load_vcf_lines(
    lines: DataFrame,
    store: SampleStore,
    min_callers: int | None = MIN_CALLERS,
    replace: bool = False,
) -> None:
    """Store consensus VCF records keyed by sample, gene and ordinal.

    Every sample is registered, even if none of its records pass the filter. Entries are upserted,
    preserving a sample's other entries; with `replace`, those are deleted for the input samples.
    In both modes the write is atomic and idempotent.
    """
    samples = vcf.extract_sample_ids(lines)
    write = store.replace_samples if replace else store.upsert_import
    write(entries.build_vcf_entries(lines, samples, min_callers), samples)


def import_vcf_by_sample(
    spark: SparkSession,
    folder: str,
    location: str,
    min_callers: int | None = MIN_CALLERS,
    replace: bool = False,
    exported: bool = False,
    shards: Sequence[int] = DEFAULT_SHARDS,
) -> SampleStore:
    """Import a folder's top-level `.vcf` files into the by-sample store at `location`."""
    validate_target_outside_source(spark, folder, location)
    store = SampleStore(spark, location, shards)
    load_vcf_lines(
        read_vcf_folder(spark, folder, exported), store, min_callers, replace
    )
    return store


def load_variant_tables(lines: DataFrame, store: SampleStore, rejects: str) -> None:
    """Upsert the lines of 68-field tables as entries. `lines` must include `sample_id`.

    Lines with the wrong field count are appended to the `rejects` collection.
    """
    checked = flat_tables.check_field_count(
        lines.select("sample_id", "file_path", "line_no", "line"), len(VARIANT_LAYOUT)
    )
    append_collection(checked.filter("reason IS NOT NULL"), rejects)
    lines_with_gene = flat_tables.with_first_gene(
        checked.filter("reason IS NULL").drop("reason")
    )
    store.upsert_import(
        flat_tables.to_entries(entries.with_gene_ordinal(lines_with_gene)), lines
    )


def apply_updates(
    updates: DataFrame, store: SampleStore, rejects: str | None = None
) -> None:
    """Upsert the latest update for each entry.

    Each entry tracks the update that last set it, so stale or duplicate updates are no-ops in any
    arrival order. It also retains its source line, which preserves its position in later imports.
    If `rejects` is set, updates without a variant are deduplicated and appended to that collection.
    """
    if rejects is not None:
        _quarantine_rows(
            updates.filter("snv IS NULL").drop("snv").dropDuplicates(["update_id"]),
            rejects,
        )
    latest_updates = entries.get_latest_updates(updates)
    pending = entries.filter_newer_updates(
        latest_updates, store.entries_near(updates), SOURCE_COLUMNS
    )
    pending = materialize(pending, "updates")
    if not pending.isEmpty():
        store.put(pending)


def _quarantine_rows(rejected: DataFrame, location: str) -> None:
    if Folder(rejected.sparkSession, location).exists():
        existing_ids = read_collection(
            rejected.sparkSession, location, schema="update_id bigint"
        )
        rejected = rejected.join(existing_ids, "update_id", "left_anti")
        if rejected.isEmpty():
            return
    append_collection(rejected, location)
