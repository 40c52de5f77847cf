"""Streaming jobs that incrementally update the by-sample store and the feature collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from varloom.analysis import lengths
from varloom.functions.variants import MIN_CALLERS
from varloom.jobs.by_sample import apply_updates
from varloom.operators import entries, gtf, vcf
from varloom.operators.ordering import previous_max
from varloom.operators.partitioning import salted_lookup
from varloom.schemas import ENTRY_KEY
from varloom.sources.filesystem import Folder, validate_target_outside_source
from varloom.sources.sample_store import SOURCE_COLUMNS, SampleStore
from varloom.sources.text_files import glob_escape, list_folder, read_files
from varloom.sources.workspace import materialize, short_lived
from varloom.streaming.sinks import AppendSink, UpsertSink

_VALUE_COLUMNS = ("ensg", "snv", "lof_geneid", *SOURCE_COLUMNS)
_UPDATE_METADATA_COLUMNS = ("update_id", "issued_at")


def merge_vcf_files(
    lines: DataFrame, location: str, min_callers: int | None = MIN_CALLERS
) -> None:
    """Merge complete VCF files into a store and recompute ordinals for the affected samples.

    Ordinals follow file path and line number, not arrival order. Both are stored with each entry,
    so only the new files are parsed and only their samples are rewritten. An entry with no source
    file stays after its predecessor. Re-ingesting a file replaces its entries but preserves updates
    to unchanged lines, which makes replaying a batch idempotent.
    """
    store = SampleStore(lines.sparkSession, location)
    file_samples = vcf.extract_sample_ids(lines)
    stored = store.entries_near(file_samples)
    stored = salted_lookup(
        stored, file_samples, ["sample_id"], by=ENTRY_KEY, how="left_semi"
    )
    stored_values_expr = (
        f"struct({', '.join(_VALUE_COLUMNS + _UPDATE_METADATA_COLUMNS)}) AS kept"
    )

    updated = stored.filter("update_id IS NOT NULL").selectExpr(
        "line_hash", stored_values_expr
    )
    incoming = entries.select_consensus_records(
        lines, file_samples, min_callers
    ).selectExpr("*", entries.LINE_HASH)
    incoming = incoming.join(updated, "line_hash", "left").drop("line_hash")

    source_expr = "IF(file_path IS NULL, NULL, struct(file_path, line_no))"
    retained = previous_max(
        stored.selectExpr(
            *ENTRY_KEY, "file_path", f"{source_expr} AS source", stored_values_expr
        ),
        "source",
        keys=["sample_id", "gene"],
        blocks=["shiftright(ordinal, 14)"],
        order=["ordinal"],
        name="before",
    )
    retained = salted_lookup(
        retained, file_samples, ["file_path"], by=ENTRY_KEY, how="anti"
    ).selectExpr(
        "sample_id",
        "gene",
        "coalesce(source.file_path, before.file_path, '') AS file_path",
        "coalesce(source.line_no, before.line_no, ordinal) AS line_no",
        "ordinal AS former",
        "kept",
    )
    combined = materialize(
        incoming.unionByName(retained, allowMissingColumns=True), "merged-samples"
    )
    merged = entries.to_entries(
        entries.with_gene_ordinal(combined, then_by=["former"])
    ).withColumns(
        {
            name: expr(f"IF(kept IS NULL, {name}, kept.{name})")
            for name in _VALUE_COLUMNS
        }
        | {name: col(f"kept.{name}") for name in _UPDATE_METADATA_COLUMNS}
    )
    store.replace_samples(merged, file_samples)


def build_vcf_import_writer(
    lines: DataFrame, location: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that merges VCF lines into a store. Files must not span micro-batches."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        with short_lived(batch_df.sparkSession):
            merge_vcf_files(batch_df, location)

    return lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        merge_batch
    )


def watch_vcf_folder(
    spark: SparkSession,
    folder: str,
    location: str,
    checkpoint_dir: str,
    files_per_batch: int = 1000,
) -> DataStreamWriter:
    """Build a writer that merges complete `.vcf` files into a store as they are moved to `folder`.

    The stream contains only file paths, at most `files_per_batch` per micro-batch; the contents are
    then read in parallel splits. Files are never skipped for an old modification time. A file that
    Spark treats as hidden fails the stream, either at startup or in the next micro-batch.
    """
    validate_target_outside_source(spark, folder, location)
    validate_target_outside_source(spark, folder, checkpoint_dir)
    list_folder(spark, folder, ".vcf")
    prefix = f"{Folder(spark, folder).uri}/"

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        list_folder(spark, folder, ".vcf")
        relative_paths = (row.path.removeprefix(prefix) for row in batch_df.collect())
        if file_names := [path for path in relative_paths if "/" not in path]:
            with short_lived(spark):
                merge_vcf_files(read_files(spark, folder, file_names), location)

    file_stream = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(
            pathGlobFilter="*.vcf",
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        .load(glob_escape(folder))
    )
    writer = file_stream.select("path").writeStream
    return writer.option("checkpointLocation", checkpoint_dir).foreachBatch(merge_batch)


def build_record_upsert_writer(
    updates: DataFrame, location: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that upserts entries. Late or redelivered updates never revert newer ones."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with short_lived(batch_df.sparkSession):
            apply_updates(batch_df, SampleStore(batch_df.sparkSession, location))

    return updates.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(upsert_batch)


def build_feature_import_sink(lines: DataFrame, location: str) -> AppendSink:
    """Build a sink that appends features parsed from a stream of GTF lines to a collection."""
    return AppendSink(gtf.parse_features(lines), location)


def aggregate_length_statistics(lines: DataFrame, location: str) -> UpsertSink:
    """Aggregate length statistics by type for short protein-coding features in a GTF stream."""
    length_stats = lengths.describe_lengths(
        lengths.filter_short_features(gtf.scan(lines)), "feature_type"
    )
    return UpsertSink(length_stats, ["feature_type"], location)
