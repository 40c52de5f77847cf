"""Jobs for the feature collection, which stores a gene model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from varloom.analysis import gene_model, lengths, placement
from varloom.operators import gtf
from varloom.sources.collections import (
    DEFAULT_BATCH_ROWS,
    append_collection,
    read_collection,
    write_with_quarantine,
)
from varloom.sources.text_files import read_lines
from varloom.sources.workspace import materialize


def append_features(
    features: DataFrame,
    location: str,
    format: str = "parquet",
    batch_rows: int = DEFAULT_BATCH_ROWS,
    **options: str,
) -> None:
    """Conform parsed or stored features to the collection schema and append without a shuffle."""
    append_collection(
        gtf.conform_features(features), location, format, batch_rows, **options
    )


def import_gtf(
    spark: SparkSession,
    paths: str | Sequence[str],
    location: str,
    format: str = "parquet",
    batch_rows: int = DEFAULT_BATCH_ROWS,
    **options: str,
) -> None:
    """Parse plain or compressed GTF files and append one feature per record to a collection.

    `options` are passed to the connector.
    """
    features = gtf.parse_features(read_lines(spark, paths))
    append_features(features, location, format, batch_rows, **options)


def validate_gtf(lines: DataFrame, location: str) -> DataFrame:
    """Write valid GTF records, quarantine malformed ones, and return the latter with a reason."""
    checked = gtf.with_failure_reason(lines.select("file_path", "line_no", "line"))
    _, quarantined = write_with_quarantine(checked, location)
    return quarantined.select("file_path", "line_no", "reason", "line")


def read_features(
    spark: SparkSession, location: str, format: str = "parquet", **options: str
) -> DataFrame:
    """Read a feature collection stored as a table or JSON documents, inferring its schema."""
    return gtf.from_documents(read_collection(spark, location, format, **options))


def export_feature_documents(features: DataFrame, location: str) -> None:
    """Append features to a folder of JSON Lines files, one document each, omitting null fields."""
    append_collection(
        gtf.to_documents(features), location, "json", ignoreNullFields="true"
    )


def report_exon_lengths(
    spark: SparkSession,
    location: str,
    format: str = "parquet",
    biotype: str = lengths.PROTEIN_CODING,
    length_threshold: int = lengths.SHORT_LENGTH_THRESHOLD,
    feature_type: str | None = None,
    preview_rows: int = 20,
    **options: str,
) -> DataFrame:
    """Preview a collection's short features and return length statistics for all of them."""
    features = read_features(spark, location, format, **options)
    short_features = lengths.filter_short_features(
        features, biotype, length_threshold, feature_type
    )
    if preview_rows:
        short_features.show(preview_rows)
    return lengths.describe_lengths(short_features)


def merge_release(exons: DataFrame, release: DataFrame, location: str) -> DataFrame:
    """Merge a release into an exon table, replacing the genes it covers, and write the result.

    Returns a per-transcript merge report. The output table can be used as `exons` in the next merge.
    """
    comparison = gene_model.compare_release(
        exons, gene_model.filter_transcript_features(release, "exon")
    )
    comparison.filter("survives").select(*gene_model.EXON_KEY).write.parquet(location)
    return gene_model.build_merge_report(comparison)


def report_release_impact(
    variants: DataFrame, stored_features: DataFrame, release: DataFrame, location: str
) -> DataFrame:
    """Annotate all sites against the old and new gene models; write those whose region changes."""
    impact = materialize(
        placement.compute_release_impact(variants, stored_features, release),
        "release-impact",
    )
    impact.filter("old_region <> new_region").write.parquet(location)
    return impact
