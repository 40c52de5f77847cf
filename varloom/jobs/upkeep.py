"""Jobs that validate, combine, migrate and compact variant data. Sources are never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame

from varloom.analysis import collection, sketches
from varloom.operators import documents, flat_tables, vcf
from varloom.sources.collections import (
    append_collection,
    read_collection,
    write_with_quarantine,
)


def validate_vcf(lines: DataFrame, location: str) -> DataFrame:
    """Write valid VCF records, quarantine invalid ones, and return the latter with a reason."""
    _, quarantined = write_with_quarantine(
        vcf.with_failure_reason(vcf.records(lines)), location
    )
    return quarantined.select("file_path", "line_no", "reason", "line")


def combine_tables(lines: DataFrame, location: str) -> DataFrame:
    """Append flat tables of any layout to one typed collection, and return the collection."""
    combined = flat_tables.read_by_header(lines)
    append_collection(combined, location)
    return read_collection(lines.sparkSession, location, schema=combined.schema)


def migrate_documents(exports: DataFrame, location: str) -> DataFrame:
    """Write the entries of exported JSON documents as a long-format table, and return it.

    Document bodies that aren't valid JSON objects are quarantined alongside the table.
    """
    long_table = documents.to_long_table(documents.extract_entries(exports))
    entries, _ = write_with_quarantine(long_table, location)
    return entries.drop("body")


def compact_variants(variants: DataFrame, location: str) -> DataFrame:
    """Deduplicate variants by sample and site into a new collection, and return it."""
    deduplicated = collection.deduplicate(variants)
    deduplicated.write.parquet(location)
    return read_collection(variants.sparkSession, location, schema=deduplicated.schema)


def extend_gene_summaries(variants: DataFrame, location: str) -> DataFrame:
    """Append summaries of newly imported variants to a collection; return the merged estimates."""
    summaries = sketches.build_gene_summaries(variants)
    append_collection(summaries, location)
    all_summaries = read_collection(
        variants.sparkSession, location, schema=summaries.schema
    )
    return sketches.estimate_gene_counts(all_summaries)
