"""Queries for importing variants by sample and by gene."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from varloom.jobs import by_gene, by_sample, variant_collection
from varloom.operators import vcf
from varloom.plans.inputs import read_text_table, create_initial_store
from varloom.schemas import ENTRY_KEY, SITE_KEY
from varloom.sources.collections import read_collection
from varloom.sources.gene_collection import GeneCollection
from varloom.sources.sample_store import SampleStore
from varloom.sources.tables import read_table
from varloom.sources.workspace import new_scratch_path

_ENTRY_SUMMARY_COLUMNS = (
    *ENTRY_KEY,
    "ensg",
    "get(snv.ann.effect, 0) AS effect",
    *(f"snv.{name}" for name in ("chrom", "pos", "id", "ref", "alt", "callers_count")),
)


class _SimulatedFailure(Exception):
    """Raised to abort an import after a batch is written but before it is committed."""


def import_vcf_by_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import consensus variants keyed by sample, gene and ordinal, and return the stored entries."""
    store = SampleStore(spark, new_scratch_path(spark, "sample-store"))
    by_sample.load_vcf_lines(read_table(spark, sf_dir, "vcf_lines"), store)
    return store.entries().selectExpr(
        *_ENTRY_SUMMARY_COLUMNS,
        "snv.gen1_ar",
        "lof_geneid",
        "nvl(array_size(snv.ann.effect), 0) AS annotation_count",
    )


def import_vcf_by_gene(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import all predicted effects grouped by sample and gene, and return the gene records."""
    collection = GeneCollection(spark, new_scratch_path(spark, "gene-records"))
    samples = vcf.extract_sample_ids(read_table(spark, sf_dir, "vcf_lines"))
    collection.append(
        by_gene.extract_vcf_effects(
            read_text_table(spark, sf_dir, "vcf_lines"), samples
        )
    )
    return collection.whole_records(positions="snv.pos").select(
        "sample_id", "gene", "ensg", "effect", "positions", "snv_count"
    )


def import_variant_collection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append all VCF records to a typed variant collection and return its rows."""
    location = new_scratch_path(spark, "variants")
    variant_collection.load_vcf_lines(read_table(spark, sf_dir, "vcf_lines"), location)
    return read_collection(spark, location).selectExpr(
        "variant_id",
        "sample_id",
        *SITE_KEY,
        "callers_count",
        "get(ann.gene, 0) AS gene",
    )


def import_variant_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load flat 68-column tables into a sample store by column position and return its entries."""
    store = SampleStore(spark, new_scratch_path(spark, "sample-store"))
    lines = read_table(spark, sf_dir, "extract_lines").filter("layout = 'variant'")
    by_sample.load_variant_tables(lines, store, new_scratch_path(spark, "rejects"))
    return store.entries().selectExpr(*_ENTRY_SUMMARY_COLUMNS, "lof_geneid")


def import_effect_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load one-effect-per-line tables by header name and return the resulting gene records."""
    collection = GeneCollection(spark, new_scratch_path(spark, "gene-records"))
    lines = read_table(spark, sf_dir, "extract_lines").filter("layout = 'effect'")
    by_gene.load_effect_tables(lines, collection, new_scratch_path(spark, "rejects"))
    return collection.whole_records(positions="snv['POS']").selectExpr(
        *("sample_id", "gene_key", "gene", "ensg", "effect"),
        "array_join(positions, ',') AS positions",
        "snv_count",
    )


def reimport_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite the samples present in a new VCF directory and return all stored entries."""
    store = create_initial_store(spark, sf_dir)
    by_sample.load_vcf_lines(
        read_table(spark, sf_dir, "vcf_lines"), store, replace=True
    )
    return store.entries().selectExpr(
        *ENTRY_KEY,
        *("ensg", "snv.chrom", "snv.pos", "snv.ref", "snv.alt", "snv.callers_count"),
        "IF(file_path IS NULL, 'stored', 'imported') AS origin",
    )


def import_vcf_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a failure during a by-gene import, resume it and return a per-file audit."""
    lines = read_table(spark, sf_dir, "vcf_lines")
    location = new_scratch_path(spark, "gene-store")

    def fail_on_last_batch(remaining_batches: int) -> None:
        if not remaining_batches:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        by_gene.load_resumably(
            lines, location, sf_dir, waves=2, before_commit=fail_on_last_batch
        )
    by_gene.load_resumably(lines, location, sf_dir, waves=2)
    return by_gene.audit_imported_files(spark, location).drop("source")
