"""Queries that exchange variants with other tools as VCFs, flat tables and per-sample documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varloom.jobs import exports, upkeep
from varloom.operators import documents, flat_tables, vcf
from varloom.operators.ordering import number_lines
from varloom.operators.partitioning import repartition_if_small
from varloom.plans.inputs import read_text_table
from varloom.schemas import SITE_KEY
from varloom.sources.tables import read_table, read_tables
from varloom.sources.workspace import new_scratch_path

_CUSTOM_FIELDS = {
    "qual": "QUAL",
    "filter": "FILTER",
    "somatic": "SOMATIC",
    "dbx": "DBX",
    "note": "NOTE",
    "prior_callers_count": "PRIOR_CALLERS_COUNT",
    "first_gene": "ANN[0].GENE",
    "depths": "GEN[*].DP",
}


def caller_consensus_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each VCF filtered to multi-caller consensus variants and return those records."""
    lines = read_text_table(spark, sf_dir, "vcf_lines")
    consensus = exports.export_consensus_vcfs(
        lines, new_scratch_path(spark, "consensus-vcfs")
    )
    return number_lines(consensus, "record_no").select(
        "file_path", "record_no", "callers_count", "line"
    )


def extract_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the 68 fields of the variant layout from each VCF record as string columns."""
    records = vcf.records(read_text_table(spark, sf_dir, "vcf_lines"))
    return flat_tables.normalize_column_names(flat_tables.extract_fields(records))


def vcf_custom_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract VCF fields outside the two layouts, including undeclared flags, as string columns."""
    table_format = flat_tables.TableFormat(
        list(_CUSTOM_FIELDS.values()), flags=["SOMATIC", "DBX"]
    )
    records = vcf.records(read_text_table(spark, sf_dir, "vcf_lines"))
    return flat_tables.extract_fields(records, table_format).toDF(
        "file_path", "line_no", *_CUSTOM_FIELDS
    )


def sanitize_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the 69 fields of each effect row, using column names without dots."""
    records = vcf.records(read_text_table(spark, sf_dir, "vcf_lines"))
    effects = flat_tables.extract_fields(records, flat_tables.EFFECT_TABLE)
    return flat_tables.sanitize_columns(effects)


def variant_table_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each VCF's consensus variants as a flat 68-field table and return its lines."""
    lines = read_text_table(spark, sf_dir, "vcf_lines")
    exported = exports.export_tables(lines, new_scratch_path(spark, "variant-tables"))
    return number_lines(exported, "row_no").select("file_path", "row_no", "line")


def effect_table_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each VCF as a flat 69-field table with one line per effect and return its lines."""
    lines = read_text_table(spark, sf_dir, "vcf_lines")
    output_dir = new_scratch_path(spark, "effect-tables")
    exported = exports.export_tables(
        lines, output_dir, flat_tables.EFFECT_TABLE, min_callers=None
    )
    numbered = number_lines(exported, "row_no", order=["line_no", "effect_no"])
    return numbered.select("file_path", "row_no", "line")


def variant_table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the complete lines of flat 68-field tables into string columns by position."""
    lines = (
        read_table(spark, sf_dir, "extract_lines")
        .filter("layout = 'variant'")
        .drop("layout")
    )
    return flat_tables.normalize_column_names(flat_tables.read_by_position(lines))


def cohort_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union flat tables of both layouts into one typed collection, parsing each by its header."""
    lines = read_table(spark, sf_dir, "extract_lines")
    return upkeep.combine_tables(lines, new_scratch_path(spark, "combined")).selectExpr(
        *("file_path", "line_no", "sample_id", "layout", *SITE_KEY),
        *("cosmic", "cosmic_c", "cosmic_nc", "callers_count", "gen1_ar"),
        "ann_gene AS genes",
        "ann_effect AS effects",
    )


def cohort_vcf_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the cohort's consensus sites as a single sorted VCF and return its records."""
    variants = read_table(spark, sf_dir, "somatic_variants")
    return exports.export_cohort_vcf(variants, new_scratch_path(spark, "cohort-vcf"))


def cohort_maf_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the cohort's consensus calls in Mutation Annotation Format and return the rows."""
    variants = read_table(spark, sf_dir, "somatic_variants")
    return exports.export_maf(variants, new_scratch_path(spark, "cohort-maf"))


def sample_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export a nested document per sample and summarize its genes and numbered entries."""
    entries, samples = read_tables(spark, sf_dir, "sample_records", "tumor_samples")
    exported = exports.export_sample_documents(
        entries, samples, new_scratch_path(spark, "documents")
    )
    return documents.summarize_documents(exported)


def sample_document_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten exported JSON documents keyed by gene name into a typed long-format table."""
    sample_docs = repartition_if_small(
        read_table(spark, sf_dir, "sample_docs"), "document_id"
    )
    return upkeep.migrate_documents(
        sample_docs, new_scratch_path(spark, "migrated")
    ).selectExpr(
        *("document_id", "gene", "ordinal", "sample_id", "ensg"),
        *(f"snv.{name}" for name in (*SITE_KEY, "callers_count")),
        "get(snv.ann.effect, 0) AS effect",
    )


def collection_schema_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the fields of schemaless documents, with each field's fill rate and type."""
    sample_docs = read_table(spark, sf_dir, "sample_docs")
    return documents.profile_fields(documents.extract_entries(sample_docs))
