"""Queries that expose the individual VCF parsing steps of the import jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varloom import schemas
from varloom.jobs.upkeep import validate_vcf
from varloom.operators import entries, gene_records, vcf
from varloom.plans.inputs import read_text_table
from varloom.sources.tables import read_table
from varloom.sources.workspace import new_scratch_path

_LINE_KEY = ("file_path", "line_no")


def _read_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return vcf.records(read_text_table(spark, sf_dir, "vcf_lines"))


def _read_sample_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    samples = vcf.extract_sample_ids(read_table(spark, sf_dir, "vcf_lines"))
    return vcf.attach_sample(_read_records(spark, sf_dir), samples)


def _collect_by_gene(spark: SparkSession, sf_dir: str, **lists: str) -> DataFrame:
    records = _read_sample_records(spark, sf_dir)
    effects = gene_records.to_effect_rows(records, fields=schemas.SITE_FIELDS)
    return gene_records.collect_effects(effects, ["sample_id", "gene"], **lists)


def vcf_directory_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List files in the import directory with their acceptance status, sample ID and line counts."""
    return vcf.list_files(read_table(spark, sf_dir, "vcf_lines"))


def vcf_sample_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sample ID of each accepted VCF file."""
    return (
        vcf_directory_scan(spark, sf_dir)
        .filter("accepted")
        .select("file_path", "sample_id")
    )


def attach_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the source file's sample ID to each VCF record."""
    return vcf.sample_records(read_table(spark, sf_dir, "vcf_lines")).select(
        *_LINE_KEY, "sample_id"
    )


def vcf_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate VCF records before import and return quarantined rows with their rejection reasons."""
    return validate_vcf(
        read_text_table(spark, sf_dir, "vcf_lines"), new_scratch_path(spark, "checked")
    )


def vcf_header_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each INFO key in use and count the files whose header fails to declare it."""
    return vcf.audit_info_keys(read_text_table(spark, sf_dir, "vcf_lines"))


def vcf_site_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each record's chromosome, position, catalog ID and alleles."""
    return vcf.with_site_fields(
        vcf.records(read_table(spark, sf_dir, "vcf_lines"))
    ).drop("line")


def vcf_info_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's sample, site, catalog flags, caller evidence and RNA counts."""
    fields = schemas.SITE_FIELDS + schemas.INFO_FIELDS
    return vcf.with_fields(_read_sample_records(spark, sf_dir), fields).drop("line")


def vcf_genotype_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each record's read counts, allele ratio and depth for the normal and tumor samples."""
    return vcf.with_genotype_fields(_read_records(spark, sf_dir)).drop("line")


def vcf_dbnsfp_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each record's 21 dbNSFP conservation and deleteriousness scores into typed arrays."""
    return vcf.with_score_fields(_read_records(spark, sf_dir)).drop("line")


def vcf_ann_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's annotation count and the 19 fields of its first annotation."""
    return vcf.with_annotations(_read_records(spark, sf_dir)).selectExpr(
        *_LINE_KEY,
        "nvl(array_size(ann), 0) AS annotation_count",
        "inline_outer(slice(ann, 1, 1))",
    )


def effects_one_per_row(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode annotations into one row per predicted effect, with its 19 typed fields."""
    effects = vcf.explode_effects(
        vcf.with_site_fields(_read_sample_records(spark, sf_dir))
    )
    return effects.select(
        *_LINE_KEY, "effect_no", "sample_id", "chrom", "pos", "annotation.*"
    )


def vcf_lof_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per loss-of-function entry with its gene, transcript count and affected fraction."""
    records = vcf.sample_records(read_table(spark, sf_dir, "vcf_lines"))
    return vcf.explode_lof(vcf.with_site_fields(records)).select(
        *_LINE_KEY,
        "lof_no",
        "sample_id",
        "chrom",
        "pos",
        *schemas.columns(schemas.LOF_FIELDS),
    )


def variant_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record as a nested variant struct alongside its sample, gene and gene ID."""
    entries_df = entries.to_entries(
        vcf.with_first_gene(_read_sample_records(spark, sf_dir))
    )
    return entries_df.select(*_LINE_KEY, "sample_id", "gene", "ensg", "snv")


def gene_variant_ordinal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each consensus record an ordinal within its sample and gene."""
    lines = read_table(spark, sf_dir, "vcf_lines")
    numbered_df = entries.with_gene_ordinal(
        entries.select_consensus_records(lines, vcf.extract_sample_ids(lines))
    )
    return numbered_df.select(*_LINE_KEY, "sample_id", "gene", "ordinal")


def gene_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each effect row's gene name and grouping key (the name with dots stripped)."""
    effects = gene_records.to_effect_rows(_read_records(spark, sf_dir), strip_dots=True)
    return effects.select(*_LINE_KEY, "effect_no", "gene", "gene_key")


def gene_group_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gene name and ID of the first effect row per sample and dot-stripped gene key."""
    effects = gene_records.to_effect_rows(
        _read_sample_records(spark, sf_dir), strip_dots=True
    )
    return gene_records.get_first_effect_per_gene(effects)


def gene_effect_concat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate the effects for each sample and gene in file order."""
    return _collect_by_gene(spark, sf_dir)


def gene_variant_collect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect the sites of the effect rows for each sample and gene in file order."""
    return _collect_by_gene(spark, sf_dir, snvs="snv").drop("effect")
