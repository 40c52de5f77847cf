"""Queries that locate variants relative to exons and splice sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varloom.analysis import placement, splicing
from varloom.jobs import features
from varloom.operators import gtf
from varloom.sources.tables import read_table, read_tables
from varloom.sources.workspace import new_scratch_path

_INPUT_TABLES = ("somatic_variants", "feature_docs")


def synonymous_splice_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find genes with synonymous variants at splice sites."""
    inputs = read_tables(spark, sf_dir, "somatic_variants", "gene_panels")
    return splicing.synonymous_splice_screen(*inputs)


def synonymous_splice_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return consensus synonymous VCF records at exon boundaries, with the intron and RNA evidence."""
    inputs = read_tables(spark, sf_dir, "vcf_lines", "feature_docs", "gene_panels")
    return splicing.find_exon_edge_candidates(*inputs)


def splice_rna_imbalance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the allelic imbalance of splice variants in tumor RNA relative to DNA."""
    return splicing.compute_rna_imbalance(read_table(spark, sf_dir, "somatic_variants"))


def intron_retention_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify synonymous splice variants that cause novel intron retention in a key gene."""
    inputs = read_tables(spark, sf_dir, *_INPUT_TABLES, "assay_labels", "gene_panels")
    return splicing.discover_intron_retention(*inputs)


def variant_exon_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each stored variant to the exons it overlaps."""
    return placement.find_exon_overlaps(*read_tables(spark, sf_dir, *_INPUT_TABLES))


def nearest_splice_site(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each stored variant's nearest splice site and the distance to it."""
    return placement.find_nearest_splice_sites(
        *read_tables(spark, sf_dir, *_INPUT_TABLES)
    )


def gene_mutation_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each gene's consensus variant count normalized by exonic length."""
    return placement.compute_gene_mutation_rates(
        *read_tables(spark, sf_dir, *_INPUT_TABLES)
    )


def sample_mutation_burden(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each tumor's consensus mutations per coding megabase and its rank in the cohort."""
    inputs = read_tables(spark, sf_dir, *_INPUT_TABLES, "tumor_samples")
    return placement.compute_mutation_burdens(*inputs)


def annotation_model_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each sample's annotations for consistency with the stored gene model."""
    return placement.check_annotations(*read_tables(spark, sf_dir, *_INPUT_TABLES))


def release_variant_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each stored site's region per gene before and after a new gene model release."""
    variants, stored_features, gtf_lines = read_tables(
        spark, sf_dir, *_INPUT_TABLES, "gtf_lines"
    )
    moved_sites_path = new_scratch_path(spark, "moved-sites")
    return features.report_release_impact(
        variants, stored_features, gtf.parse_features(gtf_lines), moved_sites_path
    )
