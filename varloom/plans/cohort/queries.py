"""Cohort-level queries on variant calls, genes and tumors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varloom.analysis import genes, quality, scores, tumors
from varloom.sources.tables import read_tables


def _read_inputs(spark: SparkSession, sf_dir: str, *others: str) -> list[DataFrame]:
    return read_tables(spark, sf_dir, "somatic_variants", *others)


def caller_concordance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the overlap of the three callers and the lab validation rate of each combination."""
    return quality.caller_concordance(*_read_inputs(spark, sf_dir, "assay_labels"))


def sample_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute standard QC metrics for each sample."""
    return quality.compute_sample_quality(*_read_inputs(spark, sf_dir))


def top_damaging_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sample's ten most damaging consensus variants, excluding population variants."""
    return quality.get_top_damaging_calls(*_read_inputs(spark, sf_dir))


def damage_score_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations between the 18 numeric scores."""
    return scores.compute_score_correlations(*_read_inputs(spark, sf_dir))


def lof_gene_burden(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each gene's loss-of-function burden across samples, including two-hit samples."""
    return genes.compute_lof_burden(*_read_inputs(spark, sf_dir))


def recurrent_hotspots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find protein positions that are mutated in multiple patients."""
    return genes.recurrent_hotspots(*_read_inputs(spark, sf_dir, "tumor_samples"))


def panel_mutation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the dense sample-by-panel-gene matrix with variants and most severe effect per cell."""
    return genes.build_panel_matrix(
        *_read_inputs(spark, sf_dir, "tumor_samples", "gene_panels")
    )


def gene_comutation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure co-occurrence and mutual exclusivity among frequently mutated genes."""
    return genes.compute_comutation(*_read_inputs(spark, sf_dir))


def frequent_gene_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sets of two to four genes that are frequently mutated in the same tumor."""
    return genes.find_frequent_gene_sets(*_read_inputs(spark, sf_dir))


def gene_network_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank genes by PageRank proximity to the panel genes, linking genes through shared tumors."""
    return genes.rank_genes_by_pagerank(*_read_inputs(spark, sf_dir, "gene_panels"))


def visit_variant_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the consensus variants retained, gained or lost between consecutive visits."""
    return tumors.compare_visits(*_read_inputs(spark, sf_dir, "tumor_samples"))


def mutation_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find regions of each tumor genome with clustered mutations."""
    return tumors.find_mutation_clusters(*_read_inputs(spark, sf_dir))


def similar_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sample pairs that share most variants, a sign of sample swaps or duplicate imports."""
    return tumors.find_similar_samples(*_read_inputs(spark, sf_dir, "tumor_samples"))


def sample_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group samples from the same tumor, linking them transitively by shared variants."""
    return tumors.assign_identity_groups(*_read_inputs(spark, sf_dir, "tumor_samples"))
