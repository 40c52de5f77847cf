"""Queries for approximate aggregation, random sampling and model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varloom.analysis import lengths, quality, sketches, tumors
from varloom.jobs.upkeep import extend_gene_summaries
from varloom.models import clones, selection, signatures, subtypes, variant_scores
from varloom.sources.tables import read_table, read_tables
from varloom.sources.workspace import new_scratch_path


def _read_inputs(spark: SparkSession, sf_dir: str, *others: str) -> list[DataFrame]:
    return read_tables(spark, sf_dir, "somatic_variants", *others)


def approx_gene_site_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct sites and samples per gene from stored, incrementally updated sketches."""
    return extend_gene_summaries(
        *_read_inputs(spark, sf_dir), new_scratch_path(spark, "gene-summaries")
    )


def approx_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate length percentiles for each biotype and feature type."""
    return lengths.approximate_percentiles(read_table(spark, sf_dir, "feature_docs"))


def approx_frequent_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most frequent sites (hotspots or artifacts) without counting every site."""
    return sketches.find_frequent_sites(*_read_inputs(spark, sf_dir))


def approx_related_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Screen for samples from the same tumor, even across distant visits; may miss some matches."""
    return tumors.estimate_similar_samples(*_read_inputs(spark, sf_dir))


def review_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample variants reproducibly for lab review, stratified by impact and caller agreement."""
    return quality.draw_stratified_sample(*_read_inputs(spark, sf_dir))


def tumor_clone_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each tumor's major and minor clone allele fractions and the major clone's weight."""
    return clones.fit_clone_mixture(*_read_inputs(spark, sf_dir))


def call_confidence_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on resequencing labels and predict the probability that each stored variant is real."""
    result = variant_scores.fit_call_confidence(
        *_read_inputs(spark, sf_dir, "assay_labels")
    )
    result.save(new_scratch_path(spark, "call-confidence"))
    return result.scored.withColumnRenamed("prediction", "probability")


def splice_damage_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on RNA assays and predict each splice variant's probability of intron retention."""
    result = variant_scores.fit_splice_damage(
        *_read_inputs(spark, sf_dir, "assay_labels")
    )
    result.save(new_scratch_path(spark, "splice-damage"))
    return result.scored.withColumnRenamed("prediction", "probability")


def damage_score_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each site's primary damage score from its other scores."""
    result = variant_scores.fit_damage_score(*_read_inputs(spark, sf_dir))
    result.save(new_scratch_path(spark, "damage-score"))
    return result.scored.withColumnsRenamed(
        {"label": "observed", "prediction": "predicted"}
    )


def mutational_signatures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each tumor's substitution spectrum into three signatures fitted on the cohort."""
    return signatures.fit_mutational_signatures(*_read_inputs(spark, sf_dir))


def sample_subtypes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster tumors into four subtypes by the mutation status of frequently mutated genes."""
    return subtypes.cluster_samples(*_read_inputs(spark, sf_dir))


def driver_gene_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find genes with more damaging mutations than expected from their background rate."""
    return selection.run_selection_test(
        *_read_inputs(spark, sf_dir, "feature_docs", "tumor_samples")
    )
