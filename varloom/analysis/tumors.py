"""Tumor analyses: longitudinal comparison, mutation clustering and sample similarity."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from varloom.analysis.collection import with_patient
from varloom.functions.variants import IS_CONSENSUS
from varloom.operators import minhash
from varloom.operators.partitioning import salted_lookup
from varloom.operators.set_similarity import SetSimilarityIndex
from varloom.schemas import SITE_KEY

SAME_TUMOR_THRESHOLD = Fraction(1, 2)
"""Minimum fraction of shared sites for two samples to be treated as the same tumor."""


def compare_visits(variants: DataFrame, samples: DataFrame) -> DataFrame:
    """Count the consensus sites kept, gained and lost between each patient's consecutive visits."""
    sample_visits = samples.select("sample_id", "patient_id", "visit").dropna()
    consensus = with_patient(variants.filter(IS_CONSENSUS), samples)
    visit_sites = consensus.select("patient_id", "visit", *SITE_KEY).dropna().distinct()
    site_window = f"PARTITION BY patient_id, {', '.join(SITE_KEY)} ORDER BY visit"
    site_counts = (
        visit_sites.selectExpr(
            "patient_id", "visit", f"lag(visit) OVER ({site_window}) AS last_seen"
        )
        .groupBy("patient_id", "visit", "last_seen")
        .agg(count("*").alias("n"))
    )
    patient_window = "OVER (PARTITION BY patient_id ORDER BY visit)"
    visits = (
        sample_visits.select("patient_id", "visit")
        .distinct()
        .selectExpr("*", f"lag(visit) {patient_window} AS previous_visit")
        .join(site_counts, ["patient_id", "visit"], "left")
        .fillna(0, "n")
        .groupBy("patient_id", "visit", "previous_visit")
        .agg(
            F.sum("n").alias("sites"),
            expr("sum(IF(last_seen = previous_visit, n, 0)) AS kept_sites"),
            expr("sum(IF(last_seen IS NULL, n, 0)) AS first_seen_sites"),
        )
    )
    return visits.selectExpr(
        "patient_id",
        "visit",
        "previous_visit",
        "kept_sites",
        "sites - kept_sites AS gained_sites",
        f"lag(sites) {patient_window} - kept_sites AS lost_sites",
        "first_seen_sites",
    ).filter("previous_visit IS NOT NULL")


def find_mutation_clusters(
    variants: DataFrame,
    max_gap: int = 1000,
    min_positions: int = 6,
    block_size: int = 1 << 20,
) -> DataFrame:
    """Find per-sample clusters in which consecutive mutated positions are at most `max_gap` apart.

    Runs are first computed within chromosome blocks. Only runs near a block boundary (a few per
    block) are then merged across blocks, so no task has to sort a whole chromosome.
    """
    partition_keys = ["sample_id", "chrom"]
    positions = (
        variants.select(*partition_keys, "pos")
        .distinct()
        .selectExpr(
            *partition_keys,
            f"pos - pmod(pos, {block_size:d}) AS block",
            "pos AS start_pos",
            "pos AS end_pos",
            "1L AS position_count",
        )
    )
    near_boundary = f"start_pos - block < {max_gap:d} OR block + {block_size:d} - end_pos <= {max_gap:d}"
    block_runs = (
        _merge_runs(positions, [*partition_keys, "block"], max_gap)
        .filter(f"{near_boundary} OR position_count >= {min_positions:d}")
        .withColumn("block", expr(f"IF({near_boundary}, NULL, block)"))
    )
    runs = _merge_runs(block_runs, [*partition_keys, "block"], max_gap).drop("block")
    return runs.filter(col("position_count") >= min_positions)


def _merge_runs(
    runs: DataFrame, partition_keys: Sequence[str], max_gap: int
) -> DataFrame:
    window = f"OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY start_pos)"
    gap = f"start_pos - lag(end_pos) {window}"
    return (
        runs.selectExpr("*", f"IF({gap} <= {max_gap:d}, 0, 1) AS opens")
        .selectExpr("*", f"sum(opens) {window} AS run")
        .groupBy(*partition_keys, "run")
        .agg(
            F.min("start_pos").alias("start_pos"),
            F.max("end_pos").alias("end_pos"),
            F.sum("position_count").alias("position_count"),
        )
        .drop("run")
    )


def _build_site_index(variants: DataFrame, threshold: Fraction) -> SetSimilarityIndex:
    return SetSimilarityIndex(
        variants.selectExpr("sample_id AS set_id", *SITE_KEY), SITE_KEY, threshold
    )


def find_similar_samples(
    variants: DataFrame, samples: DataFrame, threshold: Fraction = SAME_TUMOR_THRESHOLD
) -> DataFrame:
    """Find sample pairs whose site similarity meets `threshold`, flagging same-patient pairs."""
    return (
        _build_site_index(variants, threshold)
        .pairs()
        .join(
            samples.selectExpr("sample_id AS set_a", "patient_id AS patient_a"),
            "set_a",
            "left",
        )
        .join(
            samples.selectExpr("sample_id AS set_b", "patient_id AS patient_b"),
            "set_b",
            "left",
        )
        .selectExpr(
            "set_a AS sample_a",
            "set_b AS sample_b",
            "shared AS shared_sites",
            "similarity",
            "patient_a = patient_b AS same_patient",
        )
    )


def assign_identity_groups(
    variants: DataFrame, samples: DataFrame, threshold: Fraction = SAME_TUMOR_THRESHOLD
) -> DataFrame:
    """Group similar samples into connected components; a multi-patient group indicates a mix-up."""
    members = _build_site_index(variants, threshold).groups().toDF("sample_id", "tumor")
    groups = (
        members.join(samples.select("sample_id", "patient_id"), "sample_id", "left")
        .groupBy("tumor")
        .agg(
            F.min("sample_id").alias("group_id"),
            count("*").alias("group_size"),
            count_distinct("patient_id").alias("patient_count"),
        )
    )
    return salted_lookup(members, groups, ["tumor"], by=["sample_id"]).drop("tumor")


def estimate_similar_samples(variants: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Find sample pairs whose MinHash similarity estimate is at least `threshold`."""
    sample_sites = variants.selectExpr("sample_id AS set_id", *SITE_KEY)
    pairs = minhash.find_similar_pairs(sample_sites, SITE_KEY, threshold)
    return pairs.toDF("sample_a", "sample_b", "similarity_estimate")
