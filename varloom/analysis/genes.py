"""Gene-level mutation and co-mutation analyses for the tumor cohort.

A sample is *mutated* in a gene if any of its rows has a HIGH or MODERATE annotation for it.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_distinct, expr, lit

from varloom.analysis.collection import (
    SAMPLE_SITE,
    explode_annotations,
    get_panel_genes,
    with_panel_flag,
    with_patient,
)
from varloom.functions import text
from varloom.functions import variants as V
from varloom.operators import cooccurrence
from varloom.operators.partitioning import salted_lookup
from varloom.schemas import SITE_KEY
from varloom.sources.workspace import materialize


def get_mutated_genes(variants: DataFrame) -> DataFrame:
    """Return the distinct mutated (`sample_id`, `gene`) pairs, materialized for reuse."""
    annotations = explode_annotations(variants, ["sample_id"], "gene", "impact")
    mutated = annotations.filter(
        f"gene IS NOT NULL AND {V.is_damaging('impact')}"
    ).drop("impact")
    return materialize(mutated.distinct(), "mutated-genes")


def count_cohort_samples(variants: DataFrame) -> int:
    """Count the samples with at least one stored variant."""
    return variants.select("sample_id").distinct().count()


def compute_lof_burden(variants: DataFrame) -> DataFrame:
    """Count consensus loss-of-function sites, affected samples and double hits per gene."""
    lof_annotations = (
        variants.filter(V.IS_CONSENSUS)
        .selectExpr(
            *SAMPLE_SITE, "inline(arrays_zip(lof.gene, lof.perc)) AS (gene, perc)"
        )
        .filter("gene IS NOT NULL")
    )
    site_counts = lof_annotations.groupBy("gene").agg(
        count_distinct(*SITE_KEY).alias("site_count")
    )
    sample_counts = (
        lof_annotations.groupBy("gene", "sample_id")
        .agg(
            count_distinct(*SITE_KEY).alias("hits"),
            expr(f"bool_or({text.finite_or_null('perc')} >= 1) AS full_loss"),
        )
        .groupBy("gene")
        .agg(
            count("*").alias("sample_count"),
            expr("count_if(hits >= 2) AS double_hit_samples"),
            expr("count_if(full_loss) AS full_loss_samples"),
        )
    )
    return site_counts.join(sample_counts, "gene")


def recurrent_hotspots(
    variants: DataFrame, samples: DataFrame, min_patients: int = 2
) -> DataFrame:
    """Find protein positions altered by consensus variants in at least `min_patients` patients."""
    position_key = ["gene", "featureid", "aa_pos"]
    changes = (
        explode_annotations(
            variants.filter(V.IS_CONSENSUS),
            ["sample_id"],
            *position_key,
            "hgvs_p",
            "impact",
        )
        .filter(V.is_damaging("impact"))
        .dropna(subset=position_key)
        .drop("impact")
        .distinct()
    )
    hotspots = (
        with_patient(changes, samples, by=position_key)
        .groupBy(*position_key)
        .agg(
            count_distinct("patient_id").alias("patient_count"),
            count_distinct("sample_id").alias("sample_count"),
        )
        .filter(col("patient_count") >= min_patients)
    )
    top_changes = (
        changes.groupBy(*position_key, "hgvs_p")
        .agg(count("hgvs_p").alias("n"))
        .groupBy(*position_key)
        .agg(expr("min_by(hgvs_p, struct(-n, hgvs_p)) AS top_change"))
    )
    return hotspots.join(top_changes, position_key)


def build_panel_matrix(
    variants: DataFrame, samples: DataFrame, panels: DataFrame, panel: str = "key_genes"
) -> DataFrame:
    """Return the site count and most severe effect for every registered sample and panel gene.

    Each sample is joined to the panel's genes in batches of about 1,000, which are then exploded
    into sample-gene rows within each partition.
    """
    genes = get_panel_genes(panels, panel)
    impacts = f"array({', '.join(map(text.literal, V.IMPACTS))})"
    severity = f"array_position({impacts}, impact)"
    effects = explode_annotations(variants, SAMPLE_SITE, "gene", "impact", "effect")
    sample_gene_stats = (
        salted_lookup(effects, genes, ["gene"], by=SAMPLE_SITE)
        .groupBy("sample_id", "gene")
        .agg(
            count_distinct(*SITE_KEY).alias("site_count"),
            expr(
                f"min(({severity}, effect IS NULL, effect, impact)) FILTER (WHERE {severity} > 0)"
            ).alias("worst"),
        )
    )
    batch_count = genes.count() // 1000 + 1
    gene_batches = genes.groupBy(
        expr(f"pmod(xxhash64(gene), {batch_count}) AS page")
    ).agg(collect_list("gene").alias("genes"))
    sample_batch_pairs = samples.selectExpr(
        "sample_id", f"explode(sequence(0L, {batch_count - 1}L)) AS page"
    )
    return (
        salted_lookup(sample_batch_pairs, gene_batches, ["page"], by=["sample_id"])
        .selectExpr("sample_id", "explode(genes) AS gene")
        .join(sample_gene_stats, ["sample_id", "gene"], "left")
        .selectExpr(
            "sample_id",
            "gene",
            "coalesce(site_count, 0) AS site_count",
            "worst.impact AS worst_impact",
            "worst.effect AS worst_effect",
        )
    )


def compute_comutation(
    variants: DataFrame, min_support: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Compute a contingency table and smoothed odds ratio per pair of frequently mutated genes."""
    cohort_size = count_cohort_samples(variants)
    basket_items = get_mutated_genes(variants).toDF("basket", "item")
    frequent_genes = cooccurrence.find_frequent_items(
        basket_items, math.ceil(min_support * cohort_size)
    )
    contingency_tables = cooccurrence.count_pairs(
        basket_items, frequent_genes, cohort_size
    ).selectExpr(
        "item_a AS gene_a",
        "item_b AS gene_b",
        "together AS both_count",
        "count_a - together AS only_a",
        "count_b - together AS only_b",
        f"{cohort_size} - count_a - count_b + together AS neither_count",
    )
    odds_ratio = "(both_count + 0.5D) * (neither_count + 0.5D) / ((only_a + 0.5D) * (only_b + 0.5D))"
    return contingency_tables.selectExpr("*", f"{odds_ratio} AS odds_ratio")


def find_frequent_gene_sets(
    variants: DataFrame,
    min_support: Fraction = Fraction(5, 100),
    min_samples: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find sets of two to `max_size` co-mutated genes that meet `min_support` and `min_samples`."""
    cohort_size = count_cohort_samples(variants)
    basket_items = get_mutated_genes(variants).toDF("basket", "item")
    min_count = max(min_samples, math.ceil(min_support * cohort_size))
    return cooccurrence.find_frequent_itemsets(
        basket_items, cohort_size, min_count, max_size
    ).selectExpr(
        "array_join(items, ',') AS genes",
        "size(items) AS set_size",
        "together AS sample_count",
        f"try_divide(together, {cohort_size}) AS support",
    )


def rank_genes_by_pagerank(
    variants: DataFrame,
    panels: DataFrame,
    panel: str = "key_genes",
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Rank genes by personalized PageRank on the gene-sample graph, seeded with a panel's genes.

    Each iteration runs two joins and two sums over the same edge table, avoiding a pairwise join.
    """
    mutated_genes = get_mutated_genes(variants)
    genes = with_panel_flag(
        mutated_genes.groupBy("gene").agg(count("*").alias("samples")), panels, panel
    )
    seed_count = genes.filter("key_gene").count()
    genes = genes.filter(lit(seed_count > 0)).selectExpr(
        "*", f"IF(key_gene, try_divide(1, {seed_count}), 0) AS start"
    )
    sample_degrees = mutated_genes.groupBy("sample_id").agg(count("*").alias("genes"))

    def join_on_gene(df: DataFrame, lookup: DataFrame) -> DataFrame:
        return salted_lookup(df, lookup, ["gene"], by=["sample_id"])

    def join_on_sample(df: DataFrame, lookup: DataFrame) -> DataFrame:
        return salted_lookup(df, lookup, ["sample_id"], by=["gene"])

    edges = materialize(
        join_on_sample(join_on_gene(mutated_genes, genes), sample_degrees),
        "gene-network",
    )

    scores = genes.selectExpr("gene", "start AS score", "key_gene")
    for iteration in range(1, iterations + 1):
        contributions = (
            join_on_gene(edges, scores.select("gene", "score"))
            .groupBy("sample_id")
            .agg(expr("sum(score / samples / genes) AS share"))
        )
        scores = (
            join_on_sample(edges, contributions)
            .groupBy("gene")
            .agg(
                (damping * F.sum("share") + (1 - damping) * F.max("start")).alias(
                    "score"
                ),
                F.max("key_gene").alias("key_gene"),
            )
        )
        if iteration % 3 == 0:
            scores = materialize(scores, "gene-scores")
    return scores.select("gene", "key_gene", "score")
