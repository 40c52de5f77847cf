"""Tumor subtypes: clusters of samples that share frequently mutated genes."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from varloom.analysis.genes import count_cohort_samples, get_mutated_genes
from varloom.operators.cooccurrence import find_frequent_items
from varloom.operators.partitioning import salted_lookup
from varloom.sources.workspace import checkpoint, materialize

_PROFILES_PER_TASK = 50_000


def cluster_samples(
    variants: DataFrame,
    num_subtypes: int = 4,
    min_support: Fraction = Fraction(5, 100),
    seed: int = 1,
) -> DataFrame:
    """Cluster samples with k-means and compute each one's squared distance to its centroid.

    A sample's profile lists its mutated genes, limited to those mutated in at least `min_support`
    of the cohort. This bounds the feature count at `1 / min_support` times the mean number of
    mutated genes per sample. Identical profiles are clustered as one weighted point, and the
    result is deterministic.
    """
    mutated_genes = get_mutated_genes(variants).toDF("sample_id", "item")
    frequent_genes = find_frequent_items(
        mutated_genes, math.ceil(min_support * count_cohort_samples(variants))
    )
    sample_genes = salted_lookup(
        mutated_genes, frequent_genes, ["item"], by=["sample_id"], how="left_semi"
    )
    all_samples = variants.select("sample_id").distinct()
    sample_profiles = materialize(
        sample_genes.unionByName(all_samples, allowMissingColumns=True)
        .groupBy("sample_id")
        .agg(expr("sort_array(collect_list(item)) AS genes")),
        "sample-profiles",
    )
    profiles = sample_profiles.groupBy("genes").agg(count("*").alias("weight"))
    assignments = _run_kmeans(profiles, frequent_genes, num_subtypes, seed)
    distances = _with_centroid_distances(
        _fill_empty_clusters(assignments, num_subtypes)
    )
    return salted_lookup(
        sample_profiles, distances, ["genes"], by=["sample_id"]
    ).selectExpr(
        "sample_id", "bigint(size(genes)) AS gene_count", "subtype", "squared_distance"
    )


def _run_kmeans(
    profiles: DataFrame, genes: DataFrame, num_subtypes: int, seed: int
) -> DataFrame:
    num_profiles = profiles.count()
    if num_profiles <= num_subtypes:
        return profiles.withColumn("subtype", lit(0))
    # Random initialization depends on row order, so partition and sort deterministically.
    num_partitions = math.ceil(num_profiles / _PROFILES_PER_TASK)
    sorted_profiles = profiles.repartition(
        num_partitions, "genes"
    ).sortWithinPartitions("genes")
    vocabulary = sorted(row.item for row in genes.collect())
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "genes", "features")
    points = checkpoint(vectorizer.transform(sorted_profiles))
    kmeans = KMeans(
        k=num_subtypes,
        initMode="random",
        seed=seed,
        weightCol="weight",
        predictionCol="subtype",
    )
    return materialize(
        kmeans.fit(points).transform(points).drop("features"), "subtypes"
    )


def _fill_empty_clusters(assignments: DataFrame, num_subtypes: int) -> DataFrame:
    """Fill each empty cluster by reassigning the profile farthest from its current centroid."""
    used_subtypes = {
        row.subtype for row in assignments.select("subtype").distinct().collect()
    }
    for empty_subtype in sorted(set(range(num_subtypes)) - used_subtypes):
        candidates = _with_centroid_distances(assignments).filter(
            "squared_distance > 1e-9"
        )
        farthest = candidates.orderBy(
            F.round("squared_distance", 9).desc(), "genes"
        ).first()
        if farthest is None:
            break
        is_farthest = col("genes") == lit(farthest.genes).cast("array<string>")
        subtype = when(is_farthest, empty_subtype).otherwise(col("subtype"))
        assignments = assignments.withColumn("subtype", subtype)
    return assignments


def _with_centroid_distances(assignments: DataFrame) -> DataFrame:
    """Compute each profile's squared distance to its centroid from its non-zero features only."""
    profile_genes = assignments.selectExpr("*", "explode_outer(genes) AS gene")
    cluster_sizes = assignments.groupBy("subtype").agg(F.sum("weight").alias("members"))
    centroids = (
        profile_genes.dropna(subset="gene")
        .groupBy("subtype", "gene")
        .agg(F.sum("weight").alias("carriers"))
        .join(cluster_sizes, "subtype")
        .selectExpr("subtype", "gene", "carriers / members AS mean")
    )
    squared_norms = centroids.groupBy("subtype").agg(expr("sum(mean * mean) AS norm"))
    return (
        profile_genes.join(centroids, ["subtype", "gene"], "left")
        .groupBy("genes", "subtype")
        .agg(expr("sum(1 - 2 * mean) AS own"))
        .join(squared_norms, "subtype", "left")
        .selectExpr(
            "genes",
            "subtype",
            "abs(round(nvl(own, 0) + nvl(norm, 0), 10)) AS squared_distance",
        )
    )
