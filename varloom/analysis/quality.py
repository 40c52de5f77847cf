"""Quality metrics for stored calls, and selection of calls for review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from varloom.analysis.collection import select_calls, get_latest_labels
from varloom.functions import variants as V
from varloom.operators.histograms import with_median_values
from varloom.schemas import MISSING

CALLERS = ("seurat", "mutect", "strelka")


def caller_concordance(variants: DataFrame, labels: DataFrame) -> DataFrame:
    """Count variants and resequencing confirmations for each combination of callers."""
    caller_count_expr = " + ".join(f"int({caller})" for caller in CALLERS)
    return (
        variants.select("variant_id", "callers_count", *CALLERS)
        .fillna(False)
        .join(get_latest_labels(labels, "resequencing"), "variant_id", "left")
        .groupBy(*CALLERS)
        .agg(
            count("*").alias("variant_count"),
            expr(f"count_if({V.IS_CONSENSUS}) AS consensus_count"),
            expr(
                f"count_if(NOT callers_count <=> {caller_count_expr}) AS mismatch_count"
            ),
            count("label").alias("tested_count"),
            expr("count_if(label = 1) AS confirmed_count"),
        )
    )


def compute_sample_quality(variants: DataFrame) -> DataFrame:
    """Compute per-sample consensus share, known share, Ti/Tv ratio, depth and allele fraction."""
    calls = select_calls(
        variants,
        consensus=V.IS_CONSENSUS,
        known="in_1000g OR db OR nhlbi",
        transition=V.is_in(V.substitution_class(), V.TRANSITIONS),
        depth="gen1_dp",
        fraction=V.alt_share("gen1_ad0", "gen1_ad1"),
    )
    depth_histogram = calls.groupBy("sample_id", "depth").agg(
        count("*").alias("n"),
        expr("count_if(consensus) AS consensus"),
        expr("count_if(known) AS known"),
        expr("count_if(transition) AS transitions"),
        expr("count_if(NOT transition) AS transversions"),
        F.sum("fraction").alias("fraction_sum"),
        count("fraction").alias("fraction_count"),
    )
    return (
        with_median_values(depth_histogram, ["sample_id"], "depth")
        .groupBy("sample_id")
        .agg(
            F.sum("n").alias("call_count"),
            expr("sum(consensus) / sum(n) AS consensus_share"),
            expr("sum(known) / sum(n) AS known_share"),
            expr("try_divide(sum(transitions), sum(transversions)) AS titv_ratio"),
            avg("middle").alias("median_depth"),
            expr("try_divide(sum(fraction_sum), sum(fraction_count)) AS mean_fraction"),
        )
    )


def get_top_damaging_calls(variants: DataFrame, per_sample: int = 10) -> DataFrame:
    """Return each sample's most damaging consensus calls absent from the population catalogs."""
    calls = select_calls(
        variants,
        eligible=f"{V.IS_CONSENSUS} AND (in_1000g OR nhlbi) IS NOT TRUE",
        gene="get(ann.gene, 0)",
        effect="get(ann.effect, 0)",
        cadd_phred=V.max_score("dbnsfp_cadd_phred"),
        sift_score=V.min_score("dbnsfp_sift_score"),
    )
    severity_order = "cadd_phred DESC, sift_score ASC NULLS LAST, variant_id"
    ranked = calls.filter("eligible AND cadd_phred IS NOT NULL").selectExpr(
        "sample_id",
        f"row_number() OVER (PARTITION BY sample_id ORDER BY {severity_order}) AS place",
        *("variant_id", "gene", "effect", "cadd_phred", "sift_score"),
    )
    # Spark also applies this limit before the shuffle, so even large samples shuffle few rows.
    return ranked.filter(col("place") <= per_sample)


def draw_stratified_sample(
    variants: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a random sample of stored rows, stratified by impact and caller consensus.

    Selects the rows with the lowest hash of seed and ID, so the result is independent of row order
    and task retries. `weight` is the number of rows in the stratum that a sampled row represents.
    """
    stratified = variants.selectExpr(
        "variant_id",
        f"coalesce(get(ann.impact, 0), '{MISSING}') AS impact",
        f"{V.IS_CONSENSUS} AS consensus",
    )
    stratum_sizes = stratified.groupBy("impact", "consensus").agg(
        count("*").alias("stratum_size")
    )
    window_spec = f"PARTITION BY impact, consensus ORDER BY xxhash64({seed:d}, variant_id), variant_id"
    ranked = stratified.selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
    return (
        ranked.filter(col("place") <= per_stratum)
        .join(stratum_sizes, ["impact", "consensus"])
        .selectExpr(
            *stratified.columns,
            "stratum_size",
            f"stratum_size / least(stratum_size, {per_stratum:d}) AS weight",
        )
    )
