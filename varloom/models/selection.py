"""Detect genes under positive selection: damaged in more patients than expected by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from varloom.analysis.collection import SAMPLE_SITE, explode_annotations, with_patient
from varloom.analysis.gene_model import compute_gene_footprints
from varloom.functions import variants as V
from varloom.operators.intervals import INTERVAL_LENGTH
from varloom.operators.ordering import previous_max, running_sum
from varloom.operators.partitioning import salted_lookup
from varloom.schemas import SITE_KEY
from varloom.sources.workspace import materialize


def run_selection_test(
    variants: DataFrame,
    features: DataFrame,
    samples: DataFrame,
    max_q: float = 0.1,
    dispersion_range: tuple[float, float] = (0.01, 1.0),
) -> DataFrame:
    """Test every coding gene for an excess of patients with a damaging consensus variant.

    Synonymous variants are assumed to be neutral. A gene's background rate is the synonymous rate
    per coding base, adjusted by the gene's own synonymous count under a gamma prior and scaled by
    the cohort's damaging-to-synonymous ratio. A patient's mutation probability depends on that
    rate and on their mutation burden, so a hypermutated tumor is expected to affect every gene.
    The observed patient count is tested against a negative binomial with the expected count as its
    mean. `q_value` is the Benjamini-Hochberg adjusted p-value; `significant` is `q_value <= max_q`.

    The prior's dispersion (variance over squared mean) is estimated from all genes and clamped to
    `dispersion_range`, because in a small cohort the estimate can even be negative.
    """
    coding_regions = compute_gene_footprints(features, "CDS")
    gene_lengths = coding_regions.groupBy("gene_id").agg(
        expr(f"sum({INTERVAL_LENGTH}) AS coding_bases")
    )
    site_counts = materialize(
        _count_mutated_sites(variants, samples).join(
            gene_lengths, "gene_id", "left_semi"
        ),
        "gene-hits",
    )
    observed = site_counts.groupBy("gene_id").agg(
        F.min("gene").alias("gene"),
        F.sum("synonymous").alias("synonymous_count"),
        F.sum("damaging").alias("damaging_count"),
        expr("count_if(damaging > 0) AS patient_count"),
    )
    genes = materialize(
        gene_lengths.join(observed, "gene_id", "left").fillna(0), "gene-counts"
    )
    test_results = _with_p_value(
        _with_expected_patients(genes, site_counts, *dispersion_range)
    ).select(
        "gene_id",
        "gene",
        "coding_bases",
        "synonymous_count",
        "damaging_count",
        "patient_count",
        "expected_patients",
        "p_value",
    )
    adjusted = _with_q_value(materialize(test_results, "gene-tests"))
    return adjusted.withColumn("significant", col("q_value") <= max_q)


def _count_mutated_sites(variants: DataFrame, samples: DataFrame) -> DataFrame:
    """Count damaging and synonymous sites per patient and gene, deduplicated across visits."""
    is_damaging = V.is_damaging("impact")
    is_synonymous = V.is_synonymous("effect")
    patient_key_sql = (
        "coalesce('patient ' || patient_id, 'sample ' || sample_id) AS patient"
    )
    consensus = variants.filter(V.IS_CONSENSUS)
    effects = explode_annotations(
        consensus, SAMPLE_SITE, "gene", "geneid", "impact", "effect"
    )
    return (
        with_patient(effects.filter(f"{is_damaging} OR {is_synonymous}"), samples)
        .groupBy(expr(patient_key_sql), col("geneid").alias("gene_id"), *SITE_KEY)
        .agg(
            F.min("gene").alias("gene"),
            expr(f"count_if({is_damaging}) > 0 AS is_damaging"),
        )
        .groupBy("patient", "gene_id")
        .agg(
            F.min("gene").alias("gene"),
            expr("count_if(is_damaging) AS damaging"),
            expr("count_if(NOT is_damaging) AS synonymous"),
        )
    )


def _with_expected_patients(
    genes: DataFrame,
    site_counts: DataFrame,
    min_dispersion: float,
    max_dispersion: float,
) -> DataFrame:
    """Add `expected_patients` and the gamma posterior `shape` of each gene's background rate."""
    totals = genes.selectExpr(
        "double(nvl(sum(coding_bases), 1)) AS bases",
        "nvl(sum(synonymous_count), 0) + 0.5D AS synonymous",
        "nvl(sum(damaging_count), 0) + 0.5D AS damaging",
    ).first()
    with_neutral = genes.withColumn(
        "neutral", col("coding_bases") * totals.synonymous / totals.bases
    )
    # Method-of-moments estimate of the overdispersion between genes, relative to Poisson.
    dispersion_sql = (
        "avg((pow(synonymous_count - neutral, 2) - synonymous_count) / pow(neutral, 2))"
    )
    prior_shape = 1 / min(
        max(with_neutral.selectExpr(dispersion_sql).first()[0] or 0.0, min_dispersion),
        max_dispersion,
    )

    # Bin patients by log mutation burden; four bins per doubling gives at most 256 bins.
    burdens = (
        site_counts.groupBy("patient")
        .agg(F.sum("damaging").alias("burden"))
        .filter("burden > 0")
    )
    burden_bins = burdens.groupBy(expr("floor(4 * log2(burden))")).agg(
        count("*").alias("patients"), (avg("burden") / totals.damaging).alias("share")
    )
    bins_subquery = burden_bins.selectExpr(
        "sort_array(collect_list(struct(patients, share)))"
    ).scalar()
    damaging_ratio = totals.damaging / totals.synonymous
    expected_per_bin_sql = "c.patients * -expm1(-background * c.share)"
    return (
        with_neutral.withColumn("classes", bins_subquery)
        .selectExpr("*", f"{prior_shape!r}D + synonymous_count AS shape")
        .selectExpr(
            "*",
            f"{damaging_ratio!r}D * neutral * shape / ({prior_shape!r}D + neutral) AS background",
        )
        .selectExpr(
            "*",
            f"reduce(classes, 0D, (total, c) -> total + {expected_per_bin_sql}) AS expected_patients",
        )
    )


def _with_p_value(genes: DataFrame) -> DataFrame:
    """Add the upper-tail negative binomial `p_value`, using the Camp-Paulson approximation."""
    count_term = "1 / (9D * greatest(patient_count, 1))"
    shape_term = "1 / (9 * shape)"
    z_score_sql = f"((1 - {count_term}) - root * (1 - {shape_term})) / sqrt({count_term} + root * root * {shape_term})"
    # Boerjesson-Sundberg approximation of the normal tail, accurate to within 0.3% for any z.
    tail_sql = "exp(-z * z / 2) / sqrt(2 * pi()) / (0.661D * abs(z) + 0.339D * sqrt(z * z + 5.51D))"
    p_value_sql = f"CASE WHEN patient_count = 0 THEN 1 WHEN z > 0 THEN {tail_sql} ELSE 1 - {tail_sql} END"
    return (
        genes.selectExpr(
            "*", "cbrt(expected_patients / greatest(patient_count, 1)) AS root"
        )
        .selectExpr("*", f"{z_score_sql} AS z")
        .selectExpr("*", f"{p_value_sql} AS p_value")
    )


def _with_q_value(genes: DataFrame) -> DataFrame:
    """Add `q_value`: the minimum `p * num_genes / rank` over all equal or higher p-values."""
    p_value_counts = genes.groupBy("p_value").agg(count("*").alias("n"))
    ranked = running_sum(
        p_value_counts,
        "n",
        keys=[],
        blocks=["floor(1024 * p_value)"],
        order=["p_value"],
        name="place",
    )
    fdr_sql = f"p_value * {genes.count()} / place AS rate"
    raw_fdr = materialize(ranked.selectExpr("p_value", fdr_sql), "discovery-rates")
    with_cap = previous_max(
        raw_fdr,
        "-rate",
        keys=[],
        blocks=["-floor(1024 * p_value)"],
        order=["-p_value"],
        name="cap",
    )
    q_values = with_cap.selectExpr("p_value", "least(rate, -cap, 1D) AS q_value")
    joined = salted_lookup(genes, q_values, ["p_value"], by=["gene_id"])
    return joined.select(*genes.columns, "q_value")
