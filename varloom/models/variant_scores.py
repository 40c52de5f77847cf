"""Per-variant scoring models trained on lab results and on other scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from varloom.analysis.collection import get_latest_labels
from varloom.analysis.scores import aggregate_site_scores
from varloom.functions import variants as V
from varloom.models.regression import CrossFitResult, cross_fit
from varloom.schemas import NUMERIC_SCORES, SITE_KEY


def _log_count(count_sql: str) -> str:
    return f"log1p(greatest({count_sql}, 0))"


_TUMOR_VAF = V.alt_share("gen1_ad0", "gen1_ad1")
_RNA_VAF = V.alt_share("rna_ref_count", "rna_alt_count")

CALL_FEATURES = {
    "callers": _log_count("callers_count"),
    "callers_unknown": "callers_count IS NULL",
    "seurat": "seurat",
    "mutect": "mutect",
    "strelka": "strelka",
    "in_population": "in_1000g OR nhlbi",
    "in_dbsnp": "db",
    "in_cosmic": "cosmic OR cosmic_c OR cosmic_nc",
    "tumor_alt_reads": _log_count("gen1_ad1"),
    "tumor_depth": _log_count(f"nvl(gen1_dp, {V.total_reads('gen1_ad0', 'gen1_ad1')})"),
    "tumor_share": _TUMOR_VAF,
    "tumor_share_unknown": f"{_TUMOR_VAF} IS NULL",
    "normal_alt_reads": _log_count("gen0_ad1"),
    "rna_alt_reads": _log_count("rna_alt_count"),
    "rna_share": _RNA_VAF,
    "rna_unknown": f"{_RNA_VAF} IS NULL",
}

SPLICE_FEATURES = {
    "donor": V.any_term("splice_donor_variant"),
    "acceptor": V.any_term("splice_acceptor_variant"),
    "intronic": V.any_term("intron_variant"),
    "synonymous": V.ANY_SYNONYMOUS_SPLICE,
    "loss_of_function": "array_size(lof) > 0",
    "cadd": V.max_score("dbnsfp_cadd_phred"),
    "cadd_unknown": f"{V.max_score('dbnsfp_cadd_phred')} IS NULL",
    "conservation": V.max_score("dbnsfp_gerp___rs"),
    "tumor_share": _TUMOR_VAF,
    "rna_share": _RNA_VAF,
    "rna_excess": f"{_RNA_VAF} - {_TUMOR_VAF}",
    "rna_positive_excess": f"greatest({_RNA_VAF} - {_TUMOR_VAF}, 0)",
    "rna_depth": _log_count(V.total_reads("rna_ref_count", "rna_alt_count")),
    "rna_unknown": f"{_RNA_VAF} IS NULL",
}

# Exclude all CADD columns: the others are rescalings of the label and would cause target leakage.
DAMAGE_PREDICTORS = tuple(score for score in NUMERIC_SCORES if "cadd" not in score)


def fit_call_confidence(variants: DataFrame, labels: DataFrame) -> CrossFitResult:
    """Fit a classifier for true calls on resequencing labels, holding out whole samples."""
    labelled = variants.join(
        get_latest_labels(labels, "resequencing"), "variant_id", "left"
    )
    return cross_fit(
        labelled, CALL_FEATURES, kept=["variant_id"], group=["sample_id"], logistic=True
    )


def fit_splice_damage(variants: DataFrame, labels: DataFrame) -> CrossFitResult:
    """Fit an intron retention classifier on splice variants' RNA assays, holding out whole sites."""
    labelled = variants.filter(V.ANY_SPLICE).join(
        get_latest_labels(labels, "rna_splicing"), "variant_id", "left"
    )
    passthrough_cols = ["variant_id", f"{V.ANY_SYNONYMOUS_SPLICE} AS synonymous"]
    return cross_fit(
        labelled, SPLICE_FEATURES, kept=passthrough_cols, group=SITE_KEY, logistic=True
    )


def fit_damage_score(variants: DataFrame) -> CrossFitResult:
    """Regress each site's CADD phred score on its other scores, holding out whole sites.

    Every predictor has a missing-value indicator, which lets the model learn what to impute.
    """
    features = {}
    for score in DAMAGE_PREDICTORS:
        features |= {score: score, f"{score}_unknown": f"{score} IS NULL"}
    sites = (
        aggregate_site_scores(variants)
        .dropna(how="all", subset=DAMAGE_PREDICTORS)
        .withColumnRenamed("dbnsfp_cadd_phred", "label")
    )
    return cross_fit(sites, features, kept=SITE_KEY, group=SITE_KEY, logistic=False)
