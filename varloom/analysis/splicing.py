"""Analysis of synonymous splice-site variants, which appear benign but may disrupt splicing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr

from varloom import schemas
from varloom.analysis import gene_model
from varloom.analysis.collection import (
    SAMPLE_SITE,
    explode_annotations,
    select_calls,
    get_latest_labels,
    with_panel_flag,
)
from varloom.functions import variants as V
from varloom.operators import vcf
from varloom.operators.partitioning import salted_lookup
from varloom.schemas import MISSING, SITE_KEY
from varloom.sources.workspace import materialize

EDGE_BASES = 3
"""Number of exonic bases adjacent to an intron that are involved in splicing."""

MIN_READS = 10
"""Minimum read depth required in both RNA and DNA to compare allele fractions."""

_READ_COUNTS = ("rna_ref_count", "rna_alt_count", "gen1_ad0", "gen1_ad1")
_HAS_MIN_DEPTH = " AND ".join(
    [
        *(f"{column} >= 0" for column in _READ_COUNTS),
        f"{V.total_reads('rna_ref_count', 'rna_alt_count')} >= {MIN_READS}",
        f"{V.total_reads('gen1_ad0', 'gen1_ad1')} >= {MIN_READS}",
    ]
)


def find_synonymous_splice_hits(variants: DataFrame) -> DataFrame:
    """Return the sample, site and `gene` of every synonymous splice-site annotation."""
    effects = explode_annotations(variants, SAMPLE_SITE, "gene", "effect")
    return effects.filter(V.is_synonymous_splice("effect")).drop("effect")


def synonymous_splice_screen(variants: DataFrame, panels: DataFrame) -> DataFrame:
    """Count the distinct sites and samples with synonymous splice-site variants per gene."""
    gene_counts = (
        find_synonymous_splice_hits(variants)
        .fillna(MISSING, "gene")
        .groupBy("gene")
        .agg(
            count_distinct(*SITE_KEY).alias("site_count"),
            count_distinct("sample_id").alias("sample_count"),
        )
    )
    return with_panel_flag(gene_counts, panels)


def get_exon_edges(features: DataFrame) -> DataFrame:
    """Return each `pos` within `EDGE_BASES` of an intron, with the intron and its `distance`."""
    introns = gene_model.derive_introns(features).selectExpr(
        "transcript_id",
        "seqname AS chrom",
        "start_pos AS intron_start",
        "end_pos AS intron_end",
    )
    edges = (
        introns.distinct()
        .selectExpr("*", f"explode(sequence(1, {EDGE_BASES})) AS distance")
        .selectExpr(
            "*", "explode(array(intron_start - distance, intron_end + distance)) AS pos"
        )
    )
    return materialize(edges, "exon-edges")


def find_exon_edge_candidates(
    vcf_lines: DataFrame, features: DataFrame, panels: DataFrame
) -> DataFrame:
    """Find consensus synonymous VCF records at exon edges, with the intron that may be retained.

    Matching is by position, so this also finds variants that were not annotated with a splice term.
    """
    records = vcf.records(vcf_lines.filter("line RLIKE 'synonymous_variant'"))
    fields = schemas.SITE_FIELDS + schemas.INFO_FIELDS
    parsed = vcf.with_fields(vcf.filter_consensus(records), fields)
    effects = (
        vcf.explode_effects(parsed)
        .filter(V.is_synonymous("annotation.effect"))
        .withColumn("transcript_id", col("annotation.featureid"))
    )
    key_cols = ["file_path", "line_no", "transcript_id", "intron_start", "intron_end"]
    detail_cols = ["chrom", "pos", "distance", "rna_alt_freq"]
    join_keys = ["transcript_id", "chrom", "pos"]
    candidates = (
        salted_lookup(
            effects, get_exon_edges(features), join_keys, by=["file_path", "line_no"]
        )
        .groupBy(*key_cols, *detail_cols)
        .agg(expr("min_by(annotation.gene, effect_no) AS gene"))
    )
    with_sample_ids = vcf.attach_sample(candidates, vcf.extract_sample_ids(vcf_lines))
    return with_panel_flag(
        with_sample_ids.select(*key_cols, "sample_id", "gene", *detail_cols), panels
    )


def _with_imbalance(calls: DataFrame) -> DataFrame:
    """Add the RNA and DNA alternate allele fractions and the z-score of their difference."""
    return (
        calls.selectExpr(
            "*",
            f"{V.total_reads('rna_ref_count', 'rna_alt_count')} AS rna_total",
            f"{V.total_reads('gen1_ad0', 'gen1_ad1')} AS dna_total",
        )
        .selectExpr(
            "*",
            "try_divide(rna_alt_count, rna_total) AS rna_share",
            "try_divide(gen1_ad1, dna_total) AS dna_share",
            "try_divide(bigint(rna_alt_count) + gen1_ad1, rna_total + dna_total) AS pooled",
        )
        .selectExpr(
            "*",
            """try_divide(rna_share - dna_share, sqrt(pooled * (1 - pooled)
                * (try_divide(1, rna_total) + try_divide(1, dna_total)))) AS z_score""",
        )
    )


def compute_rna_imbalance(variants: DataFrame) -> DataFrame:
    """Run an RNA vs. DNA two-proportion z-test on each splice call with sufficient read depth."""
    calls = select_calls(
        variants,
        splice=V.ANY_SPLICE,
        synonymous=V.ANY_SYNONYMOUS_SPLICE,
        **{column: column for column in _READ_COUNTS},
    )
    return _with_imbalance(calls.filter(f"splice AND {_HAS_MIN_DEPTH}")).select(
        "variant_id", "sample_id", "synonymous", "rna_share", "dna_share", "z_score"
    )


def discover_intron_retention(
    variants: DataFrame,
    features: DataFrame,
    labels: DataFrame,
    panels: DataFrame,
    min_z: float = 3.0,
) -> DataFrame:
    """Classify the evidence that synonymous sites at exon edges cause intron retention.

    Returns one row per site, gene and adjacent intron, aggregated over all tumors with a call at
    the site. `consensus_samples` counts calls made by multiple callers; `real_samples` and
    `artifact_samples` count calls confirmed and refuted by resequencing. RNA evidence from
    artifacts is uninformative and is excluded.

    - `evidence` is 'artifact' if resequencing refuted a call and confirmed none. Otherwise it is
      'confirmed' if most of the tested tumors' RNA assays show retention, and 'refuted' if most
      don't. With no majority, it is 'rna_imbalance' if the absolute combined RNA vs. DNA z-score
      is at least `min_z` and consensus or resequencing supports a call, and 'none' otherwise.
    - `novel` means that no transcript in the gene model already retains the intron.
    - `frameshift` means that the retained intron would shift the reading frame.
    - `finding` flags supported, novel retention in a key gene.
    """
    calls = _get_synonymous_calls(variants)
    intron_key = ["chrom", "intron_start", "intron_end"]
    candidates = (
        calls.selectExpr(*SITE_KEY, "inline(targets) AS (gene, transcript_id, effect)")
        .distinct()
        .join(get_exon_edges(features), ["transcript_id", "chrom", "pos"])
        .fillna(MISSING, "gene")
        .groupBy(*SITE_KEY, "gene", "intron_start", "intron_end", "distance")
        .agg(count_distinct("transcript_id").alias("transcript_count"))
    )
    evidence = _aggregate_site_evidence(calls, variants, labels)
    retained = gene_model.find_splicing_events(features).filter(
        "event = 'retained_intron'"
    )
    known_introns = retained.selectExpr("seqname", "start_pos", "end_pos", "true").toDF(
        *intron_key, "known"
    )
    classified = (
        candidates.join(evidence, list(SITE_KEY))
        .join(known_introns.distinct(), intron_key, "left")
        .selectExpr(
            *candidates.columns,
            *evidence.drop(*SITE_KEY).columns,
            f"""CASE
                WHEN artifact_samples > 0 AND real_samples = 0 THEN 'artifact'
                WHEN 2 * retained_samples > tested_samples THEN 'confirmed'
                WHEN 2 * retained_samples < tested_samples THEN 'refuted'
                WHEN abs(rna_z_score) >= {min_z:f} AND consensus_samples + real_samples > 0
                    THEN 'rna_imbalance'
                ELSE 'none'
            END AS evidence""",
            "known IS NULL AS novel",
            "(intron_end - intron_start + 1) % 3 <> 0 AS frameshift",
        )
    )
    finding_expr = (
        "novel AND key_gene AND evidence IN ('confirmed', 'rna_imbalance') AS finding"
    )
    return with_panel_flag(classified, panels).selectExpr("*", finding_expr)


def _get_synonymous_calls(variants: DataFrame) -> DataFrame:
    """Return synonymous calls with their read counts and synonymous annotations (`targets`)."""
    effects_expr = "arrays_zip(ann.gene, ann.featureid, ann.effect)"
    calls = select_calls(
        variants,
        consensus=V.IS_CONSENSUS,
        targets=f"filter({effects_expr}, a -> {V.is_synonymous('a.effect')})",
        **{column: column for column in _READ_COUNTS},
    )
    return materialize(calls.filter("array_size(targets) > 0"), "synonymous-calls")


def _aggregate_site_evidence(
    calls: DataFrame, variants: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count samples and assay results per site, and combine z-scores using Stouffer's method."""
    for flag_col, assay in (("is_real", "resequencing"), ("retains", "rna_splicing")):
        # An assay label on any stored duplicate of a call applies to that call.
        labeled = variants.join(get_latest_labels(labels, assay), "variant_id")
        assay_results = select_calls(labeled, **{flag_col: "label = 1"}).drop(
            "variant_id"
        )
        calls = calls.join(assay_results, list(SAMPLE_SITE), "left")
    not_artifact = "is_real IS NOT FALSE"
    valid_z_score = f"CASE WHEN {not_artifact} AND {_HAS_MIN_DEPTH} THEN z_score END"
    return (
        _with_imbalance(calls)
        .groupBy(*SITE_KEY)
        .agg(
            count("*").alias("sample_count"),
            expr("count_if(consensus) AS consensus_samples"),
            expr("count_if(is_real) AS real_samples"),
            expr("count_if(NOT is_real) AS artifact_samples"),
            expr(f"count_if({not_artifact} AND retains IS NOT NULL) AS tested_samples"),
            expr(f"count_if({not_artifact} AND retains) AS retained_samples"),
            expr(
                f"try_divide(sum({valid_z_score}), sqrt(count({valid_z_score}))) AS rna_z_score"
            ),
        )
    )
