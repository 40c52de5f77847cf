"""Map variants to gene model regions. Chromosome names must match exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from varloom.analysis import gene_model
from varloom.analysis.collection import explode_annotations, select_calls
from varloom.functions import text
from varloom.functions.variants import IS_CONSENSUS
from varloom.operators import intervals
from varloom.operators.histograms import with_cumulative_frequency
from varloom.operators.ordering import position_block, previous_max
from varloom.operators.partitioning import salted_lookup
from varloom.schemas import SITE_KEY, TRANSCRIPT_KEY
from varloom.sources.workspace import materialize

REGIONS = ("splice_site", "coding", "exon", "intron", "outside")
"""Gene regions in precedence order. A splice site is the two bases at either end of an intron."""


def find_exon_overlaps(variants: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row per stored variant and overlapping exon, with `overlap_bases`."""
    spans = variants.selectExpr(
        "variant_id",
        "chrom AS seqname",
        "pos",
        "pos + greatest(length(ref) - 1, 0) AS last_pos",
    )
    exons = materialize(gene_model.get_exons(features), "exons")
    return intervals.range_join(
        spans, exons, ["seqname"], "pos", "last_pos"
    ).selectExpr(
        "variant_id",
        "gene_id",
        "transcript_id",
        "strand",
        "start_pos AS exon_start",
        "end_pos AS exon_end",
        "least(last_pos, end_pos) - greatest(pos, start_pos) + 1 AS overlap_bases",
    )


def get_splice_sites(features: DataFrame) -> DataFrame:
    """Return each intron boundary `site` with its `side`: 'donor', 'acceptor' or 'both'."""
    boundaries = gene_model.derive_introns(features).selectExpr(
        "seqname", "stack(2, donor_pos, true, acceptor_pos, false) AS (site, is_donor)"
    )
    side_expr = "IF(every(is_donor), 'donor', IF(any(is_donor), 'both', 'acceptor'))"
    return boundaries.groupBy("seqname", "site").agg(expr(f"{side_expr} AS side"))


def find_nearest_splice_sites(variants: DataFrame, features: DataFrame) -> DataFrame:
    """Find each stored variant's nearest splice site at any distance; ties use the lower position.

    Each chromosome is split into intervals that store their flanking splice sites, so variants
    need a single range join and no sort by position.
    """
    site_intervals = previous_max(
        get_splice_sites(features),
        "struct(site, side)",
        keys=["seqname"],
        blocks=[position_block("site")],
        order=["site"],
        name="below",
    ).selectExpr(
        "seqname",
        "coalesce(below.site + 1, site) AS start_pos",
        "site AS end_pos",
        "below",
        "struct(site, side) AS above",
    )
    site_intervals = materialize(site_intervals, "stretches")
    bounds = site_intervals.groupBy("seqname").agg(
        F.min("end_pos").alias("lo"), F.max("end_pos").alias("hi")
    )
    positions = variants.selectExpr("variant_id", "chrom AS seqname", "pos")
    positions_with_bounds = salted_lookup(
        positions, bounds, ["seqname"], by=["variant_id"], how="left"
    )
    # Clamp positions so that variants beyond the outermost site match that site's interval.
    clamped_positions = positions_with_bounds.selectExpr(
        *positions.columns, "least(greatest(pos, lo), hi) AS clamped"
    )
    matched = (
        intervals.range_join(clamped_positions, site_intervals, ["seqname"], "clamped")
        .selectExpr(
            "*", "IF(pos - below.site <= above.site - pos, below, above) AS nearest"
        )
        .selectExpr(
            "variant_id",
            "nearest.site AS splice_pos",
            "pos - nearest.site AS distance",
            "nearest.side",
        )
    )
    unmatched = positions_with_bounds.filter("lo IS NULL").select("variant_id")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def _get_consensus_positions(variants: DataFrame) -> DataFrame:
    consensus = select_calls(variants, consensus=IS_CONSENSUS).filter("consensus")
    return consensus.selectExpr("sample_id", "chrom AS seqname", "pos")


def compute_gene_mutation_rates(variants: DataFrame, features: DataFrame) -> DataFrame:
    """Compute each gene's consensus calls per kilobase of exonic sequence."""
    footprints = gene_model.compute_gene_footprints(features)
    footprint_sizes = footprints.groupBy("gene_id").agg(
        expr(f"sum({intervals.INTERVAL_LENGTH}) AS footprint_bases")
    )
    call_counts = (
        intervals.range_join(
            _get_consensus_positions(variants), footprints, ["seqname"], "pos"
        )
        .groupBy("gene_id")
        .agg(
            count("*").alias("call_count"),
            count_distinct("sample_id").alias("sample_count"),
        )
    )
    genes = footprint_sizes.join(call_counts, "gene_id", "left").fillna(0)
    return genes.selectExpr("*", "1000 * call_count / footprint_bases AS calls_per_kb")


def compute_mutation_burdens(
    variants: DataFrame, features: DataFrame, samples: DataFrame
) -> DataFrame:
    """Compute each sample's consensus calls per coding megabase and its cohort quantile rank."""
    cds_features = gene_model.filter_valid_coordinates(
        features.filter("feature_type = 'CDS'")
    )
    coding_region = materialize(
        intervals.compute_coverage(cds_features, ["seqname"]), "coding-region"
    )
    coding_calls = intervals.range_join(
        _get_consensus_positions(variants), coding_region, ["seqname"], "pos"
    )
    all_samples = samples.select("sample_id").union(variants.select("sample_id"))
    counts = (
        coding_calls.selectExpr("sample_id", "1 AS hit")
        .union(all_samples.selectExpr("sample_id", "0"))
        .groupBy("sample_id")
        .agg(F.sum("hit").alias("coding_calls"))
    )
    histogram = counts.groupBy("coding_calls").agg(count("*").alias("n"))
    megabases = coding_region.selectExpr(
        f"sum({intervals.INTERVAL_LENGTH}) / 1e6"
    ).scalar()
    distribution = with_cumulative_frequency(histogram, [], "coding_calls").select(
        "coding_calls",
        (col("coding_calls") / megabases).alias("calls_per_mb"),
        expr("at_most / total AS cohort_share"),
    )
    ranked = salted_lookup(counts, distribution, ["coding_calls"], by=["sample_id"])
    return ranked.select("sample_id", *distribution.columns)


def check_annotations(variants: DataFrame, features: DataFrame) -> DataFrame:
    """Validate transcript annotations against the gene model, counting by sample and status."""
    exons = materialize(gene_model.get_exons(features), "exons")
    annotations = (
        explode_annotations(
            variants,
            ["variant_id", "sample_id", "chrom AS seqname", "pos"],
            *("feature", "featureid", "geneid", "cdna_pos"),
        )
        .filter("feature = 'transcript'")
        .withColumnsRenamed({"featureid": "transcript_id", "geneid": "gene_id"})
    )
    join_keys_by_status = {
        "unknown_transcript": ["transcript_id"],
        "other_chromosome": ["transcript_id", "seqname"],
        "other_gene": ["transcript_id", "seqname", "gene_id"],
    }
    for status, keys in join_keys_by_status.items():
        known_keys = exons.selectExpr(*keys, f"false AS {status}").distinct()
        annotations = salted_lookup(
            annotations, known_keys, keys, by=["variant_id"], how="left", salts=2
        )
    mismatch_clauses = " ".join(
        f"WHEN {status} IS NULL THEN '{status}'" for status in join_keys_by_status
    )
    flagged = annotations.selectExpr(
        *("variant_id", "sample_id", "transcript_id", "seqname", "pos"),
        f"CASE {mismatch_clauses} END AS mismatch",
        "cdna_pos IS NOT NULL AS claims_exon",
    )
    # Repartition by variant once; all but the last aggregation below reuse this partitioning.
    by_variant = flagged.repartition("variant_id")
    annotation_counts = by_variant.groupBy(*flagged.columns).agg(count("*").alias("n"))
    status = "coalesce(mismatch, IF(claims_exon AND NOT covered, 'outside_exons', 'ok')) AS status"
    return (
        intervals.with_covered(
            annotation_counts, exons, ["transcript_id", "seqname"], "pos"
        )
        .groupBy("variant_id", "sample_id", expr(status))
        .agg(F.sum("n").alias("n"))
        .groupBy("sample_id", "status")
        .agg(F.sum("n").alias("annotation_count"), count("*").alias("variant_count"))
    )


def compute_release_impact(
    variants: DataFrame, stored: DataFrame, release: DataFrame
) -> DataFrame:
    """Return each site's `old_region` and `new_region` per gene containing it in either model.

    If a gene has exons in the release, the release replaces all its features. A site's region is
    the first entry in `REGIONS` that applies in any transcript of the gene.
    """
    regions = materialize(_build_region_intervals(stored, release), "gene-regions")
    sites = variants.groupBy(*SITE_KEY).agg(
        count_distinct("sample_id").alias("sample_count")
    )
    region_names = f"array({', '.join(map(text.literal, REGIONS))})"
    site_regions = intervals.range_join(sites, regions, ["chrom"], "pos")
    grouped = site_regions.groupBy(*SITE_KEY, "gene_id", "sample_count").agg(
        *(
            expr(
                f"{region_names}[min(IF(in_{version}, region, {len(REGIONS) - 1}))] AS {version}_region"
            )
            for version in ("old", "new")
        )
    )
    return grouped.select(
        *SITE_KEY, "gene_id", "old_region", "new_region", "sample_count"
    )


def _build_region_intervals(stored: DataFrame, release: DataFrame) -> DataFrame:
    """Return each gene's distinct intervals with their `REGIONS` index, `in_old` and `in_new`."""

    def tag_features(features: DataFrame, is_stored: bool) -> DataFrame:
        transcript_features = gene_model.filter_transcript_features(
            features, "exon", "CDS"
        )
        valid_features = transcript_features.filter(
            "gene_id <> '' AND transcript_id <> ''"
        )
        return valid_features.withColumn("in_old", lit(is_stored))

    combined = materialize(
        tag_features(stored, True).union(tag_features(release, False)), "both-models"
    )
    exons = combined.filter("feature_type = 'exon'")
    transcript_key = ["in_old", *TRANSCRIPT_KEY]
    gene_cols = ("in_old", "gene_id", "seqname AS chrom")
    intronic = intervals.find_gaps(
        intervals.with_previous_max_end(exons, transcript_key), transcript_key
    ).selectExpr(
        *gene_cols,
        """stack(3, 0, start_pos, least(start_pos + 1, end_pos),
            0, greatest(end_pos - 1, start_pos), end_pos,
            3, start_pos, end_pos) AS (region, start_pos, end_pos)""",
    )
    exonic = combined.selectExpr(
        *gene_cols, "IF(feature_type = 'CDS', 1, 2)", "start_pos", "end_pos"
    )
    spans = intronic.union(exonic)
    release_genes = (
        exons.filter("NOT in_old").selectExpr("gene_id", "true AS released").distinct()
    )
    joined = salted_lookup(
        spans.distinct(), release_genes, ["gene_id"], by=["start_pos"], how="left"
    )
    flagged = joined.selectExpr(*spans.columns, "in_old = (released IS NULL) AS in_new")
    return flagged.filter("in_old OR in_new")
