"""Derive transcripts, introns, splicing events, overlaps and loci from a gene model.

Functions that take `features` accept both stored and newly imported features. An *exon* is a
distinct interval of a transcript, so duplicate features do not affect the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from varloom.operators import intervals
from varloom.operators.components import connected_components
from varloom.operators.gtf import cast_coordinates
from varloom.operators.intervals import INTERVAL_LENGTH
from varloom.operators.ordering import number_rows, position_block
from varloom.operators.partitioning import salted_lookup
from varloom.schemas import TRANSCRIPT_KEY
from varloom.sources.workspace import materialize

EXON_KEY = (*TRANSCRIPT_KEY, "start_pos", "end_pos")
_GENE_STRAND_KEY = ("gene_id", "seqname", "strand")


def filter_valid_coordinates(features: DataFrame) -> DataFrame:
    """Keep features with integer coordinates where `start_pos <= end_pos`."""
    return cast_coordinates(features).filter("start_pos <= end_pos")


def filter_transcript_features(features: DataFrame, *feature_types: str) -> DataFrame:
    """Keep features of the given types with valid coordinates, a gene ID and a transcript ID."""
    valid_features = filter_valid_coordinates(
        features.filter(col("feature_type").isin(*feature_types))
    ).selectExpr(
        "attributes.gene_id AS gene_id",
        "attributes.transcript_id AS transcript_id",
        "seqname",
        "strand",
        "start_pos",
        "end_pos",
        "feature_type",
    )
    return valid_features.filter("gene_id IS NOT NULL AND transcript_id IS NOT NULL")


def get_exons(features: DataFrame) -> DataFrame:
    """Return the distinct exons, with the `EXON_KEY` columns."""
    return filter_transcript_features(features, "exon").select(*EXON_KEY).distinct()


def derive_introns(features: DataFrame) -> DataFrame:
    """Return the gaps between each transcript's exons, with donor and acceptor positions."""
    gaps = intervals.find_gaps(
        intervals.with_previous_max_end(get_exons(features), TRANSCRIPT_KEY),
        TRANSCRIPT_KEY,
    )
    return gaps.selectExpr(
        "*",
        "IF(strand = '-', end_pos, start_pos) AS donor_pos",
        "IF(strand = '-', start_pos, end_pos) AS acceptor_pos",
    )


def build_intron_catalog(features: DataFrame) -> DataFrame:
    """Return the introns with a 1-based `intron_no` in transcription order."""
    transcription_order = "IF(strand = '-', -start_pos, start_pos)"
    numbered = number_rows(
        materialize(derive_introns(features), "introns"),
        keys=TRANSCRIPT_KEY,
        blocks=[position_block(transcription_order)],
        order=[transcription_order],
        name="intron_no",
    )
    return numbered.selectExpr(
        *TRANSCRIPT_KEY,
        "int(intron_no)",
        "start_pos",
        "end_pos",
        "donor_pos",
        "acceptor_pos",
    )


def summarize_transcript_structure(features: DataFrame) -> DataFrame:
    """Compute each transcript's span, exon count, spliced length and coding length."""
    summary = (
        filter_transcript_features(features, "exon", "CDS")
        .distinct()
        .groupBy(*TRANSCRIPT_KEY)
        .agg(
            expr("min(start_pos) FILTER (WHERE feature_type = 'exon') AS start_pos"),
            expr("max(end_pos) FILTER (WHERE feature_type = 'exon') AS end_pos"),
            expr("count_if(feature_type = 'exon') AS exon_count"),
            expr(
                f"sum(IF(feature_type = 'exon', {INTERVAL_LENGTH}, 0)) AS spliced_length"
            ),
            expr(
                f"sum(IF(feature_type = 'CDS', {INTERVAL_LENGTH}, 0)) AS coding_length"
            ),
        )
    )
    in_frame_expr = (
        "CASE WHEN coding_length > 0 THEN coding_length % 3 = 0 END AS in_frame"
    )
    return summary.filter("exon_count > 0").selectExpr("*", in_frame_expr)


def find_splicing_events(features: DataFrame) -> DataFrame:
    """Find introns retained and exons skipped by another transcript of the same gene.

    To avoid a pairwise transcript join, identical intervals are counted first, then the counts of
    enclosing intervals are summed for each inner interval. An overlap between two exons of the
    same transcript gets a weight of -1, so that the transcript is not counted twice.
    """
    exons_with_max_end = intervals.with_previous_max_end(
        get_exons(features), TRANSCRIPT_KEY
    )
    weighted_intervals = exons_with_max_end.selectExpr(
        *_GENE_STRAND_KEY,
        """stack(3,
            true, true, start_pos, end_pos, 1, IF(reach >= end_pos, 0, 1),
            reach >= start_pos AND reach < end_pos, true, start_pos, reach, 0, -1,
            reach < start_pos - 1, false, reach + 1, start_pos - 1, 1, 1
        ) AS (applies, is_exon, start_pos, end_pos, has, encloses)""",
    )
    interval_counts = materialize(
        weighted_intervals.filter("applies")
        .groupBy(*_GENE_STRAND_KEY, "is_exon", "start_pos", "end_pos")
        .agg(
            F.sum("has").alias("transcript_count"), F.sum("encloses").alias("encloses")
        ),
        "gene-parts",
    )
    inner_intervals = interval_counts.filter("transcript_count > 0").selectExpr(
        *_GENE_STRAND_KEY,
        "IF(is_exon, 'skipped_exon', 'retained_intron') AS event",
        "start_pos AS lo",
        "end_pos AS hi",
        "transcript_count",
    )
    enclosing_intervals = interval_counts.filter("encloses <> 0").selectExpr(
        *_GENE_STRAND_KEY,
        "IF(is_exon, 'retained_intron', 'skipped_exon') AS event",
        "start_pos",
        "end_pos",
        "encloses",
    )
    return (
        intervals.range_join(
            inner_intervals, enclosing_intervals, [*_GENE_STRAND_KEY, "event"], "lo"
        )
        .filter("hi <= end_pos")
        .groupBy(*inner_intervals.columns)
        .agg(F.sum("encloses").alias("other_count"))
        .withColumnsRenamed({"lo": "start_pos", "hi": "end_pos"})
    )


def compute_gene_footprints(
    features: DataFrame, feature_type: str = "exon"
) -> DataFrame:
    """Return the disjoint intervals covered by each gene's features of the given type."""
    coverage = intervals.compute_coverage(
        filter_transcript_features(features, feature_type), ["gene_id", "seqname"]
    )
    return materialize(coverage, "footprints")


def overlapping_genes(features: DataFrame) -> DataFrame:
    """Find gene pairs with overlapping spans, and count their shared span and exon bases."""
    footprints = compute_gene_footprints(features)
    spans = footprints.groupBy("gene_id", "seqname").agg(
        F.min("start_pos").alias("start_pos"), F.max("end_pos").alias("end_pos")
    )
    gene_intervals = spans.selectExpr("*", "true AS is_span").unionByName(
        footprints.selectExpr("*", "false AS is_span")
    )
    return (
        intervals.find_overlapping_pairs(
            gene_intervals, ["seqname", "is_span"], "gene_id"
        )
        .groupBy(
            "seqname", col("owner_a").alias("gene_a"), col("owner_b").alias("gene_b")
        )
        .agg(
            expr("sum(IF(is_span, shared, 0)) AS span_bases"),
            expr("sum(IF(is_span, 0, shared)) AS exon_bases"),
        )
    )


def assign_transcript_loci(features: DataFrame) -> DataFrame:
    """Assign each transcript to a locus by exon overlap, adding the locus's bounds and size.

    A sweep line clusters overlapping exons without a pairwise join. Loci are the connected
    components of a graph of clusters, in which each transcript links its clusters to its first one.
    """
    strand_key = ["seqname", "strand"]
    exons_with_max_end = materialize(
        intervals.with_previous_max_end(get_exons(features), strand_key), "exons"
    )
    clustered_exons = intervals.with_cluster_start(
        exons_with_max_end, strand_key
    ).selectExpr(
        *EXON_KEY, "to_json(array(seqname, strand, string(chain_start))) AS chain"
    )
    clustered_exons = materialize(clustered_exons, "exon-chains")
    transcripts = clustered_exons.groupBy(*TRANSCRIPT_KEY).agg(
        F.min("chain").alias("node"),
        F.min("start_pos").alias("lo"),
        F.max("end_pos").alias("hi"),
    )
    edges = salted_lookup(
        clustered_exons, transcripts, TRANSCRIPT_KEY, by=["start_pos"], salts=2
    )
    components = connected_components(edges.selectExpr("node AS a", "chain AS b"))
    transcript_loci = salted_lookup(
        transcripts, components, ["node"], by=TRANSCRIPT_KEY, how="left", salts=2
    )
    transcript_loci = transcript_loci.selectExpr(
        *TRANSCRIPT_KEY, "lo", "hi", "coalesce(component, node) AS locus"
    )
    locus_stats = transcript_loci.groupBy("locus").agg(
        F.min("lo").alias("locus_start"),
        F.max("hi").alias("locus_end"),
        count("*").alias("transcript_count"),
        count_distinct("gene_id").alias("gene_count"),
    )
    enriched = salted_lookup(
        transcript_loci, locus_stats, ["locus"], by=TRANSCRIPT_KEY, salts=2
    )
    return enriched.drop("locus", "lo", "hi")


def compare_release(stored: DataFrame, release: DataFrame) -> DataFrame:
    """Flag each exon from either table with `is_stored`, `is_new` and `survives` (kept on merge).

    The release replaces the stored exons of the genes it contains; other genes are unchanged.
    """
    combined = stored.selectExpr(*EXON_KEY, "false AS is_new").union(
        release.selectExpr(*EXON_KEY, "true")
    )
    exon_diff = materialize(
        combined.filter("gene_id <> '' AND transcript_id <> ''")
        .groupBy(*EXON_KEY)
        .agg(
            expr("bool_or(NOT is_new) AS is_stored"), expr("bool_or(is_new) AS is_new")
        ),
        "compared-exons",
    )
    release_genes = (
        exon_diff.filter("is_new").selectExpr("gene_id", "true AS released").distinct()
    )
    return salted_lookup(
        exon_diff, release_genes, ["gene_id"], by=EXON_KEY, how="left"
    ).selectExpr(*exon_diff.columns, "is_new OR released IS NULL AS survives")


def build_merge_report(exon_diff: DataFrame) -> DataFrame:
    """Report each transcript's merge status and exon counts from the `compare_release` output."""
    status_expr = """CASE
        WHEN NOT bool_or(is_stored) THEN 'added'
        WHEN NOT bool_or(survives) THEN 'removed'
        WHEN NOT bool_or(is_new) THEN 'kept'
        WHEN every(is_stored AND is_new) THEN 'unchanged'
        ELSE 'changed'
    END"""
    return exon_diff.groupBy("gene_id", "transcript_id").agg(
        expr(f"{status_expr} AS status"),
        expr("count_if(is_stored) AS old_exons"),
        expr("count_if(survives) AS new_exons"),
    )
