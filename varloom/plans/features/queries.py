"""Queries for importing and summarizing gene models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varloom.analysis import gene_model, lengths
from varloom.jobs import features as jobs
from varloom.operators import gtf
from varloom.plans.inputs import read_text_table
from varloom.sources.collections import read_collection, union_collections
from varloom.sources.tables import read_table, get_table_location
from varloom.sources.workspace import new_scratch_path


def _read_stored_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "feature_docs")


def _read_gtf_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_text_table(spark, sf_dir, "gtf_lines")


def gtf_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each GTF record into eight typed fields and its raw attribute string."""
    return gtf.scan(read_table(spark, sf_dir, "gtf_lines")).drop("line")


def gtf_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per GTF record and attribute key, keeping the last value of duplicate keys."""
    return gtf.parse_features(_read_gtf_lines(spark, sf_dir)).selectExpr(
        "file_path",
        "line_no",
        "explode(attributes) AS (attribute_key, value)",
        "exon_number",
    )


def gtf_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate GTF records and return the quarantined rows with their rejection reasons."""
    return jobs.validate_gtf(
        _read_gtf_lines(spark, sf_dir), new_scratch_path(spark, "checked")
    )


def gtf_attribute_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the free-form attribute keys to help decide which to promote to columns."""
    return gtf.profile_attributes(_read_gtf_lines(spark, sf_dir))


def import_gtf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import GTF text into a feature collection and return the stored rows."""
    location = new_scratch_path(spark, "features")
    jobs.append_features(gtf.parse_features(_read_gtf_lines(spark, sf_dir)), location)
    pairs_expr = "transform(sort_array(map_entries(attributes)), pair -> pair.key || '=' || pair.value)"
    return read_collection(spark, location).selectExpr(
        "file_path",
        "line_no",
        *gtf.POSITIONAL_FIELDS,
        f"{pairs_expr} AS attributes",
        "exon_number",
    )


def gtf_append_length_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append a release and report length statistics for existing, new and all features."""
    location = new_scratch_path(spark, "features")
    jobs.append_features(_read_stored_features(spark, sf_dir), location)
    jobs.append_features(gtf.parse_features(_read_gtf_lines(spark, sf_dir)), location)
    return lengths.build_append_report(
        read_collection(spark, location), "file_path IS NOT NULL"
    )


def collection_json_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the features as JSON documents and read them back with schema inference."""
    location = new_scratch_path(spark, "feature-documents")
    jobs.export_feature_documents(_read_stored_features(spark, sf_dir), location)
    # Schema inference misses fields absent from every document; the union restores them as nulls.
    empty_df = gtf.cast_coordinates(_read_stored_features(spark, sf_dir)).limit(0)
    return union_collections(
        empty_df, jobs.read_features(spark, location, "json")
    ).selectExpr(
        *(
            "feature_id",
            *gtf.POSITIONAL_FIELDS,
            "attributes.gene_id",
            "attributes.transcript_id",
        ),
        "int(attributes.exon_number) AS exon_number",
    )


def gene_model_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge a new release into the stored gene model and report the outcome per transcript."""
    stored_exons = gene_model.filter_transcript_features(
        _read_stored_features(spark, sf_dir), "exon"
    )
    release = gtf.parse_features(_read_gtf_lines(spark, sf_dir))
    return jobs.merge_release(
        stored_exons, release, new_scratch_path(spark, "merged-exons")
    )


def coordinate_cast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast the stored feature coordinates to integers."""
    return gtf.cast_coordinates(_read_stored_features(spark, sf_dir)).select(
        "feature_id", "start_pos", "end_pos"
    )


def feature_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the length of each stored feature."""
    return lengths.with_length(_read_stored_features(spark, sf_dir)).select(
        "feature_id", "length"
    )


def biotype_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored protein-coding features."""
    coding_features = lengths.filter_biotype(_read_stored_features(spark, sf_dir))
    return coding_features.select("feature_id", "source", "feature_type")


def length_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored features shorter than 400 bases, regardless of biotype."""
    return lengths.filter_length(feature_length(spark, sf_dir))


def length_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of all stored feature lengths."""
    return lengths.describe_lengths(feature_length(spark, sf_dir))


def exon_length_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute length statistics for all short protein-coding features and show a 20-row preview."""
    return jobs.report_exon_lengths(spark, get_table_location(sf_dir, "feature_docs"))


def length_median_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact median and the mode of the lengths of short protein-coding features."""
    return lengths.compute_median_and_mode(
        lengths.filter_short_features(_read_stored_features(spark, sf_dir))
    )


def feature_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 20 short protein-coding features with their lengths."""
    short_features = lengths.filter_short_features(
        _read_stored_features(spark, sf_dir)
    ).select(
        *("feature_id", "seqname", "feature_type", "start_pos", "end_pos", "strand"),
        *("attributes.gene_id", "length"),
    )
    return lengths.preview(short_features, order_by=["feature_id"])


def length_stats_by_biotype(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize lengths by biotype and feature type, with subtotals and no length filter."""
    return lengths.summarize_lengths_by_biotype(_read_stored_features(spark, sf_dir))


def exon_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the length histogram of distinct protein-coding exons."""
    return lengths.compute_exon_length_histogram(_read_stored_features(spark, sf_dir))


def transcript_structure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each transcript's span, exon count, spliced length and coding length."""
    return gene_model.summarize_transcript_structure(
        _read_stored_features(spark, sf_dir)
    )


def intron_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each transcript's introns with their donor and acceptor positions."""
    return gene_model.build_intron_catalog(_read_stored_features(spark, sf_dir))


def alternative_splicing_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find retained introns and skipped exons already annotated in the gene model."""
    return gene_model.find_splicing_events(_read_stored_features(spark, sf_dir))


def overlapping_genes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gene pairs with overlapping spans, where variant-to-gene assignment is ambiguous."""
    return gene_model.overlapping_genes(_read_stored_features(spark, sf_dir))


def transcript_loci(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster transcripts into loci by transitive exon overlap."""
    return gene_model.assign_transcript_loci(_read_stored_features(spark, sf_dir))
