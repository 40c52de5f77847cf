"""Queries that replay tables through the streaming jobs in batches, restarting between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varloom.plans.inputs import create_initial_store
from varloom.schemas import ENTRY_KEY, SITE_KEY
from varloom.sources.sample_store import SampleStore
from varloom.sources.tables import read_table
from varloom.sources.workspace import new_scratch_path
from varloom.streaming import monitors, stores
from varloom.streaming.running import ReplaySource, replay

_ENTRY_SITE_COLUMNS = (*ENTRY_KEY, "ensg", *(f"snv.{name}" for name in SITE_KEY))


def _create_variant_feed(
    spark: SparkSession, sf_dir: str, *columns: str
) -> ReplaySource:
    variants = read_table(spark, sf_dir, "somatic_variants")
    return ReplaySource(
        variants.select("variant_id", "sample_id", *columns), "variant_id"
    )


def stream_vcf_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all VCF files into a sample store in arbitrary order and return its entries."""
    vcf_source = ReplaySource(read_table(spark, sf_dir, "vcf_lines"), "file_path")
    location = new_scratch_path(spark, "sample-store")
    writer = stores.build_vcf_import_writer(
        vcf_source.stream, location, new_scratch_path(spark, "checkpoint")
    )
    replay([vcf_source], writer, deliveries=3)
    return (
        SampleStore(spark, location)
        .entries()
        .select(*_ENTRY_SITE_COLUMNS, "snv.callers_count")
    )


def stream_gtf_length_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream GTF lines into a feature collection and return the final length statistics."""
    gtf_source = ReplaySource(
        read_table(spark, sf_dir, "gtf_lines"), "file_path", "line_no"
    )
    feature_sink = stores.build_feature_import_sink(
        gtf_source.stream, new_scratch_path(spark, "features")
    )
    stats_sink = stores.aggregate_length_statistics(
        gtf_source.stream, new_scratch_path(spark, "length-statistics")
    )
    replay([gtf_source], feature_sink.writer, stats_sink.writer)
    return stats_sink.read()


def stream_record_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert streamed updates, including late and duplicate ones, and return the stored entries."""
    update_source = ReplaySource(
        read_table(spark, sf_dir, "record_updates"), "update_id"
    )
    store = create_initial_store(spark, sf_dir)
    checkpoint_path = new_scratch_path(spark, "checkpoint")
    replay(
        [update_source],
        stores.build_record_upsert_writer(
            update_source.stream, store.location, checkpoint_path
        ),
    )
    return store.entries().select(*_ENTRY_SITE_COLUMNS, "update_id", "issued_at")


def stream_splice_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for synonymous splice-site variants in monitored genes."""
    variant_source = _create_variant_feed(spark, sf_dir, *SITE_KEY, "ann")
    panels = read_table(spark, sf_dir, "gene_panels")
    sink = monitors.build_splice_alerts(
        variant_source.stream, panels, new_scratch_path(spark, "alerts")
    )
    replay([variant_source], sink.writer)
    return sink.read()


def stream_site_recurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sites seen in at least three samples, along with artifact evidence from normal tissue."""
    variant_source = _create_variant_feed(
        spark, sf_dir, *SITE_KEY, "gen0_ad1", "imported_at"
    )
    sink = monitors.aggregate_site_recurrence(
        variant_source.stream, new_scratch_path(spark, "sites")
    )
    replay([variant_source], sink.writer)
    return sink.read().filter("sample_count >= 3")


def stream_daily_load_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily import metrics for variants, samples, consensus calls and missing values."""
    variant_source = _create_variant_feed(
        spark, sf_dir, "callers_count", "ann", "imported_at"
    )
    sink = monitors.aggregate_daily_load_quality(
        variant_source.stream, new_scratch_path(spark, "days")
    )
    replay([variant_source], sink.writer)
    return sink.read()


def stream_assay_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join assay results to imported variants, regardless of arrival order."""
    variant_source = _create_variant_feed(spark, sf_dir, "imported_at")
    label_source = ReplaySource(
        read_table(spark, sf_dir, "assay_labels"), "variant_id", "reported_at"
    )
    sink = monitors.match_assay_results(
        variant_source.stream, label_source.stream, new_scratch_path(spark, "matches")
    )
    replay([variant_source, label_source], sink.writer)
    return sink.read()
