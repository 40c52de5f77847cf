"""Alerts and running aggregations over a stream of imported variants.

None of these queries uses a watermark, so late rows are never dropped and state grows with the
number of distinct keys. State is partitioned by key across the cluster, holds no per-site or
per-day lists, and should be kept in the RocksDB state store (see `varloom.session`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, unix_micros

from varloom.analysis.collection import SAMPLE_SITE
from varloom.analysis.splicing import find_synonymous_splice_hits
from varloom.functions.variants import IS_CONSENSUS
from varloom.schemas import SITE_KEY
from varloom.streaming.sinks import AppendSink, UpsertSink

_MICROS_PER_HOUR = 3_600_000_000


def build_splice_alerts(
    variants: DataFrame, panels: DataFrame, location: str
) -> AppendSink:
    """Build a sink of synonymous splice-site alerts, one per sample, site and panel gene."""
    panel_genes = panels.groupBy("gene").agg(
        expr("array_join(sort_array(collect_set(panel)), ',') AS panels")
    )
    alerts = find_synonymous_splice_hits(variants).join(panel_genes, "gene")
    deduplicated = alerts.dropDuplicates([*SAMPLE_SITE, "gene"])
    return AppendSink(deduplicated.select(*SAMPLE_SITE, "gene", "panels"), location)


def _union_distinct_occurrences(
    df: DataFrame, occurrences: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union `df` with the deduplicated `keys` of `occurrences`, to support distinct counts."""
    deduplicated = occurrences.select(*keys).dropDuplicates()
    return df.unionByName(deduplicated, allowMissingColumns=True)


def aggregate_site_recurrence(
    variants: DataFrame, location: str, min_normal_reads: int = 2
) -> UpsertSink:
    """Aggregate sample count, samples with normal-tissue reads and first/last seen times per site.

    Filter the result by `sample_count` to get the recurrent sites.
    """
    tissues_expr = f"IF(gen0_ad1 >= {min_normal_reads:d}, array('tumor', 'normal'), array('tumor'))"
    occurrences = variants.selectExpr(
        *SAMPLE_SITE, f"explode({tissues_expr}) AS tissue"
    )
    import_times = variants.select(*SITE_KEY, "imported_at")
    site_stats = (
        _union_distinct_occurrences(import_times, occurrences, [*SAMPLE_SITE, "tissue"])
        .groupBy(*SITE_KEY)
        .agg(
            expr("count_if(tissue = 'tumor') AS sample_count"),
            expr("count_if(tissue = 'normal') AS normal_samples"),
            F.min("imported_at").alias("first_seen_at"),
            F.max("imported_at").alias("last_seen_at"),
        )
    )
    return UpsertSink(site_stats, SITE_KEY, location)


def aggregate_daily_load_quality(variants: DataFrame, location: str) -> UpsertSink:
    """Count rows, samples, consensus rows and rows with missing values per UTC import date."""
    utc_day = "date_from_unix_date(int(floor(unix_seconds(imported_at) / 86400D)))"
    variants_with_day = variants.withColumn("import_day", expr(utc_day))
    quality_flags = variants_with_day.selectExpr(
        "import_day",
        f"{IS_CONSENSUS} AS consensus",
        "callers_count IS NULL AS uncounted",
        "nvl(array_size(ann.impact), 0) = 0 AS unannotated",
    )
    daily_stats = (
        _union_distinct_occurrences(
            quality_flags, variants_with_day, ["import_day", "sample_id"]
        )
        .groupBy("import_day")
        .agg(
            count("consensus").alias("variant_count"),
            count("sample_id").alias("sample_count"),
            expr("count_if(consensus) AS consensus_count"),
            expr("count_if(uncounted) AS uncounted_count"),
            expr("count_if(unannotated) AS unannotated_count"),
        )
    )
    return UpsertSink(daily_stats, ["import_day"], location)


def match_assay_results(
    variants: DataFrame,
    labels: DataFrame,
    location: str,
    hours_before: int = 24,
    hours_after: int = 336,
) -> AppendSink:
    """Join variants to distinct assay results reported within a time window around their import."""
    assay_results = labels.select("variant_id", "assay", "reported_at", "outcome")
    delay_micros = unix_micros("reported_at") - unix_micros("imported_at")
    matches = (
        assay_results.dropna(subset="outcome")
        .dropDuplicates()
        .join(variants.select("variant_id", "sample_id", "imported_at"), "variant_id")
        .filter(
            delay_micros.between(
                -hours_before * _MICROS_PER_HOUR, hours_after * _MICROS_PER_HOUR
            )
        )
    )
    return AppendSink(matches, location)
