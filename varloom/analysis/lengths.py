"""Length statistics for gene model features.

Length is `end_pos - start_pos`, one less than the number of bases, unless `inclusive` is set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, percentile_approx, stddev_samp

from varloom.analysis.gene_model import filter_valid_coordinates
from varloom.operators.gtf import cast_coordinates
from varloom.operators.histograms import with_cumulative_frequency, with_median_values

PROTEIN_CODING = "protein_coding"
SHORT_LENGTH_THRESHOLD = 400


def with_length(features: DataFrame, inclusive: bool = False) -> DataFrame:
    """Add `length`, which is null unless both coordinates are integers."""
    length = expr(f"try_add(try_subtract(end_pos, start_pos), {int(inclusive)})")
    return cast_coordinates(features).withColumn("length", length)


def filter_biotype(
    features: DataFrame, biotype: str = PROTEIN_CODING, column: str = "source"
) -> DataFrame:
    """Keep features of exactly this biotype; newer files store it in `attributes.gene_biotype`."""
    return features.filter(col(column) == biotype)


def filter_length(df: DataFrame, below: int = SHORT_LENGTH_THRESHOLD) -> DataFrame:
    """Keep features whose `length` is strictly less than `below`, with no lower bound."""
    return df.filter(col("length") < below)


def filter_short_features(
    features: DataFrame,
    biotype: str = PROTEIN_CODING,
    below: int = SHORT_LENGTH_THRESHOLD,
    feature_type: str | None = None,
    inclusive: bool = False,
) -> DataFrame:
    """Return the short features of a biotype with their `length`, optionally filtered by type."""
    if feature_type is not None:
        features = features.filter(col("feature_type") == feature_type)
    return filter_length(
        with_length(filter_biotype(features, biotype), inclusive), below
    )


def _length_aggregates() -> list[Column]:
    return [
        count("length").alias("feature_count"),
        avg("length").alias("mean_length"),
        stddev_samp("length").alias("stddev_length"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
    ]


def describe_lengths(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of `length` per key."""
    return df.groupBy(*keys).agg(*_length_aggregates())


def preview(
    features: DataFrame, limit: int = 20, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `limit` features by `order_by`, or arbitrary ones if no order is given."""
    return (features.orderBy(*order_by) if order_by else features).limit(limit)


def _count_by_length(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys, "length").agg(count("*").alias("n"))


def compute_median_and_mode(df: DataFrame) -> DataFrame:
    """Return one row with the exact median and mode of `length`, using the lowest mode on a tie."""
    histogram = _count_by_length(df.filter("length IS NOT NULL"))
    return with_median_values(histogram, [], "length").selectExpr(
        "coalesce(sum(n), 0) AS feature_count",
        "avg(middle) AS median_length",
        "min_by(length, struct(-n, length)) AS mode_length",
        "max(n) AS mode_count",
    )


def summarize_lengths_by_biotype(
    features: DataFrame, below: int = SHORT_LENGTH_THRESHOLD
) -> DataFrame:
    """Roll up valid feature lengths by biotype and type (level 2), biotype (1) and overall (0)."""
    levels = _count_by_length(
        with_length(filter_valid_coordinates(features)), "source", "feature_type"
    ).selectExpr(
        "stack(3, 2, source, feature_type, 1, source, '*', 0, '*', '*')"
        " AS (level, source, feature_type)",
        "length",
        "n",
    )
    keys = ["level", "source", "feature_type"]
    histogram = levels.groupBy(*keys, "length").agg(F.sum("n").alias("n"))
    return (
        with_median_values(histogram, keys, "length")
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("feature_count"),
            expr(f"sum(IF(length < {below:d}, n, 0)) AS short_count"),
            expr("sum(double(length) * n) / sum(n) AS mean_length"),
            avg("middle").alias("median_length"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
    )


def compute_exon_length_histogram(
    features: DataFrame, bin_width: int = 25, biotype: str = PROTEIN_CODING
) -> DataFrame:
    """Compute the exon length histogram, deduplicating exons shared by multiple transcripts."""
    exons = with_length(
        filter_valid_coordinates(
            filter_biotype(features, biotype).filter("feature_type = 'exon'")
        )
    )
    bins = (
        exons.select("seqname", "strand", "start_pos", "length")
        .distinct()
        .groupBy(expr(f"length DIV {bin_width:d} * {bin_width:d} AS bin_start"))
        .agg(count("*").alias("n"))
    )
    return with_cumulative_frequency(bins, [], "bin_start").selectExpr(
        "bin_start", "n AS exon_count", "at_most / total AS cumulative_share"
    )


def approximate_percentiles(
    features: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate length percentiles by biotype and type, with relative rank error `1 / accuracy`."""
    percentiles_sql = ", ".join(f"{percentile:d}" for percentile in percentiles)
    estimates = percentile_approx("length", [p / 100 for p in percentiles], accuracy)
    groups = (
        with_length(filter_valid_coordinates(features))
        .groupBy("source", "feature_type")
        .agg(count("*").alias("feature_count"), estimates.alias("lengths"))
    )
    explode_expr = (
        f"inline(arrays_zip(array({percentiles_sql}), lengths)) AS (percentile, length)"
    )
    exploded = groups.selectExpr("*", explode_expr)
    return exploded.select(
        "source", "feature_type", "percentile", "feature_count", "length"
    )


def build_append_report(features: DataFrame, is_appended: str) -> DataFrame:
    """Summarize short protein-coding features for the stored, appended and combined rows."""
    is_short = f"source = '{PROTEIN_CODING}' AND length < {SHORT_LENGTH_THRESHOLD}"
    scoped = with_length(features).selectExpr(
        f"explode(array(IF({is_appended}, 'appended', 'stored'), 'all')) AS scope",
        f"CASE WHEN {is_short} THEN length END AS length",
        "true AS is_feature",
    )
    # Add a placeholder row per scope so that empty scopes still appear in the report.
    placeholders = features.sparkSession.sql(
        "SELECT explode(array('stored', 'appended', 'all')), bigint(NULL), false"
    )
    total_count = expr("count_if(is_feature) AS total_count")
    return (
        scoped.union(placeholders)
        .groupBy("scope")
        .agg(total_count, *_length_aggregates())
    )
