"""Per-site numeric conservation and deleteriousness scores."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from varloom.functions.text import literal
from varloom.functions.variants import max_score
from varloom.operators.partitioning import repartition_without_coalescing
from varloom.schemas import NUMERIC_SCORES, SITE_KEY


def aggregate_site_scores(variants: DataFrame) -> DataFrame:
    """Return the maximum finite value of each score across all rows of each scored site."""
    scored = variants.filter(
        " OR ".join(f"{score} IS NOT NULL" for score in NUMERIC_SCORES)
    )
    max_scores = scored.selectExpr(
        *SITE_KEY, *(f"{max_score(score)} AS {score}" for score in NUMERIC_SCORES)
    )
    return max_scores.groupBy(*SITE_KEY).agg(
        *(expr(f"max({score}) {score}") for score in NUMERIC_SCORES)
    )


def compute_score_correlations(variants: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each score pair over the sites that have both scores."""
    score_names = sorted(NUMERIC_SCORES)
    index_pairs = ", ".join(
        f"struct({i}, {j})" for i, j in combinations(range(len(score_names)), 2)
    )
    explode_pairs_expr = f"inline(array({index_pairs})) AS (i, j)"
    # Each site's 153 rows are aggregated map-side, so a partition shuffles only one row per pair.
    score_pairs = (
        repartition_without_coalescing(aggregate_site_scores(variants), *SITE_KEY)
        .selectExpr(f"array({', '.join(score_names)}) AS scores")
        .selectExpr("scores", explode_pairs_expr)
        .selectExpr("i", "j", "scores[i] AS a", "scores[j] AS b")
        .dropna()
    )
    # Add a null placeholder row per pair so that pairs with no sites still appear in the result.
    placeholders = variants.sparkSession.sql(
        f"SELECT {explode_pairs_expr}, double(NULL), double(NULL)"
    )
    has_variance = "min(a) < max(a) AND min(b) < max(b)"
    correlation_expr = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    correlations = (
        score_pairs.union(placeholders)
        .groupBy("i", "j")
        .agg(
            count("a").alias("site_count"),
            expr(
                f"CASE WHEN {has_variance} THEN {correlation_expr} END AS correlation"
            ),
        )
    )
    names_array = f"array({', '.join(map(literal, score_names))})"
    return correlations.selectExpr(
        f"{names_array}[i] AS score_a",
        f"{names_array}[j] AS score_b",
        "site_count",
        "correlation",
    )
