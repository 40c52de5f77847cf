"""Estimate each tumor's main and minor clone from the read counts of its variant calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from varloom.analysis.collection import select_calls
from varloom.operators.partitioning import salted_lookup
from varloom.sources.workspace import materialize

# Store each proportion p as its odds p / (1 - p) and compute in log space, because at high
# read depth the powers of p underflow and 1 - p loses precision.
_MAIN_CLONE_LOG_ODDS = """ln(weight_odds)
    + alt_reads * (log1p(1 / minor_odds) - log1p(1 / main_odds))
    + ref_reads * (log1p(minor_odds) - log1p(main_odds))"""


def fit_clone_mixture(
    variants: DataFrame,
    num_iterations: int = 10,
    minor_init: float = 0.1,
    main_init: float = 0.4,
) -> DataFrame:
    """Fit two binomial components per sample by expectation-maximization with add-one smoothing.

    Returns `call_count`, the two allele fractions and `main_weight`. Calls with equal read counts
    are pre-aggregated. Each iteration is then one join and one partial aggregation across all
    samples, so a hypermutated tumor is distributed across tasks and does not cause skew.
    """
    valid_calls_df = select_calls(
        variants, ref_reads="gen1_ad0", alt_reads="gen1_ad1"
    ).filter("ref_reads >= 0 AND alt_reads >= 1")
    aggregated_df = valid_calls_df.groupBy("sample_id", "ref_reads", "alt_reads").agg(
        count("*").alias("n")
    )
    read_counts_df = materialize(aggregated_df, "read-counts")

    m_step_exprs = [
        F.sum("n").alias("call_count"),
        expr(
            "(1 + sum(minor * alt_reads)) / (1 + sum(minor * ref_reads)) AS minor_odds"
        ),
        expr("(1 + sum(main * alt_reads)) / (1 + sum(main * ref_reads)) AS main_odds"),
        expr("(1 + sum(main)) / (1 + sum(minor)) AS weight_odds"),
    ]
    initial_probs = {
        "minor_odds": minor_init,
        "main_odds": main_init,
        "weight_odds": 0.5,
    }
    current_df = read_counts_df.withColumns(
        {name: lit(p / (1 - p)) for name, p in initial_probs.items()}
    )
    for iteration in range(1, num_iterations + 1):
        memberships_df = current_df.selectExpr(
            "*", f"exp({_MAIN_CLONE_LOG_ODDS}) AS odds"
        ).selectExpr(
            "*",
            "n / (1 + odds) AS minor",
            "nvl(n / (1 + try_divide(1, odds)), 0) AS main",
        )
        params_df = memberships_df.groupBy("sample_id").agg(*m_step_exprs)
        if iteration % 4 == 0:
            params_df = materialize(params_df, "clones")
        current_df = salted_lookup(
            read_counts_df, params_df, ["sample_id"], by=["ref_reads", "alt_reads"]
        )
    return params_df.selectExpr(
        "sample_id",
        "call_count",
        "minor_odds / (1 + minor_odds) AS minor_fraction",
        "main_odds / (1 + main_odds) AS main_fraction",
        "weight_odds / (1 + weight_odds) AS main_weight",
    )
