"""Exact order statistics from histograms.

A histogram has one row per group and distinct value, with its frequency in the column `n`.
Pre-aggregating lets windows run over a group's distinct lengths or depths instead of its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr


def with_cumulative_frequency(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the inclusive cumulative frequency `at_most` and the group's `total`.

    Null values are excluded from both.
    """
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frequency = expr(f"sum(IF({value_col} IS NULL, 0, n))")
    return histogram.withColumns(
        {
            "at_most": frequency.over(running_window),
            "total": frequency.over(group_window),
        }
    )


def with_median_values(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add `middle`, non-null only for the one or two middle values; their mean is the median."""
    is_middle = "2 * at_most >= total AND 2 * (at_most - n) <= total"
    return with_cumulative_frequency(histogram, keys, value_col).selectExpr(
        *histogram.columns, f"CASE WHEN {is_middle} THEN {value_col} END AS middle"
    )
