"""Row numbers, running sums and running maxima over groups of any size.

A plain window sends a whole group to one task, creating a straggler for a hypermutated sample
or a large chromosome. Here each group is split into *blocks* of consecutive rows. The window is
partitioned by block, and the aggregate of preceding blocks is joined from a table with one row
per block. The rows are shuffled once, by group and block.

Common parameters:

- `keys`: the grouping columns; they must not be null.
- `blocks`: non-null SQL expressions that are lexicographically non-decreasing in row order.
- `order`: the sort columns within a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from varloom.operators.partitioning import repartition_without_coalescing

LINE_BLOCK = "shiftright(line_no, 14)"
"""SQL expression that splits a file into blocks of at most 16,384 lines."""


def position_block(position_col: str) -> str:
    """Build SQL that splits a chromosome into blocks of 262,144 positions."""
    return f"shiftright({position_col}, 18)"


def running_sum(
    rows: DataFrame,
    value_expr: str,
    *,
    keys: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the cumulative sum of `value_expr` within each group, including the current row."""
    aggregated = _with_running_aggregate(
        rows, "sum", value_expr, keys, blocks, order, "CURRENT ROW"
    )
    return aggregated.selectExpr(
        *rows.columns, f"_within + coalesce(_before, 0) AS {name}"
    )


def number_rows(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add a consecutive, 1-based bigint row number within each group."""
    return running_sum(rows, "1", keys=keys, blocks=blocks, order=order, name=name)


def number_lines(
    rows: DataFrame, name: str, order: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Add a 1-based row number within each `file_path`, in source line order."""
    return number_rows(
        rows, keys=["file_path"], blocks=[LINE_BLOCK], order=order, name=name
    )


def previous_max(
    rows: DataFrame,
    value_expr: str,
    *,
    keys: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the maximum of `value_expr` over the group's preceding rows, or null if there is none."""
    aggregated = _with_running_aggregate(
        rows, "max", value_expr, keys, blocks, order, "1 PRECEDING"
    )
    return aggregated.selectExpr(*rows.columns, f"greatest(_within, _before) AS {name}")


def _with_running_aggregate(
    rows: DataFrame,
    agg_func: str,
    value_expr: str,
    keys: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
    frame_end: str,
) -> DataFrame:
    """Add running aggregates within the block (`_within`) and over preceding blocks (`_before`)."""
    block_cols = [f"_block{i}" for i in range(len(blocks))]
    block_key = [*keys, *block_cols]
    with_blocks = rows.selectExpr(
        "*", *(f"{block} AS {name}" for block, name in zip(blocks, block_cols))
    )
    block_totals = with_blocks.groupBy(*block_key).agg(
        expr(f"{agg_func}({value_expr}) AS _total")
    )
    preceding_totals = block_totals.selectExpr(
        *block_key,
        f"{agg_func}(_total) {_window_clause(keys, block_cols, '1 PRECEDING')} AS _before",
    ).filter("_before IS NOT NULL")
    running_expr = f"{agg_func}({value_expr}) {_window_clause(block_key, order, frame_end)} AS _within"
    # Repartition explicitly, or the window would reuse an upstream partitioning on just one key.
    return (
        repartition_without_coalescing(with_blocks, *block_key)
        .selectExpr("*", running_expr)
        .join(preceding_totals, block_key, "left")
    )


def _window_clause(
    partition_cols: Sequence[str], order: Sequence[str], frame_end: str
) -> str:
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    return f"OVER ({partition_by} ORDER BY {', '.join(order)} {frame})"
