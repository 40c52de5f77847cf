"""Unions, gaps and joins of intervals.

An interval is a row with `start_pos <= end_pos`; both endpoints are inclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from varloom.operators.hot_keys import HotKeys
from varloom.operators.ordering import position_block, previous_max

INTERVAL_LENGTH = "(end_pos - start_pos + 1)"
"""The number of positions in an interval."""

# The finest range join grid has cells of 2**10 positions; each level is 2**6 times coarser.
_FINEST_GRID = 10
_GRID_STEP = 6


def with_previous_max_end(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `reach`, the maximum `end_pos` of the preceding intervals in the group."""
    return previous_max(
        intervals,
        "end_pos",
        keys=keys,
        blocks=[position_block("start_pos")],
        order=["start_pos", "end_pos"],
        name="reach",
    )


def compute_coverage(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the positions covered by each group as non-overlapping intervals."""
    longest_per_start = intervals.groupBy(*keys, "start_pos").agg(
        F.max("end_pos").alias("end_pos")
    )
    return (
        with_previous_max_end(longest_per_start, keys)
        .filter("reach IS NULL OR reach < end_pos")
        .selectExpr(*keys, "greatest(start_pos, reach + 1) AS start_pos", "end_pos")
    )


def find_gaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximal gaps between a group's intervals, given `with_previous_max_end` output."""
    return intervals.filter("reach < start_pos - 1").selectExpr(
        *keys, "reach + 1 AS start_pos", "start_pos - 1 AS end_pos"
    )


def with_cluster_start(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `chain_start`, the start position of each row's cluster of overlapping intervals.

    Expects the output of `with_previous_max_end`.
    """
    cluster_start = "CASE WHEN reach IS NULL OR reach < start_pos THEN start_pos END"
    with_previous_start = previous_max(
        intervals,
        cluster_start,
        keys=keys,
        blocks=[position_block("start_pos")],
        order=["start_pos", "reach NULLS FIRST"],
        name="_opened",
    )
    return with_previous_start.selectExpr(
        *intervals.columns, f"coalesce({cluster_start}, _opened) AS chain_start"
    )


def range_join(
    probes: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str | None = None,
) -> DataFrame:
    """Join each probe to every overlapping interval with the same join keys.

    A probe is the position in `start_col`, or a short range from `start_col` to `end_col`. Apart
    from the keys, the two sides must have different column names. Both are scanned several times.

    This is an equi-join on grid cells. Each interval uses the finest grid on which it spans at
    most about 64 cells, which bounds the fan-out for any length, and probes are replicated only
    to the grids in use. Hot cells are salted to spread their probes across tasks.
    """
    return _grid_join(probes, intervals, keys, start_col, end_col, "inner")


def with_covered(
    probes: DataFrame, intervals: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Add `covered` to distinct probes: whether an interval with matching keys contains them."""
    bounds = intervals.select(*keys, "start_pos", "end_pos")
    joined = _grid_join(probes, bounds, keys, position_col, None, "left")
    return joined.groupBy(*probes.columns).agg(expr("count(start_pos) > 0 AS covered"))


def _grid_join(
    probes: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str | None,
    how: str,
) -> DataFrame:
    fine_cell_span = (
        f"shiftright(end_pos, {_FINEST_GRID}) - shiftright(start_pos, {_FINEST_GRID})"
    )
    level = f"(length(bin({fine_cell_span})) - 1) DIV {_GRID_STEP}"
    with_grid = intervals.selectExpr(
        "*", f"int({_FINEST_GRID} + {_GRID_STEP} * ({level})) AS _grid"
    )
    grids = with_grid.agg(collect_set("_grid")).scalar()
    right = with_grid.selectExpr("*", _explode_grid_cells_sql("start_pos", "end_pos"))
    left = (
        probes.withColumn("_grids", grids)
        .selectExpr(*probes.columns, "explode_outer(_grids) AS _grid")
        .selectExpr(
            "*",
            (
                _explode_grid_cells_sql(start_col, end_col)
                if end_col
                else f"shiftright({start_col}, _grid) AS _cell"
            ),
        )
    )
    hot_cells = HotKeys.of(left, *keys, "_grid", "_cell")
    left = hot_cells.salted(left, by=probes.columns)
    right = hot_cells.copied(right)
    conditions = [f"probe.{key} = target.{key}" for key in (*hot_cells.keys, "_salt")]
    conditions.append(f"{start_col} <= end_pos AND {end_col or start_col} >= start_pos")
    if end_col:
        # A pair may match in several cells; deduplicate to the cell where the overlap starts.
        conditions.append(
            f"shiftright(greatest({start_col}, start_pos), probe._grid) = probe._cell"
        )
    joined = left.alias("probe").join(
        right.alias("target"), expr(" AND ".join(conditions)), how
    )
    return joined.select(
        *(f"probe.{name}" for name in probes.columns),
        *(f"target.{name}" for name in intervals.columns if name not in keys),
    )


def _explode_grid_cells_sql(start_col: str, end_col: str) -> str:
    return f"explode(sequence(shiftright({start_col}, _grid), shiftright({end_col}, _grid))) AS _cell"


def find_overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], owner_col: str
) -> DataFrame:
    """Return one row per pair of overlapping intervals with the same keys and different owners.

    Each row has the keys, `owner_a < owner_b` and the overlap length in `shared`. Two intervals
    overlap if and only if one starts inside the other, so only start positions are probed.
    """
    probes = intervals.selectExpr(
        *keys, f"{owner_col} AS other", "start_pos AS lo", "end_pos AS hi"
    )
    return (
        range_join(
            probes,
            intervals.select(*keys, owner_col, "start_pos", "end_pos"),
            keys,
            "lo",
        )
        .filter(f"{owner_col} < other OR ({owner_col} > other AND start_pos < lo)")
        .selectExpr(
            *keys,
            f"least({owner_col}, other) AS owner_a",
            f"greatest({owner_col}, other) AS owner_b",
            "least(hi, end_pos) - lo + 1 AS shared",
        )
    )
