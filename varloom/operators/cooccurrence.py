"""Count item co-occurrences in baskets without enumerating each basket's combinations.

*Cells* are the non-zero entries of the basket-item matrix: distinct rows of the string columns
`basket` and `item`.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count, expr, monotonically_increasing_id

from varloom.operators.hot_keys import HotKeys
from varloom.operators.partitioning import repartition_without_coalescing, salted_lookup
from varloom.sources.workspace import materialize

_PAIR_SCHEMA = (
    "item_a string, item_b string, count_a bigint, count_b bigint, together bigint"
)


def find_frequent_items(cells: DataFrame, min_count: int) -> DataFrame:
    """Return each `item` that occurs in at least `min_count` baskets, with its `item_count`."""
    counts = cells.groupBy("item").agg(count("*").alias("item_count"))
    return materialize(counts.where(f"item_count >= {min_count:d}"), "frequent-items")


def count_pairs(
    cells: DataFrame,
    items: DataFrame,
    basket_count: int,
    tile_items: int = 512,
    block_baskets: int = 8192,
) -> DataFrame:
    """Count the baskets containing each pair `item_a < item_b` of frequent items, as `together`.

    Pairs that never co-occur get a count of 0. The basket-item matrix is multiplied by its
    transpose, split into tiles of items and blocks of baskets, so every task multiplies two
    matrices of bounded size and a basket with every item costs no more than any other.
    """
    num_tiles = max(1, math.ceil(items.count() / tile_items))
    num_blocks = max(1, math.ceil(basket_count / block_baskets))
    frequent_cells = salted_lookup(cells, items, ["item"], by=["basket"]).selectExpr(
        "item", "item_count", "basket", f"pmod(xxhash64(basket), {num_blocks}) AS block"
    )
    # Add a placeholder row for every item to block 0 so that it can emit the zero-count pairs.
    placeholders = items.selectExpr(
        "item", "item_count", "string(NULL) AS basket", "0L AS block"
    )
    tiled = (
        frequent_cells.union(placeholders)
        .selectExpr("*", f"pmod(xxhash64(item), {num_tiles}) AS tile")
        .selectExpr("*", f"explode(sequence(0L, {num_tiles - 1}L)) AS partner")
        .selectExpr(
            "*", "least(tile, partner) AS low", "greatest(tile, partner) AS high"
        )
    )
    partial_counts = (
        repartition_without_coalescing(tiled, "low", "high", "block")
        .groupBy("low", "high", "block")
        .applyInPandas(_multiply_tiles, _PAIR_SCHEMA)
    )
    return partial_counts.groupBy("item_a", "item_b", "count_a", "count_b").agg(
        F.sum("together").alias("together")
    )


def _multiply_tiles(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    low_tile, high_tile, block = key
    items = cells.drop_duplicates("item").sort_values("item")
    names, counts, tiles = (
        items[name].to_numpy() for name in ("item", "item_count", "tile")
    )
    basket_cells = cells.dropna(subset="basket")
    row_indices, baskets = pd.factorize(basket_cells["basket"])
    matrix = np.zeros((len(baskets), len(names)), dtype=np.float32)
    matrix[row_indices, pd.Index(names).get_indexer(basket_cells["item"])] = 1

    left = np.flatnonzero(tiles == low_tile)
    right = np.flatnonzero(tiles == high_tile)
    pair_counts = (matrix[:, left].T @ matrix[:, right]).astype(np.int64)
    output_mask = (pair_counts > 0) | (block == 0)
    i, j = np.nonzero(np.triu(output_mask, 1) if low_tile == high_tile else output_mask)
    a = np.minimum(left[i], right[j])
    b = np.maximum(left[i], right[j])
    return pd.DataFrame(
        {
            "item_a": names[a],
            "item_b": names[b],
            "count_a": counts[a],
            "count_b": counts[b],
            "together": pair_counts[i, j],
        }
    )


def find_frequent_itemsets(
    cells: DataFrame, basket_count: int, min_count: int, max_size: int
) -> DataFrame:
    """Find the itemsets of size 2 to `max_size` that occur in at least `min_count` baskets.

    Each row holds the sorted `items` and their support count, `together`. Itemsets grow one item
    at a time and stop at `max_size`. FP-growth has no such limit and would enumerate every subset
    of the items shared by a few near-identical baskets. A candidate's support is counted by
    intersecting the bitmaps of its items, 64 baskets per row.
    """
    items = find_frequent_items(cells, min_count)
    pairs = count_pairs(cells, items, basket_count).where(f"together >= {min_count:d}")
    levels = [
        materialize(
            pairs.selectExpr("array(item_a, item_b) AS items", "together"), "pairs"
        )
    ]
    bitmaps = _build_bitmaps(
        salted_lookup(cells, items, ["item"], by=["basket"], how="left_semi")
    )
    for size in range(3, max_size + 1):
        support_counts = _count_support(
            _generate_candidates(levels[-1], levels[0]), bitmaps, size
        )
        levels.append(
            materialize(support_counts.where(f"together >= {min_count:d}"), "item-sets")
        )
    return reduce(DataFrame.union, levels)


def _build_bitmaps(cells: DataFrame) -> DataFrame:
    baskets = cells.select("basket").distinct()
    # Materialize the non-deterministic IDs so that they stay stable across task retries.
    basket_ids = materialize(
        baskets.withColumn("no", monotonically_increasing_id()), "baskets"
    )
    bits = cells.join(basket_ids, "basket").selectExpr(
        "item", "shiftright(no, 6) AS word", "shiftleft(1L, int(no & 63)) AS bit"
    )
    return materialize(
        bits.groupBy("item", "word").agg(bit_or("bit").alias("bits")), "bitmaps"
    )


def _generate_candidates(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extend each itemset by every item that is frequent with both its last item and its prefix."""
    extensions = pairs.selectExpr("items[0] AS last", "items[1] AS next")
    base_itemsets = itemsets.selectExpr(
        "items AS base", "element_at(items, -1) AS last"
    )
    extended = HotKeys.of(base_itemsets, "last").join(
        base_itemsets, extensions, by=["base"]
    )
    subsets = extended.selectExpr(
        "*", "concat(slice(base, 1, size(base) - 1), array(next)) AS items"
    )
    candidates = subsets.join(itemsets, "items", "left_semi")
    return candidates.selectExpr("concat(base, array(next)) AS items")


def _count_support(
    candidates: DataFrame, bitmaps: DataFrame, itemset_size: int
) -> DataFrame:
    first_items = repartition_without_coalescing(candidates, "items").selectExpr(
        "items", "items[0] AS item"
    )
    first_bitmaps = HotKeys.of(first_items, "item").join(
        first_items, bitmaps, by=["items"]
    )
    intersection = first_bitmaps.selectExpr("items", "word", "bits AS common")
    for index in range(1, itemset_size):
        intersection = (
            intersection.selectExpr("*", f"items[{index}] AS item")
            .join(bitmaps, ["item", "word"])
            .selectExpr("items", "word", "common & bits AS common")
            .where("common <> 0")
        )
    return intersection.groupBy("items").agg(expr("sum(bit_count(common)) AS together"))
