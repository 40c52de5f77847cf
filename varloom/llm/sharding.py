"""Partition documents into equal-sized shards while co-locating related documents.

Implements balanced label propagation (Ugander and Backstrom, 2013) using only joins and
aggregations. In each pass, every connected document picks the shard to which it has the highest
total edge weight. Moves between two shards are matched one for one, with extra moves allowed while
the target has free capacity; the largest gains go first. Isolated documents fill the remaining
capacity at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    crc32,
    explode,
    expr,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from varloom.llm.bloom import bloom_prefilter
from varloom.llm.documents import (
    doc_id_from_key,
    select_keyed_texts,
    unwrap_rows,
    wrap_rows,
)
from varloom.llm.scratch import written_result
from varloom.operators.hot_keys import HotKeys
from varloom.operators.ordering import number_rows
from varloom.sources.workspace import materialize

DUPLICATE_EDGE_WEIGHT = 1 << 20
"""Weight of an edge between exact duplicates. Each shared passage has weight 1."""

_NODE_BLOCK = "shiftright(xxhash64(node), 54)"


def shard_documents(
    docs: DataFrame, shards: int = 8, passes: int = 4, passage_bytes: int = 200
) -> DataFrame:
    """Assign each row a 0-based `shard` and a contiguous `slot`; row counts differ by at most one.

    Each duplicate is linked to the first document with the same text. For each of its lines of at
    least `passage_bytes`, that document is in turn linked to the first one containing the line.
    Returns `doc_id`, the text's UTF-8 `n_bytes` and `text_crc32`, `shard`, `slot`, and `doc`, the
    join key used by `write_shards`.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows and rows with
    null ids each get their own slot. A group of duplicates is split only if it does not fit in its
    shard. Ties are broken by hash, so the result does not depend on partitioning. Other columns
    are ignored, and empty input gives an empty result.
    """
    placement = _placed_documents(
        select_keyed_texts(docs), shards, passes, passage_bytes
    )
    return placement.select(
        doc_id_from_key("doc").alias("doc_id"),
        "n_bytes",
        "text_crc32",
        "shard",
        "slot",
        "doc",
    )


def write_shards(docs: DataFrame, placement: DataFrame, path: str) -> None:
    """Write documents as Parquet, partitioned by shard and sorted by slot. `path` must be new."""
    joined = placement.join(wrap_rows(docs).dropDuplicates(["doc"]), "doc")
    sharded_docs = unwrap_rows(joined, shard=col("shard"), slot=col("slot"))
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def partition_graph(
    nodes: DataFrame, edges: DataFrame, shards: int, passes: int = 4
) -> DataFrame:
    """Assign each `node` a `shard` and `slot`, keeping the `weight` of cut edges (`a`, `b`) low.

    Non-isolated nodes with the same `group` start in the same shard. The placement with the lowest
    cut weight seen over `passes` rounds of moves is kept. Move quotas are computed on the driver
    from one collected row per pair of shards.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    num_nodes = nodes.count()
    capacity = [
        num_nodes // shards + (shard < num_nodes % shards) for shard in range(shards)
    ]
    symmetric_edges = edges.filter("a <> b").selectExpr(
        "stack(2, a, b, b, a) AS (node, other)", "weight"
    )
    adjacency = materialize(symmetric_edges, "edges")
    degrees = materialize(adjacency.groupBy("other").count(), "degrees")
    hot_keys = HotKeys(degrees)

    connected_nodes = nodes.join(degrees.selectExpr("other AS node"), "node")
    initial_placement = connected_nodes.select(
        "node", pmod(xxhash64("group"), lit(shards)).alias("shard")
    )
    placement = _enforce_capacity(initial_placement, capacity).drop("slot")
    best_placement, best_cut = None, math.inf
    for iteration in range(passes + 1):
        proposals = _propose_moves(
            materialize(placement, "placement"), adjacency, hot_keys, iteration % 2 == 0
        )
        aggs = (
            count("*").alias("nodes"),
            F.sum("cut").alias("cut"),
            F.max("gain").alias("gain"),
        )
        move_stats = proposals.groupBy("shard", "target").agg(*aggs).collect()
        if (cut := sum(row.cut for row in move_stats)) < best_cut:
            best_placement = proposals.select("node", "shard")
            best_cut = cut
        if not any(row.gain for row in move_stats):
            break
        placement = _apply_moves(proposals, _compute_move_quotas(move_stats, capacity))
    return _enforce_capacity(
        nodes.select("node").join(best_placement, "node", "left"), capacity
    )


@written_result
def _placed_documents(
    texts: DataFrame, shards: int, passes: int, passage_bytes: int
) -> DataFrame:
    long_lines = F.filter(
        split("text", "\n"), lambda line: octet_length(line) >= passage_bytes
    )
    fingerprints = texts.select(
        "doc",
        octet_length("text").cast("long").alias("n_bytes"),
        crc32("text").alias("text_crc32"),
        xxhash64("text").alias("group"),
        array_distinct(transform(long_lines, lambda line: xxhash64(line))).alias(
            "passages"
        ),
    )
    occurrence = (
        row_number().over(Window.partitionBy("doc").orderBy("group")).alias("repeat")
    )
    nodes = materialize(
        fingerprints.withColumn("node", struct("doc.*", occurrence)), "nodes"
    )

    duplicate_edges = materialize(
        _link_to_first_node(nodes.selectExpr("node", "group AS key")), "copies"
    )
    canonical_nodes = nodes.join(
        duplicate_edges.selectExpr("a AS node"), "node", "left_anti"
    )
    passage_edges = _link_to_first_node(
        canonical_nodes.select("node", explode("passages").alias("key"))
    )
    edges = duplicate_edges.withColumn("weight", lit(DUPLICATE_EDGE_WEIGHT)).union(
        passage_edges.groupBy("a", "b").count()
    )
    placement = partition_graph(nodes.select("node", "group"), edges, shards, passes)
    return nodes.join(placement, "node").select(
        "doc", "n_bytes", "text_crc32", "shard", "slot"
    )


def _link_to_first_node(node_keys: DataFrame) -> DataFrame:
    """Build an edge from each `node` (`a`) to the first node with the same `key` (`b`)."""
    key_stats = node_keys.groupBy("key").agg(
        count("*").alias("count"), F.min("node").alias("b")
    )
    shared_keys = materialize(key_stats.filter("count > 1"), "shared-keys")
    candidates = bloom_prefilter(node_keys, shared_keys.select("key"))
    joined = HotKeys(shared_keys.select("key", "count")).join(
        candidates, shared_keys, by=["node"]
    )
    return joined.filter("node <> b").selectExpr("node AS a", "b")


def _propose_moves(
    placement: DataFrame, edges: DataFrame, hot_keys: HotKeys, move_followers: bool
) -> DataFrame:
    """Return each node's current `shard`, `cut` weight, maximum `gain` and proposed `target`.

    A node is a follower if one of its neighbours in its best shard sorts before it. Followers and
    non-followers move in alternate passes; otherwise two adjacent nodes would keep swapping shards.
    """
    shard_weights = (
        hot_keys.join(edges, placement.toDF("other", "target"), by=["node"])
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("pull"), expr("bool_or(other < node) AS follows"))
    )
    best_target_sql = "max(struct(pull, target = shard, xxhash64(node, target), target, follows)) AS best"
    internal_weight_sql = "sum(IF(target = shard, pull, 0)) AS own"
    proposals = (
        shard_weights.join(placement, "node")
        .groupBy("node", "shard")
        .agg(
            F.sum("pull").alias("total"),
            expr(internal_weight_sql),
            expr(best_target_sql),
        )
        .selectExpr(
            "node",
            "shard",
            "total - own AS cut",
            "best.pull - own AS gain",
            f"IF(best.follows = {move_followers}, best.target, shard) AS target",
        )
    )
    return materialize(proposals, "wishes")


def _compute_move_quotas(move_stats: list[Row], capacity: list[int]) -> list[list[int]]:
    """Compute the move quota per shard pair: one-for-one swaps plus moves into free capacity."""
    requested = Counter({(row.shard, row.target): row.nodes for row in move_stats})
    free_capacity = list(capacity)
    for (shard, _), num_nodes in requested.items():
        free_capacity[shard] -= num_nodes
    quotas = [[0] * len(capacity) for _ in capacity]
    for (shard, target), num_nodes in sorted(requested.items()):
        swaps = min(num_nodes, requested[target, shard])
        extra_moves = min(num_nodes - swaps, free_capacity[target])
        free_capacity[target] -= extra_moves
        quotas[shard][target] = swaps + extra_moves
    return quotas


def _apply_moves(proposals: DataFrame, quotas: list[list[int]]) -> DataFrame:
    """Apply proposed moves up to their quotas, largest gains first, and return the placement."""
    ranked = number_rows(
        proposals.filter("target <> shard"),
        keys=["shard", "target"],
        blocks=["-floor(4 * log2(gain))", _NODE_BLOCK],
        order=["node"],
        name="rank",
    )
    quota = get(
        _bigint_array(sum(quotas, [])), col("shard") * len(quotas) + col("target")
    )
    new_shard = when(col("rank") <= quota, col("target")).otherwise(col("shard"))
    unchanged = proposals.filter("target = shard").select("node", "shard")
    return unchanged.union(ranked.select("node", new_shard))


def _enforce_capacity(placement: DataFrame, capacity: list[int]) -> DataFrame:
    """Assign slots in each shard, moving overflow and unassigned nodes into free capacity."""
    unassigned_shard = len(capacity)
    placement = materialize(placement.fillna({"shard": unassigned_shard}), "placement")
    counts = dict(placement.groupBy("shard").count().collect())
    limits = [*capacity, 0]
    loads = [min(counts.get(shard, 0), limit) for shard, limit in enumerate(limits)]
    overflow_offsets = [
        0,
        *accumulate(counts.get(shard, 0) - load for shard, load in enumerate(loads)),
    ]
    free_offsets = [
        0,
        *accumulate(limit - load for limit, load in zip(capacity, loads)),
    ]

    ranked = number_rows(
        placement, keys=["shard"], blocks=[_NODE_BLOCK], order=["node"], name="rank"
    )
    overflow_index = col("rank") - 1 - _lookup_by_shard(limits)
    fallback_shard = size(
        F.filter(_bigint_array(free_offsets[1:]), lambda end: end <= col("spill"))
    )
    within_capacity = col("spill").isNull()
    fallback_slot = (
        _lookup_by_shard(loads) + col("spill") - _lookup_by_shard(free_offsets)
    )
    slot = when(within_capacity, col("rank") - 1).otherwise(fallback_slot)
    return (
        ranked.withColumn(
            "spill",
            when(
                overflow_index >= 0, overflow_index + _lookup_by_shard(overflow_offsets)
            ),
        )
        .withColumn(
            "shard",
            when(within_capacity, col("shard")).otherwise(fallback_shard).cast("int"),
        )
        .select("node", "shard", slot.alias("slot"))
    )


def _bigint_array(values: list[int]) -> Column:
    return from_json(lit(str(values)), "array<bigint>")


def _lookup_by_shard(values: list[int]) -> Column:
    return get(_bigint_array(values), col("shard").cast("int"))
