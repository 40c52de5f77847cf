"""Connected components by iterative local contraction."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from varloom.operators.partitioning import salted_lookup
from varloom.sources.workspace import materialize

# A task contracts this many Arrow batches of edges at a time, which bounds its memory.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` (string columns `a`, `b`) to a representative node, `component`.

    In each iteration, every task contracts the nodes connected by its own edges, and self-loops
    are then dropped. The result is correct for any partitioning, so a high-degree node's edges
    may be split across tasks. Because a node's edges are otherwise co-located and representatives
    are chosen by a reseeded hash, every iteration removes a constant fraction of the nodes in
    expectation: the number of iterations is logarithmic in the size of the largest component,
    regardless of its diameter.
    """
    edges = materialize(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    mappings = []
    for iteration in count():
        mapping = materialize(
            _merge_within_partitions(edges, iteration), "merged-nodes"
        )
        mappings.append(mapping)
        for endpoint, other in ("ab", "ba"):
            edges = salted_lookup(
                edges,
                mapping.toDF(endpoint, f"merged_{endpoint}"),
                [endpoint],
                by=[other],
            )
        remaining_edges = edges.filter("merged_a <> merged_b").selectExpr(
            "least(merged_a, merged_b) AS a", "greatest(merged_a, merged_b) AS b"
        )
        edges = materialize(remaining_edges.distinct(), "edges")
        if edges.isEmpty():
            break

    components = mappings.pop()
    while mappings:
        final_labels = components.toDF("component", "final")
        joined = salted_lookup(
            mappings.pop(), final_labels, ["component"], by=["node"], how="left"
        )
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _merge_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").hint(
        "rebalance", "a"
    )
    ranked = symmetric_edges.selectExpr(
        "*", *(f"xxhash64({seed}, {endpoint}) AS rank_{endpoint}" for endpoint in "ab")
    )
    roots = ranked.mapInArrow(_find_local_roots, "node string, root string")
    return roots.groupBy("node").agg(
        expr(f"min_by(root, xxhash64({seed}, root)) AS component")
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable from it within each chunk of edges."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
        ranks[endpoints.indices] = np.concatenate([edges["rank_a"], edges["rank_b"]])
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[endpoints.indices], 2)

        root = np.arange(len(ranks))
        while not np.array_equal(root[a], root[b]):
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while not np.array_equal(root, root[root]):
                root = root[root]
        nodes = endpoints.dictionary.take(rank_order)
        yield pa.record_batch([nodes, nodes.take(root)], names=["node", "root"])
