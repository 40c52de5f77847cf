"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Each vector is quantised to int8 with its own scale, and the norm of the residual is its
quantisation *error*. The integer product of a query tile and a candidate tile gives the distances
between the quantised vectors. By the triangle inequality, each differs from the true distance by
at most the sum of the two errors. Only pairs whose lower bound could still place them in a query's
top k are rescored in double precision and considered for its heap, so no recall is lost.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, row_number, size

from varloom.operators.partitioning import repartition_without_coalescing

QUERY_TILE, CANDIDATE_TILE = 256, 4096

_TOLERANCE = 1e-6
"""Margin added to each bound, relative to the vector's norm, to cover floating-point error."""


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_values: int = 1 << 21
) -> DataFrame:
    """Return up to `k` nearest candidates for each query by Euclidean distance.

    Both inputs need `vec_id` and `embedding`. They are split into blocks of about `block_values`
    values, and each task holds one block per side. Returns `query_id`, a 1-based `rank`, `vec_id`
    and the double-precision distance as `score`. Ties are broken by the smaller `vec_id`.

    A query never matches a candidate with the same id or a different dimension. Rows with a null
    id are dropped, as are vectors that are null, empty, all zero, or contain a null or non-finite
    component. Duplicate ids count once, at their smallest distance. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    num_query_blocks, num_candidate_blocks = (
        math.ceil((df.agg(F.sum("width")).first()[0] or 1) / block_values)
        for df in (queries, candidates)
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_candidate_blocks = max(
        num_candidate_blocks, math.ceil(parallelism / num_query_blocks)
    )

    def group_by_block(df: DataFrame, query_block: str, candidate_block: str):
        blocks = df.selectExpr(
            "*", f"{query_block} AS down", f"{candidate_block} AS across"
        )
        return repartition_without_coalescing(
            blocks, "width", "down", "across"
        ).groupBy("width", "down", "across")

    hash_sql = "pmod(xxhash64(vec_id), {})"
    replicate_sql = "explode(sequence(0L, {} - 1))"
    block_top_k = (
        group_by_block(
            queries,
            hash_sql.format(num_query_blocks),
            replicate_sql.format(num_candidate_blocks),
        )
        .cogroup(
            group_by_block(
                candidates,
                replicate_sql.format(num_query_blocks),
                hash_sql.format(num_candidate_blocks),
            )
        )
        .applyInArrow(
            lambda query_block, candidate_block: _search_block(
                query_block, candidate_block, k
            ),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = block_top_k.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).withColumn("width", size("embedding"))


class QuantisedVectors(NamedTuple):
    """Vectors with their int8 `codes`, `scales`, dequantised squared `norms` and `errors`."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray


def quantise(ids: np.ndarray, vectors: np.ndarray) -> QuantisedVectors:
    """Quantise each vector to 255 symmetric levels, scaled by its largest absolute component."""
    scales = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    dequantised = codes * scales[:, None]
    squared_norms = np.square(dequantised).sum(axis=1)
    errors = np.linalg.norm(vectors - dequantised, axis=1) + _TOLERANCE * np.sqrt(
        squared_norms
    )
    return QuantisedVectors(ids, vectors, codes, scales, squared_norms, errors)


def compute_distance_bounds(
    queries: QuantisedVectors, candidates: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Compute lower and upper bounds on all pairwise distances from the int8 dot products."""
    # BLAS has no integer matrix multiply, but these integer sums are exact in floating point.
    exact_dtype = (
        np.float32 if queries.codes.shape[1] * 127**2 < 1 << 24 else np.float64
    )
    dot_products = (
        queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
    )
    cross_terms = dot_products * (-2 * queries.scales[:, None]) * candidates.scales
    distances = np.sqrt(
        np.maximum(cross_terms + queries.norms[:, None] + candidates.norms, 0)
    )
    errors = queries.errors[:, None] + candidates.errors
    return distances - errors, distances + errors


def _quantise_tiles(block: pa.Table, tile_size: int) -> list[QuantisedVectors]:
    batches = (
        block.sort_by("vec_id").combine_chunks().to_batches(max_chunksize=tile_size)
    )
    return [
        quantise(
            batch["vec_id"].to_numpy(),
            batch["embedding"]
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(len(batch), -1),
        )
        for batch in batches
        if len(batch)
    ]


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find each query's `k` nearest neighbours within one block of candidates."""
    heaps: dict[int, list] = {
        query_id: [] for query_id in queries["vec_id"].to_pylist()
    }
    candidate_tiles = _quantise_tiles(candidates, CANDIDATE_TILE)
    for query_tile in _quantise_tiles(queries, QUERY_TILE):
        for candidate_tile in candidate_tiles:
            lower, upper = compute_distance_bounds(query_tile, candidate_tile)
            non_self_mask = query_tile.ids[:, None] != candidate_tile.ids
            upper[~non_self_mask] = np.inf
            upper[:, 1:][:, candidate_tile.ids[1:] == candidate_tile.ids[:-1]] = np.inf
            for row, query_id in enumerate(query_tile.ids.tolist()):
                heap = heaps[query_id]
                cutoff = -heap[0][0] if len(heap) == k else _kth_smallest(upper[row], k)
                shortlist = np.flatnonzero(non_self_mask[row] & ~(lower[row] > cutoff))
                diffs = candidate_tile.vectors[shortlist] - query_tile.vectors[row]
                _update_top_k(
                    heap,
                    np.sqrt(np.square(diffs).sum(axis=1)),
                    candidate_tile.ids[shortlist],
                    k,
                )
    results = [
        (query_id, -neg_id, -neg_dist)
        for query_id, heap in heaps.items()
        for neg_dist, neg_id in heap
    ]
    schema = pa.struct(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(results, schema))


def _kth_smallest(values: np.ndarray, k: int) -> float:
    return np.partition(values, k - 1)[k - 1] if len(values) >= k else np.inf


def _update_top_k(
    heap: list[tuple[float, int]], distances: np.ndarray, ids: np.ndarray, k: int
) -> None:
    """Keep the `k` nearest distinct ids in `heap`, negating entries so the root is the farthest."""
    for index in np.lexsort((ids, distances)):
        entry = (-float(distances[index]), -int(ids[index]))
        if len(heap) == k and entry <= heap[0]:
            return
        duplicate_index = next(
            (i for i, item in enumerate(heap) if item[1] == entry[1]), None
        )
        if duplicate_index is not None:
            heap[duplicate_index] = max(heap[duplicate_index], entry)
            heapq.heapify(heap)
        elif len(heap) < k:
            heapq.heappush(heap, entry)
        else:
            heapq.heapreplace(heap, entry)
