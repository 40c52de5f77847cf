"""Approximate Jaccard similarity joins using MinHash signatures and LSH banding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from varloom.operators.partitioning import salted_join, salted_lookup
from varloom.sources.workspace import materialize

# Number of MinHash values computed per chunk, kept small enough for Spark code generation.
_SIGNATURE_CHUNK_SIZE = 48


def find_similar_pairs(
    members: DataFrame,
    item_cols: Sequence[str],
    threshold: float,
    bands: int = 160,
    rows_per_band: int = 3,
) -> DataFrame:
    """Return pairs `set_a < set_b` whose estimated `similarity` is at least `threshold`.

    Every `set_id`, regardless of size, gets `bands * rows_per_band` MinHash values over all its
    items. Sets that match on an entire band become candidates, so a pair with similarity s is
    missed with probability `(1 - s ** rows_per_band) ** bands`. Identical sets always match and
    are deduplicated during candidate generation.
    """
    signatures = materialize(
        _compute_signatures(members, item_cols, bands * rows_per_band), "signatures"
    )
    unique_signatures = signatures.select("digest", "signature").dropDuplicates(
        ["digest"]
    )
    band_hash = (
        f"xxhash64(slice(signature, band * {rows_per_band} + 1, {rows_per_band}))"
    )
    bucket_keys = f"transform(sequence(0, {bands - 1}), band -> {band_hash})"
    buckets = materialize(
        unique_signatures.selectExpr("digest", f"explode({bucket_keys}) AS bucket"),
        "buckets",
    )
    collisions = salted_join(
        buckets.toDF("a", "bucket"), buckets.toDF("b", "bucket"), ["bucket"]
    )
    candidates = collisions.filter("a <= b").select("a", "b").distinct()

    def alias_signatures(side: str) -> DataFrame:
        return signatures.selectExpr(
            f"digest {side}", f"set_id id_{side}", f"signature min_{side}"
        )

    left = salted_lookup(candidates, alias_signatures("a"), ["a"], by=["b"], salts=2)
    match_count = "size(array_remove(zip_with(min_a, min_b, (x, y) -> x = y), false))"
    return (
        salted_join(left, alias_signatures("b"), ["b"])
        .filter("a <> b OR id_a < id_b")
        .selectExpr(
            "least(id_a, id_b) AS set_a",
            "greatest(id_a, id_b) AS set_b",
            f"{match_count} / size(min_b) AS similarity",
        )
        .filter(col("similarity") >= threshold)
    )


def _compute_signatures(
    members: DataFrame, item_cols: Sequence[str], num_hashes: int
) -> DataFrame:
    """Compute each set's MinHash `signature` and a `digest` of that signature."""
    hashed = members.selectExpr(
        "set_id",
        *item_cols,
        f"explode(sequence(0, {(num_hashes - 1) // _SIGNATURE_CHUNK_SIZE})) AS part",
    ).selectExpr("set_id", "part", f"xxhash64(part, {', '.join(item_cols)}) AS item")
    min_hashes = ", ".join(
        f"min(xxhash64({seed}, item))" for seed in range(_SIGNATURE_CHUNK_SIZE)
    )
    chunks = hashed.groupBy("set_id", "part").agg(
        expr(f"array({min_hashes}) AS minima")
    )
    signature_expr = f"slice(flatten(sort_array(collect_list((part, minima))).minima), 1, {num_hashes})"
    signatures = chunks.groupBy("set_id").agg(expr(f"{signature_expr} AS signature"))
    return signatures.withColumn("digest", xxhash64("signature"))
