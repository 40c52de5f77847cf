"""Partitioning and join helpers for balancing tasks and mitigating data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

FILTER_SLOTS = 1 << 22
"""Maximum number of hash buckets that `prefilter_by_keys` broadcasts, regardless of input size."""


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a freshly read table by `keys` if it is too small to use all cores.

    A few highly compressed files, possibly with one row group each, can hold a lot of text to
    parse. Larger inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > 2 * num_cores or len(df.inputFiles()) >= num_cores:
        return df
    return df.repartition(num_cores, *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, defaulting to one per core if unset."""
    sc = spark.sparkContext
    # With dynamic allocation, a cluster has very few cores at planning time, so apply a minimum.
    min_partitions = 1 if sc.master.startswith("local") else 200
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or max(sc.defaultParallelism, min_partitions)
    )


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce small but costly partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys may be in `keys_df`, without shuffling `df`.

    Keys are compared by hash bucket, so every matching row is kept. False positives increase with
    the number of keys in `keys_df`, so an exact join must follow.
    """
    bucket = pmod(xxhash64(*keys), lit(FILTER_SLOTS))
    key_buckets = keys_df.select(bucket.alias("_slot")).distinct()
    return df.join(broadcast(key_buckets), bucket == col("_slot"), "left_semi")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    by: Sequence[str],
    how: str = "inner",
    salts: int = 8,
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table with few rows per key, using salted join keys.

    Each lookup row is replicated `salts` times, and a hash of the `by` columns assigns each input
    row to one replica. Salting also lets AQE split partitions that are still too large: Spark does
    that only if both sides come directly from a shuffle and no downstream step requires
    partitioning by the join keys.
    """
    salted = df.selectExpr("*", f"pmod(xxhash64({', '.join(by)}), {salts:d}) AS _salt")
    # Unlike `explode`, `unpivot` is reflected in the size estimate used to choose a broadcast join.
    salt_cols = [expr(f"{salt}L AS _salt{salt}") for salt in range(salts)]
    replicated = lookup_df.unpivot(lookup_df.columns, salt_cols, "_copy", "_salt").drop(
        "_copy"
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    rows_per_salt: int = 256,
) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on both sides.

    AQE skew handling uses input sizes, so it cannot detect a key with a large join output. This
    splits each key's right rows into salt buckets of about `rows_per_salt` rows and replicates the
    left rows for each bucket, so buckets can be joined in separate tasks. Rare keys use one bucket.
    """
    salt_counts = right.groupBy(*join_keys).agg(
        expr(f"ceil(count(*) / {rows_per_salt:d}) AS _slices")
    )
    hot_keys = salt_counts.filter("_slices > 1")

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_counts = salted_lookup(df, hot_keys, join_keys, by=df.columns, how="left")
        return with_counts.selectExpr(*df.columns, f"{salt_expr} AS _slice")

    salted = with_salt(
        right, f"pmod(xxhash64({', '.join(right.columns)}), nvl(_slices, 1))"
    )
    replicated = with_salt(left, "explode(sequence(0L, nvl(_slices, 1) - 1))")
    return (
        repartition_without_coalescing(replicated, *join_keys, "_slice")
        .join(salted, [*join_keys, "_slice"])
        .drop("_slice")
    )
