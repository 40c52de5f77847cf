"""Bounded-size sketches and summaries of the variant collection."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from varloom.schemas import SITE_KEY

_SITE_HASH = f"xxhash64({', '.join(SITE_KEY)})"


def build_gene_summaries(variants: DataFrame, precision: int = 13) -> DataFrame:
    """Build per-gene row counts and HyperLogLog sketches of sites and samples.

    A sketch has at most `2 ** precision` registers; the default gives about 1% error. Summaries
    from separate imports can be stored together and merged by `estimate_gene_counts`.
    """
    genes = variants.selectExpr(
        "sample_id",
        f"{_SITE_HASH} AS site",
        "explode(array_distinct(ann.gene)) AS gene",
    )
    return (
        genes.filter("gene IS NOT NULL")
        .groupBy("gene")
        .agg(
            count("*").alias("variant_count"),
            hll_sketch_agg("site", precision).alias("sites"),
            hll_sketch_agg(xxhash64("sample_id"), precision).alias("samples"),
        )
    )


def estimate_gene_counts(summaries: DataFrame) -> DataFrame:
    """Merge any number of gene summaries into estimates of distinct sites and samples."""
    return summaries.groupBy("gene").agg(
        F.sum("variant_count").alias("variant_count"),
        hll_sketch_estimate(hll_union_agg("sites", True)).alias("site_estimate"),
        hll_sketch_estimate(hll_union_agg("samples", True)).alias("sample_estimate"),
    )


def find_frequent_sites(
    variants: DataFrame, min_support: Fraction = Fraction(5, 10_000)
) -> DataFrame:
    """Find sites that account for at least `min_support` of all rows, without counting every site.

    The first pass counts rows in a fixed number of hash buckets. A frequent site always hashes to
    a frequent bucket, and at most `1 / min_support` buckets are frequent, so they are safe to
    broadcast. The second pass counts only the sites in those buckets (Fang et al., "Computing
    iceberg queries efficiently"), so there are no false negatives and the counts are exact.
    """
    total_rows = variants.count()
    is_frequent = f"row_estimate >= {math.ceil(min_support * total_rows)}"
    num_buckets = math.ceil(64 / min_support)
    bucketed = variants.selectExpr(
        *SITE_KEY, f"pmod({_SITE_HASH}, {num_buckets}) AS bucket"
    )
    frequent_buckets = (
        bucketed.groupBy("bucket")
        .agg(count("*").alias("row_estimate"))
        .filter(is_frequent)
    )
    return (
        bucketed.join(broadcast(frequent_buckets), "bucket", "left_semi")
        .groupBy(*SITE_KEY)
        .agg(count("*").alias("row_estimate"))
        .filter(is_frequent)
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )
