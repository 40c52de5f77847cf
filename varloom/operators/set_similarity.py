"""Exact Jaccard similarity joins that avoid an all-pairs comparison.

*Members* are rows with a `set_id` and the item columns. Two sets are *similar* if their Jaccard
similarity (intersection size over union size) is at least the threshold.

Identical sets are deduplicated first, so many duplicates cost no more than one set. Candidate
pairs then come from prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate
detection"): with items sorted by ascending frequency, two sets can only be similar if their
prefixes share an item. Very frequent items sort last and so generate no candidates, but they still
count in full when candidates are verified.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from varloom.operators.components import connected_components
from varloom.operators.partitioning import salted_join, salted_lookup
from varloom.sources.workspace import materialize

_PAIR_COLUMNS = ("set_a", "set_b", "size_a", "size_b")


class SetSimilarityIndex:
    """Index for finding similar sets. Building it materializes four tables."""

    def __init__(
        self, members: DataFrame, item_cols: Sequence[str], threshold: Fraction
    ):
        self._items = list(item_cols)
        self._threshold = threshold
        members = materialize(
            members.select("set_id", *item_cols).distinct(), "set-members"
        )
        self._copies = materialize(self._find_copies(members), "equal-sets")
        self._postings = materialize(self._find_shared_items(members), "shared-items")
        self._prefixes = materialize(self._find_prefixes(), "prefixes")

    def pairs(self) -> DataFrame:
        """Return each similar pair (`set_a < set_b`) with its `shared` count and `similarity`."""
        edges = self._verify(
            self._candidates(self._prefixes.withColumn("settled", lit(False)))
        )
        self_pairs = self._copies.filter("set_id <> representative").selectExpr(
            "representative AS set_a",
            "representative AS set_b",
            "size AS shared",
            "1D similarity",
        )
        left = edges.unionByName(self_pairs.distinct()).join(
            self._copies.selectExpr("representative AS set_a", "set_id AS a"), "set_a"
        )
        right = self._copies.selectExpr("representative AS set_b", "set_id AS b")
        return (
            salted_join(left, right, ["set_b"])
            .filter("set_a <> set_b OR a < b")
            .selectExpr(
                "least(a, b) AS set_a",
                "greatest(a, b) AS set_b",
                "shared",
                "similarity",
            )
        )

    def groups(self, crowd: int = 256) -> DataFrame:
        """Return each `set_id` with its connected `component` in the similarity graph.

        Only enough edges to connect each component are needed. When more than `crowd` sets share a
        prefix item, as near-duplicates do, each is first compared with a single leader. Two sets
        that are both similar to the leader are already connected, so their comparison is skipped.
        """
        leaders = (
            self._prefixes.groupBy(*self._items)
            .agg(
                count("*").alias("sets"),
                expr("min_by(struct(set_id, size), xxhash64(set_id)) AS leader"),
            )
            .filter(col("sets") > crowd)
            .selectExpr(*self._items, "leader.set_id AS set_a", "leader.size AS size_a")
        )
        if leaders.isEmpty():
            prefixes = self._prefixes.withColumn("settled", lit(False))
            edges = self._verify(self._candidates(prefixes))
        else:
            edges = self._links_through(leaders)
        components = connected_components(edges.selectExpr("set_a AS a", "set_b AS b"))
        nodes = self._copies.selectExpr("set_id", "representative AS node")
        labeled_nodes = salted_lookup(
            nodes, components, ["node"], by=["set_id"], how="left"
        )
        return labeled_nodes.selectExpr(
            "set_id", "coalesce(component, node) AS component"
        )

    def _links_through(self, leaders: DataFrame) -> DataFrame:
        with_leader = salted_lookup(
            self._prefixes, leaders, self._items, by=["set_id"], how="left"
        )
        with_leader = with_leader.selectExpr("*", "set_id AS set_b", "size AS size_b")
        leader_candidates = (
            with_leader.filter("set_a <> set_b").select(*_PAIR_COLUMNS).distinct()
        )
        leader_edges = materialize(self._verify(leader_candidates), "leader-links")
        flagged = with_leader.join(leader_edges, ["set_a", "set_b"], "left").selectExpr(
            *self._prefixes.columns, "shared IS NOT NULL OR set_a <=> set_b AS settled"
        )
        return leader_edges.union(
            self._verify(self._candidates(materialize(flagged, "prefixes")))
        )

    def _enough(self, overlap: str, total_size: str) -> str:
        """Build a SQL predicate that tests the threshold given two sets' overlap and total size."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            f"{numerator + denominator} * ({overlap}) >= {numerator} * ({total_size})"
        )

    def _find_copies(self, members: DataFrame) -> DataFrame:
        """Return each set's `size` and `representative` (lowest id per 128-bit fingerprint)."""
        items_sql = ", ".join(self._items)
        fingerprint_cols = ["size", "high", "low"]
        fingerprints = members.groupBy("set_id").agg(
            count("*").alias("size"),
            expr(f"bit_xor(xxhash64(1, {items_sql})) AS high"),
            expr(f"bit_xor(xxhash64(2, {items_sql})) AS low"),
        )
        min_ids = fingerprints.groupBy(*fingerprint_cols).agg(
            F.min("set_id").alias("representative")
        )
        with_representative = salted_lookup(
            fingerprints, min_ids, fingerprint_cols, by=["set_id"]
        )
        return with_representative.select("set_id", "size", "representative")

    def _find_shared_items(self, members: DataFrame) -> DataFrame:
        """Return postings for items in more than one representative set, with their `frequency`."""
        representatives = self._copies.filter("set_id = representative").select(
            "set_id", "size"
        )
        postings = salted_lookup(members, representatives, ["set_id"], by=self._items)
        item_counts = postings.groupBy(*self._items).agg(count("*").alias("frequency"))
        return salted_lookup(
            postings,
            item_counts.filter("frequency > 1"),
            self._items,
            by=["set_id"],
            salts=2,
        )

    def _find_prefixes(self) -> DataFrame:
        """Return each set's prefix: the shared items rare enough to generate candidate pairs.

        Items of equal frequency form a tier of `n` items, so the window runs over a set's few
        distinct frequencies instead of all its items. `rest` counts the items in this and all more
        frequent tiers: an upper bound on the overlap with another set if their rarest shared item
        is in this tier.
        """
        tier_keys = ["set_id", "size", "frequency"]
        prefix_tiers = (
            self._postings.groupBy(*tier_keys)
            .agg(count("*").alias("n"))
            .selectExpr(
                "*", "sum(n) OVER (PARTITION BY set_id ORDER BY frequency DESC) AS rest"
            )
            .filter(self._enough("rest", "size + rest"))
        )
        return salted_lookup(
            self._postings, prefix_tiers, tier_keys, by=self._items, salts=2
        )

    def _candidates(self, prefixes: DataFrame) -> DataFrame:
        """Generate candidate pairs (larger `set_a`, smaller `set_b`), unless both are `settled`."""

        def build_join_side(
            df: DataFrame, suffix: str, join_key_expr: str
        ) -> DataFrame:
            return df.selectExpr(
                *self._items,
                f"{join_key_expr} AS lane",
                f"set_id AS set_{suffix}",
                f"size AS size_{suffix}",
                f"rest AS rest_{suffix}",
                f"rest - n AS later_{suffix}",
            )

        larger = build_join_side(
            prefixes, "a", "explode(IF(settled, array(false), array(false, true)))"
        )
        smaller = build_join_side(
            prefixes.filter(self._enough("rest", "2 * size")), "b", "settled"
        )
        return (
            salted_join(larger, smaller, [*self._items, "lane"])
            .filter("size_b < size_a OR (size_b = size_a AND set_b < set_a)")
            .filter(self._enough("least(rest_a, rest_b)", "size_a + size_b"))
            .groupBy(*_PAIR_COLUMNS)
            .agg(expr("count(*) + min(least(later_a, later_b)) AS at_most"))
            .filter(self._enough("at_most", "size_a + size_b"))
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Keep candidates that meet the threshold, counting the `set_b` items found in `set_a`."""
        items_a, items_b = (
            self._postings.selectExpr(f"set_id AS {name}", *self._items)
            for name in _PAIR_COLUMNS[:2]
        )
        similarity_expr = "shared / (size_a + size_b - shared) AS similarity"
        return (
            salted_join(candidates, items_b, ["set_b"])
            .join(items_a, items_a.columns)
            .groupBy(*_PAIR_COLUMNS)
            .agg(count("*").alias("shared"))
            .filter(self._enough("shared", "size_a + size_b"))
            .selectExpr("set_a", "set_b", "shared", similarity_expr)
        )
