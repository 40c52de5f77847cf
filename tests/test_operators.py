"""Compare the skew-safe operators with brute-force results on inputs spanning many blocks."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

import pytest

from tests import building
from tests.comparing import to_sorted_rows
from varloom.analysis import tumors
from varloom.operators import cooccurrence, intervals, ordering
from varloom.operators.components import connected_components
from varloom.operators.partitioning import salted_join
from varloom.operators.set_similarity import SetSimilarityIndex


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def like_a_cluster(configured):
    """Disable partition coalescing and automatic broadcast joins to mimic plans for large data."""
    configured(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


def test_running_aggregates_carry_across_blocks(spark, rng, like_a_cluster):
    groups = {
        key: [
            (pos, rng.randint(-50, 50))
            for pos in sorted(rng.sample(range(-200, 900), size))
        ]
        for key, size in (("hot", 300), ("small", 5), ("single", 1))
    }
    rows = [(key, *row) for key in groups for row in groups[key]]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, pos long, value long"
    )
    window_kwargs = {
        "keys": ["key"],
        "blocks": ["shiftright(pos, 5)"],
        "order": ["pos"],
    }
    df = ordering.number_rows(df, name="no", **window_kwargs)
    df = ordering.running_sum(df, "value", name="total", **window_kwargs)
    df = ordering.previous_max(df, "value", name="highest", **window_kwargs)
    expected = []
    for key, group in sorted(groups.items()):
        values = [value for _, value in group]
        running_aggregates = zip(
            group, accumulate(values), [None, *accumulate(values, max)]
        )
        expected += [
            (key, *row, row_number, *aggs)
            for row_number, (row, *aggs) in enumerate(running_aggregates, 1)
        ]
    assert to_sorted_rows(df) == expected


def random_intervals(rng, count, lengths):
    starts = (
        rng.choice([-40, 1000, 262_120]) + rng.randint(0, 60) for _ in range(count)
    )
    return [
        (rng.choice("ab"), interval_id, start, start + rng.choice(lengths))
        for interval_id, start in enumerate(starts)
    ]


INTERVAL_SCHEMA = "key string, no long, start_pos long, end_pos long"


def test_coverage_includes_each_position_exactly_once(spark, rng):
    rows = random_intervals(rng, 60, [0, 1, 3, 8, 1100])
    segments = intervals.compute_coverage(
        spark.createDataFrame(rows, INTERVAL_SCHEMA), ["key"]
    ).collect()
    actual = Counter(
        (key, pos) for key, start, end in segments for pos in range(start, end + 1)
    )
    assert actual == Counter(
        {(key, pos) for key, _, lo, hi in rows for pos in range(lo, hi + 1)}
    )


def test_range_join_with_intervals_of_any_length(spark, rng, like_a_cluster):
    targets = random_intervals(rng, 80, [0, 5, 2000, 70_000, 10**7, 2**61])
    probes = random_intervals(rng, 80, [0, 0, 30, 2500])
    joined = intervals.range_join(
        spark.createDataFrame(probes, "key string, probe long, lo long, hi long"),
        spark.createDataFrame(targets, INTERVAL_SCHEMA),
        ["key"],
        "lo",
        "hi",
    )
    assert to_sorted_rows(joined.select("probe", "no")) == [
        (probe_id, target_id)
        for probe_key, probe_id, lo, hi in probes
        for target_key, target_id, start, end in targets
        if probe_key == target_key and lo <= end and start <= hi
    ]


def test_each_overlap_is_found_once(spark, rng):
    rows = random_intervals(rng, 70, [0, 5, 30, 10**6])
    actual = intervals.find_overlapping_pairs(
        spark.createDataFrame(rows, INTERVAL_SCHEMA), ["key"], "no"
    )
    candidate_pairs = [
        (a[0], a[1], b[1], min(a[3], b[3]) - max(a[2], b[2]) + 1)
        for a, b in combinations(rows, 2)
        if a[0] == b[0]
    ]
    assert to_sorted_rows(actual) == sorted(
        row for row in candidate_pairs if row[3] > 0
    )


def test_salted_join_matches_inner_join(spark, like_a_cluster):
    left = spark.range(60).selectExpr("least(id % 6, 2) AS key", "id AS a")
    right = spark.range(50).selectExpr("greatest(id % 4, 2) AS key", "id % 40 AS b")
    assert to_sorted_rows(salted_join(left, right, ["key"], 5)) == to_sorted_rows(
        left.join(right, "key")
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark, like_a_cluster):
    edges = [(f"chain-{n:04}", f"chain-{n + 1:04}") for n in range(600)]
    edges += [("hub-0", f"hub-{n}") for n in range(300)]
    edges += [(f"ring-{n}", f"ring-{(n + 1) % 7}") for n in range(7)]
    assignments = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect()
    assert len(assignments) == 601 + 300 + 7
    assert len({component for _, component in assignments}) == 3
    assert all(
        node.split("-")[0] == component.split("-")[0] for node, component in assignments
    )


@pytest.fixture
def sets(rng):
    """Generate small sets with skewed item frequencies, including duplicates and near-duplicates."""
    weights = [1 / (rank + 1) for rank in range(40)]
    skewed_sets = [
        set(rng.choices(range(40), weights, k=rng.randint(1, 12))) for _ in range(120)
    ]
    near_duplicates = [
        set(rng.sample(range(100, 112), rng.randint(4, 11))) for _ in range(40)
    ]
    return {
        f"s{n:03}": items
        for n, items in enumerate(skewed_sets + near_duplicates + skewed_sets[:1] * 4)
    }


def build_similarity_index(spark, sets, threshold):
    members = [(set_id, item) for set_id, items in sets.items() for item in items]
    return SetSimilarityIndex(
        spark.createDataFrame(members, ["set_id", "item"]), ["item"], threshold
    )


def brute_force_similar_pairs(sets, threshold):
    return [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(1, 2), Fraction(1)])
def test_similar_pairs_match_brute_force(spark, sets, threshold):
    assert to_sorted_rows(
        build_similarity_index(spark, sets, threshold).pairs()
    ) == brute_force_similar_pairs(sets, threshold)


def test_large_bucket_representatives_preserve_similarity_groups(spark, sets):
    threshold = Fraction(2, 3)
    expected = {set_id: frozenset([set_id]) for set_id in sets}
    for a, b, *_ in brute_force_similar_pairs(sets, threshold):
        expected |= dict.fromkeys(expected[a] | expected[b], expected[a] | expected[b])
    assignments = dict(
        to_sorted_rows(build_similarity_index(spark, sets, threshold).groups(crowd=3))
    )
    assert {
        a: {b for b in assignments if assignments[b] == assignments[a]}
        for a in assignments
    } == expected


@pytest.fixture
def baskets(rng):
    items = [f"i{n:02}" for n in range(14)]
    random_baskets = {
        f"b{n}": set(rng.sample(items, rng.randint(1, 7))) for n in range(150)
    }
    return {**random_baskets, "loner": {"alone"}, "everything": set(items)}


def make_basket_items_df(spark, baskets):
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    return spark.createDataFrame(rows, "basket string, item string")


def test_pair_counts_across_tiles_and_blocks(spark, baskets):
    basket_items = make_basket_items_df(spark, baskets)
    frequent_items = cooccurrence.find_frequent_items(basket_items, 1)
    counts = cooccurrence.count_pairs(
        basket_items, frequent_items, len(baskets), tile_items=4, block_baskets=40
    )
    assert to_sorted_rows(counts.select("item_a", "item_b", "together")) == [
        (a, b, sum({a, b} <= basket for basket in baskets.values()))
        for a, b in combinations(sorted(set().union(*baskets.values())), 2)
    ]


def test_frequent_itemsets_match_brute_force(spark, baskets):
    support_counts = Counter(
        itemset
        for basket in baskets.values()
        for size in (2, 3, 4)
        for itemset in combinations(sorted(basket), size)
    )
    expected = sorted(
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 5
    )
    assert {len(itemset) for itemset, _ in expected} == {2, 3, 4}
    actual = cooccurrence.find_frequent_itemsets(
        make_basket_items_df(spark, baskets), len(baskets), 5, 4
    )
    assert to_sorted_rows(actual) == expected


@pytest.mark.parametrize("block_size", [7, 10, 64])
def test_mutation_clusters_do_not_depend_on_block_size(spark, rng, block_size):
    positions = sorted(rng.sample(range(-300, 900), 200))
    clusters = [[positions[0]]]
    for pos in positions[1:]:
        if pos - clusters[-1][-1] > 10:
            clusters.append([])
        clusters[-1].append(pos)
    variants = building.variants(spark, [{"pos": pos} for pos in positions])
    assert to_sorted_rows(
        tumors.find_mutation_clusters(variants, 10, 4, block_size)
    ) == [
        ("S", "1", cluster[0], cluster[-1], len(cluster))
        for cluster in clusters
        if len(cluster) >= 4
    ]
