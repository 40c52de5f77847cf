"""Test approximate queries and random sampling against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests import building
from tests.comparing import fetch_sql_rows, fetch_ground_truth, to_sorted_rows
from varloom.analysis import quality, tumors
from varloom.jobs.upkeep import extend_gene_summaries
from varloom.plans.estimates import queries


@pytest.fixture(params=["odd_tables", "large_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_gene_counts_are_within_tolerance(spark, tables):
    expected = fetch_ground_truth(tables, "exact_gene_counts")
    actual = to_sorted_rows(queries.approx_gene_site_counts(spark, tables))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for estimate, exact in zip(actual, expected):
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=1)


def test_merges_gene_summaries_across_imports(spark, tmp_path):
    def make_variants_df(sample_id, positions):
        row = {"sample_id": sample_id, "ann": [{"gene": "A"}] * 2}
        return building.variants(spark, [{**row, "pos": pos} for pos in positions])

    extend_gene_summaries(make_variants_df("S1", range(20_000)), str(tmp_path))
    merged_df = extend_gene_summaries(
        make_variants_df("S2", range(10_000, 30_000)), str(tmp_path)
    )
    assert to_sorted_rows(merged_df) == [
        ("A", 40_000, pytest.approx(30_000, rel=0.05), 2)
    ]
    assert (
        max(len(row.sites) for row in spark.read.parquet(str(tmp_path)).collect())
        < 10_000
    )


def test_percentiles_are_within_rank_error(spark, tables):
    groups = fetch_ground_truth(tables, "sorted_lengths")
    lengths = {
        (source, feature_type): values for source, feature_type, values in groups
    }
    actual = to_sorted_rows(queries.approx_length_quantiles(spark, tables))
    assert [row[:3] for row in actual] == [
        (*key, p) for key in lengths for p in (1, 25, 50, 75, 99)
    ]
    for source, feature_type, percentile, count, length in actual:
        values = lengths[source, feature_type]
        min_rank = bisect_left(values, length) + 1
        max_rank = bisect_right(values, length)
        tolerance = 0.002 * count + 1
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_approx_related_samples_are_within_tolerance(spark, tables):
    expected = {
        (a, b): similarity
        for a, b, _, similarity in fetch_sql_rows(tables, "SELECT * FROM sample_pairs")
    }
    actual = {
        row[:2]: row[2]
        for row in to_sorted_rows(queries.approx_related_samples(spark, tables))
    }
    assert {
        pair for pair, similarity in expected.items() if similarity >= 0.4
    } <= actual.keys()
    assert actual == pytest.approx({pair: expected[pair] for pair in actual}, abs=0.1)


def test_estimates_similarity_for_small_large_and_identical_samples(spark):
    spans = {
        "a": range(0, 20_000),
        "a-copy": range(0, 20_000),
        "a-part": range(0, 9000),
        "a-far": range(18_000, 38_000),
        "b": range(50_000, 51_000),
        "b-grown": range(50_000, 52_000),
        "c": range(60_000, 60_001),
        "c-copy": range(60_000, 60_001),
        "d": range(70_000, 70_001),
    }
    rows = [
        {"sample_id": sample_id, "pos": pos}
        for sample_id, span in spans.items()
        for pos in span
    ]
    actual = to_sorted_rows(
        tumors.estimate_similar_samples(building.variants(spark, rows))
    )
    expected = {
        ("a", "a-copy"): 1,
        ("a", "a-part"): 0.45,
        ("a-copy", "a-part"): 0.45,
        ("b", "b-grown"): 0.5,
        ("c", "c-copy"): 1,
    }
    assert {(a, b): similarity for a, b, similarity in actual} == pytest.approx(
        expected, abs=0.06
    )


def test_stratified_sample_is_balanced_and_deterministic(spark, tables):
    strata = fetch_ground_truth(tables, "strata")
    actual = to_sorted_rows(queries.review_sample(spark, tables))
    sampled_by_stratum = defaultdict(list)
    for variant_id, impact, consensus, stratum_size, weight in actual:
        sampled_by_stratum[impact, consensus, stratum_size, weight].append(variant_id)
    assert len(sampled_by_stratum) == len(strata)
    for impact, consensus, ids in strata:
        sampled_ids = sampled_by_stratum[
            impact, consensus, len(ids), len(ids) / min(len(ids), 50)
        ]
        assert len(set(sampled_ids) & set(ids)) == len(sampled_ids) == min(len(ids), 50)
        if len(ids) >= 200:
            assert (
                10
                <= sum(sampled_id < ids[len(ids) // 2] for sampled_id in sampled_ids)
                <= 40
            )
    repartitioned_df = spark.read.parquet(
        f"{tables}/somatic_variants.parquet"
    ).repartition(5, "pos")
    assert to_sorted_rows(quality.draw_stratified_sample(repartitioned_df)) == actual
