"""Model tests: held-out accuracy, label leakage, simulated effects and degenerate input."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from tests import building
from tests.building import BASE_TIMESTAMP
from tests.comparing import fetch_sql_rows, fetch_ground_truth, to_sorted_rows
from varloom.models import selection, signatures, subtypes, variant_scores
from varloom.models.regression import LinearModel
from varloom.plans.estimates import queries


def area_under_roc(scored: pd.DataFrame) -> float:
    labelled = scored.dropna(subset="label")
    ranks = labelled.probability.rank()
    is_positive = labelled.label == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def make_assay_labels(spark, outcomes, assay="resequencing"):
    rows = [
        {
            "variant_id": variant_id,
            "assay": assay,
            "outcome": outcome,
            "reported_at": BASE_TIMESTAMP,
        }
        for variant_id, outcome in enumerate(outcomes, 1)
    ]
    return building.make_table(spark, "assay_labels", rows)


@pytest.fixture(params=["sample_tables", "large_tables"])
def labelled_tables(request):
    return request.getfixturevalue(request.param)


def test_call_confidence_on_held_out_samples(spark, labelled_tables):
    scored = queries.call_confidence_model(spark, labelled_tables).toPandas()
    labelled = scored.dropna(subset="label")
    assert area_under_roc(scored) >= 0.85
    assert labelled.probability.mean() == pytest.approx(labelled.label.mean(), abs=0.02)


def test_splice_damage_on_held_out_sites(spark, large_tables):
    assert (
        area_under_roc(queries.splice_damage_model(spark, large_tables).toPandas())
        >= 0.75
    )


def test_imputed_damage_on_held_out_sites(spark, labelled_tables):
    sites = queries.damage_score_imputation(spark, labelled_tables).toPandas().dropna()
    assert (
        math.sqrt(((sites.predicted - sites.observed) ** 2).mean())
        <= 0.6 * sites.observed.std()
    )


def test_edge_case_rows_have_expected_labels_and_valid_probabilities(spark, odd_tables):
    call_scores = to_sorted_rows(queries.call_confidence_model(spark, odd_tables))
    assert [row[:-1] for row in call_scores] == fetch_ground_truth(
        odd_tables, "resequencing_labels"
    )
    splice_scores = to_sorted_rows(queries.splice_damage_model(spark, odd_tables))
    assert [row[:-1] for row in splice_scores] == fetch_ground_truth(
        odd_tables, "splicing_labels"
    )
    assert all(0 <= row[-1] <= 1 for row in call_scores + splice_scores)


def test_edge_case_sites_have_finite_damage_scores(spark, odd_tables):
    sites = to_sorted_rows(queries.damage_score_imputation(spark, odd_tables))
    assert [row[:-1] for row in sites] == fetch_ground_truth(
        odd_tables, "observed_damage"
    )
    assert all(math.isfinite(row[-1]) for row in sites)


@pytest.fixture
def read_counts(spark):
    rows = [
        {"sample_id": f"S{n % 12}", "gen1_ad0": 30, "gen1_ad1": n % 25}
        for n in range(240)
    ]
    return building.variants(spark, rows)


def test_sample_labels_do_not_leak_into_own_scores(spark, read_counts):
    outcomes = [int(n % 25 > 8) for n in range(240)]
    flipped_outcomes = [
        1 - outcome if n % 12 == 0 else outcome for n, outcome in enumerate(outcomes)
    ]
    baseline_scores, flipped_scores = (
        [
            row[-1]
            for row in to_sorted_rows(
                variant_scores.fit_call_confidence(read_counts, labels).scored
            )
        ]
        for labels in (
            make_assay_labels(spark, outcomes),
            make_assay_labels(spark, flipped_outcomes),
        )
    )
    assert flipped_scores[::12] == pytest.approx(baseline_scores[::12])
    assert flipped_scores != pytest.approx(baseline_scores)


def test_single_class_labels_yield_uninformative_predictions(spark, read_counts):
    fit = variant_scores.fit_call_confidence(
        read_counts, make_assay_labels(spark, [1] * 100)
    )
    assert {row.prediction for row in fit.scored.collect()} == {0.5}


def test_saved_model_scores_new_variants(spark, read_counts, tmp_path):
    outcomes = [int(n % 25 > 8 or n % 7 == 0) for n in range(240)]
    fit = variant_scores.fit_call_confidence(
        read_counts, make_assay_labels(spark, outcomes)
    )
    fit.save(str(tmp_path))
    new_variants = building.variants(
        spark, [{"gen1_ad0": 30, "gen1_ad1": alt_depth} for alt_depth in (1, 24)]
    )
    low_support, high_support = (
        LinearModel.load(spark, str(tmp_path / "model")).score(new_variants).collect()
    )
    assert low_support.prediction < 0.2 < 0.8 < high_support.prediction
    report = spark.read.json(str(tmp_path / "quality")).first()
    held_out = fit.scored.withColumnRenamed("prediction", "probability").toPandas()
    assert report.labelled_rows == 240
    assert report.area_under_roc == pytest.approx(area_under_roc(held_out), abs=0.002)


def test_site_score_does_not_leak_into_own_prediction(spark):
    def fit_predict(observed_scores):
        rows = [
            {"pos": pos, "dbnsfp_sift_score": [pos / 50], "dbnsfp_cadd_phred": [value]}
            for pos, value in enumerate(observed_scores)
        ]
        scored = variant_scores.fit_damage_score(building.variants(spark, rows)).scored
        return [row[-1] for row in to_sorted_rows(scored)]

    linear_scores = [float(value) for value in range(40)]
    assert fit_predict([500.0, *linear_scores[1:]])[0] == pytest.approx(
        fit_predict(linear_scores)[0]
    )
    assert fit_predict([7.0, *[None] * 8]) == [None, *[7.0] * 8]


@pytest.mark.parametrize(
    ("dataset", "least_cosine"), [("odd_tables", 0.8), ("large_tables", 0.93)]
)
def test_signatures_reconstruct_substitution_counts(
    spark, request, dataset, least_cosine
):
    tables_dir = request.getfixturevalue(dataset)
    rows = to_sorted_rows(queries.mutational_signatures(spark, tables_dir))
    assert [row[:3] for row in rows if row[2]] == fetch_ground_truth(
        tables_dir, "substitution_counts"
    )
    counts, exposures, weights, fitted = (
        np.array([row[column] for row in rows]).reshape(len(rows) // 6, 6, -1)
        for column in range(2, 6)
    )
    assert (exposures >= 0).all() and (exposures == exposures[:, :1]).all()
    assert (weights >= 0).all() and (weights == weights[:1]).all()
    assert np.allclose(weights[0].sum(axis=0), 1)
    assert np.allclose(exposures[:, 0].sum(axis=1), counts.sum(axis=(1, 2)))
    assert np.allclose(fitted[..., 0], (exposures * weights).sum(axis=2))
    norm_products = np.linalg.norm(counts, axis=1) * np.linalg.norm(fitted, axis=1)
    assert ((counts * fitted).sum(axis=1) / norm_products).mean() >= least_cosine


def test_simulated_signatures_are_recovered(spark):
    processes = [["CA", "CA", "TG"], ["CG", "TA"], ["CT", "CT", "CT", "TC"]]
    rows = [
        {"sample_id": f"S{sample}", "pos": 10 * repeat + offset, "ref": ref, "alt": alt}
        for sample in range(9)
        for repeat in range(sample + 1)
        for offset, (ref, alt) in enumerate(processes[sample % 3])
    ]
    for row in signatures.fit_mutational_signatures(
        building.variants(spark, rows)
    ).collect():
        assert row.fitted == pytest.approx(row.site_count, abs=0.1)


@pytest.mark.parametrize("dataset", ["odd_tables", "sample_tables", "large_tables"])
def test_subtypes_cluster_samples_by_mutation_profile(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    assignments = (
        queries.sample_subtypes(spark, tables_dir)
        .toPandas()
        .set_index("sample_id")
        .sort_index()
    )
    assert list(zip(assignments.index)) == fetch_sql_rows(
        tables_dir, "SELECT DISTINCT sample_id FROM somatic_variants"
    )
    mutated_genes = pd.DataFrame(fetch_sql_rows(tables_dir, "SELECT * FROM mutated"))
    profiles = pd.crosstab(mutated_genes[0], mutated_genes[1]).reindex(
        assignments.index, fill_value=0
    )
    profiles = profiles.loc[:, 20 * profiles.sum() >= len(profiles)]
    squared_distances = (
        (profiles - profiles.groupby(assignments.subtype).transform("mean")) ** 2
    ).sum(axis=1)
    assert assignments.gene_count.tolist() == profiles.sum(axis=1).tolist()
    assert assignments.squared_distance.tolist() == pytest.approx(
        squared_distances.tolist()
    )
    assert set(assignments.subtype) == {0, 1, 2, 3}
    assert (
        assignments.subtype.groupby(profiles.apply(tuple, axis=1)).nunique().max() == 1
    )
    assert (
        squared_distances.sum()
        <= 0.93 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_subtypes_do_not_depend_on_row_order(spark, sample_tables):
    variants = spark.read.parquet(f"{sample_tables}/somatic_variants.parquet")
    expected = to_sorted_rows(subtypes.cluster_samples(variants))
    assert (
        to_sorted_rows(subtypes.cluster_samples(variants.repartition(5, "pos")))
        == expected
    )


@pytest.mark.parametrize("profiles", [[""], ["", "A", "A"], ["", "A", "B", "AB", "AB"]])
def test_few_distinct_profiles_get_separate_subtypes(spark, profiles):
    rows = [
        {
            "sample_id": f"S{n}",
            "ann": [{"gene": gene, "impact": "HIGH"} for gene in genes],
        }
        for n, genes in enumerate(profiles)
    ]
    assignments = subtypes.cluster_samples(building.variants(spark, rows)).collect()
    assert len({row.subtype for row in assignments}) == len(set(profiles))
    assert [row.squared_distance for row in assignments] == [0] * len(profiles)


def test_selection_flags_simulated_driver_but_not_long_or_hypermutable_genes(spark):
    rng = random.Random(5)
    gene_lengths = {f"G{n}": 1000 for n in range(60)} | {
        "LONG": 15_000,
        "MUTABLE": 1000,
        "PLANTED": 1000,
    }
    mutation_weights = [
        10 * length if gene == "MUTABLE" else length
        for gene, length in gene_lengths.items()
    ]

    def make_mutation(sample, gene, is_damaging):
        effect = (
            ("missense_variant", "MODERATE")
            if is_damaging
            else ("synonymous_variant", "LOW")
        )
        annotation = {
            "gene": gene,
            "geneid": gene,
            "effect": effect[0],
            "impact": effect[1],
        }
        call = {
            "sample_id": f"S{sample}",
            "pos": rng.getrandbits(40),
            "callers_count": 2,
        }
        return {**call, "ann": [annotation]}

    rows = [
        make_mutation(sample, gene, rng.random() < 0.7)
        for sample in range(150)
        for gene in rng.choices(
            list(gene_lengths), mutation_weights, k=600 if sample == 0 else 6
        )
    ]
    rows += [make_mutation(sample, "PLANTED", True) for sample in range(60)]
    cds_features = [
        building.make_feature("CDS", 1, length, gene, "T")
        for gene, length in gene_lengths.items()
    ]
    results = selection.run_selection_test(
        building.variants(spark, rows),
        building.make_table(spark, "feature_docs", cds_features),
        building.make_table(spark, "tumor_samples"),
    ).toPandas()
    assert results.gene_id[results.significant].tolist() == ["PLANTED"]
    neutral_genes = results[results.gene_id != "PLANTED"]
    assert neutral_genes.expected_patients.sum() == pytest.approx(
        neutral_genes.patient_count.sum(), rel=0.1
    )


def negative_binomial_tail(seen, mean, shape):
    probability = mean / (mean + shape)
    pmf, cdf = (1 - probability) ** shape, 0
    for count in range(seen):
        cdf += pmf
        pmf *= probability * (shape + count) / (count + 1)
    return 1 - cdf


@pytest.mark.parametrize("dataset", ["odd_tables", "sample_tables"])
def test_selection_matches_brute_force(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    genes = (
        queries.driver_gene_discovery(spark, tables_dir).toPandas().set_index("gene_id")
    )
    columns = ["patient", "gene_id", "damaging", "synonymous"]
    hits = pd.DataFrame(
        fetch_ground_truth(tables_dir, "patient_gene_hits"), columns=columns
    )
    hits = hits[hits.gene_id.isin(genes.index)].assign(hit=lambda df: df.damaging > 0)
    counts = (
        hits.groupby("gene_id")
        .sum(numeric_only=True)
        .reindex(genes.index, fill_value=0)
    )
    actual_counts = genes[["damaging_count", "synonymous_count", "patient_count"]]
    assert (
        genes.index.is_unique and (actual_counts.to_numpy() == counts.to_numpy()).all()
    )

    total_damaging = counts.damaging.sum() + 0.5
    total_synonymous = counts.synonymous.sum() + 0.5
    expected_synonymous = (
        total_synonymous * genes.coding_bases / genes.coding_bases.sum()
    )
    overdispersion = (
        (counts.synonymous - expected_synonymous) ** 2 - counts.synonymous
    ) / expected_synonymous**2
    prior_shape = 1 / overdispersion.mean().clip(0.01, 1)
    posterior_shapes = prior_shape + counts.synonymous
    background = (
        total_damaging
        / total_synonymous
        * expected_synonymous
        * posterior_shapes
        / (prior_shape + expected_synonymous)
    )
    burdens = hits.groupby("patient").damaging.sum() / total_damaging
    expected_patients = (1 - np.exp(-np.outer(background, burdens))).sum(axis=1)
    assert genes.expected_patients.to_numpy() == pytest.approx(
        expected_patients, rel=0.005
    )
    expected_p_values = list(
        map(
            negative_binomial_tail,
            genes.patient_count,
            expected_patients,
            posterior_shapes,
        )
    )
    assert genes.p_value.tolist() == pytest.approx(expected_p_values, rel=0.1)

    fdr_estimates = genes.p_value * len(genes) / genes.p_value.rank(method="max")
    expected_q_values = [
        min(1, fdr_estimates[genes.p_value >= p].min()) for p in genes.p_value
    ]
    assert genes.q_value.tolist() == pytest.approx(expected_q_values)
