"""Test analyses and their optional parameters on small inputs with hand-computed results."""

import pytest

from tests import building
from tests.building import make_feature
from tests.comparing import to_sorted_rows
from tests.toy_files import TOY_GTF
from varloom.analysis import collection, gene_model, genes, lengths, placement, splicing
from varloom.operators import gtf


@pytest.fixture(scope="module")
def toy_features(spark):
    return gtf.parse_features(building.vcf_lines(spark, {"toy.gtf": TOY_GTF}))


def model(spark, *features):
    return building.make_table(spark, "feature_docs", features)


def test_length_is_end_minus_start_unless_inclusive(toy_features):
    def collect_lengths(**options):
        return [
            row.length for row in lengths.with_length(toy_features, **options).collect()
        ]

    assert collect_lengths() == [100, 100, 50, 2, 399, 400, 30]
    assert collect_lengths(inclusive=True) == [101, 101, 51, 3, 400, 401, 31]


def test_median_and_mode(toy_features):
    assert to_sorted_rows(
        lengths.compute_median_and_mode(lengths.filter_short_features(toy_features))
    ) == [(5, 100.0, 100, 2)]
    tied_mode_df = lengths.filter_short_features(toy_features, below=100)
    assert to_sorted_rows(lengths.compute_median_and_mode(tied_mode_df)) == [
        (2, 26.0, 2, 1)
    ]


def test_filters_biotype_by_attribute(toy_features):
    assert (
        lengths.filter_biotype(toy_features, "b", column="attributes.tag").count() == 1
    )


def test_introns_are_numbered_in_strand_order(spark):
    spans = [(10, 20), (15, 30), (31, 40), (42, 50), (100, 110)]
    features_df = model(
        spark, *(make_feature("exon", *span, "G", "T", strand="-") for span in spans)
    )
    introns = [
        row[4:] for row in to_sorted_rows(gene_model.build_intron_catalog(features_df))
    ]
    assert introns == [(1, 51, 99, 99, 51), (2, 41, 41, 41, 41)]


def test_transcript_with_multiple_enclosing_exons_counts_once(spark):
    spliced_exons = [
        make_feature("exon", *span, "G", "spliced") for span in [(1, 10), (21, 30)]
    ]
    enclosing_exons = [
        make_feature("exon", *span, "G", "whole")
        for span in [(1, 25), (5, 30), (6, 22)]
    ]
    assert to_sorted_rows(
        gene_model.find_splicing_events(model(spark, *spliced_exons, *enclosing_exons))
    ) == [("G", "1", "+", "retained_intron", 11, 20, 1, 1)]


def test_nearest_splice_site_breaks_ties_by_lower_position(spark):
    features_df = model(
        spark,
        make_feature("exon", 1, 9, "G", "T"),
        make_feature("exon", 21, 30, "G", "T"),
    )
    rows = [{"pos": 1}, {"pos": 15}, {"pos": 10**9}, {"chrom": "chr1"}]
    assert to_sorted_rows(
        placement.find_nearest_splice_sites(building.variants(spark, rows), features_df)
    ) == [
        (1, 10, -9, "donor"),
        (2, 10, 5, "donor"),
        (3, 20, 10**9 - 20, "acceptor"),
        (4, None, None, None),
    ]


def test_normalize_trims_allele_suffix_before_prefix(spark):
    rows = [
        {"chrom": "chr2", "pos": 100, "ref": "cagag", "alt": "CAG,CATAG,CAGAGAG,<DEL>"}
    ]
    assert [
        row[2:]
        for row in to_sorted_rows(collection.normalize(building.variants(spark, rows)))
    ] == [
        ("2", 100, "CAG", "C", "deletion"),
        ("2", 102, "G", "T", "snv"),
        ("2", 100, "C", "CAG", "insertion"),
        ("2", 100, "CAGAG", "<DEL>", "other"),
    ]


def test_multi_page_panel_returns_every_sample_gene_pair(spark):
    panel_rows = [{"panel": "exome", "gene": f"G{number}"} for number in range(2500)]
    matrix_df = genes.build_panel_matrix(
        building.variants(spark, [{"ann": [{"gene": "G7", "impact": "LOW"}]}]),
        building.make_table(
            spark, "tumor_samples", [{"sample_id": "S"}, {"sample_id": "other"}]
        ),
        building.make_table(spark, "gene_panels", panel_rows),
        panel="exome",
    )
    cells = to_sorted_rows(matrix_df)
    assert len(set(cells)) == len(cells) == 5000
    assert [cell for cell in cells if cell[2]] == [("S", "G7", 1, "LOW", None)]


def test_finding_requires_confirmed_novel_intron_retention(spark):
    spliced_exons = [
        make_feature("exon", start, start + 50, "G", "T")
        for start in (100, 201, 301, 401)
    ]
    features_df = model(
        spark,
        *spliced_exons,
        make_feature("exon", 201, 351, "G", "keeps-second-intron"),
    )
    annotation = {"gene": "KEY", "featureid": "T", "effect": "synonymous_variant"}
    outcomes = {150: 1, 251: 1, 351: 0, 120: 1}
    rows = [{"pos": pos, "callers_count": 3, "ann": [annotation]} for pos in outcomes]
    assay = {"assay": "rna_splicing", "reported_at": building.BASE_TIMESTAMP}
    labels = [
        {**assay, "variant_id": n, "outcome": o}
        for n, o in enumerate(outcomes.values(), 1)
    ]
    result_df = splicing.discover_intron_retention(
        building.variants(spark, rows),
        features_df,
        building.make_table(spark, "assay_labels", labels),
        building.make_table(
            spark, "gene_panels", [{"panel": "key_genes", "gene": "KEY"}]
        ),
    )
    assert to_sorted_rows(result_df.select("pos", "evidence", "novel", "finding")) == [
        (150, "confirmed", True, True),
        (251, "confirmed", False, False),
        (351, "refuted", True, False),
    ]


def test_assay_results_override_caller_consensus(spark):
    features_df = model(
        spark,
        *(make_feature("exon", start, start + 50, "G", "T") for start in (100, 201)),
    )
    ann = [{"gene": "KEY", "featureid": "T", "effect": "synonymous_variant"}]
    rows = [
        {"pos": pos, "callers_count": n, "ann": ann} for pos, n in ((150, 1), (201, 3))
    ]
    assay_results = [
        (1, "rna_splicing", 1),
        (2, "rna_splicing", 1),
        (2, "resequencing", 0),
    ]
    labels = [
        {
            "variant_id": n,
            "assay": assay,
            "outcome": outcome,
            "reported_at": building.BASE_TIMESTAMP,
        }
        for n, assay, outcome in assay_results
    ]
    result_df = splicing.discover_intron_retention(
        building.variants(spark, rows),
        features_df,
        building.make_table(spark, "assay_labels", labels),
        building.make_table(
            spark, "gene_panels", [{"panel": "key_genes", "gene": "KEY"}]
        ),
    )
    assert to_sorted_rows(
        result_df.select("pos", "consensus_samples", "evidence", "finding")
    ) == [
        (150, 0, "confirmed", True),
        (201, 1, "artifact", False),
    ]
