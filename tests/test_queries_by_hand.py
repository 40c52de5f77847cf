"""Tests for named queries on small tables with hand-computed expected results."""

from datetime import timedelta

import pytest

from tests import building
from tests.building import (
    BASE_TIMESTAMP,
    make_command_header,
    make_feature,
    make_line_rows,
    make_vcf_record,
)
from tests.comparing import to_sorted_rows
from varloom.plans.catalog import get_named_queries

KEY_GENES = [{"panel": "key_genes", "gene": "A"}, {"panel": "repair", "gene": "B"}]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given tables. `callers_count` defaults to 2."""

    def run_query(name, variants=(), **tables):
        variant_rows = building.make_variant_rows(
            {"callers_count": 2, **row} for row in variants
        )
        folder = building.write_tables(
            tmp_path, somatic_variants=variant_rows, **tables
        )
        return to_sorted_rows(get_named_queries()[name](spark, folder))

    return run_query


def make_call(sample_id, pos, **fields):
    return {"sample_id": sample_id, "pos": pos, **fields}


def register(**samples):
    return [
        {"sample_id": name, "patient_id": p, "visit": v}
        for name, (p, v) in samples.items()
    ]


def test_reappearing_site_counts_as_gained_but_not_first_seen(answer):
    variants = [
        make_call("a", 1),
        make_call("a", 2),
        make_call("b", 2),
        make_call("c", 3),
        make_call("c", 2),
    ]
    variants += [
        make_call("d", 1),
        make_call("d", 4),
        make_call("d", 4),
        make_call("d", 2, callers_count=1),
    ]
    samples = register(
        a=(7, 1), b=(7, 3), c=(7, 3), d=(7, 4), empty=(7, 9), alone=(8, 1)
    )
    assert answer("visit_variant_changes", variants, tumor_samples=samples) == [
        (7, 3, 1, 1, 1, 1, 1),
        (7, 4, 3, 0, 2, 2, 1),
        (7, 9, 4, 0, 0, 2, 0),
    ]


def test_hotspot_requires_two_patients(answer):
    def make_mutation(sample_id, aa_pos, hgvs_p, impact="MODERATE"):
        ann = {
            "gene": "A",
            "featureid": "T",
            "aa_pos": aa_pos,
            "hgvs_p": hgvs_p,
            "impact": impact,
        }
        return make_call(sample_id, 1, ann=[ann])

    variants = [
        *[make_mutation("a", 12, "p.Z")] * 3,
        make_mutation("c", 12, "p.B"),
        make_mutation("unregistered", 12, None),
    ]
    variants += [
        make_mutation("a", 13, "p.Q"),
        make_mutation("b", 13, "p.Q"),
        make_mutation("c", 13, "p.Q", impact="LOW"),
    ]
    samples = register(a=(1, 1), b=(1, 2), c=(2, 1))
    actual = answer("recurrent_hotspots", variants, tumor_samples=samples)
    assert actual == [("A", "T", 12, 2, 3, "p.B")]


def test_double_hit_requires_two_distinct_sites(answer):
    def make_lof_call(sample_id, pos, perc, **fields):
        return make_call(
            sample_id, pos, lof=[{"gene": "A", "perc": perc}, {"perc": 1.0}], **fields
        )

    variants = [
        make_lof_call("a", 1, 0.5),
        make_lof_call("a", 2, None),
        make_lof_call("b", 1, 1.0),
        make_lof_call("b", 1, 1.0),
    ]
    variants.append(make_lof_call("c", 3, 1.0, callers_count=None))
    assert answer("lof_gene_burden", variants) == [("A", 2, 2, 1, 1)]


def test_caller_concordance_uses_latest_label(answer):
    two_callers = {"seurat": True, "mutect": True}
    variants = [
        two_callers,
        {**two_callers, "callers_count": 3, "strelka": False},
        {"callers_count": None},
    ]
    assay_results = [
        (1, 1, 0),
        (1, 0, 1),
        (2, 0, 5),
        (2, 1, 5),
        (3, None, 0),
        (99, 1, 0),
    ]
    assay = {"assay": "resequencing"}
    labels = [
        {
            **assay,
            "variant_id": variant_id,
            "outcome": outcome,
            "reported_at": BASE_TIMESTAMP + timedelta(days),
        }
        for variant_id, outcome, days in assay_results
    ]
    assert answer("caller_concordance", variants, assay_labels=labels) == [
        (False, False, False, 1, 0, 1, 0, 0),
        (True, True, False, 2, 2, 1, 2, 1),
    ]


def test_quality_report_uses_latest_record_per_site(answer):
    variants = [
        make_call("a", 1, gen1_dp=999, db=True),
        make_call("a", 1, gen1_dp=10, gen1_ad0=3, gen1_ad1=1),
        make_call(
            "a", 2, ref="a", alt="g", gen1_dp=15, gen1_ad0=1, gen1_ad1=3, nhlbi=True
        ),
        make_call("a", 3, ref="A", alt="C", gen1_ad0=0, gen1_ad1=0),
        make_call("a", 4, ref="A", alt="AT", callers_count=None),
        make_call("b", 1),
    ]
    assert answer("sample_quality_report", variants) == [
        ("a", 4, 0.75, 0.25, 2.0, 12.5, 0.5),
        ("b", 1, 1.0, 0.0, None, None, None),
    ]


def test_damaging_variants_rank_by_cadd_then_sift(answer):
    def make_scored_call(pos, cadd, sift=None, **fields):
        return make_call(
            "a", pos, dbnsfp_cadd_phred=cadd, dbnsfp_sift_score=sift, **fields
        )

    variants = [
        make_scored_call(1, [30.0]),
        make_scored_call(
            2,
            [5.0, None, 30.0],
            [0.9, 0.2],
            ann=[{"gene": "A", "effect": "e"}, {"gene": "B"}],
        ),
        make_scored_call(3, [99.0], in_1000g=True),
        make_scored_call(4, [99.0]),
        make_scored_call(4, [None]),
        *(make_scored_call(pos, [1.0]) for pos in range(10, 20)),
    ]
    assert answer("top_damaging_variants", variants) == [
        ("a", 1, 2, "A", "e", 30.0, 0.2),
        ("a", 2, 1, None, None, 30.0, None),
        *(("a", rank, rank + 3, None, None, 1.0, None) for rank in range(3, 11)),
    ]


def test_rank_propagates_only_to_genes_sharing_a_sample_with_a_key_gene(answer):
    edges = [("a", "A"), ("a", "A"), ("a", "B"), ("b", "C")]
    variants = [
        make_call(sample, 1, ann=[{"gene": gene, "impact": "HIGH"}])
        for sample, gene in edges
    ]
    # A and B share one sample, which splits their combined rank evenly: 0.85 * 0.5 each.
    # The key gene A also gets the 0.15 restart probability.
    assert answer("gene_network_rank", variants, gene_panels=KEY_GENES) == [
        ("A", True, pytest.approx(0.575)),
        ("B", False, pytest.approx(0.425)),
        ("C", False, 0.0),
    ]


def test_high_depth_calls_are_fully_assigned_to_one_clone(answer):
    allele_depths = [
        (95_000, 5000),
        (50_000, 50_000),
        (50_000, 50_000),
        (10, 0),
        (None, 5),
    ]
    variants = [
        make_call("a", pos, gen1_ad0=ref, gen1_ad1=alt)
        for pos, (ref, alt) in enumerate(allele_depths)
    ]
    ((sample_id, *fitted),) = answer("tumor_clone_mixture", variants)
    assert sample_id == "a" and fitted == pytest.approx([3, 5001 / 100_002, 0.5, 3 / 5])


def test_annotation_gets_first_matching_status(answer):
    def make_ann(featureid="T", geneid="G", cdna_pos=1, feature="transcript"):
        return {
            "feature": feature,
            "featureid": featureid,
            "geneid": geneid,
            "cdna_pos": cdna_pos,
        }

    variants = [
        make_call(
            "a",
            150,
            ann=[
                make_ann(),
                make_ann(),
                make_ann(geneid=None),
                make_ann("U"),
                make_ann(feature="motif"),
            ],
        ),
        make_call("a", 201, ann=[make_ann(), make_ann(cdna_pos=None), make_ann(None)]),
        make_call("a", 150, chrom="chr1", ann=[make_ann(geneid="other")]),
    ]
    exons = [make_feature("exon", 100, 200, "G", "T")]
    assert answer("annotation_model_check", variants, feature_docs=exons) == [
        ("a", "ok", 3, 2),
        ("a", "other_chromosome", 1, 1),
        ("a", "other_gene", 1, 1),
        ("a", "outside_exons", 1, 1),
        ("a", "unknown_transcript", 2, 2),
    ]


def test_site_is_novel_only_if_absent_from_all_stored_samples(answer):
    files = {
        "x.vcf": [
            make_command_header("a"),
            make_vcf_record(1),
            make_vcf_record(3),
            make_vcf_record("NA"),
        ],
        "y.vcf": [
            make_command_header("a"),
            make_vcf_record(3),
            make_vcf_record(4, callers=1),
        ],
        "b.vcf": ["#"],
    }
    variants = [
        make_call("a", 1),
        make_call("a", 2),
        make_call("b", 3),
        make_call("undelivered", 9),
    ]
    actual = answer("vcf_store_reconcile", variants, vcf_lines=make_line_rows(files))
    assert actual == [("a", 1, 2, 1, 1), ("b", 0, 0, 1, 0)]


def test_splice_candidates_are_within_three_bases_of_an_intron(answer):
    def make_synonymous_record(pos, callers=2):
        info = "RNA_ALT_FREQ=0.5;ANN=T|synonymous_variant|LOW|A|G|transcript|T"
        return f"1\t{pos}\t.\tC\tT\t.\t.\tCALLERS_COUNT={callers};{info}"

    lines = [
        *map(make_synonymous_record, (197, 198, 201, 301)),
        make_synonymous_record(200, callers=1),
    ]
    exons = [
        make_feature("exon", 100, 200, "G", "T"),
        make_feature("exon", 301, 400, "G", "T"),
    ]
    tables = {"vcf_lines": make_line_rows({"s.vcf": lines}), "feature_docs": exons}
    assert answer("synonymous_splice_candidates", gene_panels=KEY_GENES, **tables) == [
        ("s.vcf", 2, "T", 201, 300, "s", "A", "1", 198, 3, 0.5, True),
        ("s.vcf", 4, "T", 201, 300, "s", "A", "1", 301, 1, 0.5, True),
    ]


def test_release_replaces_only_genes_with_exons_in_the_release(answer):
    features = [
        make_feature("exon", 100, 200, "G", "T"),
        make_feature("exon", 301, 400, "G", "T"),
    ]
    features += [
        make_feature("CDS", 150, 200, "G", "T"),
        make_feature("exon", 900, 950, "H", "U"),
    ]
    release_lines = [
        f'1\tx\t{kind}\t{start}\t{end}\t.\t+\t.\tgene_id "{gene}"; transcript_id "V";'
        for kind, start, end, gene in (("exon", 100, 250, "G"), ("CDS", 900, 950, "H"))
    ]
    variants = [
        make_call("b", 150),
        *(make_call("a", pos) for pos in (150, 202, 203, 299, 600, 900)),
    ]
    tables = {
        "feature_docs": features,
        "gtf_lines": make_line_rows({"new.gtf": release_lines}),
    }
    assert [
        (row[1], *row[4:])
        for row in answer("release_variant_impact", variants, **tables)
    ] == [
        (150, "G", "coding", "exon", 2),
        (202, "G", "splice_site", "exon", 1),
        (203, "G", "intron", "exon", 1),
        (299, "G", "splice_site", "outside", 1),
        (900, "H", "exon", "exon", 1),
    ]
