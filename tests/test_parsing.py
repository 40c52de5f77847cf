"""Example-based and round-trip tests for VCF and GTF parsing."""

import string

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.building import make_command_header, vcf_lines
from tests.comparing import to_sorted_rows
from tests.toy_files import TOY_GTF, TOY_SAMPLE, TOY_VCF
from varloom.functions import text
from varloom.operators import flat_tables, gtf, vcf
from varloom.operators.flat_tables import TableFormat

fast_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(scope="module")
def toy_records(spark):
    return vcf.records(vcf_lines(spark, {"toy.vcf": TOY_VCF}))


@pytest.mark.parametrize("ansi", [True, False])
def test_numbers_are_parsed_strictly(spark, configured, ansi):
    configured({"spark.sql.ansi.enabled": ansi})
    expected = {
        "12": (12, 12.0),
        "+007": (7, 7.0),
        "2147483648": (None, 2147483648.0),
        "-.5e1": (None, -5.0),
        "5.": (None, 5.0),
        **dict.fromkeys(
            ["", ".", " 1", "1\n", "1d", "nan", "1e999", "1,200", "٣"], (None, None)
        ),
    }
    parsed = spark.createDataFrame(
        [(value,) for value in expected], "value string"
    ).selectExpr(
        "value", text.parse_integer("value", "int"), text.parse_number("value")
    )
    assert {value: tuple(numbers) for value, *numbers in parsed.collect()} == expected


def test_literals_and_identifiers_escape_special_characters(spark):
    value = "it's \\ `a`.b[0]\t${spark.master} %"
    assert spark.range(1).selectExpr(text.literal(value)).first()[0] == value
    name = "GEN[0].`AD`"
    assert spark.range(1).selectExpr(f"1 AS {text.quote_identifier(name)}").columns == [
        name
    ]


def test_extract_sample_ids(spark):
    files = {
        "toy.vcf": TOY_VCF,
        "007.vcf": ["##no command line"],
        "twice.vcf": [make_command_header("first"), make_command_header("second")],
        "unusable.vcf": ["##SnpEffCmd=no hyphen here", make_command_header("later")],
    }
    assert dict(to_sorted_rows(vcf.extract_sample_ids(vcf_lines(spark, files)))) == {
        "toy.vcf": TOY_SAMPLE,
        "007.vcf": "007",
        "twice.vcf": "first",
        "unusable.vcf": "unusable",
    }


def test_consensus_filter_handles_multi_digit_caller_counts(toy_records):
    consensus_df = vcf.with_site_fields(vcf.filter_consensus(toy_records)).orderBy(
        "line_no"
    )
    assert [(row.pos, row.callers_count) for row in consensus_df.collect()] == [
        (199, 3),
        (1100, 2),
        (160, 12),
        (20, 2),
    ]


def test_field_values_do_not_leak_between_records(toy_records):
    first, second, *_ = (
        row.snv for row in vcf.with_variant_record(toy_records).collect()
    )
    assert (first.id, first.db, first.cosmic) == ("rs1", True, False)
    assert (first.gen1_ad0, first.gen1_ad1, first.gen1_ar, first.gen1_dp) == (
        15,
        5,
        0.25,
        20,
    )
    assert (second.gen1_ad0, second.gen1_ar, second.gen1_dp, second.gen0_ad0) == (
        None,
        None,
        9,
        12,
    )
    assert (first.dbnsfp_sift_score, second.dbnsfp_sift_score) == ([0.1, None], None)
    assert (first.lof, [tuple(entry) for entry in second.lof]) == (
        None,
        [("ALPHA", "G1", 2, 0.5)],
    )
    full_ann, truncated_ann = first.ann
    assert (full_ann.rank, *full_ann[11:17]) == (1, 100, 902, 51, 600, 17, 199)
    assert set(truncated_ann[5:]) == {None}


def test_field_operators_chain_in_any_order(toy_records):
    transforms = [
        vcf.with_lof,
        vcf.with_score_fields,
        vcf.with_site_fields,
        vcf.with_annotations,
        vcf.with_genotype_fields,
        vcf.with_info_fields,
    ]
    chained_df = toy_records
    for transform in transforms:
        chained_df = transform(chained_df)
    expected_df = vcf.with_variant_record(toy_records).select("snv.*")
    assert to_sorted_rows(chained_df.select(expected_df.columns)) == to_sorted_rows(
        expected_df
    )


def test_extract_fields_supports_custom_table_format(toy_records):
    labels = [
        "FILTER",
        "DB",
        "GEN[1].GT",
        "dbNSFP_SIFT_score",
        "ANN[*].RANK",
        "UNKNOWN",
    ]
    table = flat_tables.extract_fields(
        toy_records, TableFormat(labels, separator=";", empty="NA")
    )
    assert table.columns[2:] == labels
    assert to_sorted_rows(table)[0][2:] == (
        "PASS",
        "true",
        "0/1",
        "0.1;.",
        "1;NA",
        "NA",
    )
    with pytest.raises(ValueError, match="COLOR"):
        flat_tables.extract_fields(toy_records, TableFormat(["ANN[*].COLOR"]))


def test_sanitize_columns_rejects_name_collisions(spark):
    assert flat_tables.sanitize_columns(spark.sql("SELECT 1 AS `A[*].B`")).columns == [
        "A[*]B"
    ]
    with pytest.raises(ValueError, match="AB"):
        flat_tables.sanitize_columns(spark.sql("SELECT 1 AS `A.B`, 2 AS AB"))


def test_gtf_attributes(spark):
    features = gtf.parse_features(vcf_lines(spark, {"toy.gtf": TOY_GTF})).collect()
    assert [feature.exon_number for feature in features] == [
        1,
        1,
        None,
        None,
        2,
        None,
        None,
    ]
    assert (features[2].score, features[2].frame, features[2].attributes["tag"]) == (
        0.5,
        0,
        "b",
    )
    assert features[3].attributes == {
        "gene_id": "G1",
        "note": "",
        "transcript_id": "T1",
    }
    assert features[6].attributes["note"] == "x; y"


keys = st.sampled_from(["a", "A", "a1", "gene_id", "_"])
quotable_text = st.text(string.ascii_letters + " ;=é", max_size=8)


@fast_settings
@given(
    st.lists(
        st.lists(st.tuples(keys, quotable_text), max_size=6), min_size=10, max_size=30
    )
)
def test_gtf_attributes_round_trip(spark, features):
    lines = [
        "1\ts\texon\t1\t2\t.\t+\t.\t"
        + " ".join(f'{key} "{value}";' for key, value in pairs)
        for pairs in features
    ]
    parsed = gtf.parse_features(vcf_lines(spark, {"a.gtf": lines})).collect()
    assert [row.attributes for row in parsed] == [dict(pairs) for pairs in features]


info_values = st.text("ab=,|1", min_size=1, max_size=6)


@fast_settings
@given(
    st.lists(
        st.lists(st.tuples(keys, info_values), max_size=6), min_size=10, max_size=30
    )
)
def test_info_values_round_trip(spark, records):
    lines = [
        "1\t1\t.\tC\tT\t.\t.\t" + ";".join(map("=".join, pairs)) for pairs in records
    ]
    labels = {"lower": "a", "upper": "A", "longer": "a1"}
    parsed = vcf.with_field_text(vcf_lines(spark, {"a.vcf": lines}), labels).select(
        *labels
    )
    expected = [
        tuple(dict(pairs).get(key, "") for key in labels.values()) for pairs in records
    ]
    assert [tuple(row) for row in parsed.collect()] == expected
