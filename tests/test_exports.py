"""Tests for the output written by the export and maintenance jobs."""

import json
import re
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import AnalysisException

from tests import building
from tests.building import make_vcf_record, snapshot_mtimes, vcf_lines
from tests.comparing import fetch_sql_rows, to_sorted_rows
from tests.toy_files import TOY_HEADER, TOY_RECORDS, TOY_VCF
from varloom import schemas
from varloom.jobs import exports, features, upkeep, withdrawal
from varloom.operators import documents, vcf
from varloom.operators.flat_tables import TableFormat, extract_fields
from varloom.sources.runs import RunLog


def read_output_lines(output_dir: Path) -> list[str]:
    return "".join(
        part.read_text() for part in sorted(output_dir.glob("part-*"))
    ).splitlines()


def read_lines_by_file(output_dir: Path) -> dict[str, list[str]]:
    return {
        unquote(subdir.name.split("=")[1]): read_output_lines(subdir)
        for subdir in output_dir.glob("file_path=*")
    }


def test_consensus_export_preserves_header_and_line_order(spark, tmp_path):
    exports.export_consensus_vcfs(
        vcf_lines(spark, {"a=b.vcf": TOY_VCF}), str(tmp_path / "out")
    )
    expected_records = [TOY_RECORDS[index] for index in (0, 1, 3, 5)]
    assert read_lines_by_file(tmp_path / "out") == {
        "a=b.vcf": TOY_HEADER + expected_records
    }


@pytest.mark.parametrize("min_callers", [2, None])
def test_consensus_export_handles_null_duplicate_and_empty_lines(
    spark, tmp_path, min_callers
):
    # These edge-case lines are synthetic.
    valid, invalid, commented = (
        make_vcf_record(1, callers=12),
        make_vcf_record(2, callers="x"),
        "#" + make_vcf_record(3),
    )
    duplicate_rows = (
        building.make_line_rows({"a.vcf": [valid, None, " \t", commented, invalid]}) * 2
    )
    other_files = {
        "bare.vcf": ["#"],
        "void.vcf": [None, ""],
        "b.txt": ["#", valid],
        None: ["#", valid],
    }
    lines = building.make_table(
        spark, "vcf_lines", duplicate_rows + building.make_line_rows(other_files)
    )
    exported = exports.export_consensus_vcfs(lines, str(tmp_path / "odd"), min_callers)
    unfiltered = [] if min_callers else [invalid, invalid]
    assert to_sorted_rows(exported) == [
        *[("a.vcf", 1, valid, 12)] * 2,
        *(("a.vcf", 5, line, None) for line in unfiltered),
    ]
    assert read_lines_by_file(tmp_path / "odd") == {
        "a.vcf": [valid, valid, commented, commented, *unfiltered],
        "bare.vcf": ["#"],
    }
    assert exports.export_consensus_vcfs(
        lines.limit(0), f"{tmp_path}/none", min_callers
    ).isEmpty()


def test_table_export_preserves_order_across_part_files(spark, tmp_path):
    positions = range(40_000, 0, -1)
    files = {
        "long.vcf": [make_vcf_record(pos, "A", "B") for pos in positions],
        "none.vcf": ["#"],
    }
    table_format = TableFormat(["POS", "ANN[*].GENE"], per_effect=True)
    exports.export_tables(vcf_lines(spark, files), str(tmp_path / "out"), table_format)
    header = "POS\tANN[*].GENE"
    assert read_lines_by_file(tmp_path / "out") == {
        "long.vcf": [header, *(f"{pos}\t{gene}" for pos in positions for gene in "AB")],
        "none.vcf": [header],
    }
    assert len(list((tmp_path / "out" / "file_path=long.vcf").glob("part-*"))) > 1


def test_table_export_handles_null_duplicate_and_empty_lines(spark, tmp_path):
    # These edge-case lines are synthetic.
    duplicate_rows = (
        building.make_line_rows(
            {"a.vcf": [make_vcf_record(1, "A", "B"), None, "", "short"]}
        )
        * 2
    )
    rows = duplicate_rows + building.make_line_rows(
        {"void.vcf": [None], "b.txt": ["x"], None: [make_vcf_record(2)]}
    )
    lines = building.make_table(spark, "vcf_lines", rows)
    table_format = TableFormat(["POS", "ANN[*].GENE"], per_effect=True)
    assert (
        exports.export_tables(lines, str(tmp_path / "odd"), table_format, None).count()
        == 6
    )
    header = "POS\tANN[*].GENE"
    assert read_lines_by_file(tmp_path / "odd") == {
        "a.vcf": [header, "1\tA", "1\tA", "1\tB", "1\tB", ".\t.", ".\t."],
        "void.vcf": [header],
    }
    assert exports.export_tables(
        lines.limit(0), str(tmp_path / "none"), table_format
    ).isEmpty()
    assert read_lines_by_file(tmp_path / "none") == {}


def test_variant_and_effect_layout_columns():
    assert (len(schemas.VARIANT_LAYOUT), len(schemas.EFFECT_LAYOUT)) == (68, 69)
    assert schemas.VARIANT_LAYOUT[48] == "ANN[*]GENE"
    assert schemas.EFFECT_LAYOUT[49] == "ANN[*].GENE"


def test_export_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        exports.export_tables(vcf_lines(spark, {"a.vcf": TOY_VCF}), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_cohort_vcf_is_sorted_across_part_files(spark, odd_tables, tmp_path):
    variants = spark.read.parquet(f"{odd_tables}/somatic_variants.parquet")
    records = exports.export_cohort_vcf(variants, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    expected = [*exports.COHORT_HEADER, *(line for _, line in to_sorted_rows(records))]
    assert read_output_lines(tmp_path / "out") == expected


def test_sample_documents_are_keyed_by_gene_and_label(spark, tmp_path):
    rows = [
        {
            "sample_id": "S",
            "gene": "A.1",
            "ordinal": n,
            "ensg": "G",
            "snv": {"pos": n, "db": True},
        }
        for n in (10, 9)
    ]
    entries = building.make_table(spark, "sample_records", rows)
    samples = building.make_table(spark, "tumor_samples", [{"sample_id": "bare"}])
    exports.export_sample_documents(entries, samples, str(tmp_path / "out"), "json")
    exported = map(json.loads, read_output_lines(tmp_path / "out"))
    genes_by_sample = {
        document["sample_id"]: document["genes"] for document in exported
    }
    assert genes_by_sample["bare"] == {}
    assert list(genes_by_sample["S"]["A.1"]) == ["#9", "#10"]
    snv = {"pos": 9, "db": True}
    assert genes_by_sample["S"]["A.1"]["#9"] == {
        "sample": "S",
        "gene": "A.1",
        "ensg": "G",
        "snv": snv,
    }


def test_large_sample_is_chunked_without_data_loss(spark):
    rows = [
        {"sample_id": "S", "gene": "HOT", "ordinal": n, "snv": {"pos": n}}
        for n in range(2000)
    ]
    entries = building.make_table(spark, "sample_records", rows)
    chunks = documents.to_sample_documents(entries, entries, piece_entries=200)
    assert max(len(chunk.genes["HOT"]) for chunk in chunks.collect()) < 500
    (summary,) = documents.summarize_documents(chunks).collect()
    assert [tuple(entry) for entry in summary.genes[0].entries] == [
        (f"#{n}", n) for n in range(2000)
    ]


def test_migration_casts_entries_and_quarantines_malformed_documents(spark, tmp_path):
    snvs = {
        "POS": "5",
        "GEN[1].AR": "0.25",
        "DB": "true",
        "ANN[*]": {"RANK": "2"},
        "NEW": "\ud800",
    }
    valid_body = json.dumps(
        {"Sample_ID": "S", "AB": {"1": {"#2": {"ENSG": ".", "snvs": snvs}}}}
    )
    # These bodies are intentionally malformed.
    malformed_bodies = [
        valid_body[:-1],
        valid_body + " trailing",
        '{"A": NaN}',
        "[]",
        '{"A":' * 100_000,
    ]
    rows = [
        {"document_id": n, "body": body}
        for n, body in enumerate([valid_body, *malformed_bodies])
    ]
    sample_docs = building.make_table(spark, "sample_docs", rows)
    (entry,) = upkeep.migrate_documents(sample_docs, str(tmp_path / "out")).collect()
    assert (entry.gene, entry.ordinal, entry.ensg) == ("AB.1", 2, None)
    assert entry.fields["snvs/NEW"] == "?"
    assert (entry.snv.pos, entry.snv.gen1_ar, entry.snv.db) == (5, 0.25, True)
    assert (entry.snv.ann[0].rank, entry.snv.lof) == (2, None)
    quarantined = spark.read.parquet(str(tmp_path / "out" / "status=quarantined"))
    assert to_sorted_rows(quarantined.select("document_id", "body")) == list(
        enumerate(malformed_bodies, 1)
    )


def test_feature_documents_omit_missing_fields(spark, tmp_path):
    rows = [
        {**building.make_feature("exon", "NA", 20, "G", None), "feature_id": 2**62 + 1}
    ]
    features.export_feature_documents(
        building.make_table(spark, "feature_docs", rows), str(tmp_path)
    )
    assert list(map(json.loads, read_output_lines(tmp_path))) == [
        {
            "_id": 2**62 + 1,
            "SEQNAME": "1",
            "FEATURE": "protein_coding",
            "REGION": "exon",
            "END": 20,
            "SCORE": ".",
            "STRAND": "+",
            "FRAME": ".",
            "ATTRIBUTES": {"gene_id": "G"},
        }
    ]


def test_compaction_keeps_rows_intact_and_is_idempotent(spark, sample_tables, tmp_path):
    mtimes_before = snapshot_mtimes(sample_tables)
    variants = spark.read.parquet(f"{sample_tables}/somatic_variants.parquet")
    compacted = upkeep.compact_variants(variants, str(tmp_path / "once"))
    assert to_sorted_rows(compacted.select(variants.columns)) == fetch_sql_rows(
        sample_tables, "SELECT * FROM calls"
    )
    recompacted = upkeep.compact_variants(compacted, str(tmp_path / "twice"))
    assert recompacted.filter("copy_count = 1").count() == compacted.count()
    assert snapshot_mtimes(sample_tables) == mtimes_before


def test_combined_table_has_columns_from_both_layouts(spark, sample_tables, tmp_path):
    lines = spark.read.parquet(f"{sample_tables}/extract_lines.parquet")
    combined = upkeep.combine_tables(lines, str(tmp_path / "out"))
    assert len(combined.columns) == len(lines.columns) - 1 + 70
    cosmic_counts = combined.groupBy("layout").agg({"cosmic": "count"})
    assert [count > 0 for _, count in to_sorted_rows(cosmic_counts)] == [False, True]


def test_extract_entries_handles_deep_nesting_and_duplicate_keys(spark):
    entry_json = '{"a": {"b": {"c": {"d": "deep"}}, "n": 1}, "k": "first", "k": "last", "l": ["x"]}'
    rows = [
        {"document_id": 1, "body": f'{{"A": {{"1": {{"2": {{"#7": {entry_json}}}}}}}}}'}
    ]
    (entry,) = documents.extract_entries(
        building.make_table(spark, "sample_docs", rows)
    ).collect()
    assert (entry.gene, entry.label) == ("A.1.2", "#7")
    assert entry.fields == {"k": "last", "a/b/c/d": "deep"}


def test_extract_fields_supports_custom_labels_and_rejects_invalid_ones(spark):
    line = (
        "1\t5\t.\tC\tT\t.\t.\tSOMATIC;ANN=T|e|LOW|A,T|e|LOW|B\tGT:DP\t0/0:7\t0/1\t1/1:x"
    )
    records = vcf.records(vcf_lines(spark, {"a.vcf": [line]}))
    labels = ["SOMATIC", "GERMLINE", "ANN[1].GENE", "ANN[2].GENE", "GEN[*].DP"]
    table_format = TableFormat(labels, flags=labels[:2])
    assert extract_fields(records, table_format).first()[2:] == (
        "true",
        "false",
        "B",
        ".",
        "7,.,x",
    )
    for label in ("ANN[0].NOTHING", "GEN[x].DP", "AD[0]"):
        with pytest.raises(ValueError, match=re.escape(label)):
            extract_fields(records, TableFormat([label]))


def test_maf_export_converts_alleles_and_reports_skipped_ones(spark, tmp_path):
    ann = [{"allele": "ca", "gene": "A", "effect": "frameshift_variant"}]
    rows = [
        {
            "pos": 10,
            "ref": "c",
            "alt": "T,CA,<DEL>",
            "callers_count": 2,
            "ann": ann,
            "gen1_ad1": 4,
        },
        {"pos": 20, "ref": "GATTC", "alt": "GC", "callers_count": 3},
        {"pos": 30, "callers_count": 1},
    ]
    exports.export_maf(building.variants(spark, rows), str(tmp_path))
    header, *lines = (
        line.split("\t") for line in read_output_lines(tmp_path / "table")
    )
    assert header[:4] == ["Hugo_Symbol", "Chromosome", "Start_Position", "End_Position"]
    assert [" ".join(line[:8]) for line in lines] == [
        "Unknown 1 10 10 Targeted_Region SNP C T",
        "A 1 10 11 Frame_Shift_Ins INS - A",
        "Unknown 1 21 23 Targeted_Region DEL ATT -",
    ]
    assert lines[0][8:] == ["S", "", "", "", "4"]
    skipped = spark.read.parquet(str(tmp_path / "skipped"))
    assert to_sorted_rows(skipped.select("allele_no", "allele", "reason")) == [
        (3, "<DEL>", "not_dna")
    ]


def test_withdrawal_is_idempotent_and_never_writes_withdrawn_rows(
    spark, tmp_path, monkeypatch
):
    registry = [
        ("out", "X", 1),
        ("relapse", "Y", 1),
        ("unlinked", "X", None),
        ("in", "x", None),
    ]
    samples = [sample for sample, *_ in registry] + ["X_unregistered"]
    (tmp_path / "in").mkdir()
    tables_dir = building.write_tables(
        tmp_path / "in",
        tumor_samples=[
            dict(zip(("sample_id", "study", "patient_id"), row)) for row in registry
        ],
        somatic_variants=building.make_variant_rows(
            {"sample_id": sample} for sample in samples
        ),
        sample_records=[
            {"sample_id": sample, "gene": "A", "ordinal": 1} for sample in samples
        ],
        assay_labels=[{"variant_id": variant_id} for variant_id in (1, 1, 4, 99)],
    )
    output_path = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(RunLog, "complete", None)
        withdrawal.withdraw_study(spark, tables_dir, "X", output_path)
    audit = withdrawal.withdraw_study(spark, tables_dir, "X", output_path)

    label_counts = audit.filter("collection = 'assay_labels'").drop("collection")
    assert to_sorted_rows(label_counts) == [(".", 1, 1), ("in", 1, 1), ("out", 2, 0)]
    for table_name in ("tumor_samples", "somatic_variants", "sample_records"):
        written_rows = (
            spark.read.parquet(f"{output_path}/{table_name}").drop("run").distinct()
        )
        original = spark.read.parquet(f"{tables_dir}/{table_name}.parquet")
        assert to_sorted_rows(written_rows) == to_sorted_rows(
            original.filter(original.sample_id.isin(samples[3:]))
        )
    mtimes_before = snapshot_mtimes(tmp_path)
    withdrawal.withdraw_study(spark, tables_dir, "X", output_path)
    assert snapshot_mtimes(tmp_path) == mtimes_before
    with pytest.raises(ValueError, match="another study"):
        withdrawal.withdraw_study(spark, tables_dir, "Y", output_path)
