"""End-to-end tests for the import jobs, from input files to stored output."""

from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests import building
from tests.building import (
    make_command_header,
    make_vcf_record,
    snapshot_mtimes,
    vcf_lines,
    write_files,
)
from tests.comparing import to_sorted_rows
from tests.toy_files import TOY_GTF, TOY_SAMPLE, TOY_VCF
from varloom import schemas
from varloom.analysis import gene_model, splicing
from varloom.jobs import by_gene, by_sample, features, upkeep, variant_collection
from varloom.operators import flat_tables, gene_records, gtf, vcf
from varloom.plans.imports import queries
from varloom.sources.gene_collection import GeneCollection
from varloom.sources.runs import RunLog
from varloom.sources.sample_store import SampleStore


@pytest.fixture
def toy_folder(tmp_path):
    files = {
        "toy.vcf": TOY_VCF,
        "quiet.vcf": [make_command_header("QUIET")],
        "void.vcf": [],
    }
    return write_files(
        tmp_path / "in", {**files, "sub/other.vcf": [make_vcf_record(1, "X")]}
    )


def test_gtf_import_appends_in_batches(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"toy.gtf": [*TOY_GTF, "not a feature"]})
    output_path = tmp_path / "features"
    for _ in range(2):
        features.import_gtf(
            spark, [f"{input_dir}/toy.gtf"], str(output_path), batch_rows=3
        )
    row_counts = [
        pq.read_metadata(path).num_rows for path in output_path.glob("*.parquet")
    ]
    assert (sum(row_counts), max(row_counts)) == (16, 3)
    assert (
        spark.read.parquet(str(output_path))
        .filter("attributes['gene_name'] = 'BETA.1'")
        .count()
        == 2
    )


@pytest.mark.parametrize("format", ["parquet", "json", "orc"])
def test_reports_exon_lengths_for_imported_gene_model(spark, tmp_path, capsys, format):
    input_dir = write_files(tmp_path / "in", {"toy.gtf": TOY_GTF})
    output_path = str(tmp_path / "features")
    features.import_gtf(spark, input_dir, output_path, format)
    report = features.report_exon_lengths(spark, output_path, format).first()
    assert tuple(report) == pytest.approx((5, 130.2, 155.6798, 2, 399))
    assert capsys.readouterr().out.count("protein_coding") == 5
    exon_report = features.report_exon_lengths(
        spark, output_path, format, feature_type="exon"
    ).first()
    assert (exon_report.feature_count, exon_report.mean_length) == pytest.approx(
        (3, 199.666667)
    )


def test_import_by_sample(spark, toy_folder, tmp_path):
    mtimes_before = snapshot_mtimes(toy_folder)
    store = by_sample.import_vcf_by_sample(spark, toy_folder, str(tmp_path / "store"))
    assert to_sorted_rows(
        store.entries().select("sample_id", "gene", "ordinal", "ensg", "snv.pos")
    ) == [
        (TOY_SAMPLE, ".", 1, None, 20),
        (TOY_SAMPLE, "ALPHA", 1, "G1", 199),
        (TOY_SAMPLE, "ALPHA", 2, "G1", 1100),
        (TOY_SAMPLE, "ALPHA", 3, "G1", 160),
    ]
    assert store.entries().select("snv.*").columns == schemas.columns(
        schemas.VARIANT_FIELDS
    )
    assert to_sorted_rows(store.samples()) == [("QUIET",), (TOY_SAMPLE,), ("void",)]
    assert snapshot_mtimes(toy_folder) == mtimes_before


def test_reimport_by_sample_writes_nothing(spark, toy_folder, tmp_path):
    by_sample.import_vcf_by_sample(spark, toy_folder, str(tmp_path / "store"))
    mtimes_before = snapshot_mtimes(tmp_path / "store")
    by_sample.import_vcf_by_sample(spark, toy_folder, str(tmp_path / "store"))
    assert snapshot_mtimes(tmp_path / "store") == mtimes_before


@pytest.mark.parametrize(
    "job",
    [
        by_sample.import_vcf_by_sample,
        by_gene.import_vcf_by_gene,
        variant_collection.import_vcf_variants,
    ],
)
def test_rejects_output_path_inside_input_dir(spark, toy_folder, job):
    with pytest.raises(ValueError, match="outside"):
        job(spark, toy_folder, f"file://{toy_folder}/sub/../out")


def test_import_by_gene(spark, toy_folder, tmp_path):
    genes = by_gene.import_vcf_by_gene(spark, toy_folder, str(tmp_path / "genes"))
    records_by_gene = {row.gene: row for row in genes.whole_records().collect()}
    snv_counts = {gene: row.snv_count for gene, row in records_by_gene.items()}
    assert snv_counts == {"ALPHA": 4, "BETA.1": 1, "BETA1": 1, ".": 2}
    assert records_by_gene["."].effect == ".,."
    assert records_by_gene["ALPHA"].effect.split(",")[1:3] == [
        "synonymous_variant",
        "stop_gained",
    ]
    rows = records_by_gene["ALPHA"].snvs
    assert [(row.line_no, row.effect_no) for row in rows] == [
        (4, 1),
        (4, 2),
        (5, 1),
        (7, 1),
    ]
    assert (rows[0].snv.gen1_ar, rows[0].annotation.aa_pos) == (0.25, 17)
    assert rows[2].snv.lof[0].perc == 0.5


def test_import_by_gene_can_merge_dotted_names(spark, toy_folder, tmp_path):
    genes = by_gene.import_vcf_by_gene(
        spark, toy_folder, str(tmp_path / "genes"), strip_dots=True
    )
    beta_records = genes.whole_records(TOY_SAMPLE, ["BETA1"])
    assert to_sorted_rows(beta_records.select("gene", "ensg", "snv_count")) == [
        ("BETA.1", "G2", 2)
    ]


@pytest.mark.parametrize("stretch", [1, 2000])
def test_gene_has_one_record_across_files_and_line_number_gaps(
    spark, tmp_path, stretch
):
    positions = list(range(3000, 0, -1))
    files = {
        name: [
            make_command_header("S"),
            *(make_vcf_record(pos, "HOT") for pos in file_positions),
        ]
        for name, file_positions in (
            ("b.vcf", positions[1700:]),
            ("a.vcf", positions[:1700]),
        )
    }
    lines = vcf_lines(spark, files).selectExpr(
        "file_path", f"line_no * {stretch} line_no", "line"
    )
    genes = GeneCollection(spark, str(tmp_path / "genes"))
    genes.append(by_gene.extract_vcf_effects(lines, vcf.extract_sample_ids(lines)))
    assert to_sorted_rows(genes.records().drop("import_id")) == [
        ("S", "HOT", "HOT", "id-HOT", 3000)
    ]
    assert to_sorted_rows(genes.effects().select("snv_no", "snv.pos")) == list(
        enumerate(positions, 1)
    )
    assert genes.whole_records(positions="snv.pos").first().positions == positions


@pytest.mark.parametrize("strip_dots", [False, True])
def test_numbering_from_raw_lines_matches_numbering_effect_rows(
    spark, odd_tables, strip_dots
):
    # These malformed records are synthetic.
    info_fields = (
        "ANN=.,T|e|i|A,",
        "ANN=T|e|i|A,.",
        "ANN=T|e|i|X;DB;ANN=T|e|i|B,T|e|i|A;XANN=,",
        "ANN",
    )
    raw_lines = [f"1\t7\tANN=.\tC\tT\t.\t.\t{info}\tDP\t3\t" for info in info_fields]
    raw_lines += [
        make_vcf_record(8, "A", "B.1", "A", "", "B1"),
        make_vcf_record(9),
        "short",
        make_command_header("S"),
    ]
    rows = building.make_line_rows({"once.vcf": raw_lines, "twice.vcf": raw_lines})
    rows += building.make_line_rows({"twice.vcf": raw_lines})
    rows.append(
        {"file_path": "unnumbered.vcf", "line": make_vcf_record(1, "A", "B", "A")}
    )
    edge_case_lines = spark.read.parquet(f"{odd_tables}/vcf_lines.parquet")
    lines = building.make_table(spark, "vcf_lines", rows).unionByName(edge_case_lines)
    samples = vcf.extract_sample_ids(lines)
    records = vcf.attach_sample(vcf.records(lines), samples)
    expected = gene_records.number_effects(
        gene_records.to_effect_rows(records, strip_dots)
    )
    actual = by_gene.extract_vcf_effects(lines, samples, strip_dots=strip_dots)
    assert actual.dtypes == expected.dtypes
    assert sorted(map(str, actual.collect())) == sorted(map(str, expected.collect()))


def test_import_by_gene_appends_and_accepts_connector_options(
    spark, toy_folder, tmp_path
):
    for _ in range(2):
        genes = by_gene.import_vcf_by_gene(
            spark, toy_folder, f"{tmp_path}/out", compression="gzip"
        )
    assert [
        len(row.snvs) for row in genes.whole_records(gene_keys=["ALPHA"]).collect()
    ] == [4, 4]
    assert all(path.endswith(".gz.parquet") for path in genes.records().inputFiles())


@pytest.mark.parametrize("stop_with", [0, 1, 2])
def test_interrupted_import_resumes_without_rereading_committed_files(
    spark, tmp_path, stop_with
):
    files = {
        f"s{n}.vcf": ["#", *(make_vcf_record(pos, "A", "B") for pos in range(n))]
        for n in range(12)
    }
    input_dir = write_files(tmp_path / "in", files)
    output_path = str(tmp_path / "genes")

    def interrupt_import(remaining_batches):
        if remaining_batches == stop_with:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        by_gene.import_resumably(
            spark, input_dir, output_path, waves=3, before_commit=interrupt_import
        )
    committed_files = {
        row.file_path
        for row in by_gene.audit_imported_files(spark, output_path).collect()
    }
    assert len(committed_files) < len(files)
    commit_calls = []
    with mock.patch.object(by_gene, "read_files", wraps=by_gene.read_files) as read_spy:
        by_gene.import_resumably(
            spark, input_dir, output_path, waves=3, before_commit=commit_calls.append
        )
    opened_files = {name for call in read_spy.call_args_list for name in call.args[2]}
    assert opened_files == set(files) - committed_files
    assert len(commit_calls) == stop_with + 1
    assert set(
        to_sorted_rows(by_gene.audit_imported_files(spark, output_path).drop("source"))
    ) == {(f"s{n}.vcf", f"s{n}", n, 2 * n, 2 if n else 0) for n in range(12)}
    mtimes_before = snapshot_mtimes(output_path)
    by_gene.import_resumably(spark, input_dir, output_path, waves=3)
    assert snapshot_mtimes(output_path) == mtimes_before


def test_import_tracks_files_per_directory_and_rejects_modified_files(spark, tmp_path):
    output_path = str(tmp_path / "genes")
    for sample in ("S1", "S2"):
        input_dir = write_files(
            tmp_path / sample,
            {"tumor.vcf": [make_command_header(sample), make_vcf_record(1)]},
        )
        by_gene.import_resumably(spark, input_dir, output_path)
    audit = by_gene.audit_imported_files(spark, output_path)
    assert to_sorted_rows(audit.select("sample_id", "record_count")) == [
        ("S1", 1),
        ("S2", 1),
    ]
    write_files(tmp_path / "S2", {"tumor.vcf": [make_command_header("S2")]})
    with pytest.raises(ValueError, match="tumor.vcf .* has changed"):
        by_gene.import_resumably(spark, input_dir, output_path)


def test_resume_query_simulates_interruption_with_single_sample(spark, tmp_path):
    tables_dir = building.write_tables(
        tmp_path, vcf_lines=building.make_line_rows({"S.vcf": [make_vcf_record(1)]})
    )
    with mock.patch.object(
        RunLog, "complete", autospec=True, side_effect=RunLog.complete
    ) as complete_spy:
        assert to_sorted_rows(queries.import_vcf_resume(spark, tables_dir)) == [
            ("S.vcf", "S", 1, 1, 1)
        ]
    assert [call.args[1] for call in complete_spy.call_args_list] == [2]


def test_files_in_same_hash_bucket_are_stored_once(spark, tmp_path):
    files = {
        f"s{n}.vcf": [make_vcf_record(pos, "A", "B") for pos in range(n)]
        for n in range(1, 7)
    }
    tables_dir = building.write_tables(
        tmp_path, vcf_lines=building.make_line_rows(files)
    )
    with mock.patch("varloom.operators.partitioning.FILTER_SLOTS", 1):
        audit = to_sorted_rows(queries.import_vcf_resume(spark, tables_dir))
    assert audit == [(f"s{n}.vcf", f"s{n}", n, 2 * n, 2) for n in range(1, 7)]


def test_resumable_import_handles_null_duplicate_and_empty_lines(spark, tmp_path):
    # These edge-case lines are synthetic.
    files = {
        "a.vcf": [
            make_vcf_record(1, "A", "B"),
            make_command_header("S"),
            None,
            "",
            make_command_header("LATER"),
        ],
        "b.vcf": [make_command_header("S"), make_vcf_record(2, "A")],
        "bare.vcf": [make_command_header("T")],
        "void.vcf": [None],
        "notes.txt": [make_vcf_record(3, "A")],
        None: [make_vcf_record(4, "A")],
    }
    rows = building.make_line_rows(files) + building.make_line_rows(
        {"b.vcf": files["b.vcf"]}
    )
    rows += [
        {"file_path": "c.vcf", "line": line}
        for line in (make_command_header("U"), "short")
    ]
    output_path = str(tmp_path / "genes")
    by_gene.load_resumably(
        building.make_table(spark, "vcf_lines", rows), output_path, "lines", waves=1
    )
    assert to_sorted_rows(
        by_gene.audit_imported_files(spark, output_path).drop("source")
    ) == [
        ("a.vcf", "S", 1, 2, 2),
        ("b.vcf", "S", 1, 2, 1),
        ("bare.vcf", "T", 0, 0, 0),
        ("c.vcf", "c", 0, 1, 1),
        ("void.vcf", "void", 0, 0, 0),
    ]
    effects = spark.read.parquet(f"{output_path}/effects").filter("gene = 'A'")
    expected_numbering = [(1, "a.vcf"), (2, "b.vcf"), (3, "b.vcf")]
    assert to_sorted_rows(effects.select("snv_no", "file_path")) == expected_numbering
    for file_metadata in spark.read.parquet(f"{output_path}/files").collect():
        file_lines = [
            row["line"] for row in rows if row["file_path"] == file_metadata.file_path
        ]
        assert file_metadata.size == sum(
            len(text) + 1 for text in file_lines if text is not None
        )
    with pytest.raises(ValueError, match="a.vcf in lines has changed"):
        by_gene.load_resumably(
            building.make_table(spark, "vcf_lines", rows[1:]), output_path, "lines"
        )


def test_imported_variants_work_with_downstream_analysis(spark, toy_folder, tmp_path):
    output_path = str(tmp_path / "variants")
    for _ in range(2):
        variant_collection.import_vcf_variants(spark, toy_folder, output_path)
    variants = spark.read.parquet(output_path)
    assert variants.dtypes == building.make_table(spark, "somatic_variants").dtypes
    assert to_sorted_rows(variants.select("variant_id")) == [
        (variant_id,) for variant_id in range(1, 13)
    ]
    panels = building.make_table(
        spark, "gene_panels", [{"panel": "key_genes", "gene": "ALPHA"}]
    )
    assert to_sorted_rows(splicing.synonymous_splice_screen(variants, panels)) == [
        ("ALPHA", 1, 1, True)
    ]


def test_variant_table_round_trip_preserves_records(spark, tmp_path):
    records = vcf.records(vcf_lines(spark, {"toy.vcf": TOY_VCF}))
    rendered_lines = [row.line for row in flat_tables.render_lines(records).collect()]
    files = {"toy.csv": ["any header", *rendered_lines, "cut\toff"]}
    lines = building.make_table(
        spark, "extract_lines", building.make_line_rows(files, sample_id="S")
    )
    store = SampleStore(spark, str(tmp_path / "store"))
    by_sample.load_variant_tables(lines, store, str(tmp_path / "rejects"))

    def to_comparable_rows(df):
        return to_sorted_rows(df.select("snv.*").drop("cosmic_c", "cosmic_nc"))

    assert to_comparable_rows(store.entries()) == to_comparable_rows(
        vcf.with_variant_record(records)
    )
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert to_sorted_rows(rejects.select("line", "reason")) == [
        ("cut\toff", "field_count")
    ]


def test_effect_table_load_reports_rejection_reasons(spark, tmp_path):
    header = "\t".join(
        ["POS", "ANN[*].GENE", "ANN[*].GENEID", "ANN[*].EFFECT", "GEN[0].DP"]
    )
    files = {
        "good.csv": [header, '5\tA.1\tG\t"e\t.', "6\tA1"],
        "twice.csv": [header + "\tP.OS"],
        "lacking.csv": ["POS"],
    }
    rows = building.make_line_rows(files, sample_id="S")
    rows.append(
        {"file_path": "headless.csv", "line_no": 2, "sample_id": "S", "line": header}
    )
    lines = building.make_table(spark, "extract_lines", rows)
    genes = GeneCollection(spark, str(tmp_path / "genes"))
    by_gene.load_effect_tables(lines, genes, str(tmp_path / "rejects"))
    (gene_record,) = genes.whole_records().collect()
    assert gene_record.snvs[0].snv == {
        "POS": "5",
        "ANN[*]GENE": "A.1",
        "ANN[*]GENEID": "G",
        "ANN[*]EFFECT": '"e',
        "GEN[0]DP": ".",
    }
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejects")).select("file_path", "reason")
    ) == [
        ("good.csv", "field_count"),
        ("headless.csv", "no_header"),
        ("lacking.csv", "missing_column"),
        ("twice.csv", "repeated_column"),
    ]


@pytest.mark.parametrize(
    ("table", "validate", "records"),
    [
        ("vcf_lines", upkeep.validate_vcf, vcf.records),
        ("gtf_lines", features.validate_gtf, gtf.records),
    ],
)
def test_validation_outputs_each_record_exactly_once(
    spark, odd_tables, tmp_path, table, validate, records
):
    lines = spark.read.parquet(f"{odd_tables}/{table}.parquet")
    columns = ("file_path", "line_no", "line")
    quarantined = validate(lines, str(tmp_path / "out")).select(*columns)
    passed = spark.read.parquet(str(tmp_path / "out" / "status=passed")).select(
        *columns
    )
    assert to_sorted_rows(passed.union(quarantined)) == to_sorted_rows(
        records(lines).select(*columns)
    )


def test_merge_release_is_idempotent(spark, odd_tables, tmp_path):
    existing_exons = gene_model.get_exons(
        spark.read.parquet(f"{odd_tables}/feature_docs.parquet")
    )
    release = gtf.parse_features(spark.read.parquet(f"{odd_tables}/gtf_lines.parquet"))
    features.merge_release(existing_exons, release, str(tmp_path / "once"))
    merged_exons = spark.read.parquet(str(tmp_path / "once"))
    report = features.merge_release(merged_exons, release, str(tmp_path / "twice"))
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "twice"))
    ) == to_sorted_rows(merged_exons)
    assert {row.status for row in report.collect()} == {"kept", "unchanged"}
