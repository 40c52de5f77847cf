"""End-to-end CLI tests, from input files to printed output."""

import pytest

from tests.building import write_files
from tests.toy_files import TOY_GTF, TOY_SAMPLE, TOY_VCF
from varloom.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def folder(tmp_path):
    return write_files(tmp_path / "in", {"toy.vcf": TOY_VCF, "toy.gtf": TOY_GTF})


def test_gene_model_commands(run, folder, tmp_path):
    assert (
        run("validate-gtf", f"{folder}/toy.gtf", tmp_path / "checked").count("ids|")
        == 2
    )
    run("import-gtf", f"{folder}/toy.gtf", tmp_path / "features")
    assert "130.2" in run("exon-lengths", tmp_path / "features")


def test_by_sample_commands(spark, run, folder, tmp_path, odd_tables):
    store = tmp_path / "store"
    run("import-by-sample", folder, store, "--min-callers", "any")
    assert (
        run("lookup", store, "--sample", TOY_SAMPLE, "--genes", "BETA1").count(
            TOY_SAMPLE
        )
        == 1
    )
    run("watch", folder, store, tmp_path / "checkpoint", "--once")
    run(
        "apply-updates",
        f"{odd_tables}/record_updates.parquet",
        store,
        tmp_path / "rejects",
    )
    run("compact", store)
    assert run("gene-index", store, "--genes", "ALPHA").count(TOY_SAMPLE) == 1
    run("export-documents", store, tmp_path / "documents")
    documents = spark.read.parquet(str(tmp_path / "documents"))
    assert set(documents.filter(documents.sample_id == TOY_SAMPLE).first().genes) == {
        ".",
        "ALPHA",
    }


def test_by_gene_commands(spark, run, folder, tmp_path):
    run(
        "import-by-gene", folder, tmp_path / "genes", "--format", "json", "--strip-dots"
    )
    assert (
        run("gene-records", tmp_path / "genes", "--format", "json").count(TOY_SAMPLE)
        == 3
    )
    run("resume-by-gene", folder, tmp_path / "waves", "--output", tmp_path / "account")
    assert tuple(spark.read.parquet(str(tmp_path / "account")).first())[-3:] == (
        6,
        8,
        4,
    )


def test_validation_commands(run, folder, tmp_path):
    assert TOY_SAMPLE in run("scan", folder)
    assert run("validate-vcf", folder, tmp_path / "checked").count("callers|") == 1
    run("filter-consensus", folder, tmp_path / "out", "--min-callers", 12)
    (part_file,) = (tmp_path / "out").glob("*/part-*")
    assert part_file.read_text().count("CALLERS_COUNT") == 1


@pytest.mark.parametrize(
    ("options", "stored"), [([], "out/entries"), (["--per-effect"], "out/records")]
)
def test_exported_tables_can_be_imported(spark, run, folder, tmp_path, options, stored):
    run("export-tables", folder, tmp_path / "tables", *options)
    paths = (tmp_path / name for name in ("tables", "out", "rejects"))
    run("import-tables", *paths, "--exported", *options)
    imported_df = spark.read.parquet(str(tmp_path / stored))
    assert imported_df.filter("sample_id = 'toy' AND ensg = 'G1'").count()


def test_named_query_runs_on_imported_variants(run, folder, tmp_path):
    run("import-variants", folder, tmp_path / "tables" / "somatic_variants.parquet")
    assert "BETA.1,BETA1" in run("query", "gene_key_collisions", tmp_path / "tables")


@pytest.mark.parametrize("command", ["scan", "lookup", "exon-lengths"])
def test_missing_path_exits_with_error(run, tmp_path, capsys, command):
    with pytest.raises(SystemExit, match="1"):
        run(command, tmp_path / "mistyped")
    assert "mistyped" in capsys.readouterr().err
