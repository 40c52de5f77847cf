"""Tests for reading and writing text files as numbered lines."""

import gzip

import pytest

from tests.building import write_files
from tests.comparing import to_sorted_rows
from varloom.sources.text_files import (
    read_lines,
    read_table_folder,
    read_vcf_folder,
    stage_lines,
    write_lines_per_file,
)


def test_line_numbers_are_independent_of_input_splits(spark, tmp_path, configured):
    files = {
        name: [f"{name} {'x' * (n % 40)}" for n in range(1500)]
        for name in ("a.vcf", "b.vcf")
    }
    configured(
        {
            "spark.sql.files.maxPartitionBytes": 4000,
            "spark.sql.files.openCostInBytes": 10,
        }
    )
    lines = read_vcf_folder(spark, write_files(tmp_path, files))
    configured({"spark.sql.files.maxPartitionBytes": 7000})
    assert to_sorted_rows(lines) == [
        (name, line_no, line)
        for name in files
        for line_no, line in enumerate(files[name], 1)
    ]


def test_reads_only_top_level_vcf_files(spark, tmp_path):
    included = ["0.vcf", "a b+c%41.vcf", "é[1].vcf"]
    ignored = [
        "notes.txt",
        "upper.VCF",
        "packed.vcf.bak",
        "sub.vcf/nested.vcf",
        "run=1/nested.vcf",
    ]
    ignored += ["file_path=exported.vcf/part-0", "_notes.txt"]
    folder = write_files(
        tmp_path / "in [put]", {name: ["line"] for name in included + ignored}
    )
    assert to_sorted_rows(read_vcf_folder(spark, folder)) == [
        (name, 1, "line") for name in included
    ]


def test_empty_file_yields_placeholder_row(spark, tmp_path):
    folder = write_files(tmp_path, {"empty one.vcf": [], "full.vcf": ["line"]})
    assert to_sorted_rows(read_vcf_folder(spark, folder)) == [
        ("empty one.vcf", 0, None),
        ("full.vcf", 1, "line"),
    ]


def test_folder_without_vcf_files_yields_no_rows(spark, tmp_path):
    assert (
        to_sorted_rows(
            read_vcf_folder(spark, write_files(tmp_path, {"notes.txt": ["x"]}))
        )
        == []
    )


def test_read_vcf_folder_rejects_file_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_vcf_folder(spark, f"{write_files(tmp_path, {'a.vcf': ['x']})}/a.vcf")


@pytest.mark.parametrize("name", ["_b.vcf", ".c.vcf"])
def test_read_vcf_folder_fails_on_hidden_vcf_file(spark, tmp_path, name):
    with pytest.raises(ValueError, match=name):
        read_vcf_folder(spark, write_files(tmp_path, {name: ["x"], "seen.vcf": ["x"]}))


def test_line_text_is_not_materialized(spark, tmp_path):
    lines = read_vcf_folder(spark, write_files(tmp_path, {"a.vcf": ["x"]}))
    materialized_dfs = [spark.read.parquet(path) for path in lines.inputFiles()]
    assert materialized_dfs and not any(
        "x" in row for df in materialized_dfs for row in df.collect()
    )


def test_reads_gzip_with_crlf_line_endings(spark, tmp_path):
    path = tmp_path / "model.gtf.gz"
    path.write_bytes(gzip.compress(b"one\r\n\r\nthree"))
    lines = read_lines(spark, str(path), directly_in=str(tmp_path))
    assert to_sorted_rows(lines) == [
        (path.name, 1, "one"),
        (path.name, 2, ""),
        (path.name, 3, "three"),
    ]


def test_flat_table_sample_id_is_derived_from_file_name(spark, tmp_path):
    lines = read_table_folder(spark, write_files(tmp_path, {"S.1.csv": ["POS"]}))
    assert to_sorted_rows(lines) == [("S.1.csv", 1, "POS", "S.1")]


def test_files_in_subfolders_are_never_opened(spark, tmp_path):
    # The second file is deliberately invalid gzip, so reading it would fail.
    folder = write_files(
        tmp_path, {"S.csv": ["POS"], "old/broken.csv.gz": ["plain text"]}
    )
    assert read_table_folder(spark, folder).count() == 1


def test_written_lines_round_trip(spark, tmp_path):
    large_file = spark.range(1, 50_000).selectExpr(
        "'long.vcf' file_path", "id line_no", "hex(id) line"
    )
    lines = large_file.union(spark.sql("SELECT 'a=b %41+é.vcf', 1, ''"))
    write_lines_per_file(lines, str(tmp_path / "out"))
    assert to_sorted_rows(
        read_vcf_folder(spark, str(tmp_path / "out"), exported=True)
    ) == to_sorted_rows(lines)


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_large_file_among_small_files_is_split_into_ordered_parts(
    spark, configured, tmp_path, partitions
):
    configured({"spark.sql.shuffle.partitions": partitions})
    large_file = spark.range(1, 80_000).selectExpr("'long' file_path", "id line_no")
    small_files = spark.range(100_000).selectExpr("string(id % 10)", "id DIV 10 + 1")
    lines, num_blocks = stage_lines(
        large_file.union(small_files).selectExpr("*", "string(line_no) line"), "lines"
    )
    assert num_blocks == 5
    write_lines_per_file(lines, str(tmp_path / "out"), blocks=num_blocks)
    for name, num_lines, num_parts in (
        ("long", 79_999, min(partitions, 5)),
        ("7", 10_000, 1),
    ):
        parts = sorted((tmp_path / "out" / f"file_path={name}").glob("part-*"))
        assert len(parts) == num_parts
        written_lines = "".join(part.read_text() for part in parts).split()
        assert list(map(int, written_lines)) == list(range(1, num_lines + 1))


@pytest.mark.parametrize(
    "line_no", ["id + 1", "IF(id = 0, 1000000000, id % 100)", "bigint(NULL)"]
)
def test_large_sparse_or_unnumbered_files_fall_back_to_range_partitioning(
    spark, line_no
):
    assert (
        stage_lines(spark.range(50_000).selectExpr(f"{line_no} line_no"), "lines")[1]
        is None
    )
