"""Test helpers for building small input tables and VCF text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varloom.sources import tables

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)

TABLE_SCHEMAS = {
    **tables.TABLE_SCHEMAS,
    "feature_docs": """feature_id bigint, seqname string, source string, feature_type string,
        start_pos string, end_pos string, score string, strand string, frame string,
        attributes struct<gene_id: string, transcript_id: string, exon_number: int>""",
}


def _build_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    return pa.Table.from_pylist(list(rows), schema)


def make_table(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a DataFrame with the named input table's schema; missing values are null."""
    return spark.createDataFrame(_build_arrow_table(table_name, rows))


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write all input tables to `folder` as Parquet; unspecified tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _build_arrow_table(name, rows.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def make_variant_rows(rows: Iterable[Mapping]) -> list[dict]:
    """Build variant rows with sequential ids from 1 and defaults for non-nullable columns."""
    defaults = {"sample_id": "S", "chrom": "1", "pos": 1, "ref": "C", "alt": "T"}
    return [
        {"variant_id": variant_id, "imported_at": BASE_TIMESTAMP, **defaults, **row}
        for variant_id, row in enumerate(rows, 1)
    ]


def variants(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a `somatic_variants` DataFrame from the given rows."""
    return make_table(spark, "somatic_variants", make_variant_rows(rows))


def make_feature(
    kind: str, start: int, end: int, gene_id: str, transcript_id: str, **overrides: str
) -> dict:
    """Build a feature row; keyword arguments override the default column values."""
    return {
        "seqname": "1",
        "source": "protein_coding",
        "feature_type": kind,
        "start_pos": str(start),
        "end_pos": str(end),
        "score": ".",
        "strand": "+",
        "frame": ".",
        "attributes": {"gene_id": gene_id, "transcript_id": transcript_id},
        **overrides,
    }


def make_line_rows(
    files: Mapping[str, Iterable[str]], **extra_columns: object
) -> list[dict]:
    """Build one row per line of the given files."""
    return [
        {"file_path": path, "line_no": line_no, "line": line, **extra_columns}
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def vcf_lines(spark: SparkSession, files: Mapping[str, Iterable[str]]) -> DataFrame:
    """Create a `vcf_lines` DataFrame from a mapping of file paths to lines."""
    return make_table(spark, "vcf_lines", make_line_rows(files))


def write_files(folder: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write text files under `folder`."""
    for relative_path, lines in files.items():
        path = folder / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(folder)


def make_command_header(sample_id: str) -> str:
    """Build the SnpEff header line from which a file's sample id is parsed."""
    return f'##SnpEffCmd="SnpEff model /in/normal-{sample_id} "'


def make_vcf_record(pos: int, *genes: str, callers: int | str = 2) -> str:
    """Build a VCF record with one missense annotation per gene."""
    ann = ",".join(f"T|missense_variant|MODERATE|{gene}|id-{gene}" for gene in genes)
    return (
        f"1\t{pos}\t.\tC\tT\t.\tPASS\tCALLERS_COUNT={callers};ANN={ann}\tGT\t0/0\t0/1"
    )


def snapshot_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time of every file under `folder`, for change detection."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path): path.stat().st_mtime_ns for path in files}
