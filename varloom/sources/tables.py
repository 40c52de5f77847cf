"""Named input tables, stored in a single directory as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varloom.schemas import VARIANT_FIELDS, VARIANT_TYPE
from varloom.sources.collections import read_collection

_LINE_POSITION_SCHEMA = "file_path string, line_no bigint"
_VARIANT_SCHEMA = ", ".join(
    f"{field.column} {field.sql_type}" for field in VARIANT_FIELDS
)
_ENTRY_SCHEMA = (
    f"sample_id string, gene string, ordinal int, ensg string, snv {VARIANT_TYPE}"
)

TABLE_SCHEMAS = {
    "vcf_lines": f"{_LINE_POSITION_SCHEMA}, line string",
    "gtf_lines": f"{_LINE_POSITION_SCHEMA}, line string",
    "extract_lines": f"{_LINE_POSITION_SCHEMA}, sample_id string, layout string, line string",
    "somatic_variants": f"variant_id bigint, sample_id string, {_VARIANT_SCHEMA}, imported_at timestamp",
    "sample_records": _ENTRY_SCHEMA,
    "record_updates": f"update_id bigint, {_ENTRY_SCHEMA}, issued_at timestamp",
    "sample_docs": "document_id bigint, body string",
    "tumor_samples": "sample_id string, study string, patient_id bigint, visit int",
    "assay_labels": "variant_id bigint, assay string, outcome int, reported_at timestamp",
    "gene_panels": "panel string, gene string",
}
"""The read schema for each table.

`feature_docs` is intentionally omitted: its coordinates may be strings or integers and its
attributes a struct or a map, so its schema is inferred from the files.
"""


def get_table_location(folder: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from a directory."""
    return read_collection(
        spark, get_table_location(folder, name), schema=TABLE_SCHEMAS.get(name)
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a directory, in the order given."""
    return [read_table(spark, folder, name) for name in names]
