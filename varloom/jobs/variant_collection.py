"""Jobs that load the variant collection, the flat table used by the cohort analyses."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from varloom import schemas
from varloom.operators import vcf
from varloom.operators.ordering import LINE_BLOCK, number_rows
from varloom.sources.collections import append_collection, read_collection
from varloom.sources.filesystem import Folder, validate_target_outside_source
from varloom.sources.text_files import read_vcf_folder


def load_vcf_lines(
    lines: DataFrame, location: str, imported_at: datetime | None = None
) -> None:
    """Append every VCF record to the collection as a typed row, with no caller filter.

    `variant_id` is assigned in file and line order, continuing from the highest stored id, so
    the new rows of a reloaded sample take precedence as its calls.
    """
    spark = lines.sparkSession
    max_id = 0
    if Folder(spark, location).exists():
        existing_ids = read_collection(spark, location, schema="variant_id bigint")
        max_id = existing_ids.agg(F.max("variant_id")).first()[0] or 0
    numbered = number_rows(
        vcf.records(lines),
        keys=[],
        blocks=["file_path", LINE_BLOCK],
        order=["line_no"],
        name="no",
    )
    records_with_sample = vcf.attach_sample(numbered, vcf.extract_sample_ids(lines))
    variants = vcf.with_fields(records_with_sample, schemas.VARIANT_FIELDS).select(
        (col("no") + max_id).alias("variant_id"),
        "sample_id",
        *schemas.columns(schemas.VARIANT_FIELDS),
        lit(imported_at or datetime.now(UTC)).alias("imported_at"),
    )
    append_collection(variants, location)


def import_vcf_variants(
    spark: SparkSession, folder: str, location: str, exported: bool = False
) -> None:
    """Append the records of a folder's top-level `.vcf` files to the variant collection."""
    validate_target_outside_source(spark, folder, location)
    load_vcf_lines(read_vcf_folder(spark, folder, exported), location)
