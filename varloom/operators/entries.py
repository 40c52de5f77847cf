"""Entries of the by-sample store: variants keyed by sample, gene and ordinal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from varloom.functions.variants import MIN_CALLERS
from varloom.operators import vcf
from varloom.operators.ordering import LINE_BLOCK, number_rows
from varloom.schemas import ENTRY_KEY
from varloom.sources.workspace import materialize

LINE_HASH = "xxhash64(file_path, line_no, line) AS line_hash"


def select_consensus_records(
    lines: DataFrame, samples: DataFrame, min_callers: int | None = MIN_CALLERS
) -> DataFrame:
    """Return the unparsed consensus records with their `sample_id` and `gene` keys."""
    consensus = vcf.filter_consensus(vcf.records(lines), min_callers).drop(
        "callers_count"
    )
    return vcf.attach_sample(vcf.with_first_gene(consensus), samples)


def with_gene_ordinal(df: DataFrame, then_by: Sequence[str] = ()) -> DataFrame:
    """Add `ordinal`, the 1-based row number within each sample and gene, in source order."""
    numbered = number_rows(
        df,
        keys=["sample_id", "gene"],
        blocks=["file_path", LINE_BLOCK],
        order=["line_no", *then_by],
        name="ordinal",
    )
    return numbered.withColumn("ordinal", expr("int(ordinal)"))


def to_entries(records: DataFrame) -> DataFrame:
    """Replace each record's raw `line` with the parsed variant record and its gene IDs."""
    return vcf.with_variant_record(records).selectExpr(
        *(name for name in records.columns if name != "line"),
        "get(snv.ann, 0).geneid AS ensg",
        "snv",
        "get(snv.lof, 0).geneid AS lof_geneid",
        LINE_HASH,
    )


def build_vcf_entries(
    lines: DataFrame, samples: DataFrame, min_callers: int | None = MIN_CALLERS
) -> DataFrame:
    """Build numbered entries from VCF lines.

    The filtered records are materialized because numbering scans its input twice. They are
    shuffled as raw text, which is smaller than their typed form, and are fully parsed only
    afterwards.
    """
    records = materialize(
        select_consensus_records(lines, samples, min_callers), "filed-records"
    )
    return to_entries(with_gene_ordinal(records))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each entry's latest update with a non-null `snv`; ties go to the higher `update_id`."""
    window = Window.partitionBy(*ENTRY_KEY).orderBy(
        desc("issued_at"), desc("update_id")
    )
    ranked = updates.filter("snv IS NOT NULL").withColumn(
        "_rank", row_number().over(window)
    )
    # Spark also applies this limit before the shuffle, so frequently updated entries stay cheap.
    return ranked.filter("_rank = 1").drop("_rank")


def filter_newer_updates(
    updates: DataFrame, entries: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Keep updates newer than their entry's last write, if any, adding its `passthrough_cols`."""
    existing = entries.selectExpr(
        *ENTRY_KEY, *passthrough_cols, "(issued_at, update_id) AS _written"
    )
    is_newer = "_written IS NULL OR _written < (issued_at, update_id)"
    return (
        updates.join(existing, list(ENTRY_KEY), "left")
        .filter(is_newer)
        .drop("_written")
    )


def lookup_entries(
    entries: DataFrame,
    sample_id: str | None = None,
    genes: str | Sequence[str] | DataFrame | None = None,
) -> DataFrame:
    """Filter entries by sample, by genes, or by both. Names must match exactly.

    `genes` is a name, a list of names, or a DataFrame with a `gene` column. Literal names are
    pushed down to the scan.
    """
    if sample_id is not None:
        entries = entries.filter(col("sample_id") == sample_id)
    if genes is None:
        return entries
    if isinstance(genes, DataFrame):
        # Use an inner join: a semi join would prevent nested column pruning of the variant record.
        return entries.join(genes.select("gene").distinct(), "gene").select(
            *entries.columns
        )
    return entries.filter(
        col("gene").isin([genes] if isinstance(genes, str) else list(genes))
    )


def count_entries_by_gene(entries: DataFrame) -> DataFrame:
    """Count entries per sample and gene, and flag whether their ordinals are contiguous from 1."""
    return entries.groupBy("sample_id", "gene").agg(
        count("*").alias("variant_count"),
        F.max("ordinal").alias("highest_ordinal"),
        expr("min(ordinal) = 1 AND max(ordinal) = count(*) AS complete"),
    )
