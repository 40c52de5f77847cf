"""Jobs that export variants as text or documents. Output paths must not already exist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit

from varloom.analysis.collection import select_calls
from varloom.functions import text
from varloom.functions.variants import IS_CONSENSUS, MIN_CALLERS
from varloom.operators import documents, maf, vcf
from varloom.operators.flat_tables import VARIANT_TABLE, TableFormat, render_lines
from varloom.operators.ordering import number_rows, position_block
from varloom.schemas import SITE_KEY
from varloom.sources.collections import read_collection
from varloom.sources.text_files import stage_lines, write_lines, write_lines_per_file
from varloom.sources.workspace import materialize

COHORT_HEADER = (
    "##fileformat=VCFv4.1",
    '##INFO=<ID=NS,Number=1,Type=Integer,Description="Samples with a consensus call">',
    "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO",
)


def export_consensus_vcfs(
    lines: DataFrame, folder: str, min_callers: int | None = MIN_CALLERS
) -> DataFrame:
    """Copy each VCF file, keeping its header and the records with at least `min_callers` callers.

    Returns the retained records with their `callers_count`.
    """
    vcf_lines = vcf.records(lines, keep_headers=True)
    consensus_lines = vcf.filter_consensus(vcf_lines, min_callers, keep_headers=True)
    # The flag lets downstream steps distinguish records from headers without reading the text.
    staged, blocks = stage_lines(
        consensus_lines.withColumn("is_header", expr(text.IS_HEADER)), "consensus"
    )
    write_lines_per_file(staged, folder, blocks=blocks)
    return staged.filter("NOT is_header").drop("is_header")


def export_tables(
    lines: DataFrame,
    folder: str,
    table_format: TableFormat = VARIANT_TABLE,
    min_callers: int | None = MIN_CALLERS,
) -> DataFrame:
    """Write one flat table per VCF file: the header, then the rows in source order.

    Returns the rendered rows in `line`, along with their source positions.
    """
    records = vcf.filter_consensus(vcf.records(lines), min_callers)
    rows, blocks = stage_lines(render_lines(records, table_format), "table-rows")
    files = lines.filter(vcf.IS_VCF_FILE).select("file_path").distinct()
    headers = files.withColumn("line", lit("\t".join(table_format.labels)))
    tables = rows.unionByName(headers, allowMissingColumns=True)
    write_lines_per_file(
        tables, folder, ["effect_no"] if table_format.per_effect else [], blocks
    )
    return rows


def export_cohort_vcf(variants: DataFrame, folder: str) -> DataFrame:
    """Write all consensus sites as one sorted, sites-only VCF with sample counts.

    Concatenate the part files in `folder` by name to get the VCF. Returns `record_no` and `line`.
    """
    sites = (
        variants.filter(IS_CONSENSUS)
        .groupBy(*SITE_KEY)
        .agg(F.min("id").alias("id"), count_distinct("sample_id").alias("samples"))
    )
    line_expr = "concat_ws('\t', chrom, pos, nvl(id, '.'), ref, alt, '.', 'PASS', 'NS=' || samples)"
    records = materialize(
        sites.selectExpr(*SITE_KEY, f"{line_expr} AS line"), "cohort-sites"
    )
    # The header has a null chromosome, so it sorts first.
    header = variants.sparkSession.range(1).select(
        lit("\n".join(COHORT_HEADER)).alias("line")
    )
    write_lines(records.unionByName(header, allowMissingColumns=True), folder, SITE_KEY)
    numbered = number_rows(
        records,
        keys=[],
        blocks=["chrom", position_block("pos")],
        order=SITE_KEY,
        name="record_no",
    )
    return numbered.select("record_no", "line")


def export_maf(variants: DataFrame, folder: str) -> DataFrame:
    """Write the consensus calls as one sorted MAF table, with one line per sample and allele.

    Concatenate the part files in `<folder>/table` by name to get the MAF. Unsupported alleles are
    written to the `<folder>/skipped` collection with a `reason`. Returns the exported rows.
    """
    consensus_calls = select_calls(
        variants, consensus=IS_CONSENSUS, **maf.CALL_VALUES
    ).filter("consensus")
    alleles = materialize(
        maf.split_alleles(consensus_calls.drop("consensus")), "alleles"
    )
    alleles.filter("reason IS NOT NULL").write.parquet(f"{folder}/skipped")
    rows = maf.to_maf(alleles.filter("reason IS NULL"))
    field_exprs = ", ".join(f"nvl(string({name}), '')" for name in maf.HEADER)
    lines = rows.selectExpr("*", f"concat_ws('\t', {field_exprs}) AS line")
    header = variants.sparkSession.range(1).select(lit("\t".join(maf.HEADER.values())))
    write_lines(
        lines.unionByName(header.toDF("line"), allowMissingColumns=True),
        f"{folder}/table",
        ["chromosome", "start_position", "variant_id", "allele_no"],
    )
    return rows


def export_sample_documents(
    entries: DataFrame, samples: DataFrame, location: str, format: str = "parquet"
) -> DataFrame:
    """Write one nested document per sample, chunking large ones, and return them as stored."""
    sample_docs = documents.to_sample_documents(entries, samples)
    sample_docs.write.save(location, format=format)
    return read_collection(entries.sparkSession, location, format, sample_docs.schema)
