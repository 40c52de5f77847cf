"""Jobs that store gene records: every predicted effect, grouped by sample and gene."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, pmod, xxhash64

from varloom.operators import flat_tables, gene_records, vcf
from varloom.operators.partitioning import prefilter_by_keys, salted_lookup
from varloom.sources.collections import append_collection, union_collections
from varloom.sources.filesystem import Folder, validate_target_outside_source
from varloom.sources.gene_collection import GeneCollection
from varloom.sources.runs import RunLog
from varloom.sources.text_files import list_folder, read_files, read_vcf_folder
from varloom.sources.workspace import materialize

_FILES_SCHEMA = "source string, file_path string, size bigint, sample_id string"
_SOURCE_LINES_SCHEMA = "gene string, file_path string, line_no bigint"


def extract_vcf_effects(
    lines: DataFrame,
    samples: DataFrame,
    min_callers: int | None = None,
    strip_dots: bool = False,
) -> DataFrame:
    """Extract effect rows, numbered by `snv_no`, from the VCF files listed in `samples`."""
    records = vcf.filter_consensus(vcf.records(lines), min_callers).drop(
        "callers_count"
    )
    return gene_records.to_numbered_effect_rows(records, samples, strip_dots)


def import_vcf_by_gene(
    spark: SparkSession,
    folder: str,
    location: str,
    format: str = "parquet",
    min_callers: int | None = None,
    strip_dots: bool = False,
    exported: bool = False,
    **options: str,
) -> GeneCollection:
    """Append gene records from a folder's top-level `.vcf` files to a collection.

    By default no VCF records are filtered out. `options` are passed to the connector.
    """
    validate_target_outside_source(spark, folder, location)
    lines = read_vcf_folder(spark, folder, exported)
    collection = GeneCollection(spark, location, format, **options)
    collection.append(
        extract_vcf_effects(
            lines, vcf.extract_sample_ids(lines), min_callers, strip_dots
        )
    )
    return collection


def import_resumably(
    spark: SparkSession,
    folder: str,
    location: str,
    waves: int = 8,
    before_commit: Callable[[int], None] | None = None,
) -> None:
    """Import the gene records of each VCF file exactly once, even across restarts.

    Pending files are split by sample into at most `waves` batches. Each batch commits its records
    and file manifest as one run, so an interruption loses at most the current batch and committed
    files are never reread. Files are identified by folder and name; the job fails if a file's size
    has changed since it was imported. `before_commit` is called with the number of remaining
    batches after each run is written; if it raises, that run stays uncommitted and invisible.
    """
    validate_target_outside_source(spark, folder, location)
    sizes = list_folder(spark, folder, ".vcf")
    file_listing = pa.table(
        {
            "file_path": pa.array(sizes, pa.string()),
            "size": pa.array(sizes.values(), pa.int64()),
        }
    )

    def read_file_lines(files: DataFrame) -> DataFrame:
        return read_files(
            spark, folder, [name for (name,) in files.select("file_path").collect()]
        )

    input_files = spark.createDataFrame(file_listing).withColumn(
        "source", lit(Folder(spark, folder).uri)
    )
    _load_in_batches(
        input_files, read_file_lines, RunLog(spark, location), waves, before_commit
    )


def load_resumably(
    lines: DataFrame,
    location: str,
    source: str,
    waves: int = 8,
    before_commit: Callable[[int], None] | None = None,
) -> None:
    """Load a lines DataFrame like `import_resumably`, identifying files by `source` and name."""

    def read_file_lines(files: DataFrame) -> DataFrame:
        return prefilter_by_keys(lines, files, ["file_path"])

    file_summary = materialize(vcf.summarize_files(lines), "outline")
    sizes = file_summary.groupBy("file_path").agg(F.sum("size").alias("size"))
    input_files = sizes.withColumn("source", lit(source))
    run_log = RunLog(lines.sparkSession, location)
    _load_in_batches(
        input_files, read_file_lines, run_log, waves, before_commit, file_summary
    )


def _load_in_batches(
    input_files: DataFrame,
    read_file_lines: Callable[[DataFrame], DataFrame],
    run_log: RunLog,
    waves: int,
    before_commit: Callable[[int], None] | None,
    file_summary: DataFrame | None = None,
) -> None:
    """Load the pending input files, committing one run per batch.

    `read_file_lines` returns the lines of the given files; the joins drop lines of any other files.
    Passing `file_summary` avoids reading the pending files just to extract their sample ids.
    """
    committed = run_log.read("files", _FILES_SCHEMA).selectExpr(
        "source", "file_path", "size AS stored_size"
    )
    file_status = materialize(
        input_files.join(committed, ["source", "file_path"], "left"), "offered-files"
    )
    if changed := file_status.filter("size <> stored_size").first():
        raise ValueError(
            f"{changed.file_path} in {changed.source} has changed since it was stored"
        )
    pending = file_status.filter("stored_size IS NULL").drop("stored_size")
    samples = vcf.extract_sample_ids(
        read_file_lines(pending) if file_summary is None else file_summary
    )
    pending = materialize(pending.join(samples, "file_path"), "pending-files")
    batch_id = pmod(xxhash64("sample_id"), lit(waves))
    remaining_batches = sorted(
        number for (number,) in pending.select(batch_id).distinct().collect()
    )
    while remaining_batches:
        files = pending.filter(batch_id == remaining_batches.pop(0))
        effects = extract_vcf_effects(
            read_file_lines(files), files.select("file_path", "sample_id")
        )
        run = run_log.write({"effects": effects, "files": files})
        stored_effects = run_log.read("effects", effects.schema, [run])
        run_log.add(run, {"records": gene_records.summarize_records(stored_effects)})
        if before_commit is not None:
            before_commit(len(remaining_batches))
        run_log.complete(run)


def audit_imported_files(spark: SparkSession, location: str) -> DataFrame:
    """Count the stored records, effects and genes of each file committed by a resumable import."""
    run_log = RunLog(spark, location)
    counts = (
        run_log.read("effects", _SOURCE_LINES_SCHEMA)
        .groupBy("run", "file_path")
        .agg(
            count_distinct("line_no").alias("record_count"),
            count("*").alias("effect_count"),
            count_distinct("gene").alias("gene_count"),
        )
    )
    files = run_log.read("files", _FILES_SCHEMA).join(
        counts, ["run", "file_path"], "left"
    )
    return files.drop("run", "size").fillna(0)


def load_effect_tables(
    lines: DataFrame, collection: GeneCollection, rejects: str
) -> None:
    """Append gene records from one-effect-per-line tables. `lines` must include `sample_id`.

    Each file is parsed using its own header, values remain strings, and dots are stripped from
    gene names for grouping. Rejected files and lines with the wrong field count are each recorded
    in the `rejects` collection with a `reason`.
    """
    files = materialize(flat_tables.check_effect_headers(lines), "table-headers")
    valid_headers = files.filter("reason IS NULL").drop("reason")
    lines = lines.select("sample_id", "file_path", "line_no", "line")
    lines_with_headers = salted_lookup(
        lines, valid_headers, ["file_path"], by=["line_no"]
    )
    checked = flat_tables.check_field_count(lines_with_headers, "size(names)")
    rejected = (
        union_collections(checked, files).filter("reason IS NOT NULL").drop("names")
    )
    append_collection(rejected, rejects)
    collection.append(
        flat_tables.parse_effect_rows(checked.filter("reason IS NULL").drop("reason"))
    )
