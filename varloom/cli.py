"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from varloom import schemas
from varloom.analysis import lengths
from varloom.functions.variants import MIN_CALLERS
from varloom.jobs import (
    by_gene,
    by_sample,
    exports,
    features,
    upkeep,
    variant_collection,
    withdrawal,
)
from varloom.operators import vcf
from varloom.operators.flat_tables import TableFormat
from varloom.plans.catalog import get_named_queries
from varloom.session import build_session
from varloom.sources.collections import read_collection
from varloom.sources.filesystem import validate_target_outside_source
from varloom.sources.gene_collection import GeneCollection
from varloom.sources.sample_store import DEFAULT_SHARDS, SampleStore
from varloom.sources.text_files import read_lines, read_table_folder, read_vcf_folder
from varloom.streaming.running import process_available, start
from varloom.streaming.stores import watch_vcf_folder


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.save(args.output, format=args.format)
    else:
        result.show(args.rows, truncate=40)


def _read_vcf_input(spark: SparkSession, args: Namespace) -> DataFrame:
    validate_target_outside_source(spark, args.folder, args.target)
    return read_vcf_folder(spark, args.folder, args.exported)


def import_gtf(spark: SparkSession, args: Namespace) -> None:
    """Append features from GTF files to a feature collection."""
    features.import_gtf(
        spark, args.files, args.target, args.format, **dict(args.option)
    )


def import_by_sample(spark: SparkSession, args: Namespace) -> None:
    """Import consensus variants from a VCF folder, keyed by sample, gene and sequence number."""
    by_sample.import_vcf_by_sample(
        spark,
        args.folder,
        args.store,
        args.min_callers,
        args.replace,
        args.exported,
        args.shards,
    )


def import_by_gene(spark: SparkSession, args: Namespace) -> None:
    """Append all predicted effects from a VCF folder to a collection of gene records."""
    options = {
        "strip_dots": args.strip_dots,
        "exported": args.exported,
        **dict(args.option),
    }
    by_gene.import_vcf_by_gene(spark, args.folder, args.target, args.format, **options)


def gene_records(spark: SparkSession, args: Namespace) -> None:
    """Fetch complete gene records, with all their effect rows in order, by sample, genes or both."""
    collection = GeneCollection(
        spark, args.collection, args.format, **dict(args.option)
    )
    _write_or_show(collection.whole_records(args.sample, args.genes), args)


def resume_by_gene(spark: SparkSession, args: Namespace) -> None:
    """Resume a by-gene import, skipping completed files, then audit all imported files."""
    by_gene.import_resumably(spark, args.folder, args.target, args.waves)
    _write_or_show(by_gene.audit_imported_files(spark, args.target), args)


def import_variants(spark: SparkSession, args: Namespace) -> None:
    """Append records from a VCF folder to the variant collection used by the analyses."""
    variant_collection.import_vcf_variants(
        spark, args.folder, args.target, args.exported
    )


def import_tables(spark: SparkSession, args: Namespace) -> None:
    """Load flat tables named after their samples: by sample, or with --per-effect by gene."""
    for target in (args.target, args.rejects):
        validate_target_outside_source(spark, args.folder, target)
    lines = read_table_folder(spark, args.folder, args.exported)
    if args.per_effect:
        by_gene.load_effect_tables(
            lines, GeneCollection(spark, args.target), args.rejects
        )
    else:
        by_sample.load_variant_tables(
            lines, SampleStore(spark, args.target), args.rejects
        )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Stream VCF files into a by-sample store as they arrive in a folder."""
    writer = watch_vcf_folder(spark, args.folder, args.store, args.checkpoint)
    if args.once:
        process_available(writer)
    else:
        start(writer.trigger(processingTime="1 minute")).awaitTermination()


def scan(spark: SparkSession, args: Namespace) -> None:
    """List the VCF files in a folder with their sample ids and line counts."""
    _write_or_show(
        vcf.list_files(read_vcf_folder(spark, args.folder, args.exported)), args
    )


def validate_vcf(spark: SparkSession, args: Namespace) -> None:
    """Validate the records in a VCF folder and quarantine invalid ones."""
    _write_or_show(upkeep.validate_vcf(_read_vcf_input(spark, args), args.target), args)


def validate_gtf(spark: SparkSession, args: Namespace) -> None:
    """Validate the records in GTF files and quarantine invalid ones."""
    _write_or_show(
        features.validate_gtf(read_lines(spark, args.files), args.target), args
    )


def filter_consensus(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of each VCF file with only the variants that meet the minimum caller count."""
    exports.export_consensus_vcfs(
        _read_vcf_input(spark, args), args.target, args.min_callers
    )


def export_tables(spark: SparkSession, args: Namespace) -> None:
    """Write each VCF file as a flat tab-separated table."""
    labels = args.fields or (
        schemas.EFFECT_LAYOUT if args.per_effect else schemas.VARIANT_LAYOUT
    )
    table_format = TableFormat(
        labels, args.per_effect, args.separator, args.empty, args.flags
    )
    exports.export_tables(
        _read_vcf_input(spark, args), args.target, table_format, args.min_callers
    )


def export_maf(spark: SparkSession, args: Namespace) -> None:
    """Write the consensus calls of a variant collection in Mutation Annotation Format (MAF)."""
    exports.export_maf(read_collection(spark, args.collection), args.target)


def export_documents(spark: SparkSession, args: Namespace) -> None:
    """Write a by-sample store as one nested document per sample."""
    store = SampleStore.existing(spark, args.store)
    exports.export_sample_documents(
        store.entries(), store.samples(), args.target, args.format
    )


def apply_updates(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet table of entry updates to a by-sample store."""
    updates = read_collection(spark, args.updates)
    by_sample.apply_updates(updates, SampleStore(spark, args.store), args.rejects)


def lookup(spark: SparkSession, args: Namespace) -> None:
    """Fetch entries by sample, genes or both."""
    _write_or_show(
        SampleStore.existing(spark, args.store).entries(args.sample, args.genes), args
    )


def gene_index(spark: SparkSession, args: Namespace) -> None:
    """List the samples that have entries for the given genes, without scanning the entries."""
    _write_or_show(SampleStore.existing(spark, args.store).gene_index(args.genes), args)


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Write copies of the personal data tables that exclude a study. Originals are not deleted."""
    _write_or_show(
        withdrawal.withdraw_study(spark, args.tables, args.study, args.target), args
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a by-sample store into a single sorted snapshot for faster reads."""
    SampleStore.existing(spark, args.store).compact()


def exon_lengths(spark: SparkSession, args: Namespace) -> None:
    """Preview the short features in a stored collection and report length statistics."""
    features.report_exon_lengths(
        spark, args.collection, args.format, args.biotype, args.below, args.feature_type
    ).show()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    _write_or_show(get_named_queries()[args.name](spark, args.tables), args)


def _caller_count(text: str) -> int | None:
    return None if text == "any" else int(text)


def _option(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_ARGUMENTS = {
    "files": {"nargs": "+", "help": "GTF files, folders or glob patterns"},
    "folder": {"help": "the input folder; nothing is written into it"},
    "target": {"help": "where to write"},
    "store": {"help": "the location of a by-sample store"},
    "collection": {"help": "the location of a collection"},
    "study": {"help": "the name of the withdrawn study"},
    "checkpoint": {"help": "a shared folder for the stream's progress"},
    "updates": {"help": "the location of the entry writes"},
    "rejects": {"help": "the collection that gets what is set aside"},
    "name": {
        "choices": get_named_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "tables": {"help": "the folder of input tables"},
    "--format": {
        "default": "parquet",
        "help": "a Spark data source (default: parquet)",
    },
    "--output": {"help": "write the whole result here instead of showing some rows"},
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    "--min-callers": {
        "type": _caller_count,
        "default": MIN_CALLERS,
        "help": "a count, or 'any'",
    },
    "--replace": {"action": "store_true", "help": "drop the samples' earlier entries"},
    "--strip-dots": {
        "action": "store_true",
        "help": "group gene names without their dots",
    },
    "--waves": {"type": int, "default": 8, "help": "in how many steps to commit"},
    "--shards": {
        "type": int,
        "nargs": 2,
        "default": DEFAULT_SHARDS,
        "help": "into how many folders a new store sorts the samples, and within those the genes",
    },
    "--option": {
        "type": _option,
        "action": "append",
        "default": [],
        "help": "connector KEY=VALUE",
    },
    "--exported": {
        "action": "store_true",
        "help": "also read the subfolders that an export made",
    },
    "--flags": {
        "nargs": "+",
        "default": (),
        "help": "further INFO keys that are flags",
    },
    "--once": {
        "action": "store_true",
        "help": "stop when all present files are imported",
    },
    "--per-effect": {
        "action": "store_true",
        "help": "tables have a line per annotation",
    },
    "--fields": {
        "nargs": "+",
        "help": "labels such as POS, DB, GEN[1].AD[0] or ANN[*].GENE",
    },
    "--separator": {"default": ",", "help": "what joins the items of a list"},
    "--empty": {"default": schemas.MISSING, "help": "what stands for a missing value"},
    "--sample": {"help": "a sample id"},
    "--genes": {"nargs": "+", "help": "gene names"},
    "--biotype": {"default": lengths.PROTEIN_CODING, "help": "the biotype to describe"},
    "--below": {
        "type": int,
        "default": lengths.SHORT_LENGTH_THRESHOLD,
        "help": "the length limit",
    },
    "--feature-type": {"help": "describe only this type, such as exon"},
}
_OUTPUT_ARGUMENTS = ("--output", "--format", "--rows")
_COMMANDS: dict[Callable[[SparkSession, Namespace], None], tuple[str, ...]] = {
    import_gtf: ("files", "target", "--format", "--option"),
    import_by_sample: (
        "folder",
        "store",
        "--min-callers",
        "--replace",
        "--exported",
        "--shards",
    ),
    import_by_gene: (
        "folder",
        "target",
        "--format",
        "--option",
        "--strip-dots",
        "--exported",
    ),
    resume_by_gene: ("folder", "target", "--waves", *_OUTPUT_ARGUMENTS),
    gene_records: ("collection", "--sample", "--genes", "--option", *_OUTPUT_ARGUMENTS),
    import_variants: ("folder", "target", "--exported"),
    import_tables: ("folder", "target", "rejects", "--per-effect", "--exported"),
    watch: ("folder", "store", "checkpoint", "--once"),
    scan: ("folder", "--exported", *_OUTPUT_ARGUMENTS),
    validate_vcf: ("folder", "target", "--exported", *_OUTPUT_ARGUMENTS),
    validate_gtf: ("files", "target", *_OUTPUT_ARGUMENTS),
    filter_consensus: ("folder", "target", "--min-callers", "--exported"),
    export_tables: (
        *("folder", "target", "--fields", "--flags", "--separator", "--empty"),
        *("--per-effect", "--min-callers", "--exported"),
    ),
    export_maf: ("collection", "target"),
    export_documents: ("store", "target", "--format"),
    apply_updates: ("updates", "store", "rejects"),
    lookup: ("store", "--sample", "--genes", *_OUTPUT_ARGUMENTS),
    gene_index: ("store", "--genes", *_OUTPUT_ARGUMENTS),
    compact: ("store",),
    withdraw: ("tables", "study", "target", *_OUTPUT_ARGUMENTS),
    exon_lengths: (
        "collection",
        "--format",
        "--option",
        "--biotype",
        "--below",
        "--feature-type",
    ),
    query: ("name", "tables", *_OUTPUT_ARGUMENTS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="varloom", description="Tumor variants on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    try:
        args.command(build_session(), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
