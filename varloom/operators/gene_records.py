"""Gene records: all predicted effects on one gene in one sample, in source order.

An *effect row* has `sample_id`, `gene_key`, `gene`, `ensg`, `effect`, its source location
(`file_path`, `line_no`, `effect_no`) and its values in `snv`.

A record is stored as one summary row plus separate effect rows numbered from 1, so stored row
size is independent of a gene's effect count. `collect_effects` aggregates the rows into arrays
for callers that need the full record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, min_by, rank, row_number

from varloom import schemas
from varloom.operators import vcf
from varloom.operators.ordering import LINE_BLOCK, number_rows
from varloom.operators.partitioning import repartition_without_coalescing

RECORD_KEY = ("sample_id", "gene_key")
SOURCE_ORDER = ("file_path", "line_no", "effect_no")

_BLOCK_KEY = ["file_path", "_block", "gene_key"]


def with_gene_key(df: DataFrame, strip_dots: bool = False) -> DataFrame:
    """Add `gene_key` from `gene`, optionally stripping dots, which merges `A.1` with `A1`."""
    return df.withColumn("gene_key", F.expr(_gene_key("gene", strip_dots)))


def _gene_key(gene_expr: str, strip_dots: bool) -> str:
    return f"replace({gene_expr}, '.', '')" if strip_dots else gene_expr


def to_effect_rows(
    records: DataFrame,
    strip_dots: bool = False,
    fields: Sequence[schemas.Field] = (*schemas.SCALAR_FIELDS, schemas.LOF),
) -> DataFrame:
    """Explode VCF records, which must have a `sample_id`, into one effect row per annotation.

    `snv` holds the record's typed `fields`, and `annotation` holds the row's annotation.
    """
    effects = vcf.explode_effects(vcf.with_variant_record(records, fields)).selectExpr(
        "* EXCEPT (line)",
        f"coalesce(annotation.gene, '{schemas.MISSING}') AS gene",
        "annotation.geneid AS ensg",
        "annotation.effect AS effect",
    )
    return with_gene_key(effects, strip_dots)


def get_first_effect_per_gene(effects: DataFrame) -> DataFrame:
    """Return the `gene` and `ensg` of the first effect row for each sample and gene key."""
    first_effect = F.expr(
        "min_by(struct(gene, ensg), struct(file_path, line_no, effect_no)) AS first"
    )
    grouped = effects.groupBy("sample_id", "gene_key").agg(first_effect)
    return grouped.select("sample_id", "gene_key", "first.*")


def number_effects(effects: DataFrame) -> DataFrame:
    """Add `snv_no`, which numbers each record's effect rows from 1 across all its files."""
    blocks = ["file_path", LINE_BLOCK]
    return number_rows(
        effects, keys=RECORD_KEY, blocks=blocks, order=SOURCE_ORDER, name="snv_no"
    )


def to_numbered_effect_rows(
    records: DataFrame, samples: DataFrame, strip_dots: bool = False
) -> DataFrame:
    """Build numbered effect rows for the files listed in `samples`.

    Equivalent to `to_effect_rows` followed by `number_effects`. Effect rows duplicate their typed
    record and are several times larger than the raw text, so the text is shuffled and numbered
    once, before parsing.
    """
    split_records = vcf.split_by_gene(records, lambda gene: _gene_key(gene, strip_dots))
    effects = to_effect_rows(_number_parts(split_records, samples), strip_dots)
    effect_index = F.expr("greatest(effect_no - 1, 0)")
    return (
        effects.withColumn("snv_no", col("_first") + effect_index * col("_step"))
        .withColumn("effect_no", get("effect_nos", effect_index))
        .drop("effect_nos", "_first", "_step")
    )


def _number_parts(records: DataFrame, samples: DataFrame) -> DataFrame:
    """Add `sample_id`, start number `_first` and increment `_step` to records split by gene.

    As in `ordering`, the window is partitioned by block of lines. The sample and the count of
    preceding effects come from one row per block and gene, joined without reshuffling the text.
    """
    records = records.selectExpr(
        "*", f"nvl({LINE_BLOCK}, -1) AS _block", "size(effect_nos) AS _count"
    )
    block_totals = records.groupBy(_BLOCK_KEY).agg(
        F.min("line_no").alias("line_no"), F.sum("_count").alias("_total")
    )
    block_window = Window.partitionBy(*RECORD_KEY).orderBy("file_path", "_block")
    block_offsets = vcf.attach_sample(block_totals, samples).select(
        *_BLOCK_KEY,
        "sample_id",
        (F.sum("_total").over(block_window) - col("_total")).alias("_before"),
    )
    # Duplicate lines tie in this ordering, so their effects are numbered round-robin.
    line_window = Window.partitionBy(_BLOCK_KEY).orderBy("line_no", "_count")
    num_preceding = rank().over(line_window) - 1
    num_duplicates = count("*").over(line_window) - num_preceding
    duplicate_no = row_number().over(line_window) - num_preceding
    start_no = (
        F.sum("_count").over(line_window)
        - num_duplicates * col("_count")
        + duplicate_no
    )
    numbered = repartition_without_coalescing(records, *_BLOCK_KEY).withColumns(
        {"_first": start_no, "_step": num_duplicates}
    )
    return numbered.join(block_offsets, _BLOCK_KEY).selectExpr(
        *("file_path", "line_no", "line", "sample_id", "effect_nos", "_step"),
        "_before + _first AS _first",
    )


def summarize_records(
    numbered_effects: DataFrame, keys: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Return each record's `snv_count` and the `gene` and `ensg` of its first effect row."""
    return numbered_effects.groupBy(*keys).agg(
        min_by("gene", "snv_no").alias("gene"),
        min_by("ensg", "snv_no").alias("ensg"),
        count("*").alias("snv_count"),
    )


def collect_effects(
    effects: DataFrame,
    keys: Sequence[str] = RECORD_KEY,
    order: Sequence[str] = SOURCE_ORDER,
    **collect_exprs: str,
) -> DataFrame:
    """Aggregate each record into a comma-separated `effect` and one ordered array per keyword.

    Each keyword argument is a SQL expression over an effect row. Only these values are shuffled,
    but output rows grow with the gene's effect count, so collect only what is needed.
    """
    struct_fields = [f"struct({', '.join(order)}) AS place", "effect"]
    struct_fields += [f"{expr} AS {name}" for name, expr in collect_exprs.items()]
    comparator = (
        "(a, b) -> CASE WHEN a.place < b.place THEN -1 ELSE int(a.place > b.place) END"
    )
    sorted_rows = f"array_sort(collect_list(struct({', '.join(struct_fields)})), {comparator}) AS rows"
    return (
        effects.groupBy(*keys)
        .agg(F.expr(sorted_rows))
        .selectExpr(
            *keys,
            f"array_join(rows.effect, ',', '{schemas.MISSING}') AS effect",
            *(f"rows.{name} AS {name}" for name in collect_exprs),
        )
    )
