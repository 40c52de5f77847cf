"""Flat variant tables: unquoted, tab-separated text with a header in line 1.

The writers serialize VCF records to this format. The readers parse a DataFrame of lines, either
by column position or using each file's header. Quotes are always treated as literal characters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from varloom import schemas
from varloom.functions import text, vcf_fields
from varloom.operators import vcf
from varloom.operators.entries import LINE_HASH
from varloom.operators.gene_records import with_gene_key
from varloom.operators.partitioning import salted_lookup
from varloom.schemas import MISSING, Field
from varloom.sources.workspace import materialize

TABLE_FIELDS = (
    *schemas.SCALAR_FIELDS,
    *(
        Field(f"ANN[*].{f.label}", f"ann_{f.column}", "string")
        for f in schemas.ANNOTATION_FIELDS
    ),
    *(
        Field(f"LOF[*].{f.label}", f"lof_{f.column}", "string")
        for f in schemas.LOF_FIELDS
    ),
)
"""All columns of both layouts. Annotation and LOF columns may hold lists and remain strings."""

# Columns required to group an effect table by gene, with dots removed from their names.
_REQUIRED_FOR_GENES = ("POS", "ANN[*]GENE", "ANN[*]GENEID", "ANN[*]EFFECT")

_LIST_LABEL = re.compile(
    r"(?P<key>ANN|LOF)\[(?P<entry>\*|[0-9]{1,9})\]\.?(?P<part>\w+)"
)


def remove_dots(name: str) -> str:
    """Remove dots from a column name: `ANN[*].GENE` becomes `ANN[*]GENE`."""
    return name.replace(".", "")


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Remove dots from all column names, since document stores interpret them as nesting."""
    names = [remove_dots(name) for name in df.columns]
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(
            f"column names coincide without their dots: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename the columns of either layout to those of `TABLE_FIELDS`, such as `gen1_ad0`."""
    column_by_label = {remove_dots(field.label): field.column for field in TABLE_FIELDS}
    return df.toDF(
        *(column_by_label.get(remove_dots(name), name) for name in df.columns)
    )


@dataclass(frozen=True)
class TableFormat:
    """The columns and formatting options of a flat table."""

    labels: Sequence[str]
    """Fixed fields (`POS`), flags (`DB`), genotype values (`GEN[1].AD[0]`, `GEN[*].DP`), annotation
    or LOF subfields (`ANN[*].GENE`, `LOF[0].PERC`), or any other INFO keys. Any other label
    containing a bracket is rejected."""
    per_effect: bool = False
    """Whether to emit one row per annotation instead of one per record."""
    separator: str = ","
    """The delimiter between list items."""
    empty: str = MISSING
    """The placeholder for missing values."""
    flags: Sequence[str] = ()
    """Additional INFO keys to treat as flags, rendered as 'true' or 'false'."""


VARIANT_TABLE = TableFormat(schemas.VARIANT_LAYOUT)
EFFECT_TABLE = TableFormat(schemas.EFFECT_LAYOUT, per_effect=True)


def extract_fields(records: DataFrame, fmt: TableFormat = VARIANT_TABLE) -> DataFrame:
    """Project VCF records to one string column per label, preserving the source formatting."""
    cell_exprs = (
        f"{_cell_sql(fmt, label)} AS {text.quote_identifier(label)}"
        for label in fmt.labels
    )
    return _select_cells(records, fmt, *cell_exprs)


def render_lines(records: DataFrame, fmt: TableFormat = VARIANT_TABLE) -> DataFrame:
    """Like `extract_fields`, but concatenate the cells into one tab-separated `line` column."""
    cells_sql = ", ".join(_cell_sql(fmt, label) for label in fmt.labels)
    return _select_cells(records, fmt, f"concat_ws('\t', {cells_sql}) AS line")


def _select_cells(records: DataFrame, fmt: TableFormat, *cell_exprs: str) -> DataFrame:
    """Add the helper columns `_cell_sql` needs, then select the source location and cells."""
    label_by_column = {
        f"_text{index}": label
        for index, label in enumerate(fmt.labels)
        if not _LIST_LABEL.fullmatch(label)
    }
    label_by_column |= {"_ann": "ANN", "_lof": "LOF"}
    parsed = vcf.with_field_text(records, label_by_column, fmt.flags).selectExpr(
        "*",
        f"{vcf_fields.split_annotation_entries('_ann')} AS _ANN_entries",
        f"{vcf_fields.split_lof_entries('_lof')} AS _LOF_entries",
    )
    if fmt.per_effect:
        effects = vcf.explode_annotation_pieces(parsed)
        return effects.selectExpr("file_path", "line_no", "effect_no", *cell_exprs)
    return parsed.selectExpr("file_path", "line_no", *cell_exprs)


def _cell_sql(fmt: TableFormat, label: str) -> str:
    """Build the SQL expression that renders one column as a string."""
    separator = text.literal(fmt.separator)
    placeholder = text.literal(fmt.empty)
    match = _LIST_LABEL.fullmatch(label)
    if match is None:
        value = text.null_if_missing(f"_text{fmt.labels.index(label)}")
        if fmt.separator != "," and label not in vcf_fields.FIXED_FIELDS:
            value = f"replace({value}, ',', {separator})"
        return f"coalesce({value}, {placeholder})"

    def subfield_sql(entry: str) -> str:
        extract = (
            vcf_fields.annotation_text if match["key"] == "ANN" else vcf_fields.lof_text
        )
        try:
            return text.null_if_missing(extract(entry, match["part"]))
        except ValueError as error:
            raise ValueError(f"the field {label} is not supported: {error}") from None

    entries = f"_{match['key']}_entries"
    if match["entry"] != "*":
        value = subfield_sql(f"get({entries}, {match['entry']})")
    elif match["key"] == "ANN" and fmt.per_effect:
        value = subfield_sql("_pieces")
    else:
        items = f"transform({entries}, parts -> {subfield_sql('parts')})"
        value = f"array_join({items}, {separator}, {placeholder})"
    return f"coalesce({value}, {placeholder})"


def check_field_count(lines: DataFrame, expected_count: str | int) -> DataFrame:
    """Skip the header and set `reason` on lines that don't have `expected_count` fields."""
    reason = f"CASE WHEN size({text.TAB_FIELDS}) <> {expected_count} THEN 'field_count' END AS reason"
    return lines.filter("line_no > 1").selectExpr("*", reason)


def read_by_position(
    lines: DataFrame, labels: Sequence[str] = schemas.VARIANT_LAYOUT
) -> DataFrame:
    """Parse valid lines into one string column per label, ignoring the header; '.' becomes null."""
    valid_lines = check_field_count(lines, len(labels)).filter("reason IS NULL")
    return valid_lines.selectExpr("*", f"{text.TAB_FIELDS} AS _fields").selectExpr(
        *(name for name in lines.columns if name != "line"),
        *(
            f"{text.null_if_missing(f'get(_fields, {index})')} AS {text.quote_identifier(label)}"
            for index, label in enumerate(labels)
        ),
    )


def _variant_cell_sql(label: str, fields_expr: str = "_fields") -> str:
    """Build SQL that reads a column of the 68-field layout, or null if the layout lacks it."""
    if label not in schemas.VARIANT_LAYOUT:
        return "string(NULL)"
    return f"get({fields_expr}, {schemas.VARIANT_LAYOUT.index(label)})"


def with_first_gene(lines: DataFrame) -> DataFrame:
    """Add `gene`, the first listed gene or '.', to valid lines of the 68-field layout."""
    first_gene = (
        f"substring_index({_variant_cell_sql('ANN[*]GENE', text.TAB_FIELDS)}, ',', 1)"
    )
    return lines.selectExpr("*", f"{first_gene} AS _gene").selectExpr(
        *lines.columns,
        f"coalesce({text.null_if_missing('_gene')}, '{MISSING}') AS gene",
    )


def _part_arrays_sql(prefix: str, subfields: Sequence[Field]) -> str:
    """Build SQL that extracts one array of values per annotation or LOF subfield from a line."""
    return f"array({', '.join(text.items(_variant_cell_sql(prefix + field.label)) for field in subfields)})"


def _zip_parts_sql(arrays: str, subfields: Sequence[Field]) -> str:
    """Build SQL that zips `_part_arrays_sql` arrays into typed structs, padding to the longest."""
    max_length = f"array_max(transform({arrays}, list -> array_size(list)))"
    struct_fields = {
        field.column: text.parse_as_type(f"get({arrays}[{index}], i)", field.sql_type)
        for index, field in enumerate(subfields)
    }
    return f"transform(sequence(0, {max_length} - 1), i -> {text.named_struct(struct_fields)})"


def to_entries(lines: DataFrame) -> DataFrame:
    """Replace each valid `line` of the 68-field layout with a nested, typed variant record."""
    struct_fields = {
        field.column: text.parse_as_type(_variant_cell_sql(field.label), field.sql_type)
        for field in schemas.SCALAR_FIELDS
    }
    struct_fields["ann"] = _zip_parts_sql("_ann", schemas.ANNOTATION_FIELDS)
    struct_fields["lof"] = _zip_parts_sql("_lof", schemas.LOF_FIELDS)
    passthrough_cols = [name for name in lines.columns if name != "line"]
    return (
        lines.selectExpr(*passthrough_cols, LINE_HASH, f"{text.TAB_FIELDS} AS _fields")
        .selectExpr(
            "*",
            f"{_part_arrays_sql('ANN[*]', schemas.ANNOTATION_FIELDS)} AS _ann",
            f"{_part_arrays_sql('LOF[*].', schemas.LOF_FIELDS)} AS _lof",
        )
        .selectExpr(
            *passthrough_cols,
            "line_hash",
            f"{text.named_struct(struct_fields)} AS snv",
            f"{text.null_if_missing(_variant_cell_sql('LOF[*].GENEID'))} AS lof_geneid",
        )
        .selectExpr("*", "get(snv.ann, 0).geneid AS ensg")
    )


def read_headers(lines: DataFrame) -> DataFrame:
    """Return the column `names`, with dots removed, for each file that has a line 1."""
    return lines.filter("line_no = 1").selectExpr(
        "file_path", "split(replace(line, '.', ''), '\t') AS names"
    )


def read_by_header(
    lines: DataFrame, fields: Sequence[Field] = TABLE_FIELDS
) -> DataFrame:
    """Parse valid lines into typed columns using each file's own header.

    Dots in names are ignored and duplicate names resolve to the last occurrence. Missing columns
    are null, so files with different schemas and column orders can be read in one pass.
    """
    requested_names = ", ".join(
        text.literal(remove_dots(field.label)) for field in fields
    )
    # A missing column maps to the index just past the last field, which reads as null.
    column_index = "size(names) - int(array_position(reverse(names), name))"
    layouts = read_headers(lines).selectExpr(
        "file_path",
        "size(names) AS _width",
        f"transform(array({requested_names}), name -> {column_index}) AS _places",
    )
    joined = salted_lookup(
        lines, materialize(layouts, "layouts"), ["file_path"], by=["line_no"]
    )
    valid_lines = check_field_count(joined, "_width").filter("reason IS NULL")
    return valid_lines.selectExpr("*", f"{text.TAB_FIELDS} AS _fields").selectExpr(
        *(name for name in lines.columns if name != "line"),
        *(
            f"{text.parse_as_type(f'get(_fields, get(_places, {i}))', field.sql_type)} AS {field.column}"
            for i, field in enumerate(fields)
        ),
    )


def check_effect_headers(lines: DataFrame) -> DataFrame:
    """Return each file's sanitized column `names`, with a `reason` if it can't be grouped by gene."""
    required = ", ".join(map(text.literal, _REQUIRED_FOR_GENES))
    reason = f"""CASE
        WHEN names IS NULL THEN 'no_header'
        WHEN size(array_distinct(names)) < size(names) THEN 'repeated_column'
        WHEN size(array_except(array({required}), names)) > 0 THEN 'missing_column'
    END"""
    files = (
        lines.select("file_path")
        .distinct()
        .join(read_headers(lines), "file_path", "left")
    )
    return files.selectExpr("file_path", "names", f"{reason} AS reason")


def parse_effect_rows(lines: DataFrame) -> DataFrame:
    """Parse valid lines and their header `names` into effect rows; `snv` maps names to strings."""
    passthrough_cols = [name for name in lines.columns if name not in ("line", "names")]
    # Spark may evaluate this before the field count filter, so it must tolerate malformed lines.
    pairs = f"arrays_zip(names, slice({text.TAB_FIELDS}, 1, size(names)))"
    effects = lines.selectExpr(
        *passthrough_cols, f"map_from_entries({pairs}) AS snv"
    ).selectExpr(
        "*",
        "1 AS effect_no",
        "snv['ANN[*]GENE'] AS gene",
        "snv['ANN[*]GENEID'] AS ensg",
        "snv['ANN[*]EFFECT'] AS effect",
    )
    return with_gene_key(effects, strip_dots=True)
