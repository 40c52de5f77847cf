"""Parse VCF lines into typed variants.

`records` filters a lines table to its data lines. The `with_*` operators each add columns parsed
from `line` and can be chained in any order. Parsing does not shuffle records.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from varloom import schemas
from varloom.functions import text, vcf_fields
from varloom.functions.variants import MIN_CALLERS
from varloom.operators.partitioning import salted_lookup
from varloom.schemas import Field
from varloom.sources.workspace import materialize

IS_VCF_FILE = "(endswith(file_path, '.vcf') AND NOT contains(file_path, '/'))"

# The annotator's command line names its input, `<normal>-<tumor>`, in the second-to-last token.
_IS_COMMAND_LINE = f"{text.IS_HEADER} AND contains(line, 'SnpEffCmd=')"
_TUMOR_NAME = "get(split(try_element_at(split(line, ' '), -2), '-'), 1)"
_HEADER_ID = f"substring_index({_TUMOR_NAME}, '_', 4)"

_INFO_DECLARATION = "##INFO=<ID="


def list_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its import eligibility, sample id and line counts by type.

    The sample id is the first four parts of the tumor name in the annotator's first command line,
    falling back to the file name without `.vcf`.
    """
    classified_lines = lines.selectExpr(
        "file_path",
        f"{text.IS_HEADER} AS is_header",
        f"{text.IS_BLANK} AS is_blank",
        f"CASE WHEN {_IS_COMMAND_LINE} THEN line_no END AS command_line_no",
        f"CASE WHEN {_IS_COMMAND_LINE} THEN {_HEADER_ID} END AS header_id",
    )
    file_stats = classified_lines.groupBy("file_path").agg(
        F.expr("coalesce(min_by(header_id, command_line_no), '') AS header_id"),
        F.expr("count_if(is_header) AS header_lines"),
        F.expr("count_if(is_blank) AS blank_lines"),
        F.expr("count_if(NOT is_header AND NOT is_blank) AS record_lines"),
    )
    col_exprs = {
        "sample_id": "IF(header_id = '', left(file_path, length(file_path) - 4), header_id)",
        "id_from_header": "header_id <> ''",
        "header_lines": "header_lines",
        "blank_lines": "blank_lines",
        "record_lines": "record_lines",
    }
    return file_stats.selectExpr(
        "file_path",
        f"{IS_VCF_FILE} AS accepted",
        *(
            f"CASE WHEN {IS_VCF_FILE} THEN {expr} END AS {name}"
            for name, expr in col_exprs.items()
        ),
    )


def extract_sample_ids(lines: DataFrame) -> DataFrame:
    """Return each VCF's `file_path` and `sample_id`, materialized so joins have size statistics."""
    files = list_files(lines.filter(IS_VCF_FILE))
    return materialize(files.select("file_path", "sample_id"), "sample-ids")


def summarize_files(lines: DataFrame) -> DataFrame:
    """Reduce VCF files to the rows `extract_sample_ids` needs, with the text `size` in bytes.

    Annotator command lines are kept. A file's other lines collapse into one row with a null line.
    """
    is_command_line = F.expr(_IS_COMMAND_LINE)
    group_cols = (
        when(is_command_line, col(name)).alias(name) for name in ("line_no", "line")
    )
    grouped = lines.filter(IS_VCF_FILE).groupBy("file_path", *group_cols)
    return grouped.agg(F.expr("nvl(sum(octet_length(line) + 1), 0) AS size"))


def attach_sample(rows: DataFrame, samples: DataFrame) -> DataFrame:
    """Join each row to its file's sample id, using the output of `extract_sample_ids`."""
    return salted_lookup(rows, samples, ["file_path"], by=["line_no"])


def records(lines: DataFrame, *, keep_headers: bool = False) -> DataFrame:
    """Return `file_path`, `line_no` and `line` for VCF data lines and, optionally, headers."""
    line_filter = f"NOT {text.IS_BLANK}" if keep_headers else text.IS_RECORD
    return lines.filter(f"{IS_VCF_FILE} AND {line_filter}").select(
        "file_path", "line_no", "line"
    )


def sample_records(lines: DataFrame) -> DataFrame:
    """Return the VCF data lines with their `sample_id`."""
    return attach_sample(records(lines), extract_sample_ids(lines))


def with_field_text(
    rows: DataFrame, labels: Mapping[str, str], flags: Collection[str] = ()
) -> DataFrame:
    """Add columns of raw field text; `labels` maps each column name to a field label."""
    passthrough_cols = [
        text.quote_identifier(name) for name in rows.columns if name not in labels
    ]
    for helper_exprs in vcf_fields.HELPER_COLUMNS:
        rows = rows.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in helper_exprs.items())
        )
    text_exprs = (
        f"{vcf_fields.field_text(label, flags)} AS {name}"
        for name, label in labels.items()
    )
    return rows.selectExpr(*passthrough_cols, *text_exprs)


def with_fields(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add typed columns. Missing and unparsable values are null; flags are never null."""
    raw_df = with_field_text(rows, {field.column: field.label for field in fields})
    parse_exprs = {
        f.column: f"{vcf_fields.parse_field(f.column, f)} AS {f.column}" for f in fields
    }
    return raw_df.selectExpr(
        *(parse_exprs.get(name, text.quote_identifier(name)) for name in raw_df.columns)
    )


def with_site_fields(rows: DataFrame) -> DataFrame:
    """Add `chrom`, `pos`, `id`, `ref` and `alt`; multiallelic sites are not split."""
    return with_fields(rows, schemas.SITE_FIELDS)


def with_info_fields(rows: DataFrame) -> DataFrame:
    """Add the catalog flags, the caller evidence and the RNA counts."""
    return with_fields(rows, schemas.INFO_FIELDS)


def with_genotype_fields(rows: DataFrame) -> DataFrame:
    """Add read counts, allele ratio and depth for the normal and tumor genotypes."""
    return with_fields(rows, schemas.GENOTYPE_FIELDS)


def with_score_fields(rows: DataFrame) -> DataFrame:
    """Add the 21 conservation and damage scores as array columns."""
    return with_fields(rows, schemas.SCORE_FIELDS)


def with_annotations(rows: DataFrame) -> DataFrame:
    """Add `ann`, the array of predicted effects; short annotations are padded with nulls."""
    return with_fields(rows, [schemas.ANN])


def with_lof(rows: DataFrame) -> DataFrame:
    """Add `lof`, the array of loss-of-function entries."""
    return with_fields(rows, [schemas.LOF])


def with_variant_record(
    rows: DataFrame, fields: Sequence[Field] = schemas.VARIANT_FIELDS
) -> DataFrame:
    """Add `snv`, a struct of the given fields (the full variant record by default)."""
    struct_fields = ", ".join(schemas.columns(fields))
    return with_fields(rows, fields).selectExpr(
        *rows.columns, f"struct({struct_fields}) AS snv"
    )


def with_first_gene(rows: DataFrame) -> DataFrame:
    """Add `gene` from the first annotation ('.' if missing), without parsing the others."""
    return rows.selectExpr("*", f"{vcf_fields.FIRST_GENE} AS _gene").selectExpr(
        *rows.columns,
        f"coalesce({text.null_if_missing('_gene')}, '{schemas.MISSING}') AS gene",
    )


def filter_consensus(
    rows: DataFrame,
    min_callers: int | None = MIN_CALLERS,
    *,
    keep_headers: bool = False,
) -> DataFrame:
    """Add `callers_count` and keep records with at least `min_callers` callers (all if `None`).

    A missing or unparsable count fails the filter. With `keep_headers`, header lines are kept.
    """
    with_count = rows.withColumn("callers_count", F.expr(vcf_fields.CALLERS_COUNT))
    if min_callers is None:
        return with_count
    is_consensus = f"callers_count >= {min_callers:d}"
    return with_count.filter(
        f"{text.IS_HEADER} OR {is_consensus}" if keep_headers else is_consensus
    )


def explode_annotation_pieces(rows: DataFrame) -> DataFrame:
    """Explode annotations into rows, with the index in `effect_no` and raw fields in `_pieces`."""
    passthrough_cols = [text.quote_identifier(name) for name in rows.columns]
    split_expr = vcf_fields.split_entry("_entry")
    return (
        with_field_text(rows, {"_ann": schemas.ANN.label})
        .selectExpr(
            *passthrough_cols,
            f"posexplode_outer({text.items('_ann')}) AS (_place, _entry)",
        )
        .selectExpr(
            *passthrough_cols,
            "nvl(_place + 1, 0) AS effect_no",
            f"{split_expr} AS _pieces",
        )
    )


def explode_effects(rows: DataFrame) -> DataFrame:
    """Explode annotations into rows, with a 1-based `effect_no` and an `annotation` struct.

    A record without annotations yields one row with `effect_no` 0 and null annotation fields.
    """
    annotation_expr = f"{vcf_fields.annotation('_pieces')} AS annotation"
    return (
        explode_annotation_pieces(rows).selectExpr("*", annotation_expr).drop("_pieces")
    )


def split_by_gene(rows: DataFrame, key_fn: Callable[[str], str]) -> DataFrame:
    """Return one row per record and `gene_key`, keeping only that key's annotations in `line`.

    `key_fn` maps a SQL expression for a gene name ('.' if missing) to one for its key. `effect_nos`
    holds the indices that `explode_effects` assigns to these annotations in the original record.
    """
    passthrough_cols = [
        text.quote_identifier(name) for name in rows.columns if name != "line"
    ]
    gene_expr = vcf_fields.annotation_text(vcf_fields.split_entry("entry"), "GENE")
    gene_key_expr = key_fn(
        f"coalesce({text.null_if_missing('name')}, '{schemas.MISSING}')"
    )
    keys_expr = f"transform(transform(nvl(_items, array('')), entry -> {gene_expr}), name -> {gene_key_expr})"
    indices_expr = (
        "filter(sequence(1, size(_keys)), n -> element_at(_keys, n) = gene_key)"
    )
    filtered_ann_expr = (
        "array_join(transform(_places, n -> element_at(_items, n)), ',')"
    )
    filtered_line_expr = vcf_fields.line_with_info(schemas.ANN.label, filtered_ann_expr)
    return (
        with_field_text(rows, {"_ann": schemas.ANN.label})
        .selectExpr(*passthrough_cols, "line", f"{text.items('_ann')} AS _items")
        .selectExpr("*", f"{keys_expr} AS _keys")
        .selectExpr("*", "explode_outer(array_distinct(_keys)) AS gene_key")
        .selectExpr("*", f"{indices_expr} AS _places")
        .selectExpr(
            *passthrough_cols,
            f"IF(size(_places) = size(_keys), line, {filtered_line_expr}) AS line",
            "gene_key",
            "IF(_items IS NULL, array(0), _places) AS effect_nos",
        )
    )


def explode_lof(rows: DataFrame) -> DataFrame:
    """Explode loss-of-function entries into rows, with a 1-based `lof_no` and their fields."""
    parsed = with_lof(rows.filter("line RLIKE 'LOF='"))
    # With a plain `posexplode`, the optimizer would infer a filter that parses LOF a second time.
    entries = parsed.selectExpr(
        *rows.columns, "posexplode_outer(lof) AS (_place, _entry)"
    )
    numbered = entries.selectExpr(*rows.columns, "_place + 1 AS lof_no", "_entry.*")
    return numbered.filter("lof_no IS NOT NULL")


def with_failure_reason(rows: DataFrame) -> DataFrame:
    """Add `reason`: the first import validation check a record fails, or null if it is valid."""
    labels = {"_pos": "POS", "_ref": "REF", "_callers": "CALLERS_COUNT", "_ann": "ANN"}
    parsed = with_field_text(rows, labels).selectExpr(
        "*", f"size({text.TAB_FIELDS}) AS _width"
    )
    is_malformed = f"size({vcf_fields.split_entry('entry')}) <> {len(vcf_fields.ANNOTATION_PIECES)}"
    reason_expr = rf"""CASE
        WHEN _width < 8 THEN 'short'
        WHEN coalesce({text.parse_integer("_pos")}, 0) < 1 THEN 'pos'
        WHEN NOT _ref RLIKE r'^[ACGTNacgtn]+\z' THEN 'ref'
        WHEN {text.parse_integer("_callers", "int")} IS NULL THEN 'callers'
        WHEN _width <> 11 THEN 'genotypes'
        WHEN exists({text.items("_ann")}, entry -> {is_malformed}) THEN 'ann'
    END"""
    return parsed.selectExpr(*rows.columns, f"{reason_expr} AS reason")


def audit_info_keys(lines: DataFrame) -> DataFrame:
    """Count the records and files that use each INFO key, and the files that use it undeclared."""
    declaration = (
        f"substring_index(substring(line, {len(_INFO_DECLARATION) + 1}), '=', 1)"
    )
    # A declaration is the key followed by a comma, but a nonstandard key may itself contain commas.
    key_candidate = f"substring_index({declaration}, ',', i)"
    declared_keys = f"transform(split({declaration}, ','), (_, i) -> {key_candidate})"
    used_keys = f"transform(split({text.null_if_missing('info')}, ';'), entry -> substring_index(entry, '=', 1))"
    info_lines = lines.filter(
        f"{IS_VCF_FILE} AND ({text.IS_RECORD} OR startswith(line, '{_INFO_DECLARATION}'))"
    )
    exploded_keys = (
        with_field_text(info_lines, {"info": "INFO"})
        .selectExpr(
            "file_path",
            f"{text.IS_HEADER} AS declares",
            f"IF({text.IS_HEADER}, {declared_keys}, {used_keys}) AS keys",
        )
        .selectExpr("*", "array_distinct(keys) AS distinct_keys")
        .selectExpr(
            "*", "IF(size(distinct_keys) < size(keys), keys, NULL) AS with_repeats"
        )
        .selectExpr("*", "explode_outer(distinct_keys) AS info_key")
        .filter("info_key <> ''")
    )
    occurrences = (
        "array_size(with_repeats) - array_size(array_remove(with_repeats, info_key))"
    )
    per_file_counts = exploded_keys.groupBy("file_path", "info_key").agg(
        F.expr("count_if(NOT declares) AS record_count"),
        F.expr(f"count_if(NOT declares AND {occurrences} > 1) AS repeated_count"),
        F.expr("bool_or(declares) AS declared"),
    )
    return (
        per_file_counts.filter("record_count > 0")
        .groupBy("info_key")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.sum("repeated_count").alias("repeated_count"),
            count("*").alias("file_count"),
            F.expr("count_if(NOT declared) AS undeclared_files"),
        )
    )
