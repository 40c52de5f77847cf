"""Aggregate entries into per-sample documents, and parse exported documents back into entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, create_map, lit

from varloom import schemas
from varloom.functions import text
from varloom.operators.partitioning import repartition_without_coalescing, salted_lookup
from varloom.sources.collections import union_collections
from varloom.sources.workspace import materialize

MAX_ENTRIES_PER_CHUNK = 5000
"""Approximate number of entries in one chunk of a sample's document."""

# Variant fields by their path prefix in an exported entry.
_KNOWN_FIELDS = {
    "snvs/": schemas.SCALAR_FIELDS,
    "snvs/ANN[*]/": schemas.ANNOTATION_FIELDS,
    "snvs/LOF[*]/": schemas.LOF_FIELDS,
}
_KNOWN_PATHS = [
    prefix + f.label for prefix, fields in _KNOWN_FIELDS.items() for f in fields
]

_CAST_TO_MAP_SQL = "try_cast({} AS map<string, variant>)"


def to_sample_documents(
    entries: DataFrame, samples: DataFrame, piece_entries: int = MAX_ENTRIES_PER_CHUNK
) -> DataFrame:
    """Aggregate entries into documents with a nested `genes` map: gene -> label (`#1`) -> entry.

    Every sample in `samples` gets a document, even if it has no entries. A sample with more than
    `piece_entries` entries is split into disjoint chunks, one row per `piece`, so no single task
    has to build the whole document of a hypermutated tumor.
    """
    chunk_counts = entries.groupBy("sample_id").agg(
        ceil(count("*") / piece_entries).alias("pieces")
    )
    ordinal_bucket_sql = f"ordinal DIV {max(1, piece_entries // 10)}"
    large_samples = chunk_counts.filter("pieces > 1")
    with_chunk_counts = salted_lookup(
        entries, large_samples, ["sample_id"], by=["gene", "ordinal"], how="left"
    )
    chunked = with_chunk_counts.selectExpr(
        "sample_id",
        "gene",
        f"int(pmod(xxhash64(gene, {ordinal_bucket_sql}), coalesce(pieces, 1))) AS piece",
        "struct(ordinal, struct(sample_id AS sample, gene, ensg, snv) AS entry) AS numbered",
    )
    labelled_entries_sql = "transform(sort_array(collect_list(numbered)), n -> ('#' || n.ordinal, n.entry))"
    comparator_sql = "(a, b) -> CASE WHEN a.gene < b.gene THEN -1 WHEN a.gene > b.gene THEN 1 ELSE 0 END"
    gene_map_sql = f"map_from_entries(array_sort(collect_list(struct(gene, entries)), {comparator_sql}))"
    documents = (
        repartition_without_coalescing(chunked, "sample_id", "piece")
        .groupBy("sample_id", "piece", "gene")
        .agg(F.expr(f"map_from_entries({labelled_entries_sql}) AS entries"))
        .groupBy("sample_id", "piece")
        .agg(F.expr(f"{gene_map_sql} AS genes"))
    )
    empty_map = create_map().cast(documents.schema["genes"].dataType)
    empty_samples = (
        samples.select("sample_id")
        .distinct()
        .join(chunk_counts, "sample_id", "left_anti")
    )
    return documents.unionByName(
        empty_samples.withColumns({"piece": lit(0), "genes": empty_map})
    )


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Return one row per sample listing its genes and the label and position of their entries."""
    items_sql = """transform(map_entries(entries), e -> named_struct(
        'ordinal', int(substring(e.key, 2)), 'label', e.key, 'pos', e.value.snv.pos))"""
    sorted_entries_sql = "transform(sort_array(flatten(collect_list(items))), e -> struct(e.label, e.pos))"
    genes = (
        documents.selectExpr("sample_id", "explode_outer(genes) AS (gene, entries)")
        .selectExpr("sample_id", "gene", f"{items_sql} AS items")
        .groupBy("sample_id", "gene")
        .agg(F.expr(f"{sorted_entries_sql} AS entries"))
    )
    gene_list_sql = (
        "collect_list(struct(gene, entries)) FILTER (WHERE gene IS NOT NULL)"
    )
    return genes.groupBy("sample_id").agg(
        count("gene").alias("gene_count"),
        F.expr("sum(size(entries)) AS entry_count"),
        F.expr(f"sort_array({gene_list_sql}) AS genes"),
    )


def extract_entries(exports: DataFrame) -> DataFrame:
    """Extract one row per entry from exported JSON documents (`document_id`, `body`).

    An entry is an object under a `label` such as `#3`; its `gene` is the dot-joined path of its
    parent keys. `fields` maps the '/'-joined path of each string value to the value. A body that
    is not exactly one complete JSON object yields a single row with a `reason` and the `body`.

    Gene names are keys and nest to any depth, which no fixed schema can describe. The documents
    are therefore parsed as Spark VARIANT values and flattened level by level until no object
    remains.
    """
    # Keep the last value of a duplicate key instead of rejecting the whole document.
    exports.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing text, so wrap the body in an array with a sentinel to detect it.
    parse_sql = (
        """try_cast(try_parse_json('[' || body || ', "end"]') AS array<variant>)"""
    )
    is_single_value = "size(parsed) = 2 AND try_cast(parsed[1] AS string) = 'end'"
    documents = materialize(
        exports.selectExpr("document_id", "body", f"{parse_sql} AS parsed")
        .selectExpr(
            "*",
            f"IF({is_single_value}, {_CAST_TO_MAP_SQL.format('parsed[0]')}, NULL) AS members",
        )
        .selectExpr(
            "document_id",
            f"{_variant_string_sql('members.Sample_ID')} AS sample_id",
            "string(NULL) AS gene",
            "members",
            "IF(members IS NULL, body, NULL) AS body",
        ),
        "documents",
    )
    invalid = documents.filter("members IS NULL").selectExpr(
        "document_id", "'invalid_json' AS reason", "body"
    )
    return union_collections(_with_fields(_extract_nested_entries(documents)), invalid)


def _variant_string_sql(value: str) -> str:
    return f"IF(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def _extract_nested_entries(parents: DataFrame) -> DataFrame:
    """Traverse `parents` breadth-first and return each entry's `gene`, `label` and `members`."""
    entries_by_level = []
    while not entries_by_level or not parents.isEmpty():
        children = parents.selectExpr(
            "document_id", "sample_id", "gene", "explode(members)"
        )
        is_entry = r"gene IS NOT NULL AND key RLIKE r'^#[0-9]+\z'"
        objects = children.selectExpr(
            "document_id",
            "sample_id",
            f"IF({is_entry}, gene, concat_ws('.', gene, key)) AS gene",
            f"IF({is_entry}, key, NULL) AS label",
            f"{_CAST_TO_MAP_SQL.format('value')} AS members",
        )
        objects = materialize(objects, "objects").filter("members IS NOT NULL")
        entries_by_level.append(objects.filter("label IS NOT NULL"))
        parents = objects.filter("label IS NULL")
    return union_collections(*entries_by_level)


def _with_fields(entries: DataFrame) -> DataFrame:
    """Flatten each entry's nested `members` into a `fields` map without exploding the row."""
    passthrough_cols = entries.drop("members").columns
    children_sql = f"""flatten(transform(objects, o -> transform(map_entries(o.members),
        m -> named_struct('path', o.path || m.key, 'value', m.value,
            'members', {_CAST_TO_MAP_SQL.format("m.value")}))))"""
    leaves_sql = f"""transform(filter(opened, m -> m.members IS NULL),
        m -> named_struct('path', m.path, 'text', {_variant_string_sql("m.value")}))"""
    nested_objects_sql = """transform(filter(opened, m -> m.members IS NOT NULL),
        m -> named_struct('path', m.path || '/', 'members', m.members))"""
    flattened = entries.selectExpr(
        *passthrough_cols,
        "CAST(array() AS array<struct<path: string, text: string>>) AS texts",
        "array(struct('' AS path, members)) AS objects",
    )
    while True:
        flattened = flattened.selectExpr("*", f"{children_sql} AS opened").selectExpr(
            *passthrough_cols,
            f"texts || filter({leaves_sql}, m -> m.text IS NOT NULL) AS texts",
            f"{nested_objects_sql} AS objects",
        )
        flattened = materialize(flattened, "entry-fields")
        if flattened.filter("size(objects) > 0").isEmpty():
            break
    # Deduplicate paths, since a key containing a slash can collide with another value's path.
    deduplicated_sql = (
        "transform(paths, path -> texts[array_position(texts.path, path) - 1])"
    )
    return flattened.selectExpr("*", "array_distinct(texts.path) AS paths").selectExpr(
        *passthrough_cols,
        f"map_from_entries(IF(size(paths) = size(texts), texts, {deduplicated_sql})) AS fields",
    )


def _typed_field_exprs(prefix: str) -> dict[str, str]:
    """Build SQL to parse the fields under `prefix` from `_values`, the strings at `_KNOWN_PATHS`."""
    return {
        field.column: text.parse_as_type(
            f"_values[{_KNOWN_PATHS.index(prefix + field.label)}]", field.sql_type
        )
        for field in _KNOWN_FIELDS[prefix]
    }


def _singleton_array_sql(field_exprs: dict[str, str]) -> str:
    """Build SQL for an array holding one struct of these fields, or null if they are all null."""
    has_value = " OR ".join(f"{expr} IS NOT NULL" for expr in field_exprs.values())
    return f"CASE WHEN {has_value} THEN array({text.named_struct(field_exprs)}) END"


def to_long_table(entries: DataFrame) -> DataFrame:
    """Parse the `ordinal`, `ensg` and typed variant record `snv` of each extracted entry.

    `fields` is retained to preserve values that are not in the variant record's schema.
    """
    record_exprs = {
        **_typed_field_exprs("snvs/"),
        "ann": _singleton_array_sql(_typed_field_exprs("snvs/ANN[*]/")),
        "lof": _singleton_array_sql(_typed_field_exprs("snvs/LOF[*]/")),
    }
    paths_sql = ", ".join(map(text.literal, _KNOWN_PATHS))
    values_sql = f"transform(array({paths_sql}), path -> fields[path])"
    return entries.selectExpr("*", f"{values_sql} AS _values").selectExpr(
        "document_id",
        "gene",
        "try_cast(substring(label, 2) AS int) AS ordinal",
        f"{text.null_if_missing('sample_id')} AS sample_id",
        f"{text.null_if_missing('fields.ENSG')} AS ensg",
        f"CASE WHEN reason IS NULL THEN {text.named_struct(record_exprs)} END AS snv",
        "fields",
        "reason",
        "body",
    )


def profile_fields(entries: DataFrame) -> DataFrame:
    """Count total and non-empty values per extracted field path, and infer its narrowest type."""
    values = entries.selectExpr("explode(fields) AS (field_path, value)")
    value_types = values.selectExpr(
        "field_path",
        f"""CASE
            WHEN value IN ('', '{schemas.MISSING}') THEN 'empty'
            WHEN value IN ('true', 'false') THEN 'boolean'
            WHEN {text.parse_integer("value")} IS NOT NULL THEN 'bigint'
            WHEN {text.parse_number("value")} IS NOT NULL THEN 'double'
            ELSE 'string'
        END AS kind""",
    )
    narrowest_type_sql = """CASE
        WHEN every(kind = 'empty') THEN 'empty'
        WHEN every(kind IN ('empty', 'boolean')) THEN 'boolean'
        WHEN every(kind IN ('empty', 'bigint')) THEN 'bigint'
        WHEN every(kind IN ('empty', 'bigint', 'double')) THEN 'double'
        ELSE 'string'
    END"""
    type_counts = value_types.groupBy("field_path", "kind").agg(count("*").alias("n"))
    return type_counts.groupBy("field_path").agg(
        F.sum("n").alias("entry_count"),
        F.expr("sum(IF(kind = 'empty', 0, n)) AS filled_count"),
        F.expr(f"{narrowest_type_sql} AS field_type"),
    )
