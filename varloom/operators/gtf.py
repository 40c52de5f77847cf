"""Parse the lines of GTF gene models into typed features.

A *feature* has the columns `seqname`, `source`, `feature_type`, `start_pos`, `end_pos`, `score`,
`strand`, `frame`, `attributes` and `exon_number`. In Ensembl-style files `source` holds the
transcript's biotype. Dot access such as `attributes.gene_id` works for both maps and structs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    map_filter,
    map_from_arrays,
)
from pyspark.sql.types import StringType, StructType

from varloom.functions import text

# The eight positional fields of a GTF record; the attributes follow them.
POSITIONAL_FIELDS = {
    "seqname": "string",
    "source": "string",
    "feature_type": "string",
    "start_pos": "bigint",
    "end_pos": "bigint",
    "score": "double",
    "strand": "string",
    "frame": "int",
}
FEATURE_COLUMNS = (*POSITIONAL_FIELDS, "attributes", "exon_number")

# Maps each column to its field name in a JSON feature document.
DOCUMENT_FIELD_NAMES = {
    "feature_id": "_id",
    "seqname": "SEQNAME",
    "source": "FEATURE",
    "feature_type": "REGION",
    "start_pos": "START",
    "end_pos": "END",
    "score": "SCORE",
    "strand": "STRAND",
    "frame": "FRAME",
    "attributes": "ATTRIBUTES",
}

# Group 1 captures the key, group 2 the optional quote and group 3 the value.
_ATTRIBUTE_PATTERN = text.literal(r'(\w++) ++("?)((?<=")[^"]*+|(?<!")[^ ;]++)\2')
_EXON_NUMBER = f"{text.parse_integer('attributes.exon_number', 'int')} AS exon_number"


def records(lines: DataFrame) -> DataFrame:
    """Filter out comments and blank lines."""
    return lines.filter(text.IS_RECORD)


def _split_fields(lines: DataFrame) -> DataFrame:
    """Split records into string columns, with the ninth field in `attribute_text`."""
    names = (*POSITIONAL_FIELDS, "attribute_text")
    return (
        records(lines)
        .selectExpr("*", f"{text.TAB_FIELDS} AS _fields")
        .selectExpr(
            *lines.columns,
            *(f"get(_fields, {index}) AS {name}" for index, name in enumerate(names)),
            "size(_fields) AS field_count",
        )
    )


def _cast_columns(features: DataFrame, *names: str) -> DataFrame:
    def cast_sql(name: str) -> str:
        if isinstance(features.schema[name].dataType, StringType):
            return text.parse_as_type(name, POSITIONAL_FIELDS[name])
        return f"try_cast({name} AS {POSITIONAL_FIELDS[name]})"

    return features.withColumns({name: expr(cast_sql(name)) for name in names})


def cast_coordinates(features: DataFrame) -> DataFrame:
    """Cast `start_pos` and `end_pos` to bigint; non-integer strings become null."""
    return _cast_columns(features, "start_pos", "end_pos")


def scan(lines: DataFrame) -> DataFrame:
    """Add the eight typed positional fields and `attribute_text` to each record.

    Missing fields and unparsable numbers become null, so malformed lines never fail the job.
    """
    return _cast_columns(
        _split_fields(lines).drop("field_count"),
        "start_pos",
        "end_pos",
        "score",
        "frame",
    )


def _parse_attribute_pairs(df: DataFrame) -> DataFrame:
    """Add all attribute `_keys` in order, and an `attributes` map with each key's last value."""
    last_value = "element_at(_values, -int(array_position(reverse(_keys), key)))"
    return (
        df.selectExpr(
            "*",
            f"regexp_extract_all(coalesce(attribute_text, ''), {_ATTRIBUTE_PATTERN}, 1) AS _keys",
            f"regexp_extract_all(coalesce(attribute_text, ''), {_ATTRIBUTE_PATTERN}, 3) AS _values",
        )
        .selectExpr("*", "array_distinct(_keys) AS _distinct")
        .selectExpr(
            *df.columns,
            "_keys",
            f"""map_from_arrays(_distinct, IF(size(_distinct) = size(_keys), _values,
                transform(_distinct, key -> {last_value}))) AS attributes""",
        )
    )


def with_attributes(df: DataFrame) -> DataFrame:
    """Replace `attribute_text` with the `attributes` map and the integer `exon_number`."""
    return (
        _parse_attribute_pairs(df)
        .drop("attribute_text", "_keys")
        .selectExpr("*", _EXON_NUMBER)
    )


def parse_features(lines: DataFrame) -> DataFrame:
    """Parse each record into a feature, keeping its source `file_path` and `line_no`."""
    return with_attributes(scan(lines)).select("file_path", "line_no", *FEATURE_COLUMNS)


def conform_features(features: DataFrame) -> DataFrame:
    """Conform features to the schema of the feature collection.

    Numeric strings are parsed and an attribute struct becomes a map. A feature is identified by
    its `feature_id` or its source location; missing identifier columns are filled with null.
    """
    typed = _cast_columns(features, "start_pos", "end_pos", "score", "frame")
    attributes_type = features.schema["attributes"].dataType
    if isinstance(attributes_type, StructType):
        values = [
            col("attributes")[key].cast("string") for key in attributes_type.names
        ]
        attr_map = map_from_arrays(lit(attributes_type.names), array(*values))
        typed = typed.withColumn(
            "attributes", map_filter(attr_map, lambda _, v: v.isNotNull())
        )
    id_types = {"feature_id": "bigint", "file_path": "string", "line_no": "bigint"}
    return typed.selectExpr(
        *(
            name if name in features.columns else f"{id_types[name]}(NULL) AS {name}"
            for name in id_types
        ),
        *POSITIONAL_FIELDS,
        "attributes",
        _EXON_NUMBER,
    )


def to_documents(features: DataFrame) -> DataFrame:
    """Cast coordinates to integers and rename columns to their JSON document field names."""
    return cast_coordinates(features).withColumnsRenamed(DOCUMENT_FIELD_NAMES)


def from_documents(documents: DataFrame) -> DataFrame:
    """Rename feature document fields to library column names; other collections are unchanged."""
    column_by_field = {field: column for column, field in DOCUMENT_FIELD_NAMES.items()}
    return documents.toDF(
        *(column_by_field.get(name, name) for name in documents.columns)
    )


def with_failure_reason(lines: DataFrame) -> DataFrame:
    """Validate records, setting `reason` to the first failed rule or null if all pass."""
    parsed = _parse_attribute_pairs(cast_coordinates(_split_fields(lines)))
    reason = f"""CASE
        WHEN field_count <> 9 THEN 'fields'
        WHEN coalesce(start_pos, 0) < 1 OR coalesce(end_pos, 0) < 1 THEN 'coordinate'
        WHEN start_pos > end_pos THEN 'order'
        WHEN score <> '.' AND {text.parse_number("score")} IS NULL THEN 'score'
        WHEN strand NOT IN ('+', '-', '.') THEN 'strand'
        WHEN frame NOT IN ('0', '1', '2', '.') THEN 'frame'
        WHEN coalesce(attributes.gene_id, '') = ''
            OR coalesce(attributes.transcript_id, '') = '' THEN 'ids'
        WHEN attributes.exon_number IS NOT NULL
            AND {text.parse_integer("attributes.exon_number", "int")} IS NULL THEN 'exon_number'
    END"""
    return parsed.selectExpr(*lines.columns, f"{reason} AS reason")


def profile_attributes(lines: DataFrame) -> DataFrame:
    """Profile each attribute key: record, repeat, empty and distinct counts, and max length."""
    pairs = _parse_attribute_pairs(_split_fields(lines)).selectExpr(
        "IF(size(attributes) < size(_keys), _keys, NULL) AS with_repeats",
        "explode_outer(attributes) AS (attribute_key, value)",
    )
    occurrences = "array_size(with_repeats) - array_size(array_remove(with_repeats, attribute_key))"
    value_counts = (
        pairs.filter("attribute_key IS NOT NULL")
        .groupBy("attribute_key", "value")
        .agg(count("*").alias("n"), expr(f"count_if({occurrences} > 1) AS repeated"))
    )
    return value_counts.groupBy("attribute_key").agg(
        F.sum("n").alias("record_count"),
        F.sum("repeated").alias("repeated_count"),
        expr("sum(IF(value = '', n, 0)) AS empty_count"),
        count("*").alias("distinct_values"),
        expr("max(length(value)) AS max_length"),
    )
