"""Helpers for keying documents and joining operator results back to the input rows.

Operators work on a narrow projection of their input to avoid name collisions with the caller's
columns. Its key, `doc`, sorts documents by id with nulls last. Rows with the same id but different
text are distinct documents; rows with the same id and text share a key.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    nullif,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from varloom.llm.bloom import split_by_keys

DOC_KEY_TYPE = "struct<id: bigint, variant: bigint>"

_NULL_ID = 2**63 - 1


def doc_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build the `doc` key from a row's id and text hash."""
    doc_id = col(id_column).cast("long")
    text_hash = xxhash64(text_column)
    # The key is shuffled with every signature, so keep the full hash only when the id is null.
    variant = when(doc_id.isNull(), text_hash).otherwise(
        shiftrightunsigned(text_hash, 32)
    )
    key = struct(coalesce(doc_id, lit(_NULL_ID)).alias("id"), variant.alias("variant"))
    return key.alias("doc")


def doc_id_from_key(key_column: str) -> Column:
    """Extract the document id from a key column, restoring null ids."""
    return nullif(col(f"{key_column}.id"), lit(_NULL_ID))


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Project documents to their `doc` key and sanitized `text`."""
    return docs.select(doc_key(), sanitize_text().alias("text"))


def wrap_rows(df: DataFrame, key: Column | None = None) -> DataFrame:
    """Nest all input columns in a `row` struct alongside the `doc` key."""
    return df.select(doc_key() if key is None else key, struct("*").alias("row"))


def unwrap_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns from `row`; `results` replace same-named columns or are appended."""
    columns = []
    for name in df.schema["row"].dataType.names:
        if name.lower() in results:
            columns.append(results.pop(name.lower()).alias(name.lower()))
        else:
            columns.append(col("row").getField(name).alias(name))
    return df.select(*columns, *(value.alias(name) for name, value in results.items()))


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Wrap documents and left-join sparse findings, shuffling only rows that pass a Bloom filter."""
    candidates, unmatched = split_by_keys(wrap_rows(docs), findings.select("doc"))
    return candidates.join(findings, "doc", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction so boundary comparisons use exact integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a threshold must lie above 0 and at most at 1, not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)
