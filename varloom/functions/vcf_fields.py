"""Spark SQL expression builders for extracting fields from VCF records.

The expressions read the helper columns defined in `HELPER_COLUMNS` and return the raw field
text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable

from varloom.functions import text
from varloom.schemas import (
    ANN,
    ANNOTATION_FIELDS,
    INFO_FIELDS,
    LOF,
    LOF_FIELDS,
    MISSING,
    SCORE_PREFIX,
    Field,
)

# The fixed fields of a VCF record, followed by one field per genotype.
FIXED_FIELDS = ("CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT")

# The '|'-delimited subfields of an annotation. Four of them hold two values, separated by '/'.
ANNOTATION_PIECES = (
    "ALLELE",
    "EFFECT",
    "IMPACT",
    "GENE",
    "GENEID",
    "FEATURE",
    "FEATUREID",
    "BIOTYPE",
    "RANK/TOTAL",
    "HGVS_C",
    "HGVS_P",
    "CDNA_POS/CDNA_LEN",
    "CDS_POS/CDS_LEN",
    "AA_POS/AA_LEN",
    "DISTANCE",
    "ERRORS",
)

FLAGS = frozenset(field.label for field in INFO_FIELDS if field.sql_type == "boolean")

_INFO_INDEX = FIXED_FIELDS.index("INFO")
_FORMAT_INDEX = FIXED_FIELDS.index("FORMAT")
_GENOTYPE_LABEL = re.compile(
    r"GEN\[(?P<genotype>\d+|\*)\]\.(?P<key>\w+)(?:\[(?P<item>\d+)\])?"
)

_IS_SCORE = f"startswith(entry, '{SCORE_PREFIX}')"


def _has_key(key: str) -> str:
    return f"(startswith(entry, '{key}=') OR entry = '{key}')"


def _concat_entries(condition: str) -> str:
    return f"concat(';', concat_ws(';', filter(_entries, entry -> {condition})), ';')"


HELPER_COLUMNS = (
    {"_fields": text.TAB_FIELDS},
    # Reverse the entries so that the last occurrence of a duplicate key takes precedence.
    {"_entries": f"reverse(split(get(_fields, {_INFO_INDEX}), ';'))"},
    # Annotations and scores make up most of INFO; separating them keeps other key lookups fast.
    {
        "_scores": _concat_entries(_IS_SCORE),
        "_info": _concat_entries(f"NOT {_IS_SCORE} AND NOT {_has_key(ANN.label)}"),
    },
)
"""Projections applied in order, starting from `line`. Spark prunes any unused helper columns."""


def info_value(key: str) -> str:
    """Return the last value of an INFO key, or an empty string if it is absent or has no value."""
    if key in (ANN.label, LOF.label):
        entry = f"get(filter(_entries, entry -> {_has_key(key)}), 0)"
        return f"substring(coalesce({entry}, ''), {len(key) + 2})"
    source_col = "_scores" if key.startswith(SCORE_PREFIX) else "_info"
    pattern = text.literal(f";{re.escape(key)}(?:=([^;]*+))?;")
    return f"IF({source_col} = ';;', '', regexp_extract({source_col}, {pattern}, 1))"


def info_flag(key: str) -> str:
    """Check whether INFO contains the key, with or without a value."""
    if key == ANN.label:
        return f"exists(_entries, entry -> {_has_key(key)})"
    source_col = "_scores" if key.startswith(SCORE_PREFIX) else "_info"
    return f"{source_col} RLIKE {text.literal(f';{re.escape(key)}[=;]')}"


def extract_info_match(key: str, prefix_pattern: str) -> str:
    """Match a regex at the start of an INFO key's last value and return its single capture group.

    This reads `line` directly, which is cheaper than the helper columns when a filter or a
    shuffle key needs a single value. Returns an empty string if the pattern doesn't match, and
    null if the key is absent.
    """
    info = f"concat(';', get({text.TAB_FIELDS}, {_INFO_INDEX}), ';')"
    pattern = text.literal(f";{re.escape(key)}(?=[=;])(?:={prefix_pattern})?")
    return f"try_element_at(regexp_extract_all({info}, {pattern}, 1), -1)"


CALLERS_COUNT = (
    f"try_cast({extract_info_match('CALLERS_COUNT', '([+-]?[0-9]+)(?=;)')} AS int)"
)
FIRST_GENE = extract_info_match(
    ANN.label, r"[^;,|]*+\|" * ANNOTATION_PIECES.index("GENE") + "([^;,|]*+)"
)


def line_with_info(key: str, value: str) -> str:
    """Return `line` with an INFO entry set to `value`, replacing any existing entries for `key`."""
    other_entries = f"filter(split(field, ';'), entry -> NOT {_has_key(key)})"
    field = f"IF(place = {_INFO_INDEX}, concat_ws(';', {other_entries}, '{key}=' || {value}), field)"
    return f"array_join(transform({text.TAB_FIELDS}, (field, place) -> {field}), '\t')"


def genotype_value(genotype: str, key: str, item_index: str | None = None) -> str:
    """Extract a genotype's value for a FORMAT key, or only the element at `item_index` if given."""
    key_index = text.last_index(
        f"split(get(_fields, {_FORMAT_INDEX}), ':')", text.literal(key)
    )
    value = f"get(split({genotype}, ':'), {key_index})"
    return value if item_index is None else f"get(split({value}, ','), {item_index})"


def field_text(label: str, flags: Collection[str] = ()) -> str:
    """Extract the text of a fixed field, flag, genotype value (e.g. `GEN[1].AD[0]`) or INFO key.

    `flags` lists extra INFO keys to treat as flags. `GEN[*].DP` returns the values of all genotypes.
    """
    if label in FIXED_FIELDS:
        return f"get(_fields, {FIXED_FIELDS.index(label)})"
    if match := _GENOTYPE_LABEL.fullmatch(label):
        genotype_index, key, item_index = match.groups()
        if genotype_index != "*":
            return genotype_value(
                f"get(_fields, {_FORMAT_INDEX + 1 + int(genotype_index)})",
                key,
                item_index,
            )
        genotypes = f"slice(_fields, {_FORMAT_INDEX + 2}, size(_fields))"
        values = f"transform({genotypes}, g -> {text.null_if_missing(genotype_value('g', key, item_index))})"
        return f"array_join({values}, ',', '{MISSING}')"
    if "[" in label or "]" in label:
        raise ValueError(f"the field {label} is not supported")
    if label in FLAGS or label in flags:
        return f"IF({info_flag(label)}, 'true', 'false')"
    return info_value(label)


def split_entry(entry: str) -> str:
    """Split an annotation or LOF entry on '|'."""
    return rf"split({entry}, r'\|')"


def split_annotation_entries(ann: str) -> str:
    """Split ANN text into an array of annotations, each an array of subfields."""
    return f"transform({text.items(ann)}, entry -> {split_entry('entry')})"


def split_lof_entries(lof: str) -> str:
    """Split LOF text into an array of entries, each an array of subfields without parentheses."""
    stripped_entry = "translate(entry, '()', '')"
    return f"transform({text.items(lof)}, entry -> {split_entry(stripped_entry)})"


def annotation_text(entry: str, label: str) -> str:
    """Extract the raw text of one field from a split annotation."""
    for index, subfield in enumerate(ANNOTATION_PIECES):
        if label == subfield:
            return f"get({entry}, {index})"
        if subfield.startswith(f"{label}/"):
            return f"substring_index(get({entry}, {index}), '/', 1)"
        if subfield.endswith(f"/{label}"):
            return f"get(split(get({entry}, {index}), '/'), 1)"
    raise ValueError(f"annotations have no field {label}")


def lof_text(entry: str, label: str) -> str:
    """Extract the raw text of one field from a split LOF entry."""
    for index, field in enumerate(LOF_FIELDS):
        if label == field.label:
            return f"get({entry}, {index})"
    raise ValueError(f"LOF entries have no field {label}")


def _parse_entry(
    entry: str, fields: Iterable[Field], extractor: Callable[[str, str], str]
) -> str:
    return text.named_struct(
        {
            field.column: text.parse_as_type(
                extractor(entry, field.label), field.sql_type
            )
            for field in fields
        }
    )


def annotation(entry: str) -> str:
    """Parse a split annotation into a typed struct."""
    return _parse_entry(entry, ANNOTATION_FIELDS, annotation_text)


def parse_field(value: str, field: Field) -> str:
    """Parse a field's raw text into its declared type."""
    if field == ANN:
        return f"transform({split_annotation_entries(value)}, parts -> {annotation('parts')})"
    if field == LOF:
        entry = _parse_entry("parts", LOF_FIELDS, lof_text)
        return f"transform({split_lof_entries(value)}, parts -> {entry})"
    return text.parse_as_type(value, field.sql_type)
