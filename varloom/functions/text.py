"""Spark SQL expression builders for strict text parsing.

A variant record has about seventy typed values. Building them as SQL strings passes the whole
projection to Spark at once, whereas `Column` objects would require thousands of JVM calls.
Every function takes and returns SQL. An expression may reference its argument more than once, so
pass a column or another cheap expression. The expressions never raise, regardless of ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from varloom.schemas import MISSING

IS_HEADER = "startswith(line, '#')"
IS_BLANK = r"line RLIKE r'^[ \t]*\z'"
IS_RECORD = f"NOT {IS_HEADER} AND NOT {IS_BLANK}"
TAB_FIELDS = "split(line, '\t')"

# Spark's built-in casts also accept whitespace padding, 'NaN' and similar values that we reject.
_INTEGER_PATTERN = r"r'^[+-]?[0-9]+\z'"
_NUMBER_PATTERN = r"r'^[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z'"


def literal(value: str) -> str:
    """Escape a Python string as a SQL string literal, also preventing `${...}` substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and brackets are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def null_if_missing(text: str) -> str:
    """Convert empty strings and the missing-value marker to null."""
    # The marker's only prefixes are '' and itself. IN would be far slower inside a lambda.
    return f"CASE WHEN NOT startswith('{MISSING}', {text}) THEN {text} END"


def items(text: str) -> str:
    """Split a comma-separated list, returning null if the whole list is missing."""
    return f"split({null_if_missing(text)}, ',')"


def parse_integer(text: str, sql_type: str = "bigint") -> str:
    """Parse optionally signed ASCII digits, returning null on invalid input or overflow."""
    return f"CASE WHEN {text} RLIKE {_INTEGER_PATTERN} THEN try_cast({text} AS {sql_type}) END"


def finite_or_null(value: str) -> str:
    """Convert NaN and infinite doubles to null."""
    return f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END"


def parse_number(text: str) -> str:
    """Parse a finite decimal number with an optional exponent, returning null on invalid input."""
    return f"CASE WHEN {text} RLIKE {_NUMBER_PATTERN} THEN {finite_or_null(f'try_cast({text} AS double)')} END"


def parse_as_type(text: str, sql_type: str) -> str:
    """Parse text as the given scalar or array type; missing and unparsable values become null."""
    match sql_type:
        case "string":
            return null_if_missing(text)
        case "int" | "bigint":
            return parse_integer(text, sql_type)
        case "double":
            return parse_number(text)
        case "boolean":
            return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"
        case "array<string>":
            return f"transform({items(text)}, item -> {null_if_missing('item')})"
        case "array<double>":
            return f"transform({items(text)}, item -> {parse_number('item')})"
    raise ValueError(f"cannot read text as {sql_type}")


def last_index(array: str, value: str) -> str:
    """Return the zero-based index of a value's last occurrence in an array, or null if absent."""
    return f"array_size({array}) - nullif(int(array_position(reverse({array}), {value})), 0)"
