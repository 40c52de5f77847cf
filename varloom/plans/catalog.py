"""Discover the named queries and load the SQL for their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from varloom.plans.cohort import queries as cohort
from varloom.plans.estimates import queries as estimates
from varloom.plans.exchange import queries as exchange
from varloom.plans.features import queries as features
from varloom.plans.imports import queries as imports
from varloom.plans.placement import queries as placement
from varloom.plans.store import queries as store
from varloom.plans.streams import queries as streams
from varloom.plans.vcf_text import queries as vcf_text

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    vcf_text,
    imports,
    store,
    exchange,
    features,
    placement,
    cohort,
    estimates,
    streams,
)

_DEFINITIONS = Path(__file__).parent / "definitions"
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def get_named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in `AREAS` order."""
    return {
        name: member
        for module in AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_expected_sql(query: Query) -> str | None:
    """Return the DuckDB statement that computes a query's result from the input tables, if any."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_definitions(path.read_text(encoding="utf-8")) if path.exists() else None


def with_definitions(statement: str) -> str:
    """Prepend the shared definitions a statement depends on, such as `exons`, as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in _TABLE_NAME.findall(sql):
            path = _DEFINITIONS / f"{name}.sql"
            if name not in ctes and path.exists():
                definition = path.read_text(encoding="utf-8")
                collect_ctes(definition)
                ctes[name] = definition

    collect_ctes(statement)
    if not ctes:
        return statement
    clauses = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{statement}\n)"
