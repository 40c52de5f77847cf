"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "line",
    "count",
    "size",
    "first",
    "seed",
    "kept",
    "_salt",
    "_word",
    "a.b",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé".split()


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic words with a skewed distribution: a few frequent, most rare."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(edited) + 1)
        edited[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return edited


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    return spark.createDataFrame([(*row, "web")[:3] for row in rows], DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, using its name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows: list) -> bool:
    """Return whether the conflicting columns are unchanged in the collected rows."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls, empty, blank and very long texts, and duplicate rows and ids."""
    rng = random.Random(1)
    duplicate_text, null_id_text, long_text = (
        " ".join(random_words(rng, count)) for count in (30, 30, 120_000)
    )
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n\n ", "web"),
        (4, long_text, "books"),
        (5, duplicate_text, "web"),
        (5, duplicate_text, "web"),
        (5, "same id, another text", "web"),
        (None, null_id_text, None),
        (None, "no id either \x00 \U0001f600", "web"),
        (-7, "one", "books"),
        (8, long_text + " more", "books"),
    ]
