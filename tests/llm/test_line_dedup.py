"""Test line deduplication against a brute-force comparison of all line pairs."""

import random
import re
from fractions import Fraction

import pytest

from tests.llm import corpora
from varloom.llm import line_dedup
from varloom.llm.documents import select_keyed_texts
from varloom.llm.line_dedup import dedup_lines
from varloom.sources.tables import read_table


def brute_force_dedup(rows, threshold):
    min_jaccard = Fraction(str(threshold))
    seen_token_sets = []
    deduped_texts = {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            tokens = set(re.findall("[^ \t\r]+", line.lower()))
            if not tokens or all(
                len(tokens & seen) < min_jaccard * len(tokens | seen)
                for seen in seen_token_sets
            ):
                retained_lines.append(line)
            seen_token_sets.append(tokens)
        deduped_texts[doc_id] = "\n".join(retained_lines)
    return deduped_texts


@pytest.mark.parametrize(("threshold", "rarity_bits"), [(0.8, 20), (0.5, 4), (1.0, 10)])
def test_dedup_matches_brute_force(spark, threshold, rarity_bits):
    rng = random.Random(3)
    lines = []
    # Sizes straddle the length band boundaries; two clusters are large enough to skew their buckets.
    for size in (1, 2, 4, 5, 9, 12, 24, 50, 56, 105, 120, 240, 260, 700):
        original = corpora.random_words(rng, size)
        for _ in range(200 if size in (9, 50) else 14):
            lines.append(
                corpora.apply_random_edits(rng, original, rng.randint(0, size // 4 + 1))
            )
    rng.shuffle(lines)
    rows = [
        (i, "\n".join(map(" ".join, lines[i : i + 4]))) for i in range(0, len(lines), 4)
    ]
    deduped_df = dedup_lines(corpora.documents(spark, rows), threshold, rarity_bits)
    assert dict(deduped_df.select("doc_id", "text").collect()) == brute_force_dedup(
        rows, threshold
    )


def test_threshold_is_inclusive_and_removed_lines_still_match(spark):
    rows = [
        (1, "a b c d\n\nD\tC b A\r"),
        (2, "a b c d e"),
        (3, "x\n\na b c d e f"),
        (4, "a b c y"),
    ]
    actual = dedup_lines(corpora.documents(spark, rows)).drop("source").collect()
    assert sorted(actual) == [
        (1, "a b c d\n", 1, 1),
        (2, "", 0, 1),
        (3, "x\n", 1, 1),
        (4, "a b c y", 1, 0),
    ]


def test_deduplicates_lines_within_long_document(spark):
    rows = [
        (
            1,
            "\n".join(
                f"a b c d e f g h i{n // 3} j{n // 3} k{n % 97}" for n in range(400)
            ),
        )
    ]
    deduped_df = dedup_lines(corpora.documents(spark, rows), rarity_bits=8)
    assert dict(deduped_df.select("doc_id", "text").collect()) == brute_force_dedup(
        rows, 0.8
    )


def test_handles_edge_case_rows(spark):
    rows = [*corpora.make_edge_case_rows(), (None, "ONE", "web")]
    actual = dedup_lines(
        corpora.with_conflicting_columns(corpora.documents(spark, rows))
    ).collect()
    expected = [(i, "" if i == 8 or text == "ONE" else text) for i, text, _ in rows]
    assert sorted(((row.doc_id, row.text) for row in actual), key=str) == sorted(
        expected, key=str
    )
    assert corpora.preserves_conflicting_columns(actual)


def test_plan_reuses_exchange_and_has_no_rarity_column_or_python_udf(
    spark, sample_tables
):
    lines_df = line_dedup._get_distinct_lines(
        select_keyed_texts(read_table(spark, sample_tables, "documents"))
    )
    signatures_df = line_dedup._compute_line_signatures(lines_df, 10, Fraction(4, 5))
    signatures_df.collect()
    plan = signatures_df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan and "rarity#" not in plan and "Python" not in plan


def test_handles_empty_input(spark):
    assert dedup_lines(corpora.documents(spark, [])).collect() == []
