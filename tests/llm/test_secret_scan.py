"""Tests for secret scanning. All keys, tokens and passwords here are synthetic."""

import hashlib
import random
import re
import string

import pytest

from tests.llm import corpora
from varloom.llm import queries
from varloom.llm.secret_scan import ALPHABET, fit_secret_model, build_labelled_samples
from varloom.sources.tables import read_table

IDENTIFIERS = """getUserAccountBalance max_retry_interval_seconds internationalization
    DEFAULT_CONNECTION_TIMEOUT AbstractRequestHandlerFactory docs/reference/getting-started
    content-security-policy test_handles_missing_values""".split()


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    return fit_secret_model(
        build_labelled_samples(read_table(spark, sample_tables, "documents"))
    )


def spans(model, spark, texts):
    scanned = (
        model.scan(corpora.documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [row.secrets for row in scanned]


def test_detects_unseen_random_strings_and_ignores_identifiers(spark, model):
    rng = random.Random(10)
    alphabets = (
        ALPHABET,
        ALPHABET[:62],
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    )
    keys = [
        "".join(rng.choices(alphabet, k=28))
        for alphabet in alphabets
        for _ in range(100)
    ]
    detected = spans(model, spark, [f"é use {token}." for token in keys + IDENTIFIERS])
    assert detected[: len(keys)].count([("random", 6, 34)]) > 0.97 * len(keys)
    assert not any(detected[len(keys) :])


def test_patterns_match_expected_spans(spark, model):
    cases = {
        "😀 API_KEY' := abcdefgh": [],
        "😀 API_KEY' : 'abcdefgh'": [("assign", 14, 22)],
        "token=short secret=password=x": [("assign", 19, 29)],
        "ſecret=abcdefgh to\u212aen=abcdefgh": [],
        "AKIA"
        + "A" * 11
        + " apikey=AKIA"
        + "A" * 12: [("assign", 23, 39), ("access", 23, 39)],
        "a" * 31 + " " + "a" * 32: [("hex", 32, 64)],
    }
    pattern_spans = [
        [s for s in doc_spans if s.kind != "random"]
        for doc_spans in spans(model, spark, cases)
    ]
    assert pattern_spans == list(cases.values())


def test_report_matches_reference_regex_search(spark, sample_tables):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assign_pattern}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    texts = dict(
        read_table(spark, sample_tables, "documents").select("doc_id", "text").collect()
    )
    report = queries.secret_scan(spark, sample_tables).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[group]) >= min_length
        )
        expected_spans = [span for *_, span in matches]
        assert row[1:4] == tuple(
            sum(rule_index == n for _, rule_index, _ in matches) for n in range(3)
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
    assert sum("random" in row.spans for row in report) < 0.01 * len(report)


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = {
        "😀 API_KEY' : 'abcdefgh'": (1, 0, 0, "assign:2:22"),
        "password=1234567": (0, 0, 0, ""),
        "token=" + "0f" * 16: (1, 0, 1, "assign:0:38,hex:6:38"),
        "secret: AKIA" + "A" * 12: (1, 1, 0, "assign:0:24,access:8:24"),
        None: (0, 0, 0, ""),
    }
    corpora.documents(spark, enumerate(cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = sorted(queries.secret_scan(spark, str(tmp_path)).collect())
    assert [row[1:] for row in report] == [
        (*counts, hashlib.sha256(expected_spans.encode()).hexdigest(), expected_spans)
        for *counts, expected_spans in cases.values()
    ]


def test_handles_edge_case_rows(spark, model):
    rows = corpora.make_edge_case_rows()
    long_text = rows[3][1] + " passwd=abcdefgh"
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, [*rows, (9, long_text), (9, long_text)])
    )
    for fitted_model in (model, fit_secret_model(build_labelled_samples(docs))):
        scanned = fitted_model.scan(docs).collect()
        detected = [row.secrets for row in scanned if row.secrets]
        assert detected == [[("assign", len(long_text) - 8, len(long_text))]] * 2
        assert len(scanned) == len(rows) + 2 and corpora.preserves_conflicting_columns(
            scanned
        )


def test_falls_back_to_patterns_without_valid_training_samples(spark):
    invalid_samples = [
        (None, True),
        ("abc", None),
        ("é", True),
        ("", False),
        ("a\n", True),
    ]
    model = fit_secret_model(
        spark.createDataFrame(invalid_samples, "sample string, is_secret boolean")
    )
    assert spans(model, spark, ["q8Zr2LxW0pKe7TgB5nYc", "f" * 32]) == [
        [],
        [("hex", 0, 32)],
    ]
    assert model.scan(corpora.documents(spark, [])).collect() == []
