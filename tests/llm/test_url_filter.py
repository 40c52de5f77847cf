"""Test URL rules on known cases and n-gram models against reference counts. URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.llm import corpora
from varloom.llm.queries import URL_RULES
from varloom.llm.url_filter import apply_rules, filter_urls, fit_url_model


def make_pages_df(spark, rows):
    return spark.createDataFrame(list(rows), "page_id bigint, url string")


def test_rules_return_expected_verdicts(spark):
    cases = {
        "s://WWW.Example.com/en/A?b": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://xwww.example.com/en/#x": (
            "xwww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, None),
        "http://a.net?x=http://b.net/es/": ("a.net", "", None, None),
        "x\n://É.net/fr/\n": ("É.net", "/fr/\n", "net/fr/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, None),
        "a.com/": ("", "", None, None),
        None: ("", "", None, None),
    }
    results = apply_rules(make_pages_df(spark, enumerate(cases)), URL_RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == cases


def test_scores_match_reference_and_are_calibrated_on_held_out_urls(spark):
    rng = random.Random(11)

    def make_url(is_spam):
        spam_names = ["win-big", "xx-pills", "free4u"]
        name = rng.choice(spam_names) if is_spam else corpora.random_words(rng, 1)[0]
        return f"{name}.example/{corpora.random_words(rng, 1)[0]}/{rng.randrange(999)}"

    # With 10% label noise, a calibrated model should report about 90% confidence.
    labelled = {
        (make_url(i % 2), (i % 2 == 1) != (rng.random() < 0.1)) for i in range(3000)
    }
    labelled_df = spark.createDataFrame(
        sorted(labelled), "url string, rejected boolean"
    )
    held_out_urls = [make_url(i % 2) for i in range(200)] + ["", "😀😀?"]
    scored = sorted(
        fit_url_model(labelled_df, order=3)
        .score(make_pages_df(spark, enumerate(held_out_urls)))
        .collect()
    )

    ngram_counts = defaultdict(Counter)
    for text, rejected in labelled_df.filter(
        pmod(xxhash64("url"), lit(5)) > 0
    ).collect():
        padded = f"\x02\x02\x02{text}\x03"
        for end in range(3, len(padded)):
            for length in range(4):
                ngram_counts[rejected, padded[end - length : end]][padded[end]] += 1

    def mean_log_likelihood(text, rejected):
        padded, total = f"\x02\x02\x02{text}\x03", 0
        for end in range(3, len(padded)):
            p = 1 / 128
            for counts in (
                ngram_counts[rejected, padded[end - length : end]]
                for length in range(4)
            ):
                if counts.total() >= 30:
                    p = (counts[padded[end]] + len(counts) * p) / (
                        counts.total() + len(counts)
                    )
            total += math.log(p)
        return total / (len(text) + 1)

    expected = [
        mean_log_likelihood(text, True) - mean_log_likelihood(text, False)
        for text in held_out_urls
    ]
    assert [row.url_score for row in scored] == pytest.approx(expected, abs=1e-5)
    assert (
        sum((row.reject_probability > 0.5) == row.page_id % 2 for row in scored[:200])
        >= 196
    )
    confidence = sum(row.reject_probability for row in scored[1:200:2]) / 100
    assert confidence == pytest.approx(0.9, abs=0.07)


def test_handles_edge_case_rows_and_unmatched_urls(spark):
    matched_rows = [
        (i, f"http://site{i}.{'net/es' if i % 2 else 'com/de'}/{i}")
        for i in range(100, 300)
    ]
    long_url = "http://site.org/" + "é/" * 50_000
    edge_case_rows = [
        (1, None),
        (2, ""),
        (None, long_url),
        *[(3, "ftp://site7.nett/es/")] * 2,
    ]
    pages_df = corpora.with_conflicting_columns(
        make_pages_df(
            spark, [*matched_rows, *edge_case_rows, (3, "ftp://site8.comm/de/")]
        )
    )
    results = filter_urls(pages_df.withColumn("host", lit(1)), URL_RULES).collect()
    assert len(results) == 206 and corpora.preserves_conflicting_columns(results)
    assert {row.verdict for row in results} == {"allow", "block"}
    model_verdicts = sorted(
        (row.host, row.rule, row.verdict) for row in results if row.page_id == 3
    )
    assert model_verdicts == [
        *[("site7.nett", None, "block")] * 2,
        ("site8.comm", None, "allow"),
    ]


def test_allows_all_urls_without_training_examples(spark):
    pages_df = make_pages_df(spark, [(1, "http://a.org/")])
    assert filter_urls(pages_df, {}).select("rule", "verdict").collect() == [
        (None, "allow")
    ]
    assert filter_urls(pages_df.limit(0), URL_RULES).collect() == []
