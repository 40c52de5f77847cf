"""Test word hashing, the Bloom filter and cleanup of intermediate tables."""

import re
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from varloom.llm.bloom import split_by_keys
from varloom.llm.scratch import written_result
from varloom.llm.words import Words, iter_slices
from varloom.sources.workspace import materialize


@settings(derandomize=True, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text("aAbé\x00 \t\n\x0b\xa0", max_size=60), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.between_spaces(pa.array(["skipped", *texts])[1:])
    expected = [
        re.findall(r"[^\x20\x09-\x0d]+", text.replace("A", "a")) for text in texts
    ]
    assert [end - start for start, end in pairwise(words.bounds)] == list(
        map(len, expected)
    )
    pairs = set(zip(sum(expected, []), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_word_hashes_depend_on_chunk_order():
    a, b, c = "aaaaaaaa", "bbbbbbbb", "cccccccc"
    words = Words.between_spaces(pa.array([f"{a}{b}{c} {a}{c}{b} {b}{a}{c}"]))
    assert len(set(words.hashes())) == 3


def test_slices_cover_every_row_once():
    texts = pa.array(["x" * size for size in (0, 5, 50, 0, 3, 3, 3, 3)])
    assert [
        t for row_slice in iter_slices(texts, 6) for t in texts[row_slice].to_pylist()
    ] == texts.to_pylist()


def test_bloom_filter_split_has_no_false_negatives(spark):
    candidates_df, unmatched_df = split_by_keys(
        spark.range(20_000), spark.range(0, 20_000, 10)
    )
    assert candidates_df.filter("id % 10 = 0").count() == 2000
    assert 17_900 < unmatched_df.count() == 20_000 - candidates_df.count()


def test_written_result_deletes_intermediate_files(spark):
    intermediate_files = []

    @written_result
    def double_ids(df):
        intermediate_files.extend(
            (materialized_df := materialize(df, "inner")).inputFiles()
        )
        return materialized_df.selectExpr("2 * id AS id")

    assert sorted(double_ids(spark.range(3)).collect()) == [(0,), (2,), (4,)]
    assert intermediate_files and not any(
        Path(uri.removeprefix("file:")).exists() for uri in intermediate_files
    )
