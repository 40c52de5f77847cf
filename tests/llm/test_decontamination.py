"""Test decontamination against brute-force greedy tiling of every document-item pair."""

import random
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from varloom.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from varloom.llm.tiling import greedy_string_tiling


def brute_force_tiles(pattern, text, min_match):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        matches = {}
        for p in reversed(range(len(pattern))):
            for t, token in enumerate(text):
                if token is not None and token == pattern[p]:
                    matches[p, t] = matches.get((p + 1, t + 1), 0) + 1
        (p, t), length = min(
            matches.items(),
            key=lambda match: (-match[1], match[0]),
            default=((0, 0), 0),
        )
        if length < min_match:
            return tiles
        pattern[p : p + length] = text[t : t + length] = [None] * length
        tiles.append((p, t, length))


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


@settings(
    derandomize=True,
    deadline=None,
    max_examples=300,
    suppress_health_check=[*HealthCheck],
)
@given(
    *[st.lists(st.sampled_from([1, 1, 1, 2, 3]), max_size=70)] * 2, st.integers(1, 5)
)
def test_running_karp_rabin_tiling_matches_brute_force(pattern, text, min_match):
    actual = greedy_string_tiling(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert actual == brute_force_tiles(pattern, text, min_match)


def test_overlaps_match_brute_force(spark):
    rng = random.Random(5)
    template = corpora.random_words(rng, 10)
    benchmark_items = [
        template[: rng.choice((0, 10))] + corpora.random_words(rng, n)
        for n in range(3, 43, 2)
    ]
    benchmark_items.append(benchmark_items[-1][:6] * 4)
    texts = []
    for _ in range(160):
        item, chunk_size = rng.choice(benchmark_items), rng.randint(3, 12)
        chunks = [
            item[i : i + chunk_size]
            for i in range(0, len(item), chunk_size)
            if rng.random() < 0.7
        ]
        chunks += [template, *(corpora.random_words(rng, 5) for _ in range(3))]
        rng.shuffle(chunks)
        texts.append(sum(chunks, []))

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(benchmark_items):
            tiles = brute_force_tiles(item, text, 4)
            if (coverage := sum(length for *_, length in tiles) / len(item)) >= 0.5:
                expected.append((doc_id, item_id, coverage, tiles))
    docs = corpora.documents(spark, enumerate(map(" ".join, texts)))
    overlaps_df = find_overlaps(
        docs, items(spark, list(enumerate(map(" ".join, benchmark_items))))
    )
    assert len(expected) > 100 and sorted(overlaps_df.collect()) == expected


def test_flags_reordered_and_reformatted_sentences(spark):
    item = "Which river flows through Élan? It rises in the hills. Name the nearest large town."
    reordered = " … ".join(reversed(re.split(r"[?.] ?", item))).upper()
    docs = corpora.documents(
        spark, [(1, f"Quiz: “{reordered}”"), (2, "It rises in the hills.")]
    )
    flagged_df = flag_contaminated(docs, items(spark, [(8, item), (7, item)])).drop(
        "text", "source"
    )
    assert sorted(flagged_df.collect()) == [(1, True, 1.0, 7), (2, False, 0.0, None)]


def test_handles_edge_case_rows(spark):
    rows = corpora.make_edge_case_rows()
    long_text_suffix = rows[3][1][-200:]
    duplicate_text = rows[4][1]
    null_id_text = rows[7][1]
    item_rows = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, long_text_suffix),
        (4, long_text_suffix),
        (None, duplicate_text),
    ]
    benchmark = items(spark, [*item_rows, (6, null_id_text)])
    docs = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    actual = flag_contaminated(docs, benchmark).collect()
    contaminated_pairs = sorted(
        (str(row.doc_id), str(row.item_id)) for row in actual if row.contaminated
    )
    assert contaminated_pairs == [
        ("4", "4"),
        ("5", "None"),
        ("5", "None"),
        ("8", "4"),
        ("None", "6"),
    ]
    assert len(actual) == len(rows) and corpora.preserves_conflicting_columns(actual)
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and clean_df.count() == len(rows) - 5


def test_handles_empty_input(spark):
    docs = corpora.documents(spark, [(1, "a b c d")])
    benchmark = items(spark, [(1, "a b c d")])
    assert flag_contaminated(docs.limit(0), benchmark).collect() == []
    assert drop_contaminated(docs, benchmark.limit(0)).collect() == docs.collect()
