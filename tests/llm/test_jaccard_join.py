"""Test the PartEnum similarity join against a brute-force comparison of all document pairs."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm import corpora
from varloom.llm.jaccard_join import drop_near_duplicates, find_similarity_classes
from varloom.llm.partenum import PartEnum, parity_sketch


def brute_force_classes(rows, width, threshold):
    shingle_sets = {}
    for doc_id, text in rows:
        words = re.findall(rb"\S+", text.encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    component_ids, min_jaccard = {doc_id: doc_id for doc_id in shingle_sets}, Fraction(
        str(threshold)
    )
    for (a, x), (b, y) in combinations(shingle_sets.items(), 2):
        if (
            x
            and component_ids[a] != component_ids[b]
            and len(x & y) >= min_jaccard * len(x | y)
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in component_ids.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "0.85", "0.97"])
def test_sets_at_threshold_share_required_signatures(threshold):
    scheme = PartEnum(4, Fraction(threshold))
    rng = np.random.default_rng(0)
    for union_size in [*range(2, 400), 1000, 5000]:
        shingles = rng.integers(0, 2**64, union_size, dtype=np.uint64)
        hamming_distance = int(union_size * (1 - scheme.share))
        for num_only_a in {0, hamming_distance // 2} if hamming_distance else ():
            a = shingles[: union_size - hamming_distance + num_only_a]
            b = shingles[num_only_a:]
            assert scheme.similar(a, b)
            max_distances_a = scheme.reaches(len(a))
            max_distances_b = scheme.reaches(len(b))
            band = max(max_distances_a.keys() & max_distances_b.keys())
            assert hamming_distance <= min(max_distances_a[band], max_distances_b[band])
            shared_signatures = np.intersect1d(
                scheme.signatures(a, band), scheme.signatures(b, band)
            )
            assert (
                len(shared_signatures)
                >= max(scheme.must_share(len(a)), scheme.must_share(len(b)))
                > 0
            )
            assert (
                np.bitwise_count(parity_sketch(a) ^ parity_sketch(b)).sum()
                <= hamming_distance
            )


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.6)])
def test_similarity_classes_match_brute_force(spark, width, threshold):
    rng = random.Random(width)
    texts, shared_prefix = [], corpora.random_words(rng, 90)
    for size in (2, 6, 12, 25, 40, 60, 90, 135, 400):
        cluster = [corpora.random_words(rng, size)]
        # Editing earlier copies creates transitive matches that no single cluster leader can find.
        for _ in range(200 if size == 90 else 15):
            parent = rng.choice(cluster)
            cluster.append(
                corpora.apply_random_edits(rng, parent, rng.randint(0, size // 25 + 1))
            )
        texts += cluster
    texts += [
        shared_prefix + corpora.random_words(rng, rng.randint(4, 60)) for _ in range(60)
    ]
    rng.shuffle(texts)
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    classes_df = find_similarity_classes(
        corpora.documents(spark, rows), width, threshold
    )
    assert sorted(classes_df.collect()) == brute_force_classes(rows, width, threshold)


def test_handles_edge_case_rows(spark):
    rows = [
        *corpora.make_edge_case_rows(),
        (9, "ONE\n"),
        (10, "É"),
        (11, "é"),
        (None, "one"),
    ]
    docs = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    actual = [
        (row.doc_id, row.component_id)
        for row in find_similarity_classes(docs).collect()
    ]
    representatives = [(i, i) for i in (1, 2, 3, 4, 5, 5, 5, -7, 10, 11, None, None)]
    assert sorted(actual, key=str) == sorted(
        [*representatives, (8, 4), (9, -7), (None, -7)], key=str
    )

    deduped_rows = drop_near_duplicates(docs).collect()
    assert (
        sorted(str(row.doc_id) for row in deduped_rows)
        == "-7 1 10 11 2 3 4 5 5 None None".split()
    )
    assert corpora.preserves_conflicting_columns(deduped_rows)


def test_handles_empty_input(spark):
    assert find_similarity_classes(corpora.documents(spark, [])).collect() == []
