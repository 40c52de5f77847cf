"""Tests for sharding: balanced sizes, contiguous slots, and reduction of the initial edge cut."""

import random
from collections import Counter, defaultdict

from tests.llm import corpora
from varloom.llm.sharding import partition_graph, shard_documents, write_shards


def assert_balanced_shards(assignments, num_shards):
    slots = defaultdict(list)
    for row in assignments:
        slots[row.shard].append(row.slot)
    sizes = [len(slots[shard]) for shard in range(num_shards)]
    assert len(slots) == num_shards and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_refinement_reduces_edge_cut_when_shards_are_full(spark):
    nodes_df = spark.range(1200).selectExpr("id AS node", "id AS group")
    edges = [(a, b, 1) for a in range(1200) for b in range(a - a % 6, a)]
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint, weight bigint")

    def count_cut_edges(passes):
        assignments = partition_graph(
            nodes_df, edges_df, shards=4, passes=passes
        ).collect()
        assert_balanced_shards(assignments, 4)
        shard_by_node = {row.node: row.shard for row in assignments}
        return sum(shard_by_node[a] != shard_by_node[b] for a, b, _ in edges)

    assert count_cut_edges(passes=4) < 0.35 * count_cut_edges(passes=0)


def test_colocates_duplicates_and_quotes_and_splits_oversized_group(spark, tmp_path):
    rng = random.Random(6)
    texts = [" ".join(corpora.random_words(rng, 60)) for _ in range(500)]
    quoting_texts = [f"{texts[i]}\nremark {i}" for i in range(40, 80)]
    rows = list(
        enumerate([*texts, *texts[:40], *quoting_texts, *["a third of all rows"] * 290])
    )
    docs = corpora.documents(spark, rows)
    assignments_df = shard_documents(docs, shards=5)
    assignments = sorted(assignments_df.collect())
    assert_balanced_shards(assignments, 5)
    assert all(assignments[i].shard == assignments[500 + i].shard for i in range(40))
    assert (
        sum(assignments[i].shard == assignments[500 + i].shard for i in range(40, 80))
        >= 38
    )

    write_shards(docs, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "shard", "slot"
    )
    assert sorted(written_df.collect()) == [
        (*row, a.shard, a.slot) for row, a in zip(rows, assignments)
    ]


def test_handles_edge_case_rows(spark):
    rows = corpora.make_edge_case_rows()
    docs = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    assignments = shard_documents(docs, shards=3, passes=1).collect()
    assert_balanced_shards(assignments, 3)
    expected = Counter((doc_id, len((text or "").encode())) for doc_id, text, _ in rows)
    assert Counter((row.doc_id, row.n_bytes) for row in assignments) == expected


def test_handles_empty_input(spark):
    assert shard_documents(corpora.documents(spark, [])).collect() == []
