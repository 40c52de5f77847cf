"""Tests for SampleStore upserts, replacements, interrupted runs and lookups."""

from datetime import timedelta

import pytest

from tests import building
from tests.building import (
    BASE_TIMESTAMP,
    make_command_header,
    make_vcf_record,
    snapshot_mtimes,
    vcf_lines,
)
from tests.comparing import to_sorted_rows
from varloom.jobs import by_sample
from varloom.operators.entries import lookup_entries
from varloom.sources.runs import RunLog
from varloom.sources.sample_store import SampleStore
from varloom.streaming.stores import merge_vcf_files


def entry(sample_id, gene, ordinal, pos):
    snv = None if pos is None else {"pos": pos, "dbnsfp_sift_score": [0.5, None]}
    return {"sample_id": sample_id, "gene": gene, "ordinal": ordinal, "snv": snv}


def make_update(update_id, hour, *values):
    return {
        **entry(*values),
        "update_id": update_id,
        "issued_at": BASE_TIMESTAMP + timedelta(hours=hour),
    }


def collect_entries(entries):
    return to_sorted_rows(entries.select("sample_id", "gene", "ordinal", "snv.pos"))


INITIAL_ENTRIES = [
    ("007", "A", 1, 10),
    ("007", "A", 3, 30),
    ("7", "A.1", 1, 40),
    ("a/b", "A1", 1, 50),
]


@pytest.fixture
def store(spark, tmp_path):
    sample_store = SampleStore(spark, str(tmp_path / "store"))
    sample_store.put(
        building.make_table(
            spark, "sample_records", [entry(*values) for values in INITIAL_ENTRIES]
        )
    )
    return sample_store


def test_new_store_is_empty(spark, tmp_path):
    store = SampleStore(spark, str(tmp_path / "nothing"))
    assert (store.entries().count(), store.samples().count()) == (0, 0)


def test_upsert_preserves_other_entries_and_replace_overwrites_sample(spark, store):
    lines = vcf_lines(
        spark,
        {"007.vcf": [make_vcf_record(11, "A")], "x.vcf": [make_command_header("a/b")]},
    )
    by_sample.load_vcf_lines(lines, store)
    assert collect_entries(store.entries()) == [
        ("007", "A", 1, 11),
        *INITIAL_ENTRIES[1:],
    ]
    for _ in range(2):
        by_sample.load_vcf_lines(lines, store, replace=True)
        assert collect_entries(store.entries()) == [
            ("007", "A", 1, 11),
            INITIAL_ENTRIES[2],
        ]
    assert to_sorted_rows(store.samples()) == [("007",), ("7",), ("a/b",)]
    store.put(building.make_table(spark, "sample_records", [entry("a/b", "B", 1, 60)]))
    assert collect_entries(store.entries())[-1] == ("a/b", "B", 1, 60)


def test_uncommitted_run_is_not_visible_and_can_be_retried(spark, store, monkeypatch):
    lines = vcf_lines(spark, {"007.vcf": [make_vcf_record(11, "B")]})

    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunLog, "complete", fail_commit)
        by_sample.load_vcf_lines(lines, store, replace=True)
    assert collect_entries(store.entries()) == INITIAL_ENTRIES
    by_sample.load_vcf_lines(lines, store, replace=True)
    assert collect_entries(store.entries()) == [
        ("007", "B", 1, 11),
        *INITIAL_ENTRIES[2:],
    ]


def test_apply_updates_is_idempotent_and_ignores_stale_updates(spark, store, tmp_path):
    batch = [
        make_update(1, 5, "007", "A", 1, 11),
        make_update(2, 9, "7", "A.1", 1, None),
    ]
    updates = building.make_table(spark, "record_updates", batch)
    by_sample.apply_updates(updates, store, str(tmp_path / "rejects"))
    assert collect_entries(store.entries()) == [
        ("007", "A", 1, 11),
        *INITIAL_ENTRIES[1:],
    ]
    assert {tuple(row.snv.dbnsfp_sift_score) for row in store.entries().collect()} == {
        (0.5, None)
    }

    mtimes_before = snapshot_mtimes(store.location)
    by_sample.apply_updates(updates.union(updates), store, str(tmp_path / "rejects"))
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejects")).select("update_id")
    ) == [(2,)]
    stale_updates = building.make_table(
        spark, "record_updates", [make_update(3, 4, "007", "A", 1, 12)]
    )
    by_sample.apply_updates(stale_updates, store)
    assert snapshot_mtimes(store.location) == mtimes_before


def test_compaction_preserves_entries_and_samples_in_a_single_run(spark, store):
    by_sample.load_vcf_lines(vcf_lines(spark, {"007.vcf": ["#"]}), store, replace=True)
    before = to_sorted_rows(store.entries()), to_sorted_rows(store.samples())
    store.compact()
    assert (to_sorted_rows(store.entries()), to_sorted_rows(store.samples())) == before
    assert all("/run=3/" in path for path in store.entries().inputFiles())
    store.put(building.make_table(spark, "sample_records", [entry("7", "A.1", 1, 41)]))
    assert collect_entries(store.entries()) == [("7", "A.1", 1, 41), INITIAL_ENTRIES[3]]


@pytest.mark.parametrize(("key", "value"), [("sample", "S3"), ("gene", "G5")])
def test_lookup_and_upsert_prune_unrelated_shards(spark, tmp_path, key, value):
    rows = [
        (f"S{sample}", f"G{gene}", 1, gene)
        for sample in range(12)
        for gene in range(12)
    ]
    SampleStore(spark, str(tmp_path), shards=(3, 3)).put(
        building.make_table(
            spark, "sample_records", [entry(*values) for values in rows]
        )
    )
    store = SampleStore.existing(spark, str(tmp_path))
    updates = [make_update(n, 1, f"S{n}", f"G{n}", 1, n) for n in range(12)]
    by_sample.apply_updates(
        building.make_table(spark, "record_updates", updates), store
    )
    target_shard = (
        f"{key}_shard={spark.sql(f'SELECT pmod(xxhash64({value!r}), 3)').first()[0]}"
    )
    other_shard_files = [
        path
        for path in tmp_path.glob("entries/**/*.parquet")
        if target_shard not in path.parts
    ]
    for path in other_shard_files:
        path.write_bytes(b"made unreadable for the test")

    assert len(other_shard_files) > 6
    if key == "gene":
        assert collect_entries(store.entries(genes=[value])) == sorted(rows[5::12])
    else:
        update_df = building.make_table(
            spark, "record_updates", [make_update(99, 2, value, "NEW", 1, 7)]
        )
        by_sample.apply_updates(update_df, store)
        assert collect_entries(store.entries(value)) == [
            *sorted(rows[36:48]),
            (value, "NEW", 1, 7),
        ]


def test_writes_keep_gene_index_in_sync_and_respect_max_runs(spark, store):
    store = SampleStore(spark, store.location, max_runs=2)
    for step in range(5):
        if step % 2:
            lines = vcf_lines(spark, {"007.vcf": [make_vcf_record(step, f"G{step}")]})
            by_sample.load_vcf_lines(lines, store, replace=True)
        else:
            updates = [
                make_update(step, step, sample, "A.1", 1, step)
                for sample in ("007", "7")
            ]
            by_sample.apply_updates(
                building.make_table(spark, "record_updates", updates), store
            )
        select_list = (
            "gene, sample_id, count(*), count(update_id), min(snv.pos), max(snv.pos)"
        )
        expected = spark.sql(
            f"SELECT {select_list} FROM {{e}} GROUP BY ALL", e=store.entries()
        )
        assert to_sorted_rows(store.gene_index()) == to_sorted_rows(expected)
        assert len(RunLog(spark, store.location).visible()) <= 2
    assert to_sorted_rows(store.gene_index(["G3"])) == [("G3", "007", 1, 0, 3, 3)]


def test_updates_keep_their_ordinals_after_new_and_redelivered_files(spark, tmp_path):
    records = [make_vcf_record(pos, "A") for pos in (10, 20, 30)]
    first_batch = vcf_lines(spark, {"a.vcf": [make_command_header("S"), *records]})
    second_batch = vcf_lines(
        spark, {"b.vcf": [make_command_header("S"), make_vcf_record(40, "A")]}
    )
    merge_vcf_files(first_batch, str(tmp_path))
    store = SampleStore(spark, str(tmp_path))
    updates = [make_update(1, 1, "S", "A", 3, 31), make_update(2, 1, "S", "A", 4, 35)]
    by_sample.apply_updates(
        building.make_table(spark, "record_updates", updates), store
    )
    for batch in (second_batch, first_batch):
        merge_vcf_files(batch, str(tmp_path))
        actual = to_sorted_rows(store.entries().select("ordinal", "snv.pos"))
        assert actual == list(enumerate([10, 20, 31, 35, 40], 1))


def test_store_without_entries_can_be_compacted(spark, tmp_path):
    store = SampleStore(spark, str(tmp_path / "store"))
    by_sample.load_vcf_lines(vcf_lines(spark, {"quiet.vcf": ["#"]}), store)
    store.compact()
    assert (
        collect_entries(store.entries("quiet")),
        to_sorted_rows(store.samples()),
    ) == ([], [("quiet",)])


def test_lookup_filters_by_sample_and_genes(spark, store):
    entries = store.entries()
    assert collect_entries(lookup_entries(entries)) == INITIAL_ENTRIES
    assert (
        collect_entries(lookup_entries(entries, sample_id="007")) == INITIAL_ENTRIES[:2]
    )
    assert collect_entries(lookup_entries(entries, genes="A.1")) == [INITIAL_ENTRIES[2]]
    assert collect_entries(lookup_entries(entries, "a/b", ["A", "A1"])) == [
        INITIAL_ENTRIES[3]
    ]
    assert collect_entries(
        lookup_entries(entries, genes=spark.sql("SELECT 'A1' AS gene"))
    ) == [INITIAL_ENTRIES[3]]
    assert collect_entries(lookup_entries(entries, genes=[])) == []
