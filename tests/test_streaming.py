"""Tests for streaming queries across micro-batches, restarts and batch replays."""

import os
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import building
from tests.building import (
    BASE_TIMESTAMP,
    make_command_header,
    make_vcf_record,
    write_files,
)
from tests.comparing import to_sorted_rows
from varloom.sources.runs import RunLog
from varloom.sources.sample_store import SampleStore
from varloom.streaming import monitors, stores
from varloom.streaming.running import process_available
from varloom.streaming.sinks import UpsertSink


class StreamInputFolder:
    """A Parquet streaming source that tests can append rows to."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._table = table
        self.stream = spark.readStream.schema(building.TABLE_SCHEMAS[table]).parquet(
            self._folder
        )

    def add(self, rows):
        df = building.make_table(self._spark, self._table, rows)
        df.coalesce(1).write.mode("append").parquet(self._folder)


@pytest.fixture
def variants(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "variants", "somatic_variants")


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a runner that fails a batch after its output commits but before it is checkpointed."""
    original_complete = RunLog.complete

    def complete_then_fail(*args):
        original_complete(*args)
        raise InterruptedError

    def run_and_crash(writer):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(RunLog, "complete", complete_then_fail)
            process_available(writer)

    return run_and_crash


def test_late_file_recomputes_sample_ordinals(spark, tmp_path, crash_after_writing):
    initial_files = {
        "m.vcf": [make_command_header("S"), make_vcf_record(2, "A")],
        "quiet.vcf": [make_vcf_record(9, "A", callers=1)],
    }
    folder = write_files(tmp_path / "in", initial_files)
    location = str(tmp_path / "store")
    writer = stores.watch_vcf_folder(
        spark, folder, location, str(tmp_path / "checkpoint")
    )
    store = SampleStore(spark, location)

    process_available(writer)
    assert to_sorted_rows(store.entries().select("ordinal", "snv.pos")) == [(1, 2)]
    assert to_sorted_rows(store.samples()) == [("S",), ("quiet",)]

    late_files = {
        "a [1]%20.vcf": [make_command_header("S"), make_vcf_record(1, "A")],
        "sub/x.vcf": [make_vcf_record(7, "A")],
    }
    write_files(tmp_path / "in", late_files)
    os.utime(tmp_path / "in" / "a [1]%20.vcf", (1000, 1000))
    crash_after_writing(writer)
    process_available(writer)
    assert to_sorted_rows(store.entries().select("ordinal", "snv.pos")) == [
        (1, 1),
        (2, 2),
    ]


def test_watcher_fails_on_hidden_vcf_file(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"a.vcf": ["#"]})
    paths = str(tmp_path / "store"), str(tmp_path / "checkpoint")
    writer = stores.watch_vcf_folder(spark, folder, *paths)
    write_files(tmp_path / "in", {"_b.vcf": ["#"]})
    with pytest.raises(StreamingQueryException, match="_b.vcf"):
        process_available(writer)
    with pytest.raises(ValueError, match="_b.vcf"):
        stores.watch_vcf_folder(spark, folder, *paths)


def test_late_and_replayed_updates_do_not_overwrite_newer_records(
    spark, tmp_path, crash_after_writing
):
    def make_update(update_id, hour):
        key = {"sample_id": "S", "gene": "A", "ordinal": 1}
        issued_at = BASE_TIMESTAMP + timedelta(hours=hour)
        return {
            **key,
            "update_id": update_id,
            "issued_at": issued_at,
            "snv": {"gen1_dp": hour},
        }

    updates = StreamInputFolder(spark, tmp_path / "in", "record_updates")
    location = str(tmp_path / "store")
    writer = stores.build_record_upsert_writer(
        updates.stream, location, str(tmp_path / "checkpoint")
    )
    updates.add([make_update(1, 5)])
    crash_after_writing(writer)
    for batch, expected in (
        ([make_update(2, 3)], (1, 5)),
        ([make_update(1, 5), make_update(0, 6)], (0, 6)),
    ):
        updates.add(batch)
        process_available(writer)
        entries = SampleStore(spark, location).entries()
        assert to_sorted_rows(entries.select("update_id", "snv.gen1_dp")) == [expected]


def test_features_are_appended_exactly_once(spark, tmp_path):
    lines = StreamInputFolder(spark, tmp_path / "in", "gtf_lines")
    sink = stores.build_feature_import_sink(lines.stream, str(tmp_path / "features"))
    for file_count, name in enumerate(["a.gtf", "b.gtf"], 1):
        lines.add(
            building.make_line_rows(
                {name: ["#", "1\tlincRNA\texon\t1\t9", "malformed"]}
            )
        )
        process_available(sink.writer)
        process_available(sink.writer)
        assert sink.read().count() == 2 * file_count


def test_splice_alerts_are_emitted_immediately_and_deduplicated(
    spark, tmp_path, variants
):
    splice_variant = {
        "ann": [{"gene": "A", "effect": "synonymous_variant&splice_region_variant"}] * 2
    }
    panels = building.make_table(
        spark, "gene_panels", [{"panel": p, "gene": "A"} for p in "yxy"]
    )
    alerts = monitors.build_splice_alerts(
        variants.stream, panels, str(tmp_path / "alerts")
    )
    for positions in ([1], [1, 2]):
        variants.add(
            building.make_variant_rows(
                {**splice_variant, "pos": pos} for pos in positions
            )
        )
        process_available(alerts.writer)
        assert to_sorted_rows(alerts.read().select("pos", "panels")) == [
            (pos, "x,y") for pos in positions
        ]


def test_site_recurrence_counts_distinct_samples(
    tmp_path, variants, crash_after_writing
):
    sink = monitors.aggregate_site_recurrence(variants.stream, str(tmp_path / "sites"))
    variants.add(
        building.make_variant_rows(
            [{"sample_id": "a"}, {"sample_id": "b", "gen0_ad1": 2}]
        )
    )
    crash_after_writing(sink.writer)
    old_timestamp = BASE_TIMESTAMP - timedelta(days=900)
    late_row = {"sample_id": "a", "gen0_ad1": 5, "imported_at": old_timestamp}
    variants.add(building.make_variant_rows([late_row]))
    process_available(sink.writer)
    assert to_sorted_rows(sink.read()) == [
        ("1", 1, "C", "T", 2, 2, old_timestamp, BASE_TIMESTAMP)
    ]


def test_late_row_updates_aggregate_for_its_utc_date(
    tmp_path, variants, configured, monkeypatch
):
    configured({"spark.sql.session.timeZone": "America/Los_Angeles"})
    monkeypatch.setattr(UpsertSink, "MAX_RUNS", 1)
    sink = monitors.aggregate_daily_load_quality(
        variants.stream, str(tmp_path / "days")
    )
    for day_offsets in ([0, 60], [0]):
        timestamps = [BASE_TIMESTAMP + timedelta(days=offset) for offset in day_offsets]
        variants.add(
            building.make_variant_rows({"imported_at": ts} for ts in timestamps)
        )
        process_available(sink.writer)
    assert to_sorted_rows(sink.read()) == [
        (date(2024, 1, 1), 2, 1, 0, 2, 2),
        (date(2024, 3, 1), 1, 1, 0, 1, 1),
    ]


def test_assay_results_join_variants_regardless_of_arrival_order(
    spark, tmp_path, variants
):
    labels = StreamInputFolder(spark, tmp_path / "labels", "assay_labels")
    matches = monitors.match_assay_results(
        variants.stream, labels.stream, str(tmp_path / "matches")
    )
    assay_result = {
        "assay": "resequencing",
        "outcome": 1,
        "reported_at": BASE_TIMESTAMP,
    }
    for variant_id, assayed_ids, expected in ((1, [2], []), (2, [1, 2], [(1,), (2,)])):
        variants.add(building.make_variant_rows([{"variant_id": variant_id}]))
        labels.add(
            [{**assay_result, "variant_id": assayed_id} for assayed_id in assayed_ids]
        )
        process_available(matches.writer)
        assert to_sorted_rows(matches.read().select("variant_id")) == expected
