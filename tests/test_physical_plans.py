"""Scalability tests for physical plans: shuffles, scans, pushdown, pruning and skew."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tests.building import make_vcf_record, vcf_lines
from varloom.jobs import by_gene, exports
from varloom.operators import entries, gtf, vcf
from varloom.operators.flat_tables import EFFECT_TABLE
from varloom.operators.gene_records import number_effects
from varloom.operators.hot_keys import HotKeys
from varloom.operators.intervals import range_join
from varloom.operators.partitioning import salted_join, salted_lookup
from varloom.plans.catalog import get_named_queries
from varloom.sources.runs import RunLog
from varloom.sources.tables import read_table
from varloom.sources.workspace import materialize

QUERIES = get_named_queries()


@pytest.fixture
def plan_of(capsys, configured):
    configured({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def with_scan_counter(spark, lines):
    """Return an instrumented copy of `lines` and a function that reports its scan count."""
    row_count = lines.count()
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    instrumented_df = spark.createDataFrame(
        lines.coalesce(1).rdd.map(count_row), lines.schema
    )
    return instrumented_df, lambda: rows_read.value / row_count


def find_shuffles(plan):
    return re.findall(r"\bExchange \w+\(?[\w#, ]*", plan)


def max_partition_share(df):
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_parsing_uses_no_shuffles_or_python_udfs(spark, sample_tables, plan_of):
    records = vcf.records(read_table(spark, sample_tables, "vcf_lines"))
    features = gtf.parse_features(read_table(spark, sample_tables, "gtf_lines"))
    for plan in map(
        plan_of, (vcf.explode_effects(vcf.with_variant_record(records)), features)
    ):
        assert not find_shuffles(plan)
        assert "Python" not in plan


def test_number_effects_spreads_hot_key_across_partitions(spark):
    columns = (
        "'S' sample_id",
        "'G' gene_key",
        "'f' file_path",
        "id line_no",
        "1 effect_no",
    )
    numbered = number_effects(
        materialize(spark.range(500_000).selectExpr(*columns), "effects")
    )
    assert max_partition_share(numbered.filter("snv_no > 0")) < 0.3


def test_import_batch_shuffles_raw_lines_once_and_no_parsed_records(
    spark, configured, tmp_path, capsys
):
    configured({"spark.sql.autoBroadcastJoinThreshold": -1})
    lines = materialize(
        vcf_lines(spark, {"a.vcf": [make_vcf_record(1, "A", "B")]}), "lines"
    )
    failing_write = mock.patch.object(RunLog, "write", side_effect=InterruptedError)
    with failing_write as mock_write, pytest.raises(InterruptedError):
        by_gene.load_resumably(lines, str(tmp_path / "genes"), "lines")
    mock_write.call_args.args[0]["effects"].explain("formatted")
    shuffle_inputs = " ".join(
        re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    )
    assert re.findall(r"\b(line|snv|annotation)#", shuffle_inputs) == ["line"]


def test_resumable_import_computes_sizes_and_sample_ids_in_one_scan(spark, tmp_path):
    lines, get_scan_count = with_scan_counter(
        spark, vcf_lines(spark, {"a.vcf": [make_vcf_record(1, "A", "B")]})
    )
    failing_write = mock.patch.object(RunLog, "write", side_effect=InterruptedError)
    with failing_write, pytest.raises(InterruptedError):
        by_gene.load_resumably(lines, str(tmp_path / "genes"), "lines")
    assert get_scan_count() == 1


def test_table_export_avoids_range_partitioning(spark, tmp_path, plan_of):
    lines = vcf_lines(spark, {"a.vcf": [make_vcf_record(1, "A", "B")]})
    with mock.patch.object(DataFrameWriter, "text", autospec=True) as mock_write:
        exports.export_tables(lines, str(tmp_path / "out"), EFFECT_TABLE)
    assert "rangepartitioning" not in plan_of(mock_write.call_args.args[0]._df)


def test_consensus_export_scans_input_once(spark, tmp_path):
    lines, get_scan_count = with_scan_counter(
        spark, vcf_lines(spark, {"a.vcf": ["#", make_vcf_record(1, "A")]})
    )
    assert exports.export_consensus_vcfs(lines, str(tmp_path / "out")).count() == 1
    assert get_scan_count() == 1


def test_build_vcf_entries_does_not_rescan_raw_lines(spark, sample_tables, plan_of):
    lines = read_table(spark, sample_tables, "vcf_lines")
    assert "vcf_lines" not in plan_of(
        entries.build_vcf_entries(lines, vcf.extract_sample_ids(lines))
    )


@pytest.mark.parametrize("name", ["sample_document_flatten", "collection_schema_scan"])
def test_document_queries_use_no_python_udfs(spark, sample_tables, plan_of, name):
    assert not re.search("Python|Arrow", plan_of(QUERIES[name](spark, sample_tables)))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("exon_length_stats", "EqualTo(source,protein_coding)"),
        ("sample_gene_lookup", "EqualTo(gene,LAKABI.13)"),
        ("lof_gene_burden", "GreaterThanOrEqual(callers_count,2)"),
    ],
)
def test_filters_are_pushed_down(spark, sample_tables, plan_of, name, pushed):
    assert pushed in plan_of(QUERIES[name](spark, sample_tables))


@pytest.mark.parametrize(
    "name", ["synonymous_splice_screen", "top_damaging_variants", "sample_gene_lookup"]
)
def test_unused_nested_fields_are_pruned(spark, sample_tables, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample_tables))
    schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert "gene" in schemas
    assert "hgvs_c" not in schemas


@pytest.mark.parametrize(
    "name",
    [
        "variant_exon_overlap",
        "overlapping_genes",
        "panel_mutation_matrix",
        "gene_comutation",
    ],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(
    spark, sample_tables, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(QUERIES[name](spark, sample_tables))
    )


def test_gene_ordinal_spreads_hot_key_across_partitions(spark):
    columns = ("'S' AS sample_id", "'G' AS gene", "'f' AS file_path", "id AS line_no")
    skewed_df = materialize(spark.range(500_000).selectExpr(*columns), "filed")
    numbered = entries.with_gene_ordinal(skewed_df)
    assert numbered.filter("ordinal <> line_no + 1").isEmpty()
    assert max_partition_share(numbered.filter("ordinal > 0")) < 0.3


def test_salted_lookup_spreads_hot_key_without_broadcast(spark, configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    skewed_df = spark.range(40_000).selectExpr("IF(id % 10 = 0, id, 0) AS key", "id")
    joined = salted_lookup(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], by=["id"]
    )
    assert joined.count() == 40_000
    assert max_partition_share(joined) < 0.4


def test_salted_lookup_replication_counts_toward_broadcast_threshold(
    spark, configured, plan_of
):
    configured({"spark.sql.autoBroadcastJoinThreshold": 100_000})
    df, lookup = spark.range(10**9), spark.range(1000)
    assert "Broadcast" in plan_of(salted_lookup(df, lookup, ["id"], by=["id"], salts=2))
    assert "Broadcast" not in plan_of(
        salted_lookup(df, lookup, ["id"], by=["id"], salts=32)
    )


def test_hot_key_join_replicates_only_hot_keys_and_matches_unsalted_join(spark):
    df = spark.range(6000).selectExpr("IF(id % 3 = 0, -1, id % 700) AS key", "id")
    lookup = spark.range(-1, 500).selectExpr("id AS key", "id * 2 AS value")
    hot_keys = HotKeys.of(df, "key")
    assert hot_keys.copied(lookup).count() == 500 + 8
    for how in ("inner", "left"):
        salted = hot_keys.join(df, lookup, ["id"], how)
        unsalted = df.join(lookup, "key", how)
        assert sorted(salted.collect(), key=str) == sorted(unsalted.collect(), key=str)


def test_range_join_and_salted_join_handle_skew_without_broadcast(spark, configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    probes = spark.range(40_000).selectExpr("'1' AS chrom", "7L AS pos", "id")
    exons = spark.range(1).selectExpr(
        "'1' AS chrom", "1L AS start_pos", "9L AS end_pos"
    )
    assert max_partition_share(range_join(probes, exons, ["chrom"], "pos")) < 0.4
    candidates = spark.range(20).selectExpr("id AS set_a", "'huge' AS set_b")
    items = spark.range(20_000).selectExpr("'huge' AS set_b", "id AS item")
    assert max_partition_share(salted_join(candidates, items, ["set_b"])) < 0.4
