"""Remove a withdrawn study's patients from every table that contains their data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from varloom.operators.partitioning import salted_lookup
from varloom.schemas import MISSING
from varloom.sources.collections import union_collections
from varloom.sources.filesystem import Folder, validate_target_outside_source
from varloom.sources.runs import RunLog
from varloom.sources.tables import get_table_location
from varloom.sources.workspace import materialize

PERSONAL_TABLES = {
    "tumor_samples": ["sample_id"],
    "somatic_variants": ["variant_id"],
    "sample_records": ["gene", "ordinal"],
    "record_updates": ["update_id"],
    "assay_labels": ["variant_id"],
}
"""Tables with patient data, mapped to the salt columns that reduce skew from large samples."""

_AUDIT_SCHEMA = (
    "collection string, sample_id string, rows_before bigint, rows_after bigint"
)


def find_withdrawn_samples(samples: DataFrame, study: str) -> DataFrame:
    """Return the ids of a study's samples and of all other samples from the same patients."""
    study_samples = samples.filter(col("study") == study)
    patient_samples = samples.join(
        study_samples.select("patient_id"), "patient_id", "left_semi"
    )
    return (
        study_samples.select("sample_id")
        .union(patient_samples.select("sample_id"))
        .distinct()
    )


def withdraw_study(
    spark: SparkSession, tables_folder: str, study: str, location: str
) -> DataFrame:
    """Write new versions of `PERSONAL_TABLES` without the study's patients, and audit row counts.

    Retained rows keep all their columns. The new versions, `<location>/<table>/run=<n>`, become
    visible in one atomic commit, so an interrupted run can be retried and a completed one is
    skipped. Withdrawn rows are never written to any file. The owner must delete the old tables.

    Returns `rows_before` and `rows_after`, read back from storage, per `collection` and `sample_id`.
    """
    validate_target_outside_source(spark, tables_folder, location)
    run_log = RunLog(spark, location)
    marker_folder = Folder(spark, f"{run_log.location}/study")
    marker = f"withdrawn-{study.encode().hex()}"
    if not marker_folder.names():
        marker_folder.create_marker(marker)
    elif marker_folder.names() != [marker]:
        raise ValueError(f"{location} holds the withdrawal of another study")

    if not run_log.visible():
        before = {
            name: spark.read.parquet(get_table_location(tables_folder, name))
            for name in PERSONAL_TABLES
        }
        withdrawn_samples = materialize(
            find_withdrawn_samples(before["tumor_samples"], study), "withdrawn"
        )
        variant_samples = before["somatic_variants"].select("variant_id", "sample_id")
        retained = {
            name: salted_lookup(
                df,
                withdrawn_samples,
                ["sample_id"],
                by=PERSONAL_TABLES[name],
                how="anti",
            )
            for name, df in _with_sample_ids(before, variant_samples).items()
        }
        run = run_log.write(
            {name: df.select(before[name].columns) for name, df in retained.items()}
        )
        after = {
            name: run_log.read(name, df.schema, [run]) for name, df in before.items()
        }
        audit = _audit_row_counts(
            _with_sample_ids(before, variant_samples),
            _with_sample_ids(after, variant_samples),
        )
        run_log.add(run, {"account": audit})
        run_log.complete(run)
    return run_log.read("account", _AUDIT_SCHEMA).drop("run")


def _with_sample_ids(
    tables: Mapping[str, DataFrame], variant_samples: DataFrame
) -> dict[str, DataFrame]:
    """Return the tables with `sample_id` left-joined to `assay_labels` on `variant_id`."""
    return {
        **tables,
        "assay_labels": tables["assay_labels"].join(
            variant_samples, "variant_id", "left"
        ),
    }


def _audit_row_counts(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    sample_id_expr = f"nvl(sample_id, '{MISSING}') AS sample_id"
    rows = union_collections(
        *(
            table.selectExpr(
                f"'{name}' AS collection",
                sample_id_expr,
                f"{snapshot is after} AS is_after",
            )
            for snapshot in (before, after)
            for name, table in snapshot.items()
        )
    )
    return rows.groupBy("collection", "sample_id").agg(
        expr("count_if(NOT is_after) AS rows_before"),
        expr("count_if(is_after) AS rows_after"),
    )
