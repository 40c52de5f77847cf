"""Queries for reading, updating and maintaining stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from varloom.analysis import collection
from varloom.jobs import by_sample, upkeep, withdrawal
from varloom.operators import entries
from varloom.operators.partitioning import repartition_if_small
from varloom.plans.inputs import create_initial_store
from varloom.schemas import ENTRY_KEY, SITE_KEY
from varloom.sources.collections import (
    append_collection,
    read_collection,
    union_collections,
)
from varloom.sources.filesystem import TemporaryFolder
from varloom.sources.tables import read_table, read_tables, get_table_location
from varloom.sources.workspace import new_scratch_path, get_checkpoint_folder

_ENTRY_SITE_COLUMNS = (*ENTRY_KEY, "ensg", *(f"snv.{name}" for name in SITE_KEY))


def record_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert a batch of entries and label each stored entry as kept, replaced or inserted."""
    store = create_initial_store(spark, sf_dir)
    existing_keys = store.entries().selectExpr(*ENTRY_KEY, "true AS existed")
    updates = read_table(spark, sf_dir, "record_updates")
    by_sample.apply_updates(updates, store, rejects=new_scratch_path(spark, "rejects"))
    action_expr = "IF(update_id IS NULL, 'kept', IF(existed, 'replaced', 'inserted'))"
    return (
        store.entries()
        .join(existing_keys, list(ENTRY_KEY), "left")
        .selectExpr(
            *_ENTRY_SITE_COLUMNS,
            "snv.callers_count",
            f"{action_expr} AS action",
            "update_id",
        )
    )


def sample_gene_lookup(
    spark: SparkSession,
    sf_dir: str,
    sample_id: str = "ORVA_0001_1_BM",
    gene: str = "LAKABI.13",
    panel: str = "key_genes",
) -> DataFrame:
    """Look up entries by sample, by gene, and by sample and gene panel combined."""
    store = create_initial_store(spark, sf_dir)
    panel_genes = collection.get_panel_genes(
        read_table(spark, sf_dir, "gene_panels"), panel
    )
    results = {
        "sample": store.entries(sample_id=sample_id),
        "gene": store.entries(genes=[gene]),
        "both": entries.lookup_entries(store.entries(sample_id), genes=panel_genes),
    }
    return union_collections(
        *(
            df.select(lit(name).alias("request"), *_ENTRY_SITE_COLUMNS)
            for name, df in results.items()
        )
    )


def store_gene_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the store's gene-to-sample index after a re-import and a batch of upserts."""
    store = create_initial_store(spark, sf_dir)
    by_sample.load_vcf_lines(
        read_table(spark, sf_dir, "vcf_lines"), store, replace=True
    )
    by_sample.apply_updates(read_table(spark, sf_dir, "record_updates"), store)
    return store.gene_index()


def study_withdrawal(
    spark: SparkSession, sf_dir: str, study: str = "TUSQ"
) -> DataFrame:
    """Delete a study's patients from copies of the five personal data tables and return an audit."""
    staging_dir = TemporaryFolder(spark, get_checkpoint_folder(spark))
    for table_name in withdrawal.PERSONAL_TABLES:
        source_df = read_collection(spark, get_table_location(sf_dir, table_name))
        append_collection(
            source_df, get_table_location(staging_dir.location, table_name)
        )
    output_path = new_scratch_path(spark, "after-withdrawal")
    audit_df = withdrawal.withdraw_study(
        spark, staging_dir.location, study, output_path
    )
    staging_dir.remove()
    return audit_df


def gene_variant_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count stored variants per sample and gene, and report ordinal gaps left by lost writes."""
    return entries.count_entries_by_gene(read_table(spark, sf_dir, "sample_records"))


def collection_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the stored feature collection with its inferred schema and flatten the attributes."""
    return (
        read_table(spark, sf_dir, "feature_docs")
        .select("*", "attributes.*")
        .drop("attributes")
    )


def collection_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append stored entries, then pending updates, to a history table without deduplicating."""
    location = new_scratch_path(spark, "entry-history")
    for batch in read_tables(spark, sf_dir, "sample_records", "record_updates"):
        append_collection(batch.select(*ENTRY_KEY, "ensg", "snv"), location)
    return read_collection(spark, location).select(*_ENTRY_SITE_COLUMNS)


def collection_deduplicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the variant collection to one row per sample and site."""
    variants = repartition_if_small(
        read_table(spark, sf_dir, "somatic_variants"), "variant_id"
    )
    return upkeep.compact_variants(
        variants, new_scratch_path(spark, "compacted")
    ).select(
        *collection.SAMPLE_SITE,
        *("variant_id", "callers_count", "gen1_ar", "copy_count", "first_imported_at"),
    )


def variant_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split multi-allelic variants and normalize chromosome names and alleles."""
    return collection.normalize(read_table(spark, sf_dir, "somatic_variants"))


def gene_key_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gene names that collide when dots are stripped or that map to multiple gene IDs."""
    return collection.gene_key_collisions(read_table(spark, sf_dir, "somatic_variants"))


def vcf_store_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report retained, added and removed sites for each incoming sample against the stored data."""
    return collection.reconcile(
        *read_tables(spark, sf_dir, "vcf_lines", "somatic_variants")
    )
