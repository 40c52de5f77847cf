"""Shared views and maintenance operations for the variant collection.

The collection is append-only: one row per `variant_id`, with `sample_id`, the columns of the
full variant record and `imported_at`. Reloading a sample duplicates its sites. A *call* is
the row with the highest `variant_id` for a given sample and site.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from varloom.operators import vcf
from varloom.operators.hot_keys import HotKeys
from varloom.operators.partitioning import salted_lookup
from varloom.schemas import SITE_KEY
from varloom.sources.workspace import materialize

SAMPLE_SITE = ("sample_id", *SITE_KEY)


def select_calls(variants: DataFrame, **expressions: str) -> DataFrame:
    """Return each call's sample, site and `variant_id`, plus one column per named SQL expression.

    Expressions are evaluated before deduplication to shuffle their results instead of full rows.
    """
    projected = variants.selectExpr(
        *SAMPLE_SITE,
        "variant_id",
        *(f"{expr} AS {name}" for name, expr in expressions.items()),
    )
    return projected.groupBy(*SAMPLE_SITE).agg(
        F.max("variant_id").alias("variant_id"),
        *(F.expr(f"max_by({name}, variant_id) AS {name}") for name in expressions),
    )


def explode_annotations(
    variants: DataFrame, keep_cols: Sequence[str], *fields: str
) -> DataFrame:
    """Return one row per annotation, with `keep_cols` and the requested annotation fields.

    Zipping the fields instead of exploding whole structs lets Parquet prune the unused ones.
    """
    zip_expr = f"arrays_zip({', '.join(f'ann.{field}' for field in fields)})"
    return variants.selectExpr(
        *keep_cols, f"inline({zip_expr}) AS ({', '.join(fields)})"
    )


def get_latest_labels(labels: DataFrame, assay: str) -> DataFrame:
    """Return each variant's latest 0/1 outcome for an assay as `label`; ties resolve to 1."""
    conclusive = labels.filter(col("assay") == assay).filter("outcome IN (0, 1)")
    return conclusive.groupBy("variant_id").agg(
        F.expr("max((reported_at, outcome)).outcome AS label")
    )


def with_patient(
    df: DataFrame, samples: DataFrame, by: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Left join `patient_id` and `visit`, salting on `by` to reduce skew from large samples."""
    patient_lookup = samples.select("sample_id", "patient_id", "visit")
    return salted_lookup(df, patient_lookup, ["sample_id"], by=by, how="left")


def get_panel_genes(panels: DataFrame, panel: str) -> DataFrame:
    """Return the distinct `gene` names in a panel."""
    return panels.filter(col("panel") == panel).select("gene").dropna().distinct()


def with_panel_flag(
    df: DataFrame,
    panels: DataFrame,
    panel: str = "key_genes",
    flag_col: str = "key_gene",
) -> DataFrame:
    """Add a boolean column indicating whether the row's `gene` is in the panel."""
    panel_genes = get_panel_genes(panels, panel).selectExpr("gene", "true AS _listed")
    flagged = df.join(panel_genes, "gene", "left")
    return flagged.selectExpr(*df.columns, f"_listed IS NOT NULL AS {flag_col}")


def deduplicate(variants: DataFrame) -> DataFrame:
    """Keep the latest row per sample and site, adding `copy_count` and `first_imported_at`.

    Only the keys are shuffled to find duplicates. As long as there are few enough to broadcast,
    the wide rows are filtered without a shuffle.
    """
    duplicates = (
        variants.groupBy(*SAMPLE_SITE)
        .agg(
            count("*").alias("copies"),
            F.max("variant_id").alias("survivor"),
            F.min("imported_at").alias("earliest"),
        )
        .filter("copies > 1")
    )
    return (
        variants.join(
            materialize(duplicates, "repeated-sites"), list(SAMPLE_SITE), "left"
        )
        .filter("survivor IS NULL OR survivor = variant_id")
        .selectExpr(
            *(
                name
                for name in variants.columns
                if name not in ("copy_count", "first_imported_at")
            ),
            "coalesce(copies, 1) AS copy_count",
            "coalesce(earliest, imported_at) AS first_imported_at",
        )
    )


def normalize(variants: DataFrame) -> DataFrame:
    """Return one normalized row per alternate allele, with its `variant_type`.

    Strips the 'chr' prefix from chromosomes and uppercases alleles. The alleles' common suffix
    is trimmed, then their common prefix, leaving at least one base. Indels are not left-aligned
    any further, as that would require the reference genome.
    """

    def ascii_upper(allele: str) -> str:
        return f"translate({allele}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"

    def prefix_trim_length(a: str, b: str) -> str:
        matches = f"zip_with(split({a}, ''), split({b}, ''), (x, y) -> x <=> y)"
        min_length = "least(length(ref), length(alt))"
        trim_length = f"least(int(array_position({matches}, false)), {min_length}) - 1"
        return f"IF(plain AND {min_length} > 1, {trim_length}, 0)"

    keep_cols = ("variant_id", "allele_no", "chrom")
    return (
        variants.selectExpr(
            "variant_id",
            "IF(startswith(chrom, 'chr'), substring(chrom, 4), chrom) AS chrom",
            "pos",
            f"{ascii_upper('ref')} AS ref",
            f"posexplode(split({ascii_upper('alt')}, ',')) AS (place, alt)",
        )
        .selectExpr(
            "*",
            "place + 1 AS allele_no",
            r"ref RLIKE r'^[ACGTN]+\z' AND alt RLIKE r'^[ACGTN]+\z' AND ref <> alt AS plain",
        )
        .selectExpr(
            "*", f"{prefix_trim_length('reverse(ref)', 'reverse(alt)')} AS tail"
        )
        .selectExpr(
            *keep_cols,
            "pos",
            "plain",
            "left(ref, length(ref) - tail) AS ref",
            "left(alt, length(alt) - tail) AS alt",
        )
        .selectExpr("*", f"{prefix_trim_length('ref', 'alt')} AS head")
        .selectExpr(
            *keep_cols,
            "pos + head AS pos",
            "substring(ref, head + 1) AS ref",
            "substring(alt, head + 1) AS alt",
            """CASE
                WHEN NOT plain THEN 'other'
                WHEN length(ref) < length(alt) THEN 'insertion'
                WHEN length(ref) > length(alt) THEN 'deletion'
                WHEN length(ref) - head = 1 THEN 'snv'
                ELSE 'mnv'
            END AS variant_type""",
        )
    )


def gene_key_collisions(variants: DataFrame) -> DataFrame:
    """Find gene keys (names with dots removed) that map to multiple gene names or gene IDs."""
    annotations = explode_annotations(variants, ["sample_id"], "gene", "geneid").filter(
        "gene IS NOT NULL"
    )
    keyed = annotations.selectExpr("replace(gene, '.', '') AS gene_key", "*")
    collisions = (
        keyed.groupBy("gene_key", "gene", "geneid")
        .count()
        .groupBy("gene_key")
        .agg(
            F.expr("array_join(sort_array(collect_set(gene)), ',') AS names"),
            F.expr("bigint(size(collect_set(gene))) AS name_count"),
            count_distinct("geneid").alias("geneid_count"),
        )
        .filter("name_count > 1 OR geneid_count > 1")
    )
    sample_counts = keyed.groupBy("gene_key").agg(
        count_distinct("sample_id").alias("sample_count")
    )
    return collisions.join(sample_counts, "gene_key")


def reconcile(vcf_lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Count the shared, added and dropped sites for each sample in a VCF delivery.

    `novel_sites` counts the delivered sites that are not stored for any sample.
    """
    samples = vcf.extract_sample_ids(vcf_lines)
    records = vcf.attach_sample(vcf.records(vcf_lines), samples)
    delivered = vcf.with_site_fields(records).selectExpr(
        *SAMPLE_SITE, "true AS is_delivered"
    )
    stored = salted_lookup(
        variants, samples, ["sample_id"], by=SITE_KEY, how="left_semi"
    )
    sites = (
        delivered.dropna()
        .union(stored.selectExpr(*SAMPLE_SITE, "false"))
        .groupBy(*SAMPLE_SITE)
        .agg(
            F.expr("any(is_delivered) AS delivered"),
            F.expr("any(NOT is_delivered) AS stored"),
        )
    )
    sites = materialize(sites, "compared-sites")
    known_sites = variants.selectExpr(*SITE_KEY, "true AS known").distinct()
    counts = (
        HotKeys.of(sites, *SITE_KEY)
        .join(sites, known_sites, by=["sample_id"], how="left")
        .groupBy("sample_id")
        .agg(
            F.expr("count_if(delivered AND stored) AS shared_sites"),
            F.expr("count_if(NOT stored) AS added_sites"),
            F.expr("count_if(NOT delivered) AS dropped_sites"),
            F.expr("count_if(known IS NULL) AS novel_sites"),
        )
    )
    return (
        samples.select("sample_id")
        .distinct()
        .join(counts, "sample_id", "left")
        .fillna(0)
    )
