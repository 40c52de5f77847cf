"""Convert calls to Mutation Annotation Format (MAF), the exchange format for tumor studies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from varloom.functions import text

# Maps each column to its MAF header name, in output order.
HEADER = {
    "hugo_symbol": "Hugo_Symbol",
    "chromosome": "Chromosome",
    "start_position": "Start_Position",
    "end_position": "End_Position",
    "variant_classification": "Variant_Classification",
    "variant_type": "Variant_Type",
    "reference_allele": "Reference_Allele",
    "tumor_seq_allele2": "Tumor_Seq_Allele2",
    "tumor_sample_barcode": "Tumor_Sample_Barcode",
    "transcript_id": "Transcript_ID",
    "hgvsp": "HGVSp",
    "t_ref_count": "t_ref_count",
    "t_alt_count": "t_alt_count",
}

# MAF variant classifications, most severe first, each with a regex matching its effect terms.
_VARIANT_CLASSIFICATIONS = {
    "'Splice_Site'": "splice_(acceptor|donor)_variant|exon_loss_variant|transcript_ablation",
    "'Nonsense_Mutation'": "stop_gained",
    "IF(variant_type = 'INS', 'Frame_Shift_Ins', 'Frame_Shift_Del')": "frameshift_variant",
    "'Nonstop_Mutation'": "stop_lost",
    "'Translation_Start_Site'": "start_lost|initiator_codon_variant",
    "'In_Frame_Ins'": r"\w*inframe_insertion",
    "'In_Frame_Del'": r"\w*inframe_deletion",
    "'Missense_Mutation'": "(missense|coding_sequence|protein_altering)_variant",
    "'Splice_Region'": "splice_region_variant",
    "'Silent'": "(synonymous|stop_retained|start_retained)_variant",
    text.literal("5'UTR"): r"5_prime_UTR\w*",
    text.literal("3'UTR"): r"3_prime_UTR\w*",
    "'RNA'": r"non_coding\w*",
    "'Intron'": "(intron|intragenic)_variant",
    text.literal("5'Flank"): "upstream_gene_variant",
    text.literal("3'Flank"): "downstream_gene_variant",
    "'IGR'": r"intergenic\w*",
}

CALL_VALUES = {
    "t_ref_count": "gen1_ad0",
    "t_alt_count": "gen1_ad1",
    "effects": "arrays_zip(ann.allele, ann.effect, ann.gene, ann.featureid, ann.hgvs_p)",
}
"""The call fields that MAF requires in addition to the sample and site."""


def split_alleles(calls: DataFrame) -> DataFrame:
    """Explode calls into one row per upper-cased alternate `allele`.

    `reason` is set for non-ACGT or unchanged alleles. `annotation` is the call's first annotation
    or, for multiallelic calls, the first one matching the allele.
    """
    allele_effects = (
        "filter(effects, e -> NOT contains(alt, ',') OR upper(e.allele) = allele)"
    )
    reason = r"""CASE
        WHEN NOT (ref RLIKE r'^[ACGT]+\z' AND allele RLIKE r'^[ACGT]+\z') THEN 'not_dna'
        WHEN ref = allele THEN 'unchanged'
    END"""
    exploded = calls.selectExpr(
        "* EXCEPT (ref)",
        "upper(ref) AS ref",
        "posexplode(split(upper(alt), ',')) AS (no, allele)",
    )
    return exploded.selectExpr(
        "* EXCEPT (no, alt, effects)",
        "no + 1 AS allele_no",
        f"get({allele_effects}, 0) AS annotation",
        f"{reason} AS reason",
    )


def to_maf(alleles: DataFrame) -> DataFrame:
    """Convert valid alleles to MAF rows: `variant_id`, `allele_no`, then the `HEADER` columns.

    The common prefix is trimmed first, then the common suffix. An insertion lies between its
    start and end positions; any other variant spans the remaining reference bases.
    """

    def common_prefix_length_sql(a: str, b: str) -> str:
        base_matches = f"zip_with(split({a}, ''), split({b}, ''), (x, y) -> x <=> y)"
        return f"int(array_position({base_matches}, false)) - 1"

    when_clauses = " ".join(
        f"WHEN annotation.effect RLIKE r'(^|&)({pattern})(&|$)' THEN {classification}"
        for classification, pattern in _VARIANT_CLASSIFICATIONS.items()
    )
    return (
        alleles.selectExpr("*", f"{common_prefix_length_sql('ref', 'allele')} AS head")
        .selectExpr(
            "*", "substring(ref, head + 1) AS r", "substring(allele, head + 1) AS a"
        )
        .selectExpr(
            "*", f"{common_prefix_length_sql('reverse(r)', 'reverse(a)')} AS tail"
        )
        .selectExpr("*", "length(r) - tail AS lost", "length(a) - tail AS gained")
        .selectExpr(
            "*",
            """CASE WHEN gained > lost THEN 'INS' WHEN gained < lost THEN 'DEL'
                ELSE elt(least(lost, 4), 'SNP', 'DNP', 'TNP', 'ONP') END AS variant_type""",
        )
        .selectExpr(
            "variant_id",
            "allele_no",
            "nvl(annotation.gene, 'Unknown') AS hugo_symbol",
            "chrom AS chromosome",
            "pos + head - IF(lost = 0, 1, 0) AS start_position",
            "pos + head + greatest(lost - 1, 0) AS end_position",
            f"CASE {when_clauses} ELSE 'Targeted_Region' END AS variant_classification",
            "variant_type",
            "IF(lost = 0, '-', left(r, lost)) AS reference_allele",
            "IF(gained = 0, '-', left(a, gained)) AS tumor_seq_allele2",
            "sample_id AS tumor_sample_barcode",
            "annotation.featureid AS transcript_id",
            "annotation.hgvs_p AS hgvsp",
            "t_ref_count",
            "t_alt_count",
        )
    )
