"""Variant schema definitions: source field labels, column names and SQL types."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Field(NamedTuple):
    """Definition of a single variant field."""

    label: str
    """The field name in VCF text and flat table headers."""
    column: str
    """The name of the typed column."""
    sql_type: str


def _make_fields(sql_type: str, *labels: str) -> tuple[Field, ...]:
    return tuple(Field(label, label.lower(), sql_type) for label in labels)


def columns(fields: Iterable[Field]) -> list[str]:
    """Return the column names of the given fields."""
    return [field.column for field in fields]


def to_struct_ddl(fields: Iterable[Field]) -> str:
    """Build the DDL type string for a struct with the given fields."""
    return (
        f"struct<{', '.join(f'{field.column}: {field.sql_type}' for field in fields)}>"
    )


MISSING = "."
"""The missing-value marker in text formats, also used as the gene for variants without one."""

SITE_KEY = ("chrom", "pos", "ref", "alt")
"""The columns that identify a genomic variant, independent of sample."""

ENTRY_KEY = ("sample_id", "gene", "ordinal")
"""The columns that identify an entry in the sample store."""

TRANSCRIPT_KEY = ("gene_id", "transcript_id", "seqname", "strand")
"""The columns that identify a transcript."""

# The first five fields of a VCF record.
SITE_FIELDS = (
    *_make_fields("string", "CHROM"),
    *_make_fields("bigint", "POS"),
    *_make_fields("string", "ID", "REF", "ALT"),
)

# INFO keys: catalog membership flags, variant caller support and tumor RNA read counts.
INFO_FIELDS = (
    Field("1000G", "in_1000g", "boolean"),
    *_make_fields("boolean", "COSMIC", "COSMIC_C", "COSMIC_NC", "DB", "NHLBI"),
    *_make_fields("int", "CALLERS_COUNT"),
    *_make_fields("boolean", "SEURAT", "MUTECT", "STRELKA"),
    *_make_fields("int", "RNA_REF_COUNT", "RNA_ALT_COUNT"),
    *_make_fields("double", "RNA_ALT_FREQ"),
)

# Read counts for genotype 0 (normal tissue) and genotype 1 (tumor).
GENOTYPE_FIELDS = tuple(
    field
    for genotype in (0, 1)
    for field in (
        Field(f"GEN[{genotype}].AD[0]", f"gen{genotype}_ad0", "int"),
        Field(f"GEN[{genotype}].AD[1]", f"gen{genotype}_ad1", "int"),
        Field(f"GEN[{genotype}].AR", f"gen{genotype}_ar", "double"),
        Field(f"GEN[{genotype}].DP", f"gen{genotype}_dp", "int"),
    )
)

# The dbNSFP conservation and deleteriousness scores, in flat table column order.
_SCORE_NAMES = (
    "GERP___RS",
    "LRT_score",
    "MutationAssessor_score",
    "FATHMM_score",
    "GERP___NR",
    "CADD_raw",
    "MutationTaster_score",
    "CADD_raw_rankscore",
    "CADD_phred",
    "MetaSVM_score",
    "MetaSVM_rankscore",
    "MetaSVM_pred",
    "MetaLR_score",
    "MetaLR_rankscore",
    "MetaLR_pred",
    "Reliability_index",
    "Interpro_domain",
    "Polyphen2_HDIV_score",
    "SIFT_score",
    "Polyphen2_HVAR_score",
    "Polyphen2_HVAR_pred",
)
SCORE_PREFIX = "dbNSFP_"
SCORE_FIELDS = tuple(
    Field(
        SCORE_PREFIX + name,
        (SCORE_PREFIX + name).lower(),
        "array<string>" if name.endswith(("_pred", "_domain")) else "array<double>",
    )
    for name in _SCORE_NAMES
)
NUMERIC_SCORES = tuple(
    field.column for field in SCORE_FIELDS if field.sql_type == "array<double>"
)

# Subfields of one predicted effect in the INFO key ANN.
ANNOTATION_FIELDS = (
    *_make_fields("string", "ALLELE", "EFFECT", "IMPACT", "GENE", "GENEID"),
    *_make_fields("string", "FEATURE", "FEATUREID", "BIOTYPE"),
    *_make_fields("int", "RANK"),
    *_make_fields("string", "HGVS_C", "HGVS_P"),
    *_make_fields(
        "int",
        "CDNA_POS",
        "CDNA_LEN",
        "CDS_POS",
        "CDS_LEN",
        "AA_POS",
        "AA_LEN",
        "DISTANCE",
    ),
    *_make_fields("string", "ERRORS"),
)

# Subfields of one loss-of-function entry in the INFO key LOF.
LOF_FIELDS = (
    *_make_fields("string", "GENE", "GENEID"),
    *_make_fields("int", "NUMTR"),
    *_make_fields("double", "PERC"),
)

ANN = Field("ANN", "ann", f"array<{to_struct_ddl(ANNOTATION_FIELDS)}>")
LOF = Field("LOF", "lof", f"array<{to_struct_ddl(LOF_FIELDS)}>")

SCALAR_FIELDS = SITE_FIELDS + INFO_FIELDS + GENOTYPE_FIELDS + SCORE_FIELDS
"""The fields that occur once per variant."""

VARIANT_FIELDS = (*SCALAR_FIELDS, ANN, LOF)
"""All fields of a variant record."""

VARIANT_TYPE = to_struct_ddl(VARIANT_FIELDS)


def _layout(omitted: tuple[str, ...], annotation_prefix: str) -> tuple[str, ...]:
    return (
        *(field.label for field in SCALAR_FIELDS if field.label not in omitted),
        *(annotation_prefix + field.label for field in ANNOTATION_FIELDS),
        *("LOF[*]." + field.label for field in LOF_FIELDS),
    )


VARIANT_LAYOUT = _layout(omitted=("COSMIC_C", "COSMIC_NC"), annotation_prefix="ANN[*]")
"""The 68 column labels of a flat table with one line per variant."""

EFFECT_LAYOUT = _layout(omitted=("COSMIC",), annotation_prefix="ANN[*].")
"""The 69 column labels of a flat table with one line per predicted effect."""
