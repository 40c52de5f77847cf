"""Spark SQL expression builders for predicates and metrics on typed variants."""

from __future__ import annotations

from varloom.functions import text

MIN_CALLERS = 2
"""Minimum number of callers that must agree on a consensus variant."""

IMPACTS = ("HIGH", "MODERATE", "LOW", "MODIFIER")
"""Annotation impact classes, in descending order of severity."""

IS_CONSENSUS = f"(callers_count IS NOT NULL AND callers_count >= {MIN_CALLERS})"

SUBSTITUTIONS = ("C>A", "C>G", "C>T", "T>A", "T>C", "T>G")
"""Single-base substitution classes, normalized to a pyrimidine (C or T) reference base."""

TRANSITIONS = ("C>T", "T>C")


def is_in(value: str, choices: tuple[str, ...]) -> str:
    """Check whether a string value is one of the given constants."""
    return f"{value} IN ({', '.join(map(text.literal, choices))})"


def has_term(effect: str, term: str) -> str:
    """Check whether any of an effect's '&'-separated terms exactly matches `term`."""
    return f"contains(concat('&', {effect}, '&'), {text.literal(f'&{term}&')})"


def is_splice(effect: str) -> str:
    """Check whether an effect has a term that starts with 'splice_'."""
    return f"contains(concat('&', {effect}), '&splice_')"


def is_synonymous(effect: str) -> str:
    """Check whether an effect is synonymous (leaves the amino acid unchanged)."""
    return has_term(effect, "synonymous_variant")


def is_synonymous_splice(effect: str) -> str:
    """Check whether a single effect is both synonymous and at a splice site."""
    return f"({is_splice(effect)} AND {is_synonymous(effect)})"


def is_damaging(impact: str) -> str:
    """Check whether an impact class is protein-altering (HIGH or MODERATE)."""
    return is_in(impact, IMPACTS[:2])


def _any_effect(predicate: str) -> str:
    return f"coalesce(exists(ann.effect, effect -> {predicate}), false)"


ANY_SPLICE = _any_effect(is_splice("effect"))
ANY_SYNONYMOUS_SPLICE = _any_effect(is_synonymous_splice("effect"))


def any_term(term: str) -> str:
    """Check whether any annotation of a variant has the given term."""
    return _any_effect(has_term("effect", term))


def _finite_items(scores: str) -> str:
    return f"filter({scores}, score -> abs(score) < double('Infinity'))"


def max_score(scores: str) -> str:
    """Return the maximum finite value in a score array, or null if there is none."""
    return f"array_max({_finite_items(scores)})"


def min_score(scores: str) -> str:
    """Return the minimum finite value in a score array, or null if there is none."""
    return f"array_min({_finite_items(scores)})"


def total_reads(ref_reads: str, alt_reads: str) -> str:
    """Sum two read counts as a bigint to avoid overflow."""
    return f"(bigint({ref_reads}) + {alt_reads})"


def alt_share(ref_reads: str, alt_reads: str) -> str:
    """Return the alternate allele fraction, or null if there are no reads."""
    total = total_reads(ref_reads, alt_reads)
    return f"CASE WHEN {total} > 0 THEN {alt_reads} / {total} END"


def substitution_class() -> str:
    """Return the `SUBSTITUTIONS` class of a single-base change (case-insensitive), otherwise null."""
    complement = str.maketrans("ACGT", "TGCA")
    map_entries = ", ".join(
        f"'{substitution}', '{class_name}'"
        for class_name in SUBSTITUTIONS
        for substitution in (class_name, class_name.translate(complement))
    )
    return f"try_element_at(map({map_entries}), translate(ref || '>' || alt, 'acgt', 'ACGT'))"
