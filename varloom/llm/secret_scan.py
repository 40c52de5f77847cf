"""Detect secrets using regex patterns and a token randomness score.

Two character-level Markov models are fitted on labelled strings, one on random strings and one on
ordinary words and identifiers. A long token is flagged if it is much more likely under the first.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
    xxhash64,
)

from varloom.llm.documents import sanitize_text
from varloom.llm.words import iter_slices

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"
"""The `kind` of spans detected only by the Markov models."""

ALPHABET = string.ascii_letters + string.digits + "+/_-"

_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_START = "^"
_BYTE_TO_SYMBOL = bytes(
    (ALPHABET + _START).find(chr(byte)) % 256 for byte in range(256)
)
# Interpolation weights for the uniform, unigram, bigram and trigram estimates.
_ORDER_WEIGHTS = (0.02, 0.28, 0.3, 0.4)


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random vs. ordinary) for each character given the previous two."""

    log_ratios: np.ndarray

    def randomness(self, token: str) -> float:
        """Return the log-likelihood ratio of a token, in nats per character."""
        symbols = _encode_symbols(2 * _START + token)
        return float(self.log_ratios[symbols[:-2], symbols[1:-1], symbols[2:]].mean())

    def scan(
        self,
        docs: DataFrame,
        min_length: int = 16,
        min_randomness: float = 0.5,
        whole_matches: bool = False,
    ) -> DataFrame:
        """Add `secrets`, the spans (`kind`, `start`, `end`) in each full text, without a shuffle.

        Spans are end-exclusive code point offsets, sorted by start and then by kind in
        `SECRET_PATTERNS` order. Each pattern yields its leftmost non-overlapping matches that meet
        its minimum length. An assignment's span covers its value, or starts at the keyword if
        `whole_matches` is set. The models also flag tokens of at least `min_length` `ALPHABET`
        characters that score at least `min_randomness`, unless pattern spans already cover them.

        Null and empty texts have no spans. Rows are scanned independently. An existing `secrets`
        column is replaced, other columns pass through, and empty input gives an empty result.
        """
        token_pattern = f"{_TOKEN_CHARACTER}{{{min_length:d},}}"
        prefilter_pattern = "|".join(
            [token_pattern, *(pattern for pattern, _, _ in SECRET_PATTERNS.values())]
        )
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )

        def find_secrets(texts: pa.Array) -> pa.Array:
            spans_per_text = []
            for row_slice in iter_slices(texts):
                is_candidate = pc.match_substring_regex(
                    texts[row_slice], prefilter_pattern
                )
                for text in pc.if_else(is_candidate, texts[row_slice], "").to_pylist():
                    spans_per_text.append(
                        self._spans(text, token_pattern, min_randomness, whole_matches)
                        if text
                        else []
                    )
            return pa.array(spans_per_text, pa.list_(span_type))

        secrets_udf = arrow_udf(
            find_secrets, "array<struct<kind: string, start: bigint, end: bigint>>"
        )
        return docs.withColumn(
            "secrets", secrets_udf.asNondeterministic()(sanitize_text())
        )

    def _spans(
        self, text: str, token_pattern: str, min_randomness: float, whole_matches: bool
    ) -> list[tuple[str, int, int]]:
        spans = list(_find_pattern_spans(text, whole_matches))
        covered = np.zeros(len(text), dtype=bool)
        for _, start, end in spans:
            covered[start:end] = True
        for match in re.finditer(token_pattern, text):
            start, end = match.span()
            if (
                not covered[start:end].all()
                and self.randomness(match[0]) >= min_randomness
            ):
                spans.append((RANDOM, start, end))
        return sorted(spans, key=lambda span: span[1])


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov models from trigram counts of `sample`, labelled by `is_secret`.

    Rows with a null in either column, or a character outside `ALPHABET`, are ignored. A class with
    no rows gets a uniform distribution. At most 2 * 67 ** 3 counts are collected to the driver.
    """
    valid_samples = samples.filter(
        col("sample").rlike(rf"\A{_TOKEN_CHARACTER}+\z")
    ).dropna(subset="is_secret")
    padded = concat(lit(2 * _START), "sample")
    trigrams = explode(regexp_extract_all(padded, lit("(?=(...)).")))
    labelled_trigrams = valid_samples.select(
        col("is_secret").cast("boolean").cast("int"), trigrams.alias("gram")
    )
    trigram_counts = labelled_trigrams.groupBy("is_secret", "gram").count().toArrow()

    alphabet_size = len(ALPHABET)
    counts = np.zeros((2, alphabet_size + 1, alphabet_size + 1, alphabet_size))
    indices = (
        _encode_symbols("".join(trigram_counts["gram"].to_pylist())).reshape(-1, 3).T
    )
    counts[trigram_counts["is_secret"].to_numpy(), *indices] = trigram_counts[
        "count"
    ].to_numpy()
    ordinary_probs, random_probs = map(_interpolate_probabilities, counts)
    return SecretModel(np.log(random_probs / ordinary_probs).astype(np.float32))


def build_labelled_samples(docs: DataFrame, sample_docs: int = 2000) -> DataFrame:
    """Build labelled training strings from up to `sample_docs` documents, sampled by id hash.

    Negative samples are words not matched by any secret pattern, plus identifiers formed from
    adjacent words in common naming styles. Positive samples are digests of those word pairs,
    encoded in alphabets commonly used for keys.
    """
    sampled_ids = docs.select("doc_id").orderBy(xxhash64("doc_id")).limit(sample_docs)
    sampled = docs.join(broadcast(sampled_ids), "doc_id", "left_semi")
    texts = sampled.select(sanitize_text().alias("text"))
    redacted_text = regexp_replace(
        "text", "|".join(p for p, _, _ in SECRET_PATTERNS.values()), " "
    )
    words = texts.select(
        regexp_extract_all(redacted_text, lit("[A-Za-z0-9]+"), 0).alias("w")
    )
    word_pairs = words.selectExpr(
        "inline(arrays_zip(w, slice(w, 2, size(w)))) AS (a, b)"
    ).dropna()
    identifier_sql = """elt(pmod(hash(a, b), 6) + 1,
        a, lower(a) || initcap(b), initcap(a) || initcap(b), lower(a || '_' || b),
        upper(a || '_' || b), lower(a || IF(length(a) % 2 = 0, '-', '/') || b))"""
    secret_sql = """CASE pmod(hash(a, b), 6)
        WHEN 0 THEN left(md5(digest), 22)
        WHEN 1 THEN upper(translate(digest, '+/=', ''))
        WHEN 2 THEN translate(digest, '+/=', '-_')
        ELSE replace(digest, '=')
    END"""
    digests = word_pairs.distinct().selectExpr(
        "*", "base64(unhex(md5(a || ' ' || b))) AS digest"
    )
    stack_sql = (
        f"stack(2, {identifier_sql}, false, {secret_sql}, true) AS (sample, is_secret)"
    )
    return digests.selectExpr(stack_sql)


def _find_pattern_spans(
    text: str, whole_matches: bool
) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[group]) >= min_length:
                yield kind, *match.span(0 if whole_matches else group)


def _encode_symbols(text: str) -> np.ndarray:
    return np.frombuffer(
        text.encode("ascii").translate(_BYTE_TO_SYMBOL), dtype=np.uint8
    )


def _interpolate_probabilities(trigrams: np.ndarray) -> np.ndarray:
    """Return interpolated trigram probabilities. Unseen contexts back off to shorter ones."""
    estimate = np.full(len(ALPHABET), 1 / len(ALPHABET))
    mixture = _ORDER_WEIGHTS[0] * estimate
    counts_by_order = trigrams.sum(axis=(0, 1)), trigrams.sum(axis=0), trigrams
    for weight, counts in zip(_ORDER_WEIGHTS[1:], counts_by_order):
        estimate = (counts + 10 * estimate) / (counts.sum(axis=-1, keepdims=True) + 10)
        mixture = mixture + weight * estimate
    return mixture
