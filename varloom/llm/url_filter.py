"""Rule-based URL filtering that falls back to two character language models when no rule matches.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs. A context is
used only if it is frequent enough in its class, and Witten-Bell smoothing interpolates it with
shorter contexts. A URL's score is the difference of its two log-likelihoods per character. Platt
scaling, fitted on held-out URLs, converts the score into a rejection probability.

The models are stored as DataFrames, and only built-in Spark functions run on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    expr,
    length,
    lit,
    log,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from varloom.llm.documents import doc_key, unwrap_rows, sanitize_text, wrap_rows
from varloom.llm.scratch import written_result
from varloom.operators.hot_keys import HotKeys
from varloom.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_CLASSES = ("accepted", "rejected")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_UNSEEN_CHAR_PROBABILITY = 1 / 128


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add each `url`'s `host` and `path`, the longest matching `rule`, and that rule's `verdict`.

    `rules` maps a host and path prefix, such as "example.com/en/", to "allow" or "block". A rule
    matches URLs on its host or any subdomain whose path has that prefix. The host lies between the
    first "://" and the next "/", "?" or "#" and has A-Z lower-cased; the path ends at "?" or "#".
    Both are empty for a null URL or one without "://". If no rule matches, `rule` and `verdict` are
    null. Existing columns with these four names are overwritten.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    host, path = (
        regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    parsed_df = pages.withColumns(
        {"host": translate(host, _UPPER, _UPPER.lower()), "path": path}
    )
    cases_by_column = {"rule": [], "verdict": []}
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        domain, slash, path_prefix = rule.partition("/")
        in_domain = (col("host") == domain) | col("host").endswith(f".{domain}")
        is_match = in_domain & col("path").startswith(slash + path_prefix)
        cases_by_column["rule"].append(when(is_match, rule))
        cases_by_column["verdict"].append(when(is_match, rules[rule]))
    null_string = lit(None).cast("string")
    return parsed_df.withColumns(
        {name: coalesce(*cases, null_string) for name, cases in cases_by_column.items()}
    )


@dataclass(frozen=True)
class UrlModel:
    """Per-class n-gram and context counts, with the Platt scaling parameters."""

    grams: DataFrame
    contexts: DataFrame
    order: int
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, pages: DataFrame) -> DataFrame:
        """Add `url_score` (positive values favor the rejected class) and `reject_probability`."""
        join_key = doc_key("page_id", "url")
        scores_df = _scores(
            pages.select(join_key, _normalize_url().alias("spelling")).distinct(), self
        )
        accept_odds = exp(-self.slope * col("score") - self.intercept)
        return unwrap_rows(
            wrap_rows(pages, join_key).join(scores_df, "doc"),
            url_score=col("score"),
            reject_probability=1 / (1 + accept_odds),
        )


def fit_url_model(
    labelled_df: DataFrame, order: int = 4, min_context_count: int = 30
) -> UrlModel:
    """Fit a model on the distinct (`url`, `rejected`) rows, ignoring null labels.

    A context has up to `order` characters and needs at least `min_context_count` occurrences in its
    class. A fifth of the URLs, chosen by hash, is held out to calibrate the score. If the holdout
    set lacks either class, its rejection rate is used as the probability for every URL.
    """
    urls_df = labelled_df.select(
        _normalize_url().alias("spelling"), col("rejected").cast("boolean")
    )
    urls_df = materialize(urls_df.dropna().distinct(), "labelled-urls")
    is_holdout = pmod(xxhash64("spelling"), lit(5)) == 0

    full_ngrams_df = urls_df.filter(~is_holdout).select(
        "rejected", _extract_ngrams(order)
    )
    full_ngrams_df = full_ngrams_df.groupBy("gram").agg(
        count_if(~col("rejected")).alias("accepted"),
        count_if("rejected").alias("rejected"),
    )
    ngram_counts = full_ngrams_df.select(*_CLASSES, _explode_suffixes(order)).groupBy(
        "suffix"
    )
    ngram_counts = materialize(
        ngram_counts.agg(*(F.sum(name).alias(name) for name in _CLASSES)), "url-grams"
    )
    agg_exprs = []
    for name in _CLASSES:
        agg_exprs.append(
            when(F.sum(name) >= min_context_count, F.sum(name)).alias(f"{name}_total")
        )
        agg_exprs.append(count_if(col(name) > 0).alias(f"{name}_kinds"))
    contexts_df = ngram_counts.groupBy(_extract_context()).agg(*agg_exprs)
    contexts_df = contexts_df.filter("nvl(accepted_total, rejected_total) IS NOT NULL")
    model = UrlModel(ngram_counts, materialize(contexts_df, "url-contexts"), order)

    holdout_df = urls_df.filter(is_holdout).selectExpr(
        "(xxhash64(spelling), rejected) AS doc", "spelling"
    )
    # Scores are mean log ratios of a few dozen at most, so the histogram is always safe to collect.
    histogram_df = (
        _scores(holdout_df, model).groupBy(F.round("score", 2), "doc.rejected").count()
    )
    slope, intercept = _fit_platt_scaling(sorted(histogram_df.collect()))
    return replace(model, slope=slope, intercept=intercept)


def filter_urls(
    pages: DataFrame, rules: Mapping[str, str], block_threshold: float = 0.5
) -> DataFrame:
    """Assign each page its rule's `verdict`, falling back to a model trained on rule-matched URLs.

    Adds the columns of `apply_rules` and `UrlModel.score`, overwriting any with the same name;
    other columns pass through. The model blocks a URL whose `reject_probability` exceeds
    `block_threshold`, and blocks nothing if no rule blocked anything. Null URLs are scored as empty
    strings and long URLs are not truncated. Duplicate rows and rows with null ids each get a
    verdict, and empty input returns an empty DataFrame.
    """
    rule_verdicts_df = apply_rules(pages, rules)
    model = fit_url_model(
        rule_verdicts_df.select("url", (col("verdict") == BLOCK).alias("rejected"))
    )
    model_verdict = when(col("reject_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return model.score(rule_verdicts_df).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )


def _normalize_url() -> Column:
    """Strip the scheme from `url` and lower-case the rest for use as model input."""
    return lower(
        regexp_replace(sanitize_text("url"), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    )


def _extract_ngrams(order: int) -> Column:
    """Pad `spelling` with start and end markers and explode it into (`order` + 1)-grams."""
    padded = concat(lit("\x02" * order), "spelling", lit("\x03"))
    ngram_pattern = lit(f"(?s)(?=(.{{{order + 1}}})).")
    return explode(regexp_extract_all(padded, ngram_pattern)).alias("gram")


def _explode_suffixes(order: int) -> Column:
    lengths = range(1, order + 2)
    return explode(array(*(right("gram", lit(n)) for n in lengths))).alias("suffix")


def _extract_context() -> Column:
    return expr("left(suffix, length(suffix) - 1) AS context")


@written_result
def _scores(spellings: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the mean per-character log-likelihood ratio for each `doc`.

    Smoothing is computed once per distinct n-gram.
    """
    ngrams_df = spellings.select("doc", _extract_ngrams(model.order))
    counts_df = materialize(ngrams_df.groupBy("gram").count(), "seen-grams")
    suffixes_df = counts_df.select("gram", _explode_suffixes(model.order)).select(
        "*", _extract_context()
    )
    stats_df = HotKeys.of(suffixes_df, "context").join(
        suffixes_df, model.contexts, by=["gram"], how="left"
    )
    stats_df = HotKeys.of(suffixes_df, "suffix").join(
        stats_df, model.grams, by=["gram"], how="left"
    )
    level = struct(
        length("suffix"), *stats_df.drop("gram", "suffix", "context").columns
    )
    levels_df = stats_df.groupBy("gram").agg(
        sort_array(collect_list(level)).alias("levels")
    )

    # Round to integer micro-nats so the sum does not depend on aggregation order.
    log_ratio = F.round(
        1e6
        * log(
            _witten_bell_probability("rejected") / _witten_bell_probability("accepted")
        )
    ).cast("long")
    ratios_df = levels_df.select("gram", log_ratio.alias("ratio"))
    scored_df = HotKeys(counts_df).join(ngrams_df, ratios_df, by=["doc"])
    return scored_df.groupBy("doc").agg(
        (F.sum("ratio") / F.count("*") / 1e6).alias("score")
    )


def _witten_bell_probability(class_name: str) -> Column:
    """Apply Witten-Bell interpolation over an n-gram's `levels`, from empty to longest context."""

    def interpolate(backoff_prob: Column, level: Column) -> Column:
        count = coalesce(level[class_name], lit(0))
        distinct_chars = level[f"{class_name}_kinds"]
        return coalesce(
            (count + distinct_chars * backoff_prob)
            / (level[f"{class_name}_total"] + distinct_chars),
            backoff_prob,
        )

    return aggregate("levels", lit(_UNSEEN_CHAR_PROBABILITY), interpolate)


def _fit_platt_scaling(histogram: list[tuple[float, bool, int]]) -> tuple[float, float]:
    """Fit a logistic curve to (score, rejected, count) rows and return its slope and intercept.

    Targets are smoothed away from 0 and 1, following Platt, so separable classes give a finite
    slope.
    """
    totals = [
        sum(n for _, rejected, n in histogram if rejected == label)
        for label in (False, True)
    ]
    if not all(totals):
        return 0.0, math.inf if totals[True] else -math.inf
    targets = 1 / (totals[False] + 2), (totals[True] + 1) / (totals[True] + 2)
    slope = intercept = 0.0
    for _ in range(200):
        slope_grad = intercept_grad = cross_hess = 0.0
        slope_hess = intercept_hess = 1e-6
        for score, rejected, n in histogram:
            prob = 0.5 + 0.5 * math.tanh((slope * score + intercept) / 2)
            error = n * (prob - targets[rejected])
            variance = n * prob * (1 - prob)
            slope_grad = slope_grad + error * score
            intercept_grad = intercept_grad + error
            slope_hess = slope_hess + variance * score**2
            intercept_hess = intercept_hess + variance
            cross_hess += variance * score
        determinant = slope_hess * intercept_hess - cross_hess**2
        slope_step = (
            intercept_hess * slope_grad - cross_hess * intercept_grad
        ) / determinant
        intercept_step = (
            slope_hess * intercept_grad - cross_hess * slope_grad
        ) / determinant
        step_norm = math.hypot(slope_step, intercept_step)
        slope -= slope_step / max(step_norm, 1)
        intercept -= intercept_step / max(step_norm, 1)
        if step_norm < 1e-9:
            break
    return slope, intercept
