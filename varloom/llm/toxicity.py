"""Toxicity grading with a cumulative-link ordinal regression on sparse text features.

A text's score is the sum of the weights of its words and word stems. All grades share that score
and differ only in their increasing thresholds:

    P(grade >= k) = sigmoid(score - threshold[k])

Weights are non-negative, so benign words cannot offset toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    log,
    monotonically_increasing_id,
    sign,
    xxhash64,
)

from varloom.llm.documents import sanitize_text
from varloom.llm.scratch import tidy
from varloom.llm.words import Words, to_list_array, mix64, iter_slices
from varloom.sources.workspace import materialize

STEM_BYTES = 5
"""Length of the word prefix used as a separate stem feature, which covers unseen inflections."""

_TRAINING_STEPS = 400


@dataclass(frozen=True)
class SeverityModel:
    """Sorted feature hashes with their weights, and the thresholds of grades 1, 2, ..."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grade(self, docs: DataFrame, reject_threshold: float = 0.5) -> DataFrame:
        """Add `expected_severity`, the median `severity_grade`, and `is_toxic`, without a shuffle.

        A text is toxic if the probability of a grade above 0 is at least `reject_threshold`. Each
        row is graded independently on its full `text`; null and empty texts get the lowest score.
        Existing output columns are overwritten, others pass through, and empty input returns an
        empty DataFrame.
        """
        score_udf = arrow_udf(lambda texts: pa.array(self.scores(texts)), "double")
        # Mark the UDF nondeterministic so a downstream filter on the result does not re-run it.
        scored_df = docs.withColumn(
            "expected_severity", score_udf.asNondeterministic()(sanitize_text())
        )
        exceedance_probs = [
            1 / (1 + exp(float(threshold) - col("expected_severity")))
            for threshold in self.thresholds
        ]
        return scored_df.withColumns(
            {
                "expected_severity": sum(exceedance_probs),
                "severity_grade": sum(
                    (prob >= 0.5).cast("int") for prob in exceedance_probs
                ),
                "is_toxic": exceedance_probs[0] >= reject_threshold,
            }
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the sum of feature weights for each text, counting each distinct feature once."""
        model_features = pa.array(self.features)
        scores = np.zeros(len(texts))
        for row_slice in iter_slices(texts):
            words = Words.alphanumeric(texts[row_slice])
            feature_indices = (
                pc.index_in(_hash_word_features(words).ravel(), model_features)
                .fill_null(-1)
                .to_numpy()
            )
            hits = np.flatnonzero(feature_indices >= 0)
            packed_pairs = np.unique(
                words.owners()[hits // 2] << 32 | feature_indices[hits]
            )
            np.add.at(
                scores[row_slice],
                packed_pairs >> 32,
                self.weights[packed_pairs & 0xFFFFFFFF],
            )
        return scores


def fit_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    sample_rows: int = 50_000,
    max_features: int = 2048,
    penalty: float = 0.025,
    top_grades: int = 1,
) -> SeverityModel:
    """Fit a model on `docs` joined to `grades` by `doc_id`, where `grade` starts at 0 (clean).

    Samples up to `sample_rows` labelled documents by id hash and deduplicates them by text. Spark
    selects the `max_features` features most associated with toxic texts, and only those are
    collected to the driver. `penalty` is the L2 regularization strength, scaled up for features
    with weaker univariate evidence. Null ids and null or negative grades are ignored, and a text
    with several grades takes the highest. Without both clean and toxic examples, the model
    classifies nothing as toxic.

    Labels are often binary, so `top_grades` splits the highest labelled grade into that many
    equal-sized grades, using the score quantiles of an initial fit.
    """
    sampled_grades_df = (
        grades.filter("doc_id IS NOT NULL AND grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    labelled_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_grades_df), "doc_id"
    )
    with tidy(docs.sparkSession):
        deduplicated_df = labelled_df.groupBy("text").agg(F.max("grade").alias("grade"))
        sample_df = deduplicated_df.mapInArrow(
            _extract_feature_lists, "grade int, features array<bigint>"
        )
        sample_df = materialize(
            sample_df.withColumn("row", monotonically_increasing_id()), "sample"
        )
        toxic_rate = avg(sign("grade"))
        base_rate = sample_df.agg(toxic_rate).first()[0]
        if base_rate in (None, 0, 1):
            return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.array([np.inf]))

        exploded_df = sample_df.select(
            "row", "grade", explode("features").alias("feature")
        )
        top_features_df = (
            exploded_df.groupBy("feature")
            .agg(
                count("*").alias("texts"),
                ((toxic_rate - base_rate) / (1 - base_rate)).alias("lift"),
            )
            .filter("texts > 1 AND lift > 0")
            .withColumn("evidence", expr("lift * texts / (texts + 10)"))
            .orderBy(desc(col("evidence") * log("texts")), "feature")
            .limit(max_features)
        )
        top_features_df = materialize(top_features_df, "telling-features")
        features = top_features_df.toArrow().sort_by("feature")
        entries = (
            exploded_df.join(broadcast(top_features_df), "feature")
            .select("row", "feature")
            .toArrow()
        )
        labels = sample_df.select("row", "grade").toArrow().sort_by("row")

    row_indices = np.searchsorted(labels["row"].to_numpy(), entries["row"].to_numpy())
    col_indices = np.searchsorted(
        features["feature"].to_numpy(), entries["feature"].to_numpy()
    )
    penalties = penalty / features["evidence"].to_numpy() ** 2
    targets = labels["grade"].to_numpy()
    weights, thresholds = fit_cumulative_link(
        row_indices, col_indices, targets, penalties
    )
    if top_grades > 1:
        scores = np.bincount(row_indices, weights[col_indices], len(targets))
        is_top_grade = targets == targets.max()
        quantiles = np.quantile(
            scores[is_top_grade], np.arange(1, top_grades) / top_grades
        )
        refined_targets = targets + is_top_grade * np.searchsorted(quantiles, scores)
        weights, thresholds = fit_cumulative_link(
            row_indices, col_indices, refined_targets, penalties
        )
    return SeverityModel(features["feature"].to_numpy(), weights, thresholds)


def fit_cumulative_link(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    grades: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds for a sparse binary feature matrix in coordinate (COO) format.

    Projected Adam, with a learning rate that decays to zero, minimizes the negative log-likelihood
    plus each column's ridge penalty. Thresholds are parameterized as the cumulative sum of an
    unconstrained first value and positive increments.
    """
    num_features = len(penalties)
    max_grade = grades.max()
    lower_bounds = np.concatenate(
        [np.zeros(num_features), [-np.inf], np.full(max_grade - 1, 1e-3)]
    )
    params = np.concatenate([np.zeros(num_features), np.ones(max_grade)])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        scores = np.bincount(row_indices, params[col_indices], len(grades))
        thresholds = np.concatenate(
            [[-np.inf], np.cumsum(params[num_features:]), [np.inf]]
        )
        prob_at_least, prob_above = (
            0.5 + 0.5 * np.tanh((scores - thresholds[grades + k]) / 2) for k in (0, 1)
        )
        gap_term = 1 / np.expm1(np.diff(thresholds))[grades]
        threshold_grad = np.bincount(
            grades, 1 - prob_at_least + gap_term, max_grade + 2
        )
        threshold_grad -= np.bincount(grades + 1, prob_above + gap_term, max_grade + 2)
        score_grad = prob_at_least + prob_above - 1
        weight_grad = (
            np.bincount(col_indices, score_grad[row_indices], num_features)
            + penalties * params[:num_features]
        )
        gradient = np.concatenate(
            [weight_grad, np.cumsum(threshold_grad[max_grade:0:-1])[::-1]]
        )

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = 0.3 * (1 - step / _TRAINING_STEPS)
        params = np.maximum(
            params - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8),
            lower_bounds,
        )
    return params[:num_features], np.cumsum(params[num_features:])


def _hash_word_features(words: Words) -> np.ndarray:
    """Return the full-word hash and the stem hash of each word."""
    return np.stack([words.hashes(), mix64(words.hashes(STEM_BYTES))], axis=1).view(
        np.int64
    )


def _extract_feature_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = Words.alphanumeric(batch["text"][row_slice])
            features = _hash_word_features(words)
            feature_lists = [
                np.unique(features[start:end]) for start, end in pairwise(words.bounds)
            ]
            yield pa.record_batch(
                {
                    "grade": batch["grade"][row_slice],
                    "features": to_list_array(feature_lists),
                }
            )
