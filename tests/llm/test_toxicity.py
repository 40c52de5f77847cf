"""Tests for the toxicity severity model on held-out data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from tests.llm import corpora
from varloom.llm.toxicity import fit_cumulative_link, fit_severity_model
from varloom.sources.tables import read_tables

# Synthetic toxic words, keyed by severity grade.
TOXIC_WORDS_BY_GRADE = {
    0: [""],
    1: ["Zorp", "quizz"],
    2: ["xyxxy!", "jwojw"],
    3: ["cyccy"],
}


def make_grades_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, grade int")


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(8)
    weights = np.array([0, 0.5, 1, 2, 3])
    thresholds = np.array([1, 2.5, 4])
    features = rng.random((30_000, 5)) < 0.3
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_weights, fitted_thresholds = fit_cumulative_link(
        *np.nonzero(features), grades, np.zeros(5)
    )
    assert fitted_weights == pytest.approx(weights, abs=0.1)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.1)


def test_classifies_four_grades_on_held_out_texts(spark):
    rng = random.Random(9)
    texts = (
        [*corpora.random_words(rng, 30), rng.choice(TOXIC_WORDS_BY_GRADE[i % 4])]
        for i in range(800)
    )
    docs = corpora.documents(spark, enumerate(map(" ".join, texts)))
    labels_df = make_grades_df(spark, [(i, i % 4) for i in range(600)])
    model = fit_severity_model(docs, labels_df, sample_rows=400)
    predictions = model.grade(docs.filter("doc_id >= 600")).collect()
    assert all(row.severity_grade == row.doc_id % 4 for row in predictions)
    assert all(abs(row.expected_severity - row.doc_id % 4) < 0.3 for row in predictions)
    assert all(row.is_toxic == (row.doc_id % 4 > 0) for row in predictions)


@pytest.mark.parametrize("top_grades", [1, 3])
def test_held_out_accuracy_on_sample_tables(spark, large_tables, top_grades):
    docs, labels_df = read_tables(spark, large_tables, "documents", "labels")
    is_held_out = pmod(xxhash64("text"), lit(4)) == 0
    labelled_df = docs.join(labels_df, "doc_id")
    train_labels_df = labelled_df.filter(~is_held_out).selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = fit_severity_model(docs, train_labels_df, top_grades=top_grades)
    assert len(model.thresholds) == top_grades and (np.diff(model.thresholds) > 0).all()
    # Exclude garbled texts labelled toxic: half of them no longer contain any toxic word.
    predictions_df = model.grade(
        labelled_df.filter(is_held_out).filter("quality = 1 OR toxic = 0")
    )
    rejection_rates = dict(
        predictions_df.groupBy("toxic").agg(avg(col("is_toxic").cast("int"))).collect()
    )
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.01


def test_handles_edge_case_rows(spark):
    rows = corpora.make_edge_case_rows()
    toxic_rows = [(i, f"zorp {i}") for i in range(100, 130)]
    benign_rows = [(i, f"fine {i}") for i in range(130, 200)]
    docs = corpora.documents(
        spark, [*rows, *toxic_rows, *benign_rows, (9, rows[3][1] + " zorp")]
    )
    docs = corpora.with_conflicting_columns(docs).withColumn("is_toxic", lit("stale"))
    edge_case_labels = [
        (None, 1),
        (1, 0),
        (2, None),
        (5, 0),
        (5, 0),
        (100, 0),
        (3, -1),
        (999, 1),
    ]
    labels_df = make_grades_df(
        spark, [*edge_case_labels, *((i, int(i < 130)) for i in range(100, 200))]
    )
    predictions = fit_severity_model(docs, labels_df).grade(docs).collect()
    assert sorted(row.doc_id for row in predictions if row.is_toxic) == [
        9,
        *range(100, 130),
    ]
    assert len(predictions) == docs.count() and corpora.preserves_conflicting_columns(
        predictions
    )


def test_predicts_non_toxic_without_toxic_labels(spark):
    docs = corpora.documents(spark, [(1, "zorp")])
    for labels in ([], [(1, 0)]):
        model = fit_severity_model(docs, make_grades_df(spark, labels))
        assert model.grade(docs).drop(*docs.columns).collect() == [(0.0, 0, False)]
    assert model.grade(docs.limit(0)).collect() == []
