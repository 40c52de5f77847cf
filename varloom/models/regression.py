"""Linear and logistic regression with grouped out-of-fold predictions to avoid label leakage."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from varloom.functions import text
from varloom.operators.ordering import running_sum
from varloom.sources.workspace import materialize

_log = logging.getLogger(__name__)

FOLDS = 3
_RIDGE_PENALTY = 0.001
_MODEL_SCHEMA = (
    "logistic boolean, intercept double, "
    "terms array<struct<name: string, expression: string, weight: double>>"
)


@dataclass(frozen=True)
class LinearModel:
    """A linear model over named SQL expressions. Null, NaN and infinite inputs are treated as 0."""

    features: Mapping[str, str]
    weights: Sequence[float]
    intercept: float
    logistic: bool

    def prediction(self) -> str:
        """Return the prediction as a SQL expression over the array column `inputs`."""
        terms = "".join(
            f" + {weight!r}D * inputs[{i}]" for i, weight in enumerate(self.weights)
        )
        linear_sql = f"({self.intercept!r}D{terms})"
        return f"1 / (1 + exp(-{linear_sql}))" if self.logistic else linear_sql

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column to `df`, which must have the columns the features reference."""
        inputs_df = df.selectExpr("*", _feature_array_sql(self.features))
        return inputs_df.selectExpr(*df.columns, f"{self.prediction()} AS {output_col}")

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the model and its feature definitions as one JSON document."""
        terms = ", ".join(
            text.named_struct(
                {
                    "name": text.literal(name),
                    "expression": text.literal(sql),
                    "weight": f"{w!r}D",
                }
            )
            for (name, sql), w in zip(self.features.items(), self.weights)
        )
        columns = f"{self.logistic} logistic, {self.intercept!r}D intercept, array({terms}) terms"
        spark.sql(f"SELECT {columns}").write.json(location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LinearModel:
        """Read a saved model."""
        row = spark.read.json(location, schema=_MODEL_SCHEMA).first()
        features = {term.name: term.expression for term in row.terms}
        return cls(
            features, [term.weight for term in row.terms], row.intercept, row.logistic
        )


@dataclass(frozen=True)
class CrossFitResult:
    """The result of `cross_fit`."""

    scored: DataFrame
    """The `kept` columns, `label`, and the out-of-fold `prediction`."""
    model: LinearModel
    """A model trained on all labelled rows, for scoring new data."""

    def quality(self) -> DataFrame:
        """Return one row of evaluation metrics for the out-of-fold predictions."""
        labelled_df = self.scored.filter("label IS NOT NULL")
        metrics_df = labelled_df.selectExpr(
            "count(*) AS labelled_rows",
            "avg(label) AS mean_label",
            "avg(prediction) AS mean_prediction",
            "stddev_pop(label) AS stddev_label",
            "sqrt(avg(pow(prediction - label, 2))) AS rmse",
        )
        if not self.model.logistic:
            return metrics_df
        return metrics_df.withColumn(
            "area_under_roc", _compute_roc_auc(labelled_df).scalar()
        )

    def save(self, location: str) -> None:
        """Write the model to `<location>/model` and out-of-fold metrics to `<location>/quality`."""
        self.model.save(self.scored.sparkSession, f"{location}/model")
        self.quality().write.json(f"{location}/quality")


def cross_fit(
    df: DataFrame,
    features: Mapping[str, str],
    *,
    kept: Sequence[str],
    group: Sequence[str],
    logistic: bool,
    num_folds: int = FOLDS,
    max_iter: int = 25,
    tolerance: float = 1e-2,
) -> CrossFitResult:
    """Fit models on the nullable `label` column and return out-of-fold predictions for all rows.

    Labelled rows with equal `group` columns share a fold, and each fold is scored by a model
    trained only on the other folds. A logistic model missing either class predicts 0.5. A linear
    model with no labels outside the fold falls back to the mean of the other rows' labels.

    A fit stops when no weight changes by more than `tolerance`, or with a warning after `max_iter`
    iterations.
    """
    fold_sql = f"IF(label IS NULL, {num_folds:d}, pmod(xxhash64({', '.join(group)}), {num_folds:d})) AS fold"
    inputs_df = materialize(
        df.selectExpr(*kept, "label", fold_sql, _feature_array_sql(features)),
        "model-inputs",
    )
    labelled_df = inputs_df.filter("label IS NOT NULL")
    label_ranges = labelled_df.groupBy("fold").agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    )
    label_ranges = label_ranges.collect()

    @inheritable_thread_target(df.sparkSession)
    def fit_excluding_fold(holdout_fold: int) -> LinearModel | None:
        train_ranges = [row for row in label_ranges if row.fold != holdout_fold]
        train_df = labelled_df.filter(f"fold <> {holdout_fold}")
        return _fit_model(
            train_df, train_ranges, features, logistic, max_iter, tolerance
        )

    # Unlabelled rows form an extra fold, so that fold's model is trained on all labelled rows.
    with ThreadPoolExecutor(num_folds + 1) as pool:
        models = list(pool.map(fit_excluding_fold, range(num_folds + 1)))

    fallback_sql = "0.5D"
    if not logistic and None in models:
        total, count = labelled_df.selectExpr(
            "coalesce(sum(label), 0D)", "count(*)"
        ).first()
        fallback_sql = (
            f"try_divide({total!r}D - nvl(label, 0), {count} - int(label IS NOT NULL))"
        )
    cases = " ".join(
        f"WHEN {fold} THEN {model.prediction() if model else fallback_sql}"
        for fold, model in enumerate(models)
    )
    scored_df = inputs_df.selectExpr("*", f"CASE fold {cases} END AS prediction").drop(
        "fold", "inputs"
    )
    baseline_model = LinearModel(features, [0.0] * len(features), 0.0, logistic)
    return CrossFitResult(scored_df, models[-1] or baseline_model)


def _feature_array_sql(features: Mapping[str, str]) -> str:
    values = ", ".join(f"double({sql})" for sql in features.values())
    return f"transform(array({values}), value -> nvl({text.finite_or_null('value')}, 0D)) AS inputs"


def _fit_model(
    train_df: DataFrame,
    label_ranges: Sequence[Row],
    features: Mapping[str, str],
    logistic: bool,
    max_iter: int,
    tolerance: float,
) -> LinearModel | None:
    """Fit one model, or return None if `label_ranges` shows too few distinct labels to train on."""
    label_bounds = {value for row in label_ranges for value in (row.low, row.high)}
    if len(label_bounds) < (2 if logistic else 1):
        return None
    if len(label_bounds) == 1:
        return LinearModel(
            features, [0.0] * len(features), float(label_bounds.pop()), logistic
        )
    # Iteratively reweighted least squares takes a few passes, whereas gradient methods take dozens.
    family = "binomial" if logistic else "gaussian"
    estimator = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_PENALTY, maxIter=max_iter, tol=tolerance
    )
    model = estimator.fit(
        train_df.select(array_to_vector("inputs").alias("features"), "label")
    )
    if logistic and model.summary.numIterations >= max_iter:
        _log.warning("the regression has not converged within %d passes", max_iter)
    return LinearModel(
        features, model.coefficients.toArray().tolist(), model.intercept, logistic
    )


def _compute_roc_auc(labelled_df: DataFrame) -> DataFrame:
    """Compute the exact area under the ROC curve, giving tied predictions half credit."""
    counts_df = labelled_df.groupBy("prediction").agg(
        expr("double(count_if(label = 1)) AS yes"),
        expr("double(count_if(label = 0)) AS no"),
    )
    block_exprs = ["floor(4096 * prediction)"]
    cumulative_df = running_sum(
        counts_df, "no", keys=[], blocks=block_exprs, order=["prediction"], name="up_to"
    )
    return cumulative_df.selectExpr(
        "try_divide(sum(yes * (up_to - no / 2)), sum(yes) * sum(no))"
    )
