"""Mutational signatures: model each tumor's substitutions as a mixture of shared processes."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from varloom.analysis.collection import SAMPLE_SITE
from varloom.functions import text
from varloom.functions.variants import SUBSTITUTIONS, substitution_class
from varloom.sources.workspace import materialize

# Initial values for the fit: processes favoring C>T, other C substitutions, and T substitutions.
_INITIAL_SIGNATURES = np.array(
    [
        [0.05, 0.05, 0.75, 0.05, 0.05, 0.05],
        [0.40, 0.40, 0.05, 0.05, 0.05, 0.05],
        [0.05, 0.05, 0.05, 0.25, 0.35, 0.25],
    ]
)
_MIN_WEIGHT = 1e-6

_log = logging.getLogger(__name__)


def substitution_counts(variants: DataFrame) -> DataFrame:
    """Count distinct single-base sites per sample, as a `counts` array in `SUBSTITUTIONS` order."""
    sites = (
        variants.filter("length(ref) = 1 AND length(alt) = 1")
        .select(*SAMPLE_SITE)
        .distinct()
    )
    classified = sites.selectExpr(
        "sample_id", f"{substitution_class()} AS substitution"
    )
    counts_sql = ", ".join(
        f"count_if(substitution = '{name}')" for name in SUBSTITUTIONS
    )
    sample_counts = classified.groupBy("sample_id").agg(
        expr(f"array({counts_sql}) AS counts")
    )
    return sample_counts.filter("array_max(counts) > 0")


def fit_mutational_signatures(
    variants: DataFrame, max_iter: int = 100, tolerance: float = 1e-3
) -> DataFrame:
    """Fit signatures; return six rows per sample with counts, `exposures`, `weights` and `fitted`.

    Three signatures are learned by non-negative matrix factorization with alternating least
    squares. In each iteration, tasks solve for their samples' exposures and Spark sums the 28
    sufficient statistics for the signature update. Samples are L2-normalized during the fit so
    that a hypermutated tumor doesn't become a signature of its own. The fit stops when the
    relative decrease in error falls below `tolerance`, or with a warning after `max_iter`
    iterations.
    """
    sample_counts = materialize(substitution_counts(variants), "substitution-counts")
    signatures, error = _INITIAL_SIGNATURES, np.inf
    for _ in range(max_iter):
        partial_stats = sample_counts.mapInArrow(
            partial(_compute_sufficient_stats, signatures), "place long, value double"
        )
        totals = partial_stats.groupBy("place").sum("value").collect()
        stats = np.array([total for _, total in sorted(totals)])
        if not stats.size or stats[0] >= error * (1 - tolerance):
            break
        error = stats[0]
        products = stats[1:].reshape(len(signatures), -1)
        gram, targets = np.hsplit(products, [len(signatures)])
        signatures = np.maximum(_solve_nnls(gram, targets.T).T, _MIN_WEIGHT)
        signatures /= signatures.sum(axis=1, keepdims=True)
    else:
        _log.warning("the signatures have not converged within %d passes", max_iter)

    sample_exposures = sample_counts.mapInArrow(
        partial(_with_exposures, signatures),
        "sample_id string, counts array<bigint>, exposures array<double>",
    )
    stack_args = ", ".join(
        f"{text.literal(name)}, counts[{i}], array({', '.join(f'{w!r}D' for w in weights)})"
        for i, (name, weights) in enumerate(zip(SUBSTITUTIONS, signatures.T.tolist()))
    )
    fitted_sql = " + ".join(
        f"exposures[{k}] * weights[{k}]" for k in range(len(signatures))
    )
    return sample_exposures.selectExpr(
        "*",
        f"stack({len(SUBSTITUTIONS)}, {stack_args}) AS (substitution, site_count, weights)",
    ).selectExpr(
        "sample_id",
        "substitution",
        "site_count",
        "exposures",
        "weights",
        f"{fitted_sql} AS fitted",
    )


def _solve_nnls(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For each row b of `targets`, find the x >= 0 that minimizes x'Gx - 2b'x.

    With so few unknowns, enumerating every subset of non-zero ones is exact and vectorizes well.
    """
    solution = np.zeros_like(targets)
    best_gain = np.zeros(len(targets))
    for size in range(1, len(gram) + 1):
        for support in map(list, combinations(range(len(gram)), size)):
            candidate = np.zeros_like(targets)
            candidate[:, support] = targets[:, support] @ np.linalg.pinv(
                gram[np.ix_(support, support)]
            )
            gain = (candidate * targets).sum(axis=1)
            improved = (candidate >= 0).all(axis=1) & (gain > best_gain)
            solution[improved], best_gain[improved] = (
                candidate[improved],
                gain[improved],
            )
    return solution


def _to_count_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch["counts"].flatten(), dtype=float).reshape(
        -1, len(SUBSTITUTIONS)
    )


def _solve_exposures(signatures: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return _solve_nnls(signatures @ signatures.T, counts @ signatures.T)


def _compute_sufficient_stats(
    signatures: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's squared error, then the flattened `exposures.T @ [exposures, profiles]`."""
    for batch in batches:
        counts = _to_count_matrix(batch)
        profiles = counts / np.linalg.norm(counts, axis=1, keepdims=True)
        exposures = _solve_exposures(signatures, profiles)
        error = np.square(profiles - exposures @ signatures).sum()
        stats = np.append(error, exposures.T @ np.hstack([exposures, profiles]))
        yield pa.record_batch([np.arange(len(stats)), stats], names=["place", "value"])


def _with_exposures(
    signatures: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = _to_count_matrix(batch)
        exposures = _solve_exposures(signatures, counts)
        exposures *= (counts.sum(axis=1) / exposures.sum(axis=1))[:, None]
        yield batch.append_column(
            "exposures", pa.array(list(exposures), pa.list_(pa.float64()))
        )
