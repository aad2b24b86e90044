"""Ridge logistic regression for a small number of features."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.numbers import logistic

_MAX_PASSES = 100
# Newton's method converges quadratically: after a step this small, the remaining error is below rounding error.
_CONVERGENCE_TOLERANCE = 1e-7


class _FitState(NamedTuple):
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def _log_odds(terms: Sequence[str], coefficients: np.ndarray) -> str:
    return " + ".join(
        f"{term} * {value:.17e}" for term, value in zip(terms, coefficients)
    )


def _evaluate_objective(
    df: DataFrame,
    terms: Sequence[str],
    label: str,
    coefficients: np.ndarray,
    ridge: np.ndarray,
) -> _FitState:
    loss, gradient, upper_triangle = (
        df.selectExpr("*", f"{_log_odds(terms, coefficients)} AS _z")
        .withColumn("_p", logistic(F.col("_z")))
        .selectExpr(
            f"sum(greatest(_z, 0) + log1p(exp(-abs(_z))) - {label} * _z)",
            "array({})".format(
                ", ".join(f"sum((_p - {label}) * {term})" for term in terms)
            ),
            "array({})".format(
                ", ".join(
                    f"sum(_p * (1 - _p) * {a} * {b})"
                    for a, b in combinations_with_replacement(terms, 2)
                )
            ),
        )
        .first()
    )
    hessian = np.zeros((len(terms), len(terms)))
    hessian[np.triu_indices(len(terms))] = upper_triangle
    return _FitState(
        loss + ridge @ coefficients**2 / 2,
        np.array(gradient) + ridge * coefficients,
        hessian + np.triu(hessian, 1).T + np.diag(ridge),
    )


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, penalty: float = 1.0
) -> Column:
    """Fit a logistic regression on non-null features and return P(``label`` = 1) as a column expression.

    Maximizes the log-likelihood minus ``penalty / 2`` times the sum of squared slopes; the intercept is not
    penalized. Each Newton step is one aggregation over ``df``, and about six steps reach machine precision, whereas
    MLlib's quasi-Newton solver takes dozens of passes and is less precise. Returns a constant 0 or 1 if only one
    class is present, and 0.5 for empty input.
    """
    mean_label = df.agg(F.avg(label)).first()[0]
    if mean_label is None:
        return F.lit(0.5)
    if mean_label in (0, 1):
        return F.lit(mean_label)
    terms = ["1", *features]
    ridge = np.array([0.0] + [penalty] * len(features))
    coefficients = np.array(
        [np.log(mean_label / (1 - mean_label))] + [0.0] * len(features)
    )
    state = _evaluate_objective(df, terms, label, coefficients, ridge)
    damping = 1.0
    for _ in range(_MAX_PASSES):
        step = np.linalg.solve(state.hessian, state.gradient)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return logistic(F.expr(_log_odds(terms, coefficients - step)))
        candidate = coefficients - damping * step
        candidate_state = _evaluate_objective(df, terms, label, candidate, ridge)
        if candidate_state.loss <= state.loss * (1 + 1e-9):
            coefficients = candidate
            state = candidate_state
            damping = 1.0
        else:
            damping /= 2
    raise ArithmeticError(
        f"Logistic regression did not converge in {_MAX_PASSES} passes."
    )
