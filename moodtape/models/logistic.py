"""Logistic regression pooled across all assets, for interpretable coefficients."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.cluster import cached
from moodtape.functions.stats import has_multiple_values


@dataclass(frozen=True)
class LogisticFit:
    """The intercept and standardised feature coefficients, with convergence diagnostics."""

    coefficients: dict[str, float]
    n_rows: int
    iterations: int
    converged: bool


def _newton_step(
    days: DataFrame, terms: Sequence[Column], beta: np.ndarray, ridge: np.ndarray
) -> np.ndarray:
    """Compute a Newton step, aggregating the mean log loss gradient and Hessian in one pass."""
    coefficients = F.lit(beta.tolist())
    logit = sum(coefficients[i] * term for i, term in enumerate(terms))
    proba = 1 / (1 + F.exp(-logit))
    gradient, hessian = days.agg(
        F.array(*[F.avg((proba - F.col("target")) * term) for term in terms]),
        F.array(*[F.avg(proba * (1 - proba) * a * b) for a in terms for b in terms]),
    ).first()
    regularised_hessian = np.reshape(hessian, (len(terms), len(terms))) + np.diag(ridge)
    return np.linalg.solve(regularised_hessian, gradient + ridge * beta)


def fit_logistic(
    days: DataFrame,
    features: Sequence[str],
    penalty: float = 0.005,
    tolerance: float = 1e-7,
    max_iterations: int = 50,
) -> LogisticFit | None:
    """Minimise the mean log loss of `target` plus `penalty` times the squared coefficients.

    The intercept isn't penalised. With so few terms, Newton's method converges to full precision in
    about four passes over the data, far fewer than gradient descent. Returns None unless both
    classes are present.
    """
    with cached(days.select("target", *features)) as train_df:
        moments = [
            F.struct(
                F.avg(name), F.when(has_multiple_values(name), F.stddev_samp(name))
            )
            for name in features
        ]
        n_rows, has_both_classes, *feature_stats = train_df.agg(
            F.count("*"), has_multiple_values("target"), *moments
        ).first()
        if not has_both_classes:
            return None
        terms = [F.lit(1.0)] + [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(features, feature_stats)
        ]
        ridge = np.array([0.0] + [2 * penalty] * len(features))
        beta, iterations, converged = np.zeros(len(terms)), 0, False
        while not converged and iterations < max_iterations:
            step = _newton_step(train_df, terms, beta, ridge)
            beta, iterations = beta - step, iterations + 1
            converged = bool(np.abs(step).max() < tolerance)
    coefficients = dict(zip(["intercept", *features], beta.tolist()))
    return LogisticFit(coefficients, n_rows, iterations, converged)
