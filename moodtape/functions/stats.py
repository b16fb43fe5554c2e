"""Statistical expressions that safely handle short and constant series."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from moodtape.functions.arrays import array_sum, nested_literal

# Tolerance for floating-point error.
EPSILON = 1e-12

_QUADRATURE_POINTS = 192


def snap_to_zero(value: Column) -> Column:
    """Replace values within `EPSILON` of zero with 0."""
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def clip(value: Column, bound: float) -> Column:
    """Clip a value to [-bound, bound], preserving nulls."""
    return F.when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def has_multiple_values(values: Column | str) -> Column:
    """Aggregate: whether the group has multiple distinct values. Exact, unlike a variance check."""
    return F.min(values) < F.max(values)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson correlation of complete pairs; null when either input is constant."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        snap_to_zero(clip(coefficient, 1.0)),
    )


def mean_rank(value_col: str, keys: Sequence[str]) -> Column:
    """Rank values within each series, assigning ties their average rank."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    return (F.rank().over(window) + F.count("*").over(window)) / 2


def correlation_p_value(r: Column, n: Column) -> Column:
    """Compute the two-sided p-value of Pearson's `r` over `n` pairs.

    Uses Student's t with n - 2 degrees of freedom. Substituting r = cos(a) turns the tail
    probability into the integral of sin^(n - 3) from 0 to a, divided by the same integral from 0 to
    pi / 2. The integrand is smooth, so Gauss-Legendre quadrature keeps its relative precision even
    for tiny p-values.
    """
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_POINTS)
    points = nested_literal(
        [
            {"at": (node + 1) / 2, "weight": weight}
            for node, weight in zip(nodes, weights)
        ],
        "array<struct<at: double, weight: double>>",
    )

    def integrate(angle: Column) -> Column:
        terms = F.transform(
            points, lambda p: p["weight"] * F.pow(F.sin(angle * p["at"]), n - 3)
        )
        return angle * array_sum(terms)

    p_value = integrate(F.acos(F.abs(r))) / integrate(F.pi() / 2)
    return F.when(F.abs(r) >= 1 - EPSILON, 0.0).otherwise(F.least(p_value, F.lit(1.0)))
