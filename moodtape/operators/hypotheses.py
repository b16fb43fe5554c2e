"""Significance tests on each asset's daily series."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtape.cluster import register_module_by_value
from moodtape.config import ASSET_KEYS
from moodtape.functions.performance import date_ordered_window
from moodtape.functions.stats import snap_to_zero
from moodtape.operators.per_series import to_matrix, summarize_series

register_module_by_value(__name__)

# Return differences, p-values and determinants below this tolerance are treated as zero.
_EPSILON = 1e-9
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(256)
_GRANGER_STAT_COLUMNS = ("r2_price", "r2_both", "f_stat", "p_value")


def _f_survival_function(f_stat: float, dfn: int, dfd: int) -> float:
    """Compute the upper-tail probability of the F distribution.

    Evaluates the beta integral with a trigonometric substitution to keep the integrand smooth.
    """

    def integrate(upper_limit: float) -> float:
        theta = upper_limit * (_NODES + 1) / 2
        return (
            upper_limit
            * _WEIGHTS
            @ (np.sin(theta) ** (dfd - 1) * np.cos(theta) ** (dfn - 1))
        )

    return integrate(np.arctan2(dfd**0.5, (dfn * f_stat) ** 0.5)) / integrate(np.pi / 2)


def _compute_granger_stats(values: np.ndarray, lags: int) -> tuple:
    """Compute Granger statistics from columns ordered: lagged returns, lagged sentiment, return."""
    if (
        not np.ptp(values, axis=0).all()
        or np.linalg.det(np.corrcoef(values.T)) < _EPSILON
    ):
        return (None,) * len(_GRANGER_STAT_COLUMNS)
    centred = values - values.mean(axis=0)
    # R's last column decomposes the return's variance into sequential predictor shares and a residual.
    var_shares = (
        np.linalg.qr(centred / np.linalg.norm(centred, axis=0), mode="r")[:, -1] ** 2
    )
    residual_dof = len(values) - 2 * lags - 1
    f_stat = var_shares[lags:-1].sum() / lags / (var_shares[-1] / residual_dof)
    p_value = min(_f_survival_function(f_stat, lags, residual_dof), 1.0)
    return (
        var_shares[:lags].sum(),
        var_shares[:-1].sum(),
        f_stat,
        p_value * (p_value >= _EPSILON),
    )


def run_granger_tests(
    features: DataFrame, lags: int = 3, min_days: int = 30
) -> DataFrame:
    """Test whether sentiment Granger-causes each asset's returns, using `lags` lags of both.

    `r2_price` and `r2_both` come from the least-squares fits without and with lagged sentiment,
    which the F-test compares. All statistics are null if any variable is constant or collinear.
    """
    lag_columns = {
        f"{name}_{lag}": F.lag(name, lag).over(date_ordered_window(ASSET_KEYS))
        for name in ("ret", "avg_sentiment")
        for lag in range(1, lags + 1)
    }
    variables = [*lag_columns, "ret"]
    lagged = (
        features.withColumns(lag_columns).select("asset", "date", *variables).dropna()
    )
    with_counts = lagged.withColumn(
        "n", F.count("*").over(Window.partitionBy(*ASSET_KEYS))
    )

    def run_test(series: pa.Table) -> dict:
        stats = _compute_granger_stats(to_matrix(series, variables), lags)
        return {"n_days": len(series), **dict(zip(_GRANGER_STAT_COLUMNS, stats))}

    schema = ", ".join(
        ["n_days bigint", *(f"{name} double" for name in _GRANGER_STAT_COLUMNS)]
    )
    return summarize_series(
        with_counts.filter(F.col("n") >= min_days), ASSET_KEYS, run_test, schema
    )


def _compute_cyclic_shift_stats(series: pa.Table) -> dict:
    positions, returns = to_matrix(series, ["position", "next_ret"]).T
    growth = np.array(
        [np.prod(1 + np.roll(positions, -k) * returns) for k in range(len(returns))]
    )
    return {
        "n_days": len(returns),
        "long_days": int((positions == 1).sum()),
        "strategy_return": growth[0] - 1,
        "buy_hold_return": np.prod(1 + returns) - 1,
        "luck_return": np.median(growth - 1),
        "p_value": np.mean(growth - 1 >= growth[0] - 1 - _EPSILON),
    }


def run_timing_tests(daily_df: DataFrame) -> DataFrame:
    """Run a cyclic permutation test of `position` against `next_ret` for each asset.

    Evaluates every cyclic shift, which preserves time in the market and trade durations.
    `luck_return` is the median return across shifts, and `p_value` is the fraction of shifts that
    match or beat the actual return.
    """
    return_columns = ("strategy_return", "buy_hold_return", "luck_return")
    double_fields = ", ".join(f"{name} double" for name in (*return_columns, "p_value"))
    series = daily_df.select("asset", "date", "position", "next_ret")
    schema = f"n_days bigint, long_days bigint, {double_fields}"
    results = summarize_series(series, ASSET_KEYS, _compute_cyclic_shift_stats, schema)
    return results.withColumns(
        {name: snap_to_zero(F.col(name)) for name in return_columns}
    )
