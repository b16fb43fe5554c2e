"""Check the significance tests against their textbook definitions."""

import math
import statistics

import numpy as np
import pandas as pd
import pytest

from moodtape.operators.hypotheses import run_timing_tests
from moodtape.plans.analysis.jobs import sentiment_granger
from moodtape.plans.modelling.forecasts import strategy_luck_test, walk_forward_backtest
from moodtape.sources.literals import create_literal_df
from tests.support import assert_same_rows, run_in_duckdb, day, to_sorted_pandas


def r_squared(predictors: np.ndarray, target: np.ndarray) -> float:
    design = np.column_stack([np.ones(len(target)), predictors])
    return float(
        1 - (target - design @ np.linalg.lstsq(design, target)[0]).var() / target.var()
    )


def f_test_p_value(f_stat: float, residual_dof: int) -> float:
    """Return the F(3, residual_dof) p-value using the incomplete beta function's power series."""
    a = 1.5
    b = residual_dof / 2
    x = 3 * f_stat / (3 * f_stat + residual_dof)
    scale = math.exp(math.lgamma(a + b) - math.lgamma(a + 1) - math.lgamma(b))
    terms = np.cumprod([1, *((a + b + n) / (a + 1 + n) * x for n in range(3000))])
    return float(1 - scale * x**a * (1 - x) ** b * terms.sum())


@pytest.mark.parametrize("study", ["sample_dir", "awkward_dir"])
def test_granger_matches_nested_regression_f_test(spark, request, study):
    data_dir = request.getfixturevalue(study)
    expected = []
    for asset, series in to_sorted_pandas(
        run_in_duckdb("daily_features", data_dir), "date"
    ).groupby("asset"):
        lagged = [
            series[name].shift(lag)
            for name in ("ret", "avg_sentiment")
            for lag in (1, 2, 3)
        ]
        samples = pd.concat([*lagged, series.ret], axis=1).dropna().to_numpy()
        if len(samples) >= 30 and np.ptp(samples, axis=0).all():
            r2_restricted, r2_full = (
                r_squared(samples[:, :n_predictors], samples[:, 6])
                for n_predictors in (3, 6)
            )
            f_stat = (
                (r2_full - r2_restricted) / 3 / ((1 - r2_full) / (len(samples) - 7))
            )
            expected.append(
                (
                    asset,
                    len(samples),
                    r2_restricted,
                    r2_full,
                    f_stat,
                    f_test_p_value(f_stat, len(samples) - 7),
                )
            )
        elif len(samples) >= 30:
            expected.append((asset, len(samples), None, None, None, None))
    assert len(expected) > 3
    assert_same_rows(sentiment_granger(spark, data_dir), expected, tolerance=2e-9)


def test_circular_shifts_match_hand_computed_values(spark):
    positions_by_asset = {
        "timed": [1, 0, 0, 0],
        "always": [1, 1, 1, 1],
        "never": [0, 0, 0, 0],
    }
    rows = [
        (asset, day(i), position, ret)
        for asset, positions in positions_by_asset.items()
        for i, (position, ret) in enumerate(zip(positions, [1.0, -0.5, 0.25, -0.2]))
    ]
    df = create_literal_df(
        spark, rows, "asset string, date date, position int, next_ret double"
    )
    expected = [
        ("timed", 4, 1, 1.0, 0.0, 0.025, 0.25),
        ("always", 4, 4, 0.0, 0.0, 0.0, 1.0),
    ]
    assert_same_rows(
        run_timing_tests(df), [*expected, ("never", 4, 0, 0.0, 0.0, 0.0, 1.0)]
    )


def test_strategy_luck_test_circularly_shifts_walk_forward_positions(spark, tiny_dir):
    expected = []
    for asset, backtest in to_sorted_pandas(
        walk_forward_backtest(spark, tiny_dir), "date"
    ).groupby("asset"):
        positions, n = backtest.position.tolist(), len(backtest)
        shifted_returns = [
            math.prod(
                1 + positions[(i + k) % n] * ret
                for i, ret in enumerate(backtest.next_ret)
            )
            - 1
            for k in range(n)
        ]
        total_returns = (
            backtest.cum_strategy.iloc[-1] - 1,
            backtest.cum_buy_hold.iloc[-1] - 1,
        )
        p_value = (
            sum(total >= shifted_returns[0] - 1e-9 for total in shifted_returns) / n
        )
        expected.append(
            (
                asset,
                n,
                sum(positions),
                *total_returns,
                statistics.median(shifted_returns),
                p_value,
            )
        )
    assert expected
    assert_same_rows(strategy_luck_test(spark, tiny_dir), expected)
