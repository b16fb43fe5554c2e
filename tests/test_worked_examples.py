"""Tests against small synthetic datasets with hand-calculated results, including edge cases."""

import pytest

from moodtape.catalog import JOBS
from tests.support import assert_same_rows, day, utc, write_study

D1, D2, D3, D4, D5 = map(day, range(1, 6))
EARLY, LATE = utc("2024-08-10"), utc("2024-08-11")
GOOD, BAD, YEAR = 0.4588, -0.5423, 252**0.5

POSTS = [
    # The exchange closes at 20:00 UTC during daylight saving time.
    ("p1", "AAA good", None, 2, 0, utc("2024-08-02 19:59:59"), "hub", EARLY),
    ("p2", "crispy bbb", "bad", -5, None, utc("2024-08-02 20:00:00"), "hub", LATE),
    ("p3", "zzz good", None, 0, 0, utc("2024-08-03"), "hub", EARLY),
    ("p3", "The spy,", "they rose", 0, 0, utc("2024-08-03"), "hub", LATE),
]
CLOSES = {D1: 100.0, D2: 110.0, D3: 107.8, D4: 107.8, D5: 215.6}
SENTIMENTS = {D1: 0.0, D2: 0.5, D3: -0.3, D4: -0.8, D5: -0.8}
FILES = {
    "a_prices.csv": "Date,Close,Volume\n,A,A\n2024-08-01 23:00:00-01:00,5,1.0\nsoon,6,1\n",
    "daily_sentiment_A_full.csv": "date,avg_sentiment,period\n2024-08-02,0.25,p\n",
    "daily_sentiment_A_p.csv": "date,avg_sentiment\n2024-08-02,0.1\n2024-08-02,0.5\n",
    "daily_sentiment_B_full.csv": "",
    "daily_sentiment_full.csv": "date,avg_sentiment\n2024-08-02,0.9\n",
}

EXPECTED = {
    "preprocess_text": [
        ("p1", "aaa good", "aaa good"),
        ("p2", "crispy bbb bad", "crispy bbb bad"),
        ("p3", "spy they rose", "spy rise"),
    ],
    "approx_unscored_words": [
        (word, 1) for word in "aaa crispy bbb spy they rose".split()
    ],
    "keyword_audit": [
        ("A", "spy", 2, 1, 2),
        ("A", "aaa", 1, 1, 1),
        ("B", "bbb", 1, 1, 1),
        ("C", "zzz", 0, 0, 0),
    ],
    "co_mentions": [("A", "B", 1, 3, 1, 1 / 3)],
    "sentiment_drivers": [
        ("A", "p", "positive", 1, "good", 1, 1),
        ("A", "p", "negative", 1, "bad", 1, 1),
        ("B", "p", "negative", 1, "bad", 1, 1),
    ],
    "weighted_sentiment": [
        ("A", D2, 2, 4, -0.04175, 0.208525),
        ("A", D3, 1, 1, 0.0, 0.0),
        ("B", D2, 1, 1, BAD, BAD),
    ],
    "market_close_sentiment": [
        ("A", D2, 1, GOOD),
        ("A", D3, 2, -0.27115),
        ("B", D3, 1, BAD),
    ],
    "subreddit_rollup": [
        ("month", "A", "hub", D1, 3, 1, 1, -0.0835 / 3),
        ("subreddit", "A", "hub", None, 3, 1, 1, -0.0835 / 3),
        ("asset", "A", None, None, 3, 1, 1, -0.0835 / 3),
        ("month", "B", "hub", D1, 1, 0, 1, BAD),
        ("subreddit", "B", "hub", None, 1, 0, 1, BAD),
        ("asset", "B", None, None, 1, 0, 1, BAD),
        ("all", None, None, None, 4, 1, 2, -0.15645),
    ],
    "alert_day_posts": [("B", D2, 1, "p2", "hub", "crispy bbb", BAD, 1, BAD)],
    "sentiment_history": [
        ("A", D2, EARLY, LATE, 1, GOOD),
        ("A", D2, LATE, None, 2, -0.04175),
        ("A", D3, LATE, None, 1, 0.0),
        ("B", D2, LATE, None, 1, BAD),
        ("C", D3, EARLY, LATE, 1, GOOD),
    ],
    "alert_episodes": [("A", D4, D5, 2, -0.8, D4)],
    "trading_day_sentiment": [
        *[("A", date, close, 1, SENTIMENTS[date]) for date, close in CLOSES.items()],
        ("B", D1, 10.0, 2, 0.3),
    ],
    "partition_status": [
        ("A", "p", 5, 5, "ok"),
        ("B", "p", 3, 1, "ok"),
        ("C", "p", 0, 0, "no_sentiment"),
    ],
    "price_bar_faults": [("TB", D1, "bad_range")],
    "usable_series": [
        ("A", 5, 4, 4, D1, D5, "ok"),
        ("B", 1, 0, 0, D1, D1, "unusable"),
        ("C", 0, 0, 0, None, None, "empty"),
    ],
    "alert_event_study": [
        ("A", False, 1, 2, -0.01, -0.02, 0.0),
        ("A", True, 1, 1, 1.0, 1.0, 1.0),
    ],
    "buy_hold_curve": [
        ("A", D2, 0.1, 1.1, 1.1, 0.0, 0.0),
        ("A", D3, -0.02, 1.078, 1.1, 0.022, 0.02),
        ("A", D4, 0.0, 1.078, 1.1, 0.022, 0.02),
        ("A", D5, 1.0, 2.156, 2.156, 0.0, 0.0),
    ],
    "buy_hold_metrics": [
        ("A", "p", 4, 1.156, 0.2396**0.5 * YEAR, 0.27 / 0.2396**0.5 * YEAR, 0.022)
    ],
    "signal_points": [
        ("A", 1, D2, True, False, False, 1.1, None, 0.0, 2.19912),
        ("A", 1, D3, False, True, False, None, 0.98, 0.0, 2.19912),
        ("A", 1, D4, True, False, True, 1.078, 0.98, 0.0, 2.19912),
        ("A", 1, D5, True, False, True, 2.156, 0.0, 0.0, 2.19912),
    ],
    "trade_list": [
        ("A", 1, D3, D3, "long", 1, -0.02, False),
        ("A", 1, D4, D5, "short", 2, -1.0, True),
    ],
    "next_day_backtest": [
        ("A", 1, 4, 3, -1.0, -1.0, -1.001998, -0.25075 / 0.25083425**0.5 * YEAR)
    ],
    "portfolio_curve": [
        (1, D2, 1, 0, 0, 0.0, 0.1, 1.0, 1.1),
        (1, D3, 1, 1, 0, -0.02, -0.02, 0.98, 1.078),
        (1, D4, 1, 0, 1, 0.0, 0.0, 0.98, 1.078),
        (1, D5, 1, 0, 1, -1.0, 1.0, 0.0, 2.156),
    ],
    "setting_leaderboard": [
        (1, 1, 0, 1, -2.156, -0.255 / (0.7403 / 3) ** 0.5 * YEAR, 0.75)
    ],
    "list_assets": [("A", True, 1), ("B", False, 2)],
    "import_price_files": [("A", D2, 5.0, None, None, None, 1)],
    "import_sentiment_files": [("A", "p", D2, 0.5)],
    "load_folder_series": [("A", D2, 0.25, 5.0)],
}


@pytest.fixture(scope="module")
def study(tmp_path_factory) -> str:
    bars = [("TA", date, *[close] * 4, 1, LATE) for date, close in CLOSES.items()]
    archive = [("A", "p", date, sentiment) for date, sentiment in SENTIMENTS.items()]
    return write_study(
        tmp_path_factory.mktemp("worked"),
        posts=POSTS,
        assets=[
            ("A", "TA", ["hub"], ["spy", "aaa"]),
            ("B", "TB", ["hub"], ["bbb"]),
            ("C", None, ["hub"], ["zzz"]),
        ],
        price_bars=[*bars, ("TB", D1, 10.0, 9.0, 9.0, 9.0, 1, LATE)],
        sentiment_archive=archive
        + [("B", "p", day(-7), 0.9), ("B", "p", day(-6), 0.4), ("B", "p", D1, 0.2)],
        study_periods=[("p", D1, day(31), 1)],
        strategy_params=[(1, -0.3, 0.6, True, True, -0.7)],
        lexicon=[("good", 2.0), ("bad", -2.5)],
        word_lists=[("the", "stop")],
        lemmas=[("rose", "rise"), ("rise", "up"), ("they", "-PRON-")],
        csv_files=FILES.items(),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, study, name):
    assert_same_rows(JOBS[name](spark, study), EXPECTED[name])


def test_point_in_time_sentiment_before_and_at_post_edit(spark, study, tmp_path):
    job = JOBS["sentiment_history"]
    history_path = f"{tmp_path}/sentiment_history"
    before_df = job(spark, study, str(tmp_path), known_at="2024-08-10 23:59:59")
    assert_same_rows(before_df, [("A", D2, 1, GOOD), ("C", D3, 1, GOOD)])
    after_df = job(spark, "", history_path=history_path, known_at="2024-08-11 00:00:00")
    assert_same_rows(
        after_df, [("A", D2, 2, -0.04175), ("A", D3, 1, 0.0), ("B", D2, 1, BAD)]
    )


def write_series_study(data_dir, series: dict[str, tuple[list, list]], **tables) -> str:
    """Write a study dataset with each asset's daily sentiment and closes, starting on day 1."""
    return write_study(
        data_dir,
        assets=[(asset, asset, ["hub"], [asset.lower() * 3]) for asset in series],
        study_periods=[("p", D1, day(99), 1)],
        sentiment_archive=[
            (asset, "p", day(day_number), sentiment)
            for asset, (sentiments, _) in series.items()
            for day_number, sentiment in enumerate(sentiments, 1)
        ],
        price_bars=[
            (asset, day(day_number), *[float(close)] * 4, 1, LATE)
            for asset, (_, closes) in series.items()
            for day_number, close in enumerate(closes, 1)
        ],
        lexicon=[("good", 2.0), ("bad", -2.5)],
        **tables,
    )


def make_posts(
    titles: list[tuple[int, str | None]], subreddit: str = "hub"
) -> list[tuple]:
    """Build post rows from (day number, title) pairs."""
    return [
        (
            f"{subreddit}{i}",
            title,
            None,
            0,
            0,
            utc(str(day(day_number))),
            subreddit,
            LATE,
        )
        for i, (day_number, title) in enumerate(titles)
    ]


def test_lagged_correlation_when_sentiment_leads_returns_by_one_day(spark, tmp_path):
    study = write_series_study(
        tmp_path, {"A": ([0.1, 0.2, 0.3, 0.1], [100, 200, 600, 2400])}
    )
    lags = [
        (-2, 1, None),
        (-1, 2, -1.0),
        (0, 3, -0.5),
        (1, 3, 1.0),
        (2, 2, 1.0),
        (3, 1, None),
    ]
    assert_same_rows(
        JOBS["lagged_correlation"](spark, study), [("A", *lag) for lag in lags]
    )


def test_rolling_window_requires_thirty_complete_days(spark, tmp_path):
    sentiments = [-0.5, 0.5] * 15
    closes = [100, 200] * 15
    series = {
        "A": ([*sentiments, -0.5, -0.5], [*closes, 100, 200]),
        "B": (sentiments, closes),
    }
    expected = [
        ("A", day(31), D2, 1.0, 1.0),
        ("A", day(32), D3, 0.875**0.5, 0.875**0.5),
    ]
    assert_same_rows(
        JOBS["rolling_correlation"](spark, write_series_study(tmp_path, series)),
        expected,
    )


def test_quintile_ties_are_broken_by_asset_name(spark, tmp_path):
    sentiments = [-0.5, 0.0, 0.0, 0.2, 0.4, 0.6]
    closes = [90, 130, 150, 100, 110, 200]
    series = {
        a: ([0.0, s, 0.0], [100, 100, c])
        for a, s, c in zip("ABCDEF", sentiments, closes)
    }
    expected = [
        (D2, 1, 2, -0.5, 0.0, 0.1),
        (D2, 2, 1, 0.0, 0.0, 0.5),
        (D2, 3, 1, 0.2, 0.2, 0.0),
        (D2, 4, 1, 0.4, 0.4, 0.1),
        (D2, 5, 1, 0.6, 0.6, 1.0),
    ]
    study = write_series_study(tmp_path, series)
    assert_same_rows(JOBS["sentiment_quintile_returns"](spark, study), expected)


def test_market_sentiment_includes_posts_matching_no_asset(spark, tmp_path):
    posts = make_posts([(1, ""), (2, "good"), (3, "bad"), (4, "good")], "elsewhere")
    series = {"A": ([], [100, 200, 100, 400]), "B": ([], [5, 5, 5, 5])}
    expected = [
        ("A", 3, 2 / 7**0.5, 5 / 37**0.5, 0.75**0.5, 0.75**0.5),
        ("B", 3, *[None] * 4),
    ]
    study = write_series_study(tmp_path, series, posts=posts)
    assert_same_rows(JOBS["market_correlation"](spark, study), expected)


def test_volume_spike_requires_five_posts_four_week_history_and_over_3x_baseline(
    spark, tmp_path
):
    counts = {"aaa": {1: 1, 28: 5, 29: 5, 30: 4, 59: 5}, "bbb": {1: 56, 29: 6}}
    titles = [
        (d, word)
        for word, days in counts.items()
        for d, n in days.items()
        for _ in range(n)
    ]
    study = write_series_study(
        tmp_path, {"A": ([], []), "B": ([], [])}, posts=make_posts(titles)
    )
    expected = [("A", day(29), 5, 6, 140 / 6), ("A", day(59), 5, 0, None)]
    assert_same_rows(JOBS["buzz_spikes"](spark, study), expected)


def test_negator_removal_flips_score_sign_and_lemmatization_preserves_it(
    spark, tmp_path
):
    posts = make_posts([(1, "not good"), (1, "better"), (1, "good"), (1, None)])
    study = write_series_study(
        tmp_path,
        {},
        posts=posts + make_posts([(1, "bad")], "Hub"),
        word_lists=[("not", "stop"), ("not", "negator")],
        lemmas=[("better", "good")],
    )
    expected = [("hub", 4, 2, 1, (0.357 + 2 * GOOD) / 4), ("Hub", 1, 0, 0, 0.0)]
    assert_same_rows(JOBS["preprocessing_effect"](spark, study), expected)


def test_tuning_requires_sixty_days_and_breaks_ties_by_lowest_setting_id(
    spark, tmp_path
):
    closes = [100] * 61 + [110, 110]
    series = {"A": ([0.0] * 63, closes), "B": ([None] + [0.0] * 62, closes)}
    # Setting 1 is always long and incurs a transaction cost on entry; the others never trade.
    settings = [
        (n, -0.3, proba, False, False, -0.7)
        for n, proba in ((1, 0.0), (3, 0.9), (2, 0.8))
    ]
    study = write_series_study(tmp_path, series, strategy_params=settings)
    expected = [("A", day(62), 60, 2, 2, 0.0, 0.0, 0.1, 0.1)]
    assert_same_rows(JOBS["walk_forward_tuning"](spark, study), expected)


def test_assets_with_three_co_mentions_are_grouped_transitively(spark, tmp_path):
    titles = [(1, "ccc bbb")] * 3 + [(1, "aaa ccc")] * 3 + [(1, "aaa ddd")] * 2
    study = write_series_study(
        tmp_path, dict.fromkeys("ABCDE", ([], [])), posts=make_posts(titles)
    )
    expected = [("A", "A", 3, 1), ("B", "A", 3, 1), ("C", "A", 3, 2)]
    expected += [("D", "D", 1, 0), ("E", "E", 1, 0)]
    assert_same_rows(JOBS["co_mention_groups"](spark, study), expected)


def test_unmatched_post_counts_toward_listing_limit(spark, tmp_path):
    titles = [(1, "aaa bad"), (2, "aaa good"), (2, "aaa bad"), (3, "other")]
    study = write_series_study(tmp_path, {"A": ([], [])}, posts=make_posts(titles))
    expected = [
        ("A", "p", D1, 1, BAD, 0, None),
        ("A", "p", D2, 2, (GOOD + BAD) / 2, 1, GOOD),
    ]
    assert_same_rows(JOBS["capped_sentiment"](spark, study, listing_limit=2), expected)
