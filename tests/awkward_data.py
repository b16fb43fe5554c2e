"""A synthetic study dataset with a high density of edge cases."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

from tests.support import utc, write_study

NAN = float("nan")

PERIODS = [
    ("autumn: 50%/a=b", date(2024, 10, 1), date(2024, 12, 31), 1),
    ("007", date(2024, 12, 20), date(2025, 3, 20), 2),
    ("Tied", date(2024, 12, 25), date(2025, 1, 20), 2),
    ("unmerged", date(2025, 3, 1), date(2025, 3, 12), None),
    ("empty", date(2020, 1, 1), date(2020, 2, 1), 3),
    ("backwards", date(2025, 2, 1), date(2025, 1, 1), 4),
]
ASSETS = [
    ("AAA", "T1", ["hub", "hub", "a", None], ["aaa", "s&p", "a.b", "aaa", None]),
    ("BBB", "T1", ["hub", "b"], ["bbb", "model 3", "(x)", "\\e"]),
    ("CCC", 'T2,"x"', ["hub", "B"], ["ccc", "CAPS", "caf\xe9"]),
    ("d-d", "T3", ["a", "b"], ["ddd", "aaa"]),
    ("EEE", "FLAT", ["a"], [""]),
    ("FFF", None, ["hub"], ["fff"]),
    ("GGG", "SHORT", None, None),
    ("HHH", "NONE", [], []),
    ("III", "T4", ["hub"], None),
]
LEXICON = [
    ("good", 2.0),
    ("bad", -2.5),
    ("awful", -3.9),
    ("meh", 0.0),
    ("faint", 0.1),
    ("kind", 1.0),
    ("no", -1.2),
    ("madly", -0.8),
    ("but", -0.2),
    ("least", -0.1),
    ("w", 1.4),
    (":)", 1.7),
    ("rock-solid", 2.6),
]
WORD_LISTS = [
    *[(token, "booster") for token in ("very", "madly", "both", "never")],
    *[(token, "dampener") for token in ("barely", "both")],
    *[(token, "negator") for token in ("not", "no", "never", "barely", "dont")],
    *[(token, "stop") for token in ("the", "not", "very", "a", "Of")],
]
LEMMAS = [("better", "good"), ("good", "bad"), ("us", "-PRON-"), ("firm", "rock-solid")]
IDIOMS = [
    ("bad awful", 1.0),
    ("awful bad", 0.0),
    ("the", 0.3),
    ("but bad", 2.0),
    ("The Firm", 1.0),
]
SETTINGS = [
    (1, -0.3, 0.6, True, False, -0.7),
    (2, -0.3, 0.6, False, False, -0.7),
    (3, -0.3, 0.6, False, True, -0.7),
    (4, -0.3, 0.6, True, True, -0.7),
    (5, 0.2, -1.0, False, False, 0.0),
    (2**40, 1.0, 0.5, True, True, 1.1),
]
WORDS = (
    "good bad bad awful awful meh faint kind of no madly but least at very both never barely not "
    "don't the a w :) better us firm AAA aaa xaaax S&P a.b axb BBB model 3 (x) \\e ccc CAPS "
    "CAF\xc9 ddd fff http httpx://y see(HTTP://z)now \u0130t \U0001f680 \u212aind"
).split()
SEPARATORS = [" "] * 12 + [
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "\u2003",
    "\u200b",
    ", ",
    "  ",
]
TIMESTAMPS = [
    "2024-10-01 00:00",
    "2024-10-31 23:30",
    "2024-11-02 20:00",
    "2024-11-03 21:00",
    "2024-11-20 12:00",
    "2024-12-20 00:00",
    "2024-12-31 00:00",
    "2025-01-01 00:00",
    "2025-03-09 20:00",
    "2025-03-14 23:30",
    "2025-04-05 06:00",
]
DELAYS = [0, 1, 1800, 3600, 3600, 86_400, 86_401, 40 * 86_400, 90 * 86_400, -3600]


def _text(rng: random.Random) -> str | None:
    length = rng.choice([None, 0, 2, 5, 9, 25])
    if length is None:
        return None
    return "".join(rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(length))


def _generate_posts(rng: random.Random) -> list[tuple]:
    """Generate posts whose fields, even creation time and subreddit, can vary between fetches."""
    rows = {}
    for i in range(900):
        post_id = rng.choice(["p", "P", "\xe9", "\U0001f680", "\uff21"]) + str(i % 700)
        for _ in range(rng.choice([1, 1, 1, 2, 4])):
            offset = 1800 * rng.randint(-9, 9) + rng.choice([0, 0, 0, 1, -1, 0.5])
            created = utc(rng.choice(TIMESTAMPS)) + timedelta(seconds=offset)
            fetched = created + timedelta(seconds=rng.choice(DELAYS))
            counts = [rng.choice([None, -4, 0, 3, 10**12]) for _ in range(2)]
            subreddit = rng.choice(["hub", "hub", "hub", "a", "b", "B", "nobody", ""])
            row = (
                post_id,
                _text(rng),
                _text(rng),
                *counts,
                created,
                subreddit,
                fetched,
            )
            rows[post_id, fetched] = row
    return _with_duplicates(list(rows.values()), rng)


def _with_duplicates(rows: list[tuple], rng: random.Random) -> list[tuple]:
    """Add duplicates and shuffle, skewing the data so that one row is a third of the table."""
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rows += [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _days(rng: random.Random, start: date, end: date) -> list[date]:
    return [
        start + timedelta(n)
        for n in range((end - start).days + 1)
        if rng.random() < 0.9
    ]


def _generate_bars(rng: random.Random) -> list[tuple]:
    rows = []
    for ticker in ("T1", 'T2,"x"', "T3", "T4", "FLAT", "SHORT", "ORPHAN"):
        days = _days(rng, date(2024, 9, 20), date(2025, 3, 25))
        days = days[30:32] if ticker == "SHORT" else days[:70] + days[82:]
        for trading_day in days:
            for delay in rng.sample([1, 2, 80], rng.choice([1, 1, 1, 2, 3])):
                close = 50.0 if ticker == "FLAT" else float(rng.randint(96, 104))
                if rng.random() < 0.06:
                    close = rng.choice(
                        [None, NAN, 250.0] + [0.0, -5.0] * (ticker == "T3")
                    )
                other_prices = [
                    rng.choice([price] * 80 + [None, NAN, 0])
                    for price in (105.0, 97.0, 99.0)
                ]
                volume = rng.choice([1000] * 50 + [None, 0])
                fetched = utc(f"{trading_day} 02:00") + timedelta(delay)
                rows.append(
                    (ticker, trading_day, close, *other_prices, volume, fetched)
                )
    return _with_duplicates(rows, rng)


def _generate_archive(rng: random.Random) -> list[tuple]:
    rows = []
    periods = [
        *PERIODS[:4],
        ("unconfigured", date(2024, 9, 1), date(2024, 10, 5), None),
    ]
    for asset in (
        "AAA",
        "BBB",
        "CCC",
        "d-d",
        "EEE",
        "FFF",
        "GGG",
        "HHH",
        "III",
        "stranger",
    ):
        for period, start, end, _ in periods:
            for day in _days(rng, start - timedelta(2), end + timedelta(2)):
                typical = [round(rng.uniform(-1, 1), 4)] * 20
                sentiment = rng.choice(
                    [*typical, None, NAN, 0.0, -0.0, -0.3, -0.3, -0.7, 0.2, 1.0, -1.0]
                )
                rows.append((asset, period, day, 0.1 if asset == "III" else sentiment))
    return _with_duplicates(rows, rng)


def _generate_feed(rng: random.Random) -> list[tuple]:
    """Generate a mix of valid and deliberately malformed JSON lines."""
    values = {
        "id": [*"abcdefghij", "", None, 7, ["a"]],
        "title": [' "quoted"\n\xe9\U0001f680 ', "", None, 1, {"title": "x"}],
        "selftext": ["text", "null", None, False],
        "score": [1, -3, 2**63 - 1, 2**63, 2.0, "5", None],
        "num_comments": [0, 12, 2.5, True],
        "created_utc": [
            0,
            1_722_470_400,
            1722470400.9,
            4_102_444_799.5,
            4_102_444_800,
            -0.5,
            "1",
        ],
        "subreddit": ["hub"] * 6 + [" ", "", 5],
        "ID": ["shouted"],
        "nested": [{"id": "inner", "score": 9}],
    }
    rows = []
    for line_id in range(600):
        fields = [
            name
            for name in rng.sample(list(values), len(values))
            if rng.random() < 0.95
        ]
        line = json.dumps({name: rng.choice(values[name]) for name in fields})
        malformed = [None, "", "null", line[:-1], f"[{line}]"]
        malformed += [f"{line} x", line * 2, f"{line},{line}"]
        payload = rng.choice([line] * 30 + [f" {line}\n", *malformed])
        rows.append((line_id, utc(rng.choice(TIMESTAMPS)), payload))
    return rows


CSV_FILES = [
    (
        "aaa_prices.csv",
        "Date,Close,High,Low,Open,Volume\r\n,T,T,T,T,T\r\n2024-08-01,1.5,2,1,1e0,1200.0\r\n\r\n"
        "2024-08-02 23:00:00-04:00,inf,NaN,n/a,,12.5\r\n2024-02-30,1,1,1,1,1\r\n"
        "2024-08-01,7\r\n2024-8-5,1,1,1,1,1\r\n2024-08-06 00:30:00+05:30,-2,1d,3,4,1e3,extra",
    ),
    ("bbb_prices.csv", ",Volume,index,Close\n2024-08-01 10:00:00,5,2020-01-01,3\n"),
    ("c_c_prices.csv", "Close,index\n4,2024-08-01\n"),
    ("DDD_prices.csv", "Unnamed: 0,close\n2024-08-01,4\n"),
    ("eee_prices.csv", "date,Close\n2024-08-01,4\n"),
    ("fff_prices.csv", ""),
    ("aaa_prices.csv.bak", "Date,Close\n2024-08-01,9\n"),
    (
        "daily_sentiment_AAA_full.csv",
        "period,avg_sentiment,date\nx,0.5,2024-08-01\nx,NaN,2024-08-01\nx,-0.2,2024-08-03\n"
        "x,0.1,2024-08-05 00:00:00\nx,0.3,2024-08-09\n",
    ),
    *[
        (f"daily_sentiment_{asset}_full.csv", "date,avg_sentiment\n2024-08-01,0.25\n")
        for asset in ("Bbb", "C_C", "DDD", "EEE", "FFF", "GGG", "")
    ],
    ("daily_sentiment_BBB_full.csv", ""),
    (
        "daily_sentiment_AAA_q_1.csv",
        "date,avg_sentiment\n2024-08-01,0.5\nx,1\n2024-08-01,\n",
    ),
    ("daily_sentiment_full.csv", "date,avg_sentiment\n2024-08-01,0.25\n"),
]


def write(data_dir: Path, seed: int = 7) -> str:
    """Generate the study's input tables and write them to `data_dir`."""
    rng = random.Random(seed)
    return write_study(
        data_dir,
        posts=_generate_posts(rng),
        post_feed=_generate_feed(rng),
        assets=ASSETS,
        price_bars=_generate_bars(rng),
        sentiment_archive=_generate_archive(rng),
        csv_files=CSV_FILES,
        study_periods=PERIODS,
        strategy_params=SETTINGS,
        lexicon=LEXICON,
        word_lists=WORD_LISTS,
        lemmas=LEMMAS,
        idioms=IDIOMS,
    )
