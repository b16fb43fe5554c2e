"""Study configuration and defaults."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

# Default date ranges. PRICE_END is exclusive; REPORT_END is inclusive.
PRICE_START = date(2024, 8, 1)
PRICE_END = date(2025, 4, 11)
REPORT_START = date(2024, 8, 1)
REPORT_END = date(2024, 12, 31)

# Out-of-sample jobs train on data before this date.
HOLDOUT_START = date(2025, 1, 1)

# Mean sentiment strictly below this threshold triggers an alert.
ALERT_THRESHOLD = -0.3

# Per-subreddit limits on the posts the collector scans and the matches it keeps.
LISTING_LIMIT = 5000
MATCH_LIMIT = 1000

# Shared by all forest models.
N_TREES = 100
SEED = 42

TRADING_DAYS_PER_YEAR = 252

# Key columns that identify a daily time series.
ASSET_KEYS = ("asset",)
ASSET_PERIOD_KEYS = ("asset", "period")
ASSET_PARAM_KEYS = ("asset", "param_id")


@dataclass(frozen=True)
class Period:
    """A named date range. Only periods with a priority are included in the merged series."""

    period: str
    start_date: date
    end_date: date
    priority: int | None = None


@dataclass(frozen=True)
class Setting:
    """One combination of the five strategy parameters."""

    param_id: int = 1
    sentiment_threshold: float = ALERT_THRESHOLD
    proba_threshold: float = 0.6
    use_alerts: bool = True
    enable_short: bool = False
    short_threshold: float = -0.7


DEFAULT_STRATEGY_PARAMS = Setting()


def get_merge_precedence(periods: Iterable[Period]) -> list[str]:
    """Return the names of the periods to merge, in order of precedence for overlapping dates."""
    ranked = sorted((p.priority, p.period) for p in periods if p.priority is not None)
    return [name for _, name in ranked]
