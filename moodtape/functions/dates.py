"""Date and timestamp expressions that are independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
EXCHANGE_ZONE = "America/New_York"
EXCHANGE_CLOSING_HOUR = 16

_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r" \d{2}:\d{2}:\d{2}"
_OFFSET = r"[+-]\d{2}:\d{2}"


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def to_year_month(day: Column | str) -> Column:
    """Convert a date to a YYYYMM integer."""
    return F.year(day) * 100 + F.month(day)


def to_session_date(
    timestamp: Column | str,
    tz: str = EXCHANGE_ZONE,
    closing_hour: int = EXCHANGE_CLOSING_HOUR,
) -> Column:
    """Return the date of the next market close, treating every calendar day as a trading day."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, tz))
    return to_utc_date(F.timestamp_seconds(local_seconds + (24 - closing_hour) * 3600))


def parse_day(text: Column) -> Column:
    """Parse a YYYY-MM-DD date; return null for any other input."""
    return F.when(text.rlike(rf"\A{_DAY}\z"), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' as a UTC timestamp; return null for any other input."""
    timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(rf"\A{_DAY}{_TIME}\z"), timestamp)


def parse_utc_day(text: Column) -> Column:
    """Parse a date, or a datetime with an optional offset, into a UTC date."""
    with_offset = F.when(
        text.rlike(rf"\A{_DAY}{_TIME}{_OFFSET}\z"), text.try_cast("timestamp")
    )
    return F.coalesce(
        parse_day(text), to_utc_date(F.coalesce(with_offset, parse_utc_time(text)))
    )


def parse_instant(text: Column) -> Column:
    """Parse epoch seconds or an ISO timestamp, assuming UTC when no offset is given."""
    epoch_ts = F.timestamp_seconds(text.try_cast("decimal(17, 6)"))
    with_tz = F.when(text.rlike(rf"(Z|{_OFFSET})\z"), text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    return F.when(text.rlike(r"\A[\d.]+\z"), epoch_ts).otherwise(
        with_tz.try_cast("timestamp")
    )
