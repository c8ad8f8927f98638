"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def epoch_period_index(timestamp: str, period: timedelta) -> Column:
    """Return the number of periods from the Unix epoch to ``timestamp``, rounded down and negative before the epoch."""
    micros_expr = f"unix_micros({timestamp})"
    return F.expr(
        f"({micros_expr} - pmod({micros_expr}, {to_micros(period)})) DIV {to_micros(period)}"
    )


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(epoch_period_index(timestamp, DAY))


def truncate_to_utc_hour(timestamp: str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return F.timestamp_micros(epoch_period_index(timestamp, HOUR) * to_micros(HOUR))


def gap_exceeds(end: str, start: str, max_gap: timedelta) -> Column:
    """Return whether ``end`` is strictly more than ``max_gap`` after ``start``."""
    return F.expr(f"unix_micros({end}) - unix_micros({start}) > {to_micros(max_gap)}")
