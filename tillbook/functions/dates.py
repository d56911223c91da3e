"""Date expressions. Timestamps are interpreted in UTC regardless of the session time zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to its month, giving a cheap fixed-width key to group by before formatting."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number, for computing month differences that ignore the day."""
    return F.year(date_col) * 12 + F.month(date_col)


def in_months(date_col: str, month_starts: Sequence[int | None]) -> Column:
    """Check whether a date falls in any of the months, given as start dates in Unix epoch days.

    None matches null dates. Unlike a filter on ``month_start``, these range predicates let the scan
    skip files from other months.
    """
    if not month_starts:
        return F.lit(False)
    if mid := len(month_starts) // 2:
        return in_months(date_col, month_starts[:mid]) | in_months(
            date_col, month_starts[mid:]
        )
    if month_starts[0] is None:
        return F.col(date_col).isNull()
    first_day = F.date_from_unix_date(F.lit(month_starts[0]))
    return F.col(date_col).between(first_day, F.last_day(first_day))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def truncate_to_seconds(timestamp: datetime) -> datetime:
    """Truncate a timestamp to whole seconds. Naive datetimes are rejected as ambiguous."""
    if timestamp.utcoffset() is None:
        raise ValueError(f"{timestamp.isoformat()} needs a time zone.")
    return timestamp.replace(microsecond=0)
