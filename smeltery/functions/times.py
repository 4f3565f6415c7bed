"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.functions.columns import ColumnOrName, column

_SECONDS_PER_DAY = 86_400


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def is_before(timestamp: ColumnOrName, cutoff: date | datetime) -> Column:
    """Check whether a timestamp precedes `cutoff`. Dates mean midnight; naive values mean UTC."""
    if not isinstance(cutoff, datetime):
        cutoff = datetime.combine(cutoff, time.min)
    return column(timestamp) < (cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC))


def utc_today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()
