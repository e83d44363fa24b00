"""Date arithmetic for dates, wall-clock times (timestamp_ntz) and instants (timestamp)."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25


def epoch() -> Column:
    """Return the Unix epoch as a timestamp_ntz."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a timestamp_ntz in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch())


def subtract_days(clock: Column, days: Column | int) -> Column:
    """Subtract days from a timestamp_ntz, preserving the time of day."""
    return clock - F.make_dt_interval(F.lit(days))


def date_label(clock: Column | str) -> Column:
    """Format a timestamp_ntz as YYYY-MM-DD."""
    return F.to_date(clock).cast("string")


def format_month(clock: Column | str) -> Column:
    """Format a timestamp_ntz as YYYY-MM, or 'undated' if null. Used to partition stored tables."""
    return F.coalesce(F.substring(date_label(clock), 1, 7), F.lit("undated"))


def week_start(clock: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp_ntz."""
    return F.trunc(F.to_date(clock), "week")


def month_start(clock: Column | str) -> Column:
    """Truncate a date or timestamp_ntz to the first day of its month."""
    return F.trunc(F.to_date(clock), "month")


def month_index(clock: Column | str) -> Column:
    """Return a sequential month number, for computing month differences and ranges."""
    return F.year(clock) * 12 + F.month(clock)


def seasonal_features(date_col: Column | str) -> dict[str, Column]:
    """Encode the day of year as `sin` and `cos` features for fitting annual seasonality."""
    angle = F.dayofyear(date_col) * (2 * math.pi) / DAYS_PER_YEAR
    return {"sin": F.sin(angle), "cos": F.cos(angle)}


def format_time_range(end: Column | str, days: Column | int) -> Column:
    """Format the `days` up to `end` as a 'start/end' request interval (UTC, second precision)."""

    def format_iso(clock: Column) -> Column:
        truncated = F.substring(clock.cast("string"), 1, 19)
        return F.concat(F.translate(truncated, " ", "T"), F.lit("Z"))

    end_utc = to_utc_ntz(end)
    return F.concat(
        format_iso(subtract_days(end_utc, days)), F.lit("/"), format_iso(end_utc)
    )
