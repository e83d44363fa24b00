"""Strict parsers for string values from the service. Invalid input becomes null.

Spark's casts are too lenient on their own: they accept '12d', '0x1p3' and 'NaN' as numbers and
'2024' as a date. Values are therefore validated with a regex before casting.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.functions.dates import epoch
from gaugeflow.settings import require_date_format

_PADDING = r"[ \t\r\n]*+"
_NUMBER = r"[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity))"
_DATE = r"\d\d\d\d-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d:\d\d"
_FRACTION = r"(?:\.\d++)?"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"
_DATE_FIELDS = {
    "YYYY": "(?<year>[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "DD": "(?<day>[0-9]{2})",
}


def _anchor_with_padding(pattern: str) -> str:
    return rf"^{_PADDING}{pattern}{_PADDING}\z"


def parse_number(text: Column) -> Column:
    """Parse a decimal (optional sign and exponent) or infinity, normalizing -0.0 to 0.0."""
    return F.when(
        text.rlike(_anchor_with_padding(_NUMBER)), text.try_cast("double") + 0.0
    )


def parse_clock_time(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp_ntz, ignoring any UTC offset."""
    iso_pattern = _anchor_with_padding(f"({_DATE})(?:({_TIME}{_FRACTION}){_OFFSET}?)?")
    return (
        F.when(text.rlike(rf"^{_DATE}\z"), text)
        .when(text.rlike(iso_pattern), F.regexp_replace(text, iso_pattern, "$1$2"))
        .try_cast("timestamp_ntz")
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp, assuming UTC if it has no offset."""
    # Fast path: most values are whole seconds in UTC, and skipping Spark's time zone lookup
    # halves the cost of parsing them.
    is_plain_utc = text.rlike(rf"^{_DATE}{_TIME}(?:\+00:00|Z)\z")
    since_epoch = F.substring(text, 1, 19).try_cast("timestamp_ntz") - epoch()
    with_offset = F.when(
        text.rlike(_anchor_with_padding(f"{_DATE}{_TIME}{_FRACTION}{_OFFSET}")), text
    ).otherwise(F.concat(parse_clock_time(text).cast("string"), F.lit("Z")))
    return F.when(
        is_plain_utc, F.timestamp_seconds(since_epoch.cast("bigint"))
    ).otherwise(with_offset.try_cast("timestamp"))


def to_iso_date(text: Column, date_format: str) -> Column:
    """Convert a valid date in a format such as MM/DD/YYYY to YYYY-MM-DD, trimming whitespace."""
    require_date_format(date_format)
    parts = re.split(f"({'|'.join(_DATE_FIELDS)})", date_format)
    pattern = _anchor_with_padding(
        "".join(_DATE_FIELDS.get(part, re.escape(part)) for part in parts)
    )
    iso_date = F.regexp_replace(text, pattern, "${year}-${month}-${day}")
    return F.when(
        text.rlike(pattern) & parse_clock_time(iso_date).isNotNull(), iso_date
    )
