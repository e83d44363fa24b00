"""Configuration and validation for a full pipeline run."""

import re
from dataclasses import dataclass, fields
from datetime import UTC, datetime

from gaugeflow import codes

# Jobs over stored tables don't read the wall clock, so reruns are deterministic.
# The default as-of date is the last day of the 2024 water year.
DEFAULT_AS_OF = datetime(2024, 9, 30, tzinfo=UTC)


class SettingsError(ValueError):
    """A setting is missing or invalid."""


def require(condition: bool, name: str, expected: str, value) -> None:
    if not condition:
        raise SettingsError(f"Setting '{name}' must be {expected}, not {value!r}")


def require_positive_int(name: str, value) -> None:
    require(type(value) is int and value > 0, name, "a positive whole number", value)


def require_date_format(value) -> None:
    tokens = re.findall("YYYY|MM|DD", value) if isinstance(value, str) else []
    is_valid = sorted(tokens) == ["DD", "MM", "YYYY"]
    require(is_valid, "date_format", "a text with YYYY, MM and DD once each", value)


@dataclass(frozen=True)
class DownloadSettings:
    """Download settings: a lookback of `days` up to `as_of`, with `batch_size` sites per batch."""

    as_of: datetime = DEFAULT_AS_OF
    days: int = codes.TRAILING_DAYS
    batch_size: int = codes.BATCH_SIZE

    def __post_init__(self):
        is_tz_aware = (
            isinstance(self.as_of, datetime) and self.as_of.utcoffset() is not None
        )
        require(is_tz_aware, "as_of", "a date and time with a time zone", self.as_of)
        require_positive_int("days", self.days)
        require_positive_int("batch_size", self.batch_size)


@dataclass(frozen=True, kw_only=True)
class RunSettings(DownloadSettings):
    """Settings for a full pipeline run, validated before any data is fetched or written.

    Attributes:
        output_dir: Folder for all outputs and for collections cached between runs.
        refresh_sites: Fetch the site list even if a cached copy exists.
        refresh_parameter_codes: Fetch the parameter codes even if a cached copy exists.
        refresh_statistic_codes: Fetch the statistic codes even if a cached copy exists.
        chart_parameters: Parameter names for the charts' primary and secondary axes.
        state_tag: Text to strip from site names in the report.
        all_properties: Include a column for every source property, not just the known ones, in
            the CSVs of downloaded observations and sites. This shuffles all of their values.
        date_format: Additional date format, such as DD.MM.YYYY, that cleaning accepts alongside
            ISO 8601. The raw and processed outputs preserve the original text.
        compress: Gzip the text files that hold every observation: the raw daily values and the
            CSVs `observations`, `joined` and `cleaned`.
    """

    output_dir: str | None = None
    refresh_sites: bool = False
    refresh_parameter_codes: bool = False
    refresh_statistic_codes: bool = False
    chart_parameters: tuple[str, str] = codes.CHART_PARAMETERS
    state_tag: str = codes.STATE_TAG
    all_properties: bool = False
    date_format: str | None = None
    compress: bool = True

    def __post_init__(self):
        super().__post_init__()
        require(bool(self.output_dir), "output_dir", "a folder", self.output_dir)
        for name in (field.name for field in fields(self) if field.type is bool):
            value = getattr(self, name)
            require(isinstance(value, bool), name, "true or false", value)
        names = self.chart_parameters
        is_pair = (
            isinstance(names, (tuple, list))
            and len(names) == 2
            and names[0] != names[1]
        )
        require(
            is_pair and all(name and isinstance(name, str) for name in names),
            "chart_parameters",
            "two different parameter names",
            names,
        )
        require(isinstance(self.state_tag, str), "state_tag", "text", self.state_tag)
        if self.date_format is not None:
            require_date_format(self.date_format)
