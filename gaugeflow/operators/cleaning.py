"""Clean raw observations: cast types, drop null values, and join lookup labels.

Joins use exact, null-safe key equality. Nothing is deduplicated: a duplicate site, or a code with
two labels, fans out its observations. `audit_lookup_keys` reports the affected keys.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.evaluation import pushdown_barrier
from gaugeflow.functions.parsing import (
    to_iso_date,
    parse_clock_time,
    parse_instant,
    parse_number,
)
from gaugeflow.operators.joins import join_on
from gaugeflow.schemas import CLEANED_COLUMNS, SITE_DETAIL_COLUMNS, SITE_ID


@dataclass(frozen=True)
class Lookups:
    """Lookup tables for an observation's site, parameter and statistic ids."""

    sites: DataFrame
    parameters: DataFrame
    statistics: DataFrame


def with_iso_dates(raw: DataFrame, date_format: str | None) -> DataFrame:
    """Convert `time` to ISO where only `date_format` parses it, so casting doesn't yield null."""
    if date_format is None:
        return raw
    time = F.col("time")
    iso_date = F.when(parse_clock_time(time).isNull(), to_iso_date(time, date_format))
    return raw.withColumn("time", F.coalesce(iso_date, time))


def cast_observations(raw: DataFrame) -> DataFrame:
    """Parse `value`, `time` and `last_modified`, and drop `qualifier` if present."""
    parsed_columns = {
        "time": parse_clock_time(F.col("time")),
        "value": parse_number(F.col("value")),
        "last_modified": parse_instant(F.col("last_modified")),
    }
    return raw.withColumns(parsed_columns).drop("qualifier")


def filter_parsed(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where the given parsed columns are non-null, without parsing them twice."""
    for name in columns:
        df = df.withColumn(name, pushdown_barrier(F.col(name))).filter(
            f"{name} IS NOT NULL"
        )
    return df


def parse_measurements(raw: DataFrame) -> DataFrame:
    """Cast observations and drop null values. Zero is valid, since dry streams report it."""
    return filter_parsed(cast_observations(raw), "value")


def select_site_details(sites: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the site columns used to enrich observations, renaming `id` to `site_id`."""
    return sites.selectExpr("id AS site_id", *SITE_DETAIL_COLUMNS, *extra_columns)


def join_sites(df: DataFrame, sites: DataFrame, *extra_columns: str) -> DataFrame:
    """Left join the site details and any `extra_columns`, keeping rows with no matching site."""
    return df.join(
        select_site_details(sites, *extra_columns),
        F.expr(f"{SITE_ID} <=> site_id"),
        "left",
    )


def distinct_labels(lookup: DataFrame, label_column: str) -> DataFrame:
    """Return the distinct pairs of `id` and label. A code with two labels keeps both."""
    return lookup.select("id", label_column).distinct()


def join_parameter_names(df: DataFrame, parameters: DataFrame) -> DataFrame:
    return _join_label(df, parameters, "parameter_code", "parameter_name")


def join_statistic_descriptions(df: DataFrame, statistics: DataFrame) -> DataFrame:
    return _join_label(df, statistics, "statistic_id", "statistic_description")


def _join_label(
    df: DataFrame, lookup: DataFrame, key: str, label_column: str
) -> DataFrame:
    return join_on(
        df,
        distinct_labels(lookup, label_column).withColumnRenamed("id", key),
        [key],
        "left",
    )


def add_labels(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Join all three lookups to any DataFrame that has their join keys.

    Per-key aggregates fan out just as their source rows would, so reports aggregate first and
    join labels afterwards. Sites are joined last because only that table can be too large to
    broadcast: by then, any filter on a code's label has already reduced the row count.
    """
    with_parameters = join_parameter_names(df, lookups.parameters)
    return join_sites(
        join_statistic_descriptions(with_parameters, lookups.statistics), lookups.sites
    )


def clean_observations(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Build the cleaned dataset, keeping duplicates, older versions, null times and unknown sites.

    Labels are joined first, so rows rejected by a downstream filter on a label are never parsed.
    """
    return parse_measurements(add_labels(raw, lookups)).select(*CLEANED_COLUMNS)
