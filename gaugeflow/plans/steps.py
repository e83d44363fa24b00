"""Individual steps of the end-to-end pipeline, each runnable on its own against a data directory.

Use these to inspect intermediate results when a report value or chart point looks wrong. The
steps are listed in pipeline order.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow import codes
from gaugeflow.functions import dates, numbers, parsing, text
from gaugeflow.operators import (
    charts,
    cleaning,
    downloads,
    profiling,
    requests,
    sites,
    summary,
)
from gaugeflow.plans.charts import chart_rows
from gaugeflow.plans.cleaning import measured_observations, typed_observations
from gaugeflow.plans.reports import report_rows
from gaugeflow.schemas import SITE_DETAIL_COLUMNS, SITE_ID, SITE_NAME
from gaugeflow.settings import DEFAULT_AS_OF
from gaugeflow.sources import geojson
from gaugeflow.sources.tables import read_lookups, read_table


def _read_raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_values")


def _read_site_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitoring_locations")


# Request planning and ingestion


def extract_site_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the site ID used in requests from each listing."""
    return sites.identified_listings(_read_site_listings(spark, data_dir)).select(
        "list_position", "site_id"
    )


def distinct_ids_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate site IDs, keeping the first list position of each."""
    return requests.first_seen_ids(_read_site_listings(spark, data_dir))


def assign_batches(
    spark: SparkSession, data_dir: str, batch_size: int = codes.BATCH_SIZE
) -> DataFrame:
    """Assign each site to a request batch."""
    return requests.assign_batches(_read_site_listings(spark, data_dir), batch_size)


def requested_time_ranges(
    spark: SparkSession, data_dir: str, days: int = codes.TRAILING_DAYS
) -> DataFrame:
    """Return the time range of each logged request."""
    time_range = dates.format_time_range("run_at", days).alias("time_range")
    return read_table(spark, data_dir, "daily_responses").select(
        "response_id", time_range
    )


def filter_trailing_window(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = codes.TRAILING_DAYS,
) -> DataFrame:
    """Filter raw observations to the trailing window requested by a download."""
    return requests.trailing_window(
        _read_raw_observations(spark, data_dir), as_of, days
    )


def observations_at_listed_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw observations to the sites requested by a download."""
    site_ids = requests.first_seen_ids(_read_site_listings(spark, data_dir)).select(
        "site_id"
    )
    return requests.at_listed_sites(_read_raw_observations(spark, data_dir), site_ids)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the observations from all logged response pages, keeping duplicates."""
    return downloads.extract_observations(
        read_table(spark, data_dir, "daily_responses")
    )


def load_observations_and_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union downloaded observations and site listings, tagging each row with its `collection`."""
    parsed = geojson.parse_responses(
        read_table(spark, data_dir, "site_responses"), geojson.SITE_PROPERTIES_TYPE
    )
    listings = geojson.extract_sites(parsed).selectExpr(
        f"'{codes.SITES}' AS collection", "list_position.*", "id", *SITE_DETAIL_COLUMNS
    )
    observations = union_batches(spark, data_dir).selectExpr(
        f"'{codes.DAILY}' AS collection", "*"
    )
    return observations.unionByName(listings, allowMissingColumns=True)


# Cleaning


def project_site_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the site columns used to enrich observations."""
    return cleaning.select_site_details(_read_site_listings(spark, data_dir))


def _select_raw_and_parsed(raw: DataFrame, column: str, parser) -> DataFrame:
    return raw.select(
        "id", F.col(column).alias("text"), parser(F.col(column)).alias(column)
    )


def parse_observation_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed time of each observation."""
    return _select_raw_and_parsed(
        _read_raw_observations(spark, data_dir), "time", parsing.parse_clock_time
    )


def parse_modified_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed modification time of each observation."""
    return _select_raw_and_parsed(
        _read_raw_observations(spark, data_dir), "last_modified", parsing.parse_instant
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed value of each observation."""
    return _select_raw_and_parsed(
        _read_raw_observations(spark, data_dir), "value", parsing.parse_number
    )


def percent_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each site's observations that pass cleaning's null-value filter."""
    counts = profiling.value_counts(
        typed_observations(spark, data_dir), _read_site_listings(spark, data_dir)
    )
    return counts.select(
        SITE_ID, numbers.percent_of("numbers", "rows").alias("kept_pct")
    )


def join_parameter_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join observations with non-null values to all matching parameter names."""
    keys = measured_observations(spark, data_dir).select("id", "parameter_code")
    return cleaning.join_parameter_names(
        keys, read_table(spark, data_dir, "parameter_codes")
    )


def join_statistic_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join observations with non-null values to all matching statistic descriptions."""
    keys = measured_observations(spark, data_dir).select("id", "statistic_id")
    statistic_codes = read_table(spark, data_dir, "statistic_codes")
    return cleaning.join_statistic_descriptions(keys, statistic_codes)


# Reporting


def _compute_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = summary.measurement_totals(measured_observations(spark, data_dir))
    return summary.named_statistics(
        cleaning.add_labels(totals, read_lookups(spark, data_dir))
    )


def site_parameter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's count, min, max, mean and latest time, before rounding."""
    return _compute_statistics(spark, data_dir).drop("recent_value", "unit")


def latest_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value and unit of the row ranked most recent in each report group."""
    return _compute_statistics(spark, data_dir).select(
        *summary.REPORT_KEYS, "recent_value", "unit"
    )


def unrounded_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics and the most recent value, before rounding and renaming."""
    return _compute_statistics(spark, data_dir)


def rounded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value before and after the report's rounding to two decimal places."""
    rounded = numbers.round_half_even(F.col("value")).alias("rounded")
    return measured_observations(spark, data_dir).select("id", "value", rounded)


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamp with the date label used in the report and charts."""
    label = dates.date_label("time").alias("date_label")
    return typed_observations(spark, data_dir).select("id", "time", label)


def short_site_names(
    spark: SparkSession, data_dir: str, state_tag: str = codes.STATE_TAG
) -> DataFrame:
    """Return each listing's full name with the short name used in the report."""
    short_name = text.shorten_site_name(SITE_NAME, state_tag).alias("site")
    return _read_site_listings(spark, data_dir).select(
        "list_position", SITE_NAME, short_name
    )


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the report by full site name and parameter."""
    return summary.sort_report(report_rows(spark, data_dir))


def report_with_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted report with only the published columns, renamed for display."""
    return summary.with_headings(report_rows(spark, data_dir))


# Charts


def sites_for_parameter(
    spark: SparkSession, data_dir: str, parameter: str = codes.CHART_PARAMETERS[0]
) -> DataFrame:
    """Return the distinct names of the sites that report `parameter`."""
    return (
        chart_rows(spark, data_dir, (parameter, parameter)).select(SITE_NAME).distinct()
    )


def pick_first_site(
    spark: SparkSession,
    data_dir: str,
    parameters: tuple[str, str] = codes.CHART_PARAMETERS,
) -> DataFrame:
    """Return the default site for a single chart."""
    return charts.first_comparable_site(chart_rows(spark, data_dir, parameters))


def sort_series_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the rows of both chart parameters into plotting order."""
    return chart_rows(spark, data_dir).orderBy(
        SITE_NAME, "axis", F.asc_nulls_last("time"), "id"
    )


def first_unit_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit for each axis of each site's dual-axis chart."""
    return charts.series_units(chart_rows(spark, data_dir))
