"""Jobs that aggregate the observations by site, by region and across the whole network."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.codes import STATE_TAG
from gaugeflow.operators import regions, site_statistics, sketches, summary
from gaugeflow.plans.cleaning import (
    cleaned_rows,
    measured_observations,
    typed_observations,
)
from gaugeflow.sources.csv_files import write_csv
from gaugeflow.sources.folders import materialize, resolve_output_folder
from gaugeflow.sources.tables import read_lookups, read_table, size_session_for_input


def report_rows(
    spark: SparkSession, data_dir: str, state_tag: str = STATE_TAG
) -> DataFrame:
    """Build the rows of the main report without sorting or writing them."""
    totals_df = summary.measurement_totals(measured_observations(spark, data_dir))
    return summary.report_from_totals(
        totals_df, read_lookups(spark, data_dir), state_tag
    )


def site_summary_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_tag: str = STATE_TAG,
) -> DataFrame:
    """Build the main report: count, min, max, mean and latest value per site and parameter.

    The report is also written to the `report` CSV, sorted and with human-readable headers.
    """
    report_df = materialize(report_rows(spark, data_dir, state_tag))
    write_csv(
        summary.with_headings(report_df),
        resolve_output_folder(spark, output_dir) / "report",
    )
    return summary.sort_report(report_df)


def report_totals(
    spark: SparkSession, data_dir: str, state_tag: str = STATE_TAG
) -> DataFrame:
    """Return the site, parameter and observation counts for the main report's footer."""
    return summary.report_totals(report_rows(spark, data_dir, state_tag))


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each parameter's statistics by county, by state and overall."""
    measurements_df = measured_observations(spark, data_dir)
    return regions.regional_rollup(measurements_df, read_lookups(spark, data_dir))


def selection_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for all analysis requests (county, parameters and period) in one batch."""
    requests_df = read_table(spark, data_dir, "analysis_requests")
    return regions.compute_selection_stats(requests_df, cleaned_rows(spark, data_dir))


def latest_site_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's latest daily mean with its recent and full history."""
    spark = size_session_for_input(spark, data_dir)
    return site_statistics.latest_readings(typed_observations(spark, data_dir))


def monthly_site_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly statistics per site and parameter, with a year-over-year comparison."""
    spark = size_session_for_input(spark, data_dir)
    return site_statistics.monthly_statistics(typed_observations(spark, data_dir))


def site_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of daily means per site (for discharge, a flow-duration table)."""
    spark = size_session_for_input(spark, data_dir)
    return site_statistics.value_percentiles(typed_observations(spark, data_dir))


def approx_active_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct site, series and record counts per parameter, by month and overall."""
    return sketches.approx_distinct_counts(typed_observations(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each parameter's quantiles by calendar month, for use as seasonal thresholds."""
    return sketches.seasonal_quantiles(typed_observations(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw value strings too frequent to be measurements, such as a data logger's default."""
    return sketches.frequent_values(read_table(spark, data_dir, "daily_values"))
