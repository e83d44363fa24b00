"""Jobs that analyze daily discharge and water temperature per site."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import site_days
from gaugeflow.operators.covariation import find_correlated_groups
from gaugeflow.plans.cleaning import typed_observations
from gaugeflow.sources.folders import resolve_output_folder, write_table
from gaugeflow.sources.tables import read_table, size_session_for_input


def site_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discharge and temperature per site and day without writing them."""
    spark = size_session_for_input(spark, data_dir)
    return site_days.site_days(typed_observations(spark, data_dir))


def site_daily_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an analysis-ready table with one row per site and day and write it to `site_days`."""
    site_days_df = site_day_rows(spark, data_dir)
    return write_table(
        site_days_df, resolve_output_folder(spark, output_dir) / "site_days"
    )


def nearest_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each day's discharge to the nearest temperature, allowing a gap of a few days."""
    return site_days.nearest_temperatures(site_day_rows(spark, data_dir))


def discharge_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each site's discharge with its temperature up to a week later."""
    return site_days.lagged_correlations(site_day_rows(spark, data_dir))


def temperature_discharge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress temperature on discharge for each site, controlling for seasonality."""
    return site_days.fit_temperature_models(site_day_rows(spark, data_dir))


def water_year_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearbook statistics (mean, peak and seven-day low flow) per site and water year."""
    return site_days.summarize_water_years(site_day_rows(spark, data_dir))


def baseflow_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate baseflow from storm runoff in each day's discharge."""
    return site_days.separate_baseflow(site_day_rows(spark, data_dir))


def covarying_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each county's gauges by correlated discharge to identify possible substitutes."""
    sites_df = read_table(spark, data_dir, "monitoring_locations")
    return find_correlated_groups(site_day_rows(spark, data_dir), sites_df)
