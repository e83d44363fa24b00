"""Jobs that prepare datasets for charts comparing two parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.codes import CHART_PARAMETERS
from gaugeflow.operators import charts
from gaugeflow.operators.cleaning import clean_observations
from gaugeflow.operators.joins import build_pushdown_filter
from gaugeflow.plans.cleaning import cleaned_rows
from gaugeflow.schemas import SITE_ID
from gaugeflow.sources.folders import materialize, resolve_output_folder, write_table
from gaugeflow.sources.tables import read_lookups, read_table, size_session_for_input

Parameters = tuple[str, str]


def chart_rows(
    spark: SparkSession,
    data_dir: str,
    parameters: Parameters = CHART_PARAMETERS,
    site: str | None = None,
) -> DataFrame:
    """Return cleaned rows for the two chart parameters at named sites, labelled by axis.

    Names are resolved to codes and IDs first, so the filter can be pushed down to the scan.
    """
    lookups = read_lookups(spark, data_dir)
    parameters_df = lookups.parameters.filter(F.col("parameter_name").isin(*parameters))
    predicate = build_pushdown_filter("parameter_code", parameters_df.select("id"))
    if site is not None:
        predicate &= build_pushdown_filter(
            SITE_ID, charts.at_site(lookups.sites, site).select("id")
        )
    raw_df = read_table(spark, data_dir, "daily_values").filter(predicate)
    chart_df = charts.on_axes(clean_observations(raw_df, lookups), parameters)
    return chart_df if site is None else charts.at_site(chart_df, site)


def sites_with_both_parameters(
    spark: SparkSession, data_dir: str, parameters: Parameters = CHART_PARAMETERS
) -> DataFrame:
    """Return the sites that have both parameters, with the number of overlapping days.

    Row counts are reported as `primary_rows` and `secondary_rows`, or as `discharge_rows` and
    `temperature_rows` for the default parameters.
    """
    sites_df = charts.comparable_sites(chart_rows(spark, data_dir, parameters))
    if tuple(parameters) != CHART_PARAMETERS:
        return sites_df
    return sites_df.withColumnsRenamed(
        {"primary_rows": "discharge_rows", "secondary_rows": "temperature_rows"}
    )


def chartable_parameter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each site's parameter pairs, with counts of overlapping days and scatter points."""
    spark = size_session_for_input(spark, data_dir)
    return charts.parameter_pairs(cleaned_rows(spark, data_dir))


def dual_series_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameters: Parameters = CHART_PARAMETERS,
) -> DataFrame:
    """Build dual-axis time series for sites with both parameters and write to `dual_series`."""
    series_df = charts.dual_series(materialize(chart_rows(spark, data_dir, parameters)))
    path = resolve_output_folder(spark, output_dir) / "dual_series"
    return write_table(charts.in_drawing_order(series_df), path)


def single_site_series(
    spark: SparkSession,
    data_dir: str,
    site: str | None = None,
    parameters: Parameters = CHART_PARAMETERS,
) -> DataFrame:
    """Return the dual-axis series for `site`, defaulting to the first site with both parameters."""
    chart_df = materialize(chart_rows(spark, data_dir, parameters, site))
    if site is None:
        first_site_row = charts.first_comparable_site(chart_df).first()
        chart_df = charts.at_site(
            chart_df, first_site_row[0] if first_site_row else None
        )
    return charts.dual_series(chart_df)


def chart_series_downsample(
    spark: SparkSession, data_dir: str, parameters: Parameters = CHART_PARAMETERS
) -> DataFrame:
    """Downsample the dual-axis series to each week's first, last, minimum and maximum points."""
    chart_df = materialize(chart_rows(spark, data_dir, parameters))
    return charts.downsample_weekly(charts.dual_series(chart_df))


def scatter_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameters: Parameters = CHART_PARAMETERS,
    site: str | None = None,
) -> DataFrame:
    """Join the two parameters on site and time, for one or all sites, and write to `scatter`."""
    pairs_df = charts.scatter_pairs(
        materialize(chart_rows(spark, data_dir, parameters, site))
    )
    return write_table(pairs_df, resolve_output_folder(spark, output_dir) / "scatter")


def sample_scatter_points(
    spark: SparkSession,
    data_dir: str,
    count: int = 100,
    seed: int = 0,
    parameters: Parameters = CHART_PARAMETERS,
) -> DataFrame:
    """Return an unbiased, reproducible sample of each site's scatter points for plotting."""
    spark = size_session_for_input(spark, data_dir)
    return charts.sample_pairs(
        materialize(chart_rows(spark, data_dir, parameters)), count, seed
    )
