"""Jobs that join, cast and clean the stored observations, and export the site list.

Timestamps are parsed as ISO 8601. `date_format` adds another accepted format, such as MM/DD/YYYY.
Observation CSVs are gzipped unless `compress` is False. Rows are materialized before writing, so a
site list too large to broadcast is joined only once for both the file and the returned DataFrame.
That join sorts the observations, so tasks are kept small enough to avoid spilling.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import cleaning
from gaugeflow.schemas import SITE_PROPERTIES, SITE_SCHEMA
from gaugeflow.sources.csv_files import blanks_as_missing, read_csv, write_csv
from gaugeflow.sources.folders import materialize, resolve_output_folder
from gaugeflow.sources.tables import read_lookups, read_table, size_session_for_input


def _save_cleaned_dataset(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    compress: bool,
    store_result: bool = True,
) -> DataFrame:
    result_df = materialize(df, codec="zstd") if store_result else df
    write_csv(
        result_df, resolve_output_folder(df.sparkSession, output_dir) / name, compress
    )
    return result_df


def typed_observations(
    spark: SparkSession, data_dir: str, date_format: str | None = None
) -> DataFrame:
    """Return all observations with the value cast to a number and both time columns to timestamps."""
    raw_df = cleaning.with_iso_dates(
        read_table(spark, data_dir, "daily_values"), date_format
    )
    return cleaning.cast_observations(raw_df)


def measured_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed observations that have a non-null value."""
    return cleaning.parse_measurements(read_table(spark, data_dir, "daily_values"))


def cleaned_rows(
    spark: SparkSession, data_dir: str, date_format: str | None = None
) -> DataFrame:
    """Return the cleaned dataset without writing it."""
    raw_df = cleaning.with_iso_dates(
        read_table(spark, data_dir, "daily_values"), date_format
    )
    return cleaning.clean_observations(raw_df, read_lookups(spark, data_dir))


def clean_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_format: str | None = None,
    compress: bool = True,
    store_result: bool = True,
) -> DataFrame:
    """Build the cleaned dataset and write it to `cleaned` as CSV.

    Set `store_result` to False if only the file is needed. This skips materialization, so any
    action on the returned DataFrame recomputes it.
    """
    spark = size_session_for_input(spark, data_dir)
    cleaned_df = cleaned_rows(spark, data_dir, date_format)
    return _save_cleaned_dataset(
        cleaned_df, output_dir, "cleaned", compress, store_result
    )


def join_observations_sites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compress: bool = True,
) -> DataFrame:
    """Join site attributes to every raw observation and write the result to `joined` as CSV."""
    spark = size_session_for_input(spark, data_dir)
    raw_df = read_table(spark, data_dir, "daily_values")
    sites_df = read_table(spark, data_dir, "monitoring_locations")
    return _save_cleaned_dataset(
        cleaning.join_sites(raw_df, sites_df), output_dir, "joined", compress
    )


def export_sites_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all site properties to `sites` as CSV, then read the output back and return it."""
    sites_df = read_table(spark, data_dir, "monitoring_locations").select(
        *SITE_PROPERTIES
    )
    path = resolve_output_folder(spark, output_dir) / "sites"
    write_csv(blanks_as_missing(sites_df), path)
    return read_csv(spark, path, SITE_SCHEMA)
