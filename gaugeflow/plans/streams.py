"""Streaming jobs that process all available input and return their output table.

When rerun with the same `output_dir`, a job resumes from its checkpoint and reads only new
files. To run continuously, call `start` on the same stream instead of `catch_up`.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.schemas import READING_COLUMNS
from gaugeflow.sources.folders import resolve_output_folder
from gaugeflow.sources.tables import read_lookups, size_session_for_input, stream_table
from gaugeflow.streaming import observations, responses


def _read_observation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "daily_values")


def stream_ingest_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest downloaded records, deduplicating across overlapping downloads."""
    folder = resolve_output_folder(spark, output_dir) / "live_records"
    response_stream = stream_table(spark, data_dir, "daily_responses")
    responses.build_rejects_stream(response_stream, folder).catch_up()
    records = responses.build_records_stream(response_stream, folder).catch_up()
    return records.select(*responses.RECORD_COLUMNS, "first_response_id", "deliveries")


def stream_clean_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate observations as they arrive."""
    spark = size_session_for_input(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir) / "live_cleaned"
    lookups = read_lookups(spark, data_dir)
    return observations.build_cleaning_stream(
        _read_observation_stream(spark, data_dir), lookups, folder
    ).catch_up()


def stream_site_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the site summary report incrementally, without rereading old observations."""
    folder = resolve_output_folder(spark, output_dir) / "live_report"
    lookups = read_lookups(spark, data_dir)
    return observations.build_report_stream(
        _read_observation_stream(spark, data_dir), lookups, folder
    ).catch_up()


def stream_current_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest version of each reading, even when versions arrive out of order."""
    spark = size_session_for_input(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir) / "live_readings"
    stream = observations.build_readings_stream(
        _read_observation_stream(spark, data_dir), folder
    )
    return stream.catch_up().select(*READING_COLUMNS)


def stream_weekly_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain weekly counts of missing, zero and late values for each site."""
    folder = resolve_output_folder(spark, output_dir) / "live_quality"
    return observations.build_weekly_quality_stream(
        _read_observation_stream(spark, data_dir), folder
    ).catch_up()


def stream_parameter_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit discharge and temperature pairs for a live scatter chart once both values arrive."""
    spark = size_session_for_input(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir) / "live_pairs"
    return observations.build_pairs_stream(
        _read_observation_stream(spark, data_dir), folder
    ).catch_up()


def stream_dry_spell_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track ongoing zero-flow spells and their start dates, handling late and revised readings."""
    spark = size_session_for_input(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir) / "live_dry_status"
    return observations.build_dry_status_stream(
        _read_observation_stream(spark, data_dir), folder
    ).catch_up()
