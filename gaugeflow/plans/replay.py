"""Jobs that replay the configured download runs against recorded service traffic."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators.traffic import Recording
from gaugeflow.sources.folders import resolve_output_folder, write_table
from gaugeflow.sources.tables import read_table


def _load_recording(spark: SparkSession, data_dir: str) -> Recording:
    traffic_df = read_table(spark, data_dir, "service_traffic")
    return Recording(traffic_df, read_table(spark, data_dir, "download_settings"))


def replay_site_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each run's paginated site list. An incomplete list yields no rows."""
    recording = _load_recording(spark, data_dir)
    return recording.sites(recording.lookup_pages())


def replay_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay each run's site and code lookups, then its daily values. Failed runs yield no rows.

    Each run's outcome and the request it ended on are written to `download_outcomes`.
    """
    recording = _load_recording(spark, data_dir)
    lookup_pages_df = recording.lookup_pages()
    daily_pages_df = recording.daily_pages(lookup_pages_df)
    outcomes_df = recording.outcomes(lookup_pages_df.union(daily_pages_df))
    write_table(
        outcomes_df, resolve_output_folder(spark, output_dir) / "download_outcomes"
    )
    return recording.observations(daily_pages_df)
