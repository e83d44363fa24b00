"""Jobs that resolve revisions and merge downloads into stored tables.

A merge initializes its target table from the stored observations only if the table does not exist
in `output_dir`. Later runs are incremental and rewrite only the affected monthly partitions.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.codes import TRAILING_DAYS
from gaugeflow.functions.dates import subtract_days, format_month, to_utc_ntz
from gaugeflow.operators import downloads, revisions
from gaugeflow.operators.cleaning import cast_observations
from gaugeflow.operators.requests import in_trailing_days
from gaugeflow.plans.cleaning import typed_observations
from gaugeflow.schemas import SERIES_ID, SITE_ID
from gaugeflow.session import run_concurrently
from gaugeflow.sources import geojson
from gaugeflow.sources.folders import (
    Folder,
    materialize,
    resolve_output_folder,
    write_table,
)
from gaugeflow.sources.readings_table import ReadingsTable
from gaugeflow.sources.stored import StoredTable
from gaugeflow.sources.tables import read_table, size_session_for_input

# Default as-of timestamp for `readings_as_of`.
WATER_YEAR_START = datetime(2023, 10, 1, tzinfo=UTC)


def current_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version for each series and day to `current_readings`."""
    spark = size_session_for_input(spark, data_dir)
    readings = revisions.current_readings(typed_observations(spark, data_dir))
    return write_table(
        readings, resolve_output_folder(spark, output_dir) / "current_readings"
    )


def reading_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all versions with validity intervals to `reading_history` for historical reporting."""
    history = revisions.reading_history(typed_observations(spark, data_dir))
    return write_table(
        history, resolve_output_folder(spark, output_dir) / "reading_history"
    )


def readings_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = WATER_YEAR_START
) -> DataFrame:
    """Return a point-in-time snapshot of the readings as published at `as_of`."""
    spark = size_session_for_input(spark, data_dir)
    known_versions = revisions.versions_as_of(
        typed_observations(spark, data_dir), as_of
    )
    return revisions.current_readings(known_versions)


def approval_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize changes to provisional values and time to approval per site and parameter."""
    return revisions.approval_revisions(typed_observations(spark, data_dir))


def _prepare_readings_merge(
    spark: SparkSession, data_dir: str, output: Folder
) -> tuple[ReadingsTable, DataFrame]:
    """Return the `readings` table and the downloaded versions to merge into it.

    Downloaded rows without a reading key are quarantined in `unplaceable_observations`.
    """
    table = ReadingsTable(spark, output / "readings")

    def initialize_table() -> None:
        if not table.exists():
            table.upsert(
                revisions.reading_versions(typed_observations(spark, data_dir))
            )

    def ingest_downloads() -> DataFrame:
        responses = read_table(spark, data_dir, "daily_responses")
        raw = materialize(downloads.extract_observations(responses))
        write_table(
            revisions.unkeyed_observations(raw), output / "unplaceable_observations"
        )
        return revisions.reading_versions(cast_observations(raw))

    _, incoming = run_concurrently(spark, initialize_table, ingest_downloads)
    return table, incoming


def upsert_downloaded_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all downloads into `readings` and return the table with each row's merge action."""
    spark = size_session_for_input(spark, data_dir)
    table, incoming = _prepare_readings_merge(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    table.upsert(incoming, downloads.DELIVERY_ORDER)
    return table.with_last_actions()


def refresh_changed_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all downloads, refresh the affected `monthly_summaries`, and return the changes.

    The summaries track the last processed version of the readings table, so the next run recovers
    from a failure between the upsert and the refresh.
    """
    spark = size_session_for_input(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    readings, incoming = _prepare_readings_merge(spark, data_dir, output)
    summaries = StoredTable(spark, output / "monthly_summaries", format_month("month"))
    initial = revisions.monthly_summaries(readings.read(), readings.version)
    summaries.create_if_absent(initial.drop("changed_readings"), readings.version)

    readings.upsert(incoming, downloads.DELIVERY_ORDER)
    months = readings.parts_changed_since(summaries.progress)
    recomputed = revisions.monthly_summaries(readings.read(months), summaries.progress)
    updated = materialize(recomputed.filter("changed_readings > 0"))
    join_keys = [SERIES_ID, "month"]
    existing = summaries.read(months)
    unchanged = existing.join(updated, join_keys, "left_anti")
    summaries.replace(
        unchanged.union(updated.select(*existing.columns)), months, readings.version
    )

    old_stats = existing.selectExpr(
        *join_keys, "value_count AS old_count", "mean_value AS old_mean"
    )
    return updated.join(old_stats, join_keys, "left").selectExpr(
        *join_keys,
        "changed_readings",
        "coalesce(old_count, 0) AS old_count",
        "old_mean",
        "value_count AS new_count",
        "mean_value AS new_mean",
        "min_value AS new_min",
        "max_value AS new_max",
    )


def overwrite_trailing_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """Overwrite the trailing window of `observation_archive` with the latest download.

    Only series from fully downloaded batches are replaced, so a failed download cannot cause
    data loss.
    """
    path = resolve_output_folder(spark, output_dir) / "observation_archive"
    table = StoredTable(spark, path, format_month("time"))
    history = typed_observations(spark, data_dir).withColumn("origin", F.lit("stored"))
    responses = read_table(spark, data_dir, "daily_responses")
    run_at = downloads.latest_run_time(responses)
    latest_run = responses.filter(F.col("run_at") == run_at)
    _, parsed = run_concurrently(
        spark,
        lambda: table.create_if_absent(history),
        lambda: materialize(
            geojson.parse_responses(latest_run, geojson.OBSERVATION_PROPERTIES_TYPE)
        ),
    )

    window_end = to_utc_ntz("run_at")
    window_days = F.explode(
        F.sequence(subtract_days(window_end, days), window_end)
    ).alias("time")
    months = table.parts_of(parsed.select("run_at").distinct().select(window_days))
    incoming = downloads.complete_batch_observations(parsed, days).withColumn(
        "origin", F.lit("downloaded")
    )
    in_window = in_trailing_days(F.col("time"), run_at, days)
    updated = downloads.replace_window(
        table.read(months), materialize(incoming.select(*history.columns)), in_window
    )
    table.replace(updated, months)
    return table.read().select(
        "id",
        SERIES_ID,
        SITE_ID,
        "parameter_code",
        "time",
        "value",
        "last_modified",
        "origin",
    )
