"""Streaming jobs over raw observations. Each stores its tables and checkpoint in one folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow import codes
from gaugeflow.functions.dates import format_month, to_utc_ntz, week_start
from gaugeflow.functions.numbers import is_finite
from gaugeflow.operators.cleaning import (
    Lookups,
    add_labels,
    filter_parsed,
    parse_measurements,
    cast_observations,
)
from gaugeflow.operators.joins import skew_join
from gaugeflow.operators.ordering import repartition_and_aggregate
from gaugeflow.operators.revisions import reading_versions
from gaugeflow.operators.series import dry_status, monthly_dry_status
from gaugeflow.operators.summary import (
    measurement_totals,
    merge_totals,
    report_from_totals,
)
from gaugeflow.schemas import (
    CLEANED_COLUMNS,
    LOOKUP_KEYS,
    READING_COLUMNS,
    SERIES_ID,
    SITE_ID,
)
from gaugeflow.sources.folders import ScratchSpace
from gaugeflow.sources.readings_table import ReadingsTable
from gaugeflow.sources.stored import StoredTable
from gaugeflow.streaming.feed import StreamingJob, cached

# An observation is late if it was last modified more than this long after its event time.
LATE_AFTER_HOURS = 168


def _deduplicate_new_records(records: DataFrame, table: StoredTable) -> DataFrame:
    """Deduplicate records and drop those whose id is already in the month-partitioned table.

    Duplicates share an event time, so only the batch's month partitions are scanned. Unlike
    streaming `dropDuplicates`, this needs no separate state store of all ids. The stored ids are
    never broadcast, since they take far more memory than their file sizes suggest.
    """
    distinct_df = repartition_and_aggregate(
        records, [SITE_ID], lambda df: df.distinct()
    )
    if not table.exists():
        return distinct_df
    return distinct_df.join(
        table.read(table.parts_of(records)).hint("merge"), "id", "left_anti"
    )


def build_cleaning_stream(
    raw: DataFrame, lookups: Lookups, folder: str
) -> StreamingJob:
    """Append each record's cleaned rows exactly once, however late a duplicate arrives."""
    sort_columns = [*LOOKUP_KEYS, "time"]
    table = StoredTable(
        raw.sparkSession, f"{folder}/cleaned", format_month("time"), sort_columns
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = add_labels(
            _deduplicate_new_records(batch_df, table), lookups
        ).select(*CLEANED_COLUMNS)
        table.append(cleaned_df, batch_id)

    return StreamingJob(
        parse_measurements(raw).drop(SERIES_ID),
        append_batch,
        table,
        f"{folder}/checkpoint",
    )


def build_report_stream(raw: DataFrame, lookups: Lookups, folder: str) -> StreamingJob:
    """Merge each batch into the running totals per site and codes, then rebuild the report."""
    totals_table = StoredTable(raw.sparkSession, f"{folder}/totals")
    report_table = StoredTable(raw.sparkSession, f"{folder}/report")

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = measurement_totals(batch_df)
        totals_table.create_if_absent(batch_totals, batch_id)
        if not totals_table.has_reached(batch_id):
            totals_table.replace(
                merge_totals(totals_table.read().unionByName(batch_totals)),
                progress=batch_id,
            )
        report_table.replace(
            report_from_totals(totals_table.read(), lookups), progress=batch_id
        )

    measurements = parse_measurements(raw).select(
        *LOOKUP_KEYS, "id", "time", "value", "unit_of_measure"
    )
    return StreamingJob(
        measurements, update_report, report_table, f"{folder}/checkpoint"
    )


def _versions(raw: DataFrame) -> DataFrame:
    return reading_versions(cast_observations(raw)).select(*READING_COLUMNS)


def build_readings_stream(raw: DataFrame, folder: str) -> StreamingJob:
    """Upsert the latest version of each reading, ignoring older versions that arrive late."""
    table = ReadingsTable(raw.sparkSession, f"{folder}/readings")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, progress=batch_id)

    return StreamingJob(_versions(raw), upsert_batch, table, f"{folder}/checkpoint")


def build_dry_status_stream(raw: DataFrame, folder: str) -> StreamingJob:
    """Maintain the dry status of each discharge series.

    A late reading can merge two dry spells and a revision can split one, so status is stored per
    series and month. Each batch recomputes only the affected months, then aggregates the monthly
    statuses into one per series without scanning readings from other months.
    """
    readings_table = ReadingsTable(raw.sparkSession, f"{folder}/readings")
    monthly_table = StoredTable(
        raw.sparkSession, f"{folder}/monthly_status", format_month("month")
    )
    status_table = StoredTable(raw.sparkSession, f"{folder}/status")

    def update_status(batch_df: DataFrame, batch_id: int) -> None:
        readings_table.upsert(batch_df)
        months = readings_table.parts_changed_since(monthly_table.progress)
        finite_readings = readings_table.read(months).filter(is_finite("value"))
        monthly_table.replace(
            monthly_dry_status(finite_readings), months, readings_table.version
        )
        if not status_table.exists():
            status_table.replace(dry_status(monthly_table.read()), progress=batch_id)
            return
        affected_series = batch_df.select(SERIES_ID).distinct()
        updated_df = dry_status(
            monthly_table.read().join(affected_series, SERIES_ID, "left_semi")
        )
        unchanged_df = status_table.read().join(affected_series, SERIES_ID, "left_anti")
        status_table.replace(unchanged_df.unionByName(updated_df), progress=batch_id)

    return StreamingJob(
        _versions(raw), update_status, status_table, f"{folder}/checkpoint"
    )


def build_weekly_quality_stream(raw: DataFrame, folder: str) -> StreamingJob:
    """Count missing, zero and late rows per site and event-time week."""
    keys = [SITE_ID, "week_start"]
    table = StoredTable(
        raw.sparkSession, f"{folder}/weekly_quality", format_month("week_start")
    )
    deadline = F.expr(f"time + INTERVAL {LATE_AFTER_HOURS} HOURS")
    counts = (
        filter_parsed(cast_observations(raw), "time")
        .filter(f"{SITE_ID} IS NOT NULL")
        .groupBy(SITE_ID, week_start("time").alias("week_start"))
        .agg(
            F.expr("count(*) AS total_rows"),
            F.expr("count_if(value IS NULL) AS missing_values"),
            F.expr("count_if(value = 0) AS zero_values"),
            F.count_if(to_utc_ntz("last_modified") > deadline).alias("late_rows"),
        )
        .withColumn("missing_share", F.expr("missing_values / total_rows"))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.exists():
            table.replace(batch_df, progress=batch_id)
            return
        with cached(batch_df):
            months = table.parts_of(batch_df)
            unchanged_df = table.read(months).join(batch_df, keys, "left_anti")
            table.replace(unchanged_df.unionByName(batch_df), months, batch_id)

    return StreamingJob(counts, upsert_batch, table, f"{folder}/checkpoint", "update")


def build_pairs_stream(raw: DataFrame, folder: str) -> StreamingJob:
    """Append each discharge-temperature pair once both of its records have arrived.

    Records are buffered in a month-partitioned table rather than in stream-stream join state,
    because that join cannot distribute the pairs of a single (site, time) key across tasks.
    """
    records_table = StoredTable(
        raw.sparkSession, f"{folder}/records", format_month("time")
    )
    pairs_table = StoredTable(raw.sparkSession, f"{folder}/pairs")
    scratch = ScratchSpace(raw.sparkSession)

    def append_pairs(batch_df: DataFrame, batch_id: int) -> None:
        if not records_table.has_reached(batch_id):
            new_records = _deduplicate_new_records(batch_df, records_table)
            records_table.append(
                new_records.withColumn("batch_no", F.expr(f"{batch_id}L")), batch_id
            )
        changed_partitions_df = records_table.read(
            records_table.parts_changed_since(records_table.version - 1)
        )
        pairs_table.append(
            _join_new_pairs(changed_partitions_df, batch_id, scratch), batch_id
        )
        scratch.clear()

    is_pair_parameter = F.col("parameter_code").isin(
        codes.DISCHARGE, *codes.TEMPERATURES
    )
    daily_means = (
        raw.filter(is_pair_parameter)
        .filter(f"statistic_id = '{codes.DAILY_MEAN}'")
        .dropna(subset=SITE_ID)
    )
    candidates = filter_parsed(parse_measurements(daily_means), "time").select(
        "id", SITE_ID, "time", "parameter_code", "value"
    )
    return StreamingJob(candidates, append_pairs, pairs_table, f"{folder}/checkpoint")


def _join_new_pairs(
    records: DataFrame, batch_id: int, scratch: ScratchSpace
) -> DataFrame:
    """Join new discharges to all temperatures, and existing discharges to new temperatures."""
    is_discharge = f"parameter_code = '{codes.DISCHARGE}'"
    is_new = f"batch_no = {batch_id}"
    join_flags = f"if({is_discharge}, array({is_new}), if({is_new}, array(true, false), array(true)))"
    keyed_df = records.withColumn("new_discharge", F.expr(f"explode({join_flags})"))
    join_keys = [SITE_ID, "time", "new_discharge"]
    key_counts = keyed_df.groupBy(*join_keys).agg(
        F.expr(f"count_if({is_discharge}) AS left_rows"),
        F.expr(f"count_if(NOT {is_discharge}) AS right_rows"),
    )
    discharges = keyed_df.filter(is_discharge).selectExpr(
        *join_keys, "id AS discharge_id", "value AS discharge"
    )
    temperatures = keyed_df.filter(f"NOT {is_discharge}").selectExpr(
        *join_keys,
        "id AS temperature_id",
        "value AS temperature",
        "parameter_code AS temperature_code",
    )
    return skew_join(
        discharges, temperatures, join_keys, key_counts, scratch.store
    ).select(
        "discharge_id",
        "temperature_id",
        SITE_ID,
        "time",
        "discharge",
        "temperature",
        "temperature_code",
    )
