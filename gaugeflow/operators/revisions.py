"""Reading versions: deduplication to the latest version, version history and upserts.

Versions are ordered by `last_modified`, with unparseable timestamps first and ties broken by id.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.dates import month_start, to_utc_ntz
from gaugeflow.functions.numbers import is_finite
from gaugeflow.functions.parsing import parse_clock_time
from gaugeflow.operators.cleaning import filter_parsed
from gaugeflow.operators.ordering import (
    SkewSafeWindow,
    greatest_per_group,
    repartition_and_aggregate,
)
from gaugeflow.schemas import READING_COLUMNS, READING_KEY, SERIES_ID, SITE_ID
from gaugeflow.sources.folders import has_input_file_larger_than

VERSION_ORDER = ("last_modified", "id")

# A scan cannot split a Parquet row group, so one task may read a whole file. Above this size, about
# a million observations, a file is too large to sort before the shuffle.
LARGE_FILE_BYTES = 16 << 20

_MICROSECONDS_PER_DAY = 86_400_000_000


def reading_versions(typed_df: DataFrame) -> DataFrame:
    """Return the observations with a series id and a valid time, adding a `day` column."""
    valid_df = filter_parsed(typed_df.filter(f"{SERIES_ID} IS NOT NULL"), "time")
    return valid_df.withColumn("day", F.to_date("time"))


def unkeyed_observations(raw_df: DataFrame) -> DataFrame:
    """Return the raw observations that `reading_versions` excludes, with their original text."""
    return raw_df.filter(F.isnull(SERIES_ID) | parse_clock_time(F.col("time")).isNull())


def current_readings(
    typed_df: DataFrame,
    columns: Sequence[str] = READING_COLUMNS,
    by_series: bool = False,
) -> DataFrame:
    """Return the latest version of each reading, even if its value was withdrawn.

    Unneeded columns are pruned before the shuffle. `by_series` partitions by series, at the cost
    of an extra pass to count versions. It is always enabled for large input files, so that the
    sort runs after the shuffle, where partition size does not depend on file size.
    """
    required_columns = dict.fromkeys([*READING_KEY, *VERSION_ORDER, *columns])
    versions_df = reading_versions(typed_df).select(*required_columns)
    deduplicate = partial(greatest_per_group, keys=READING_KEY, order=VERSION_ORDER)
    by_series = by_series or has_input_file_larger_than(typed_df, LARGE_FILE_BYTES)
    readings = (
        repartition_and_aggregate(versions_df, [SERIES_ID], deduplicate)
        if by_series
        else deduplicate(versions_df)
    )
    return readings.select(*columns)


def versions_as_of(typed_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions that existed at `as_of`.

    A version never exists before its observation time, interpreted as UTC. Versions without a
    valid `last_modified` are treated as available from their observation time.
    """
    modified_by_cutoff = F.coalesce(F.col("last_modified") <= as_of, F.lit(True))
    return typed_df.filter(
        modified_by_cutoff & (F.col("time") <= to_utc_ntz(F.lit(as_of)))
    )


def series_points(
    typed_df: DataFrame, *columns: str, by_series: bool = False
) -> DataFrame:
    """Return the series, day, value and extra `columns` of current readings with a finite value.

    Deduplication leaves at most one point per series and day, so windows and arrays over a series
    are bounded by its date range rather than by the input volume.
    """
    readings = current_readings(typed_df, [*READING_KEY, "value", *columns], by_series)
    return readings.filter(is_finite("value"))


def reading_history(typed_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each reading, with version numbers and validity periods."""
    versions_df = reading_versions(typed_df).select(
        *READING_KEY, *VERSION_ORDER, "value", "approval_status"
    )
    version_window = SkewSafeWindow(
        READING_KEY, VERSION_ORDER, ["value", "last_modified"], distinct=True
    )
    return version_window.apply(versions_df).selectExpr(
        "id",
        *READING_KEY,
        "int(position) AS version_no",
        "value",
        "previous_value",
        "approval_status",
        "last_modified AS valid_from",
        "next_last_modified AS valid_to",
        "position = group_size AS is_current",
    )


def approval_revisions(typed_df: DataFrame) -> DataFrame:
    """Summarize change and delay from first provisional to approved value, by site and parameter."""

    def is_finite_with_status(status: str) -> Column:
        return F.col("approval_status").rlike(rf"(?i)^ *{status} *\z") & is_finite(
            "value"
        )

    is_approved = is_finite_with_status("approved").alias("approved")
    version_struct = F.struct(
        *VERSION_ORDER, "value", SITE_ID, "parameter_code", is_approved
    )
    provisional_struct = F.when(
        is_finite_with_status("provisional"), F.struct(*VERSION_ORDER, "value")
    )
    revisions_df = (
        reading_versions(typed_df)
        .groupBy(*READING_KEY)
        .agg(
            F.max(version_struct).alias("final"),
            F.min(provisional_struct).alias("draft"),
        )
        .filter("final.approved AND draft IS NOT NULL")
        .selectExpr(
            f"final.{SITE_ID}",
            "final.parameter_code",
            "abs(final.value - draft.value) AS change",
            "unix_micros(final.last_modified) - unix_micros(draft.last_modified) AS wait",
        )
    )
    return (
        revisions_df.dropna(subset=[SITE_ID, "parameter_code"])
        .groupBy(SITE_ID, "parameter_code")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("count_if(change > 0) AS changed_readings"),
            F.expr("avg(change) AS mean_abs_change"),
            F.expr("max(change) AS max_abs_change"),
            F.expr(f"avg(wait / {_MICROSECONDS_PER_DAY}) AS mean_days_to_approval"),
        )
    )


def merge_readings(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    change_no: int,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Upsert incoming versions into the stored readings, ignoring stale and duplicate versions.

    Each reading records its last `action` and that change's number in `changed_in`. For equal
    versions, the stored row takes precedence, then the row with the greatest `tie_breakers`.
    """
    payload_columns = [
        name for name in READING_COLUMNS if name not in (*READING_KEY, *VERSION_ORDER)
    ]
    source_df = incoming_df.selectExpr(
        *READING_COLUMNS, *tie_breakers, "false AS is_stored"
    )
    target_df = stored_df.withColumn("is_stored", F.lit(True))
    combined_df = target_df.unionByName(source_df, allowMissingColumns=True)
    version_struct = F.struct(
        *VERSION_ORDER,
        "is_stored",
        *tie_breakers,
        *payload_columns,
        "action",
        "changed_in",
    )
    agg_exprs = F.max(version_struct).alias("winner"), F.expr(
        "bool_or(is_stored) AS was_stored"
    )
    return (
        repartition_and_aggregate(
            combined_df,
            [SERIES_ID],
            lambda df: df.groupBy(*READING_KEY).agg(*agg_exprs),
        )
        .select(*READING_KEY, "winner.*", "was_stored")
        .selectExpr(
            *READING_COLUMNS,
            "coalesce(action, if(was_stored, 'updated', 'inserted')) AS action",
            f"coalesce(changed_in, {change_no}L) AS changed_in",
        )
    )


def mark_as_inserted(readings: DataFrame, change_no: int) -> DataFrame:
    """Mark current readings as inserted for an initial load, using the `merge_readings` schema."""
    return readings.selectExpr(
        *READING_COLUMNS, "'inserted' AS action", f"{change_no}L AS changed_in"
    )


def monthly_summaries(readings: DataFrame, changed_after: int) -> DataFrame:
    """Summarize the finite values and count changes in merged readings, per series and month."""
    finite_value = F.when(is_finite("value"), F.col("value"))
    return readings.groupBy(SERIES_ID, month_start("day").alias("month")).agg(
        F.expr(f"count_if(changed_in > {changed_after}) AS changed_readings"),
        F.count(finite_value).alias("value_count"),
        F.avg(finite_value).alias("mean_value"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )
