"""Jobs that profile the raw observations and validate the cleaned output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import profiling, repairs, summary, validation
from gaugeflow.operators.downloads import extract_observations
from gaugeflow.operators.revisions import series_points
from gaugeflow.plans.cleaning import (
    clean_observations,
    measured_observations,
    typed_observations,
)
from gaugeflow.schemas import CLEANED_SCHEMA, LOOKUP_KEYS
from gaugeflow.sources.csv_files import read_csv
from gaugeflow.sources.folders import materialize, resolve_output_folder, write_table
from gaugeflow.sources.tables import read_lookups, read_table, size_session_for_input

_QUARANTINE_COLUMNS = ("id", *LOOKUP_KEYS, "time", "value", "last_modified", "reasons")


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw observations joined to their sites: columns, types and non-null counts."""
    raw_df = read_table(spark, data_dir, "daily_values")
    return profiling.table_overview(
        raw_df, read_table(spark, data_dir, "monitoring_locations")
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns by null count for the raw observations joined to their sites."""
    return profiling.profile_nulls(table_overview(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first `count` downloaded observations with their site names."""
    observations_df = extract_observations(
        read_table(spark, data_dir, "daily_responses")
    )
    return profiling.preview(
        observations_df, read_table(spark, data_dir, "monitoring_locations"), count
    )


def count_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct sites that have observations."""
    return profiling.count_sites(read_table(spark, data_dir, "daily_values"))


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's missing values (which cleaning drops) and zero values."""
    sites_df = read_table(spark, data_dir, "monitoring_locations")
    return profiling.site_quality(typed_observations(spark, data_dir), sites_df)


def top_zero_sites(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the sites with the most zero values, which indicate dry streams or faulty sensors."""
    return profiling.top_zero_sites(site_quality(spark, data_dir), count)


def qualifier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the qualifier flags per parameter, to show what is lost when cleaning drops them."""
    return profiling.qualifier_breakdown(read_table(spark, data_dir, "daily_values"))


def lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys that have no lookup match, or that match several rows and cause fan-out."""
    raw_df = read_table(spark, data_dir, "daily_values")
    return validation.audit_lookup_keys(raw_df, read_lookups(spark, data_dir))


def blended_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report rows that aggregate across multiple sites, codes, statistics or units."""
    measurements_df = measured_observations(spark, data_dir)
    return summary.blended_groups(measurements_df, read_lookups(spark, data_dir))


def quarantine_bad_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid raw observations and return them with their failure reasons.

    The `screened/verdict=quarantined` and `screened/verdict=accepted` partitions are written in
    one pass, so together they always account for every input row.
    """
    raw_df = read_table(spark, data_dir, "daily_values")
    validated_df = validation.with_faults(
        raw_df, read_lookups(spark, data_dir)
    ).withColumn("verdict", F.expr("if(reasons = '', 'accepted', 'quarantined')"))
    stored_df = write_table(
        validated_df, resolve_output_folder(spark, output_dir) / "screened", "verdict"
    )
    return stored_df.filter("verdict = 'quarantined'").select(*_QUARANTINE_COLUMNS)


def repair_quarantined_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_format: str = "MM/DD/YYYY",
) -> DataFrame:
    """Repair dates, site ids and codes in quarantined rows, and release those that become valid.

    One pass overwrites `repaired/verdict=released`, which is ready for cleaning, and
    `repaired/verdict=quarantined`, so the job is idempotent and the two partitions together
    account for every quarantined row.
    """
    lookups = read_lookups(spark, data_dir)
    validated_df = validation.with_faults(
        read_table(spark, data_dir, "daily_values"), lookups
    )
    repaired_df = repairs.repair(
        materialize(validated_df.filter("reasons <> ''")), lookups, date_format
    )
    classified_df = repaired_df.withColumn(
        "verdict", F.expr("if(released, 'released', 'quarantined')")
    )
    stored_df = write_table(
        classified_df, resolve_output_folder(spark, output_dir) / "repaired", "verdict"
    )
    return stored_df.select(*_QUARANTINE_COLUMNS, "remaining_reasons", "released")


def out_of_range_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find negative discharges and impossible temperatures, and write them to `out_of_range`."""
    flagged_df = validation.out_of_range(typed_observations(spark, data_dir))
    return write_table(
        flagged_df, resolve_output_folder(spark, output_dir) / "out_of_range"
    )


def statistic_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site days whose statistics violate minimum <= mean <= maximum."""
    spark = size_session_for_input(spark, data_dir)
    points_df = series_points(typed_observations(spark, data_dir), *LOOKUP_KEYS)
    return validation.statistic_order_violations(points_df)


def validate_cleaned_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compress: bool = True,
) -> DataFrame:
    """Write the `cleaned` CSV, read it back to validate it, and reconcile the row counts."""
    output_folder = resolve_output_folder(spark, output_dir)
    cleaned_df = clean_observations(
        spark, data_dir, output_folder.path, compress=compress, store_result=False
    )
    validation.require_cleaned_layout(cleaned_df)
    validation.require_cleaned_columns(
        read_csv(spark, output_folder / "cleaned").columns
    )
    return validation.row_ledger(
        typed_observations(spark, data_dir),
        read_table(spark, data_dir, "monitoring_locations"),
        read_csv(spark, output_folder / "cleaned", CLEANED_SCHEMA),
    )
