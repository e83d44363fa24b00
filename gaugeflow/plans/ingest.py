"""Jobs that plan downloads, ingest the responses and refresh the lookup tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import codes
from gaugeflow.operators import downloads, properties, requests, sites
from gaugeflow.operators.cleaning import distinct_labels, join_sites
from gaugeflow.schemas import SITE_DETAIL_COLUMNS, SITE_ID, SITE_NAME
from gaugeflow.session import run_concurrently
from gaugeflow.settings import DEFAULT_AS_OF, DownloadSettings
from gaugeflow.sources import geojson
from gaugeflow.sources.csv_files import write_csv
from gaugeflow.sources.folders import materialize, resolve_output_folder, write_table
from gaugeflow.sources.raw_store import RawStore
from gaugeflow.sources.services import ArchiveService, RecordedService
from gaugeflow.sources.stored import StoredTable
from gaugeflow.sources.tables import read_table, read_available_lookups


def site_collection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Return the downloaded site list with all its properties, read from the cache under `raw`.

    The cache is built from the logged responses if it is missing or `refresh` is set.
    """
    path = resolve_output_folder(spark, output_dir) / "raw"
    sites_df = RawStore(spark, path, RecordedService(spark, data_dir)).lookup(
        codes.SITES, refresh
    )
    return sites_df.select("list_position.*", "*").drop("list_position")


def load_site_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Store the downloaded site list and return the columns used in the join with observations."""
    sites_df = site_collection(spark, data_dir, output_dir, refresh)
    return sites_df.select(
        *downloads.DELIVERY_ORDER, "feature_id", "id", *SITE_DETAIL_COLUMNS
    )


def merge_site_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the downloaded sites into `site_list` and return each site with its change status."""
    table = StoredTable(spark, resolve_output_folder(spark, output_dir) / "site_list")
    existing_df = read_table(spark, data_dir, "monitoring_locations")
    table.create_if_absent(sites.first_listings(existing_df))
    parsed_df = geojson.parse_responses(
        read_table(spark, data_dir, "site_responses"), geojson.SITE_PROPERTIES_TYPE
    )
    incoming_df = sites.first_listings(geojson.extract_sites(parsed_df))
    table.replace(sites.merge_listings(table.read(), incoming_df))
    return table.read()


def site_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group site ids linked by shared names, which name-keyed reports and charts conflate."""
    return sites.alias_groups(read_table(spark, data_dir, "monitoring_locations"))


def refresh_code_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh_parameter_codes: bool = True,
    refresh_statistic_codes: bool = False,
) -> DataFrame:
    """Refresh or reuse each stored code lookup and return the current labels.

    Each lookup is read from the data folder until a refresh writes a newer copy under `raw`,
    which the full pipeline also uses.
    """
    path = resolve_output_folder(spark, output_dir) / "raw"
    store = RawStore(
        spark,
        path,
        RecordedService(spark, data_dir),
        read_available_lookups(spark, data_dir),
    )

    def get_current_labels(collection: str, refresh: bool) -> DataFrame:
        label_column = codes.CODE_LABEL_COLUMNS[collection]
        labels_df = distinct_labels(store.lookup(collection, refresh), label_column)
        origin = "downloaded" if collection in store.in_use else "stored"
        return labels_df.selectExpr(
            f"'{collection}' AS collection_name",
            "id",
            f"{label_column} AS label",
            f"'{origin}' AS origin",
        )

    parameters_df = get_current_labels(codes.PARAMETER_CODES, refresh_parameter_codes)
    return parameters_df.union(
        get_current_labels(codes.STATISTIC_CODES, refresh_statistic_codes)
    )


def plan_daily_requests(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = codes.TRAILING_DAYS,
    batch_size: int = codes.BATCH_SIZE,
) -> DataFrame:
    """Build the batched requests that download the lookback window for all listed sites."""
    settings = DownloadSettings(as_of, days, batch_size)
    sites_df = read_table(spark, data_dir, "monitoring_locations")
    batches_df = requests.assign_batches(sites_df, settings.batch_size)
    return requests.plan_requests(batches_df, settings.as_of, settings.days)


def fetch_daily_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = codes.TRAILING_DAYS,
    batch_size: int = codes.BATCH_SIZE,
) -> DataFrame:
    """Download the listed sites' lookback window from the archive as GeoJSON under `raw`."""
    path = resolve_output_folder(spark, output_dir) / "raw"
    store = RawStore(spark, path, ArchiveService(spark, data_dir))
    sites_df = read_table(spark, data_dir, "monitoring_locations")
    return store.download(sites_df, DownloadSettings(as_of, days, batch_size)).drop(
        *downloads.DELIVERY_ORDER
    )


def store_latest_download(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest logged run as GeoJSON under `raw`, then read it back and return it.

    The job fails rather than overwrite a complete run with one that has missing pages.
    """
    path = resolve_output_folder(spark, output_dir) / "raw"
    sites_df = read_table(spark, data_dir, "monitoring_locations")
    return RawStore(spark, path, RecordedService(spark, data_dir)).download(
        sites_df, DownloadSettings()
    )


def load_daily_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the responses of all download runs into observations.

    The rows are written to the `observations` CSV and unreadable responses to `unusable_responses`.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    responses_df = read_table(spark, data_dir, "daily_responses")
    parsed_df = materialize(
        geojson.parse_responses(responses_df, geojson.OBSERVATION_PROPERTIES_TYPE)
    )
    flattened_df = geojson.observation_rows(parsed_df, "response_id", "run_at")
    observations_df = flattened_df.select(
        *downloads.DELIVERY_ORDER, *flattened_df.drop(*downloads.DELIVERY_ORDER).columns
    )
    run_concurrently(
        spark,
        lambda: write_csv(observations_df, output_folder / "observations"),
        lambda: write_table(
            geojson.unusable_responses(parsed_df), output_folder / "unusable_responses"
        ),
    )
    return observations_df


def ingest_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = codes.TRAILING_DAYS,
) -> DataFrame:
    """Build a manifest for each download run and write it as JSON under `manifests`."""
    responses_df = read_table(spark, data_dir, "daily_responses")
    run_totals_df = materialize(
        downloads.run_totals(geojson.parse_responses(responses_df)).drop("whole")
    )
    manifests_df = downloads.run_manifests(responses_df, run_totals_df, days)
    path = resolve_output_folder(spark, output_dir) / "manifests"
    return geojson.write_manifests(manifests_df, path).drop("envelope")


def resume_stopped_download(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = codes.TRAILING_DAYS,
) -> DataFrame:
    """Return progress per run and batch, and write the remaining requests to `pending_requests`."""
    parsed_df = geojson.parse_responses(read_table(spark, data_dir, "daily_responses"))
    progress_df = materialize(
        downloads.batch_progress(materialize(downloads.page_log(parsed_df)))
    )
    path = resolve_output_folder(spark, output_dir) / "pending_requests"
    write_table(downloads.pending_requests(progress_df, days), path)
    return progress_df.drop("next_url")


def compare_download_runs(
    spark: SparkSession, data_dir: str, days: int = codes.TRAILING_DAYS
) -> DataFrame:
    """Return the readings added, removed or revised between the first and the latest run."""
    return downloads.compare_runs(read_table(spark, data_dir, "daily_responses"), days)


def _load_site_leaf_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df = read_table(spark, data_dir, "site_responses")
    parsed_df = geojson.parse_responses(responses_df, geojson.VARIANT_PROPERTIES_TYPE)
    features_df = geojson.explode_features(parsed_df, "response_id")
    return properties.with_leaves(features_df, *downloads.DELIVERY_ORDER)


def flatten_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    paths: list[str] | None = None,
) -> DataFrame:
    """Flatten the downloaded sites into a wide table with a column per path (by default, all).

    All properties are also written to `site_properties` in long format, one per row.
    """
    leaves_df = _load_site_leaf_properties(spark, data_dir)
    path = resolve_output_folder(spark, output_dir) / "site_properties"
    write_table(properties.property_leaves(leaves_df), path)
    return properties.property_columns(leaves_df, paths)


def flatten_unknown_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every downloaded site property with its type, including those not in any schema."""
    return properties.property_leaves(_load_site_leaf_properties(spark, data_dir))


def join_delivered_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join all downloads to their sites and write every property to the `joined_properties` CSV.

    The result has one row per property not defined in the schema. An observation with no such
    properties appears once, with a null property.
    """
    responses_df = read_table(spark, data_dir, "daily_responses")
    observations_df = properties.delivered_observations(responses_df)
    sites_df = read_table(spark, data_dir, "monitoring_locations")
    path = resolve_output_folder(spark, output_dir) / "joined_properties"
    joined_df = join_sites(observations_df, sites_df, "list_position")
    write_csv(
        properties.property_columns(
            joined_df.drop(*downloads.DELIVERY_ORDER, "list_position")
        ),
        path,
    )
    output_columns = (
        *downloads.DELIVERY_ORDER,
        "id",
        SITE_ID,
        "time",
        "value",
        "list_position",
        SITE_NAME,
    )
    return properties.property_leaves(
        joined_df.select(*output_columns, "leaves"), keep_leafless=True
    )


def property_drift_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the properties and types received in each run, to detect upstream schema drift."""
    return properties.property_drift(read_table(spark, data_dir, "daily_responses"))
