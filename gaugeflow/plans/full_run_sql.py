"""DuckDB reference queries for the reports returned by the end-to-end pipeline."""

from gaugeflow.plans import ingest_sql
from gaugeflow.plans.cleaning_sql import cleaned, joined, join_code_labels
from gaugeflow.plans.reports_sql import report, statistics

FULL_RUN_CACHED_LOOKUPS = report(statistics(cleaned(ingest_sql.FETCH_DAILY_VALUES)))

_LABELLED_DOWNLOAD = join_code_labels(
    joined(ingest_sql.STORE_LATEST_DOWNLOAD, ingest_sql.LOAD_SITE_RESPONSES),
    ingest_sql.select_downloaded_codes("parameter-codes", "parameter_name"),
    ingest_sql.select_downloaded_codes("statistic-codes", "statistic_description"),
)

FULL_RUN_FROM_DOWNLOADS = report(
    statistics(_LABELLED_DOWNLOAD, "response_id DESC, feature_index DESC")
)
