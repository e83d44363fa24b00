"""DuckDB reference queries for the individual pipeline steps."""

from gaugeflow.plans import (
    charts_sql,
    cleaning_sql,
    ingest_sql,
    quality_sql,
    reports_sql,
)
from gaugeflow.plans.cleaning_sql import parse_timestamp_ntz, instant, number

_MEASURED_OBSERVATIONS = cleaning_sql.MEASURED_OBSERVATIONS

EXTRACT_SITE_IDS = f"""
SELECT list_position, {ingest_sql.SITE_ID} AS site_id
FROM monitoring_locations WHERE site_id IS NOT NULL"""

DISTINCT_IDS_FIRST_SEEN = f"""
SELECT site_id, min(list_position) AS list_position FROM ({EXTRACT_SITE_IDS}) GROUP BY site_id"""

ASSIGN_BATCHES = ingest_sql.SITE_BATCHES

REQUESTED_TIME_RANGES = f"""
SELECT response_id, {ingest_sql.time_range("run_at")} AS time_range FROM daily_responses"""

FILTER_TRAILING_WINDOW = ingest_sql.TRAILING_OBSERVATIONS

OBSERVATIONS_AT_LISTED_SITES = f"""
FROM daily_values WHERE monitoring_location_id IN (SELECT site_id FROM ({EXTRACT_SITE_IDS}))"""

UNION_BATCHES = (
    f"SELECT run_at, * EXCLUDE (run_at) FROM ({ingest_sql.LOAD_DAILY_RESPONSES})"
)

LOAD_OBSERVATIONS_AND_SITES = f"""
SELECT 'daily' AS collection, * FROM ({UNION_BATCHES})
UNION ALL BY NAME
SELECT 'monitoring-locations' AS collection, * EXCLUDE (feature_id)
FROM ({ingest_sql.LOAD_SITE_RESPONSES})"""

PROJECT_SITE_COLUMNS = """
SELECT id AS site_id, agency_name, monitoring_location_name, country_name, state_name, county_name,
    site_type
FROM monitoring_locations"""

PARSE_OBSERVATION_TIME = f"""
SELECT id, o.time AS text, {parse_timestamp_ntz("o.time")} AS time FROM daily_values o"""

PARSE_MODIFIED_UTC = f"""
SELECT id, o.last_modified AS text, {instant("o.last_modified")} AS last_modified
FROM daily_values o"""

COERCE_NUMERIC = (
    f"SELECT id, o.value AS text, {number('o.value')} AS value FROM daily_values o"
)

PERCENT_KEPT = f"""
SELECT monitoring_location_id, {quality_sql.percent("count(value)", "count(*)")} AS kept_pct
FROM ({cleaning_sql.TYPED_OBSERVATIONS}) GROUP BY monitoring_location_id"""

JOIN_PARAMETER_NAMES = f"""
SELECT o.id, parameter_code, parameter_name
FROM ({_MEASURED_OBSERVATIONS}) o LEFT JOIN (SELECT DISTINCT id, parameter_name FROM parameter_codes) p
    ON parameter_code IS NOT DISTINCT FROM p.id"""

JOIN_STATISTIC_DESCRIPTIONS = f"""
SELECT o.id, statistic_id, statistic_description
FROM ({_MEASURED_OBSERVATIONS}) o LEFT JOIN (SELECT DISTINCT id, statistic_description FROM statistic_codes) s
    ON statistic_id IS NOT DISTINCT FROM s.id"""

UNROUNDED_REPORT = reports_sql.statistics(cleaning_sql.CLEAN_OBSERVATIONS)

SITE_PARAMETER_STATS = (
    f"SELECT * EXCLUDE (recent_value, unit) FROM ({UNROUNDED_REPORT})"
)

LATEST_PER_GROUP = f"""
SELECT monitoring_location_name, parameter_name, recent_value, unit FROM ({UNROUNDED_REPORT})"""

ROUNDED_VALUES = f"SELECT id, value, {reports_sql.rounded('value')} AS rounded FROM ({_MEASURED_OBSERVATIONS})"

DATE_LABELS = f"""
SELECT id, time, strftime(time, '%Y-%m-%d') AS date_label FROM ({cleaning_sql.TYPED_OBSERVATIONS})
"""

SHORT_SITE_NAMES = """
SELECT list_position, monitoring_location_name, replace(monitoring_location_name, ', NM', '') site
FROM monitoring_locations"""

SORT_REPORT = f"FROM ({reports_sql.SITE_SUMMARY_REPORT}) ORDER BY site_name, parameter"

REPORT_WITH_HEADINGS = f"""
SELECT site AS "Site", parameter AS "Parameter", unit AS "Unit", obs AS "Obs", min_value AS "Min",
    max_value AS "Max", avg_value AS "Avg", recent_value AS "Recent", recent_date AS "Recent Date"
FROM ({SORT_REPORT})"""

SITES_FOR_PARAMETER = f"""
SELECT DISTINCT monitoring_location_name FROM ({charts_sql.CHART_ROWS}) WHERE axis = 'primary'"""

PICK_FIRST_SITE = f"""
SELECT monitoring_location_name FROM ({charts_sql.SITES_WITH_BOTH_PARAMETERS}) ORDER BY 1 LIMIT 1"""

SORT_SERIES_BY_TIME = f"""
FROM ({charts_sql.CHART_ROWS}) ORDER BY monitoring_location_name, axis, time NULLS LAST, id"""

FIRST_UNIT_PER_SERIES = f"""
SELECT DISTINCT monitoring_location_name, axis, series_unit FROM ({charts_sql.DUAL_SERIES_DATASET})
"""
