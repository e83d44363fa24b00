"""DuckDB reference queries for the revision and merge jobs."""

from gaugeflow.plans.cleaning_sql import TYPED_OBSERVATIONS, cast_observations, to_utc
from gaugeflow.plans.ingest_sql import LOAD_DAILY_RESPONSES, RESUME_STOPPED_DOWNLOAD

_READING_COLUMNS = """time_series_id, day, id, monitoring_location_id, parameter_code, statistic_id, value,
    unit_of_measure, approval_status, last_modified"""


def _versions(observations_query: str) -> str:
    return f"""SELECT *, time::DATE AS day FROM ({observations_query})
        WHERE time_series_id IS NOT NULL AND time IS NOT NULL"""


CURRENT_READINGS = f"""
SELECT {_READING_COLUMNS} FROM ({_versions(TYPED_OBSERVATIONS)})
QUALIFY row_number() OVER (
    PARTITION BY time_series_id, day ORDER BY last_modified DESC NULLS LAST, id DESC) = 1"""

SERIES_POINTS = f"FROM ({CURRENT_READINGS}) WHERE isfinite(value)"

DAILY_MEANS = f"""
FROM ({SERIES_POINTS})
WHERE statistic_id = '00003' AND monitoring_location_id IS NOT NULL AND parameter_code IS NOT NULL
"""

READING_HISTORY = f"""
SELECT id, time_series_id, day, (row_number() OVER age)::INT AS version_no, value,
    lag(value) OVER age AS previous_value, approval_status, last_modified AS valid_from,
    lead(last_modified) OVER age AS valid_to, lead(id) OVER age IS NULL AS is_current
FROM (SELECT DISTINCT * FROM ({_versions(TYPED_OBSERVATIONS)}))
WINDOW age AS (PARTITION BY time_series_id, day ORDER BY last_modified NULLS FIRST, id)"""

READINGS_AS_OF = f"""
SELECT DISTINCT {_READING_COLUMNS} FROM ({_versions(TYPED_OBSERVATIONS)})
WHERE time <= TIMESTAMP '2023-10-01' AND id IN (
    SELECT id FROM ({READING_HISTORY}), (SELECT TIMESTAMPTZ '2023-10-01 00:00:00Z' AS instant)
    WHERE (valid_from IS NULL OR valid_from <= instant) AND (is_current OR valid_to > instant))"""

APPROVAL_REVISIONS = f"""
WITH drafts AS (
    FROM ({READING_HISTORY})
    WHERE lower(trim(approval_status, ' ')) = 'provisional' AND isfinite(value)
    QUALIFY version_no = min(version_no) OVER (PARTITION BY time_series_id, day))
SELECT monitoring_location_id, parameter_code, count(*) AS readings,
    count(*) FILTER (c.value <> d.value) AS changed_readings,
    avg(abs(c.value - d.value)) AS mean_abs_change, max(abs(c.value - d.value)) AS max_abs_change,
    avg((epoch_us(c.last_modified) - epoch_us(d.valid_from)) / 86400e6) AS mean_days_to_approval
FROM ({SERIES_POINTS}) c JOIN drafts d USING (time_series_id, day)
WHERE lower(trim(c.approval_status, ' ')) = 'approved'
    AND monitoring_location_id IS NOT NULL AND parameter_code IS NOT NULL
GROUP BY ALL"""

UPSERT_DOWNLOADED_READINGS = f"""
SELECT {_READING_COLUMNS},
    CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER reading THEN 'updated'
        ELSE 'inserted' END AS action
FROM (
    SELECT *, true AS is_stored FROM ({CURRENT_READINGS})
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM ({_versions(cast_observations(LOAD_DAILY_RESPONSES))}))
WINDOW reading AS (PARTITION BY time_series_id, day)
QUALIFY row_number() OVER (
    reading ORDER BY last_modified DESC NULLS LAST, id DESC NULLS LAST, is_stored DESC,
        response_id DESC, feature_index DESC) = 1"""

REFRESH_CHANGED_SUMMARIES = f"""
WITH earlier AS (
    SELECT time_series_id, date_trunc('month', day)::DATE AS month, count(*) AS n, avg(value) mean
    FROM ({SERIES_POINTS}) GROUP BY ALL),
merged AS (
    SELECT time_series_id, date_trunc('month', day)::DATE AS month, action,
        CASE WHEN isfinite(value) THEN value END AS value
    FROM ({UPSERT_DOWNLOADED_READINGS}))
SELECT time_series_id, month, count(*) FILTER (action <> 'kept') AS changed_readings,
    coalesce(max(n), 0) AS old_count, max(mean) AS old_mean, count(value) AS new_count,
    avg(value) AS new_mean, min(value) AS new_min, max(value) AS new_max
FROM merged LEFT JOIN earlier USING (time_series_id, month)
GROUP BY time_series_id, month HAVING changed_readings > 0"""

OVERWRITE_TRAILING_WINDOW = f"""
WITH run AS (
    SELECT max(run_at) AS latest, {to_utc("latest")} AS until, until - INTERVAL 90 DAY AS since
    FROM daily_responses),
complete AS (
    SELECT response_id
    FROM daily_responses JOIN ({RESUME_STOPPED_DOWNLOAD}) USING (run_at, batch_no), run
    WHERE state = 'complete' AND run_at = latest),
fresh AS (
    FROM ({cast_observations(LOAD_DAILY_RESPONSES)}) JOIN complete USING (response_id), run
    WHERE time_series_id IS NOT NULL AND time BETWEEN since AND until)
SELECT id, time_series_id, monitoring_location_id, parameter_code, time, value, last_modified,
    'stored' AS origin
FROM ({TYPED_OBSERVATIONS}), run
WHERE (time BETWEEN since AND until AND time_series_id IN (SELECT time_series_id FROM fresh))
    IS NOT TRUE
UNION ALL
SELECT id, time_series_id, monitoring_location_id, parameter_code, time, value, last_modified,
    'downloaded'
FROM fresh"""
