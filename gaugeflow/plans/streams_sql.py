"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from gaugeflow.plans.cleaning_sql import TYPED_OBSERVATIONS, cleaned, cast_observations
from gaugeflow.plans.ingest_sql import LOAD_DAILY_RESPONSES
from gaugeflow.plans.reports_sql import SITE_SUMMARY_REPORT
from gaugeflow.plans.revisions_sql import CURRENT_READINGS
from gaugeflow.plans.series_sql import DISCHARGE_POINTS, ZERO_FLOW_SPELLS

STREAM_INGEST_RESPONSES = f"""
SELECT id, time_series_id, monitoring_location_id, parameter_code, statistic_id, time, value,
    last_modified, response_id AS first_response_id, count(*) OVER (PARTITION BY id) AS deliveries
FROM ({cast_observations(LOAD_DAILY_RESPONSES)}) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id, feature_index) = 1"""

STREAM_CLEAN_OBSERVATIONS = cleaned("SELECT DISTINCT ON (id) * FROM daily_values")

STREAM_SITE_SUMMARY = SITE_SUMMARY_REPORT

STREAM_CURRENT_READINGS = CURRENT_READINGS

STREAM_WEEKLY_QUALITY = f"""
SELECT monitoring_location_id, date_trunc('week', time)::DATE AS week_start, count(*) total_rows,
    count(*) - count(value) AS missing_values, count(*) FILTER (value = 0) AS zero_values,
    count(*) FILTER (epoch_us(last_modified) - epoch_us(time) > 168 * 3600e6) AS late_rows,
    missing_values / total_rows AS missing_share
FROM ({TYPED_OBSERVATIONS}) WHERE monitoring_location_id IS NOT NULL AND time IS NOT NULL
GROUP BY monitoring_location_id, week_start"""

STREAM_PARAMETER_PAIRS = f"""
WITH means AS (
    SELECT DISTINCT ON (id) * FROM ({TYPED_OBSERVATIONS})
    WHERE statistic_id = '00003' AND value IS NOT NULL)
SELECT d.id AS discharge_id, t.id AS temperature_id, monitoring_location_id, time,
    d.value AS discharge, t.value AS temperature, t.parameter_code AS temperature_code
FROM means d JOIN means t USING (monitoring_location_id, time)
WHERE d.parameter_code = '00060' AND t.parameter_code IN ('00010', '00011')"""

STREAM_DRY_SPELL_STATUS = f"""
SELECT l.*, coalesce(spell_days, 0) AS dry_days, start_day AS dry_since
FROM (
    SELECT time_series_id, max(day) AS last_day, arg_max(value, day) AS last_value
    FROM ({DISCHARGE_POINTS}) GROUP BY time_series_id) l
LEFT JOIN ({ZERO_FLOW_SPELLS}) s ON l.time_series_id = s.time_series_id AND last_day = end_day"""
