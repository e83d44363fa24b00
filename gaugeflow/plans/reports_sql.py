"""DuckDB reference queries for the exact report jobs."""

from gaugeflow.plans.cleaning_sql import CLEAN_OBSERVATIONS, to_utc
from gaugeflow.plans.revisions_sql import DAILY_MEANS


def rounded(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN round_even(({expr}) * 100, 0) / 100 ELSE {expr} END"


def statistics(cleaned_query: str, tiebreaker: str = "value DESC") -> str:
    latest_first = f"ORDER BY time DESC NULLS FIRST, id DESC NULLS LAST, {tiebreaker}"
    return f"""
SELECT monitoring_location_name, parameter_name, count(*) AS obs,
    min(value) AS min_value, max(value) AS max_value,
    (sum(if(abs(value) < 1e21, value, 0)::DECIMAL(38, 6))::DOUBLE
        + sum(if(abs(value) < 1e21, 0, value))) / count(*) AS avg_value,
    max(time) AS recent_time, first(value {latest_first}) AS recent_value,
    first(unit_of_measure {latest_first}) AS unit
FROM ({cleaned_query}) WHERE monitoring_location_name IS NOT NULL AND parameter_name IS NOT NULL
GROUP BY monitoring_location_name, parameter_name"""


def report(stats_query: str) -> str:
    return f"""
SELECT monitoring_location_name AS site_name, replace(site_name, ', NM', '') AS site,
    parameter_name AS parameter, unit, obs, {rounded("s.min_value")} AS min_value,
    {rounded("s.max_value")} AS max_value, {rounded("s.avg_value")} AS avg_value,
    {rounded("s.recent_value")} AS recent_value, strftime(recent_time, '%Y-%m-%d') AS recent_date
FROM ({stats_query}) s"""


SITE_SUMMARY_REPORT = REPORT_ROWS = report(statistics(CLEAN_OBSERVATIONS))

REPORT_TOTALS = f"""
SELECT count(DISTINCT site) AS total_sites, count(DISTINCT parameter) AS total_parameters,
    coalesce(sum(obs), 0)::BIGINT AS total_observations
FROM ({SITE_SUMMARY_REPORT})"""

REGIONAL_ROLLUP = f"""
SELECT parameter_code, level, if(level = 'all', NULL, c.state_name) AS state_name,
    if(level = 'county', c.county_name, NULL) AS county_name, count(*) AS obs,
    count(DISTINCT monitoring_location_id) AS sites, count(*) FILTER (value = 0) AS zero_obs,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM ({CLEAN_OBSERVATIONS}) c, (VALUES ('county'), ('state'), ('all')) levels(level)
WHERE isfinite(value) AND parameter_code IS NOT NULL GROUP BY ALL"""

SELECTION_SUMMARIES = f"""
WITH selections AS (
    SELECT request_id, unnest(list_distinct(requested_codes)) AS parameter_code, state_name,
        county_name, {to_utc("requested_at")} AS until, coalesce(window_days, 90) AS span
    FROM analysis_requests)
SELECT request_id, s.parameter_code, count(value) AS obs,
    count(DISTINCT monitoring_location_id) AS sites, min(value) AS min_value,
    max(value) AS max_value, avg(value) AS mean_value, max(time) AS recent_time
FROM selections s LEFT JOIN ({CLEAN_OBSERVATIONS}) c
    ON s.parameter_code = c.parameter_code AND s.state_name = c.state_name
    AND s.county_name = c.county_name AND isfinite(value)
    AND epoch_us(until) - epoch_us(time) BETWEEN 0 AND span::HUGEINT * 86400000000
GROUP BY request_id, s.parameter_code"""

LATEST_SITE_READINGS = f"""
SELECT monitoring_location_id, parameter_code, latest_day, latest_value,
    latest_unit AS unit_of_measure,
    avg(value) FILTER (day > latest_day - 30) AS mean_30d,
    avg(value) FILTER (day > latest_day - 60) AS mean_60d,
    avg(value) FILTER (day > latest_day - 90) AS mean_90d,
    count(*) FILTER (value < latest_value) / count(*) AS share_below
FROM (
    SELECT *, first_value(day) OVER newest AS latest_day,
        first_value(value) OVER newest AS latest_value,
        first_value(unit_of_measure) OVER newest AS latest_unit
    FROM ({DAILY_MEANS})
    WINDOW newest AS (
        PARTITION BY monitoring_location_id, parameter_code ORDER BY day DESC, id DESC))
GROUP BY ALL"""

MONTHLY_SITE_STATISTICS = f"""
WITH monthly AS (
    SELECT monitoring_location_id, parameter_code, date_trunc('month', day)::DATE AS month,
        count(*) AS readings, count(DISTINCT day)::INT AS days_with_data, min(value) AS min_value,
        max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_value
    FROM ({DAILY_MEANS}) GROUP BY ALL)
SELECT m.*, b.mean_value AS mean_year_before
FROM monthly m LEFT JOIN monthly b
    ON m.monitoring_location_id = b.monitoring_location_id AND m.parameter_code = b.parameter_code
    AND m.month = b.month + INTERVAL 1 YEAR"""

SITE_VALUE_PERCENTILES = f"""
SELECT monitoring_location_id, parameter_code, count(*) AS readings,
    quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    quantile_cont(value, 0.95) AS p95
FROM ({DAILY_MEANS}) GROUP BY ALL"""
