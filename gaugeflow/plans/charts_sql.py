"""DuckDB reference queries for the chart datasets."""

from gaugeflow.plans.cleaning_sql import CLEAN_OBSERVATIONS

CHART_ROWS = f"""
SELECT monitoring_location_name, if(parameter_name = 'Discharge', 'primary', 'secondary') AS axis,
    parameter_name, time, id, value, unit_of_measure
FROM ({CLEAN_OBSERVATIONS})
WHERE monitoring_location_name IS NOT NULL AND parameter_name IN ('Discharge', 'Temperature, water')
"""

SITES_WITH_BOTH_PARAMETERS = f"""
SELECT monitoring_location_name, count(*) FILTER (axis = 'primary') AS discharge_rows,
    count(*) FILTER (axis = 'secondary') AS temperature_rows,
    count(DISTINCT (time::DATE, axis)) FILTER (time IS NOT NULL) - count(DISTINCT time::DATE)
        AS shared_days
FROM ({CHART_ROWS}) GROUP BY monitoring_location_name HAVING count(DISTINCT axis) = 2"""

DUAL_SERIES_DATASET = f"""
SELECT monitoring_location_name, axis, row_number() OVER series AS point_no, parameter_name, time,
    value, first_value(unit_of_measure) OVER series AS series_unit
FROM ({CHART_ROWS})
WINDOW series AS (PARTITION BY monitoring_location_name, axis ORDER BY time NULLS LAST, id)
QUALIFY count(DISTINCT axis) OVER (PARTITION BY monitoring_location_name) = 2"""

SINGLE_SITE_SERIES = f"""
FROM ({DUAL_SERIES_DATASET})
QUALIFY monitoring_location_name = min(monitoring_location_name) OVER ()"""

CHART_SERIES_DOWNSAMPLE = f"""
SELECT monitoring_location_name, axis, point_no, date_trunc('week', time)::DATE AS week_start,
    time, value, count(*) OVER weekly AS week_points
FROM ({DUAL_SERIES_DATASET}) WHERE time IS NOT NULL
WINDOW weekly AS (PARTITION BY monitoring_location_name, axis, date_trunc('week', time))
QUALIFY point_no IN (
    min(point_no) OVER weekly, max(point_no) OVER weekly,
    first_value(point_no) OVER (weekly ORDER BY value, point_no),
    first_value(point_no) OVER (weekly ORDER BY value DESC, point_no))"""

SCATTER_DATASET = f"""
WITH chart_rows AS ({CHART_ROWS})
SELECT a.monitoring_location_name, a.time, a.value AS param1_value,
    a.unit_of_measure AS param1_unit, b.value AS param2_value, b.unit_of_measure AS param2_unit,
    strftime(a.time, '%Y-%m-%d') AS date_label, first_value(a.unit_of_measure) OVER site AS y_unit,
    first_value(b.unit_of_measure) OVER site AS x_unit
FROM chart_rows a JOIN chart_rows b
    ON a.monitoring_location_name = b.monitoring_location_name
    AND a.time IS NOT DISTINCT FROM b.time
WHERE a.axis = 'primary' AND b.axis = 'secondary'
WINDOW site AS (PARTITION BY a.monitoring_location_name ORDER BY a.time NULLS LAST, a.id, b.id)"""

CHARTABLE_PARAMETER_PAIRS = f"""
WITH moments AS (
    SELECT monitoring_location_name AS site, parameter_name AS name, time, count(*) AS n
    FROM ({CLEAN_OBSERVATIONS}) GROUP BY ALL),
totals AS (SELECT site, name, sum(n)::BIGINT AS n FROM moments GROUP BY ALL),
shared AS (
    SELECT a.site, a.name AS one, b.name AS other, count(DISTINCT a.time::DATE) AS days,
        min(a.time)::DATE AS first_shared_day, max(a.time)::DATE AS last_shared_day,
        sum(a.n * b.n) FILTER (a.time IS NOT DISTINCT FROM b.time) AS points
    FROM moments a JOIN moments b
        ON a.site = b.site AND a.name < b.name AND a.time::DATE IS NOT DISTINCT FROM b.time::DATE
    GROUP BY ALL)
SELECT a.site AS monitoring_location_name, a.name AS parameter_1, b.name AS parameter_2,
    a.n AS rows_1, b.n AS rows_2, coalesce(days, 0) AS shared_days, first_shared_day,
    last_shared_day, coalesce(points, 0)::BIGINT AS scatter_points
FROM totals a JOIN totals b ON a.site = b.site AND a.name < b.name
LEFT JOIN shared s ON s.site = a.site AND one = a.name AND other = b.name"""
