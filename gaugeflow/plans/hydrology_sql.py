"""DuckDB reference queries for the hydrology jobs."""

from gaugeflow.plans.revisions_sql import DAILY_MEANS

SITE_DAILY_TABLE = SITE_DAY_ROWS = f"""
SELECT monitoring_location_id, day, avg(flow) AS discharge, avg(celsius) AS temperature_c,
    count(flow) AS discharge_sensors, count(celsius) AS temperature_sensors
FROM (
    SELECT *, CASE WHEN parameter_code = '00060' AND value >= 0 THEN value END AS flow,
        CASE WHEN parameter_code = '00010' AND value BETWEEN -5 AND 45 THEN value
            WHEN parameter_code = '00011' AND value BETWEEN 23 AND 113 THEN (value - 32) / 1.8
        END AS celsius
    FROM ({DAILY_MEANS}))
WHERE coalesce(flow, celsius) IS NOT NULL GROUP BY ALL"""

_FLOW_AND_TEMPERATURE_CTES = f"""
site_days AS ({SITE_DAILY_TABLE}),
flows AS (SELECT monitoring_location_id, day, discharge FROM site_days WHERE discharge IS NOT NULL),
temperatures AS (
    SELECT monitoring_location_id AS site, day AS temperature_day, temperature_c
    FROM site_days WHERE temperature_c IS NOT NULL)"""

NEAREST_DAY_PAIRS = f"""
WITH {_FLOW_AND_TEMPERATURE_CTES}
SELECT monitoring_location_id, day, discharge, temperature_day, temperature_c,
    (temperature_day - day)::INT AS offset_days
FROM flows LEFT JOIN temperatures
    ON monitoring_location_id = site AND temperature_day BETWEEN day - 3 AND day + 3
WHERE monitoring_location_id IN (SELECT site FROM temperatures)
QUALIFY row_number() OVER (
    PARTITION BY monitoring_location_id, day ORDER BY abs(offset_days), offset_days) = 1"""

DISCHARGE_TEMPERATURE_CORRELATION = f"""
WITH {_FLOW_AND_TEMPERATURE_CTES}
SELECT monitoring_location_id, (temperature_day - day)::INT AS lag_days, count(*) AS pairs,
    CASE WHEN max(discharge) - min(discharge) > 1e-9
        AND max(temperature_c) - min(temperature_c) > 1e-9
        THEN corr(discharge, temperature_c) END AS correlation
FROM flows JOIN temperatures
    ON monitoring_location_id = site AND temperature_day BETWEEN day AND day + 7
GROUP BY monitoring_location_id, lag_days HAVING count(*) >= 30"""

WATER_YEAR_FLOWS = f"""
WITH {_FLOW_AND_TEMPERATURE_CTES},
weeks AS (
    SELECT monitoring_location_id, a.day, a.discharge,
        CASE WHEN count(*) = 7 THEN avg(b.discharge) END AS week_mean
    FROM flows a JOIN flows b USING (monitoring_location_id)
    WHERE b.day BETWEEN a.day - 6 AND a.day GROUP BY monitoring_location_id, a.day, a.discharge)
SELECT monitoring_location_id, (year(day) + (month(day) >= 10)::INT)::INT AS water_year,
    count(*) AS flow_days, count(*) FILTER (discharge = 0) AS dry_days, avg(discharge) mean_flow,
    max(discharge) AS peak_flow, first(day ORDER BY discharge DESC, day) AS peak_day,
    min(week_mean) AS low_flow
FROM weeks GROUP BY ALL"""

COVARYING_SITE_GROUPS = f"""
WITH RECURSIVE {_FLOW_AND_TEMPERATURE_CTES},
places AS (
    SELECT id AS site, state_name, county_name FROM monitoring_locations
    QUALIFY list_position = min(list_position) OVER (PARTITION BY id)),
placed AS (FROM flows JOIN places ON monitoring_location_id = site),
compared AS (
    SELECT a.site, b.site AS other, corr(a.discharge, b.discharge) AS correlation
    FROM placed a JOIN placed b USING (state_name, county_name, day) WHERE a.site <> b.site
    GROUP BY a.site, b.site
    HAVING count(*) >= 60 AND max(a.discharge) - min(a.discharge) > 1e-9
        AND max(b.discharge) - min(b.discharge) > 1e-9),
reach(site, other) AS (
    SELECT monitoring_location_id, monitoring_location_id FROM flows
    UNION
    SELECT r.site, c.other FROM reach r JOIN compared c ON r.other = c.site AND correlation >= 0.9)
SELECT site AS monitoring_location_id, group_id, group_sites,
    count(*) FILTER (correlation >= 0.9) AS links, max(correlation) AS best_correlation
FROM (SELECT site, min(other) AS group_id, count(*) AS group_sites FROM reach GROUP BY site)
LEFT JOIN compared USING (site) GROUP BY ALL"""
